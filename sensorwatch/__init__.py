"""Sensor analytics and alerting on Spark.

Building sensors publish JSON temperature and humidity readings to a message
topic.  This package turns those records into typed readings, averages them
over sliding event-time windows, matches the averages against a table of
threshold rules and publishes one JSON alert per window and matching rule to
an alert topic.  Every transform maps DataFrames to a DataFrame and works on
batch tables and Structured Streaming alike.
"""

from sensorwatch import schemas

__all__ = ["schemas"]
