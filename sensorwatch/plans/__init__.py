"""Ready-to-run jobs over a folder of tables.

Each job takes a SparkSession and the folder holding the Parquet tables
(``sensor_records``, ``sensor_samples``, ``alert_records``, ``alert_rules``)
and returns a DataFrame; jobs that write (sinks, upserts, streams) put their
output under the session's checkpoint folder.
"""
