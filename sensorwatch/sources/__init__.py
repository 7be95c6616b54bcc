"""Sources and sinks: record tables and streams, the rule file, alert topics."""
