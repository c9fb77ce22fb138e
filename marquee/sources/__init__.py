"""Sources and sinks: CSV deliveries, snapshot tables, JDBC and JSON Lines."""
