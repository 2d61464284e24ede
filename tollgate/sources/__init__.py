"""Sources and sinks: CSV files, exports, catalog tables, JDBC databases, landing zones."""
