"""Data sources and sinks: files, the rate service, the warehouse and JDBC."""
