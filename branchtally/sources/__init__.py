"""Table sources and sinks: table definitions, Parquet directories, databases and the table store."""
