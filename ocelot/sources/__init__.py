"""Sources: staged Parquet tables, CSV staging, JDBC extraction and validation."""
