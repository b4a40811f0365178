"""Table readers and writers for Parquet folders and JDBC databases."""
