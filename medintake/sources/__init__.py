"""Reading and writing: Parquet tables, file folders, feeds and JDBC."""
