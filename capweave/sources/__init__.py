"""Table I/O: schemas, Parquet, scratch storage, SQL and JDBC."""
