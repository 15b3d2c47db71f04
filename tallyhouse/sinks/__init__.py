"""Writers for partitioned Parquet datasets, database tables and the catalog."""
