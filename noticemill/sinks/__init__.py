"""Writers for Parquet tables, named text files, catalog tables and the external warehouse."""
