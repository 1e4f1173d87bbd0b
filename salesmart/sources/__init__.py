"""Sources and sinks: raw tables, landing CSV, the Parquet lake, the warehouse."""
