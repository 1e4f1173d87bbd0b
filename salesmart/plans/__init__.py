"""Table-level plans: ingest, star schema, publishing, reports and checks."""
