"""Jobs that ingest saved API responses and bulk load files into the source tables."""
