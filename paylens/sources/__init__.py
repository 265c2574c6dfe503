"""Table scans with declared schemas, and the ingest jobs that clean raw feeds."""
