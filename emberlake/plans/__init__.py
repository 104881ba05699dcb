"""Pipeline jobs that ingest, build, refresh, export and query the stored tables."""
