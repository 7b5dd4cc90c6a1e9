"""Jobs that ingest, store and export transactions."""
