"""Multi-step jobs that read and write tables: ingest, refresh, trade selection and position following."""
