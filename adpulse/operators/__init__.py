"""DataFrame-to-DataFrame operators: ingest, rollups, reports, audits, merges, click model."""
