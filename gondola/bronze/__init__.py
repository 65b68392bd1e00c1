"""Bronze layer: ingest landed JSON files as typed offers without losing any scraped data."""
