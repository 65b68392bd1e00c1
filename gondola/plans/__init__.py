"""End-to-end pipelines composed from individual jobs."""
