"""Data sources and sinks: landing zones, catalog tables and snapshot directories."""
