"""Silver layer: distinct products extracted from the offers."""
