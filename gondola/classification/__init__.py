"""Classify unclassified products with an LLM and keep only the answers that pass validation."""
