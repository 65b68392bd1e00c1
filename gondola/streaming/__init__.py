"""Streaming jobs that incrementally update tables from bronze, and shared streaming utilities."""
