"""Lightweight models trained on LLM-generated labels, and unsupervised clustering."""
