"""Monitoring reports on cross-layer reconciliation and model cost."""
