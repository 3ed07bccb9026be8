"""Standalone models: staging models, reports, metrics and Python models."""
