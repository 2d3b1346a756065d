"""Lightweight statistical models that support the sync, all fitted with Spark aggregations."""
