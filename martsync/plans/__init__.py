"""Batch jobs. Each takes a source and a target, updates the target and returns a report."""
