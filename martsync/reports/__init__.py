"""Read-only reports on a source and its target: audits, drift detection, dry runs and estimates.

Arguments named ``lines`` are raw source rows. Arguments named ``source`` are rows ready to
load: joined to their accounts, with rejected rows removed, and cast to the target schema.
"""
