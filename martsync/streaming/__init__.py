"""Structured Streaming jobs that consume feed polls or CSV extracts from a landing zone.

No job uses a watermark or drops rows silently; see ``state.VersionLog``. Every write is keyed
by the micro-batch id, so replaying a batch after a restart is idempotent.
"""
