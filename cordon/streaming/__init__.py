"""Streaming jobs that update tables incrementally as files arrive.

Trips can arrive months late and timestamps can be off by years, so no job sets a watermark or drops late rows. Spark's
state store holds only aggregates whose count is bounded by calendar periods. Jobs that need per-trip state keep it
in a partitioned table, and each batch reads only the months that it affects.
"""
