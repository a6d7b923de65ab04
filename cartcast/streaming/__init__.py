"""Structured Streaming jobs.

Events can arrive arbitrarily late, so no watermark can safely evict state. Unbounded state is therefore
stored in partitioned tables, to which each micro-batch appends only its own rows.
"""
