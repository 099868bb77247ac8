"""Tables maintained incrementally with Structured Streaming.

Each ``maintain_*`` function takes streams from any source and returns writers that can be started
with any trigger. Each ``stream_*`` job backfills the same output by replaying stored tables.
"""
