"""Structured Streaming versions of the feed and journal jobs.

Every job reads its source as a stream, checkpoints its progress only after
its effects are written, and is run with ``availableNow`` for catch-up or a
processing-time trigger live. Its final result equals the batch job's,
however the input is split into micro-batches and across restarts.
"""
