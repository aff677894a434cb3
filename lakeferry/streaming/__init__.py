"""Continuous ingestion with Structured Streaming.

Each micro-batch is merged into stored tables, and its batch ID is saved in the same commit. This
gives exactly-once semantics no matter when the stream stops. Late data must never be dropped,
so no stream uses a watermark.
"""
