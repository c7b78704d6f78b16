"""Streaming versions of the payment tables (Structured Streaming).

The payment feed is read as a stream in arrival order.  Every micro-batch
is merged into keyed Parquet tables with partition-scoped rewrites, so a
stopped job resumes from its checkpoint and replaying a batch changes
nothing.
"""
