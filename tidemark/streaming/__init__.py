"""Structured Streaming variants of the loaders.

Inputs arrive as files in a landing folder (row versions in commit order,
log lines, delivered export files).  Every query keeps its progress in a
checkpoint folder; sinks are either Spark's exactly-once file sink or a
``foreachBatch`` writer that stores each micro-batch under its epoch id, so
replaying a micro-batch after a restart rewrites the same output.
"""
