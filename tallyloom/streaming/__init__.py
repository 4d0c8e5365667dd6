"""Structured Streaming jobs that incrementally update output tables.

They reuse the transformations of the batch jobs. Results are independent of micro-batch boundaries, arrival order
and restarts. Late data is never dropped, so no job uses a watermark.
"""
