"""Structured Streaming jobs that incrementally maintain an output table.

Runs are reported on completion and readings can arrive days late, so no job uses a watermark or
drops late data. Results are independent of arrival order and micro-batch boundaries.
"""
