"""Structured Streaming queries for scoring and monitoring.

None of these queries uses a watermark, because late records must never be dropped. Results are
independent of arrival order, batch size and restarts.
"""
