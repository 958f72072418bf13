"""Structured Streaming jobs.

Flights can arrive months late and must still count, so no job sets a watermark or drops late data.
"""
