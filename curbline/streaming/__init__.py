"""Structured Streaming jobs over file sources.

Records can arrive months or years after their event time and must still be counted, so no job here uses a watermark.
"""
