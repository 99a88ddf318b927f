"""Streaming jobs that incrementally update warehouse tables from incoming files.

These jobs use no watermarks, because CRM rows can arrive months late and must not be dropped.
Results are independent of arrival order and batch boundaries.
"""
