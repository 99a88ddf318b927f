"""Audits of the warehouse load: dropped, duplicate, stale and restated rows."""
