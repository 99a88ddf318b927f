"""Ingestion of CRM exports, change records and untyped batches into the raw layer."""
