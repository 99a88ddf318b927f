"""CRM export readers and table storage with atomic publishing, so partial loads are never visible."""
