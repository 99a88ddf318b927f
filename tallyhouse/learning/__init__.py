"""Models trained on warehouse data. Each uses only the data available as of its prediction date."""
