"""Table definitions: columns, constraints, keys and storage layout."""
