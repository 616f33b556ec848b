"""Questions about the street-tree table."""
