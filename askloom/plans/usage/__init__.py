"""Service usage reports."""
