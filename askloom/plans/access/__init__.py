"""Identities, grants and request outcomes."""
