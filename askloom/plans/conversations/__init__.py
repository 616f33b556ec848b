"""Turns, histories and lineage within conversations."""
