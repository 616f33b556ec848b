"""Matching, clustering and answering questions."""
