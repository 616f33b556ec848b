"""Readers and writers for declared tables, raw logs, materialized results and staging files."""
