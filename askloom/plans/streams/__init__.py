"""Streaming jobs over the live logs."""
