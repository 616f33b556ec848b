"""Envelope response decoding and queries common to both wire formats."""
