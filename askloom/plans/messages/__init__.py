"""Loading, decoding and exporting native messages."""
