"""Structured Streaming jobs over the live logs.

The logs contain duplicates and rows that arrive days late; these jobs count each row exactly once.
No job drops late data or expires its record of what it has written, so the guarantee also holds
for late rows and late duplicates. State is stored in RocksDB.

Every job takes a trigger ``interval``, such as ``"1 minute"``; without one it processes all
available data and stops.
"""
