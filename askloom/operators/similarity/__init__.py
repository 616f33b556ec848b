"""Similarity search over token sets, without comparing all pairs.

Texts are scored by Jaccard similarity. Filters only select candidate pairs; scores always use the
full token sets. ``links`` and ``nearest`` have no false negatives. ``bands`` trades a little recall
for less work, but has no false negatives in hot bands.
"""
