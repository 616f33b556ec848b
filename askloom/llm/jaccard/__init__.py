"""Exact Jaccard similarity join on word shingles, using R-trees of count vectors.

``shingles`` converts texts to sets and count vectors, ``routing`` partitions candidate documents
into tiles of bounded size, ``boxes`` prunes the tiles of oversized cells, ``rtree`` joins the
vectors within a tile, and ``join`` orchestrates the search.
"""
