"""A prefix trie over conversation turns.

``products`` defines the monoid used to fingerprint turn sequences, ``turns`` stores and splices each
conversation's prefix fingerprints, and ``nodes`` groups the prefixes and aggregates the subtrees.
"""
