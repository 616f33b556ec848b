"""Compress vectors to short codes using product quantization with exact integer k-means.

``bounds`` finds nearest centroids while pruning most distance computations, and ``quantizer`` runs
the training iterations.
"""
