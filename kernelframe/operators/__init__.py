"""Distributed operators for sampling, matrix algebra, decompositions, clustering and evaluation metrics."""
