"""Recommenders: the matrix factorization model, its training algorithms, and baselines."""
