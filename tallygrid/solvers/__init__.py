"""Iterative algorithms on distributed matrices, vectors and point sets."""
