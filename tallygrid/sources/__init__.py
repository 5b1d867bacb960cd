"""Readers and writers for input tables, text files, sorted files and versioned result tables."""
