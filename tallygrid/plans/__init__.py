"""Reusable query patterns that keep tasks balanced: range scans, skew-safe joins, tiled joins and checkpoints."""
