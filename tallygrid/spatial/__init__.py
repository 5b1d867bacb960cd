"""Spatial distance algorithms. Spark partitions the points into blocks of bounded size, and NumPy compares them."""
