"""Compute molecular descriptors using window functions and aggregations over atoms and bonds."""
