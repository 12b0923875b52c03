"""Spark jobs that recommend new lipid formulation experiments based on past results."""

__version__ = "0.1.0"
