"""Spark jobs that classify short, noisy receipt texts into a five-level category taxonomy."""

__version__ = "0.1.0"
