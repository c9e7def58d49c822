"""Spark jobs that predict crop disease from leaf photos and climate readings."""

__version__ = "0.1.0"
