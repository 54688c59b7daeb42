"""Repeat-purchase analytics on Spark: predict which customers will order again within 180 days."""

__version__ = "0.2.0"
