"""A Spark warehouse and analytics library for a two-player disc-dropping game."""

__version__ = "0.1.0"
