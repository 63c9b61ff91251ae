"""A retail data warehouse on Spark that loads order system data into a star schema for reporting."""

__version__ = "0.1.0"
