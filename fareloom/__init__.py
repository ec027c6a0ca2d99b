"""Airline fare analytics and pricing on Apache Spark."""

__version__ = "0.1.0"
