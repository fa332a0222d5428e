"""Tidewake turns database change streams into analytics tables with Spark."""

__version__ = "0.1.0"
