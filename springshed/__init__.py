"""Spark jobs that turn permit, station and well records into clean, map-ready layers."""

__version__ = "0.1.0"
