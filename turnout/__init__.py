"""Turnout: Spark jobs for ingesting and analyzing baseball attendance data."""

__version__ = "0.1.0"
