"""Spark jobs that load scraped rental listings into a store and build a data mart and market reports."""

__version__ = "0.1.0"
