"""A Spark warehouse for season-by-season baseball records: staging, marts, exports and reports."""

__version__ = "0.2.0"
