"""PySpark pipelines that load news feeds into bronze, silver and gold tables."""

__version__ = "0.1.0"
