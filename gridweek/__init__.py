"""Week-ahead forecasting of electricity emission factors across grid regions, built on Spark."""

__version__ = "0.1.0"
