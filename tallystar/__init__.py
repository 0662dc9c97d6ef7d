"""Partner-marketing analytics on Spark: feed cleaning, a star schema, reports and forecasts."""

__version__ = "0.1.0"
