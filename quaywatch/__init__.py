"""Port-call analytics on Spark: from ship position reports to terminal indicators."""

__version__ = "0.1.0"
