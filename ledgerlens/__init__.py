"""Customer and campaign analytics on Spark."""
