"""Trip and demand models. Trips are aggregated in Spark wherever counts or moments are sufficient for fitting."""
