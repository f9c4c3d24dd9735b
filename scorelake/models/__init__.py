"""Statistical models: ratings, batting style clusters and forecasts."""
