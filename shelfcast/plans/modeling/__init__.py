"""Jobs that train models on historical data and evaluate them on a holdout of the most recent days."""
