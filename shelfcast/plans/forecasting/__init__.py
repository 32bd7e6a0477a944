"""Forecasting and backtesting jobs for the random forest and the rule-based baseline."""
