"""Retail demand forecasting and replenishment on Spark: from a raw sales feed to an order plan."""
