"""Reports on historical sales: trends, seasonality, product assortment and promotion effectiveness."""
