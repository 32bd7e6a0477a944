"""Jobs that value on-hand inventory and generate replenishment orders from forecasts."""
