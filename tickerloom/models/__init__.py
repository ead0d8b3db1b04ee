"""Market-wide models: forecasts, peer groups, factors and fault scores."""
