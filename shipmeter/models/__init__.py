"""Statistical models of delivery: trends, change points, forecasts, predictions and peer groups."""
