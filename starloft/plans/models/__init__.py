"""Model predictions and forecasts for dashboards."""
