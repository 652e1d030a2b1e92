"""Sales analytics across all four channels: ledger, dashboard metrics, trends and forecasts."""
