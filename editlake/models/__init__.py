"""Models trained on change events: bot detection, revert risk, traffic forecasting and editor clustering."""
