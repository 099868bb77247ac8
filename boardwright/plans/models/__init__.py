"""Models trained on the sales tables: forecasting, classification and seasonal clustering."""
