"""Machine learning models: bot detection, forecasting, clustering and recommendations."""
