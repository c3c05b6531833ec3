"""Models trained on trips and events for prediction, forecasting and anomaly detection."""
