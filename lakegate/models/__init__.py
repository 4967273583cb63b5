"""Statistical models for imputation, forecasting and anomaly detection where fixed rules are not enough."""
