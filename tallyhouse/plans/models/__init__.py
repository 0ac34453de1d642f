"""Models for anomaly detection, clustering, principal component analysis and forecasting."""
