"""Models trained on historical events, to detect anomalies and impute values that static rules cannot."""
