"""Session and visitor journey analysis, and imputation of missing values from related events."""
