"""Feature engineering, data splits, model training and evaluation with DataFrames and MLlib."""
