"""Model training and hyperparameter search."""
