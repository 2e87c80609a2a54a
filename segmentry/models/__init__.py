"""Training, ensembling, tuning, explainability and persistence for segment classifiers."""
