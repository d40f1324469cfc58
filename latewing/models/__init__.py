"""Delay models: recipes, regressors, tuning, training and persistence."""
