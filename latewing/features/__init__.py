"""Feature pipeline stages: MLlib estimators and transformers that operate on named columns."""
