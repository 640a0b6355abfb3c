"""Model training, inference, evaluation and explainability."""
