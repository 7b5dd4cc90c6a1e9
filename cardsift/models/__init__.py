"""Fraud ranking models: features, training, persistence and explainability."""
