"""Prediction and scoring models trained on the sales history."""
