"""Prediction and clustering models trained on the trending charts."""
