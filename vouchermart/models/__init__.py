"""Prediction, forecasting and estimation models trained on historical marketplace data.

Models with a ``cutoff`` train only on orders dated before it and return the later actuals alongside
their predictions, so every run doubles as a holdout evaluation.
"""
