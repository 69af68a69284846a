"""Prediction, segmentation and scoring models trained on the cleaned events."""

from datetime import date

# Train/test split dates for an extract: models train on earlier data and are evaluated on the rest.
TRAINING_END = date(2026, 2, 23)
FORECAST_START = date(2026, 3, 9)
