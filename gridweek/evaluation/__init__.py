"""Forecast evaluation: accuracy metrics, ensemble selection and decision-support analyses."""
