"""Spark ML models trained on the label and feature stores."""
