"""Spark ML models trained on entity histories."""
