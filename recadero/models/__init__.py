"""Spark ML models trained on historical service data."""
