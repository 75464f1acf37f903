"""Spark MLlib models trained on historical runs and news articles."""
