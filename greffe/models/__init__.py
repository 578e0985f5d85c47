"""Spark MLlib models trained on annual accounts and company register data."""
