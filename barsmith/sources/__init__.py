"""Readers: landed quote responses, per-ticker CSV files and stored tables."""
