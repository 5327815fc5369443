"""Gradient-boosted regression ensembles trained and applied with Spark ML."""
