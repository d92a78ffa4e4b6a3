"""Spark ML models for prediction, segmentation and causal inference."""
