"""Declared schemas, date filters, and batch and streaming readers for the raw tables."""
