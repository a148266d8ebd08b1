"""Validation, storage and analysis of temperature readings."""
