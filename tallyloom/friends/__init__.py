"""Recommendations and graph metrics from friend lists."""
