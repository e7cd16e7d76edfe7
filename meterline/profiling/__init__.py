"""Exact and approximate statistics, drift detection and sampling."""
