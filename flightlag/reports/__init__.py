"""Analytical reports on flights, scores and messages."""
