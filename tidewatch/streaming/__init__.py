"""Continuously maintained tables fed by metric and note lines as they arrive."""
