"""Reusable DataFrame steps: versions, panels, correlation, graphs and models."""
