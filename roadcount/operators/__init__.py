"""Reusable DataFrame operators: frame measurement, dimensions, and ordered
sequences per camera."""
