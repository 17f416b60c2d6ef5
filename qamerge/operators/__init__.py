"""Reusable DataFrame operators: dense keys, reference remapping, checks and graph algorithms."""
