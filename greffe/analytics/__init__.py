"""Analytical DataFrame transformations built on the core operators."""
