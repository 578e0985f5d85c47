"""Core DataFrame transformations."""
