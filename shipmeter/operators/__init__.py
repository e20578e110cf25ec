"""Reusable DataFrame transformations designed to handle key skew."""
