"""Reusable DataFrame transformations that keep partitions balanced under key skew."""
