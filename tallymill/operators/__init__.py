"""Skew-resistant DataFrame operators that return exact results."""
