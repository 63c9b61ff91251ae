"""Skew-resistant DataFrame operators that stay distributed when a hot key dominates the data."""
