"""Bit masks for enumerating Hamming neighbourhoods."""

from itertools import combinations


def generate_flip_masks(width: int, radius: int) -> list[int]:
    """Return all ``width``-bit masks with at most ``radius`` bits set (none if it is negative)."""
    return [
        sum(1 << bit for bit in bits)
        for num_flips in range(radius + 1)
        for bits in combinations(range(width), num_flips)
    ]
