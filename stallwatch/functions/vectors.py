"""Vector arithmetic on arrays of doubles.

Higher-order array functions keep query plans small. Unrolling every term would make codegen
produce methods that are too large for the JVM to compile.
"""

from __future__ import annotations


def difference(left: str, right: str) -> str:
    """Subtract ``right`` from ``left`` element-wise."""
    return f"zip_with({left}, {right}, (_x, _y) -> _x - _y)"


def dot(left: str, right: str) -> str:
    """Compute the dot product of ``left`` and ``right``."""
    products = f"zip_with({left}, {right}, (_x, _y) -> _x * _y)"
    return f"aggregate({products}, 0D, (_total, _product) -> _total + _product)"
