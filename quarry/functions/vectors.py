"""Vector expressions over ``array<double>`` columns.

``add`` returns null for vectors of different sizes (an empty vector is the
identity); distances raise an error for different sizes, since silently
padding (what ``zip_with`` does) would give a wrong answer.  Division by
zero gives null elements.

``squared_distance`` names every element of vectors of known size; the other
functions take vectors of any size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def add(a: Column, b: Column) -> Column:
    """Element-wise sum; an empty vector is the identity; unequal sizes give null."""
    return (F.when(F.size(a) == 0, b)
            .when(F.size(b) == 0, a)
            .when(F.size(a) == F.size(b), F.zip_with(a, b, lambda x, y: x + y)))


def scale(v: Column, factor: Column | float) -> Column:
    """Every element times ``factor``."""
    factor = factor if isinstance(factor, Column) else F.lit(factor)
    return F.transform(v, lambda x: x * factor)


def divide(v: Column, divisor: Column | float) -> Column:
    """Every element divided by ``divisor``; dividing by zero gives null elements."""
    divisor = divisor if isinstance(divisor, Column) else F.lit(divisor)
    return F.transform(v, lambda x: F.try_divide(x, divisor))


def zeros(k: int) -> Column:
    """A vector of ``k`` zeros."""
    return F.array_repeat(F.lit(0.0), k)


def _same_size(a: Column, b: Column, value: Column) -> Column:
    return F.when(F.size(a) != F.size(b),
                  F.raise_error(F.lit("vectors of different sizes"))).otherwise(value)


def euclidean(a: Column, b: Column) -> Column:
    """Square root of the summed squared differences; errors on unequal sizes."""
    squares = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return _same_size(a, b, F.sqrt(F.aggregate(squares, F.lit(0.0), lambda acc, x: acc + x)))


def hamming(a: Column, b: Column) -> Column:
    """Number of positions holding different values, as a double; errors on unequal sizes."""
    unequal = F.zip_with(a, b, lambda x, y: ~x.eqNullSafe(y))
    return _same_size(a, b, F.size(F.filter(unequal, lambda u: u)).cast("double"))


def sign_pattern(v: Column) -> Column:
    """1 where an element is above 0, else 0 (zero and negatives alike)."""
    return F.transform(v, lambda x: F.when(x > 0, F.lit(1)).otherwise(F.lit(0)))


def squared_distance(a: Column, b: Column, size: int) -> Column:
    """Squared Euclidean distance of two vectors that both hold ``size`` elements."""
    terms = [(F.get(a, i) - F.get(b, i)) * (F.get(a, i) - F.get(b, i)) for i in range(size)]
    total = terms[0]
    for term in terms[1:]:
        total = total + term
    return total
