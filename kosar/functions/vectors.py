"""Factor-vector arithmetic as plain column expressions.

The dot product is unrolled over the known number of factors so it stays
inside whole-stage code generation (array lambdas are interpreted), and it is
summed in index order in doubles so that every engine gets the same bits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(left: Column, right: Column, k: int) -> Column:
    """sum_i left[i] * right[i] for i in 0..k-1, left to right."""
    total = None
    for i in range(k):
        term = left.getItem(i) * right.getItem(i)
        total = term if total is None else total + term
    return total if total is not None else F.lit(0.0)


def score(basket_factors: Column, product_factors: Column, bias: Column, k: int) -> Column:
    """bias + basket . product, where a missing side counts as zeros.

    A missing basket or product vector contributes exactly 0.0, and a missing
    bias is 0.0, which is what a cold basket or product scores in the model.
    """
    product_term = F.coalesce(dot(basket_factors, product_factors, k), F.lit(0.0))
    return F.coalesce(bias, F.lit(0.0)) + product_term


def zeros(k: int) -> Column:
    """An array of k zeros."""
    return F.array_repeat(F.lit(0.0), k)
