"""Figures as a report prints them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_number(value: Column, digits: int = 0) -> Column:
    """``value`` to the nearest whole number (ten for ``digits`` -1), halves to even, with thousands commas."""
    return F.format_number(F.bround(value.cast("double"), digits), 0)


def percentage(share: Column) -> Column:
    """A share as a whole percentage; 'less than 0.1%' below a thousandth."""
    return F.when(share < 0.001, F.lit("less than 0.1%")).otherwise(F.concat(whole_number(100 * share), F.lit("%")))


def and_list(items: Column) -> Column:
    """An array of texts as 'a, b and c'; null for an empty one."""
    n = F.size(items)
    several = F.concat(F.array_join(F.slice(items, 1, F.greatest(n - 1, F.lit(1))), ", "), F.lit(" and "),
                       F.element_at(items, -1))
    return F.when(n == 1, F.element_at(items, 1)).when(n > 1, several)
