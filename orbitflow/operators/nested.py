"""Operators over nested arrays: sums over a row's own array, and flattening.

Summing a launch's payload masses over its own array needs no join and no
shuffle; it is the cheap form of "unnest, then group by the parent" when the
parent key is unique.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def known_mass_sum(payloads: Column) -> Column:
    """Sum of the non-null ``mass_kg`` of an array of payloads; NULL when no
    element has a mass (not 0)."""
    return F.aggregate(
        payloads["mass_kg"], F.lit(None).cast("double"),
        lambda acc, x: F.when(x.isNull(), acc).otherwise(F.coalesce(acc, F.lit(0.0)) + x))


def known_count(values: Column) -> Column:
    """Number of non-null elements of an array."""
    return F.size(F.filter(values, lambda x: x.isNotNull()))


def explode_with_pos(df: DataFrame, array_col: str, pos: str, item: str,
                     keep: list[str], outer: bool = False) -> DataFrame:
    """One row per element of ``array_col`` with its 0-based position.

    With ``outer`` a row with an empty or null array stays, as one row whose
    position and element are NULL.
    """
    fn = F.posexplode_outer if outer else F.posexplode
    return df.select(*keep, fn(array_col).alias(pos, item)).withColumn(pos, F.col(pos).cast("int"))
