"""Array helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_input(arr: Column) -> Column:
    """``arr`` as an expression rather than a plain column reference, for explode.

    For an inner explode of a plain column the optimizer infers the filter
    ``size(arr) > 0`` and pushes it under the projection that computes the
    array, which then evaluates that (often costly) computation twice.  A
    whole-array slice is the same array but not a plain column, so no filter
    is inferred; empty and NULL arrays still produce no rows.
    """
    return F.slice(arr, 1, 2147483647)


def keep_rows(df: DataFrame, cond: Column) -> DataFrame:
    """Rows of ``df`` where ``cond`` is true, selected without a filter.

    A filter on columns computed from parsed JSON is pushed under the
    projection that computes them, where the parse then runs once for the
    predicate and again for the output.  Exploding a one-row array for kept
    rows (and NULL otherwise) selects the same rows but stays above that
    projection.
    """
    packed = F.when(F.coalesce(cond, F.lit(False)), F.array(F.struct(*df.columns)))
    return df.select(F.explode(packed).alias("_kept")).select("_kept.*")
