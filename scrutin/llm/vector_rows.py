"""Vectors prepared for searching: valid rows, equal vectors together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def is_finite(vec: Column) -> Column:
    """True for vectors that are not null and hold neither nulls nor NaN nor infinities."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce((F.size(vec) > 0) & ~F.exists(vec, bad), F.lit(False))


def distinct_vectors(items: DataFrame, most: int) -> DataFrame:
    """``vec, ids`` from ``id, vec``: each distinct vector with its ``most`` smallest ids.

    Equal vectors score alike and ties go to smaller ids, so a search for fewer
    than ``most`` neighbours never needs the other ids; a vector shared by any
    number of rows stays one small row.
    """
    place = F.row_number().over(Window.partitionBy("vec").orderBy("id"))
    first = items.distinct().withColumn("_place", place).where(F.col("_place") <= most)
    return first.groupBy("vec").agg(F.sort_array(F.collect_list("id")).alias("ids"))
