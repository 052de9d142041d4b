"""Exact quantiles without holding every value in one task.

Rows are first counted per distinct value, so ties never travel. A bounded
sketch then brackets the wanted order statistics, and only the distinct values
inside the bracket, with their counts, meet in one task, whatever the table's
size. The result equals linear interpolation between order statistics at
position p * (n - 1), zero-based. Everything is returned as a scalar-subquery
Column, so nothing is collected to the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def exact_quantile(df: DataFrame, col: str, p: float, accuracy: int = 100_000) -> Column:
    """The exact ``p`` quantile of non-null ``col`` (linear interpolation), as a scalar Column.

    Null when there are no values. The sketch's ranks are off by at most n /
    accuracy, so the quantiles at p -+ 3 / accuracy enclose the wanted order
    statistics, or in small tables miss them by one rank; the nearest value on
    either side of the bracket covers that. At most about 8 * n / accuracy
    distinct values lie inside.
    """
    values = df.select(F.col(col).cast("double").alias("x")).filter(F.col("x").isNotNull())
    reach = 3.0 / accuracy
    ends = values.select(F.percentile_approx("x", [max(0.0, p - reach), min(1.0, p + reach)], accuracy)).scalar()
    counted = values.groupBy("x").agg(F.count(F.lit(1)).alias("c")).withColumn("ends", ends)
    low, high = F.col("x") < F.col("ends")[0], F.col("x") > F.col("ends")[1]
    parts = counted.agg(
        F.coalesce(F.sum("c"), F.lit(0)).alias("n"),
        F.coalesce(F.sum(F.when(low, F.col("c"))), F.lit(0)).alias("below"),
        F.max(F.when(low, F.col("x"))).alias("before"),
        F.min(F.when(high, F.col("x"))).alias("after"),
        F.sort_array(F.collect_list(F.when(~low & ~high, F.struct("x", "c")))).alias("inside"))

    def at_rank(rank: Column) -> Column:
        """The value at a zero-based rank: the first whose cumulative count passes it."""
        start = F.struct(F.col("below").alias("seen"), F.lit(None).cast("double").alias("x"))
        walked = F.aggregate("inside", start, lambda s, v: F.struct(
            (s["seen"] + v["c"]).alias("seen"),
            F.when(s["x"].isNull() & (s["seen"] + v["c"] > rank), v["x"]).otherwise(s["x"]).alias("x")))
        return F.when(rank < F.col("below"), F.col("before")).otherwise(F.coalesce(walked["x"], F.col("after")))

    pos = F.lit(p) * (F.col("n") - 1)
    lo, hi = at_rank(F.floor(pos).cast("long")), at_rank(F.ceil(pos).cast("long"))
    value = F.when(F.col("n") > 0, lo + (pos - F.floor(pos)) * (hi - lo))
    return parts.select(value).scalar()
