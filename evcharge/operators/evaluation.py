"""Forecast evaluation: seasonal-naive baseline, error metrics, backtests and load classes.

All metrics are aggregates over (actual, predicted) tables, so they run on
any number of series at once when given their keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evcharge.functions.rounding import round_half_even
from evcharge.functions.timecols import add_hours
from evcharge.operators.demand import with_positions
from evcharge.operators.quantiles import exact_quantile

LOAD_CLASSES = ["Low", "Moderate", "Busy"]


def seasonal_naive(series: DataFrame, value: str = "total_kwh", season_hours: int = 24,
                   keys: list[str] | None = None) -> DataFrame:
    """Each hour of a dense series paired with its value ``season_hours`` earlier (an equi-join on time)."""
    keys = keys or []
    past = series.select(*keys, add_hours(F.col("hour_ts"), season_hours).alias("hour_ts"),
                         F.col(value).alias("predicted"))
    pos = with_positions(series, keys)
    return pos.join(past, [*keys, "hour_ts"], "left").select(
        *keys, "hour_ts", "position", "n", F.col(value).alias("actual"), "predicted")


def holdout(pairs: DataFrame, train: float = 0.8, min_position: int = 24) -> DataFrame:
    """Held-out hours: positions >= floor(train * n) that also have a seasonal prediction."""
    return pairs.filter((F.col("position") >= F.floor(F.col("n") * train)) & (F.col("position") >= min_position))


def _err_aggs():
    e = F.col("actual") - F.col("predicted")
    ape = F.when(F.col("actual") != 0, F.abs(e) / F.col("actual") * 100.0)
    return [F.count(F.lit(1)).alias("n_test"), F.sqrt(F.avg(e * e)).alias("rmse"), F.avg(F.abs(e)).alias("mae"),
            F.avg(ape).alias("mape")]


def regression_metrics(pairs: DataFrame, keys: list[str] | None = None, decimals: int | None = 4) -> DataFrame:
    """RMSE, MAE, R² (1 - SSE/SST about the actual mean; null when SST is 0) and MAPE per key.

    MAPE averages |actual - predicted| / actual * 100 over non-zero actuals and
    is null when there are none.
    """
    keys = keys or []
    means = pairs.groupBy(*keys).agg(F.avg("actual").alias("_mean"))
    j = pairs.join(means, keys) if keys else pairs.withColumn("_mean", means.select("_mean").scalar())
    e = F.col("actual") - F.col("predicted")
    agg = j.groupBy(*keys).agg(*_err_aggs(), F.sum(e * e).alias("_sse"),
                               F.sum(F.pow(F.col("actual") - F.col("_mean"), 2)).alias("_sst"))
    r2 = F.when(F.col("_sst") != 0, F.lit(1.0) - F.col("_sse") / F.col("_sst"))
    out = agg.withColumn("r2", r2).drop("_sse", "_sst")
    if decimals is not None:
        out = out.select(*keys, "n_test", *[round_half_even(F.col(c), decimals).alias(c) for c in ("rmse", "mae", "r2")],
                         round_half_even(F.col("mape"), 2).alias("mape"))
    return out


def backtest(pairs: DataFrame, folds: DataFrame, min_position: int = 24) -> DataFrame:
    """Per-fold RMSE, MAE and MAPE on the folds' test rows, with mean and population spread."""
    test = folds.filter(F.col("role") == "test").select("fold", "hour_ts").join(
        pairs.filter(F.col("position") >= min_position), "hour_ts")
    per_fold = test.groupBy("fold").agg(*_err_aggs()).drop("n_test")
    w = Window.partitionBy()
    return per_fold.select(
        "fold", "rmse", "mae", "mape",
        F.avg("rmse").over(w).alias("rmse_mean"), F.stddev_pop("rmse").over(w).alias("rmse_std"),
        F.avg("mae").over(w).alias("mae_mean"), F.stddev_pop("mae").over(w).alias("mae_std"),
        F.avg("mape").over(w).alias("mape_mean"))


def residuals(pairs: DataFrame) -> DataFrame:
    """Actual - predicted per held-out hour."""
    return pairs.select("hour_ts", "actual", "predicted", (F.col("actual") - F.col("predicted")).alias("residual"))


def load_threshold(pairs: DataFrame, quantile: float = 0.66, min_positive: int = 10, default: float = 10.0):
    """The 66th percentile of positive actuals when there are more than 10, else 10.0 (scalar subquery)."""
    pos = pairs.filter(F.col("actual") > 0)
    q = exact_quantile(pos, "actual", quantile)
    return pos.select(F.when(F.count(F.lit(1)) > min_positive, q).otherwise(F.lit(default))).scalar()


def load_class(v, threshold) -> F.Column:
    return F.when(v <= 0, F.lit("Low")).when(v < threshold, F.lit("Moderate")).otherwise(F.lit("Busy"))


def confusion_matrix(pairs: DataFrame) -> DataFrame:
    """3 x 3 counts of (actual, predicted) load classes, zero cells included, with row shares."""
    t = load_threshold(pairs)
    counts = pairs.select(load_class(F.col("actual"), t).alias("actual_class"),
                          load_class(F.col("predicted"), t).alias("predicted_class")).groupBy(
        "actual_class", "predicted_class").agg(F.count(F.lit(1)).alias("cnt"))
    grid = pairs.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(c) for c in LOAD_CLASSES])).alias("actual_class")).select(
        "actual_class", F.explode(F.array(*[F.lit(c) for c in LOAD_CLASSES])).alias("predicted_class"))
    cells = grid.join(counts, ["actual_class", "predicted_class"], "left").withColumn(
        "count", F.coalesce(F.col("cnt"), F.lit(0)).cast("long")).drop("cnt")
    w = Window.partitionBy("actual_class")
    return cells.select("actual_class", "predicted_class", "count",
                        (F.col("count") / F.greatest(F.lit(1), F.sum("count").over(w))).alias("row_share"),
                        t.alias("threshold"))


def classification_report(cells: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support, with accuracy, macro/weighted F1 and balanced accuracy."""
    diag = F.when(F.col("actual_class") == F.col("predicted_class"), F.col("count")).otherwise(F.lit(0))
    by_actual = cells.groupBy(F.col("actual_class").alias("class")).agg(
        F.sum("count").alias("support"), F.sum(diag).alias("correct"))
    by_pred = cells.groupBy(F.col("predicted_class").alias("class")).agg(F.sum("count").alias("predicted"))
    j = by_actual.join(by_pred, "class")
    p = F.when(F.col("predicted") > 0, F.col("correct") / F.col("predicted")).otherwise(F.lit(0.0))
    r = F.when(F.col("support") > 0, F.col("correct") / F.col("support")).otherwise(F.lit(0.0))
    per = j.withColumn("precision", p).withColumn("recall", r).withColumn(
        "f1", F.when(F.col("precision") + F.col("recall") > 0,
                     2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")))
        .otherwise(F.lit(0.0)))
    w = Window.partitionBy()
    total = F.sum("support").over(w)
    return per.select(
        "class", "precision", "recall", "f1", F.col("support").cast("long").alias("support"),
        F.when(total > 0, F.sum("correct").over(w) / total).otherwise(F.lit(0.0)).alias("accuracy"),
        F.avg("f1").over(w).alias("macro_f1"),
        F.when(total > 0, F.sum(F.col("f1") * F.col("support")).over(w) / total).otherwise(F.lit(0.0)).alias("weighted_f1"),
        F.avg(F.when(F.col("support") > 0, F.col("recall"))).over(w).alias("balanced_accuracy"))
