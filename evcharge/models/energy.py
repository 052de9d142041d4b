"""Direct multi-horizon energy model over the hourly feature table.

The forecast for hour t at horizon h (1..24) uses only what is known at the
origin hour o = t - h: the level and the trailing 24- and 144-hour means of
total energy at o, weather at o, the energy 24 and 168 hours before t (both
at or before o), and the calendar of t, which is known in advance. Same-hour
count, stay and idle are never used. Training rows are expanded over all 24
horizons, so one MLlib fit serves every step of the day-ahead forecast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evcharge.functions.timecols import add_hours
from evcharge.operators.demand import with_positions
from evcharge.operators.evaluation import regression_metrics
from evcharge.session import reuse

ORIGIN_FEATURES = ["level", "mean24", "mean144", "temperature_c", "humidity_pct", "rain_mm"]
TARGET_FEATURES = ["hour_sin", "hour_cos", "dow_sin", "dow_cos", "month_sin", "month_cos", "week_sin", "week_cos",
                   "is_weekend"]
MODEL_FEATURES = ORIGIN_FEATURES + TARGET_FEATURES + ["y_lag24", "y_lag168", "horizon"]


def origin_state(features: DataFrame) -> DataFrame:
    """Per hour: energy level, trailing means including that hour, and weather.

    The window runs over one dense series, one row per hour.
    """
    w = Window.orderBy("hour_ts")
    y = F.col("target")
    return features.select(
        F.col("hour_ts").alias("origin_ts"), y.alias("level"),
        F.avg(y).over(w.rowsBetween(-23, 0)).alias("mean24"), F.avg(y).over(w.rowsBetween(-143, 0)).alias("mean144"),
        "temperature_c", "humidity_pct", "rain_mm")


def horizon_rows(features: DataFrame, targets: DataFrame, horizons: list[int]) -> DataFrame:
    """Model rows for each (target hour, horizon): origin state, seasonal lags and target calendar.

    ``targets`` has ``hour_ts`` and may carry ``actual``; every join is an
    equi-join on an hour.
    """
    origin = origin_state(features)
    y = features.select("hour_ts", "target")
    calendar = features.select("hour_ts", *TARGET_FEATURES)
    rows = targets.withColumn("horizon", F.explode(F.array(*[F.lit(h) for h in horizons]))).withColumn(
        "origin_ts", add_hours(F.col("hour_ts"), -F.col("horizon")))
    lag24 = y.select(add_hours(F.col("hour_ts"), 24).alias("hour_ts"), F.col("target").alias("y_lag24"))
    lag168 = y.select(add_hours(F.col("hour_ts"), 168).alias("hour_ts"), F.col("target").alias("y_lag168"))
    return (rows.join(origin, "origin_ts").join(lag24, "hour_ts", "left").join(lag168, "hour_ts", "left")
            .fillna({"y_lag24": 0.0, "y_lag168": 0.0}))


def future_calendar(features: DataFrame, horizon: int) -> DataFrame:
    """Calendar feature rows for the ``horizon`` hours after the last hour."""
    from evcharge.functions.timecols import cyclical, hour_of_day, utc_date, weekday

    last = features.select(F.max("hour_ts")).scalar()
    hours = features.sparkSession.range(1, horizon + 1).select(
        F.col("id").cast("int").alias("step"), add_hours(last, F.col("id")).alias("hour_ts"))
    ts = F.col("hour_ts")
    h, d, d8 = hour_of_day(ts), weekday(ts), utc_date(ts)
    hs, hc = cyclical(h, 24)
    ds, dc = cyclical(d, 7)
    ms, mc = cyclical(F.month(d8) - 1, 12)
    ws, wc = cyclical(F.weekofyear(d8), 52)
    return hours.select("step", "hour_ts", hs.alias("hour_sin"), hc.alias("hour_cos"), ds.alias("dow_sin"),
                        dc.alias("dow_cos"), ms.alias("month_sin"), mc.alias("month_cos"), ws.alias("week_sin"),
                        wc.alias("week_cos"), (d >= 5).cast("int").alias("is_weekend"))


def energy_pipeline(reg_param: float = 1e-3) -> Pipeline:
    """Assembler, standard scaling fitted on training rows, and a ridge regression."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=MODEL_FEATURES, outputCol="raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LinearRegression(featuresCol="features", labelCol="label", regParam=reg_param, elasticNetParam=0.0,
                         solver="normal"),
    ])


def forecast_energy(features: DataFrame, model_path: str, train: float = 0.8, horizon: int = 24,
                    min_history: int = 168) -> DataFrame:
    """Test-hour (horizon 1) and day-ahead predictions of hourly energy; the model is saved with its scaling.

    Rows: kind 'test' for every hour from position floor(train * n), and kind
    'future' steps 1..horizon after the last hour; predictions clipped at 0.
    """
    # Training, test and future rows all read the feature table; compute it once.
    features = reuse(features)
    pos = with_positions(features, [])
    n_train = F.floor(F.col("n") * train)
    train_targets = pos.filter((F.col("position") >= min_history) & (F.col("position") < n_train)).select(
        "hour_ts", F.col("target").alias("label"), *TARGET_FEATURES)
    # Origins precede their targets, so every origin of a training target is a training hour.
    train_rows = horizon_rows(features, train_targets, list(range(1, horizon + 1)))
    model = energy_pipeline().fit(train_rows)
    model.write().overwrite().save(model_path)
    fitted = PipelineModel.load(model_path)

    test_targets = pos.filter(F.col("position") >= n_train).select(
        "hour_ts", F.col("target").alias("actual"), *TARGET_FEATURES)
    test = fitted.transform(horizon_rows(features, test_targets, [1])).select(
        F.lit("test").alias("kind"), F.lit(1).alias("step"),
        "hour_ts", F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_kwh"), "actual")
    fut_targets = future_calendar(features, horizon)
    fut_rows = fut_targets.withColumn("origin_ts", features.select(F.max("hour_ts")).scalar()).withColumn(
        "horizon", F.col("step"))
    origin = origin_state(features)
    y = features.select("hour_ts", "target")
    lag24 = y.select(add_hours(F.col("hour_ts"), 24).alias("hour_ts"), F.col("target").alias("y_lag24"))
    lag168 = y.select(add_hours(F.col("hour_ts"), 168).alias("hour_ts"), F.col("target").alias("y_lag168"))
    fut = (fut_rows.join(origin, "origin_ts").join(lag24, "hour_ts", "left").join(lag168, "hour_ts", "left")
           .fillna({"y_lag24": 0.0, "y_lag168": 0.0}))
    future = fitted.transform(fut).select(
        F.lit("future").alias("kind"), F.col("step").cast("int").alias("step"), "hour_ts",
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_kwh"), F.lit(None).cast("double").alias("actual"))
    return test.select("kind", F.col("step").cast("int"), "hour_ts", "predicted_kwh",
                       F.col("actual").alias("actual_kwh")).unionByName(future.withColumnRenamed("actual", "actual_kwh"))


BACKTEST_SCHEMA = ("fold int, hour_ts timestamp, actual_kwh double, predicted_kwh double, naive_kwh double, "
                   "rmse double, mae double, mape double, naive_rmse double")


def backtest_energy(features: DataFrame, folds: int = 3, horizon: int = 24, min_history: int = 168) -> DataFrame:
    """The energy model's hour-ahead predictions on expanding folds, each with a fit of its own.

    The hours that have ``min_history`` earlier ones are cut into ``folds`` + 1
    equal blocks from the end; every fold tests one block and is fitted, scaling
    included, on all hours before it. Each row also has the energy of the day
    before as ``naive_kwh``, and the errors of its fold. Too few hours for the
    folds give no rows.
    """
    features = reuse(features)
    samples = features.count() - min_history
    size = samples // (folds + 1)
    if size < 1:
        return features.sparkSession.createDataFrame([], BACKTEST_SCHEMA)
    targets = with_positions(features, []).filter(F.col("position") >= min_history).select(
        "hour_ts", (F.col("position") - min_history).alias("sample"), F.col("target").alias("label"), *TARGET_FEATURES)
    rows = reuse(horizon_rows(features, targets, list(range(1, horizon + 1))))
    parts = []
    for fold in range(folds):
        start = samples - (folds - fold) * size
        model = energy_pipeline().fit(rows.filter(F.col("sample") < start))
        tested = rows.filter((F.col("horizon") == 1) & F.col("sample").between(start, start + size - 1))
        parts.append(model.transform(tested).select(
            F.lit(fold).alias("fold"), "hour_ts", F.col("label").alias("actual"),
            F.greatest(F.nanvl("prediction", F.lit(0.0)), F.lit(0.0)).alias("predicted"), F.col("y_lag24").alias("naive")))
    tested = reuse(reduce(DataFrame.unionByName, parts))
    errors = regression_metrics(tested, ["fold"], decimals=None).select("fold", "rmse", "mae", "mape")
    naive = regression_metrics(tested.withColumn("predicted", F.col("naive")), ["fold"], decimals=None).select(
        "fold", F.col("rmse").alias("naive_rmse"))
    return tested.join(errors, "fold").join(naive, "fold").select(
        "fold", "hour_ts", F.col("actual").alias("actual_kwh"), F.col("predicted").alias("predicted_kwh"),
        F.col("naive").alias("naive_kwh"), "rmse", "mae", "mape", "naive_rmse")


def backtest_summary(tested: DataFrame) -> DataFrame:
    """(metric, mean, spread) of the folds' rmse, mae and mape; spread is the population deviation."""
    folds = tested.select("fold", "rmse", "mae", "mape").distinct()
    each = folds.select(F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in ("rmse", "mae", "mape")])).alias("e")).select("e.*")
    return each.groupBy("metric").agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("spread"))
