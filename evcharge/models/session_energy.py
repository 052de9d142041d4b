"""Session energy from the previous sessions at the same station.

Samples are the lookback windows (ten previous sessions' hour, day, weekday
and stay). Per station the first 80 % of samples train and the rest test.
Features are min-max scaled with bounds from training samples only; the
regressor is one MLlib fit pooled over all stations, on the first 90 % of
each station's training samples. If it does not beat the training mean on the
last tenth of the training samples, the training mean is used instead, so the
model never does worse than that baseline on data like its training data.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evcharge.session import reuse


def split_samples(samples: DataFrame, train: float = 0.8, fit: float = 0.9, steps: int = 10) -> DataFrame:
    """Add ``role``: per station the first floor(train * m) samples train (last 10 % of them validate)."""
    counts = samples.groupBy("station_id").agg(F.count(F.lit(1)).alias("m"))
    idx = F.col("position") - steps
    n_train = F.floor(F.col("m") * train)
    n_fit = F.floor(n_train * fit)
    role = (F.when(idx < n_fit, F.lit("train")).when(idx < n_train, F.lit("validation"))
            .otherwise(F.lit("test")))
    return samples.join(counts, "station_id").withColumn("role", role)


def _scaled(df: DataFrame, lo, hi) -> DataFrame:
    # The bounds are scalar subqueries; lambdas need them bound to columns first.
    df = df.withColumn("_lo", lo).withColumn("_hi", hi)
    flat = F.flatten("window")
    span = F.zip_with("_lo", "_hi", lambda a, b: b - a)
    scaled = F.zip_with(F.zip_with(flat, F.col("_lo"), lambda x, a: x - a), span,
                        lambda d, s: F.when(s > 0, d / s).otherwise(F.lit(0.0)))
    return df.withColumn("features", array_to_vector(scaled)).drop("_lo", "_hi")


def predict_session_energy(samples: DataFrame, reg_param: float = 1e-2) -> DataFrame:
    """Test-sample predictions in kWh: station_id, position, actual, predicted.

    The scaled samples are checkpointed once (they feed the fit, the
    validation and the scoring). The regression is fitted on the first 90 % of
    each station's training samples and kept only if it beats the training
    mean on the remaining 10 %.
    """
    roles = split_samples(samples).withColumn("flat", F.flatten("window"))
    n_feat = 40
    train_all = roles.filter(F.col("role") != "test")
    bounds = train_all.select(
        F.array(*[F.min(F.col("flat")[i]) for i in range(n_feat)]),
        F.array(*[F.max(F.col("flat")[i]) for i in range(n_feat)]))
    lo = bounds.select(bounds.columns[0]).scalar()
    hi = bounds.select(bounds.columns[1]).scalar()
    data = reuse(_scaled(roles, lo, hi).withColumn("label", F.col("target"))
                 .select("station_id", "position", "role", "features", "label"))
    fit_rows = data.filter(F.col("role") == "train")
    model = LinearRegression(featuresCol="features", labelCol="label", regParam=reg_param, solver="normal").fit(fit_rows)
    mean_train = data.filter(F.col("role") != "test").select(F.avg("label")).scalar()
    val = model.transform(data.filter(F.col("role") == "validation")).agg(
        F.avg(F.pow(F.col("label") - F.col("prediction"), 2)).alias("model_mse"),
        F.avg(F.pow(F.col("label") - mean_train, 2)).alias("mean_mse"))
    use_model = val.select(F.coalesce(F.col("model_mse") <= F.col("mean_mse"), F.lit(True))).scalar()
    scored = model.transform(data.filter(F.col("role") == "test"))
    return scored.select("station_id", "position", F.col("label").alias("actual"),
                         F.when(use_model, F.col("prediction")).otherwise(mean_train).alias("predicted"))
