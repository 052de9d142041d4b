"""Demand series, features, splits, evaluation, clustering, classifiers and forecasts."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evcharge.functions.rounding import round_half_even
from evcharge.functions.timecols import hour_floor
from evcharge.models import arima, classifier, clustering, energy, seasonal, session_energy
from evcharge.operators import cleaning, congestion, demand, evaluation, occupancy, series
from evcharge.plans.common import AS_OF, as_of_col, tables
from evcharge.session import checkpoint_root, new_work_path, reuse
from evcharge.sources.forecasts import latest_forecast, next_run_id, save_forecast
from evcharge.sources.tables import table_exists_with_rows


def _sessions(spark, tables_dir):
    return tables(spark, tables_dir, "charge_sessions")[0]


def _network(spark, tables_dir):
    return demand.hourly_network_demand(cleaning.clean_sessions_forecast(_sessions(spark, tables_dir)))


def hourly_demand_by_station_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense hourly demand per station, empty hours as zeros."""
    return demand.hourly_demand_by_station(cleaning.clean_sessions_forecast(_sessions(spark, tables_dir)))


def hourly_network_demand_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense network-wide hourly demand, empty hours as zeros."""
    return _network(spark, tables_dir)


def hourly_weather_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather of every demand hour, with defaults where the reading is missing."""
    (weather,) = tables(spark, tables_dir, "weather_hours")
    joined = demand.with_weather(_network(spark, tables_dir), weather)
    return joined.select("hour_ts", "temperature_c", "humidity_pct", "rain_mm", "weather_found")


def _energy_features(spark, tables_dir):
    (weather,) = tables(spark, tables_dir, "weather_hours")
    return demand.energy_features(_network(spark, tables_dir), weather)


def energy_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly feature table of the energy model with total energy as target."""
    return _energy_features(spark, tables_dir)


def station_usage_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival counts by hour of day per station."""
    return demand.station_usage_vectors(_sessions(spark, tables_dir))


def standardized_usage_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage vectors standardized per hour position across stations."""
    return demand.standardize_vectors(demand.station_usage_vectors(_sessions(spark, tables_dir)))


def _clusters(spark, tables_dir, min_sessions=50):
    sessions = _sessions(spark, tables_dir)
    vectors = demand.station_usage_vectors(sessions)
    if cleaning.usable_sessions(sessions).count() < min_sessions:
        return vectors, vectors.select("station_id", F.lit(0).alias("cluster_id")).limit(0)
    return vectors, clustering.cluster_stations(demand.standardize_vectors(vectors))


def cluster_stations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to four station clusters by standardized daily arrival pattern."""
    return _clusters(spark, tables_dir)[1]


def cluster_profiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and mean hourly arrival profile of each station cluster."""
    vectors, assignment = _clusters(spark, tables_dir)
    return clustering.cluster_profiles(assignment, vectors)


def station_clusters_over_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station clusters of every calendar month, and the stations whose pattern changed since the month before."""
    return clustering.clusters_over_time(clustering.monthly_clusters(_sessions(spark, tables_dir)))


def ordered_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, validation and test roles of each station's hourly series in time order."""
    return series.ordered_split(hourly_demand_by_station_job(spark, tables_dir), ["station_id"])


def expanding_folds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three expanding-window folds over the network hourly series."""
    return series.expanding_folds(_network(spark, tables_dir))


def session_lookback_windows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each session with the features of the ten sessions before it at its station."""
    return series.session_lookback_windows(_sessions(spark, tables_dir))


def _naive(spark, tables_dir):
    """Actual and same-hour-yesterday energy; the hourly series is stored once, as evaluations read it many times."""
    return reuse(evaluation.seasonal_naive(reuse(_network(spark, tables_dir))))


def seasonal_naive_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE, MAE, R² and MAPE of the same-hour-yesterday forecast on the final fifth of hours."""
    return evaluation.regression_metrics(evaluation.holdout(_naive(spark, tables_dir)))


def seasonal_naive_backtest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-fold expanding backtest of the same-hour-yesterday forecast."""
    network = reuse(_network(spark, tables_dir))
    return evaluation.backtest(evaluation.seasonal_naive(network), series.expanding_folds(network))


def forecast_residuals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual minus same-hour-yesterday prediction for every held-out hour."""
    return evaluation.residuals(evaluation.holdout(_naive(spark, tables_dir)))


def load_confusion_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of actual versus predicted load classes on held-out hours."""
    return evaluation.confusion_matrix(evaluation.holdout(_naive(spark, tables_dir)))


def load_classification_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class precision, recall and F1 of the load classes, with overall scores."""
    return evaluation.classification_report(reuse(load_confusion_matrix_job(spark, tables_dir)))


def forecast_arrivals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next 24 hourly arrivals per station from ARIMA(5, 1, 0), with the test-span forecasts."""
    hourly = hourly_demand_by_station_job(spark, tables_dir)
    return arima.arima_forecasts(hourly, ["station_id"], "n_sessions")


def select_seasonal_order_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AIC-best seasonal ARIMA order per station series and for the network series."""
    hourly = hourly_demand_by_station_job(spark, tables_dir)
    per_station = arima.select_seasonal_orders(hourly, ["station_id"], "n_sessions")
    network = _network(spark, tables_dir).select(F.lit("__network__").alias("station_id"), "hour_ts",
                                                   F.col("session_count").alias("n_sessions"))
    return per_station.unionByName(arima.select_seasonal_orders(network, ["station_id"], "n_sessions")).withColumnRenamed(
        "station_id", "series")


def forecast_energy_job(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Network energy for held-out hours (one hour ahead) and the next 24 hours."""
    feats = _energy_features(spark, tables_dir)
    return energy.forecast_energy(feats, model_path or new_work_path(spark, "energy_model"))


def predict_session_energy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session energy predicted from the ten previous sessions, on each station's later sessions."""
    sessions = _sessions(spark, tables_dir)
    samples = series.session_lookback_windows(sessions)
    usable = sessions.filter(F.col("station_id").isNotNull() & F.col("connection_time").isNotNull()
                             & F.col("disconnect_time").isNotNull() & F.col("kwh_delivered").isNotNull()
                             & ~F.isnan("kwh_delivered"))
    if usable.count() <= 10:
        return samples.select("station_id", "position", F.col("target").alias("actual"),
                              F.col("target").alias("predicted")).limit(0)
    return session_energy.predict_session_energy(samples)


def _classifier_inputs(spark, tables_dir):
    sessions = _sessions(spark, tables_dir)
    hourly = demand.station_hourly_stats(sessions)
    feats = congestion.congestion_features(hourly, congestion.congestion_labels(hourly))
    return sessions, hourly, feats


def train_congestion_classifier_job(spark: SparkSession, tables_dir: str, model_path: str | None = None,
                                    min_sessions: int = 100) -> DataFrame:
    """Boosted-tree congestion classes for each station's later station-hours; the model is saved."""
    sessions, _, feats = _classifier_inputs(spark, tables_dir)
    empty = feats.select("station_id", "hour_ts", "label", F.col("label").alias("predicted")).limit(0)
    if cleaning.usable_sessions(sessions).count() < min_sessions:
        return empty
    scored, _, _ = classifier.train_congestion_classifier(feats, model_path or new_work_path(spark, "congestion_model"))
    return scored.select("station_id", "hour_ts", "label", "predicted")


def classify_congestion_job(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, hours_ahead: int = 1,
                            min_sessions: int = 100, model_path: str | None = None) -> DataFrame:
    """Next-hour congestion level of every station from the fitted classifier and its history.

    With the ``model_path`` of an earlier training run that model scores, and
    nothing is fitted; without one a model is fitted on these tables first.
    """
    sessions, hourly, feats = _classifier_inputs(spark, tables_dir)
    clean = cleaning.clean_sessions_congestion(sessions).filter(F.col("station_id").isNotNull())
    targets = occupancy.station_capacity(sessions).select("station_id", as_of_col(as_of, hours_ahead).alias("target_time"))
    rows = congestion.target_features(targets, clean, hourly)
    out_cols = ["station_id", "avg_kwh", "avg_stay_hours", "avg_idle_hours", "lag_1", "lag_24", "roll_6"]
    if model_path is None:
        if cleaning.usable_sessions(sessions).count() < min_sessions:
            return rows.select(*out_cols, F.lit(None).cast("string").alias("predicted_level")).limit(0)
        model_path = new_work_path(spark, "congestion_model")
        classifier.train_congestion_classifier(feats, model_path)
    return _classified(spark, rows, model_path).select(*out_cols, "predicted_level")


def _classified(spark, rows, model_path):
    """Rows with the level that the classifier saved at ``model_path`` gives them."""
    model, decision = classifier.load_congestion_classifier(spark, model_path)
    rule = decision.select(F.struct("present", "majority", "threshold")).scalar()
    levels = F.array(*[F.lit(x) for x in classifier.LEVELS])
    return classifier.with_predicted_class(model.transform(rows), rule).withColumn("predicted_level", levels[F.col("predicted")])


def answer_congestion_requests_job(spark: SparkSession, tables_dir: str, model_path: str | None = None,
                                   min_sessions: int = 100) -> DataFrame:
    """Every app request's congestion prediction at its arrival time, from a classifier saved earlier.

    Classifier and station clusters are fitted and saved at ``model_path`` only if
    nothing is saved there yet; by default each tables folder has one place in the
    shared work folder. Requests for one station and hour are scored once.
    ``model_level`` is null when there are too few sessions to train on.
    """
    sessions, hourly, feats = _classifier_inputs(spark, tables_dir)
    (requests,) = tables(spark, tables_dir, "app_requests")
    folder = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    path = model_path or f"{checkpoint_root(spark).rstrip('/')}/congestion-model-{folder}"
    if not table_exists_with_rows(spark, f"{path}_clusters"):
        _clusters(spark, tables_dir)[1].write.mode("overwrite").parquet(f"{path}_clusters")
    trained = table_exists_with_rows(spark, f"{path}_decision")
    if not trained and cleaning.usable_sessions(sessions).count() >= min_sessions:
        classifier.train_congestion_classifier(feats, path)
        trained = True

    answers = congestion.request_congestion(requests, occupancy.station_capacity(sessions), occupancy.weekly_occupancy_profile(sessions))
    answers = answers.withColumn("hour_ts", hour_floor(F.col("target_time")))
    if trained:
        asked = answers.select("station_id", F.col("hour_ts").alias("target_time")).distinct()
        clean = cleaning.clean_sessions_congestion(sessions).filter(F.col("station_id").isNotNull())
        levels = _classified(spark, congestion.target_features(asked, clean, hourly), path).select(
            F.col("station_id").alias("_station"), F.col("target_time").alias("_hour"), F.col("predicted_level").alias("model_level"))
        same = F.col("station_id").eqNullSafe(F.col("_station")) & (F.col("hour_ts") == F.col("_hour"))
        answers = answers.join(levels, same, "left")
    else:
        answers = answers.withColumn("model_level", F.lit(None).cast("string"))
    clusters = spark.read.parquet(f"{path}_clusters")
    return answers.join(clusters, "station_id", "left").select(
        "request_id", "station_id", "target_time", "expected_sessions", "capacity", "occupied", "available", "congestion_pct",
        "wait_minutes", "outlook", "model_level", F.coalesce("model_level", "level").alias("level"),
        F.coalesce("cluster_id", F.lit(-1)).alias("cluster_id"))


def _as_metrics(scores: DataFrame, names: list[str]) -> DataFrame:
    """(metric, value) rows from the named columns of a one-row table."""
    pairs = [F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value")) for n in names]
    return scores.select(F.explode(F.array(*pairs)).alias("m")).select("m.*")


def hybrid_forecast_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Blend arrival and energy forecasts into a 24-hour load forecast, store the run and read it back.

    The run is appended to a forecasts table partitioned by run_id; its metrics
    (errors and backtest of the energy model, the load classes' report) go to a
    metrics table under the same run id. The result is the latest run read
    back from the store.
    """
    sessions = _sessions(spark, tables_dir)
    clean = cleaning.clean_sessions_forecast(sessions)
    # The network series feeds the arrival model, the features and the baseline metrics.
    network = reuse(demand.hourly_network_demand(clean))
    (weather,) = tables(spark, tables_dir, "weather_hours")
    feats = demand.energy_features(network, weather)
    avg_kwh = clean.select(F.avg("kwh_delivered")).scalar()
    arrivals = arima.arima_forecasts(network, [], "session_count").filter(F.col("kind") == "future").select(
        "step", F.col("forecast").alias("arrivals"))
    energy_rows = energy.forecast_energy(feats, new_work_path(spark, "energy_model"))
    energy_rows = energy_rows.cache()
    future = energy_rows.filter(F.col("kind") == "future").select("step", "hour_ts", F.col("predicted_kwh").alias("energy"))
    store = target or f"{checkpoint_root(spark).rstrip('/')}/hybrid_forecasts"
    run_id = next_run_id(spark, store)
    a = F.col("arrivals")
    blended = future.join(arrivals, "step").select(
        F.lit(run_id).cast("long").alias("run_id"), F.col("step").cast("int"), "hour_ts",
        round_half_even(a, 2).alias("predicted_sessions"), round_half_even(a * avg_kwh, 2).alias("arrivals_kwh"),
        round_half_even(F.col("energy"), 2).alias("energy_kwh"),
        round_half_even(0.5 * a * avg_kwh + 0.5 * F.col("energy"), 2).alias("load_kwh"))
    w = Window.orderBy(F.col("load_kwh").desc(), F.col("step"))
    blended = blended.withColumn("is_peak", F.row_number().over(w) == 1)
    test = energy_rows.filter(F.col("kind") == "test").select(
        "hour_ts", F.col("actual_kwh").alias("actual"), F.col("predicted_kwh").alias("predicted"))
    errors = evaluation.regression_metrics(test, decimals=None)
    folds = energy.backtest_summary(energy.backtest_energy(feats))
    report = reuse(evaluation.classification_report(reuse(evaluation.confusion_matrix(test))))
    metrics = _as_metrics(errors, ["rmse", "mae", "mape", "r2", "n_test"])
    for part in ("mean", "spread"):
        metrics = metrics.unionByName(folds.select(F.concat(F.lit("backtest_"), "metric", F.lit(f"_{part}")).alias("metric"), F.col(part).alias("value")))
    for score in ("precision", "recall", "f1", "support"):
        metrics = metrics.unionByName(report.select(F.concat(F.lit(f"{score}_"), "class").alias("metric"), F.col(score).cast("double").alias("value")))
    metrics = metrics.unionByName(_as_metrics(report.limit(1), ["accuracy", "macro_f1", "weighted_f1", "balanced_accuracy"]))
    # Metrics go first: a run is the latest one as soon as its forecast is stored.
    metrics.withColumn("run_id", F.lit(run_id).cast("long")).write.mode("append").partitionBy("run_id").parquet(f"{store}_metrics")
    save_forecast(blended, store)
    energy_rows.unpersist()
    return latest_forecast(spark, store)


def seasonal_arrival_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly arrivals of the network and of every station, forecast with the seasonal order chosen for each."""
    clean = reuse(cleaning.clean_sessions_forecast(_sessions(spark, tables_dir)))
    stations = demand.hourly_demand_by_station(clean).select(F.lit("station").alias("scope"), "station_id", "hour_ts", F.col("n_sessions").alias("arrivals"))
    network = demand.hourly_network_demand(clean).select(F.lit("network").alias("scope"), F.lit("").alias("station_id"), "hour_ts", F.col("session_count").alias("arrivals"))
    found = seasonal.seasonal_forecasts(stations.unionByName(network), ["scope", "station_id"], "arrivals")
    return found.select("scope", "station_id", "kind", "step", "hour_ts", "forecast", "model")


def energy_model_backtest_job(spark: SparkSession, tables_dir: str, summary_path: str | None = None) -> DataFrame:
    """Three-fold backtest of the energy model beside the same-hour-yesterday forecast.

    A table with mean and spread of the folds' errors is written to
    ``summary_path``, by default a new folder in the shared work folder.
    """
    tested = reuse(energy.backtest_energy(_energy_features(spark, tables_dir)))
    energy.backtest_summary(tested).write.mode("overwrite").parquet(summary_path or new_work_path(spark, "energy_backtest"))
    return tested
