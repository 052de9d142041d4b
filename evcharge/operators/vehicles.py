"""Vehicle catalogues: latest row per model, overlay merge, nesting by brand, trip ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evcharge.functions.text import strip_ws

SPEC_COLUMNS = ["accel_sec", "top_speed_kmh", "range_km", "efficiency_whkm", "fast_charge_kmh", "price_euro"]


def _latest(df: DataFrame, cols: list[str]) -> DataFrame:
    keyed = df.withColumn("brand", strip_ws(F.col("brand"))).withColumn("model", strip_ws(F.col("model")))
    return keyed.groupBy("brand", "model").agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("line_no")).alias("r")).select("brand", "model", "r.*")


def latest_vehicle_rows(models: DataFrame) -> DataFrame:
    """Base catalogue keyed by stripped (brand, model); the greatest line number wins a repeated key.

    A fast-charge speed of '-' or blank is unknown.
    """
    fast = strip_ws(F.col("fast_charge_kmh"))
    fast = F.when((fast == "-") | (fast == ""), F.lit(None).cast("int")).otherwise(fast.try_cast("int"))
    typed = models.withColumn("fast_charge_kmh", fast)
    return _latest(typed, SPEC_COLUMNS).select(
        "brand", "model", F.col("accel_sec").cast("double"), *[F.col(c).cast("int") for c in SPEC_COLUMNS[1:]])


def merge_vehicle_catalogues(base_latest: DataFrame, overlay: DataFrame) -> DataFrame:
    """Union of keys: the overlay's range replaces the base range when present; new keys have no other specs."""
    ov = _latest(overlay, ["range_km"]).select("brand", "model", F.col("range_km").cast("int").alias("ov_range"),
                                               F.lit(True).alias("in_overlay"))
    j = base_latest.join(ov, ["brand", "model"], "full_outer")
    return j.select(
        "brand", "model", "accel_sec", "top_speed_kmh",
        F.coalesce(F.col("ov_range"), F.col("range_km")).cast("int").alias("range_km"),
        "efficiency_whkm", "fast_charge_kmh", "price_euro",
        F.coalesce(F.col("in_overlay"), F.lit(False)).alias("in_overlay"),
    )


def vehicles_by_brand(catalogue: DataFrame) -> DataFrame:
    """Models nested under their brand, sorted by model text in binary order."""
    model = F.struct("model", "accel_sec", "top_speed_kmh", "range_km", "efficiency_whkm", "fast_charge_kmh",
                     "price_euro")
    return catalogue.groupBy("brand").agg(F.sort_array(F.collect_list(model)).alias("models")).withColumn(
        "n_models", F.size("models"))


def trip_vehicle_range(trips: DataFrame, catalogue: DataFrame, default_km: float = 400.0) -> DataFrame:
    """Full-charge range per trip: catalogue range, else the request's range, else the default."""
    keyed = trips.select("trip_id", "vehicle_range_km", strip_ws(F.col("brand")).alias("brand"),
                         strip_ws(F.col("model")).alias("model"))
    cat = catalogue.select("brand", "model", F.col("range_km").alias("cat_range"))
    j = keyed.join(cat, ["brand", "model"], "left")
    rng = F.coalesce(F.col("cat_range").cast("double"), F.col("vehicle_range_km"), F.lit(default_km))
    src = (F.when(F.col("cat_range").isNotNull(), F.lit("catalogue"))
           .when(F.col("vehicle_range_km").isNotNull(), F.lit("request")).otherwise(F.lit("default")))
    return j.select("trip_id", rng.alias("range_km"), src.alias("source"))
