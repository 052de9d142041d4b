"""Readers for station and vehicle CSV files, mapped onto the table schemas.

Files are read with an explicit all-text schema (no inference pass) and then
typed, so the same cleaning and loading jobs serve Parquet tables and CSV
files alike. File order is kept as ``line_no`` for catalogues, where the
later row of a repeated model wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from evcharge.functions.text import blank_to_null

# Station CSV header names mapped to table columns; the connector header comes in two spellings.
STATION_HEADERS = {
    "Station Name": "station_name", "City": "city", "State": "state", "Operator": "operator",
    "Latitude": "latitude", "Longitude": "longitude", "Charger Type": "charger_type",
    "Connector Type": "connector_type", "Connector Types": "connector_type", "Power (kW)": "power_text",
}
# Vehicle CSV header names (base catalogue and regional overlay) mapped to table columns.
VEHICLE_HEADERS = {
    "Brand": "brand", "Model": "model", "AccelSec": "accel_sec", "TopSpeed_KmH": "top_speed_kmh",
    "Range_Km": "range_km", "Efficiency_WhKm": "efficiency_whkm", "FastCharge_KmH": "fast_charge_kmh",
    "RapidCharge": "rapid_charge", "PowerTrain": "powertrain", "PlugType": "plug_type", "BodyStyle": "body_style",
    "Segment": "segment", "Seats": "seats", "PriceEuro": "price_euro",
}
_VEHICLE_TYPES = {"accel_sec": "double", "top_speed_kmh": "int", "range_km": "int", "efficiency_whkm": "int",
                  "seats": "int", "price_euro": "int"}


def _read_text_csv(spark: SparkSession, path: str) -> DataFrame:
    header = spark.read.option("header", True).csv(path).columns
    schema = T.StructType([T.StructField(h, T.StringType()) for h in header])
    return spark.read.option("header", True).option("escape", '"').schema(schema).csv(path).withColumn(
        "file_name", F.input_file_name())


def _with_line_numbers(df: DataFrame) -> DataFrame:
    w = Window.partitionBy("file_name").orderBy(F.monotonically_increasing_id())
    return df.withColumn("line_no", F.row_number().over(w).cast("int"))


def read_stations_csv(spark: SparkSession, path: str) -> DataFrame:
    """Station directory rows from CSV files in the ``charge_stations`` layout.

    ``id`` comes from an ``id`` column when the file has one, else from a
    64-bit hash of the row's text, so it is stable across reads. Coordinates
    that do not parse become null; ``is_active`` and the session-station link
    are null unless the file carries them; without a connector column every
    connector is "AC/DC Fast".
    """
    raw = _read_text_csv(spark, path)
    cols = {src: dst for src, dst in STATION_HEADERS.items() if src in raw.columns}
    text_cols = [c for c in raw.columns if c != "file_name"]
    row_id = (F.col("id").try_cast("long") if "id" in raw.columns
              else F.xxhash64(*[F.coalesce(F.col(c), F.lit("")) for c in text_cols]))
    out = raw.select(row_id.alias("id"), *[F.col(f"`{s}`").alias(d) for s, d in cols.items()])
    if "connector_type" not in out.columns:
        out = out.withColumn("connector_type", F.lit("AC/DC Fast"))
    for name in ("station_name", "city", "state", "operator", "charger_type", "power_text"):
        if name not in out.columns:
            out = out.withColumn(name, F.lit(None).cast("string"))
    for name in ("latitude", "longitude"):
        out = out.withColumn(name, blank_to_null(F.col(name)).try_cast("double") if name in out.columns
                             else F.lit(None).cast("double"))
    active = F.col("is_active").try_cast("boolean") if "is_active" in raw.columns else F.lit(None).cast("boolean")
    link = F.col("station_id") if "station_id" in raw.columns else F.lit(None).cast("string")
    return out.select("id", "station_name", "city", "state", "operator", "latitude", "longitude", "charger_type",
                      "connector_type", "power_text", active.alias("is_active"), link.alias("station_id"))


def read_vehicles_csv(spark: SparkSession, path: str) -> DataFrame:
    """Vehicle catalogue rows from CSV files with ``line_no`` in file order and typed specs.

    Columns missing from a file (the regional overlay has only a few) are
    absent from the result; specs that do not parse become null, and the
    fast-charge text is kept as text ('-' means unknown).
    """
    raw = _with_line_numbers(_read_text_csv(spark, path))
    cols = [(s, d) for s, d in VEHICLE_HEADERS.items() if s in raw.columns]
    typed = [
        (blank_to_null(F.col(s)).try_cast(_VEHICLE_TYPES[d]) if d in _VEHICLE_TYPES else F.col(s)).alias(d)
        for s, d in cols
    ]
    return raw.select("line_no", *typed)
