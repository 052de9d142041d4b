"""Generated hours of dense series stay in their tasks: only one small row per series is sent around."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from evcharge.operators import demand, series


def test_splitting_long_series_broadcasts_no_generated_hours(spark, capsys):
    ends = spark.range(6).select((F.col("id") % 3).cast("string").alias("station_id"),
                                 F.timestamp_seconds((F.col("id") >= 3).cast("long") * 3600 * 9999).alias("hour_ts"))
    dense = demand.fill_hours(ends.groupBy("station_id", "hour_ts").agg(F.count(F.lit(1)).alias("n_sessions")), ["station_id"], ["n_sessions"])
    split = series.ordered_split(dense, ["station_id"])
    rows = split.collect()
    roles = [r["role"] for r in sorted(rows, key=lambda r: r["position"]) if r["station_id"] == "1"]
    assert len(rows) == 30000 and roles == ["train"] * 7200 + ["validation"] * 800 + ["test"] * 2000
    split.explain("formatted")
    sent = [float(n) for n in re.findall(r"BroadcastQueryStage.*?rowCount=([0-9.E+]+)", capsys.readouterr().out)]
    assert sent and max(sent) <= 6
