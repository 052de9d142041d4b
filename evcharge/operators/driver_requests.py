"""What drivers asked for when they plugged in, and what they got."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evcharge.functions.text import blank_to_null, is_decimal_text, parse_utc_text, strip_ws
from evcharge.functions.timecols import minutes_between

_STRING = r'"(?:[^"\\]|\\.)*+"'
# A number that is a whole value, with only complete strings behind it: one inside a string is left alone.
_NUMBER = rf'(?<=[:,\s])(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,}}](?:[^"\\]++|{_STRING})*+$)'


def user_input_entries(text: Column) -> Column:
    """User-input JSON text as a list of maps from key to text; an empty list when it is missing or unusable.

    Numbers keep the text they were written with, such as 1.10. They are quoted
    before parsing, but for texts with objects or lists inside an entry.
    """
    text = F.regexp_replace(text, r"^\s+|\s+$", "")
    bare = F.regexp_replace(text, _STRING, "")
    text = F.when(~bare.rlike("[0-9]") | bare.rlike(r"\{[^{}]*[\[{]"), text).otherwise(F.regexp_replace(text, _NUMBER, '"$1"'))
    # The parser stops at the end of the first value, so text behind the list is ruled out here.
    parsed = F.when(text.startswith("[") & text.endswith("]"), F.from_json(text, "array<map<string,string>>", {"allowSingleQuotes": "false"}))
    return F.coalesce(parsed, F.array().cast("array<map<string,string>>"))


def driver_request_fulfilment(sessions: DataFrame) -> DataFrame:
    """Requested against delivered energy, and announced against true departure, per station with a request.

    A session's request is the last entry of its user inputs. Energy figures
    cover sessions with a positive requested energy and a delivered one;
    departure figures those with a readable departure and a disconnect time.
    """
    asked = sessions.filter(F.col("station_id").isNotNull()).select(
        "station_id", "kwh_delivered", "disconnect_time", F.try_element_at(user_input_entries(F.col("user_inputs")), F.lit(-1)).alias("request"))
    kwh = strip_ws(F.col("request")["kWhRequested"])
    kwh = F.when(is_decimal_text(kwh), kwh.try_cast("double"))
    rows = asked.withColumns({"requested": F.when(kwh > 0, kwh), "departure": parse_utc_text(blank_to_null(F.col("request")["requestedDeparture"]))})
    energy = F.col("requested").isNotNull() & F.col("kwh_delivered").isNotNull() & ~F.isnan("kwh_delivered")
    leaving = F.col("departure").isNotNull() & F.col("disconnect_time").isNotNull()
    return rows.groupBy("station_id").agg(
        F.count("request").alias("requests"),
        F.count_if(energy).alias("energy_requests"), F.sum(F.when(energy, F.col("requested"))).alias("requested_kwh"),
        F.sum(F.when(energy, F.col("kwh_delivered"))).alias("delivered_kwh"),
        F.count_if(energy & (F.col("kwh_delivered") >= F.col("requested"))).alias("fully_served"),
        F.count_if(leaving).alias("departure_requests"), F.count_if(leaving & (F.col("disconnect_time") > F.col("departure"))).alias("left_late"),
        F.avg(F.when(leaving, minutes_between(F.col("departure"), F.col("disconnect_time")))).alias("mean_delay_minutes")).filter("requests > 0").drop("requests")
