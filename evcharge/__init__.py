"""Spark analytics for electric-vehicle charging networks.

Every job is a function from DataFrames to DataFrames. Sessions, stations,
requests and trips are whole tables, so one Spark job answers every request
at once: occupancy profiles, congestion predictions, waits, station search
and ranking, trip planning, demand forecasts and their evaluation, and the
live state of stations from a stream of session events.

Subpackages:
    functions  Column expressions (time, geometry, scores, text, rounding).
    sources    Readers and writers of the stored and landed tables.
    operators  DataFrame -> DataFrame building blocks.
    models     MLlib fits and per-series fits in Pandas workers.
    plans      End-to-end jobs over a folder of tables.
    streaming  Structured Streaming live station state.
"""

__all__ = ["functions", "sources", "operators", "models", "plans", "streaming"]
