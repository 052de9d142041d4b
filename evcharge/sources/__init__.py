"""Readers and writers of the stored and landed tables."""

from evcharge.sources.csv_files import read_stations_csv, read_vehicles_csv
from evcharge.sources.tables import read_table, table_exists_with_rows
from evcharge.sources.stations import ingest_stations, type_stations
from evcharge.sources.forecasts import latest_forecast, next_run_id, save_forecast
from evcharge.sources.sessions import load_sessions_with_fallback, session_columns

__all__ = [
     "ingest_stations", "latest_forecast",
    "next_run_id", "read_stations_csv", "read_table",
    "read_vehicles_csv",
    "save_forecast", "session_columns", "table_exists_with_rows",
    "type_stations",
]
