"""Structured Streaming live station state."""

from evcharge.streaming.live_state import (
    live_station_state_batch,
    run_live_state,
    station_occupancy,
    track_station_sessions,
)

__all__ = ["live_station_state_batch", "run_live_state", "station_occupancy", "track_station_sessions"]
