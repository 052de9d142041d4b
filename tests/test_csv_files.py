"""CSV readers map file headers onto the table layouts and feed the same jobs."""

from __future__ import annotations

from evcharge.operators import vehicles
from evcharge.sources import read_stations_csv, read_vehicles_csv
from evcharge.sources.stations import loaded_stations

# Made-up station rows: a blank name, a zero coordinate, a padded city and both power spellings.
STATIONS = """Station Name,City,State,Latitude,Longitude,Operator,Connector Types,Charger Type,Power (kW)
Alpha Hub, Pune ,MH,18.52,73.85,OpA,CCS2,DC,50 kW
,Mumbai,MH,19.07,72.87,OpB,,AC,7.4
Zero Point,Nowhere,XX,0,73.0,OpC,Type2,,60 KW
"""
# Made-up catalogue rows: a repeated model (the later line wins) and a missing fast-charge speed.
BASE = """Brand,Model,AccelSec,TopSpeed_KmH,Range_Km,Efficiency_WhKm,FastCharge_KmH,RapidCharge,PowerTrain,PlugType,BodyStyle,Segment,Seats,PriceEuro
Volt ,Runner ,7.5,160,300,170,400,Yes,AWD,Type 2 CCS,SUV,D,5,40000
Volt ,Runner ,7.0,165,320,168,-,Yes,AWD,Type 2 CCS,SUV,D,5,42000
Amp,City,11.0,130,200,150,250,Yes,FWD,Type 2,Hatchback,B,4,25000
"""
OVERLAY = """Brand,Model,Range_Km,PowerTrain,RapidCharge,PlugType
Amp,City,,FWD,Yes,Type 2
Amp,Cité,210,FWD,Yes,Type 2
"""
# Made-up landed session lines with mixed timestamp forms.
SESSIONS = """sessionID,siteID,userID,stationID,connectionTime,disconnectTime,doneChargingTime,kWhDelivered,userInputs
a1,1,000000001,1-1-1-1,"Thu, 04 Jan 2024 06:15:12 GMT",2024-01-04T09:00:00Z,,5.5,
a2,1,,1-1-1-1,oops,2024-01-04 10:00:00,,3 kWh,
"""


def test_station_csv_round_trip(spark, tmp_path):
    path = tmp_path / "stations.csv"
    path.write_text(STATIONS)
    raw = read_stations_csv(spark, str(path))
    assert raw.count() == 3 and raw.select("id").distinct().count() == 3
    loaded = {r.city: r for r in loaded_stations(raw).collect()}
    assert set(loaded) == {"Pune", "Mumbai"}
    assert loaded["Pune"].power_kw == 50.0 and loaded["Pune"].connector_type == "CCS2"
    assert loaded["Mumbai"].station_name.startswith("Station-") and loaded["Mumbai"].connector_type == "CCS (DC Fast)"
    assert read_stations_csv(spark, str(path)).select("id").collect() == raw.select("id").collect()


def test_vehicle_csv_round_trip(spark, tmp_path):
    (tmp_path / "base.csv").write_text(BASE)
    (tmp_path / "overlay.csv").write_text(OVERLAY)
    base = read_vehicles_csv(spark, str(tmp_path / "base.csv"))
    overlay = read_vehicles_csv(spark, str(tmp_path / "overlay.csv"))
    assert [r.line_no for r in base.orderBy("line_no").collect()] == [1, 2, 3]
    latest = {(r.brand, r.model): r for r in vehicles.latest_vehicle_rows(base).collect()}
    assert latest[("Volt", "Runner")].range_km == 320 and latest[("Volt", "Runner")].fast_charge_kmh is None
    merged = {(r.brand, r.model): r for r in vehicles.merge_vehicle_catalogues(vehicles.latest_vehicle_rows(base), overlay).collect()}
    assert merged[("Amp", "City")].range_km == 200 and merged[("Amp", "City")].in_overlay
    assert merged[("Amp", "Cité")].range_km == 210 and merged[("Amp", "Cité")].accel_sec is None
