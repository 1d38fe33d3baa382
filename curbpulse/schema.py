"""Column names and declared schemas of the trip and demand tables."""

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
PASSENGERS = "passenger_count"
VENDOR = "vendorid"
DISTANCE = "trip_distance"
FARE = "fare_amount"
PICKUP_ZONE = "pulocationid"
ZONE = "locationid"

SOURCE_FILE = "source_file"
ROW_SEQ = "row_seq"
SERIES = "series_id"
LINE_SEQ = "line_seq"

TIMESTAMP = "timestamp"
PASSENGER_DEMAND = "passenger_demand"
TAXI_DEMAND = "taxi_demand"
MEASURES = (PASSENGER_DEMAND, TAXI_DEMAND)

# Maps the raw column names that hourly totals inherit from the trip data to their measure names.
RAW_MEASURE_NAMES = {"passenger_count": PASSENGER_DEMAND, "VendorID": TAXI_DEMAND}

# Trips are sorted by pickup time, with arrival order as the tiebreaker.
TRIP_ORDER = (PICKUP, ROW_SEQ)

TRIP_FIELD_TYPES = {
    VENDOR: "bigint",
    PICKUP: "timestamp_ntz",
    DROPOFF: "timestamp_ntz",
    PASSENGERS: "double",
    DISTANCE: "double",
    "ratecodeid": "double",
    "store_and_fwd_flag": "string",
    PICKUP_ZONE: "bigint",
    "dolocationid": "bigint",
    "payment_type": "bigint",
    FARE: "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
    "airport_fee": "double",
    "cbd_congestion_fee": "double",
}
TRIP_FIELDS = tuple(TRIP_FIELD_TYPES)

TRIP_FIELDS_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in TRIP_FIELD_TYPES.items()
)
TRIPS_SCHEMA = f"{ROW_SEQ} bigint, {SOURCE_FILE} string, {TRIP_FIELDS_SCHEMA}"
MEASURES_SCHEMA = f"{PASSENGER_DEMAND} bigint, {TAXI_DEMAND} bigint"
HOURLY_SCHEMA = f"{PICKUP} timestamp_ntz, {MEASURES_SCHEMA}"
SERIES_SCHEMA = f"{SERIES} bigint, {HOURLY_SCHEMA}"
LINES_SCHEMA = f"{LINE_SEQ} bigint, {SERIES} bigint, {PICKUP} string, {MEASURES_SCHEMA}"
