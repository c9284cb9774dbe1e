"""Schema definitions and keys shared by all jobs.

A *unit* is one station in one run. Level and rain are joined within a unit, and a failure drops
that unit's data. A *feed* is one metric of one station, and a *page* is one feed in one run.
"""

# Source metric names for water level (metres) and rain (millimetres).
LEVEL = "nivel"
RAIN = "chuva"
METRICS = (LEVEL, RAIN)

UNIT_KEY = ["run_id", "station_id"]
FEED_KEY = ["station_id", "metric"]
PAGE_KEY = ["run_id", "station_id", "metric"]
CELL_COLUMNS = ["code_text", "ts_text", "value_text"]
# Timestamp first: Spark sorts on an eight-byte key prefix, which most station names share.
READING_KEY = ["observed_at", "station_name"]
READING_COLUMNS = ["station_name", "observed_at", "level_m", "rain_mm"]
# Columns used to partition stored readings and sort them within each file.
MONTH = "observed_month"
DATE = "observed_date"
STATION_DAY_KEY = ["station_name", DATE]

# Maps reading columns to their names in the database table and CSV exports.
PUBLISHED_NAMES = {
    "station_name": "barragem",
    "observed_at": "Data e Hora",
    "level_m": "Nível (m)",
    "rain_mm": "Volume (mm)",
}

STATIONS = "station_id string, station_name string, station_order bigint"
COLLECTION_RUNS = "run_id bigint, as_of timestamp_ntz, landing string"
SOURCE_RESPONSES = "url string, http_status int, content_type string, body binary, transport_error string"
HTTP_EXCHANGES = (
    "url string, needs_login boolean, delay_ms int, http_status int, location string, "
    "content_type string, content_encoding string, body binary, transport_error string"
)
DAMAGED_PAGES = "run_id bigint, station_id string, metric string, html string"
RAW_PAGES = (
    "run_id bigint, station_id string, metric string, "
    "http_status int, html string, fetch_error string"
)
SERIES_ROWS = (
    "run_id bigint, station_id string, metric string, row_no bigint, "
    "code_text string, ts_text string, value_text string"
)
READINGS = (
    "station_name string, observed_at timestamp_ntz, level_m double, rain_mm double"
)
READING_REVIEWS = (
    "review_id bigint, station_name string, observed_at timestamp_ntz, faulty boolean"
)

INPUT_TABLES = {
    "stations": STATIONS,
    "collection_runs": COLLECTION_RUNS,
    "source_responses": SOURCE_RESPONSES,
    "http_exchanges": HTTP_EXCHANGES,
    "raw_pages": RAW_PAGES,
    "damaged_pages": DAMAGED_PAGES,
    "series_rows": SERIES_ROWS,
    "readings": READINGS,
    "reading_reviews": READING_REVIEWS,
}
