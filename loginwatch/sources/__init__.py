"""Readers and writers for the detector's tables, files and topics."""

from loginwatch.sources.tables import (
    LOGIN_MESSAGES,
    LOGIN_ARCHIVE,
    USER_PROFILES,
    IP_LOCATIONS,
    GEO_RANGES,
    CITY_POPULATION,
    SESSION_SNAPSHOT,
    read_table,
    table_path,
)
from loginwatch.sources.files import (
    read_cities_csv,
    read_geo_csv,
    read_geo_ranges_csv,
    read_profiles_csv,
    read_records,
    write_lookup_csv,
    write_records,
    write_table,
)
from loginwatch.sources.materialize import materialize

__all__ = [
    "LOGIN_MESSAGES",
    "LOGIN_ARCHIVE",
    "USER_PROFILES",
    "IP_LOCATIONS",
    "GEO_RANGES",
    "CITY_POPULATION",
    "SESSION_SNAPSHOT",
    "read_table",
    "table_path",
    "read_cities_csv",
    "read_geo_csv",
    "read_geo_ranges_csv",
    "read_profiles_csv",
    "read_records",
    "write_lookup_csv",
    "write_records",
    "write_table",
    "materialize",
]
