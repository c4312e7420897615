"""Jobs that SQL can state, compared with their reference SQL run by DuckDB."""

import math

import duckdb
import pytest

from loginwatch.plans import detection, lookups

TABLES = ["login_messages", "login_archive", "user_profiles", "ip_locations", "geo_ranges",
          "city_population", "session_snapshot"]

CASES = {
    "top_cities": (lookups.top_cities, lookups.TOP_CITIES_SQL),
    "country_geo_rows": (lookups.country_geo_rows, lookups.COUNTRY_GEO_ROWS_SQL),
    "restrict_to_cities": (lookups.restrict_to_cities, lookups.RESTRICT_TO_CITIES_SQL),
    "cap_per_city": (lookups.cap_per_city, lookups.CAP_PER_CITY_SQL),
    "prepare_geo_lookup": (lookups.prepare_geo_lookup, lookups.PREPARE_GEO_LOOKUP_SQL),
    "distinct_cities": (lookups.distinct_cities, lookups.DISTINCT_CITIES_SQL),
    "duplicate_profiles": (lookups.duplicate_profiles, lookups.DUPLICATE_PROFILES_SQL),
    "read_profiles": (lookups.read_profiles, lookups.READ_PROFILES_SQL),
    "trusted_endpoints": (lookups.trusted_endpoints, lookups.TRUSTED_ENDPOINTS_SQL),
    "expire_sessions": (detection.expire_sessions, detection.EXPIRE_SESSIONS_SQL),
    "archive_rejects": (detection.archive_rejects, detection.ARCHIVE_REJECTS_SQL),
}


def _norm(value):
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    job, sql = CASES[name]
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    want = _rows(con.execute(sql).fetchall())
    df = job(spark, data_dir)
    got = _rows(tuple(r) for r in df.collect())
    assert got == want
