"""Test data builders and assertion helpers."""

import csv
import itertools
import json
import math
from contextlib import contextmanager
from datetime import datetime
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curbline.sources.tables import TABLE_SCHEMAS

THEFT = {"primary_type": "THEFT", "description": "RETAIL"}
ROBBERY = {"primary_type": "ROBBERY", "description": "NO WEAPON"}
ARMED_ROBBERY = {"primary_type": "ROBBERY", "description": "ARMED: HANDGUN"}
GUN_POSSESSION = {
    "primary_type": "WEAPONS VIOLATION",
    "description": "UNLAWFUL POSS OF HANDGUN",
}


def position(east_m, north_m):
    """Convert an offset in meters from the synthetic town center to an approximate [longitude, latitude]."""
    return [round(-87.5 + east_m / 85_400, 9), round(40.0 + north_m / 111_000, 9)]


def location_at(east_m, north_m):
    return dict(zip(("longitude", "latitude"), position(east_m, north_m)))


def to_datetime(value):
    return datetime.fromisoformat(value) if isinstance(value, str) else value


def make_incident(
    incident_id, date="2020-05-05T12:00", updated_on="2026-06-01T03:00", **overrides
):
    """Build an incident row, by default a theft ten meters from `make_street(1)` in community area 1."""
    defaults = {
        "case_number": f"C{incident_id}",
        **THEFT,
        "arrest": False,
        "domestic": False,
    }
    defaults |= {
        "block": "001XX N MAIN ST",
        "beat": 101,
        "district": 1,
        "community_area": 1,
        **location_at(50, 10),
    }
    return {
        "incident_id": incident_id,
        "date": to_datetime(date),
        "updated_on": to_datetime(updated_on),
        **defaults,
        **overrides,
    }


def update(update_id, incident_id, updated_on="2026-07-01T03:00", **overrides):
    return {
        "update_id": update_id,
        "withdrawn": False,
        **make_incident(incident_id, updated_on=updated_on, **overrides),
    }


def make_withdrawal(update_id, incident_id, updated_on="2026-07-01T03:00"):
    return {
        "update_id": update_id,
        "withdrawn": True,
        "incident_id": incident_id,
        "updated_on": to_datetime(updated_on),
    }


def linestring_geojson(*vertices):
    return json.dumps(
        {
            "type": "LineString",
            "coordinates": [position(*vertex) for vertex in vertices],
        }
    )


def make_street(street_id, *vertices, **overrides):
    defaults = {
        "trans_id": str(street_id),
        "pre_dir": "N",
        "logiclf": "100",
        "street_nam": "MAIN",
        "street_typ": "ST",
    }
    return {
        "street_id": street_id,
        "geometry": linestring_geojson(*(vertices or [(0, 0), (100, 0)])),
        **defaults,
        **overrides,
    }


def make_box_ring(west, south, east, north):
    return [(west, south), (east, south), (east, north), (west, north), (west, south)]


def make_multipolygon(*polygons):
    coordinates = [
        [[position(*vertex) for vertex in ring] for ring in polygon]
        for polygon in polygons
    ]
    return {"type": "MultiPolygon", "coordinates": coordinates}


def make_community(area_id, *polygons, **overrides):
    geometry = json.dumps(
        make_multipolygon(*(polygons or [[make_box_ring(0, 0, 100, 100)]]))
    )
    defaults = {
        "area_num_1": str(area_id),
        "community": f"AREA {area_id}",
        "geometry": geometry,
    }
    return {"area_id": area_id, **defaults, **overrides}


def _to_arrow_table(schema, rows):
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, schema, rows):
    """Create a DataFrame from dicts or tuples. `schema` is a source table name or a DDL string."""
    schema = TABLE_SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_rows(path, table_name, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(TABLE_SCHEMAS[table_name], rows), path)


def write_tables(folder, **tables):
    """Write every source table to `folder` as Parquet. Tables that are not provided are written empty."""
    for name in TABLE_SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def write_csv(path, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="") as file:
        writer = csv.DictWriter(file, list(rows[0]))
        writer.writeheader()
        writer.writerows(rows)


def write_geojson(path, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    features = [
        {"geometry": json.loads(row.pop("geometry")), "properties": row} for row in rows
    ]
    path.write_text(json.dumps({"type": "FeatureCollection", "features": features}))


def _sort_rows(rows):
    """Sort rows by their non-float values first, so that floating-point error cannot change the order."""

    def sort_key(row):
        non_float_key = [
            (0,) if value is None or isinstance(value, float) else (1, value)
            for value in row
        ]
        return non_float_key, [
            value if isinstance(value, float) else -math.inf for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _arrow_to_rows(table):
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def collect_rows(df, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting only `columns`."""
    return _arrow_to_rows((df.select(*columns) if columns else df).toArrow())


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-6)
    return actual == expected


def assert_rows_equal(df, expected):
    """Assert that `df` matches `expected` (a DataFrame or list of tuples), ignoring row order and rounding error."""
    actual = collect_rows(df)
    expected = (
        _sort_rows(expected)
        if isinstance(expected, list)
        else collect_rows(expected, *df.columns)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row)
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def run_sql(data_dir, sql):
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(sql).to_arrow_table()


def collect_sql_rows(data_dir, sql):
    return _arrow_to_rows(run_sql(data_dir, sql))


def assert_matches_sql(df, data_dir, sql):
    expected = run_sql(data_dir, sql)
    actual_schema = to_arrow_schema(df.schema)
    assert (actual_schema.names, actual_schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_rows_equal(df, _arrow_to_rows(expected))


@contextmanager
def session_settings(spark, values):
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class Stop(Exception):
    """Raised to simulate a crash."""


def fail_after_calls(target, name, after_calls=0):
    """Return a patch that lets a function or method run `after_calls` times, then raises `Stop` on later calls."""
    original = getattr(target, name)
    call_counter = itertools.count()

    def wrapper(*args, **kwargs):
        if next(call_counter) >= after_calls:
            raise Stop
        return original(*args, **kwargs)

    return mock.patch.object(target, name, wrapper)
