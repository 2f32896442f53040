"""Explicit schemas for the source tables. Schema inference is never used."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DOUBLE = DoubleType()
ID = LongType()
INT = IntegerType()
TEXT = StringType()
TIME = TimestampNTZType()

STREET_PROPERTIES = ("trans_id", "pre_dir", "logiclf", "street_nam", "street_typ")


def build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


INCIDENTS = build_schema(
    incident_id=ID,
    case_number=TEXT,
    date=TIME,
    block=TEXT,
    primary_type=TEXT,
    description=TEXT,
    location_description=TEXT,
    arrest=BOOLEAN,
    domestic=BOOLEAN,
    beat=INT,
    district=INT,
    ward=INT,
    community_area=INT,
    year=INT,
    updated_on=TIME,
    latitude=DOUBLE,
    longitude=DOUBLE,
)
INCIDENT_UPDATES = StructType(
    [*build_schema(update_id=ID, withdrawn=BOOLEAN), *INCIDENTS]
)
CSV_RECORDS = build_schema(record_id=ID, file_name=TEXT, record_no=INT, csv_text=TEXT)
ARRESTS = build_schema(
    arrest_id=ID, case_number=TEXT, arrest_date=TIME, charge_type=TEXT, charges=TEXT
)
STREETS = build_schema(
    street_id=ID, **dict.fromkeys(STREET_PROPERTIES, TEXT), geometry=TEXT
)
STREET_EDITS = StructType([*build_schema(edit_id=ID, withdrawn=BOOLEAN), *STREETS])
COMMUNITIES = build_schema(area_id=ID, area_num_1=TEXT, community=TEXT, geometry=TEXT)
BEATS = build_schema(beat_id=ID, feature=TEXT)
