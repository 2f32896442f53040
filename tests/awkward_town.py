"""Synthetic edge-case dataset for a small town, including deliberately malformed geometries and CSV records.

Covers nulls and empty strings, duplicate keys, a junction of twenty streets, a hot spot of distinct points, a heavily
skewed case number, a missing year, and timestamps inside a daylight saving time gap.
"""

import json
import math
import random
from datetime import datetime, timedelta

from tests.helpers import (
    location_at,
    make_box_ring,
    make_community,
    make_incident,
    linestring_geojson,
    make_multipolygon,
    position,
    make_street,
    update,
    make_withdrawal,
)

OFFENSES = [
    ("ROBBERY", "ARMED: HANDGUN"),
    ("ROBBERY", None),
    ("HOMICIDE", "FIRST DEGREE"),
    ("ASSAULT", "AGGRAVATED: OTHER FIREARM"),
    ("ASSAULT", "Non-Aggravated, gun shown"),
    (" assault ", "aggravated"),
    ("BATTERY", "DOMESTIC BATTERY SIMPLE"),
    ("CRIM SEXUAL ASSAULT", ""),
    ("CRIMINAL SEXUAL ASSAULT", "OTHER"),
    ("WEAPONS VIOLATION", "UNLAWFUL POSS OF HANDGUN"),
    ("OTHER OFFENSE", 'Gun offender:\n"duty" to register, é'),
    ("NARCOTICS", "POSS: CANNABIS 30GMS OR LESS"),
    ("THEFT", "FROM CONDOMINIUM " + "x" * 12_000 + " gun"),
    ("BURGLARY", "FORCIBLE ENTRY"),
    (None, "firearm found"),
    ("", None),
]
MALFORMED_LINE_GEOMETRIES = [
    None,
    "",
    "not json",
    linestring_geojson((0, 5), (50, 5))[:-9],
    linestring_geojson((0, 5), (50, 5)) + " trailing",
    linestring_geojson((0, 5), (50, 5)) + "}",
    f"[{linestring_geojson((0, 5), (50, 5))}]",
    linestring_geojson((0, 5)),
    '{"type":"MultiLineString","coordinates":[]}',
    '{"type":"MultiLineString","coordinates":[[]]}',
    '{"type":"MultiLineString","coordinates":[[-87.5,40],[-87.4,40]]}',
    '{"type":"LineString","coordinates":[[-87.5,40],[0,0]]}',
    '{"type":"LineString","coordinates":[[-87.5,40],[-87.4]]}',
    '{"type":"LineString","coordinates":[[-87.5,40],[-87.4,null]]}',
    '{"type":"LineString","coordinates":null}',
    '{"type":"Point","coordinates":[-87.5,40]}',
]
BAD_LOCATIONS = [
    (None, None),
    (None, 40.0),
    (math.nan, 40.0),
    (0.0, 0.0),
    (40.0, -87.5),
    (-91.686565684, 36.619446395),
]
BLOCKS = [
    "MAIN ST",
    " 001xx  n main st",
    "1XX N MAIN ST",
    "000XX N OLD MILL ST",
    "012XX N MAIN ST",
    "XX N MAIN ST",
]
CHARGES = [
    " | ",
    "Théft",
    "théft | THÉFT|  Fleeing\nofficer ",
    '| Fleeing\nofficer | a,"b"\\',
    "one\r\ntwo\r",
]
DST_GAP_TIME = datetime(2020, 3, 8, 2, 30)

CSV_FILES = {
    "incidents_2019_0000.csv": [
        "incident_id,date,description,arrest,beat,latitude,location",
        '1,2019-03-10T02:30:00.000," padded, ""quoted""\nsecond line \\",TRUE,0101,40.5,"\n(1, 2)"',
        "1,2019-03-10T02:30:00.000,repeated é 目,false,,,",
        '2,2020-01-01T00:00:00.000,"",False,-3,1e1,misfiled',
        "3,2013-12-31T23:59:59.999,too early,,,,",
        "4,2027-01-01T00:00:00.000,too late,,,,",
        "5,2019-02-30T00:00:00.000,no such day,,,,",
        "6,2019-02-01T00:00:00Z,zoned,,,,",
        "7,2019-02-01T00:00:00.000,,yes,,,",
        "8,2019-02-01T00:00:00.000,,,99999999999,,",
        "9,2019-02-01T00:00:00.000,,,,40d,",
        ",2019-02-01T00:00:00.000,no id,maybe,,,",
        "10,,no date,,,,",
        "11,2019-02-01T00:00:00.000,one field short,,,",
        "12,2019-02-01T00:00:00.000,one field over,,,,,",
    ],
    "odd name+[1]%20 20190.csv": [
        '"date","desk_code","incident_id","year"',
        '"2026-12-31T23:59:59.999999",#x,"13",1999',
        "2026-06-01T00:00:00,,14,unknown",
    ],
    "incidents_2021_0000.csv": ["incident_id,date"],
    "keyless.csv": ["case_number,block,Block,,_note", "C1,001XX N MAIN ST,,,"],
}


def _streets(rng):
    grid_points = [
        (east, north) for east in range(0, 500, 100) for north in range(0, 400, 100)
    ]
    polylines = [[(e, n), (e + 100, n)] for e, n in grid_points]
    polylines += [[(e, n), (e + 7, n + 40), (e, n + 100)] for e, n in grid_points]
    polylines += [
        [(1000, 0), (1000 + 80 * math.cos(k / 3.2), 80 * math.sin(k / 3.2))]
        for k in range(20)
    ]
    polylines += 18 * [[(1000, 0), (1000, -300)]]
    polylines += [
        [(700, 700), (700, 700)],
        [(-9000, 3000), (9000, 14000)],
        [(600, 500), (650, 500), (600, 500)],
    ]
    geometries = [
        linestring_geojson(*polyline) for polyline in polylines
    ] + MALFORMED_LINE_GEOMETRIES
    multiline_coords = [
        [[*position(500, 0), 3.5], [*position(560, 0), 1]],
        [position(940, -300), position(1000, -300)],
    ]
    geometries.append(
        json.dumps(
            {"coordinates": multiline_coords, "type": "MultiLineString"}, indent=1
        )
    )
    return [
        make_street(
            street_id,
            geometry=geometry,
            trans_id=rng.choice(
                [None, "", ' a,"b"\n', "7", "007", *6 * [str(street_id * 13)]]
            ),
            pre_dir=rng.choice(["N", "N", " n ", None, ""]),
            logiclf=rng.choice(["100", "0199", " 150 ", "5", "1200", "1x", None]),
            street_nam=rng.choice(["MAIN", "old  mill", None]),
        )
        for street_id, geometry in zip(
            rng.sample(range(-50, 500), len(geometries)), geometries
        )
    ]


def _communities():
    rings = make_multipolygon([make_box_ring(300, 0, 500, 400)[::-1]])["coordinates"][0]
    single_polygon = json.dumps({"type": "Polygon", "coordinates": rings})
    return [
        make_community(
            1,
            [make_box_ring(0, 0, 300, 400), make_box_ring(100, 100, 200, 200)],
            [make_box_ring(900, -100, 1100, 100)],
        ),
        make_community(
            2, area_num_1="2.0", community="O'HÉ, LOWER", geometry=single_polygon
        ),
        make_community(3, [make_box_ring(100, 100, 200, 200)], community=None),
        make_community(4, [make_box_ring(250, 250, 450, 450)[:-1]], area_num_1="2"),
        make_community(5, community="AREA 1", geometry=None),
        make_community(
            6, area_num_1="6.5", geometry='{"type":"Polygon","coordinates":[[[-87.5,'
        ),
        make_community(
            7,
            area_num_1="seven",
            community="",
            geometry=linestring_geojson((0, 0), (100, 100)),
        ),
        make_community(8, geometry='{"type":"MultiPolygon","coordinates":[]}'),
        make_community(
            9, [make_box_ring(-40_000, -40_000, 40_000, 50)], community="AREA 1"
        ),
    ]


def _make_beats():
    def make_feature(properties, *polygons):
        return json.dumps(
            {
                "type": "Feature",
                "properties": properties,
                "geometry": make_multipolygon(*polygons),
            }
        )

    features = [
        make_feature(
            {"beat_num": "0101", "district": "01", "é": None, "Z": 5},
            [make_box_ring(0, 0, 500, 200)],
        ),
        make_feature(
            {"beat_num": "0102", "district": None}, [make_box_ring(0, 200, 500, 400)]
        ),
        make_feature(
            {"beat_num": "0101"}, [[(900, -100), (1100, -100), (1000, 0), (900, -100)]]
        ),
        make_feature({"beat_num": "north"}, [make_box_ring(50, 50, 150, 350)]),
        make_feature({}),
        make_feature(None, [make_box_ring(0, 0, 100, 100)]),
        '{"type":"Feature","id":"own","properties":{"beat_num":"0103"},"geometry":null}',
        '{"type":"Feature","properties":{"beat_num":"0104"},"geometry":{"type":"Poly',
        "{}",
    ]
    return [
        {"beat_id": beat_id, "feature": text} for beat_id, text in enumerate(features)
    ]


def _random_date(rng):
    offset = timedelta(
        days=rng.choice([-14, -3, 0, 1, 3, 14, 30]),
        microseconds=rng.choice([-1, 0, 0, 1]),
    )
    year = rng.choice([2014, 2015, 2016, 2017, 2019, 2020, 2023])
    typical_date = datetime(
        year,
        rng.choice([1, 1, 3, 12]),
        rng.randint(1, 28),
        rng.randrange(24),
        rng.randrange(60),
    )
    edge_case_date = rng.choice(
        [
            None,
            datetime(2013, 12, 31, 23, 59, 59),
            datetime(2014, 1, 1),
            datetime(2027, 1, 1),
        ]
    )
    return rng.choices(
        [DST_GAP_TIME + offset, typical_date, edge_case_date], [30, 64, 6]
    )[0]


def _random_location(rng):
    choices = {
        "hot spot": location_at(rng.uniform(190, 260), rng.uniform(195, 225)),
        "hot point": location_at(40, 6),
        "corner": location_at(
            *rng.choice(
                [(100, 100), (200, 100), (300, 200), (0, 0), (1000, 0), (700, 700)]
            )
        ),
        "in town": location_at(rng.uniform(-50, 1100), rng.uniform(-100, 450)),
        "remote": location_at(
            rng.uniform(-70_000, 70_000), rng.uniform(-70_000, 70_000)
        ),
        "bad": dict(zip(("longitude", "latitude"), rng.choice(BAD_LOCATIONS))),
    }
    return rng.choices(list(choices.values()), [33, 14, 10, 30, 5, 8])[0]


def _random_case_number(rng):
    return rng.choice(
        [None, "", "  ", "HOT", " hot ", "HOT", *6 * [f"c{rng.randrange(300)}"]]
    )


def _fields(rng):
    return {
        "date": _random_date(rng),
        "case_number": _random_case_number(rng),
        "block": rng.choice([None, "", *BLOCKS]),
        **dict(zip(("primary_type", "description"), rng.choice(OFFENSES))),
        "arrest": rng.choice([True, True, False, False, None]),
        "domestic": rng.choice([True, False, None]),
        "beat": rng.choice([101, 101, 102, None]),
        "district": rng.choice([1, 1, 1, 2, -3, None]),
        "ward": rng.choice([5, 6, None]),
        "community_area": rng.choice([1, 1, 1, 2, 2, 3, 5, 6, 8, 9, 0, None]),
        "year": rng.choice([1999, None]),
        **_random_location(rng),
    }


def _make_updates(rng, incidents):
    timestamps = [
        "2026-05-01T03:00",
        "2026-06-01T03:00",
        "2026-07-01T03:00",
        "2026-07-02T03:00",
    ]
    existing_ids = [row["incident_id"] for row in incidents]
    updates = []
    for update_id in range(240):
        incident_id = rng.choice(
            [existing_ids[0], rng.choice(existing_ids), rng.randrange(5000, 5030)]
        )
        if rng.random() < 0.2:
            updates.append(
                make_withdrawal(update_id, incident_id, rng.choice(timestamps))
            )
        else:
            updates.append(
                update(update_id, incident_id, rng.choice(timestamps), **_fields(rng))
            )
    resend_fields = {"withdrawn": False, "updated_on": datetime(2026, 7, 9)}
    updates += [
        {**row, **resend_fields, "update_id": 300 + i}
        for i, row in enumerate(incidents[1:40])
    ]
    updates.append(
        update(
            400,
            6000,
            date="2025-08-01T00:00",
            primary_type="HOMICIDE",
            **location_at(1000, 0),
        )
    )
    return rng.sample(updates, len(updates)) + updates[:20]


def _make_arrests(rng):
    arrests = [
        {
            "arrest_id": arrest_id,
            "case_number": _random_case_number(rng),
            "arrest_date": _random_date(rng),
            "charge_type": rng.choice(["F", "f", "M", "", None]),
            "charges": rng.choice([None, "", *CHARGES]),
        }
        for arrest_id in range(250)
    ]
    return arrests + arrests[:25]


def _make_street_edits(rng, streets):
    edits = []
    for edit_id in rng.sample(range(100), 24):
        street = rng.choice([*streets[:45], make_street(900), make_street(901)])
        start = (rng.uniform(0, 500), rng.uniform(0, 400))
        change = rng.choice(
            [
                {"trans_id": None},
                {"trans_id": "new"},
                {"geometry": None},
                {"geometry": linestring_geojson(start, (230, 210))},
            ]
        )
        edits.append(
            {"edit_id": edit_id, "withdrawn": rng.random() < 0.25, **street, **change}
        )
    return [
        *edits,
        {
            "edit_id": 200,
            "withdrawn": False,
            **make_street(902, (30_000, -30_000), (30_100, -30_000)),
        },
    ]


def tables():
    rng = random.Random(7)
    streets = _streets(rng)
    publish_times = ["2013-01-01T00:00", "2020-04-01T03:00", "2026-06-01T03:00"]
    ids = rng.sample(range(-100, 4000), 900)
    incidents = [
        make_incident(n, updated_on=rng.choice(publish_times), **_fields(rng))
        for n in ids
    ]
    records = [
        (file_name, index, text)
        for file_name, texts in CSV_FILES.items()
        for index, text in enumerate(texts)
    ]
    return {
        "incidents": incidents,
        "incident_updates": _make_updates(rng, incidents),
        "incident_csv": [
            (record_id, *record) for record_id, record in enumerate(reversed(records))
        ],
        "arrests": _make_arrests(rng),
        "streets": streets,
        "street_edits": _make_street_edits(rng, streets),
        "communities": _communities(),
        "beats": _make_beats(),
    }
