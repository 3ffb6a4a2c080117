"""Tests for validating landed JSON envelopes and parsing them into rows."""

import json

from strata.plans.bikes.feeds import (
    BIKE_FILES,
    BIKE_STATUS,
    BIKES,
    PRICING_PLANS,
    STATION_STATUS,
)
from strata.plans.catalog.endpoints import CATALOG, CATALOG_FILES
from strata.plans.drift import detect_field_drift
from tests.support import (
    assert_rows,
    make_bike_file,
    make_catalog_file,
    create_df,
    rows,
)

ENVELOPE = (
    '{"last_updated": 100, "data": {"bikes": [{"bike_id": "a"}, {"bike_id": "b"}]}}'
)
NOT_JSON = "not a JSON array of one envelope"
NO_STAMP = "no readable last_updated"

# Synthetic, deliberately malformed file bodies mapped to the expected rejection reason.
UNREADABLE_BODIES = {
    "": "empty file",
    " ": NOT_JSON,
    "null": NOT_JSON,
    "[]": NOT_JSON,
    "[1]": NOT_JSON,
    "<html>Bad gateway</html>": NOT_JSON,
    ENVELOPE: NOT_JSON,
    f"[{ENVELOPE}": NOT_JSON,
    f"[{ENVELOPE[:-20]}": NOT_JSON,
    f"[{ENVELOPE}] trailing": NOT_JSON,
    f"[{ENVELOPE}][{ENVELOPE}]": NOT_JSON,
    f"[{ENVELOPE}],[{ENVELOPE}]": NOT_JSON,
    f"[{ENVELOPE}]]": NOT_JSON,
    f"[{ENVELOPE}],[]]}} junk": NOT_JSON,
    f'[{ENVELOPE}],[{{"_seal": "0"}}]]}} junk': NOT_JSON,
    f'[]], "_files": [[], [{ENVELOPE}]': NOT_JSON,
    f"[{ENVELOPE}]".replace('"bike_id"', "1.5"): NOT_JSON,
    f"[{ENVELOPE}]".replace('"a"', "1.5.5"): NOT_JSON,
    f"[{ENVELOPE}, {ENVELOPE}]": NOT_JSON,
    f"[{ENVELOPE}, 5]": NOT_JSON,
    f"[{ENVELOPE},]": NOT_JSON,
    f"[[{ENVELOPE}]]": NOT_JSON,
    f"[{ENVELOPE}]".replace('"', "'"): NOT_JSON,
    f"[{ENVELOPE}]".replace('"a"', "NaN"): NOT_JSON,
    f"[{ENVELOPE}]".replace('"a"', "01"): NOT_JSON,
    '[{"error": "rate limited"}]': NO_STAMP,
    '[{"last_updated": 100.5}]': NO_STAMP,
    '[{"last_updated": [100]}]': NO_STAMP,
    '[{"data": {"last_updated": 100}}]': NO_STAMP,
}

# Unusual but readable file bodies mapped to the expected element count.
READABLE_BODIES = {
    f"\n [{ENVELOPE}]\r\n": 2,
    '[{"last_updated": " 100 "}]': 0,
    '[{"last_updated": 100, "data": null}]': 0,
    '[{"data": "down", "last_updated": 100}]': 0,
    '[{"data": {"bikes": null, "stations": [{}]}, "last_updated": 100}]': 0,
    '[{"data": {"bikes": [{"bike_id": "a"}, null, 7]}, "last_updated": 100}]': 3,
}


def create_bike_files_df(spark, *files):
    return create_df(spark, BIKE_FILES.schema, files)


def create_df_from_bodies(spark, bodies):
    return create_bike_files_df(
        spark,
        *(
            make_bike_file("bike_status", timestamp, None, body=body)
            for timestamp, body in enumerate(bodies)
        ),
    )


def test_malformed_files_are_rejected_with_reason_and_produce_no_rows(spark):
    files_df = create_df_from_bodies(spark, UNREADABLE_BODIES)
    assert dict(rows(BIKES.inspect(files_df), "body", "reason")) == UNREADABLE_BODIES
    assert BIKES.elements(files_df, BIKE_STATUS).isEmpty()


def test_unusual_files_are_still_readable(spark):
    inspected_df = BIKES.inspect(create_df_from_bodies(spark, READABLE_BODIES)).select(
        "body", "last_updated", "elements", "reason"
    )
    assert_rows(
        inspected_df,
        [
            (body, 100, element_count, None)
            for body, element_count in READABLE_BODIES.items()
        ],
    )


def test_type_mismatch_affects_only_the_invalid_value(spark):
    elements = [
        {"bike_id": 1, "rental_uris": "n/a", "lat": {"deg": 4}, "is_reserved": "TRUE"},
        "not an object",
        {"bike_id": "2", "rental_uris": {"ios": "i"}, "lat": "4.5", "is_reserved": 0},
    ]
    parsed_df = BIKES.elements(
        create_bike_files_df(spark, make_bike_file("bike_status", 100, elements)),
        BIKE_STATUS,
    )
    assert rows(
        parsed_df, "bike_id", "rental_uris", "lat", "is_reserved", "position"
    ) == [
        ("1", None, None, True, 0),
        ("2", "{null, i}", 4.5, False, 2),
    ]


def test_parses_station_flags_and_nested_arrays(spark):
    elements = [
        {
            "station_id": "a",
            "is_renting": True,
            "vehicle_types_available": [{"vehicle_type_id": "1", "count": 5}, {}],
        },
        {"station_id": "b", "is_renting": 0, "vehicle_types_available": []},
        {"station_id": "c", "is_renting": 2},
    ]
    parsed_df = BIKES.elements(
        create_bike_files_df(spark, make_bike_file("station_status", 100, elements)),
        STATION_STATUS,
    )
    assert rows(parsed_df, "station_id", "is_renting", "vehicle_types_available") == [
        ("a", 1, "[{5, 1}, {null, null}]"),
        ("b", 0, "[]"),
        ("c", None, None),
    ]


def test_preserves_rate_formatting_and_string_contents(spark):
    plan = {
        "plan_id": "p",
        "description": '{"rate": 0.50}',
        "per_min_pricing": [{"start": 0, "rate": "RATE"}],
    }
    file = make_bike_file("system_pricing_plan", 100, [plan])
    parsed_df = BIKES.elements(
        create_bike_files_df(
            spark, {**file, "body": file["body"].replace('"RATE"', "0.50")}
        ),
        PRICING_PLANS,
    )
    assert rows(parsed_df, "description", "per_min_pricing") == [
        ('{"rate": 0.50}', "[{null, 0.50, 0}]")
    ]


def test_preserves_numeric_literals_in_string_fields(spark):
    literals = ["1.10", "1.1", "13.50", "12345678.5", "1e3", "-0"]
    elements_json = ", ".join(
        f'{{"vehicle_type_id": "say \\"1.50\\", \\\\", "bike_id" : {literal} }}'
        for literal in literals
    )
    files_df = create_df_from_bodies(
        spark,
        [
            f'[{{"last_updated": 100, "version": 2.10, "data": {{"bikes": [{elements_json}]}}}}]'
        ],
    )
    assert rows(BIKES.parse(files_df), "version") == [("2.10",)]
    parsed_df = BIKES.elements(files_df, BIKE_STATUS).select(
        "bike_id", "vehicle_type_id"
    )
    assert_rows(parsed_df, [(literal, 'say "1.50", \\') for literal in literals])


def test_catalog_parsing_preserves_long_text_and_link_order(spark):
    description = "long \N{SNOWMAN} line\n" * 50_000
    film = {
        "id": "f",
        "description": description,
        "people": ["b", "a", "b", None],
        "species": [],
    }
    files_df = create_df(
        spark, CATALOG_FILES.schema, [make_catalog_file("films", 100.25, [film])]
    )
    assert json.loads(files_df.first().body)[0]["data"] == [film]
    parsed_df = CATALOG.elements(files_df, CATALOG.feed("films"))
    assert rows(
        parsed_df, "description", "people", "species", "vehicles", "last_updated"
    ) == [(description, ["b", "a", "b", None], [], None, 100.25)]


def test_schema_drift_counts_empty_elements_and_deduplicates_files(spark):
    older_file = make_bike_file(
        "bike_status", 100, [{"bike_id": "a"}, {"bike_id": None}]
    )
    newer_file = make_bike_file(
        "bike_status", 200, [{"bike_id": "a", "Bike_ID": {"nested": 1}}]
    )
    unknown_feed_file = make_bike_file("alerts", 1, [{"x": 1}])
    files_df = create_bike_files_df(
        spark,
        make_bike_file("bike_status", 50, [{}]),
        older_file,
        older_file,
        newer_file,
        unknown_feed_file,
    )
    assert_rows(
        detect_field_drift(BIKES, files_df),
        [
            ("bike_status", "bike_id", 3, 1, 1, 100, 200, False),
            ("bike_status", "Bike_ID", 1, 0, 3, 200, 200, True),
        ],
    )
