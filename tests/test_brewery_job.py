"""Tests for the brewery job stages: outputs, rejected input and idempotency."""

import datetime as dt

import pytest

from strata.plans.brewery import queries
from strata.plans.brewery.job import BreweryJob, write_landing
from strata.plans.brewery.listings import LISTINGS, clean_listings
from tests.support import assert_rows, list_data_files, create_df, rows, write_input

MONDAY = dt.date(2025, 3, 3)
TUESDAY = dt.date(2025, 3, 4)


def run(run_id, load_date, ids, announced=None):
    metadata = {
        "run_id": run_id,
        "load_date": load_date,
        "file_name": "page.json",
        "announced_total": announced or len(ids),
    }
    return [
        {
            "id": id_,
            "name": f"run  {run_id}",
            "country": "ERIN",
            "brewery_type": " Bar",
            **metadata,
        }
        for id_ in ids
    ]


RUNS = [
    *run(9, MONDAY, ["a", "b", None]),
    *run(2, TUESDAY, ["b", "c"]),
    *run(3, TUESDAY, ["a", None, None]),
    *run(4, TUESDAY, ["a", "z"], announced=3),
]


def test_failure_between_silver_writes_causes_no_data_loss_or_duplicates(
    spark, warehouse, tmp_path, caplog
):
    landing = str(tmp_path / "landing")
    write_landing(create_df(spark, LISTINGS.schema, RUNS), landing)
    job = BreweryJob(warehouse)
    job.run(landing, until=MONDAY)

    class InterruptedJob(BreweryJob):
        def upsert_current(self, batch):
            raise InterruptedError

    with pytest.raises(InterruptedError):
        InterruptedJob(warehouse).run_stage("silver", TUESDAY, landing)
    assert (job.history.read().count(), job.current.read().count()) == (5, 2)

    job.run(landing)
    assert rows(job.history.read(), "run_id", "id") == [
        (2, "b"),
        (2, "c"),
        (9, None),
        (9, "a"),
        (9, "b"),
    ]
    assert rows(job.current.read(), "id", "name") == [
        ("a", "Run 9"),
        ("b", "Run 2"),
        ("c", "Run 2"),
    ]
    assert rows(job.keyless.read(), "run_id") == [(9,)]
    assert rows(
        job.gold.read(), "country", "total", "bar", "micro", "dat_ref_carga"
    ) == [("Erin", 2, 2, 0, TUESDAY)]
    assert_rows(
        job.run_log(),
        [
            (9, MONDAY, 3, "loaded", 2, 0),
            (2, TUESDAY, 2, "loaded", 1, 1),
            (3, TUESDAY, 3, "duplicate_id", 0, 0),
            (4, TUESDAY, 2, "incomplete", 0, 0),
        ],
    )
    assert (
        "Refused brewery run 4 as incomplete: 2 rows landed, 3 announced" in caplog.text
    )


def test_late_arriving_runs_are_loaded_for_new_and_existing_dates(
    spark, warehouse, tmp_path
):
    landing = str(tmp_path / "landing")
    job = BreweryJob(warehouse)
    wednesday = dt.date(2025, 3, 5)
    thursday = dt.date(2025, 3, 6)
    write_landing(
        create_df(
            spark,
            LISTINGS.schema,
            run(1, MONDAY, ["a"]) + run(2, wednesday, ["a", "b", "c"]),
        ),
        landing,
    )
    job.run(landing)
    wednesday_files = list_data_files(f"{job.checks.location}/load_date={wednesday}")
    new_listings = (
        run(3, TUESDAY, ["a", "d"]) + run(4, MONDAY, ["e"]) + run(5, thursday, ["f"])
    )
    write_landing(create_df(spark, LISTINGS.schema, new_listings), landing)
    job.run(landing)

    assert rows(job.current.read(), "id", "run_id") == [
        ("a", 2),
        ("b", 2),
        ("c", 2),
        ("d", 3),
        ("e", 4),
        ("f", 5),
    ]
    assert job.history.read().count() == 8
    assert rows(job.run_log(), "run_id", "inserted") == [
        (1, 1),
        (2, 2),
        (3, 1),
        (4, 1),
        (5, 1),
    ]
    assert (
        wednesday_files
        and list_data_files(f"{job.checks.location}/load_date={wednesday}")
        == wednesday_files
    )
    job.run_stage("gold", TUESDAY)
    assert rows(job.gold.read(), "total", "dat_ref_carga") == [(2, TUESDAY)]


def test_malformed_page_is_rejected_without_affecting_other_runs(
    spark, warehouse, tmp_path
):
    landing = tmp_path / "landing"
    write_landing(
        create_df(spark, LISTINGS.schema, run(1, MONDAY, ["a", "b"])), str(landing)
    )
    # Simulate a truncated download.
    (landing / f"load_date={MONDAY}" / "broken.json").write_text('[{"id": "c", "run_')
    job = BreweryJob(warehouse)
    job.run_stage("silver", MONDAY, str(landing))
    assert rows(job.history.read(), "id") == [("a",), ("b",)]
    assert rows(job.checks.read(), "run_id", "outcome") == [
        (None, "incomplete"),
        (1, "loaded"),
    ]


def test_backfill_rebuilds_current_table_from_history(spark, warehouse):
    job = BreweryJob(warehouse)
    job.append_history(clean_listings(create_df(spark, LISTINGS.schema, RUNS[:5])))
    job.backfill()
    assert rows(job.current.read(), "id", "run_id") == [("a", 9), ("b", 2), ("c", 2)]


def test_date_without_runs_writes_no_rows(spark, warehouse, tmp_path):
    job = BreweryJob(warehouse)
    job.run(str(tmp_path / "landing"))
    job.run_stage("silver", MONDAY, str(tmp_path / "landing"))
    assert list_data_files(job.history.path) == set() and job.current.read().isEmpty()


def test_unknown_stage_is_rejected(warehouse):
    with pytest.raises(ValueError, match="Unknown stage"):
        BreweryJob(warehouse).run_stage("bronze", MONDAY)


def test_incomplete_run_is_reported_with_actual_and_expected_counts(
    spark, tmp_path, caplog
):
    report_df = queries.brewery_load_reconciliation(
        spark, write_input(tmp_path, LISTINGS, RUNS)
    )
    assert rows(report_df, "run_id", "complete") == [
        (2, True),
        (3, True),
        (4, False),
        (9, True),
    ]
    assert "Brewery run 4 is incomplete: 2 rows landed, 3 announced" in caplog.text


def test_duplicate_listings_are_grouped_transitively_by_phone_or_website(
    spark, tmp_path
):
    # The phone numbers and websites are synthetic.
    contacts = {
        "a": ("(555) 010-0001", None),
        "b": ("5550100001", "http://one.example"),
        "c": (None, " HTTP://ONE.example "),
        "short": ("123456", ""),
        "shorter": ("123456", " "),
        "site_like_a_phone": (None, "5550100001"),
    }
    listings = [
        {**row, "phone": contacts[row["id"]][0], "website_url": contacts[row["id"]][1]}
        for row in run(1, MONDAY, list(contacts))
    ]
    groups_df = queries.brewery_duplicate_groups(
        spark, write_input(tmp_path, LISTINGS, listings)
    )
    assert rows(groups_df) == [("a", "a", 3), ("b", "a", 3), ("c", "a", 3)]
