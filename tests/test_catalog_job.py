"""Tests for the catalog job stages: outputs, rejected input and idempotency."""

import pytest

from strata.plans.catalog import links
from strata.plans.catalog.endpoints import CATALOG, CATALOG_FILES, FILM_SCORES
from strata.plans.catalog.job import CatalogJob
from tests.support import (
    assert_rows,
    make_catalog_file,
    list_data_files,
    create_df,
    rows,
)

PEOPLE_FEED = CATALOG.feed("people")


@pytest.fixture
def job(warehouse):
    return CatalogJob(warehouse)


def create_landed_df(spark, *files):
    return create_df(spark, CATALOG_FILES.schema, files)


def make_people_file(timestamp, *ids):
    return make_catalog_file(
        "people", timestamp, [{"id": id_, "name": f"at {timestamp}"} for id_ in ids]
    )


def test_upsert_is_idempotent_except_for_processed_at(spark, job, caplog):
    files_df = create_landed_df(
        spark,
        make_people_file(100.5, "a", "b"),
        make_people_file(200.5, "b", "c"),
        make_people_file(300.5, "a", "a", None),
    )
    first_rows = rows(
        job.backfill_silver(PEOPLE_FEED, files_df).read(), "id", "name", "processed_at"
    )
    second_rows = rows(
        job.backfill_silver(PEOPLE_FEED, files_df).read(), "id", "name", "processed_at"
    )
    assert [row[:2] for row in first_rows] == [
        ("a", "at 100.5"),
        ("b", "at 200.5"),
        ("c", "at 200.5"),
    ]
    assert all(
        old[:2] == new[:2] and old[2] < new[2]
        for old, new in zip(first_rows, second_rows, strict=True)
    )
    assert "Refused the people snapshot 300.5" in caplog.text


def test_bronze_is_partitioned_by_envelope_type_and_exposes_payload(spark, job):
    [bronze_table] = job.load_bronze(
        create_landed_df(
            spark,
            {**make_catalog_file("movie", 1, [{"id": "a"}]), "endpoint": "people"},
        ),
        PEOPLE_FEED,
    )
    assert list_data_files(f"{bronze_table.location}/type=movie")
    assert rows(bronze_table.read().select("endpoint", "type", "data.id")) == [
        ("people", "movie", ["a"])
    ]


def test_configured_table_is_upserted_on_composite_key_with_renamed_fields(
    spark, warehouse
):
    def make_films_file(timestamp, *scores):
        return make_catalog_file(
            "films",
            timestamp,
            [
                {"id": "f", "rt_score": score, "Age Rating": timestamp}
                for score in scores
            ],
        )

    job = CatalogJob(warehouse, [FILM_SCORES])
    for run_id, file in enumerate(
        [
            make_films_file(1, "80", "90"),
            make_films_file(2, "90", None),
            make_films_file(2, "90", None),
        ]
    ):
        for stage in ("bronze", "silver"):
            job.run_stage(stage, "films", create_landed_df(spark, file), run_id)
    silver_df = job.silver(FILM_SCORES).read()
    assert rows(silver_df, "score", "age_rating", "version") == [
        (None, "2", 1),
        ("80", "1", 1),
        ("90", "2", 1),
    ]
    assert not {"type", "ttl", "rt_score"} & set(silver_df.columns)


def test_broken_links_are_detected_in_stored_tables(spark, job):
    entries = [
        {"id": "a", "url": "here", "films": ["here"]},
        {"id": "b", "pilot": "gone"},
    ]
    job.run(
        create_landed_df(
            spark, *(make_catalog_file(name, 1, entries) for name in CATALOG.names)
        ),
        1,
    )
    assert rows(links.find_broken_links(job.entries())) == [
        ("vehicles", "b", "pilot", "gone", "dangling")
    ]


def test_resumed_run_is_logged_like_uninterrupted_run(spark, job):
    # Simulate a truncated download.
    truncated_file = make_catalog_file("people", 150, [], body="[\n    {")
    job.run(
        create_landed_df(
            spark,
            make_people_file(100, "a", "b"),
            truncated_file,
            make_catalog_file("songs", 100, []),
        ),
        job.next_run(),
    )
    second_batch_df = create_landed_df(
        spark, make_people_file(200, "b", "c", "d"), make_people_file(100, "a", "b")
    )
    for stage in ("bronze", "silver"):
        job.run_stage(stage, "people", second_batch_df, run=job.next_run())
    job.run(second_batch_df, job.next_run())
    assert_rows(
        job.run_log.read().filter("endpoint = 'people'"),
        [("people", 1, 1, 2, 0, 2), ("people", 2, 2, 2, 1, 4)],
    )
    assert job.run_log.read().count() == 10
    assert rows(job.quarantine.read(), "reason") == [
        ("not a JSON array of one envelope",),
        ("unknown endpoint",),
    ]


@pytest.mark.parametrize("names", [("gold", "people"), ("silver", "songs")])
def test_unknown_stage_or_endpoint_is_rejected(job, names):
    with pytest.raises(ValueError, match="Unknown"):
        job.run_stage(*names)


def test_entries_that_share_a_url_are_each_counted_once_per_film(spark):
    films = [
        {"id": "both ways", "url": "film", "people": ["twin", "twin", "nobody", None]},
        {"id": "named only", "url": "film"},
        {"id": "no url", "people": ["twin"], "species": ["twin"]},
    ]
    people = [
        {"id": "a", "url": "twin", "films": ["film"]},
        {"id": "b", "url": "twin"},
        {"id": "c", "films": ["film"]},
    ]
    entries = links.get_current_entries(
        create_landed_df(
            spark,
            make_catalog_file("films", 1, films),
            make_catalog_file("people", 1, people),
        )
    )
    counts_df = links.count_film_members(entries)
    assert rows(counts_df, "id", "people", "species") == [
        ("both ways", 3, 0),
        ("named only", 2, 0),
        ("no url", 2, 0),
    ]
