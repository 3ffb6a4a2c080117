"""Queries over the table of landed catalogue files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from strata.operators.columns import standardize_names
from strata.operators.flatten import FlattenSpec, flatten
from strata.operators.joins import union_all
from strata.operators.quality import drop_null_keys
from strata.plans import RUN_DATE
from strata.plans.catalog import links
from strata.plans.catalog.endpoints import CATALOG, CATALOG_FILES, FILM_SCORES
from strata.plans.catalog.job import AUDIT_COLUMNS, CatalogJob
from strata.plans.drift import detect_field_drift
from strata.plans.snapshot_loads import split_at_day
from strata.sources.envelopes import Field
from strata.sources.warehouse import Warehouse

FILM_RATINGS = FlattenSpec(
    expand="data",
    fields=["id", "title", "rt_score", "Age Rating"],
    rename={"title": "Film Title", "rt_score": "Score"},
    drop=["type", "ttl", "version"],
)


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return CATALOG_FILES.read(spark, data_dir)


def _create_job(spark: SparkSession) -> CatalogJob:
    return CatalogJob(Warehouse.scratch(spark, "catalog"))


def _load_silver(spark: SparkSession, data_dir: str, endpoint: str) -> DataFrame:
    silver = _create_job(spark).backfill_silver(
        CATALOG.feed(endpoint), _files(spark, data_dir)
    )
    return silver.read().drop(*AUDIT_COLUMNS)


def catalog_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed files into the five bronze tables and return one row per stored envelope."""
    tables = _create_job(spark).load_bronze(_files(spark, data_dir))
    header_columns = [
        "declared_type AS type",
        "ttl",
        "version",
        "last_updated",
        "last_updated_ts",
    ]
    return union_all(table.read() for table in tables).selectExpr(
        "file_path", "endpoint", *header_columns, "elements"
    )


def catalog_films_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each film across all valid snapshots."""
    return _load_silver(spark, data_dir, "films")


def catalog_people_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each character across all valid snapshots."""
    return _load_silver(spark, data_dir, "people")


def catalog_locations_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each location across all valid snapshots."""
    return _load_silver(spark, data_dir, "locations")


def catalog_species_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each species across all valid snapshots."""
    return _load_silver(spark, data_dir, "species")


def catalog_vehicles_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each vehicle across all valid snapshots."""
    return _load_silver(spark, data_dir, "vehicles")


def catalog_silver_by_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's score history from an additional, config-driven silver table backfilled from bronze."""
    job = CatalogJob(Warehouse.scratch(spark, "catalog"), [FILM_SCORES])
    job.run_stage("bronze", FILM_SCORES.name, _files(spark, data_dir))
    job.backfill()
    return (
        job.silver(FILM_SCORES)
        .read()
        .select("id", "score", "film_title", "age_rating", "version", "last_updated")
    )


def catalog_end_to_end(
    spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Run the job on files landed before ``run_date``, then on the remaining files, and return the run log."""
    job = _create_job(spark)
    for run, files_df in enumerate(
        split_at_day(_files(spark, data_dir), run_date), start=1
    ):
        job.run(files_df, run)
    return job.run_log.read()


def catalog_flatten_by_spec(
    spark: SparkSession,
    data_dir: str,
    endpoint_name: str = "films",
    spec: FlattenSpec = FILM_RATINGS,
) -> DataFrame:
    """Flatten all snapshots of an endpoint according to ``spec`` and return the distinct rows."""
    endpoint = CATALOG.feed(endpoint_name)
    fields = {
        name: endpoint.fields.get(name, Field())
        for name in spec.fields or endpoint.fields
    }
    files_df = CATALOG.files_of(_files(spark, data_dir), endpoint).select("body")
    flattened_df = standardize_names(
        flatten(CATALOG.envelopes(files_df, endpoint, fields), spec)
    )
    return drop_null_keys(flattened_df, endpoint.key).distinct()


def catalog_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each endpoint's observed fields and when they first appeared, to reveal gaps in its configured schema."""
    return detect_field_drift(CATALOG, _files(spark, data_dir))


def catalog_link_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the broken links in the current catalogue tables."""
    return links.find_broken_links(links.get_current_entries(_files(spark, data_dir)))


def film_cast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the characters, species, locations and vehicles in each film."""
    return links.count_film_members(links.get_current_entries(_files(spark, data_dir)))


def catalog_linked_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group catalogue entries into connected components of the link graph."""
    return links.find_connected_components(
        links.get_current_entries(_files(spark, data_dir))
    )
