"""Queries over the table of landed brewery listings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.aggregates import unpivot_counts
from strata.operators.joins import lookup_join
from strata.operators.quality import log_findings, reconcile_row_counts
from strata.plans import RUN_DATE
from strata.plans.brewery.job import BreweryJob, write_landing, read_landing
from strata.plans.brewery.listings import (
    LISTINGS,
    RECENCY_COLUMNS,
    clean_listings,
    get_current_rows,
    compute_daily_changes,
    build_history_rows,
    find_duplicate_ids,
    group_duplicate_businesses,
)
from strata.runtime import cached, scratch_folder, run_in_parallel
from strata.sources.warehouse import Warehouse


def _new_job(spark: SparkSession) -> BreweryJob:
    return BreweryJob(Warehouse.scratch(spark, "brewery"))


def brewery_load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's rows per file with its landed and announced totals, logging runs whose totals differ."""
    row_counts = reconcile_row_counts(
        LISTINGS.read(spark, data_dir), "run_id", "file_name", "announced_total"
    )
    reconciliation = (
        Warehouse.scratch(spark, "brewery")
        .save(row_counts, "silver", "brewery_reconciliation")
        .read()
    )
    incomplete_runs = (
        reconciliation.filter("NOT complete")
        .select("run_id", "landed_total", "announced_total")
        .distinct()
    )
    log_findings(
        incomplete_runs, "Brewery run %s is incomplete: %s rows landed, %s announced"
    )
    return reconciliation


def brewery_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate ids that cause a run to fail its key uniqueness check."""
    return find_duplicate_ids(LISTINGS.read(spark, data_dir))


def brewery_daily_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the listings as JSON files, read them back, and store the accepted runs' cleaned history."""
    job = _new_job(spark)
    with scratch_folder(spark, "brewery-landing") as landing:
        write_landing(LISTINGS.read(spark, data_dir), landing)
        with cached(read_landing(spark, landing)) as listings:
            return job.append_history(clean_listings(job.check(listings))).read()


def brewery_current_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest cleaned row for each brewery.

    The first day's load creates the table. The upsert keeps the latest row per id, so all
    later loads are merged into it as one batch.
    """
    job = _new_job(spark)
    listings = LISTINGS.read(spark, data_dir)
    cleaned = clean_listings(job.check(listings))
    is_first_day = F.col("date_ref_carga") == listings.agg(F.min("load_date")).scalar()

    def upsert_batches() -> None:
        job.upsert_current(cleaned.filter(is_first_day))
        job.upsert_current(cleaned.filter(~is_first_day))

    run_in_parallel(spark, upsert_batches, lambda: job.keep_keyless(cleaned))
    return job.current.read().drop("run_id")


def brewery_types_by_country(
    spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Return the gold table of brewery counts by country and type, ordered by descending total."""
    gold = _new_job(spark).publish_gold(
        build_history_rows(LISTINGS.read(spark, data_dir)), run_date
    )
    return gold.read().orderBy(F.desc("total"), "country")


def brewery_open_pivot(
    spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Publish the dynamic pivot of brewery types to gold and unpivot it to one row per country and type."""
    gold = _new_job(spark).publish_open_gold(
        build_history_rows(LISTINGS.read(spark, data_dir)), run_date
    )
    return unpivot_counts(gold.read(), "brewery_type", "listings").select(
        "country", "brewery_type", "listings", "total"
    )


def breweries_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily history rows per country using Spark SQL on a temporary view."""
    build_history_rows(LISTINGS.read(spark, data_dir)).createOrReplaceTempView(
        "brewery_daily"
    )
    return spark.sql(
        "SELECT country, count(*) AS listings FROM brewery_daily GROUP BY country ORDER BY listings DESC, country"
    )


def brewery_distinct_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct countries in the daily history, to verify name normalization."""
    return (
        build_history_rows(LISTINGS.read(spark, data_dir)).select("country").distinct()
    )


def brewery_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all runs, run the job through the latest load date and return the run log."""
    job = _new_job(spark)
    listings = LISTINGS.read(spark, data_dir)
    # A run that spans midnight is written entirely to the partition for its end date.
    run_end_dates = listings.groupBy("run_id").agg(
        F.max("load_date").alias("load_date")
    )
    with scratch_folder(spark, "brewery-landing") as landing:
        write_landing(
            lookup_join(listings.drop("load_date"), run_end_dates, "run_id"), landing
        )
        job.run(landing)
    return job.run_log()


def brewery_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brewery's change status between the last two load dates, which the upsert does not record."""
    return compute_daily_changes(build_history_rows(LISTINGS.read(spark, data_dir)))


def brewery_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find businesses listed under multiple ids by transitively matching phone numbers and websites."""
    history = build_history_rows(LISTINGS.read(spark, data_dir)).select(
        "id", "phone", "website_url", *RECENCY_COLUMNS
    )
    return group_duplicate_businesses(get_current_rows(history))
