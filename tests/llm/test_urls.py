"""Tests for URL rules and the fallback classifier. All URLs are synthetic."""

import random

import numpy as np
import pytest

from strata.llm.frames import bounded_sample
from strata.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    fit_url_model,
    classify_urls,
    split_urls,
)
from tests.llm.support import generate_prose, with_conflicting_columns
from tests.support import get_final_plan, create_df, rows

EXAMPLES_SCHEMA = "url string, blocked boolean"


def generate_labelled_urls(seed, count):
    """Generate ``(url, blocked)`` pairs in which blocked URLs have a spam keyword in the host or path."""
    rng, examples = random.Random(seed), []
    for _ in range(count):
        name, page = generate_prose(rng.random(), 2).lower().rstrip(".").split()
        host, path = rng.choice(
            [("casino", ""), ("", "buy-pills/"), ("", ""), ("library", "docs/")]
        )
        examples.append(
            (
                f"https://{name}{host}.example/{path}{page}",
                host == "casino" or "pills" in path,
            )
        )
    return examples


def create_urls_df(spark, urls):
    return create_df(spark, "url string", [(url,) for url in urls])


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        (None, True),
        ("http://unlabelled.example", None),
        ("no scheme", False),
    ]
    return fit_url_model(
        create_df(
            spark, EXAMPLES_SCHEMA, generate_labelled_urls(1, 300) * 2 + edge_case_rows
        ),
        max_examples=250,
    )


def test_extracts_host_and_path_from_edge_case_urls(spark):
    expected = {
        None: ("", ""),
        "example.com/a": ("", ""),
        "://": ("", ""),
        "HTTP://User@WWW.ÉX.com:80/A/b?q=/c#d": ("user@www.Éx.com:80", "/A/b"),
        "x?u=http://a.b#/c": ("a.b", ""),
        "a://b/c://d\ne": ("b", "/c://d\ne"),
    }
    assert {
        url: (host, path)
        for url, host, path in rows(split_urls(create_urls_df(spark, expected)))
    } == expected


def test_longest_matching_rule_takes_precedence_over_model(spark, model):
    rules = [
        UrlRule(ALLOW, "example", "/ok"),
        UrlRule(BLOCK, "site.example", "/"),
        UrlRule(ALLOW, "www.site.example", "/"),
        UrlRule(BLOCK, "site.example", "/tied"),
    ]
    expected = {
        "http://site.example/ok": ("site.example/", BLOCK),
        "http://a.WWW.site.example/": ("www.site.example/", ALLOW),
        "http://www.site.example/tied": ("site.example/tied", BLOCK),
        "http://casino.example/okay": ("example/ok", ALLOW),
        "http://casino.example/OK": (None, BLOCK),
        "http://website.example/docs/": (None, ALLOW),
        "http://library.site.example?/": (None, ALLOW),
    }
    actual = rows(
        classify_urls(create_urls_df(spark, expected), model, rules),
        "url",
        "rule",
        "verdict",
    )
    assert {url: (rule, verdict) for url, rule, verdict in actual} == expected


def test_held_out_accuracy_meets_threshold(spark, model):
    predictions = rows(
        classify_urls(
            create_df(spark, EXAMPLES_SCHEMA, generate_labelled_urls(2, 400)), model
        ),
        "blocked",
        "verdict",
    )
    assert (
        np.mean([blocked == (verdict == BLOCK) for blocked, verdict in predictions])
        >= 0.97
    )


def test_scores_edge_case_and_long_urls_without_shuffle(spark, model):
    urls = [None, "", "junk", "junk", "http://casino.example/" + "a/" * 300_000]
    classified_df = classify_urls(
        with_conflicting_columns(
            create_urls_df(spark, urls), "Host", "score", "verdict"
        ),
        model,
    )
    assert classified_df.columns == [
        "url",
        "odd.name `x`",
        "host",
        "path",
        "score",
        "rule",
        "verdict",
    ]
    *empty_host_rows, long_url_row = rows(classified_df, "host", "score", "verdict")
    assert (
        len(empty_host_rows) == 4
        and len(set(empty_host_rows)) == 1
        and long_url_row[2] == BLOCK
    )
    assert "Exchange" not in get_final_plan(classified_df)


def test_handles_empty_inputs(spark, model):
    untrained_model = fit_url_model(create_df(spark, EXAMPLES_SCHEMA, []))
    assert rows(
        classify_urls(create_urls_df(spark, ["http://a.example/"]), untrained_model),
        "score",
        "verdict",
    ) == [(0.5, ALLOW)]
    assert classify_urls(create_urls_df(spark, []), model).isEmpty()


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    single_partition_sample, multi_partition_sample = (
        rows(bounded_sample(spark.range(5_000, numPartitions=count), 40))
        for count in (1, 7)
    )
    assert (
        single_partition_sample == multi_partition_sample
        and len(single_partition_sample) == 40
    )
