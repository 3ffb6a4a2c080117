"""Tests for connected components against a pure-Python reference implementation."""

import itertools
import random

from strata.operators.components import connected_components
from tests.support import assert_rows, create_df

SCHEMA = "a string, b string"


def find_reference_components(edges):
    components = {}
    for a, b in edges:
        if None not in (a, b) and a != b:
            merged = components.get(a, {a}) | components.get(b, {b})
            components.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component), len(component)) for node, component in components.items()
    ]


def test_matches_reference_for_chains_hubs_and_edge_cases(spark):
    rng = random.Random(3)
    edges = [
        *itertools.pairwise(f"chain{n:03}" for n in range(60)),
        *((f"spoke{n}", "hub") for n in range(100)),
        *((f"n{rng.randrange(120)}", f"n{rng.randrange(120)}") for _ in range(70)),
        *[
            ("x", "y"),
            ("y", "x"),
            ("x", "y"),
            ("alone", "alone"),
            ("", "é"),
            ("x", None),
            (None, "hub"),
        ],
    ]
    assert_rows(
        connected_components(create_df(spark, SCHEMA, edges), "a", "b"),
        find_reference_components(edges),
    )


def test_self_loop_produces_no_components(spark):
    assert connected_components(
        create_df(spark, SCHEMA, [("a", "a")]), "a", "b"
    ).isEmpty()
