"""Jaccard similarity self-join on word n-grams, and near-duplicate removal based on it.

1. Documents with identical normalised words are collapsed into one *node*, so exact duplicates add no further cost.
2. Nodes are shuffled on their MinHash band hashes. The smallest node in a bucket is its *leader*, and all buckets with
   the same leader form a *neighbourhood*. Each text is shuffled once per leader rather than once per band or pair.
3. Each neighbourhood is split into blocks, and each pair of blocks (a *tile*) is compared on the full n-gram sets. A
   task holds at most two blocks regardless of bucket size. Pairs are never exploded: a tile returns one row per node.
4. The duplicate classes are the connected components of the resulting link graph.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.frames import with_struct_fields, row_key, row_as_struct
from strata.llm.minhash import SKETCH_SCHEMA, SimilarityConfig
from strata.llm.workers import apply_model, sanitize_utf8
from strata.operators.components import connected_components
from strata.operators.joins import lookup_join, union_all
from strata.runtime import materialize, materialize_result

# Upper bounds on the average number of texts and n-grams per block.
BLOCK_TEXTS = 256
BLOCK_NGRAMS = 1 << 19

_ALL_BANDS = -1


def jaccard_join(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Return one row per document with its duplicate class and link counts.

    The output columns are ``key``; ``class_id``, the smallest key in the connected component; ``n_links``, the number
    of other documents at or above the threshold; ``n_copies``, how many of those have identical words; and
    ``n_linked_texts``, the number of distinct texts among the rest. Words are normalised as in :mod:`strata.llm.words`.

    Texts that are null or contain no words have no links. Duplicate rows count as copies of each other. Null keys are
    preserved, and ``class_id`` is null only if the class has no non-null key. Other columns are ignored, and empty
    input produces an empty result. Texts are never truncated.

    Counting links requires comparing every pair of distinct texts that share a band. The work is evenly distributed,
    but quadratic in the size of a near-duplicate group; :func:`drop_near_duplicates` avoids this cost.
    """

    def build_result() -> DataFrame:
        rows, nodes, candidates, texts = _find_candidates(docs, similarity, key, text)
        block_counts = _find_large_neighbourhoods(
            _build_memberships(candidates), block_texts
        )
        links = _compare_tiles(
            _build_probe_tiles(_build_memberships(texts), block_counts), similarity
        )
        classes = connected_components(links, "row", "root").selectExpr(
            "member AS row", "group_id"
        )
        summaries = (
            union_all([nodes, links, classes])
            .groupBy("row")
            .agg(
                F.expr("max(fingerprint) AS fingerprint"),
                F.expr("coalesce(max(group_id), row).key AS class_id"),
                F.expr("sum(documents) - 1 AS n_copies"),
                *(
                    F.sum(name).alias(name)
                    for name in ("linked_texts", "linked_documents")
                ),
            )
        )
        return lookup_join(rows, summaries.drop("row"), "fingerprint", "left").select(
            F.col("row.key").alias(key),
            F.expr("coalesce(class_id, row.key) AS class_id"),
            F.expr("coalesce(n_copies, 0) + coalesce(linked_documents, 0) AS n_links"),
            F.expr("coalesce(n_copies, 0) AS n_copies"),
            F.expr("coalesce(linked_texts, 0) AS n_linked_texts"),
        )

    return materialize_result(docs.sparkSession, "jaccard-join", build_result)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Keep exactly one unmodified row per :func:`jaccard_join` class: the document with the smallest key.

    The first pass compares each block only with itself and its leader. Only texts still not connected to the leader are
    then compared with the other blocks. This yields the same classes without the quadratic cost on large groups.
    """

    def select_representatives() -> DataFrame:
        rows, nodes, candidates, texts = _find_candidates(docs, similarity, key, text)
        block_counts = _find_large_neighbourhoods(
            _build_memberships(candidates), block_texts
        )
        # Links are not counted here, so it is safe for a pair to match in multiple neighbourhoods.
        members = _build_memberships(materialize(texts, "candidate-texts")).withColumn(
            "owned", F.lit(_ALL_BANDS)
        )
        links = _compare_tiles(_build_leader_tiles(members, block_counts), similarity)

        resolved = links.filter("with_leader").select("leader", "row", "with_leader")
        members = members.join(block_counts, "leader", "left_semi").join(
            resolved, ["leader", "row"], "left"
        )
        members = materialize(
            members.withColumn("probe", F.isnull("with_leader")), "unsettled"
        )
        probe_links = _compare_tiles(
            _build_probe_tiles(
                members, _find_large_neighbourhoods(members, block_texts)
            ),
            similarity,
        )

        duplicates = connected_components(
            links.union(probe_links), "row", "root"
        ).filter("member != group_id")
        root_nodes = nodes.select("row").join(
            duplicates, F.expr("row = member"), "left_anti"
        )
        return root_nodes.union(rows.filter("n_ngrams = 0").select("row").distinct())

    representatives = materialize_result(
        docs.sparkSession, "distinct-documents", select_representatives
    )
    rows = docs.select(row_as_struct(docs), row_key(docs, key, text).alias("row"))
    return (
        _deduplicate_rows(rows)
        .join(representatives, "row", "left_semi")
        .select("doc.*")
    )


class _LshResult(NamedTuple):
    """Output of LSH candidate generation.

    Attributes:
        rows: Each document's ``row`` key, ``fingerprint`` and ``n_ngrams``.
        nodes: Each ``fingerprint`` with its smallest ``row`` key and its number of ``documents``.
        candidates: Each ``node`` that shares a bucket, with the ``band`` and ``leader`` of its shared ``buckets``.
        texts: The candidates joined with their ``text``. Unlike the other fields, this is not materialized.
    """

    rows: DataFrame
    nodes: DataFrame
    candidates: DataFrame
    texts: DataFrame


def _find_candidates(
    docs: DataFrame, similarity: SimilarityConfig, key: str, text: str
) -> _LshResult:
    docs = docs.select(
        row_key(docs, key, text).alias("row"), sanitize_utf8(text).alias("text")
    )
    sketch = apply_model(
        docs.sparkSession,
        similarity,
        SimilarityConfig.sketch,
        F.col("text"),
        returns=SKETCH_SCHEMA,
    )
    rows = materialize(with_struct_fields(docs, sketch).drop("text"), "sketches")
    nodes = (
        rows.filter("n_ngrams > 0")
        .groupBy("fingerprint", "n_ngrams")
        .agg(
            F.min("row").alias("row"),
            F.count("*").alias("documents"),
            F.any_value("bands").alias("bands"),
        )
    )
    # Node ids are non-deterministic, so materialize them before use. Results do not depend on the assignment.
    nodes = materialize(
        nodes.withColumn("node", F.monotonically_increasing_id()), "nodes"
    )

    entries = nodes.selectExpr("node", "posexplode(bands) AS (band, bucket)")
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.count("*").alias("size")
    )
    collisions = lookup_join(entries, buckets.filter("size > 1"), "bucket").groupBy(
        "node"
    )
    collisions = collisions.agg(
        F.collect_list(F.struct("band", "leader")).alias("buckets")
    )
    candidates = materialize(
        nodes.drop("fingerprint").join(collisions, "node"), "candidates"
    )
    texts = _deduplicate_rows(docs).join(candidates, "row")
    return _LshResult(
        rows.drop("bands"),
        nodes.select("fingerprint", "row", "documents"),
        candidates,
        texts,
    )


def _deduplicate_rows(df: DataFrame) -> DataFrame:
    """Deduplicate on ``row``. Spark prunes duplicates before the shuffle, which a later join on ``row`` reuses."""
    row_number = F.row_number().over(Window.partitionBy("row").orderBy("row"))
    return df.withColumn("repeat", row_number).filter("repeat = 1").drop("repeat")


def _build_memberships(candidates: DataFrame) -> DataFrame:
    """Return one ``probe`` row per candidate and ``leader``, with that leader's bands in the ``owned`` bitmask."""
    mask_sql = "aggregate(buckets, 0L, (bits, one) -> bits + IF(one.leader = leader, shiftleft(1L, one.band), 0))"
    members = candidates.selectExpr(
        "*", "explode(array_distinct(buckets.leader)) AS leader"
    )
    return members.selectExpr(
        "* EXCEPT (buckets)", f"{mask_sql} AS owned", "true AS probe"
    )


def _find_large_neighbourhoods(members: DataFrame, block_texts: int) -> DataFrame:
    """Return the block counts (``probes`` and ``others``) for each ``leader`` with multiple blocks or no probes."""

    def count_blocks(predicate: str) -> Column:
        texts = f"count_if({predicate})"
        ngrams = f"sum(IF({predicate}, n_ngrams, 0))"
        return F.expr(
            f"least({texts}, ceil(greatest({texts} / {block_texts}, {ngrams} / {BLOCK_NGRAMS})))"
        )

    sizes = members.groupBy("leader").agg(
        count_blocks("probe").alias("probes"), count_blocks("NOT probe").alias("others")
    )
    return materialize(sizes.filter("probes != 1 OR others != 0"), "block-counts")


def _assign_blocks(members: DataFrame, block_counts: DataFrame) -> DataFrame:
    """Hash each member into a ``block``, numbering the probe blocks first."""
    block_sql = "IF(probe, pmod(xxhash64(node), probes), probes + pmod(xxhash64(node), others)) AS block"
    with_counts = members.join(block_counts, "leader", "left").fillna(
        {"probes": 1, "others": 0}
    )
    return with_counts.filter("probes > 0").selectExpr("*", block_sql)


def _build_probe_tiles(members: DataFrame, block_counts: DataFrame) -> DataFrame:
    """Build tiles that pair each probe with every member of its neighbourhood, skipping pairs of non-probes."""
    partner_sql = "explode(sequence(0, probes + IF(probe, others, 0) - 1)) AS partner"
    tiles = _assign_blocks(members, block_counts).selectExpr("*", partner_sql)
    return tiles.selectExpr(
        "*", "least(block, partner) AS low", "greatest(block, partner) AS high"
    )


def _build_leader_tiles(members: DataFrame, block_counts: DataFrame) -> DataFrame:
    """Build one tile per block, replicating the leader into each."""
    low_sql = "explode(IF(node = leader, sequence(0, probes - 1), array(block))) AS low"
    return (
        _assign_blocks(members, block_counts)
        .selectExpr("*", low_sql)
        .selectExpr("*", "low AS high")
    )


def _compare_tiles(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Apply :func:`_find_tile_links` to every tile and materialize the result."""
    tiles = tiles.select(
        "leader",
        "low",
        "high",
        "block",
        "node",
        "row",
        "owned",
        "bands",
        "documents",
        "text",
    )
    count_exprs = "0L AS linked_texts", "0L AS linked_documents"
    schema = tiles.selectExpr(
        "leader", "row", "row AS root", "true AS with_leader", *count_exprs
    ).schema
    links = tiles.groupBy("leader", "low", "high").applyInArrow(
        lambda tile: _find_tile_links(similarity, tile), schema
    )
    return materialize(links, "links")


def _find_tile_links(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    """Return each linked node's link counts, its component root in the tile, and whether it connects to the leader."""
    tile = tile.take(pc.sort_indices(pc.struct_field(tile["row"], "key")))
    node, block, band_mask, doc_counts = (
        tile[name].to_numpy() for name in ("node", "block", "owned", "documents")
    )
    bands = tile["bands"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)

    # A pair can collide under several leaders. Count it only for the leader that owns its first matching band.
    band_matches = bands[:, None] == bands
    pair_mask = band_matches.any(axis=2) & (
        band_mask[:, None] >> band_matches.argmax(axis=2) & 1 == 1
    )
    if tile["low"][0] != tile["high"][0]:
        pair_mask &= block[:, None] != block
    left, right = np.nonzero(np.triu(pair_mask, 1))
    if len(left):
        is_linked = similarity.are_linked(tile["text"].combine_chunks(), left, right)
        left, right = left[is_linked], right[is_linked]

    src = np.concatenate([left, right])
    dst = np.concatenate([right, left])
    root = np.arange(len(tile))
    while (root[left] != root[right]).any():
        np.minimum.at(root, root[src], root[dst])
        while (root != root[root]).any():
            root = root[root]
    links = {
        "leader": tile["leader"],
        "row": tile["row"],
        "root": tile["row"].take(root),
        "with_leader": np.isin(root, root[node == tile["leader"].to_numpy()]),
        "linked_texts": np.bincount(src, minlength=len(tile)),
        "linked_documents": np.bincount(src, doc_counts[dst], len(tile)).astype(
            np.int64
        ),
    }
    return pa.table(links).filter(links["linked_texts"] > 0)
