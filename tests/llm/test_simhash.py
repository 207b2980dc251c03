"""Tests that SimHash fingerprints and near-duplicate groups match an all-pairs reference."""

from __future__ import annotations

import random
from itertools import combinations, pairwise
from unittest.mock import Mock

import pytest
import xxhash

from curbpulse.graphs.components import connected_components
from curbpulse.llm import linking
from curbpulse.llm.anchors import replicate_to_anchors, find_near_duplicate_edges
from curbpulse.llm.linking import find_connected_components
from curbpulse.llm.queries import simhash_groups
from curbpulse.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm import corpus
from tests.support import to_multiset, measured_traffic


def reference_simhash(text: str | None) -> int:
    words = corpus.split_words(corpus.lower_ascii(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def groups_of(nodes, edges) -> dict[int, frozenset]:
    groups = {node: frozenset([node]) for node in nodes}
    for source, target in edges:
        if groups[source] is not groups[target]:
            merged = groups[source] | groups[target]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def find_near_duplicate_pairs(fingerprints, max_distance: int = 3):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def test_groups_match_brute_force(spark, tmp_path):
    base_text = corpus.prose(1, 300)
    rows = [
        (n, base_text.replace(".", f" extra{n}.", n % 3)) for n in range(1000, 1030)
    ]
    rows += corpus.edge_case_documents() + corpus.sample_rows(
        "documents", "doc_id", "text"
    )
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    fingerprints = {fp for _, fp in doc_fingerprints}
    groups = groups_of(fingerprints, find_near_duplicate_pairs(fingerprints))

    def get_min_doc_id(fingerprint: int) -> int | None:
        return min(
            (
                n
                for n, fp in doc_fingerprints
                if fp in groups[fingerprint] and n is not None
            ),
            default=None,
        )

    expected = [
        (doc_id, f"{fp:016x}", get_min_doc_id(fp)) for doc_id, fp in doc_fingerprints
    ]
    assert max(map(len, groups.values())) > 5
    data_dir = corpus.write_tables(tmp_path, documents=rows)
    assert to_multiset(simhash_groups(spark, data_dir)) == to_multiset(expected)


@pytest.mark.parametrize("distance, tile_size", [(1, 1024), (3, 1024), (3, 8), (4, 64)])
def test_anchor_bucketing_preserves_connectivity_under_skew(spark, distance, tile_size):
    rng, fingerprints = random.Random(distance), set()
    for cluster_size in [2] * 300 + [300]:
        center = rng.getrandbits(64)
        bit_flips = (
            rng.sample(range(64), rng.randint(0, 4)) for _ in range(cluster_size)
        )
        fingerprints |= {
            (center ^ sum(1 << bit for bit in bits)) - 2**63 for bits in bit_flips
        }
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint BIGINT"
    )
    edges = find_near_duplicate_edges(fingerprints_df, distance, tile_size).collect()
    assert groups_of(fingerprints, edges) == groups_of(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )


@pytest.mark.parametrize("n_tasks", [1, 4])
def test_components_are_independent_of_edge_partitioning(spark, n_tasks):
    chain = random.Random(0).sample(range(-10, 20), 30)
    edges = [*pairwise(chain), *[(100, leaf) for leaf in range(50, 70)] * 2]
    edges_df = spark.createDataFrame(edges, "source BIGINT, target BIGINT")
    components_df = find_connected_components(edges_df.repartition(n_tasks))
    expected = [(n, -10) for n in range(-9, 20)] + [
        (n, 50) for n in [*range(51, 70), 100]
    ]
    assert to_multiset(components_df) == to_multiset(expected)


def test_edges_are_contracted_locally_then_merged_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(
        linking, "connected_components", spy := Mock(wraps=connected_components)
    )
    edges_df = spark.range(6, numPartitions=2).selectExpr(
        "id + 1 AS source", "id AS target"
    )
    assert to_multiset(find_connected_components(edges_df)) == to_multiset(
        (node, 0) for node in range(1, 7)
    )
    assert to_multiset(spy.call_args.args[0]) == to_multiset(
        [(1, 0), (2, 0), (3, 0), (4, 3), (5, 3), (6, 3)]
    )


def test_small_corpus_still_uses_distributed_connected_components(spark, monkeypatch):
    monkeypatch.setattr(
        linking, "connected_components", spy := Mock(wraps=connected_components)
    )
    groups_df = find_near_duplicate_groups(
        corpus.make_dataframe(spark, enumerate([corpus.prose(1)] * 2))
    )
    assert [row.component_id for row in groups_df.collect()] == [0, 0]
    spy.assert_called_once()


def test_each_fingerprint_half_has_one_home_anchor_and_replicas_within_two_bits(spark):
    fingerprints_df = spark.range(200).selectExpr("xxhash64(id) AS fingerprint")
    replicas = replicate_to_anchors(fingerprints_df, 3).collect()
    assert sum(replica.is_home for replica in replicas) == 2 * 200
    assert len(replicas) <= 34 * 200
    for fingerprint, anchor, _ in replicas:
        half = fingerprint >> 32 * (anchor % 2) & 2**32 - 1
        assert (half ^ anchor // 2).bit_count() <= 2


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text_a, text_b, text_c, text_d = map(corpus.prose, range(4))
    rows = [
        (5, text_a),
        (3, text_a.replace(" ", "  ")),
        (None, text_a),
        (7, text_b),
        (7, text_b),
        (7, text_c),
    ]
    rows += [(None, text_d), (8, None), (9, "")]
    docs = corpus.with_conflicting_columns(
        corpus.make_dataframe(spark, rows), "fingerprint", "first", "component"
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = [rows[1], (7, text_b), (7, text_c), (None, text_d), (8, None)]
    assert to_multiset(deduped_df.select("doc_id", "text", "first")) == to_multiset(
        (*row, "first") for row in expected
    )


def test_empty_input_returns_no_groups(spark):
    docs = corpus.with_conflicting_columns(
        corpus.make_dataframe(spark, []), "fingerprint", "component_id"
    )
    assert find_near_duplicate_groups(docs).collect() == []


def make_unrelated_documents(spark, count: int):
    return spark.range(count).selectExpr("id AS doc_id", "'text number ' || id AS text")


def test_deduplication_does_not_collect_anchors_to_driver(spark):
    with measured_traffic(spark) as traffic:
        assert (
            drop_near_duplicates(make_unrelated_documents(spark, 5000)).count() == 5000
        )
    assert 0 < traffic["largest_result"] < 60 * 5000


def test_grouping_does_not_collect_anchors_to_driver(spark):
    with measured_traffic(spark) as traffic:
        groups_df = find_near_duplicate_groups(make_unrelated_documents(spark, 5000))
        assert groups_df.filter("doc_id = component_id").count() == 5000
    assert 0 < traffic["largest_result"] < 60 * 5000
