"""Tests for SimHash grouping, vantage-point trees and connected components against brute-force references."""

import random
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from shelfcast.llm import queries
from shelfcast.llm.components import connected_components
from shelfcast.llm.simhash import SimHashParams, drop_near_duplicates, link_fingerprints
from shelfcast.llm.vantage_tree import ShardTree, find_pairs_within_radius
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_by_doc_id,
    generate_text,
    read_table_rows,
    split_words,
)


def plain_fingerprint(text):
    words = split_words(
        (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_close_pairs(fingerprints, radius):
    return {
        (a, b)
        for a, b in combinations(sorted(fingerprints), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    }


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def generate_fingerprint_chains(count):
    """Generate distinct fingerprints, most within Hamming distance 2 of an earlier one."""
    rng = random.Random(0)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        neighbor = rng.choice(fingerprints) ^ (
            1 << rng.randrange(64) | 1 << rng.randrange(64)
        )
        fingerprints.append(neighbor if rng.random() < 0.7 else rng.getrandbits(64))
    return np.array(list(dict.fromkeys(fingerprints)), np.uint64)


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_finds_each_pair_within_radius_exactly_once(radius):
    points = generate_fingerprint_chains(1200)
    actual = [
        pair
        for left, right in find_pairs_within_radius(points, radius)
        for pair in zip(left.tolist(), right.tolist())
    ]
    assert sorted(actual) == sorted(
        brute_force_close_pairs(dict(enumerate(points.tolist())), radius)
    )


def test_sharding_colocates_close_pairs_and_limits_shard_size():
    points = generate_fingerprint_chains(1500)
    point_indices, shard_ids = map(
        np.concatenate, zip(*ShardTree.fit(points[::5], 20, 2).deal(points))
    )
    shards_by_point = [
        set(shard_ids[point_indices == index]) for index in range(len(points))
    ]
    assert all(
        shards_by_point[left] & shards_by_point[right]
        for left, right in brute_force_close_pairs(dict(enumerate(points.tolist())), 2)
    )
    assert np.bincount(shard_ids).max() < len(points) / 3


def test_components_across_shards_match_brute_force(spark):
    points = generate_fingerprint_chains(1500)
    fingerprints_df = spark.createDataFrame(
        list(enumerate(points.view(np.int64).tolist())),
        "node BIGINT, fingerprint BIGINT",
    )
    actual = dict(
        connected_components(
            link_fingerprints(fingerprints_df, SimHashParams(max_shard_size=64))
        ).collect()
    )
    expected = reference_connected_components(
        range(len(points)), brute_force_close_pairs(dict(enumerate(points.tolist())), 2)
    )
    assert actual == {
        node: component_id
        for node, component_id in expected.items()
        if node != component_id
    }


def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(-20, 20), 40)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (7000, 7000),
    ]
    actual = dict(
        connected_components(
            spark.createDataFrame(edges * 2, "a BIGINT, b BIGINT")
        ).collect()
    )
    assert actual == dict.fromkeys(range(-19, 20), -20) | dict.fromkeys(
        [*range(101, 200), 500], 100
    )


def test_simhash_groups_match_brute_force_on_sample_and_edge_case_texts(
    spark, small_dir, tmp_path
):
    near_duplicates = [
        f"{generate_text(3000, 0)} {generate_text(n_extra, n_extra)}"
        for n_extra in range(0, 40, 4)
    ]
    texts = [
        *(row["text"] for row in read_table_rows(small_dir, "documents")),
        *EDGE_CASE_TEXTS,
        "TWO\nwords",
        *near_duplicates,
    ]
    make_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    component_ids = reference_connected_components(
        fingerprints, brute_force_close_pairs(fingerprints, 2)
    )
    assert any(
        fingerprints[node] != fingerprints[component_ids[node]] for node in fingerprints
    )
    expected = [
        (node, f"{fingerprint:016x}", component_ids[node])
        for node, fingerprint in fingerprints.items()
    ]
    assert collect_by_doc_id(queries.simhash_groups(spark, str(tmp_path))) == expected


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    texts = [
        generate_text(80, 0),
        generate_text(80, 1),
        generate_text(80, 1),
        generate_text(80, 0).upper(),
        None,
        "",
        generate_text(80, 2),
    ]
    docs = make_documents(spark, texts, doc_id=[9, 5, 5, 3, 8, 7, None])
    assert [row[:2] for row in collect_by_doc_id(drop_near_duplicates(docs))] == [
        (3, texts[3]),
        (5, texts[1]),
        (7, ""),
    ]
