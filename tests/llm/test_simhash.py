"""Test SimHash fingerprints against a reference implementation, and pairs and groups against brute force."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from swipewatch.llm import simhash
from swipewatch.llm.components import connected_components, spanning_edges
from swipewatch.llm.vantage_tree import VantageTree, reachable_leaves
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    make_documents,
    generate_text,
    table,
    with_extra_columns,
)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_hamming_pairs(fingerprints, radius):
    return sorted(
        zip(
            *np.nonzero(
                np.triu(
                    np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius, 1
                )
            )
        )
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def make_clustered_fingerprints(count):
    rng = random.Random(count)
    fingerprints = [0, 2**64 - 1]
    while len(set(fingerprints)) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        fingerprints.append(
            rng.choice(fingerprints) ^ flip_mask
            if rng.random() < 0.7
            else rng.getrandbits(64)
        )
    return np.array(sorted(set(fingerprints)), np.uint64)


@pytest.fixture
def many_shards(monkeypatch):
    monkeypatch.setattr(simhash, "SHARD_CLASSES", 40)
    monkeypatch.setattr(simhash, "LEAF_CLASSES", 4)
    monkeypatch.setattr(simhash, "_PENDING_LINKS", 10)


def test_fingerprints_match_reference_simhash(spark):
    texts = [None, "", " \t\n", "One", "a b c", "A\x0bB\x0cC\rD", "É\xa0é\x1c 😀 x y z"]
    texts += ["tie " * 4 + "x", "a b " * 40_000]
    result_df = simhash.with_fingerprints(make_documents(spark, texts)).select(
        "doc_id", simhash.as_hex(F.col("fingerprint"))
    )
    assert sorted(result_df.collect()) == [
        (doc_id, f"{reference_simhash(text):016x}") for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize("radius", [0, 2, 4, 70])
def test_vantage_tree_radius_search_matches_brute_force(radius):
    fingerprints = make_clustered_fingerprints(300)
    pairs = [
        pair
        for block in VantageTree(fingerprints, 4).within(fingerprints, radius)
        for pair in zip(*block)
    ]
    assert sorted(
        pair for pair in pairs if pair[0] < pair[1]
    ) == brute_force_hamming_pairs(fingerprints, radius)


def test_triangle_inequality_prunes_most_pairs():
    fingerprints = np.random.default_rng(0).integers(0, 2**64, 20_000, np.uint64)
    tree = VantageTree(fingerprints, 16)
    num_comparisons = sum(
        len(tree.leaves[leaf]) * len(queries)
        for leaf, queries in reachable_leaves(tree.root, fingerprints, 4)
    )
    assert num_comparisons < 0.25 * len(fingerprints) ** 2


@pytest.mark.parametrize("bands", [0, 1, 2, 5])
def test_sharded_search_finds_each_pair_exactly_once(spark, many_shards, bands):
    fingerprints = make_clustered_fingerprints(1_000)
    classes_df = table(
        spark,
        "class_id long, fingerprint long",
        enumerate(fingerprints.view(np.int64).tolist()),
    )
    assert sorted(
        simhash.find_near_class_pairs(
            classes_df, simhash.SimHashSettings(bands=bands)
        ).collect()
    ) == brute_force_hamming_pairs(fingerprints, 4)


@pytest.mark.parametrize(("shards", "bands"), [(1, 1), (8, 1), (64, 5), (2_048, 5)])
def test_band_count_limits_average_replication_to_five_shards(shards, bands):
    sample = np.unique(
        np.random.default_rng(0).integers(0, 2**64, 64 * shards, np.uint64)
    )
    assert simhash._choose_band_count(sample, shards, 4) == bands


def test_connected_components_of_chain_star_and_random_edges(spark):
    rng = random.Random(0)
    nodes = rng.sample(range(-(2**40), 2**40), 400)
    edges = [
        *zip(nodes[:100], nodes[1:101]),
        *((nodes[101], node) for node in nodes[101:250]),
    ]
    edges += [tuple(rng.choices(nodes[250:], k=2)) for _ in range(80)] * 2
    expected = sorted(
        (node, root)
        for node, root in reference_connected_components(nodes, edges).items()
        if root < node
    )
    assert (
        sorted(
            connected_components(table(spark, "left long, right long", edges)).collect()
        )
        == expected
    )
    assert sorted(zip(*spanning_edges(*np.array(edges).T))) == expected


def test_near_duplicate_groups_match_brute_force_on_skewed_data(
    spark, many_shards, as_if_large
):
    texts = [
        None,
        "",
        *[generate_text(0, 50)] * 150,
        *(generate_text(seed, 30) for seed in range(1, 100)),
    ]
    texts += [
        f"{generate_text(seed % 3, 300)} {generate_text(seed, seed % 7)}"
        for seed in range(200)
    ]
    random.Random(1).shuffle(texts)
    fingerprints = np.array([reference_simhash(text) for text in texts], np.uint64)
    docs_df = with_extra_columns(
        make_documents(spark, texts), "fingerprint", "class_id", "root"
    )
    groups = simhash.near_duplicate_groups(docs_df).collect()
    assert {
        row.doc_id: row.component_id for row in groups
    } == reference_connected_components(
        range(len(texts)), brute_force_hamming_pairs(fingerprints, 4)
    )
    assert (
        len({row.class_id for row in groups})
        > len({row.component_id for row in groups}) + 50
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (5, "same words"),
        (3, "Same  WORDS"),
        (3, "Same  WORDS"),
        (8, None),
        (9, ""),
        (7, "other"),
        (None, "x"),
    ]
    docs_df = with_extra_columns(
        table(spark, DOCUMENTS_SCHEMA, rows), "component_id", "n_rows"
    ).select("n_rows", "text", "doc_id")
    deduplicated = Counter(simhash.drop_near_duplicates(docs_df).collect())
    assert deduplicated == {
        ("extra", "Same  WORDS", 3): 1,
        ("extra", None, 8): 1,
        ("extra", "other", 7): 1,
    }
    assert simhash.drop_near_duplicates(make_documents(spark, [])).isEmpty()
