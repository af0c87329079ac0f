import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from loanmart.llm import queries, simhash
from tests.llm.support import (
    collect_ordered_by_id,
    frame,
    generate_text,
    make_documents_df,
)
from tests.support import read_raw_rows, get_sample_dir, to_sorted_tuples


def reference_simhash(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def test_fingerprints_match_reference_implementation():
    edge_cases = [
        "",
        " \t\n",
        "one",
        "One TWO",
        "a b c",
        "a\x0bb\x1cc\xa0d É e",
        "x " * 9,
    ]
    for text in [*edge_cases, generate_text(1), generate_text(2, words=40_000)]:
        assert simhash.fingerprint(text.encode()) % 2**64 == reference_simhash(text)


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_differences_within_radius(radius):
    first_level_masks = simhash.covering_masks(radius)
    for matched_bits in (0, first_level_masks[0], first_level_masks[-1]):
        free_bits = [1 << bit for bit in range(64) if not matched_bits >> bit & 1]
        differences = np.array(
            [sum(bits) for bits in combinations(free_bits, radius)], np.uint64
        )
        masks = np.array(simhash.covering_masks(radius, matched_bits)).view(np.uint64)
        assert (differences[:, None] & masks == 0).any(axis=1).all()
    assert min(hamming_distance(mask, 0) for mask in first_level_masks) > 32


@pytest.mark.parametrize("bucket_size", [8, 1024], ids=["split again", "whole buckets"])
def test_spanning_edges_yield_same_components_as_brute_force(spark, bucket_size):
    rng = random.Random(5)
    fingerprints = set()
    for centre in (0, -1, rng.getrandbits(63)):
        for _ in range(150):
            fingerprints.add(
                centre ^ sum(1 << bit for bit in rng.sample(range(0, 63, 3), 5))
            )
    fingerprints_df = frame(
        spark, "fingerprint long", [(value,) for value in fingerprints]
    )
    edges = simhash.spanning_edges(fingerprints_df, 3, bucket_size).collect()
    near_pairs = [
        pair for pair in combinations(fingerprints, 2) if hamming_distance(*pair) <= 3
    ]
    assert near_pairs and reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, near_pairs)


def test_groups_duplicates_near_duplicates_and_blank_texts(spark):
    long_text = generate_text(1, words=3000)
    docs = [
        generate_text(2),
        long_text,
        None,
        long_text.upper(),
        long_text + " tail",
        " \n",
        generate_text(3),
        "",
    ]
    groups = simhash.near_duplicate_groups(make_documents_df(spark, docs))
    assert collect_ordered_by_id(groups, "component_id") == [0, 1, 2, 1, 1, 2, 6, 2]


def test_handles_null_ids_duplicate_rows_and_column_name_collisions(spark):
    rows = [(5, "a", 0), (5, "a", 0), (None, "a", 0), (None, "b c d", 0), (7, "a", 0)]
    docs = frame(spark, "doc_id long, text string, fingerprint int", rows)
    groups = simhash.near_duplicate_groups(docs)
    expected = [(None, None), (None, 5), (5, 5), (5, 5), (7, 5)]
    assert to_sorted_tuples(groups, "doc_id", "component_id") == expected
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_simhash_groups_query_matches_brute_force(spark):
    docs = read_raw_rows(get_sample_dir("sf0.001"), "documents")
    fingerprints = {doc["doc_id"]: reference_simhash(doc["text"]) for doc in docs}
    near_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    component_ids = reference_connected_components(fingerprints, near_pairs)
    expected = sorted(
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in fingerprints.items()
    )
    assert (
        to_sorted_tuples(queries.simhash_groups(spark, get_sample_dir("sf0.001")))
        == expected
    )
