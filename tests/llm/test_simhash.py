import random
import re

import pytest
from xxhash import xxh64

from ordermill.llm import queries
from ordermill.llm.anchors import (
    choose_segments,
    find_spanning_edges,
    split_into_segments,
)
from ordermill.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpus import edge_case_rows, table
from tests.support import assert_rows


def reference_simhash(text) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_pairs_within_distance(fingerprints, distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) % 2**64).bit_count() <= distance
    ]


def connected_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_clusters(rows):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text, *_ in rows]
    distinct = {value for _, value in fingerprints}
    components = connected_components(distinct, find_pairs_within_distance(distinct, 4))
    return [
        (
            doc_id,
            value,
            min(
                (
                    n
                    for n, other in fingerprints
                    if other in components[value] and n is not None
                ),
                default=None,
            ),
        )
        for doc_id, value in fingerprints
    ]


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def test_query_matches_brute_force(spark, sample_dir, sample_texts):
    expected = [
        (doc_id, f"{value:016x}", min_id)
        for doc_id, value, min_id in brute_force_clusters(sample_texts.items())
    ]
    assert_rows(queries.near_duplicates(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "distance, num_segments, tile_rows",
    [(4, 3, 1024), (4, 3, 7), (4, 2, 50), (6, 4, 1024)],
)
def test_spanning_edges_give_same_components_as_all_pairs(
    spark, distance, num_segments, tile_rows
):
    rng = random.Random(distance)

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centres = [rng.getrandbits(64) for _ in range(500)]
    dense_cluster = [
        flip_random_bits(centres[0], rng.randint(1, 5)) for _ in range(300)
    ]
    boundary_cases = [
        flip_random_bits(centre, distance + i % 3 - 1)
        for i, centre in enumerate(centres)
    ]
    fingerprints = {
        to_signed_int64(value)
        for value in [0, 2**64 - 1, *centres, *dense_cluster, *boundary_cases]
    }
    df = spark.createDataFrame([(value,) for value in fingerprints], "fingerprint long")
    edges_df = find_spanning_edges(
        df,
        len(fingerprints),
        split_into_segments(distance, num_segments),
        distance,
        tile_rows,
    )
    assert connected_components(
        fingerprints, edges_df.distinct().collect()
    ) == connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, distance)
    )


def test_segments_cover_every_bit_string_within_covering_radius():
    for distance in range(12):
        for num_fingerprints in (10, 10**11):
            segments = choose_segments(distance, num_fingerprints)
            assert (
                sum(s.width for s in segments) == 64
                and sum(s.threshold + 1 for s in segments) > distance
            )
            for segment in segments:
                primary_masks = [
                    flip_mask
                    for _, flip_mask, is_primary in segment.ways()
                    if is_primary
                ]
                assert (
                    len(primary_masks) == 2**segment.checks
                    and max(map(int.bit_count, primary_masks)) == 1
                )
    assert [
        len(choose_segments(4, num_fingerprints))
        for num_fingerprints in (10**5, 10**10)
    ] == [3, 2]


def test_edge_case_rows_without_broadcast_joins(spark, as_if_large):
    groups_df = find_near_duplicate_groups(table(spark, edge_case_rows())).select(
        "doc_id", "fingerprint", "component_id"
    )
    assert_rows(
        groups_df,
        [
            (doc_id, to_signed_int64(value), min_id)
            for doc_id, value, min_id in brute_force_clusters(edge_case_rows())
        ],
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    docs_df = table(
        spark,
        [
            *edge_case_rows(),
            (11, "two  WORDS", "en", "web"),
            (None, "two words", "en", "web"),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df.select("doc_id"),
        [(doc_id,) for doc_id in (1, None, 5, 7, 7, -9, 10, 11, 2**40)],
    )
