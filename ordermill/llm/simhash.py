"""Near-duplicate detection by grouping SimHash fingerprints within a small Hamming distance."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ordermill.llm.anchors import FINGERPRINT_BITS, choose_segments, find_spanning_edges
from ordermill.llm.documents import (
    IDENTITY_COLUMNS,
    select_with_identity,
    identity_columns,
    map_column,
    pack_rows,
    unpack_rows,
    exclude_documents,
)
from ordermill.operators.components import connected_components
from ordermill.operators.lookup import Lookup
from ordermill.operators.ranking import dedupe_latest
from ordermill.sources.workspace import checkpoint_eagerly, checkpoint_with_metrics

_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16 - 1


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return the unsigned SimHash of UTF-8 text: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Every occurrence of a shingle is counted. A
    text with fewer than ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, int)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little")


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return each document's identity columns and :func:`compute_simhash` fingerprint, stored as a signed long."""

    def hash_batch(texts: pa.Array) -> list[np.ndarray]:
        fingerprints = [
            compute_simhash(text, shingle_words)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        return [np.array(fingerprints, np.uint64).view(np.int64)]

    return map_column(
        select_with_identity(docs), "text", lambda: hash_batch, "fingerprint long"
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return one row per document with its identity columns, ``fingerprint``, ``group`` and ``component_id``.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. ``component_id`` is the
    minimum id in a document's connected component, and ``group`` is the minimum fingerprint. Fingerprints are
    deduplicated before comparison, so exact duplicates add no comparison cost.

    Null, empty and blank texts all have fingerprint 0 and are matched like any other. Long texts are not truncated.
    Duplicate rows and rows with null ids are preserved; a group with only null ids has a null ``component_id``. Other
    columns are ignored. Empty input returns an empty result.
    """
    return group_fingerprints(
        checkpoint_eagerly(compute_fingerprints(docs, shingle_words)), max_distance
    )


def group_fingerprints(fingerprints_df: DataFrame, max_distance: int = 4) -> DataFrame:
    """Add ``group`` and ``component_id`` to ``doc_id``/``fingerprint`` rows; see :func:`find_near_duplicate_groups`."""
    distinct_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
    )
    distinct_df, metrics = checkpoint_with_metrics(distinct_df, rows=F.count("*"))
    segments = choose_segments(max_distance, metrics["rows"])
    components_df = connected_components(
        find_spanning_edges(distinct_df, metrics["rows"], segments, max_distance)
    )

    # A document with no exact or near duplicate is a singleton group and needs no row in the lookup.
    duplicates_df = distinct_df.join(
        components_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    duplicates_df = duplicates_df.where("copies > 1 OR component IS NOT NULL")
    duplicates_df = checkpoint_eagerly(
        duplicates_df.select(
            "fingerprint",
            "first_id",
            F.coalesce("component", "fingerprint").alias("group"),
        )
    )
    component_ids = Lookup.of(
        duplicates_df.groupBy("group").agg(F.min("first_id").alias("component_id")),
        "group",
    )
    grouped_df = Lookup.of(
        component_ids.attach(duplicates_df.drop("first_id")), "fingerprint"
    ).attach(fingerprints_df)
    group_columns = {
        "group": F.coalesce("group", "fingerprint"),
        "component_id": F.coalesce("component_id", "doc_id"),
    }
    return grouped_df.withColumns(group_columns)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one full row, the one with the minimum id, per group from :func:`find_near_duplicate_groups`.

    Non-null ids take precedence over null ids. Ties between rows with the same id are broken by their values.
    """
    groups_df = find_near_duplicate_groups(docs, shingle_words, max_distance)
    min_id_df = (
        groups_df.where("doc_id <=> component_id")
        .groupBy("group", *IDENTITY_COLUMNS)
        .count()
    )
    representatives = Lookup.of(
        dedupe_latest(min_id_df, ["group"], ["text_hash"]),
        *IDENTITY_COLUMNS,
        most=F.max("count")
    )
    excluded_df = (
        representatives.where(F.col("count") == 1)
        .select()
        .attach(groups_df, "left_anti")
    )
    unique_df = exclude_documents(docs, excluded_df)
    if representatives.measured["most"] in (None, 1):
        return unique_df
    tied_df = (
        representatives.where(F.col("count") > 1)
        .select()
        .attach(pack_rows(docs, *identity_columns()), "left_semi")
    )
    return unique_df.union(
        unpack_rows(
            dedupe_latest(tied_df, IDENTITY_COLUMNS, [F.xxhash64(F.to_json("row"))])
        )
    )
