"""Link 64-bit fingerprints within a small Hamming distance using the anchor-points algorithm.

Follows Afrati et al., "Anchor-Points Algorithms for Hamming and Edit Distances Using MapReduce" (ICDT 2014). Anchors
are the codewords of a covering code, so every bit string has a home anchor within the covering radius. Each string is
replicated to all anchors within that radius plus the threshold, which includes the home anchor of every neighbour.
Those probe copies (``resides`` is false) are compared with the home copies (``resides`` is true) at the same anchor.

Using all 64 bits would need more than 100,000 copies at a threshold of 4. The bits are therefore split into segments
such that the sum of ``threshold + 1`` exceeds the maximum distance. Any two neighbours are then within the threshold
in at least one segment. Each segment uses its own Hamming code, with covering radius 1.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.documents import split_by_budget, concat_ranges
from ordermill.operators.lookup import Lookup
from ordermill.session import get_shuffle_partitions

FINGERPRINT_BITS = 64
COVERING_RADIUS = 1
_MAX_SEGMENT_THRESHOLD = 2
# Approximate cost of shuffling one copy, measured in comparisons.
_COMPARISONS_PER_COPY = 200
_COPIES_PER_CALL, _PAIRS_AT_ONCE = 250_000, 2**20


@dataclass(frozen=True)
class Segment:
    """A range of ``width`` fingerprint bits starting at bit ``shift``.

    The longest Hamming code that fits covers the lowest bits; the remaining bits are unconstrained.
    """

    shift: int
    width: int
    threshold: int

    @property
    def checks(self) -> int:
        """The number of parity checks. One in ``2 ** checks`` bit strings is an anchor."""
        return (self.width + 1).bit_length() - 1

    @property
    def reach(self) -> int:
        """The size of the Hamming ball whose radius is the covering radius plus the threshold."""
        return sum(
            math.comb(self.width, num_flips)
            for num_flips in range(COVERING_RADIUS + self.threshold + 1)
        )

    @property
    def copies(self) -> float:
        """The mean replication factor: one probe copy per anchor in range, plus one home copy."""
        return self.reach / 2**self.checks + 1

    def bits(self, fingerprint: Column) -> Column:
        """Extract this segment's bits from a fingerprint."""
        return F.shiftrightunsigned(fingerprint, self.shift).bitwiseAND(
            2**self.width - 1
        )

    def syndrome(self, fingerprint: Column) -> Column:
        """Return the segment's failed parity checks as a bitmask, which is 0 for an anchor."""
        masks = (
            sum(
                1 << bit
                for bit in range(self.width)
                if self._checked_by(bit) >> check & 1
            )
            for check in range(self.checks)
        )
        return sum(
            F.bit_count(self.bits(fingerprint).bitwiseAND(mask)) % 2 * 2**i
            for i, mask in enumerate(masks)
        )

    def ways(self) -> Iterator[tuple[int, int, bool]]:
        """Yield ``(syndrome, flip_mask, is_home)`` for every bit-flip pattern that leads to an anchor in range."""
        seen_syndromes = set()
        for num_flips in range(COVERING_RADIUS + self.threshold + 1):
            for flipped in combinations(range(self.width), num_flips):
                syndrome = reduce(xor, map(self._checked_by, flipped), 0)
                flip_mask = sum(1 << bit for bit in flipped)
                yield syndrome, flip_mask, False
                if syndrome not in seen_syndromes:
                    seen_syndromes.add(syndrome)
                    yield syndrome, flip_mask, True

    def _checked_by(self, bit: int) -> int:
        return bit + 1 if bit + 1 < 2**self.checks else 0


def split_into_segments(max_distance: int, num_segments: int) -> list[Segment]:
    """Split the bits about evenly, so that any pair within ``max_distance`` is within some segment's threshold."""
    bounds = [FINGERPRINT_BITS * i // num_segments for i in range(num_segments + 1)]
    return [
        Segment(
            bounds[i],
            bounds[i + 1] - bounds[i],
            (max_distance + 1 + i) // num_segments - 1,
        )
        for i in range(num_segments)
    ]


def choose_segments(max_distance: int, num_fingerprints: int) -> list[Segment]:
    """Return the lowest-cost split. Wide segments need more copies but have more anchors, which suits large corpora."""

    def estimate_cost(segments: list[Segment]) -> float:
        return sum(
            s.copies * _COMPARISONS_PER_COPY + num_fingerprints * s.reach / 2**s.width
            for s in segments
        )

    if not 0 <= max_distance < FINGERPRINT_BITS // 2:
        raise ValueError(
            f"The distance must be from 0 to {FINGERPRINT_BITS // 2 - 1} bits"
        )
    # A split for a larger distance also finds all closer pairs.
    distance = max(max_distance, 1)
    min_segments = max(2, math.ceil((distance + 1) / (_MAX_SEGMENT_THRESHOLD + 1)))
    return min(
        (
            split_into_segments(distance, n)
            for n in range(min_segments, max(min_segments, distance // 2 + 1) + 1)
        ),
        key=estimate_cost,
    )


def find_spanning_edges(
    fingerprints: DataFrame,
    num_fingerprints: int,
    segments: list[Segment],
    max_distance: int,
    tile_size: int = 1024,
) -> DataFrame:
    """Return ``(node, other)`` edges with the same connected components as all close pairs of distinct fingerprints.

    Candidate pairs are never shuffled, and each task emits at most one edge per fingerprint it sees. To handle skew, an
    anchor with more than ``tile_size`` probe copies is split into independently compared tiles, each with about that
    many home copies and probe copies.
    """
    num_partitions = get_shuffle_partitions(fingerprints.sparkSession)
    num_copies = num_fingerprints * sum(segment.copies for segment in segments)
    min_calls = max(1, math.ceil(num_copies / _COPIES_PER_CALL))
    num_calls = num_partitions * math.ceil(min_calls / num_partitions)
    # Repartition first: fingerprints are small enough to fit in a few tasks, which would then do all the replication.
    tiles = _assign_tiles(
        _replicate_to_anchors(
            fingerprints.repartition(min(num_partitions, min_calls)), segments
        ),
        tile_size,
    )
    bucketed = tiles.withColumn(
        "call", F.pmod("tile", F.lit(num_calls)).cast("int")
    ).repartitionById(num_partitions, "call")
    return bucketed.groupBy("call").applyInArrow(
        lambda copies: _link_close_fingerprints(copies, max_distance),
        "node long, other long",
    )


def _replicate_to_anchors(
    fingerprints: DataFrame, segments: list[Segment]
) -> DataFrame:
    """Return one row per copy: ``anchor``, ``fingerprint`` and ``resides`` (true for home copies, false for probes)."""
    fingerprint = F.col("fingerprint")
    segment_structs = (
        F.struct(
            F.lit(i).alias("segment"),
            s.bits(fingerprint).alias("bits"),
            s.syndrome(fingerprint).alias("syndrome"),
        )
        for i, s in enumerate(segments)
    )
    flip_patterns = [
        (i, *pattern)
        for i, segment in enumerate(segments)
        for pattern in segment.ways()
    ]
    flip_patterns = pa.table(
        list(map(list, zip(*flip_patterns))),
        names=["segment", "syndrome", "flips", "resides"],
    )
    copies = fingerprints.select(fingerprint, F.inline(F.array(*segment_structs)))
    copies = copies.join(
        F.broadcast(fingerprints.sparkSession.createDataFrame(flip_patterns)),
        ["segment", "syndrome"],
    )
    anchor = F.col("bits").bitwiseXOR(F.col("flips")) * len(segments) + F.col("segment")
    return copies.select(anchor.alias("anchor"), fingerprint, "resides")


def _assign_tiles(copies: DataFrame, tile_size: int) -> DataFrame:
    """Replace ``anchor`` with a salted ``tile`` key, so each of its home/probe pairs shares exactly one tile."""
    is_home = F.col("resides")
    grid_sizes = copies.groupBy("anchor").agg(
        F.ceil(F.count_if(is_home) / tile_size).alias("rows"),
        F.ceil(F.count_if(~is_home) / tile_size).alias("columns"),
    )
    copies = Lookup.of(grid_sizes.where("columns > 1"), "anchor").attach(copies)
    num_rows, num_cols = (F.greatest(name, F.lit(1)) for name in ("rows", "columns"))
    salt = F.pmod(
        F.xxhash64("fingerprint"), F.when(is_home, num_rows).otherwise(num_cols)
    )
    copies = copies.withColumn(
        "across",
        F.explode(
            F.sequence(F.lit(0), F.when(is_home, num_cols).otherwise(num_rows) - 1)
        ),
    )
    tile_index = F.when(is_home, salt * num_cols + F.col("across")).otherwise(
        F.col("across") * num_cols + salt
    )
    # A hash collision between tiles only causes extra comparisons.
    return copies.select(
        F.xxhash64("anchor", tile_index).alias("tile"), "fingerprint", "resides"
    )


def _link_close_fingerprints(copies: pa.Table, max_distance: int) -> pa.Table:
    """Compare home and probe copies within each tile, and link each fingerprint to the smallest in its component."""
    tiles, fingerprints, is_home = (
        copies[name].to_numpy() for name in ("tile", "fingerprint", "resides")
    )
    distinct, node_ids = np.unique(fingerprints, return_inverse=True)
    tile_order = np.argsort(tiles)
    home_rows = tile_order[is_home[tile_order]]
    probe_rows = tile_order[~is_home[tile_order]]
    probe_starts = np.searchsorted(tiles[probe_rows], tiles[home_rows])
    probe_counts = (
        np.searchsorted(tiles[probe_rows], tiles[home_rows], side="right")
        - probe_starts
    )

    bits = fingerprints.view(np.uint64)
    roots = np.arange(len(distinct))
    for start, stop in split_by_budget(probe_counts, _PAIRS_AT_ONCE):
        left = home_rows[start:stop].repeat(probe_counts[start:stop])
        right = probe_rows[
            concat_ranges(probe_starts[start:stop], probe_counts[start:stop])
        ]
        is_close = np.bitwise_count(bits[left] ^ bits[right]) <= max_distance
        roots = _union_find(roots, node_ids[left[is_close]], node_ids[right[is_close]])
    is_non_root = roots != np.arange(len(distinct))
    return pa.table(
        {"node": distinct[is_non_root], "other": distinct[roots[is_non_root]]}
    )


def _union_find(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each ``(left, right)`` pair and return each node's root, the smallest member of its set."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
