"""Near-duplicate document detection using SimHash and a pivot distance table.

Each distinct fingerprint gets a vector of Hamming distances to a fixed set of pivot fingerprints. By
the triangle inequality, the difference between two vectors at any pivot is a lower bound on the distance
between their fingerprints. Pairs whose bound is too large are pruned, and the remaining candidates are verified.

The same distances determine the partitioning. The bits are split into blocks, and two near-duplicate
fingerprints differ in at most ``max_distance`` of them. Each combination of that many blocks has a family of
pivots that differ from each other only in the remaining blocks. In at least one family, the distance vectors
of two near duplicates thus differ by a constant. Rows are therefore bucketed into cells, once per family, by
their distances relative to its first pivot, with no false negatives. The numbers of blocks and pivots grow
with the number of fingerprints to keep the cells small.
"""

from __future__ import annotations

import math
import random
from dataclasses import dataclass
from functools import partial
from itertools import chain, combinations, islice, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    struct,
    to_json,
    when,
    xxhash64,
)

from airledger.llm.components import (
    EDGE_SCHEMA,
    find_connected_components,
    build_star_edges,
    union_sets,
)
from airledger.llm.tables import KEY_TYPE, MAX_LONG, document_key, text_bytes
from airledger.llm.tasks import (
    Batches,
    as_matrix,
    map_values,
    materialize,
    rebatch_by_key,
)
from airledger.llm.tiles import with_tile_pairs

_FINGERPRINT_BITS = 64


@dataclass(frozen=True)
class SimHash:
    """Similarity and search settings for near-duplicate detection.

    ``seed`` is the XXH64 seed for hashing shingles. Three settings affect only performance: ``cell_size`` is
    the maximum average cell size for random fingerprints, ``pivots_per_family`` is derived from it by
    default, and ``tile_size`` is about half the number of rows compared at once in a skewed cell.
    """

    shingle_words: int = 3
    max_distance: int = 2
    seed: int = 42
    pivots_per_family: int | None = None
    tile_size: int = 512
    cell_size: float = 16

    def __post_init__(self) -> None:
        sizes = (
            self.shingle_words,
            self.pivots_per_family or 1,
            self.tile_size,
            self.cell_size,
        )
        if min(sizes) <= 0 or not 0 <= self.max_distance < _FINGERPRINT_BITS:
            raise ValueError(f"settings out of range: {self}")


def find_near_duplicate_groups(
    docs_df: DataFrame, settings: SimHash = SimHash()
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` (its component's smallest id).

    Null, empty and blank texts have fingerprint 0 and are matched like any other. A text shorter than
    a shingle is treated as one shingle. Each row is fingerprinted from its own text, even if ids are
    duplicated. ``component_id`` is null only if every id in the component is null. Long texts are
    not truncated. Extra columns are ignored, and empty input produces empty output.
    """
    min_id = col("root.id")
    component_id = when(min_id != MAX_LONG, min_id).otherwise(col("doc_id"))
    fingerprints_df = _compute_fingerprints(docs_df, settings)
    joined_df = fingerprints_df.join(
        _find_component_roots(fingerprints_df, settings).select("fingerprint", "root"),
        "fingerprint",
    )
    return joined_df.select("doc_id", "fingerprint", component_id.alias("component_id"))


def drop_near_duplicates(
    docs_df: DataFrame, settings: SimHash = SimHash()
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`find_near_duplicate_groups`.

    The row with the smallest id is kept. Ties are broken by content hashes.
    """
    roots_df = (
        _find_component_roots(_compute_fingerprints(docs_df, settings), settings)
        .filter("node = root")
        .select("node")
    )
    # Cast to the exact type of the roots' join key so the join can reuse the window's shuffle.
    keyed_df = docs_df.select(
        document_key().cast(KEY_TYPE).alias("node"), struct("*").alias("row")
    )
    # The limit of one row per key is also applied before the shuffle, so heavily duplicated rows cause no skew.
    tie_breaker = xxhash64(to_json(col("row").dropFields("text")))
    row_number = F.row_number().over(Window.partitionBy("node").orderBy(tie_breaker))
    deduplicated_df = keyed_df.withColumn("copy", row_number).filter("copy = 1")
    return deduplicated_df.join(roots_df, "node", "left_semi").select("row.*")


def fingerprint(text: bytes, settings: SimHash = SimHash()) -> int:
    """Return a text's SimHash as a signed integer: the bits set in more than half of its shingle hashes."""
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None)
        for offset in range(min(settings.shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(settings.seed)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def generate_pivot_families(
    settings: SimHash, num_fingerprints: int
) -> list[list[int]]:
    """Generate random pivots as signed integers, using the fewest families that keep the cells small."""
    num_fixed_blocks = settings.max_distance
    required_bits = math.log2(max(num_fingerprints / settings.cell_size, 1))
    num_blocks = next(
        (
            n
            for n in range(num_fixed_blocks + 1, _FINGERPRINT_BITS)
            if _FINGERPRINT_BITS * (n - num_fixed_blocks) / n >= required_bits
        ),
        _FINGERPRINT_BITS,
    )
    random_bits = random.Random(settings.seed).getrandbits
    families = []
    for fixed_blocks in combinations(range(num_blocks), num_fixed_blocks):
        base, varying_mask = random_bits(_FINGERPRINT_BITS), sum(
            1 << bit
            for bit in range(_FINGERPRINT_BITS)
            if bit % num_blocks not in fixed_blocks
        )
        # The distance to each additional pivot gives more than two bits of information about a fingerprint.
        num_pivots = settings.pivots_per_family or varying_mask.bit_count() // 2 + 2
        pivots = [
            base ^ (random_bits(_FINGERPRINT_BITS) & varying_mask)
            for _ in range(num_pivots)
        ]
        families.append(np.array(pivots, np.uint64).view(np.int64).tolist())
    return families


def find_near_duplicate_edges(nodes_df: DataFrame, settings: SimHash) -> DataFrame:
    """Return enough edges to connect all ``node, fingerprint`` rows within the maximum distance of each other."""
    families = generate_pivot_families(settings, nodes_df.count())
    distance_exprs = [
        [f"tinyint(bit_count(fingerprint ^ {pivot}L))" for pivot in family]
        for family in families
    ]
    relative_exprs = (
        ", ".join(f"{distance} - {family[0]}" for distance in family)
        for family in distance_exprs
    )
    cells = array(
        *(
            expr(f"xxhash64({family_index}, {differences})")
            for family_index, differences in enumerate(relative_exprs)
        )
    )
    tiled_df = with_tile_pairs(
        nodes_df.withColumn("cell", explode(cells)), ["cell"], settings.tile_size
    )
    group_key = xxhash64("cell", "low_tile", "high_tile").alias("group")
    # A distance vector is much wider than its fingerprint, so compute it after the shuffle.
    partitioned_df = tiled_df.select(group_key, "node", "fingerprint").repartition(
        "group"
    )
    sorted_df = partitioned_df.sortWithinPartitions("group", expr(distance_exprs[0][0]))
    distances_df = sorted_df.withColumn(
        "distances", expr(f"array({', '.join(chain(*distance_exprs))})")
    )
    return distances_df.mapInArrow(
        partial(_compare_sorted_rows, max_distance=settings.max_distance), EDGE_SCHEMA
    )


def _compute_fingerprints(docs_df: DataFrame, settings: SimHash) -> DataFrame:
    fingerprint_col = map_values(
        text_bytes(), partial(fingerprint, settings=settings), "bigint"
    )
    return materialize(
        docs_df.select(
            "doc_id", document_key().alias("key"), fingerprint_col.alias("fingerprint")
        ),
        "fingerprints",
    )


def _find_component_roots(fingerprints_df: DataFrame, settings: SimHash) -> DataFrame:
    """Return the smallest document key of each distinct fingerprint (``node``) and of its component (``root``)."""
    nodes_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("key").alias("node")),
        "distinct-fingerprints",
    )
    roots_df = find_connected_components(find_near_duplicate_edges(nodes_df, settings))
    return nodes_df.join(roots_df, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def _compare_sorted_rows(batches: Batches, max_distance: int) -> Batches:
    """Compare each row with later rows in its group until the first pivot's lower bound exceeds ``max_distance``."""
    for batch in rebatch_by_key(batches, "group"):
        group_keys = batch["group"].to_numpy()
        distances = as_matrix(batch["distances"])
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        roots = left = right = np.arange(len(batch))
        while len(left):
            has_next = right + 1 < len(batch)
            left, right = left[has_next], right[has_next] + 1
            in_range = (group_keys[left] == group_keys[right]) & (
                distances[right, 0] - distances[left, 0] <= max_distance
            )
            left, right = left[in_range], right[in_range]
            candidates = np.flatnonzero(
                np.abs(distances[left] - distances[right]).max(axis=1) <= max_distance
            )
            matches = candidates[
                np.bitwise_count(
                    fingerprints[left[candidates]] ^ fingerprints[right[candidates]]
                )
                <= max_distance
            ]
            roots = union_sets(roots, left[matches], right[matches])
        yield build_star_edges(batch["node"], roots)
