"""Approximate nearest neighbour search using a permutation index.

Each vector is encoded as a permutation prefix: its nearest pivots, sorted by distance. Nearby vectors
have similar prefixes. Each shard builds an inverted index with one posting list per pivot. A query reads
only the posting lists of its own pivots, ranks the vectors by Spearman footrule distance, and then
reranks candidates in that order by exact distance.

There is no fixed candidate limit. Each reranking batch is as large as all previous batches combined, and
the search stops once a batch yields no closer neighbour: early on clustered data, later on unstructured data.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    exists,
    forall,
    inline,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from airledger.llm.tasks import Batches, as_matrix, sample_by_hash, materialize
from airledger.session import new_scratch_path

_ENTRY_SCHEMA = "vec_id bigint, vector array<{}>, pivots array<smallint>"
_SEARCH_RESULT_SCHEMA = "query_id bigint, vec_id array<bigint>, score array<double>"

# Number of vectors per batch when computing distances to the pivots.
_ENCODE_BATCH_SIZE = 1024

# Posting lists covering at least this fraction of a shard are faster to accumulate as dense arrays.
_LONG_POSTING_LIST_FRACTION = 1 / 16


@dataclass(frozen=True)
class PivotConfig:
    """Pivot settings: the maximum number of pivots to sample and the prefix length per vector."""

    count: int = 1024
    prefix: int = 96
    seed: int = 42

    def __post_init__(self) -> None:
        if not 1 <= self.prefix <= self.count < 2**15:
            raise ValueError(f"settings out of range: {self}")


class EncodedVectors(NamedTuple):
    """Vectors of the same dimension and their pivot prefixes, sorted by id."""

    ids: np.ndarray
    vectors: np.ndarray
    prefixes: np.ndarray


class InvertedIndex:
    """Maps each pivot to the rows whose prefix contains it, with higher weights for earlier positions."""

    def __init__(self, prefixes: np.ndarray) -> None:
        self._size, self._length = prefixes.shape
        order = np.argsort(prefixes.ravel(), kind="stable").astype(np.int32)
        pivot_entries = np.split(order, np.cumsum(np.bincount(prefixes.ravel())))
        self._lists = {
            pivot: self._postings(entries)
            for pivot, entries in enumerate(pivot_entries)
            if len(entries)
        }

    def footrule(self, prefix: np.ndarray) -> np.ndarray:
        """Return each row's Spearman footrule distance to ``prefix``. Missing pivots rank just past the prefix end.

        Computed as the distance between disjoint prefixes minus each shared pivot's contribution. The result
        uses the smallest dtype that fits, since NumPy sorts integers of up to 16 bits in linear time.
        """
        max_distance = self._length * (self._length + 1)
        overlap = np.zeros(self._size, np.min_scalar_type(max_distance))
        for position, pivot in enumerate(prefix.tolist()):
            if pivot in self._lists:
                rows, weights = self._lists[pivot]
                # NumPy vectorizes the minimum of two integer arrays, but not of an array and a scalar.
                overlap[rows] += np.minimum(
                    weights, np.full_like(weights, self._length - position)
                )
        return max_distance - 2 * overlap

    def _postings(self, entries: np.ndarray) -> tuple[np.ndarray | slice, np.ndarray]:
        """Return the rows and weights of a posting list. Long lists are dense, with zero weights for absent rows."""
        rows, positions = np.divmod(entries, self._length)
        weights = (self._length - positions).astype(np.min_scalar_type(self._length))
        if len(rows) < _LONG_POSTING_LIST_FRACTION * self._size:
            return rows.astype(np.intp), weights
        dense_weights = np.zeros(self._size, weights.dtype)
        dense_weights[rows] = weights
        return slice(None), dense_weights


@dataclass(frozen=True)
class PermutationIndex:
    """Index of sampled ``pivots`` and ``entries``, which hold each vector, its id and its ``prefix`` nearest pivots."""

    pivots: list[np.ndarray]
    prefix: int
    entries: DataFrame

    @classmethod
    def build(
        cls, vectors: DataFrame, settings: PivotConfig = PivotConfig()
    ) -> PermutationIndex:
        """Index all ``vec_id`` and ``embedding`` rows without a shuffle. Only the pivots are sampled.

        Rows are skipped if the id is null, or if the vector is null, empty, all zeros or has a null or
        non-finite component. Extra columns are ignored. Empty input produces an index that returns no results.
        """
        valid_df = _select_valid_vectors(vectors)
        sample = sample_by_hash(
            valid_df, xxhash64(lit(settings.seed), "vec_id", "vector"), settings.count
        )
        pivots = [
            np.array(pivot)
            for pivot in sorted({tuple(row.vector) for row in sample.collect()})
        ] or [np.ones(1)]
        prefix_len = min(settings.prefix, len(pivots))
        return cls(
            pivots,
            prefix_len,
            materialize(
                _with_prefixes(valid_df, pivots, prefix_len), "permutation-index"
            ),
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        exclude_self: bool = True,
        exhaustive: bool = False,
        block_numbers: int = 1 << 22,
    ) -> DataFrame:
        """Return up to ``k`` nearest neighbours per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        The score is the double-precision Euclidean distance between the original vectors; ties go to the
        smaller id. Queries use the same schema as the index input and match only vectors of the same dimension.
        Duplicate ids on either side are deduplicated, keeping the minimum distance. ``exclude_self`` skips
        the query's own id. ``exhaustive`` reranks every row, which makes the result exact.

        The index is never shuffled. Queries are broadcast in blocks, with one index scan per block. Each
        query block and index shard holds about ``block_numbers`` values (vector components plus pivot indices).
        """
        if k < 1:
            raise ValueError("k must be positive")
        spark = queries.sparkSession
        encoded_df = materialize(
            _with_prefixes(
                _select_valid_vectors(queries).distinct(), self.pivots, self.prefix
            ),
            "queries",
        )
        (n_values,) = encoded_df.agg(F.sum(F.size("vector") + self.prefix)).first()
        n_blocks = math.ceil((n_values or 1) / block_numbers)
        path = new_scratch_path(spark, "neighbours")
        options = {
            "k": k,
            "exclude_self": exclude_self,
            "exhaustive": exhaustive,
            "shard_numbers": block_numbers,
        }
        for block_id in range(n_blocks):
            rows = encoded_df.filter(
                pmod(xxhash64("vec_id", "vector"), lit(n_blocks)) == block_id
            ).toArrow()
            block = spark.sparkContext.broadcast(rows)
            self.entries.mapInArrow(
                partial(_search_partition, block=block, **options),
                _SEARCH_RESULT_SCHEMA,
            ).write.parquet(path, "append")
            block.destroy()

        candidates = (
            spark.read.schema(_SEARCH_RESULT_SCHEMA)
            .parquet(path)
            .select("query_id", inline(arrays_zip("vec_id", "score")))
        )
        neighbours = candidates.groupBy("query_id", "vec_id").agg(
            F.min("score").alias("score")
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        return neighbours.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(col("rank") <= k)

    def recall(self, queries: DataFrame, k: int = 10) -> float:
        """Return recall@k of :meth:`search` against an exact search, or 1 if there are no true neighbours."""
        exact = self.search(queries, k, exhaustive=True)
        approx = self.search(queries, k).withColumn("hit", lit(1))
        hits, total = (
            exact.join(approx, ["query_id", "vec_id"], "left")
            .agg(F.count("hit"), F.count("*"))
            .first()
        )
        return hits / total if total else 1.0

    def save(self, path: str) -> None:
        """Write the index to a new directory."""
        rows = [
            (pivot_id, self.prefix, pivot.tolist())
            for pivot_id, pivot in enumerate(self.pivots)
        ]
        pivots = self.entries.sparkSession.createDataFrame(
            rows, "number int, prefix int, pivot array<double>"
        )
        pivots.coalesce(1).write.parquet(f"{path}/pivots")
        self.entries.write.parquet(f"{path}/entries")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PermutationIndex:
        """Load an index written by :meth:`save`."""
        rows = sorted(spark.read.parquet(f"{path}/pivots").collect())
        return cls(
            [np.array(row.pivot) for row in rows],
            rows[0].prefix,
            spark.read.parquet(f"{path}/entries"),
        )


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Select finite, non-zero vectors with non-null ids. Float32 is kept to halve storage and upcast for comparison."""
    is_float32 = dict(vectors.select("embedding").dtypes)["embedding"] == "array<float>"
    vector = (
        col("embedding")
        .cast(f"array<{'float' if is_float32 else 'double'}>")
        .alias("vector")
    )
    df = vectors.select(col("vec_id").cast("bigint").alias("vec_id"), vector)
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    return df.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("vector", lambda value: value != 0)
    )


def _with_prefixes(
    vectors: DataFrame, pivots: list[np.ndarray], prefix_len: int
) -> DataFrame:
    def encode(batches: Batches) -> Batches:
        for batch in batches:
            for group in _split_by_dimension(batch):
                matrix = as_matrix(group["vector"]).astype(np.float64)
                # Any point is a valid pivot, so tile or truncate pivots to match the vector dimension.
                pivot_matrix = np.array(
                    [np.resize(pivot, matrix.shape[1]) for pivot in pivots]
                )
                chunks = np.split(
                    matrix, range(_ENCODE_BATCH_SIZE, len(matrix), _ENCODE_BATCH_SIZE)
                )
                prefixes = np.concatenate(
                    [
                        find_nearest_pivots(chunk, pivot_matrix, prefix_len)
                        for chunk in chunks
                    ]
                )
                prefix_col = pa.FixedSizeListArray.from_arrays(
                    prefixes.ravel(), prefix_len
                ).cast(pa.list_(pa.int16()))
                yield group.append_column("pivots", prefix_col)

    return vectors.mapInArrow(
        encode,
        _ENTRY_SCHEMA.format(
            vectors.schema["vector"].dataType.elementType.simpleString()
        ),
    )


def find_nearest_pivots(
    vectors: np.ndarray, pivots: np.ndarray, prefix_len: int
) -> np.ndarray:
    """Return the indices of each vector's ``prefix_len`` nearest pivots, nearest first."""
    # Centre the data to avoid precision loss. A vector's squared norm is constant across pivots, so it is omitted.
    centre = np.median(pivots, axis=0)
    distances = ((pivots - centre) ** 2).sum(axis=1) - 2 * (vectors - centre) @ (
        pivots - centre
    ).T
    nearest = np.argpartition(distances, prefix_len - 1, axis=1)[:, :prefix_len]
    order = np.take_along_axis(distances, nearest, axis=1).argsort(axis=1)
    return np.take_along_axis(nearest, order, axis=1).astype(np.int16)


def _split_by_dimension(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    dims = pc.list_value_length(batch["vector"])
    return (batch.filter(pc.equal(dims, dim)) for dim in dims.unique())


def _group_by_dimension(table: pa.Table) -> dict[int, EncodedVectors]:
    batches = table.sort_by("vec_id").combine_chunks().to_batches()
    groups = (
        EncodedVectors(
            group["vec_id"].to_numpy(),
            as_matrix(group["vector"]),
            as_matrix(group["pivots"]),
        )
        for batch in batches
        for group in _split_by_dimension(batch)
    )
    return {group.vectors.shape[1]: group for group in groups}


def _iter_shards(
    batches: Batches, values_per_shard: int
) -> Iterator[tuple[int, EncodedVectors]]:
    """Buffer a partition's batches into shards and yield ``(dimension, shard)`` pairs."""
    buffer, size = [], 0
    for batch in batches:
        buffer.append(batch)
        if (
            size := size
            + len(batch["vector"].flatten())
            + len(batch["pivots"].flatten())
        ) >= values_per_shard:
            yield from _group_by_dimension(pa.Table.from_batches(buffer)).items()
            buffer, size = [], 0
    if buffer:
        yield from _group_by_dimension(pa.Table.from_batches(buffer)).items()


def _search_partition(
    batches: Batches,
    block: Broadcast,
    k: int,
    exclude_self: bool,
    exhaustive: bool,
    shard_numbers: int,
) -> Batches:
    """Emit one row per query in the broadcast block, with its nearest neighbours in this partition."""
    top_k = {}
    queries = _group_by_dimension(block.value)
    for dim, shard in _iter_shards(batches, shard_numbers):
        if dim in queries:
            inverted_index = InvertedIndex(shard.prefixes)
            # With a smaller initial batch, the next would too often find nothing by chance and stop the search early.
            batch_size = (
                len(shard.ids) if exhaustive else 2 * math.isqrt(k * len(shard.ids))
            )
            for query_id, vector, prefix in zip(*queries[dim]):
                ranking = np.argsort(inverted_index.footrule(prefix), kind="stable")
                ranking = (
                    ranking[shard.ids[ranking] != query_id] if exclude_self else ranking
                )
                matches = _rerank(vector, shard, ranking, k, batch_size)
                top_k[query_id] = _select_top_k(
                    *map(np.concatenate, zip(top_k.get(query_id, matches), matches)), k
                )
    if top_k:
        yield pa.record_batch(
            [list(top_k), *map(list, zip(*top_k.values()))],
            names=["query_id", "vec_id", "score"],
        )


def _rerank(
    query: np.ndarray,
    shard: EncodedVectors,
    ranking: np.ndarray,
    k: int,
    batch_size: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top-k ids and exact distances, scanning ``ranking`` until a batch has no top-k candidate."""
    ids = shard.ids[:0]
    scores = np.empty(0)
    offset = 0
    while offset < len(ranking):
        rows = ranking[offset : offset + batch_size]
        distances = np.sqrt(
            ((shard.vectors[rows] - query.astype(np.float64)) ** 2).sum(axis=1)
        )
        is_candidate = distances <= (scores[-1] if len(ids) == k else np.inf)
        if not is_candidate.any():
            break
        ids, scores = _select_top_k(
            np.append(ids, shard.ids[rows[is_candidate]]),
            np.append(scores, distances[is_candidate]),
            k,
        )
        offset = batch_size = offset + len(rows)
    return ids, scores


def _select_top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` distinct ids and their scores, in ascending order of score, then id."""
    order = np.lexsort((ids, scores))
    top_indices = order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]
    return ids[top_indices], scores[top_indices]
