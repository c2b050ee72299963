"""Exact nearest-neighbour search by inner product, implemented as a block matrix join.

Queries and candidates are packed into blocks and quantised to int8. Each task processes a *tile* (one query block and
one candidate block) by multiplying their codes. The quantisation errors bound the error of each product, so a pair is
pruned only if it cannot be in the query's top k, and the result matches a brute-force search.

The first pass shuffles only the codes. Merging the tiles' bounds leaves a few candidate blocks per query, regardless
of the total number of blocks. The float vectors are then shuffled to those blocks only, where the remaining pairs are
rescored in double precision. A heap merge combines the per-block results.
"""

import heapq
from collections.abc import Iterable, Iterator
from itertools import batched, groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from failwatch.llm.documents import materialize

_PRODUCTS_PER_BATCH = 2**18
_MERGE_BATCH_SIZE = 64
_MIN_BLOCK_VALUES = 2**17
# Sums of int8 products are exact in float32 up to 2**24, so fast floating-point matrix multiplication can be used.
_MAX_EXACT_DIMENSIONS = 2**24 // 127**2
# Covers rounding error in the bounds themselves and in the double-precision scores.
_ROUNDING_TOLERANCE = 1e-9


class QuantisedBlock(NamedTuple):
    """A block of vectors and their quantised codes. ``errors`` bounds the norm of ``vectors - scales * codes``."""

    ids: np.ndarray
    scales: np.ndarray
    norms: np.ndarray
    errors: np.ndarray
    codes: np.ndarray
    vectors: np.ndarray


def nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int, block_values: int = 2**22
) -> DataFrame:
    """Return each query's top ``k`` by inner product: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. Ties go to the smaller id, and a query never matches its own
    id. Rows with a null id are dropped, as are vectors that are null, empty, all zero or contain a null or non-finite
    component. Only vectors of the same dimension are compared. Duplicate ids are resolved by keeping the greatest
    vector. Extra columns are ignored, and the result is empty if either input is empty.

    A block holds at most about ``block_values`` components. Larger blocks use more memory but shuffle less data.
    """
    if k < 1:
        raise ValueError("At least one neighbour must be asked for.")
    is_float32 = all(
        dict(df.dtypes)["embedding"] == "array<float>" for df in (queries, candidates)
    )
    sql_type, dtype = ("float", "<f4") if is_float32 else ("double", "<f8")
    valid_queries = materialize(_filter_valid_vectors(queries, sql_type))
    # Duplicate vectors tie, so only the smallest ids can be returned. Keep k + 1, as one may be the query's own id.
    duplicate_rank = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    valid_candidates = materialize(
        _filter_valid_vectors(candidates, sql_type)
        .withColumn("copy", duplicate_rank)
        .filter(F.col("copy") <= k + 1)
        .drop("copy")
    )

    # Use smaller candidate blocks if needed to give every core a tile.
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    candidate_blocks, candidate_counts = _build_blocks(
        valid_candidates, ["dimension"], block_values, parallelism
    )
    candidate_blocks = materialize(
        candidate_blocks.toDF("dimension", "block", "candidate", "candidate_vectors")
    )
    query_blocks, query_counts = _build_blocks(
        valid_queries, ["dimension"], block_values
    )
    code_tiles = _join_block_pairs(
        _replicate_blocks(query_blocks, candidate_counts, "block"),
        candidate_blocks,
        query_counts,
    )
    shortlist = _promising(
        code_tiles.select("dimension", "block", "codes", "candidate"), k
    )
    rescore_blocks, rescore_counts = _build_blocks(
        materialize(valid_queries.join(shortlist, "id")),
        ["dimension", "block"],
        block_values,
    )

    def search_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in (
            row.as_py() for batch in batches for row in batch.to_struct_array()
        ):
            query_block = _deserialize_block(
                tile["codes"], tile["dimension"], tile["vectors"], dtype
            )
            candidate_block = _deserialize_block(
                tile["candidate"], tile["dimension"], tile["candidate_vectors"], dtype
            )
            yield from _search_tile(query_block, candidate_block, k)

    def merge_results(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {
                "query_id": pa.int64(),
                "rank": pa.int32(),
                "vec_id": pa.int64(),
                "score": pa.float64(),
            }
        )
        tile_results = (row for batch in batches for row in batch.to_pylist())
        for rows in batched(_merge_top_k(tile_results, k), 10_000):
            yield pa.record_batch(list(zip(*rows)), schema=schema)

    tiles = _join_block_pairs(rescore_blocks, candidate_blocks, rescore_counts)
    partial_results = tiles.mapInArrow(
        search_tiles, "query_id long, ids array<long>, costs array<double>"
    )
    results_by_query = partial_results.repartition("query_id").sortWithinPartitions(
        "query_id"
    )
    return results_by_query.mapInArrow(
        merge_results, "query_id long, rank int, vec_id long, score double"
    )


def quantise_vectors(ids: np.ndarray, vectors: np.ndarray) -> QuantisedBlock:
    """Quantise each vector to int8 by scaling its largest absolute component to 127 and rounding."""
    exact = vectors.astype(np.float64)
    max_abs = np.abs(exact).max(axis=1)
    scaled = exact / max_abs[:, None] * 127
    codes, scales = np.rint(scaled), max_abs / 127
    norms, errors = (
        np.linalg.norm(matrix, axis=1) * scales for matrix in (scaled, scaled - codes)
    )
    return QuantisedBlock(
        ids,
        scales,
        norms,
        errors + norms * _ROUNDING_TOLERANCE,
        codes.astype(np.int8),
        vectors,
    )


def score_bounds(
    queries: QuantisedBlock, candidates: QuantisedBlock
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on each pair's inner product, from the codes and the Cauchy-Schwarz inequality."""
    compute_dtype = (
        np.float32 if queries.codes.shape[1] <= _MAX_EXACT_DIMENSIONS else np.float64
    )
    products = (
        queries.codes.astype(compute_dtype, copy=False)
        @ candidates.codes.astype(compute_dtype, copy=False).T
    )
    estimates = products * candidates.scales * queries.scales[:, None]
    query_terms = np.column_stack([queries.errors, queries.norms + queries.errors])
    margins = query_terms @ np.stack([candidates.norms, candidates.errors])
    return estimates - margins, estimates + margins


def _filter_valid_vectors(rows: DataFrame, sql_type: str) -> DataFrame:
    vector = F.col("embedding").cast(f"array<{sql_type}>")
    is_finite = F.forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    valid = rows.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    deduplicated = valid.groupBy(F.col("vec_id").cast("long").alias("id")).agg(
        F.max(vector).alias("vector")
    )
    return deduplicated.withColumn("dimension", F.size("vector"))


def _build_blocks(
    vectors: DataFrame, keys: list[str], block_values: int, target_blocks: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Return each key's vectors packed into blocks (``number``, ``codes``, ``vectors``) and its count of ``blocks``."""
    total_values = F.sum("dimension")
    num_blocks = F.greatest(
        F.ceil(total_values / block_values),
        F.least(F.ceil(total_values / _MIN_BLOCK_VALUES), F.lit(target_blocks)),
    )
    block_counts = materialize(vectors.groupBy(*keys).agg(num_blocks.alias("blocks")))
    column_names = [*keys, "number", "codes", "vectors"]

    def serialize_block(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        matrix = (
            group["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(group), -1)
        )
        *code_buffers, vector_bytes = (
            array.tobytes()
            for array in quantise_vectors(group["id"].to_numpy(), matrix)
        )
        return pa.table(
            [[value] for value in (*key, code_buffers, vector_bytes)], column_names
        )

    assigned = vectors.join(block_counts, keys).withColumn(
        "number", F.pmod(F.xxhash64("id"), "blocks")
    )
    schema = f"{assigned.select(*keys, 'number').schema.toNullable().toDDL()}, codes array<binary>, vectors binary"
    return (
        assigned.repartition(*keys, "number")
        .groupBy(*keys, "number")
        .applyInArrow(serialize_block, schema),
        block_counts,
    )


def _replicate_blocks(
    blocks: DataFrame, block_counts: DataFrame, name: str
) -> DataFrame:
    """Replicate each block once per block on the other side of the join, storing that block's number in ``name``."""
    joined = blocks.join(block_counts, block_counts.drop("blocks").columns)
    return joined.withColumn(
        name, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    ).drop("blocks")


def _join_block_pairs(
    query_blocks: DataFrame, candidate_blocks: DataFrame, query_counts: DataFrame
) -> DataFrame:
    """Join each query block to the candidate block referenced by its ``block`` column."""
    replicated = _replicate_blocks(candidate_blocks, query_counts, "number").hint(
        "merge"
    )
    return query_blocks.join(replicated, ["dimension", "block", "number"])


def _promising(tiles: DataFrame, k: int) -> DataFrame:
    """Return, per query ``id``, each ``block`` whose upper bound is at least the query's k-th highest lower bound."""

    def compute_bounds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in (
            row.as_py() for batch in batches for row in batch.to_struct_array()
        ):
            block_pair = (
                _deserialize_block(tile[column], tile["dimension"])
                for column in ("codes", "candidate")
            )
            for queries, top_lower_bounds, upper_bounds in _iter_score_bounds(
                *block_pair, k
            ):
                block_ids = np.full(len(top_lower_bounds), tile["block"])
                columns = [
                    queries.ids,
                    block_ids,
                    list(top_lower_bounds),
                    upper_bounds.max(axis=1),
                ]
                yield pa.record_batch(columns, ["id", "block", "floors", "ceiling"])

    bounds = materialize(
        tiles.mapInArrow(
            compute_bounds, "id long, block long, floors array<double>, ceiling double"
        )
    )
    rank = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("floor")))
    thresholds = (
        bounds.select("id", F.explode("floors").alias("floor"))
        .withColumn("place", rank)
        .filter(f"place = {k}")
    )
    return (
        bounds.join(thresholds, "id", "left")
        .filter("floor is null or ceiling >= floor")
        .select("id", "block")
    )


def _deserialize_block(
    buffers: list[bytes], dimension: int, vector_bytes: bytes = b"", dtype: str = "<f4"
) -> QuantisedBlock:
    ids, *stats, codes = map(np.frombuffer, buffers, ("<i8", "<f8", "<f8", "<f8", "i1"))
    vectors = np.frombuffer(vector_bytes, dtype).reshape(len(ids), -1)
    return QuantisedBlock(
        ids, *stats, codes.reshape(-1, dimension).astype(np.float32), vectors
    )


def _iter_score_bounds(
    all_queries: QuantisedBlock, candidates: QuantisedBlock, k: int
) -> Iterator[tuple[QuantisedBlock, np.ndarray, np.ndarray]]:
    """Yield batches of queries with each query's ``k`` highest lower bounds and the upper bounds of all its pairs.

    Both bounds are negative infinity for self-matches. A bound that overflows never prunes a pair.
    """
    batch_size = max(_PRODUCTS_PER_BATCH // len(candidates.ids), 1)
    kth = max(len(candidates.ids) - k, 0)
    for start in range(0, len(all_queries.ids), batch_size):
        queries = QuantisedBlock(
            *(array[start : start + batch_size] for array in all_queries)
        )
        lower_bounds, upper_bounds = score_bounds(queries, candidates)
        is_self_match = queries.ids[:, None] == candidates.ids
        lower_bounds[is_self_match | np.isnan(lower_bounds)] = upper_bounds[
            is_self_match
        ] = -np.inf
        lower_bounds.partition(kth, axis=1)
        yield queries, lower_bounds[:, kth:], upper_bounds


def _search_tile(
    all_queries: QuantisedBlock, candidates: QuantisedBlock, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k`` in the tile, with scores negated as ``costs`` so that the lists are ascending."""
    for queries, top_lower_bounds, upper_bounds in _iter_score_bounds(
        all_queries, candidates, k
    ):
        is_self_match = queries.ids[:, None] == candidates.ids
        rows, columns = np.nonzero(
            ~(
                is_self_match
                | (upper_bounds < top_lower_bounds.min(axis=1, keepdims=True))
            )
        )

        # Accumulate one component at a time so that identical vectors get identical scores in every tile.
        scores = np.zeros(len(rows))
        for left, right in zip(
            queries.vectors.T.astype(np.float64), candidates.vectors.T
        ):
            scores += left[rows] * right[columns]

        order = np.lexsort((candidates.ids[columns], -scores, rows))
        top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
        offsets = np.searchsorted(rows[top_k], np.arange(len(queries.ids) + 1))
        ids = pa.ListArray.from_arrays(offsets, candidates.ids[columns[top_k]])
        costs = pa.ListArray.from_arrays(offsets, -scores[top_k])
        yield pa.record_batch({"query_id": queries.ids, "ids": ids, "costs": costs})


def _merge_top_k(
    tile_results: Iterable[dict], k: int
) -> Iterator[tuple[int, int, int, float]]:
    """Merge each query's per-tile results into its top ``k``, in batches so memory does not grow with tile count."""
    for query_id, query_results in groupby(tile_results, itemgetter("query_id")):
        top_k = []
        for batch in batched(query_results, _MERGE_BATCH_SIZE):
            top_k = list(
                islice(
                    heapq.merge(
                        top_k, *(zip(row["costs"], row["ids"]) for row in batch)
                    ),
                    k,
                )
            )
        for rank, (cost, vec_id) in enumerate(top_k, 1):
            yield query_id, rank, vec_id, -cost
