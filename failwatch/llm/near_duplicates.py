"""Groups near-duplicate documents, using circulant MinHash for candidates and exact Jaccard similarity to verify them.

Bucket sizes are not capped, and the pairs within a bucket are never materialized. Instead, each stage reduces the
work left for the next:

1. Documents with identical shingle sets are collapsed into one *node*.
2. Each node is compared with the first node of each of its buckets, which links most near duplicates in linear time.
3. A bucket is resolved once all of its nodes are connected. Nodes with too many unshared shingles to reach the
   threshold, such as those that only share boilerplate, are pruned from the remaining buckets.
4. Buckets that share nodes form a *cluster* (the ``crowd`` column), such as the pages of one template. A cluster is
   compared once rather than per band, and each of its sets is delta-encoded against the cluster's majority shingles
   to keep the shuffle small.
5. The remaining nodes are split into blocks of bounded size. Each task compares them exactly and returns only
   spanning edges.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from failwatch.llm.components import connected_components, with_roots
from failwatch.llm.documents import KEY_TYPE, to_keyed_rows, to_keyed_texts, materialize
from failwatch.llm.minhash import (
    CirculantMinHash,
    required_band_count,
    iter_shingle_sets,
    find_spanning_edges,
)
from failwatch.llm.words import (
    hash_words,
    generate_hash_key,
    lengths_to_offsets,
    slice_text_batches,
)
from failwatch.operators.sifting import bloom_split, bloom_join

# Fixed per-node cost added to the size of its delta, so that the number of nodes in a block is also bounded.
_NODE_WEIGHT = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search settings for near-duplicate detection."""

    # Two documents match if 100 * intersection >= percent * union, over their sets of shingle_words-word shingles.
    percent: int = 80
    shingle_words: int = 5
    # Probability that a pair exactly at the threshold shares no bucket. It drops sharply above the threshold.
    miss_rate: float = 1e-6
    # Shingles per block of an unresolved bucket. Bounds task memory and does not affect the result.
    block_shingles: int = 2**16
    seed: int = 1


def find_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in the document's connected component, and ``kept`` is true if it equals
    ``doc_id``. Text that is null or has no words has no shingles and matches nothing. Rows that share an id are
    evaluated on their own text, and duplicate rows get the same result. Null ids sort last. Empty input returns no
    rows, and extra columns are ignored.
    """
    labelled = _label_components(docs, similarity)
    is_kept = F.col("key.doc_id").eqNullSafe(F.col("component_id"))
    return labelled.select(
        "key.doc_id", "n_shingles", "component_id", is_kept.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each group from ``find_duplicate_groups``.

    Rows with the same id and text count as one.
    """
    labelled = materialize(_label_components(docs, similarity))
    min_id_rows = labelled.filter(F.col("key.doc_id").eqNullSafe(F.col("component_id")))
    representatives = (
        min_id_rows.groupBy("root")
        .agg(F.min("key").alias("key"))
        .select("key", F.lit(True).alias("stays"))
    )
    by_key = representatives.union(labelled.select("key", F.lit(False))).groupBy("key")
    key_stats = by_key.agg(
        F.max("stays").alias("stays"), F.count_if(~F.col("stays")).alias("rows")
    )
    duplicate_keys = materialize(key_stats.filter("rows > 1 or not stays"))

    maybe_duplicates, unaffected = bloom_split(
        to_keyed_rows(docs), duplicate_keys, "key"
    )
    first_doc = F.min_by("doc", F.col("doc").dropFields("text").cast("string")).alias(
        "doc"
    )
    deduplicated = (
        maybe_duplicates.join(duplicate_keys, "key", "left")
        .filter("stays is not false")
        .groupBy("key")
        .agg(first_doc)
    )
    return unaffected.union(deduplicated).select("doc.*")


def _label_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    if not 0 < similarity.percent <= 100:
        raise ValueError("The similarity must be a percentage above 0.")
    texts = to_keyed_texts(docs)
    hash_key = generate_hash_key()
    sketches = materialize(
        _compute_sketches(texts, similarity, hash_key).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    nodes = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(
            F.min("row").alias("node"),
            F.min("key.doc_id").alias("first_id"),
            *(F.any_value(name).alias(name) for name in ("key", "buckets")),
        )
    )
    members = materialize(_find_candidate_buckets(nodes))
    candidate_keys = materialize(
        nodes.join(members.select("node").distinct(), "node").select("key", "node")
    )
    shingle_sets = materialize(
        _compute_shingle_sets(
            bloom_join(texts, candidate_keys, "key").dropDuplicates(["key"]),
            similarity,
            hash_key,
        )
    )

    components = connected_components(
        _link_to_first_nodes(members, shingle_sets, similarity)
    )
    unresolved = materialize(
        _filter_unresolved_buckets(
            materialize(
                with_roots(members.filter("node > first"), components).drop("first")
            )
        )
    )
    shingle_sets = materialize(
        shingle_sets.join(unresolved.select("node", "root").distinct(), "node")
    )
    candidates = materialize(_prune_candidates(unresolved, shingle_sets, similarity))
    components = connected_components(
        components.union(
            _links_in_blocks(
                _delta_encode_by_cluster(candidates, shingle_sets), similarity
            )
        )
    )

    node_roots = materialize(
        with_roots(nodes.select("fingerprint", "node", "first_id"), components)
    )
    labelled_nodes = node_roots.join(
        materialize(
            node_roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
        ),
        "root",
    )
    return sketches.join(labelled_nodes, "fingerprint", "left").select(
        "key",
        "n_shingles",
        F.coalesce("root", "row").alias("root"),
        F.coalesce("component_id", "key.doc_id").alias("component_id"),
    )


def _compute_sketches(
    texts: DataFrame, similarity: SimilarityConfig, hash_key: int
) -> DataFrame:
    num_bands = required_band_count(similarity.percent / 100, similarity.miss_rate)
    shingle_words = similarity.shingle_words
    seed = similarity.seed

    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        minhash = CirculantMinHash(num_bands, seed)
        for batch in slice_text_batches(batches):
            *hashes, offsets = hash_words(pc.ascii_lower(batch["text"]), hash_key)
            minhash_sets, shingle_sets = (
                list(iter_shingle_sets(word_hashes, offsets, shingle_words))
                for word_hashes in hashes
            )
            buckets = pa.ListArray.from_arrays(
                np.arange(len(shingle_sets) + 1) * num_bands,
                minhash.buckets(minhash_sets).ravel(),
            )
            fingerprints = [
                xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
            ]
            columns = [
                batch["key"],
                list(map(len, shingle_sets)),
                fingerprints,
                buckets,
            ]
            yield pa.record_batch(
                columns, ["key", "n_shingles", "fingerprint", "buckets"]
            )

    return texts.mapInArrow(
        sketch_batches,
        f"key {KEY_TYPE}, n_shingles long, fingerprint binary, buckets array<long>",
    )


def _compute_shingle_sets(
    texts: DataFrame, similarity: SimilarityConfig, hash_key: int
) -> DataFrame:
    shingle_words = similarity.shingle_words

    def shingle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            _, check_hashes, offsets = hash_words(
                pc.ascii_lower(batch["text"]), hash_key
            )
            shingle_sets = list(iter_shingle_sets(check_hashes, offsets, shingle_words))
            shingles = pa.ListArray.from_arrays(
                lengths_to_offsets(list(map(len, shingle_sets))),
                np.concatenate(shingle_sets),
            )
            yield pa.record_batch({"node": batch["node"], "shingles": shingles})

    return texts.select("node", "text").mapInArrow(
        shingle_batches, "node long, shingles array<long>"
    )


def _find_candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Return the members of buckets with more than one node, each with its bucket's ``first`` node."""
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    node_ranges = members.groupBy("bucket").agg(
        F.min("node").alias("first"), F.max("node").alias("last")
    )
    return bloom_join(
        members, materialize(node_ranges.filter("first < last").drop("last")), "bucket"
    )


def _link_to_first_nodes(
    members: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    pairs = members.filter("node > first").select("node", "first").distinct()
    paired_sets = pairs.join(shingle_sets, "node").join(
        shingle_sets.toDF("first", "others"), "first"
    )
    intersection_size = F.size(F.array_intersect("shingles", "others"))
    total_size = F.size("shingles") + F.size("others")
    is_similar = (
        intersection_size.cast("long") * (100 + similarity.percent)
        >= total_size.cast("long") * similarity.percent
    )
    return paired_sets.filter(is_similar).select("node", "first")


def _filter_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return the members of buckets that still span multiple components."""
    bucket_status = members.groupBy("bucket").agg(
        (F.min("root") < F.max("root")).alias("is_open")
    )
    return members.join(
        materialize(bucket_status.filter("is_open").select("bucket")),
        "bucket",
        "left_semi",
    )


def _prune_candidates(
    members: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the members that could still match a node in another component, with their set ``size``.

    Only shingles that occur in multiple components can contribute to such a match. A node is pruned if it has too few
    of them to reach the threshold even against the smallest set in the bucket.
    """
    occurrences = shingle_sets.select(
        "node",
        "root",
        F.size("shingles").cast("long").alias("size"),
        F.explode("shingles"),
    )
    shingle_status = occurrences.groupBy("col").agg(
        (F.min("root") < F.max("root")).alias("is_shared")
    )
    shared_shingles = materialize(shingle_status.filter("is_shared").select("col"))
    shared_counts = (
        occurrences.join(shared_shingles, "col", "left_semi")
        .groupBy("node", "size")
        .agg(F.count("*").alias("shared"))
    )

    shared, size = F.col("shared"), F.col("size")
    candidates = members.join(
        materialize(shared_counts.filter(shared * 100 >= size * similarity.percent)),
        "node",
    )
    min_sizes = materialize(
        candidates.groupBy("bucket").agg(F.min(size).alias("smallest"))
    )
    can_reach_threshold = (
        shared * (100 + similarity.percent)
        >= (size + F.col("smallest")) * similarity.percent
    )
    return (
        candidates.join(min_sizes, "bucket")
        .filter(can_reach_threshold)
        .select("bucket", "node", "root", "size")
    )


def _delta_encode_by_cluster(members: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """Return the members with ``differences``, the symmetric difference from their cluster's majority shingles.

    A cluster is merged into a single bucket unless that would increase the total number of pairs. This happens when
    the cluster is a long chain of small buckets, in which case the original buckets are kept.
    """
    buckets = materialize(
        members.groupBy("bucket").agg(
            F.min("node").alias("first"), (F.count("*") ** 2).alias("pairs")
        )
    )
    joined = members.join(buckets, "bucket")
    node_clusters = connected_components(joined.select("node", "first")).toDF(
        "node", "crowd"
    )
    clustered = materialize(
        joined.join(node_clusters, "node", "left").withColumn(
            "crowd", F.coalesce("crowd", "node")
        )
    )

    node_count = F.count_distinct("node")
    pair_count = F.sum(F.when(F.col("node") == F.col("first"), F.col("pairs")))
    cluster_stats = clustered.groupBy("crowd").agg(
        node_count.alias("nodes"), (node_count**2 <= pair_count).alias("is_dense")
    )
    clusters = materialize(cluster_stats.filter("nodes > 1"))
    shingle_sets = materialize(
        shingle_sets.join(clustered.select("node", "crowd", "size").distinct(), "node")
    )

    shingle_counts = (
        shingle_sets.select("crowd", F.explode("shingles"))
        .groupBy("crowd", "col")
        .count()
        .join(clusters, "crowd")
    )
    majority_sets = materialize(
        shingle_counts.filter("2 * count > nodes")
        .groupBy("crowd")
        .agg(F.collect_list("col").alias("common"))
    )
    common = F.coalesce("common", F.array())
    differences = F.concat(
        F.array_except("shingles", common), F.array_except(common, "shingles")
    ).alias("differences")
    encoded = shingle_sets.join(majority_sets, "crowd", "left").select(
        "node", "root", "size", differences
    )

    bucket = (
        F.when(F.col("is_dense"), F.col("crowd"))
        .otherwise(F.col("bucket"))
        .alias("bucket")
    )
    return materialize(
        clustered.join(clusters, "crowd")
        .select(bucket, "node")
        .distinct()
        .join(encoded, "node")
    )


def _links_in_blocks(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compare each bucket's blocks pairwise, skipping pairs within its largest component (the *core*)."""
    component_weights = members.groupBy("bucket", "root").agg(
        F.sum(F.size("differences") + _NODE_WEIGHT).alias("weight")
    )
    block_plans = component_weights.groupBy("bucket").agg(
        F.max_by("root", F.struct("weight", "root")).alias("core"),
        F.ceil(F.max("weight") / similarity.block_shingles).alias("core_blocks"),
        F.ceil((F.sum("weight") - F.max("weight")) / similarity.block_shingles).alias(
            "other_blocks"
        ),
    )
    core_blocks = F.col("core_blocks")
    other_blocks = F.col("other_blocks")
    in_core = F.col("root") == F.col("core")
    node_hash = F.xxhash64("node")
    block_id = F.when(in_core, other_blocks + F.pmod(node_hash, core_blocks)).otherwise(
        F.pmod(node_hash, other_blocks)
    )
    partner_blocks = F.sequence(
        F.lit(0),
        F.when(in_core, other_blocks).otherwise(other_blocks + core_blocks) - 1,
    )
    tiles = (
        members.join(materialize(block_plans.filter(other_blocks > 0)), "bucket")
        .select(
            "bucket",
            "root",
            "size",
            "differences",
            block_id.alias("own"),
            F.explode(partner_blocks).alias("partner"),
        )
        .filter("own != partner")
        .withColumns(
            {"low": F.least("own", "partner"), "high": F.greatest("own", "partner")}
        )
    )
    percent = similarity.percent

    def compare_tile(tile: pa.Table) -> pa.Table:
        differences = tile["differences"].combine_chunks()
        columns = (
            differences.flatten(),
            differences.value_lengths(),
            tile["size"],
            tile["root"],
        )
        edges = list(
            find_spanning_edges(*(column.to_numpy() for column in columns), percent)
        )
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "root"]
        )

    # Repartition explicitly: a join's partitioning by bucket would satisfy the groupBy, putting all of a bucket's
    # tiles in one task.
    tile_key = "bucket", "low", "high"
    return (
        tiles.repartition(*tile_key)
        .groupBy(*tile_key)
        .applyInArrow(compare_tile, "node long, root long")
    )
