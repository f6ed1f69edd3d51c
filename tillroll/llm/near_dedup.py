"""Near-duplicate detection using b-bit MinHash, with exact verification on full shingle sets.

Documents with identical shingle sets form one *node*. Nodes that share an LSH band key are candidates. Packed
signatures filter out clearly dissimilar pairs, and the rest are compared exactly. No step materializes all pairs in a
bucket:

1. Each candidate is assigned to a *hub*, the best-connected node in its buckets. A hub's candidates are partitioned
   into *blocks* of bounded size, and each block is verified in one task together with its hub. A very large cluster
   of near duplicates therefore becomes one connected component with work linear in its size.
2. Buckets that still span multiple components and blocks are partitioned into *tiles* of bounded size, skipping pairs
   within their largest component. Signatures determine which nodes must still be compared with which other blocks,
   and only those nodes' texts are shuffled. No candidate pair is missed, regardless of bucket size.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import (
    Batches,
    to_binary_array,
    iter_groups,
    iter_chunks,
    map_batches,
    lengths_to_offsets,
)
from tillroll.llm.components import connected_components
from tillroll.llm.corpus import replicate_rows, row_key, text_or_empty, explode_copies
from tillroll.llm.minhash import MinHash
from tillroll.operators.joins import stage_lookup, broadcast_if_small
from tillroll.sources.scratch import stage, temporary_stages

BLOCK_SHINGLES = 500_000
BLOCK_NODES = 1000
TILE_NODES = 1000
# Small enough for a chunk's shingles to stay in the CPU cache across repeated permutations.
_SKETCH_CHUNK_BYTES = 2**20
_SKETCH_SCHEMA = (
    "n_shingles bigint, set_digest binary, buckets array<bigint>, signature binary"
)


def find_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its component) and ``kept``.

    Matches are transitive, and texts are never truncated. A text that is null or contains no words matches nothing.
    Exactly one row per component is kept: the one with the smallest id, with nulls ordered last. Ties on the smallest
    id, including duplicate rows, are resolved to a single row using a content hash. Other columns are dropped. Empty
    input returns an empty DataFrame.
    """
    rows = explode_copies(_find_duplicate_groups(documents, minhash))
    is_kept = F.col("copy") <= F.col("wanted")
    return rows.select(
        "doc.doc_id",
        "n_shingles",
        F.col("keeper.doc_id").alias("component_id"),
        is_kept.alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` marks as kept, with all columns unchanged."""
    return replicate_rows(documents, _find_duplicate_groups(documents, minhash))


def _find_duplicate_groups(documents: DataFrame, minhash: MinHash) -> DataFrame:
    """Map each distinct row's key (``doc``) to the representative of its duplicate group (``keeper``).

    Also returns ``n_shingles``, the row's occurrence count (``copies``) and the number to retain (``wanted``).
    """
    texts = documents.select(row_key(documents), text_or_empty())
    schema = f"doc {texts.schema['doc'].dataType.simpleString()}, {_SKETCH_SCHEMA}"
    with temporary_stages(documents.sparkSession) as stage_result:
        raw_sketches = map_batches(texts, _compute_sketches, schema, minhash=minhash)
        sketches = stage(
            raw_sketches.withColumn("node", F.monotonically_increasing_id())
        )
        distinct_sets = sketches.filter("n_shingles > 0").groupBy("set_digest")
        distinct_sets = stage(
            distinct_sets.agg(F.min("node").alias("node"), F.min("doc").alias("keeper"))
        )
        nodes = sketches.join(
            stage_lookup(distinct_sets.select("node")), "node", "left_semi"
        )
        labeled_sets = _with_component(
            distinct_sets, _find_components(nodes, texts, minhash)
        )
        representatives = stage(
            labeled_sets.groupBy("component").agg(F.min("keeper").alias("keeper"))
        )
        digest_lookup = stage(
            labeled_sets.drop("keeper")
            .join(representatives, "component")
            .select("set_digest", "keeper")
        )
        row_counts = sketches.groupBy("doc", "n_shingles", "set_digest").agg(
            F.count("*").alias("copies")
        )
        keep_count = F.coalesce(
            (F.col("doc") == F.col("keeper")).cast("bigint"), "copies"
        ).alias("wanted")
        representative = F.coalesce("keeper", "doc").alias("keeper")
        return stage_result(
            row_counts.join(digest_lookup, "set_digest", "left").select(
                "doc", "n_shingles", representative, "copies", keep_count
            )
        )


def _find_components(nodes: DataFrame, texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the components of the near-duplicate graph, in the format of :func:`connected_components`."""
    candidates = _assign_blocks(nodes, _with_hubs(nodes))
    with_texts = texts.join(
        stage_lookup(candidates.select("doc", "node", "signature")), "doc"
    )
    candidate_texts = stage(with_texts.drop("doc").dropDuplicates(["node"]))

    def verify_groups(assignments: DataFrame) -> DataFrame:
        group_texts = candidate_texts.join(assignments, "node")
        return map_batches(
            _sorted_by(group_texts, "meeting"),
            _verify_candidates,
            "node bigint, component bigint",
            minhash=minhash,
        )

    with_hub = candidates.select(
        F.explode(F.array("node", "hub")).alias("node"), F.col("block").alias("meeting")
    )
    initial_assignments = stage_lookup(
        with_hub.distinct().withColumns(
            {"component": F.col("node"), "side": F.col("node")}
        )
    )
    components = connected_components(verify_groups(initial_assignments))

    tiles = _sorted_by(_open_tiles(_with_component(candidates, components)), "tile")
    schema = "node bigint, component bigint, side bigint, other_side bigint"
    screened = map_batches(
        tiles, _screen_candidates, schema, minhash=minhash
    ).distinct()
    assignments = stage_lookup(
        screened.withColumn(
            "meeting", _pair_key(F.col("side"), F.col("other_side"))
        ).drop("other_side")
    )
    return (
        components
        if assignments.isEmpty()
        else connected_components(components.union(verify_groups(assignments)))
    )


def _with_hubs(nodes: DataFrame) -> DataFrame:
    """Return nodes that share a bucket, with their shared ``buckets`` and most frequent bucket leader as ``hub``."""
    node_buckets = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = stage_lookup(
        node_buckets.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    by_node = node_buckets.join(shared_buckets, "bucket").groupBy("node")
    connectivity = stage(
        by_node.agg(
            F.collect_list("bucket").alias("buckets"), F.sum("count").alias("reach")
        )
    )
    node_buckets = connectivity.select(
        "node", "reach", F.explode("buckets").alias("bucket")
    )
    leaders = stage_lookup(
        node_buckets.groupBy("bucket").agg(
            F.max(F.struct("reach", "node"))["node"].alias("leader")
        )
    )
    by_node = node_buckets.join(leaders, "bucket").groupBy("node")
    return by_node.agg(
        F.collect_list("bucket").alias("buckets"),
        F.mode("leader", deterministic=True).alias("hub"),
    )


def _assign_blocks(nodes: DataFrame, hubs: DataFrame) -> DataFrame:
    """Hash-partition each hub's candidates into blocks of bounded size, identified by ``block``."""
    candidates = stage(
        hubs.join(nodes.select("node", "doc", "n_shingles", "signature"), "node")
    )
    load_factor = F.greatest(
        F.sum("n_shingles") / BLOCK_SHINGLES, F.count("*") / BLOCK_NODES
    )
    oversized_hubs = stage_lookup(
        candidates.groupBy("hub")
        .agg(F.ceil(load_factor).alias("blocks"))
        .filter("blocks > 1")
    )
    block = F.xxhash64("hub", _hash_partition_id(F.coalesce("blocks", F.lit(1)))).alias(
        "block"
    )
    with_block_counts = candidates.join(oversized_hubs, "hub", "left")
    return with_block_counts.select("node", "doc", "hub", "signature", "buckets", block)


def _open_tiles(candidates: DataFrame) -> DataFrame:
    """Replicate each unresolved bucket's nodes into tiles so that every cross-component pair shares a ``tile``.

    A bucket's largest component and its remaining nodes are hash-partitioned separately. Each tile is a pair of
    those partitions.
    """
    node_buckets = candidates.select(
        "node", "component", "block", "signature", F.explode("buckets").alias("bucket")
    )
    component_stats = node_buckets.groupBy("bucket", "component").agg(
        F.count("*").alias("nodes"),
        F.min("block").alias("low_block"),
        F.max("block").alias("high_block"),
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.max_by("component", "nodes").alias("largest"),
        F.ceil(F.max("nodes") / TILE_NODES).alias("inner"),
        F.ceil((F.sum("nodes") - F.max("nodes")) / TILE_NODES).alias("outer"),
        (F.min("low_block") < F.max("high_block")).alias("spans_blocks"),
    )
    unresolved_buckets = stage_lookup(
        bucket_stats.filter((F.col("outer") > 0) & F.col("spans_blocks"))
    )
    in_largest = F.col("component") == F.col("largest")
    inner_count = F.col("inner")
    outer_count = F.col("outer")
    partition = F.when(
        in_largest, outer_count + _hash_partition_id(inner_count)
    ).otherwise(_hash_partition_id(outer_count))
    other_partitions = F.sequence(
        F.lit(0),
        F.when(in_largest, outer_count).otherwise(outer_count + inner_count) - 1,
    )
    replicated = node_buckets.join(unresolved_buckets, "bucket").withColumn(
        "other", F.explode(other_partitions)
    )
    tile = F.xxhash64("bucket", _pair_key(partition, F.col("other")))
    return replicated.filter(F.col("other") != partition).select(
        tile.alias("tile"), "node", "component", "block", "signature"
    )


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    joined = nodes.join(broadcast_if_small(components), "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _hash_partition_id(count: Column) -> Column:
    return F.pmod(F.xxhash64("node"), count)


def _pair_key(one: Column, other: Column) -> Column:
    """Hash an unordered pair. Collisions cause extra comparisons but do not affect the result."""
    return F.xxhash64(F.least(one, other), F.greatest(one, other))


def _sorted_by(df: DataFrame, key: str) -> DataFrame:
    return df.repartition(key).sortWithinPartitions(key)


def _compute_sketches(batches: Batches, minhash: MinHash) -> Batches:
    for chunk in iter_chunks(batches, _SKETCH_CHUNK_BYTES):
        shingle_sets = minhash.shingle_sets(chunk["text"])
        minima = minhash.minima(
            [
                shingles if len(shingles) else np.zeros(1, np.uint64)
                for shingles in shingle_sets
            ]
        )
        signatures = minhash.signatures(minima)
        row_offsets = np.arange(len(shingle_sets) + 1)
        yield pa.record_batch(
            {
                "doc": chunk["doc"],
                "n_shingles": list(map(len, shingle_sets)),
                "set_digest": [
                    hashlib.sha256(shingles).digest()[:16] for shingles in shingle_sets
                ],
                "buckets": pa.ListArray.from_arrays(
                    row_offsets * minhash.bands, minhash.band_keys(minima).ravel()
                ),
                "signature": to_binary_array(
                    signatures.ravel(), row_offsets * signatures.shape[1]
                ),
            }
        )


def _screen_candidates(batches: Batches, minhash: MinHash) -> Batches:
    """For each node in a tile, yield the other blocks that may contain a match based on signature similarity."""
    column_names = ["node", "component", "side", "other_side"]
    buffer = []
    buffered_rows = 0
    for tile in iter_groups(batches, "tile"):
        nodes, components, blocks = (
            tile[name].to_numpy() for name in ("node", "component", "block")
        )
        rows, columns = np.nonzero(_candidate_pair_mask(tile, "block", minhash))
        if len(rows):
            unique_blocks, codes = np.unique(blocks, return_inverse=True)
            rows, codes = np.divmod(
                np.unique(rows * len(unique_blocks) + codes[columns]),
                len(unique_blocks),
            )
            buffer.append(
                np.stack(
                    [nodes[rows], components[rows], blocks[rows], unique_blocks[codes]]
                )
            )
            buffered_rows += len(rows)
        if buffered_rows >= 10_000:
            yield pa.record_batch(list(np.hstack(buffer)), column_names)
            buffer, buffered_rows = [], 0
    if buffer:
        yield pa.record_batch(list(np.hstack(buffer)), column_names)


def _verify_candidates(batches: Batches, minhash: MinHash) -> Batches:
    """Verify the candidate pairs in each comparison group (``meeting``) using their full shingle sets.

    Yields an edge from each merged component to the smallest component id it was merged with.
    """
    column_names, edges = ["node", "component"], []
    for group in iter_groups(batches, "meeting"):
        pair_mask = _candidate_pair_mask(group, "side", minhash)
        candidate_rows = np.flatnonzero(pair_mask.any(axis=1))
        if len(candidate_rows):
            old_labels = group["component"].to_numpy()[candidate_rows]
            chunks = iter_chunks(
                [group.select(["text"]).take(candidate_rows)], _SKETCH_CHUNK_BYTES
            )
            shingle_sets = [
                shingles
                for chunk in chunks
                for shingles in minhash.shingle_sets(chunk["text"])
            ]
            new_labels = _merge_components(
                shingle_sets,
                np.triu(pair_mask[np.ix_(candidate_rows, candidate_rows)]),
                old_labels.copy(),
                minhash,
            )
            edges.append(
                np.stack([old_labels, new_labels])[:, old_labels != new_labels]
            )
        if len(edges) >= 1000:
            yield pa.record_batch(list(np.hstack(edges)), column_names)
            edges = []
    if edges:
        yield pa.record_batch(list(np.hstack(edges)), column_names)


def _candidate_pair_mask(
    group: pa.RecordBatch, side: str, minhash: MinHash
) -> np.ndarray:
    """Return a mask of row pairs that differ in both component and side and pass the signature similarity filter."""
    signatures = np.frombuffer(
        b"".join(group["signature"].to_pylist()), np.uint64
    ).reshape(len(group), -1)
    components = group["component"].to_numpy()
    sides = group[side].to_numpy()
    is_similar = minhash.estimates(signatures, signatures) >= minhash.least_estimate
    return is_similar & (components[:, None] != components) & (sides[:, None] != sides)


def _merge_components(
    shingle_sets: list[np.ndarray],
    pair_mask: np.ndarray,
    components: np.ndarray,
    minhash: MinHash,
) -> np.ndarray:
    """Merge the components of pairs that meet the Jaccard threshold, skipping pairs that are already connected."""
    sizes = np.fromiter(map(len, shingle_sets), np.int64)
    encoded = pa.array(np.concatenate(shingle_sets)).dictionary_encode()
    codes = np.split(encoded.indices.to_numpy(), np.cumsum(sizes)[:-1])
    shingle_mask = np.zeros(len(encoded.dictionary), np.int32)
    for row, row_mask in enumerate(pair_mask):
        candidates = np.flatnonzero(row_mask & (components != components[row]))
        min_sizes = np.minimum(sizes[candidates], sizes[row])
        max_sizes = np.maximum(sizes[candidates], sizes[row])
        candidates = candidates[minhash.reaches_threshold(min_sizes, max_sizes)]
        if len(candidates):
            shingle_mask[codes[row]] = 1
            hits = shingle_mask.take(
                np.concatenate([codes[candidate] for candidate in candidates])
            )
            shingle_mask[codes[row]] = 0
            intersections = np.add.reduceat(
                hits, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            matches = candidates[
                minhash.reaches_threshold(
                    intersections, sizes[row] + sizes[candidates] - intersections
                )
            ]
            merged = np.append(components[matches], components[row])
            components[np.isin(components, merged)] = merged.min()
    return components
