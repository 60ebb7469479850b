"""Near-duplicate clustering using BagMinHash LSH and exact verification of multiset overlap.

Two texts match if the weighted Jaccard similarity of their shingle bags reaches a threshold. A
cluster (the `class` column) is a connected component of matches. Every pair that shares an LSH
bucket is covered, regardless of bucket size, without ever materializing the candidate pairs:

1. Rows with identical bags are collapsed into one node.
2. Each node is grouped with its likeliest matches in one or two small cells. A task verifies a cell
   and returns only a spanning forest. This resolves nearly all clusters of any size in linear time.
3. Only buckets that still span several clusters remain. A node is pruned from a bucket if all other
   clusters combined share too few of its shingles for a match, e.g. if it only quotes a common text.
4. The remaining nodes are split into blocks. Two blocks are compared in a cell if nodes of theirs
   from different clusters share a bucket. Blocks of a bucket's dominant cluster are never paired.

Only step 4 can scale superlinearly, with a bucket's size times its number of near misses outside
the dominant cluster. Its cells still stay small, so it scales horizontally.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_sort,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from wirelake.lake.scratch import materialize
from wirelake.llm.arrays import lengths_to_offsets, offsets_to_row_indices
from wirelake.llm.bag_minhash import Bags, compute_band_keys, compute_signatures
from wirelake.llm.chunks import Columns, iter_groups, map_batches, map_chunks
from wirelake.llm.corpus import (
    ROW_KEY,
    kept_rows,
    deduplicate_by_key,
    row_key,
    sanitized_text,
)
from wirelake.operators.graph import contract_to_stars
from wirelake.operators.joins import skew_lookup_join, prefilter_by_keys

# Short texts count as this many shingles towards a cell's load, which also bounds rows per cell.
_MIN_NODE_LOAD = 512
_LARGE_BUCKET_SIZE = 16


@dataclass(frozen=True)
class NearDedupSettings:
    """Similarity and partitioning settings for near-duplicate detection.

    A pair with similarity s shares no bucket with probability (1 - s ** band_width) ** bands. By
    default that is 6 in 100,000 at 0.8, and 3 in 10 million at 0.85. The loads are shingles per
    cell in step 2 and per block in step 4. They bound task memory without affecting recall.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_width: int = 6
    cell_load: int = 2**16
    block_load: int = 2**18

    @property
    def least_share(self) -> float:
        """The threshold minus a tolerance, so exact ties survive floating-point rounding."""
        return self.threshold - 1e-12


def find_near_duplicates(
    docs: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Return each row's `doc_id`, `class_id` (its cluster's smallest id), `class_size` and `kept`.

    Exactly one row per cluster is kept, even among identical rows: the one with the smallest id,
    nulls last. Words are compared exactly. A text shorter than one shingle matches only texts with
    the same words, so null, empty and blank texts form a single cluster.
    """
    return _flag_duplicates(docs, settings).select(
        "key.doc_id", "class_id", "class_size", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Return the rows that `find_near_duplicates` marks as kept, with all columns unchanged."""
    return kept_rows(docs, _flag_duplicates(docs, settings))


def _flag_duplicates(docs: DataFrame, settings: NearDedupSettings) -> DataFrame:
    keyed_docs = docs.select(row_key(), sanitized_text())
    hashed = materialize(
        _compute_lsh_buckets(keyed_docs, settings).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    bag_nodes = hashed.groupBy("bag").agg(F.min("row").alias("node"))
    nodes = hashed.withColumnRenamed("row", "node").join(bag_nodes, "node", "left_semi")
    parents = _link_nodes(nodes, keyed_docs, settings)

    rows = _with_cluster(
        skew_lookup_join(hashed.select("key", "row", "bag"), bag_nodes, "bag"), parents
    )
    sort_key = struct(isnull("key.doc_id"), "key", "row")
    clusters = rows.groupBy("class").agg(
        F.min(sort_key).alias("first"), count("*").alias("class_size")
    )
    return skew_lookup_join(rows, clusters, "class").select(
        "key",
        col("first.key.doc_id").alias("class_id"),
        "class_size",
        (col("row") == col("first.row")).alias("kept"),
    )


def _compute_lsh_buckets(
    keyed_docs: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    def hash_chunk(chunk: pa.RecordBatch) -> Columns:
        bags = Bags.of(chunk["text"], settings.shingle_words)
        units, offsets = bags.units()
        band_keys = compute_band_keys(
            compute_signatures(bags, settings.bands * settings.band_width),
            settings.bands,
        )
        return {
            "key": chunk["key"],
            "bag": pa.array(
                map(xxhash.xxh3_128_digest, np.split(units, offsets[1:-1]))
            ),
            "size": np.diff(offsets),
            "buckets": pa.array(list(band_keys)),
        }

    return map_chunks(
        keyed_docs, hash_chunk, f"{ROW_KEY}, bag binary, size long, buckets array<long>"
    )


def _link_nodes(
    nodes: DataFrame, keyed_docs: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Map each non-root `node` to its `parent`, the smallest node in its cluster."""
    memberships = nodes.select("node", explode("buckets").alias("bucket"))
    shared_buckets = (
        memberships.groupBy("bucket")
        .agg(F.min("node").alias("leader"), count("*").alias("members"))
        .filter(col("members") > 1)
    )
    members = materialize(
        skew_lookup_join(memberships, shared_buckets, "bucket", "inner")
    )
    candidates = materialize(
        nodes.select("node", "key", "size").join(
            members.select("node").distinct(), "node"
        )
    )
    texts = materialize(_with_texts(candidates, keyed_docs))

    initial_cells = _likely_cells(members, texts, settings).withColumn(
        "class", col("node")
    )
    parents = contract_to_stars(_verify(initial_cells, texts, settings))

    members_with_size = members.join(candidates.select("node", "size"), "node")
    unresolved = _filter_mixed_buckets(_with_cluster(members_with_size, parents))
    unresolved = _filter_mixed_buckets(_prune_candidates(unresolved, texts, settings))
    new_edges = _verify(
        _build_block_pairs(unresolved, texts, settings), texts, settings
    )
    return (
        parents
        if new_edges.isEmpty()
        else contract_to_stars(parents.unionByName(new_edges))
    )


def _with_texts(candidates: DataFrame, keyed_docs: DataFrame) -> DataFrame:
    """Replace each `key` with its text. The deduplication and the join share one shuffle."""
    prefiltered = deduplicate_by_key(
        prefilter_by_keys(keyed_docs, candidates, "key"), "key"
    )
    return prefiltered.join(candidates, "key").drop("key")


def _with_cluster(rows: DataFrame, parents: DataFrame) -> DataFrame:
    joined = rows.join(parents, "node", "left")
    return joined.withColumn("class", coalesce("parent", "node")).drop("parent")


def _assign_blocks(node_groups: DataFrame, texts: DataFrame, load: int) -> DataFrame:
    """Add a `block` column by hash-partitioning each `group` to about `load` shingles per block."""
    with_size = node_groups.join(texts.select("node", "size"), "node")
    num_blocks = ceil(F.sum(greatest("size", lit(_MIN_NODE_LOAD))) / load)
    block_counts = with_size.groupBy("group").agg(num_blocks.alias("blocks"))
    block_id = xxhash64("group", pmod(xxhash64("group", "node"), "blocks"))
    return (
        skew_lookup_join(node_groups, block_counts, "group")
        .withColumn("block", block_id)
        .drop("group", "blocks")
    )


def _likely_cells(
    members: DataFrame, texts: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Group nodes into cells by the smallest node in any of their buckets.

    A node in a large bucket is also assigned to a cell for that bucket. The two sets of cells
    overlap, which connects clusters that are much larger than a single cell.
    """
    node_stats = members.groupBy("node").agg(
        F.min("leader").alias("leader"),
        F.max(struct("members", "bucket")).alias("fullest"),
    )
    large_bucket = when(
        col("fullest.members") >= _LARGE_BUCKET_SIZE, col("fullest.bucket")
    )
    group = explode(array_compact(array("leader", large_bucket)))
    node_groups = node_stats.select("node", group.alias("group"))
    return _assign_blocks(node_groups, texts, settings.cell_load).withColumn(
        "cell", col("block")
    )


def _filter_mixed_buckets(members: DataFrame) -> DataFrame:
    """Keep members of multi-cluster buckets. `stray` flags those outside the dominant cluster."""
    members = members.select("bucket", "node", "class", "size")
    mixed_buckets = (
        members.groupBy("bucket", "class")
        .agg(count("*").alias("count"), F.min("size").alias("size"))
        .groupBy("bucket")
        .agg(
            count("*").alias("classes"),
            F.min("class").alias("leader"),
            F.min("size").alias("least_size"),
            F.max(struct("count", "class"))["class"].alias("main"),
        )
        .filter(col("classes") > 1)
    )
    is_minority = (col("class") != col("main")).alias("stray")
    joined = skew_lookup_join(members, mixed_buckets, "bucket", "inner")
    return materialize(
        joined.select(*members.columns, "leader", "least_size", is_minority)
    )


def _aggregate_by_node(unresolved: DataFrame) -> DataFrame:
    return unresolved.groupBy("node", "class").agg(
        F.min("leader").alias("leader"), bool_or("stray").alias("stray")
    )


def _prune_candidates(
    unresolved: DataFrame, texts: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Drop bucket memberships whose similarity upper bound is below the threshold.

    The bound assumes the bucket's smallest bag contains all of a minority node's `shared` units.
    """

    def explode_units(chunk: pa.RecordBatch) -> Columns:
        units, offsets = Bags.of(chunk["text"], settings.shingle_words).units()
        return {
            "owner": chunk["owner"].take(offsets_to_row_indices(offsets)),
            "unit": units.view(np.int64),
        }

    def extract_units(rows: DataFrame, id_col: str) -> DataFrame:
        keyed_texts = rows.select(col(id_col).alias("owner"), "text")
        return map_chunks(keyed_texts, explode_units, "owner long, unit long").toDF(
            id_col, "unit"
        )

    nodes = materialize(texts.join(_aggregate_by_node(unresolved), "node"))
    shared_units = (
        extract_units(nodes, "class")
        .groupBy("unit")
        .agg((F.min("class") < F.max("class")).alias("several"))
        .filter("several")
    )
    minority_units = skew_lookup_join(
        extract_units(nodes.filter("stray"), "node"), shared_units, "unit"
    )
    overlaps = materialize(
        minority_units.groupBy("node").agg(count("several").alias("shared"))
    )
    min_union_size = col("size") + greatest(col("least_size") - col("shared"), lit(0))
    can_match = isnull("shared") | (
        col("shared") >= settings.least_share * min_union_size
    )
    return unresolved.join(overlaps, "node", "left").filter(can_match)


def _build_block_pairs(
    unresolved: DataFrame, texts: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Build one- or two-block cells that pair minority nodes with all members of their buckets."""
    node_groups = _aggregate_by_node(unresolved).withColumn(
        "group", xxhash64("leader", "stray")
    )
    blocks = materialize(_assign_blocks(node_groups, texts, settings.block_load))
    bucket_blocks = materialize(
        unresolved.join(blocks.select("node", "block"), "node")
        .groupBy("bucket", "block")
        .agg(bool_or("stray").alias("stray"))
    )
    block_pairs = (
        bucket_blocks.filter("stray")
        .select("bucket", col("block").alias("visitor"))
        .join(bucket_blocks, "bucket")
        .select(array_sort(array_distinct(array("visitor", "block"))).alias("pair"))
        .distinct()
    )
    cells = block_pairs.select(
        xxhash64("pair").alias("cell"), explode("pair").alias("block")
    )
    return cells.join(blocks, "block")


def _verify(
    cells: DataFrame, texts: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Return edges from a cluster (`node`) to a smaller `parent` that span each cell's matches."""

    def verify_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in iter_groups(batches, "cell"):
            bags = Bags.of(cell["text"], settings.shingle_words)
            old_ids = cell["class"].to_numpy()
            new_ids = _merge_clusters(
                bags, old_ids, cell["block"].to_numpy(), settings.least_share
            )
            if (changed := new_ids != old_ids).any():
                yield pa.record_batch(
                    {"node": old_ids[changed], "parent": new_ids[changed]}
                )

    cells_with_text = cells.join(texts, "node").select("cell", "block", "class", "text")
    by_cell = cells_with_text.repartition("cell").sortWithinPartitions("cell")
    return materialize(map_batches(by_cell, verify_cells, "node long, parent long"))


def _merge_clusters(
    bags: Bags, cluster_ids: np.ndarray, block_ids: np.ndarray, threshold: float
) -> np.ndarray:
    """Return updated cluster ids after comparing bags within one block or across two blocks."""
    units, offsets = bags.units()
    encoded = pa.array(units).dictionary_encode()
    codes = np.split(encoded.indices.to_numpy(), offsets[1:-1])
    sizes = np.diff(offsets)
    in_probe = np.zeros(len(encoded.dictionary), np.int32)

    cluster_ids = cluster_ids.copy()
    probe_mask = block_ids == block_ids[0]
    target_mask = probe_mask.copy() if probe_mask.all() else ~probe_mask
    for probe in np.flatnonzero(probe_mask):
        target_mask[probe] = False
        size_mask = np.minimum(sizes, sizes[probe]) >= threshold * np.maximum(
            sizes, sizes[probe]
        )
        candidates = np.flatnonzero(
            target_mask & size_mask & (cluster_ids != cluster_ids[probe])
        )
        if not len(candidates):
            continue
        in_probe[codes[probe]] = 1
        hits = in_probe.take(
            np.concatenate([codes[candidate] for candidate in candidates])
        )
        in_probe[codes[probe]] = 0
        overlap = np.add.reduceat(hits, lengths_to_offsets(sizes[candidates])[:-1])
        matches = candidates[
            overlap >= threshold * (sizes[probe] + sizes[candidates] - overlap)
        ]
        ids_to_merge = cluster_ids[np.append(matches, probe)]
        cluster_ids[np.isin(cluster_ids, ids_to_merge)] = ids_to_merge.min()
    return cluster_ids
