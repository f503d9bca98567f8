"""Near-duplicate detection using LSH banding over fast similarity sketches, followed by exact verification.

Documents with the same shingle set collapse into one *node*. Nodes whose sketches match in a band share a *bucket*.
Buckets can be arbitrarily large, so they are split into *tiles* and searched in two passes:

1. Each small tile emits a spanning forest of its most similar pairs, and two pairs per node are verified. This takes
   linear time and connects almost every group regardless of size, because each band partitions a group differently.
2. For buckets that still span several components, all cross-component pairs are compared, one pair of tiles at a time.
   The bucket's largest component is not compared with itself.

A parity bitmap prunes most dissimilar pairs during the comparison, with no false negatives. Only the remaining
candidates are materialised as rows, and each is verified against the full shingle sets of the two texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    signum,
    struct,
    when,
    xxhash64,
)

from cordon.llm import arrays, frames, sketches
from cordon.llm.frames import broadcast_if_small, store
from cordon.llm.texts import Texts
from cordon.operators.graph import connected_components

_MEMBERS_PER_GROUP = 20_000
_EDGE_COLUMNS = ("src", "src_key", "dst", "dst_key")


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose ``width``-word shingle sets have a Jaccard similarity of at least ``percent``.

    With the default bands, the false negative rate at exactly 80% similarity is below one in a million. The tile sizes
    and ``crowded_bucket`` (the size above which nodes with too few shared shingles are pruned) only affect performance.
    """

    width: int = 5
    percent: int = 80
    bands: int = 48
    band_length: int = 6
    first_tile: int = 32
    second_tile: int = 512
    crowded_bucket: int = 8192


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in its connected component.

    Other columns are dropped. A null text or one without words has no shingles and forms its own component. Rows that
    share an id are linked only if their texts are. Rows with null ids can be linked, but ``component_id`` is null only
    if every id in the component is null. Duplicate rows each produce an output row.
    """
    rows = _assign_groups(docs, similarity)
    labelled = rows.join(
        _aggregate_duplicate_groups(rows, F.min("doc_id").alias("least")),
        "group",
        "left",
    )
    return labelled.select("doc_id", "size", coalesce("least", "doc_id")).toDF(
        "doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate each group to one row with its minimum id, preserving all columns. Texts without words are kept."""
    rows = _assign_groups(docs, similarity)
    rows = rows.join(
        _aggregate_duplicate_groups(rows, F.min("key").alias("keeper")), "group"
    )
    key_counts = rows.groupBy(
        "key", (col("key") == col("keeper")).alias("keeps")
    ).count()
    duplicate_keys = store(key_counts.filter("NOT keeps OR count > 1"), "surplus")
    unique_docs = frames.filter_by_key(docs, duplicate_keys, "left_anti")
    tied_keys = duplicate_keys.filter("keeps")
    if tied_keys.isEmpty():
        return unique_docs
    key_column = frames.unique_column_name(docs, "_key")
    tied_docs = frames.filter_by_key(docs, tied_keys, "left_semi").withColumn(
        key_column, frames.row_key()
    )
    return unique_docs.union(tied_docs.dropDuplicates([key_column]).drop(key_column))


def _aggregate_duplicate_groups(rows: DataFrame, agg_expr: Column) -> DataFrame:
    """Aggregate each multi-row group. The result is materialised so a join can split a skewed group across tasks."""
    groups = (
        rows.dropna(subset="group")
        .groupBy("group")
        .agg(agg_expr, count("*").alias("n"))
    )
    return broadcast_if_small(store(groups.filter("n > 1").drop("n"), "groups"))


def _assign_groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's ``doc_id``, ``key``, shingle set ``size`` and ``group`` (null for an empty set)."""
    texts = frames.select_id_and_text(docs, frames.row_key().alias("key"))
    rows = store(
        _compute_sketches(texts, similarity).withColumn(
            "node", monotonically_increasing_id()
        ),
        "sketches",
    )
    duplicates = (
        rows.filter("size > 0")
        .groupBy("fingerprint")
        .agg(F.min("node").alias("first"), count("*").alias("n"))
    )
    duplicates = store(duplicates.filter("n > 1").drop("n"), "copies")
    rows = rows.join(broadcast_if_small(duplicates), "fingerprint", "left")
    nodes = rows.filter((col("size") > 0) & (coalesce("first", "node") == col("node")))

    edge_finder = _EdgeFinder(texts, nodes, similarity)
    components = store(
        connected_components(edge_finder.links_within_tiles()), "components"
    )
    merged_components = store(
        connected_components(edge_finder.links_across(components)), "components"
    )

    rows = _assign_components(
        rows.withColumn("node", coalesce("first", "node")), components
    )
    rows = _assign_components(
        rows.withColumn("node", col("component")).drop("component"), merged_components
    )
    return rows.select(
        "doc_id", "key", "size", when(col("size") > 0, col("component")).alias("group")
    )


def _assign_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add each ``node``'s ``component``. An isolated node is its own component."""
    labelled = rows.join(broadcast_if_small(components), "node", "left")
    return labelled.withColumn("component", coalesce("component", "node"))


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> pa.Array:
        hashes, sizes = sketches.shingle_hashes(batch, similarity.width)
        sketch = sketches.similarity_sketches(
            hashes, sizes, similarity.bands * similarity.band_length
        )
        buckets = sketches.band_keys(sketch, similarity.bands)
        hash_sums = np.column_stack(
            [
                arrays.segment_sums(values, sizes)
                for values in (hashes, arrays.mix64(hashes))
            ]
        )
        return arrays.to_struct_array(
            size=sizes,
            fingerprint=arrays.to_binary_array(hash_sums, np.full(len(sizes), 16)),
            bitmap=sketches.parity_bitmaps(hashes, sizes),
            buckets=arrays.to_list_array(
                buckets.ravel(), np.full(len(sizes), similarity.bands)
            ),
        )

    sketch_udf = frames.text_udf(
        sketch_batch,
        "size long, fingerprint binary, bitmap binary, buckets array<long>",
        2**18,
    )
    return frames.with_struct_fields(texts, sketch_udf("text")).drop("text")


class _EdgeFinder:
    """Finds verified edges from component ``src`` to component ``dst`` among nodes that share a bucket."""

    def __init__(
        self, texts: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
    ):
        self._texts = texts
        self._nodes = nodes
        self._similarity = similarity
        members = nodes.select("node", explode("buckets").alias("bucket"))
        shared_buckets = store(
            members.groupBy("bucket").agg(count("*").alias("n")).filter("n > 1"),
            "buckets",
        )
        self._members = store(
            members.join(broadcast_if_small(shared_buckets), "bucket"), "members"
        )
        parallelism = texts.sparkSession.sparkContext.defaultParallelism
        self._n_groups = max(
            4 * parallelism, self._members.count() // _MEMBERS_PER_GROUP
        )

    def links_within_tiles(self) -> DataFrame:
        """Find edges within each tile (first pass).

        Each band yields different candidates for a node. Verifying the most similar one and a random one is enough to
        connect a group.
        """
        tile = _assign_tile(ceil(col("n") / self._similarity.first_tile))
        tiled = self._members.withColumns(
            {"component": col("node"), "tile": tile, "partner": tile}
        )
        endpoints = self._plausible(tiled, spanning=True).withColumn(
            "node", explode(array("src", "dst"))
        )
        random_key = xxhash64("node", "src", "dst")
        edges = [
            max_by(struct(*_EDGE_COLUMNS), order)
            for order in (struct("closeness", random_key), random_key)
        ]
        return self._verified(
            endpoints.groupBy("node")
            .agg(array(*edges).alias("pairs"))
            .select(inline("pairs"))
        )

    def links_across(self, components: DataFrame) -> DataFrame:
        """Find edges between components that share a bucket (second pass).

        The tiles of a bucket's smaller components are numbered first, and each is paired with every tile in the bucket.
        """
        members = _assign_components(self._members, components)
        tile_size = self._similarity.second_tile
        component_sizes = members.groupBy("bucket", "n", "component").count()
        largest = component_sizes.groupBy("bucket", "n").agg(
            F.max(struct("count", "component")).alias("largest")
        )
        n_remaining = (col("n") - col("largest.count")).alias("rest")
        mixed_buckets = store(
            largest.select("bucket", "largest", n_remaining).filter("rest > 0"),
            "mixed-buckets",
        )
        members = members.join(broadcast_if_small(mixed_buckets), "bucket")
        is_skewed = col("rest") > self._similarity.crowded_bucket
        if not mixed_buckets.filter(is_skewed).isEmpty():
            members = members.filter(~is_skewed).unionByName(
                self._with_enough_in_common(members.filter(is_skewed))
            )

        is_small = col("n") <= tile_size
        n_other_tiles = ceil(col("rest") / tile_size)
        n_largest_tiles = when(is_small, 0).otherwise(
            ceil(col("largest.count") / tile_size)
        )
        in_largest = ~is_small & (col("component") == col("largest.component"))
        tile = when(
            in_largest, n_other_tiles + _assign_tile(n_largest_tiles)
        ).otherwise(_assign_tile(n_other_tiles))
        n_partners = when(in_largest, n_other_tiles).otherwise(
            n_other_tiles + n_largest_tiles
        )
        tiled = members.withColumn("tile", tile).withColumn(
            "partner", explode(sequence(lit(0), n_partners - 1))
        )
        return self._verified(self._plausible(tiled, spanning=False))

    def _with_enough_in_common(self, members: DataFrame) -> DataFrame:
        """Prune nodes that share too few shingles with other components to reach the similarity threshold.

        This keeps the search linear when a skewed bucket holds many dissimilar texts that share a passage.
        """
        width = self._similarity.width

        def hash_shingles(batch: pa.Array) -> pa.Array:
            hashes, sizes = sketches.shingle_hashes(batch, width)
            return arrays.to_list_array(hashes.view(np.int64), sizes)

        nodes = (
            members.select("node", "component")
            .distinct()
            .join(self._nodes.select("node", "key", "size"), "node")
        )
        texts = self._with_texts(store(nodes, "crowded-nodes")).dropDuplicates(["node"])
        shingle_sets = store(
            texts.withColumn(
                "set", frames.text_udf(hash_shingles, "array<long>")("text")
            ).drop("text"),
            "sets",
        )
        shingles = shingle_sets.select(
            "node", "component", "size", explode("set").alias("shingle")
        )
        shared_shingles = shingles.groupBy("shingle").agg(
            (F.min("component") != F.max("component")).alias("shared")
        )
        shared_shingles = store(
            shared_shingles.filter("shared").select("shingle"), "shared-shingles"
        )
        shared_counts = (
            shingles.join(shared_shingles, "shingle", "left_semi")
            .groupBy("node", "size")
            .count()
        )
        candidate_nodes = shared_counts.filter(
            100 * col("count") >= self._similarity.percent * col("size")
        )
        return members.join(candidate_nodes, "node", "left_semi")

    def _plausible(self, tiled: DataFrame, spanning: bool) -> DataFrame:
        """Return the candidate pairs between each ``tile`` and its ``partner`` that pass the bitmap filter.

        If ``spanning`` is set, return only a spanning forest of those pairs.
        """
        percent = self._similarity.percent

        def find_pairs(members: pa.Table) -> pa.Table:
            members = members.sort_by(
                [(name, "ascending") for name in ("cell", "size", "node")]
            ).combine_chunks()
            left, right, scores = map(
                np.concatenate, zip(*_candidate_pairs(members, percent))
            )
            nodes = members["node"].to_numpy()
            if spanning:
                forest_edges = _spanning_forest(nodes[left], nodes[right], scores)
                left = left[forest_edges]
                right = right[forest_edges]
                scores = scores[forest_edges]
            endpoints = np.where(
                nodes[left] < nodes[right], (left, right), (right, left)
            )
            endpoint_columns = [
                members.select(["component", "key"]).take(indices).columns
                for indices in endpoints
            ]
            return pa.table(
                [*endpoint_columns[0], *endpoint_columns[1], scores],
                [*_EDGE_COLUMNS, "closeness"],
            )

        cell = xxhash64(
            "bucket", least("tile", "partner"), greatest("tile", "partner")
        ).alias("cell")
        members = tiled.select(
            "node",
            "component",
            cell,
            signum(col("tile") - col("partner")).alias("side"),
        )
        members = members.join(
            self._nodes.select("node", "key", "size", "bitmap"), "node"
        )
        groups = members.withColumn("group", pmod("cell", lit(self._n_groups))).groupBy(
            "group"
        )
        key_type = self._nodes.schema["key"].dataType.simpleString()
        return groups.applyInArrow(
            find_pairs,
            f"src long, src_key {key_type}, dst long, dst_key {key_type}, closeness double",
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        width = self._similarity.width
        percent = self._similarity.percent

        def are_similar(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
            text_pairs = zip(
                left_texts.cast(pa.binary()).to_pylist(),
                right_texts.cast(pa.binary()).to_pylist(),
            )
            return pa.array(
                [
                    _is_similar(left, right, width, percent)
                    for left, right in text_pairs
                ],
                pa.bool_(),
            )

        pairs = store(pairs.select(*_EDGE_COLUMNS).distinct(), "pairs")
        endpoints = self._with_texts(
            pairs.withColumn("key", explode(array("src_key", "dst_key")))
        )
        texts = endpoints.groupBy(*pairs.columns).agg(
            F.min("text").alias("one"), F.max("text").alias("other")
        )
        return texts.filter(
            frames.text_udf(are_similar, "boolean")("one", "other")
        ).select("src", "dst")

    def _with_texts(self, keyed_df: DataFrame) -> DataFrame:
        return self._texts.select("key", "text").join(
            broadcast_if_small(keyed_df), "key"
        )


def _assign_tile(n_tiles: Column) -> Column:
    return pmod(xxhash64("bucket", "node"), n_tiles)


def _is_similar(left: bytes, right: bytes, width: int, percent: int) -> bool:
    left_shingles = sketches.shingle_set(left, width)
    right_shingles = sketches.shingle_set(right, width)
    n_shared = len(left_shingles & right_shingles)
    return 100 * n_shared >= percent * (
        len(left_shingles) + len(right_shingles) - n_shared
    )


def _candidate_pairs(
    members: pa.Table, percent: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield cross-component row pairs in each cell, with their similarity upper bound, if it reaches ``percent``.

    Rows must be sorted by cell and size, so each is compared with subsequent rows until they are too large to match.
    """
    cell, size, side, component = (
        members[name].to_numpy() for name in ("cell", "size", "side", "component")
    )
    bitmaps = Texts.of(members["bitmap"].combine_chunks())
    yield np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    for n_bytes in np.unique(bitmaps.sizes).tolist():
        wide_enough = bitmaps.sizes >= n_bytes
        matrix = sketches.bitmap_matrix(bitmaps, np.flatnonzero(wide_enough), n_bytes)
        matrix_row = np.cumsum(wide_enough) - 1
        active = np.flatnonzero(bitmaps.sizes == n_bytes)
        step = 1
        while len(active := active[active + step < len(cell)]):
            active = active[cell[active + step] == cell[active]]
            active = active[100 * size[active] >= percent * size[active + step]]
            left = active[
                (component[active] != component[active + step])
                & (side[active] == -side[active + step])
            ]
            hamming = np.bitwise_count(
                matrix[matrix_row[left]] ^ matrix[matrix_row[left + step]]
            ).sum(axis=1, dtype=np.int64)
            total = size[left] + size[left + step]
            is_candidate = 100 * (total - hamming) >= percent * (total + hamming)
            yield left[is_candidate], left[is_candidate] + step, (
                (total - hamming) / (total + hamming)
            )[is_candidate]
            step += 1


def _spanning_forest(
    src_nodes: np.ndarray, dst_nodes: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the edge indices of a maximum spanning forest, using Kruskal's algorithm."""
    parents, forest_edges = {}, []

    def find_root(node: int) -> int:
        while (parent := parents.get(node, node)) != node:
            parents[node] = parents.get(parent, parent)
            node = parents[node]
        return node

    order = np.argsort(-weights, kind="stable")
    for edge, src, dst in zip(
        order.tolist(), src_nodes[order].tolist(), dst_nodes[order].tolist()
    ):
        if (src := find_root(src)) != (dst := find_root(dst)):
            parents[max(src, dst)] = min(src, dst)
            forest_edges.append(edge)
    return np.array(forest_edges, np.int64)
