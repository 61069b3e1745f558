"""Maximum inner product search using one vantage-point tree per shard.

The trees require a metric, so each vector is augmented with a coordinate that makes all norms equal
(Bachrach et al., 2014). The nearest point is then the one with the largest inner product.

By the triangle inequality, the gap between a query's distance from the vantage point and a
subtree's range of distances from it is a lower bound on the distance to any point in that subtree.
A subtree is pruned when this bound, scaled by ``relaxation``, exceeds the distance to the current
k-th neighbour. A relaxation of 1 is exact; larger values prune more and may miss neighbours.

The extra coordinate puts low-norm vectors far from every query, regardless of direction. That part
of the bound, the subtree's *floor*, is not scaled; otherwise a single high-norm vector would cause
all the others to be pruned.

The trees are built once and stored as a table. Each task searches a *shard group* of several trees
for one block of queries, one tree at a time, so that earlier results help prune later trees.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import cached_property, partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.arrays import (
    columns,
    sizes_to_offsets,
    is_run_start,
    sizes_to_segment_ids,
    concat_ranges,
)
from salesmart.llm.corpus import deduplicate_by_id, read_table
from salesmart.llm.tasks import shuffle_cleanup, map_batches, map_buckets, settle
from salesmart.sources.scratch import allocate_scratch_folder

DEFAULT_NUM_NEIGHBOURS = 20
RELAXATION = 1.3
# Approximate number of embedding values per shard and per query block. A task holds one of each.
SHARD_VALUES, BLOCK_VALUES = 1 << 20, 1 << 22

_PACK_SCHEMA = "part long, arrays binary"
_RESULT_SCHEMA = "query_id long, vec_id long, score double"
# Minimum number of shards and shard groups, provided each shard gets this many embedding values.
_FEWEST_SHARDS, _SMALLEST_SHARD = 16, 1 << 16
_SHARDS_PER_GROUP = 32
# Caps the copies of the index held in the shuffle at once, regardless of the number of queries.
_BLOCKS_PER_PASS = 2
# Parquet buffers at least 100 rows, which takes too much memory for rows this large.
_PACKS_PER_FILE = 4
# Sentinel shard id that marks a search group's query row and sorts it before the tree rows.
_NO_SHARD = -1
_LEAF_POINTS = 128
_QUERY_BATCH_SIZE = 4096
_PRODUCTS_PER_BATCH = 1 << 18
# Far above the rounding error of distances on the unit sphere, so that no tie is pruned.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class VantagePointTree:
    """A tree over one shard's vectors, split recursively at the median distance to a vantage point.

    Internal node ``n`` has vantage point ``vantages[n]``, inner child 2n + 1 and outer child 2n + 2.
    ``shells[n]`` is a node's range of distances from its parent's vantage point. The leaves follow
    the last internal node, and ``edges`` holds their offsets into ``ids`` and ``vectors``.
    """

    ids: np.ndarray
    vectors: np.ndarray
    vantages: np.ndarray
    shells: np.ndarray
    edges: np.ndarray

    @classmethod
    def grow(cls, ids: np.ndarray, vectors: np.ndarray) -> VantagePointTree:
        unit_vectors = _lift_to_unit_sphere(vectors)
        num_internal_nodes = (1 << ((len(ids) - 1) // _LEAF_POINTS).bit_length()) - 1
        node_points = [np.argsort(ids)]
        distance_ranges = [(0.0, 0.0)]
        vantage_points = []
        for node in range(num_internal_nodes):
            point_idx = node_points[node]
            # An outermost point gives the widest spread of distances.
            vantage_points.append(unit_vectors[point_idx[-1]])
            distances = _chord_distance(unit_vectors[point_idx] @ vantage_points[-1])
            for half in np.array_split(np.argsort(distances, kind="stable"), 2):
                node_points.append(point_idx[half])
                distance_ranges.append(distances[half[[0, -1]]])
        leaves = node_points[num_internal_nodes:]
        order = np.concatenate(leaves)
        leaf_offsets = sizes_to_offsets([len(leaf) for leaf in leaves])
        return cls(
            ids[order],
            vectors[order],
            np.array(vantage_points),
            np.array(distance_ranges),
            leaf_offsets,
        )

    @cached_property
    def longest(self) -> float:
        return _l2_norms(self.vectors).max()

    @cached_property
    def on_sphere(self) -> np.ndarray:
        return _lift_to_unit_sphere(self.vectors)

    @cached_property
    def floors(self) -> np.ndarray:
        """Per node, the distance from its largest-norm vector to a query with the same direction."""
        levels = [np.maximum.reduceat(_l2_norms(self.vectors), self.edges[:-1])]
        while len(levels[-1]) > 1:
            levels.append(levels[-1].reshape(-1, 2).max(axis=1))
        return _chord_distance(np.concatenate(levels[::-1]) / self.longest)


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors.astype(np.float64), axis=1)


def _lift_to_unit_sphere(vectors: np.ndarray) -> np.ndarray:
    norms = _l2_norms(vectors)
    extra_coordinate = np.sqrt(1 - (norms / norms.max()) ** 2)
    return np.column_stack([vectors.astype(np.float64) / norms.max(), extra_coordinate])


class TreeSearch:
    """Batched top-k search over successive trees. Rows of ``ids`` and ``scores`` are best first.

    Unfilled slots have a score of ``-inf``. ``compared`` counts query-vector comparisons.
    """

    def __init__(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, relaxation: float
    ):
        self._query_ids = query_ids
        self._given = queries
        self._relaxation = relaxation
        self.ids = np.zeros((len(queries), k), np.int64)
        self.scores = np.full((len(queries), k), -np.inf)
        self.compared = 0

    def visit(self, tree: VantagePointTree) -> TreeSearch:
        """Search one tree and merge its results into the current top k."""
        (num_queries, query_dim), tree_dim = self._given.shape, tree.vectors.shape[1]
        self._tree, self._queries = tree, np.zeros((num_queries, tree_dim))
        self._queries[:, :query_dim] = self._given[:, :tree_dim]
        norms = _l2_norms(self._given)
        self._scales = norms * tree.longest
        self._on_sphere = np.pad(self._queries / norms[:, None], ((0, 0), (0, 1)))
        self._home = np.full(num_queries, -1)
        self._go_home(0, np.arange(num_queries))
        self._explore(0, np.arange(num_queries))
        return self

    def found(self) -> pa.RecordBatch:
        is_filled = self.scores > -np.inf
        query_ids = np.repeat(self._query_ids, is_filled.sum(axis=1))
        return pa.record_batch(
            {
                "query_id": query_ids,
                "vec_id": self.ids[is_filled],
                "score": self.scores[is_filled],
            }
        )

    def _go_home(self, node: int, query_idx: np.ndarray) -> None:
        """Descend to the leaf each query falls in and scan it to get an initial search radius."""
        if node >= len(self._tree.vantages):
            self._home[query_idx] = node
            self._scan(node, query_idx)
        elif len(query_idx):
            is_inner = (
                self._from_vantage(node, query_idx)
                <= self._tree.shells[2 * node + 1, 1]
            )
            self._go_home(2 * node + 1, query_idx[is_inner])
            self._go_home(2 * node + 2, query_idx[~is_inner])

    def _explore(self, node: int, query_idx: np.ndarray) -> None:
        if node >= len(self._tree.vantages):
            self._scan(node, query_idx[self._home[query_idx] != node])
        elif len(query_idx):
            distances = self._from_vantage(node, query_idx)
            for child in (2 * node + 1, 2 * node + 2):
                min_dist, max_dist = self._tree.shells[child]
                lower_bounds = (
                    np.maximum(min_dist - distances, distances - max_dist) - _TOLERANCE
                )
                in_radius = self._relaxed(lower_bounds, child) <= _chord_distance(
                    self._worst(query_idx)
                )
                self._explore(child, query_idx[in_radius])

    def _relaxed(self, lower_bounds: np.ndarray, node: int) -> np.ndarray:
        squared_bounds = np.maximum(lower_bounds, 0) ** 2
        above_floor = np.maximum(squared_bounds - self._tree.floors[node] ** 2, 0)
        return np.sqrt(squared_bounds + (self._relaxation**2 - 1) * above_floor)

    def _from_vantage(self, node: int, query_idx: np.ndarray) -> np.ndarray:
        return _chord_distance(self._on_sphere[query_idx] @ self._tree.vantages[node])

    def _worst(self, query_idx: np.ndarray) -> np.ndarray:
        return self.scores[query_idx, -1] / self._scales[query_idx]

    def _scan(self, leaf: int, query_idx: np.ndarray) -> None:
        tree, k = self._tree, self.ids.shape[1]
        start, end = tree.edges[leaf - len(tree.vantages) :][:2]
        self.compared += (end - start) * len(query_idx)
        cosines = self._on_sphere[query_idx] @ tree.on_sphere[start:end].T
        query_rows, point_rows = np.nonzero(
            cosines >= self._worst(query_idx)[:, None] - _TOLERANCE
        )
        not_self_match = (
            self._query_ids[query_idx[query_rows]] != tree.ids[start + point_rows]
        )
        query_rows = query_idx[query_rows[not_self_match]]
        point_rows = start + point_rows[not_self_match]
        if len(query_rows) == 0:
            return
        updated_rows = query_rows[is_run_start(query_rows)]
        ids = np.append(self.ids[updated_rows], tree.ids[point_rows])
        scores = np.append(
            self.scores[updated_rows], self._inner_products(query_rows, point_rows)
        )
        query_rows = np.append(np.repeat(updated_rows, k), query_rows)
        order = np.lexsort((ids, -scores, query_rows))
        top_k = order[
            np.flatnonzero(is_run_start(query_rows[order]))[:, None] + np.arange(k)
        ]
        self.ids[updated_rows], self.scores[updated_rows] = ids[top_k], scores[top_k]

    def _inner_products(
        self, query_rows: np.ndarray, point_rows: np.ndarray
    ) -> np.ndarray:
        """Compute inner products by summing left to right, so identical vectors tie exactly.

        A matrix product does not guarantee the summation order.
        """
        num_batches = math.ceil(
            len(query_rows) * self._queries.shape[1] / _PRODUCTS_PER_BATCH
        )
        products = np.empty(len(query_rows))
        for batch in np.array_split(np.arange(len(query_rows)), num_batches):
            terms = (
                self._queries[query_rows[batch]] * self._tree.vectors[point_rows[batch]]
            )
            products[batch] = np.cumsum(terms, axis=1)[:, -1]
        return products


def _chord_distance(cosines: np.ndarray) -> np.ndarray:
    """Convert cosine similarities to Euclidean distances between points on the unit sphere."""
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def build_index(
    vectors: DataFrame, path: str, shard_values: int = SHARD_VALUES
) -> DataFrame:
    """Build the trees and write them to a new Parquet directory, one row per shard.

    Returns that table, which any later session can read and pass to `search_index`. Input rows are
    filtered and deduplicated as in `nearest_neighbours`.
    """
    vectors = _select_valid_vectors(vectors)
    num_values = _count_embedding_values(vectors)
    num_shards = math.ceil(
        max(
            num_values / shard_values, min(num_values / _SMALLEST_SHARD, _FEWEST_SHARDS)
        )
    )
    return _write_packed_partitions(vectors, num_shards, path, as_trees=True)


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = DEFAULT_NUM_NEIGHBOURS,
    relaxation: float = RELAXATION,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Find the `nearest_neighbours` of each query in an index written by `build_index`.

    Queries are processed a few blocks at a time. Each pass writes its results and frees its shuffle
    files, so shuffle disk usage does not grow with the number of queries and a lost executor costs
    at most one pass.
    """
    if k < 1 or relaxation < 1:
        raise ValueError("Both k and the relaxation must be at least 1")
    spark = index.sparkSession
    queries = _select_valid_vectors(queries)
    num_shards = index.count()
    num_blocks = math.ceil(_count_embedding_values(queries) / block_values)
    num_shard_groups = max(
        1, min(num_shards, _FEWEST_SHARDS), math.ceil(num_shards / _SHARDS_PER_GROUP)
    )
    results_dir = allocate_scratch_folder(spark, "neighbours")
    with allocate_scratch_folder(spark, "queries") as scratch_dir:
        query_blocks = _write_packed_partitions(
            queries, num_blocks, scratch_dir.path, as_trees=False
        )
        for first_block in range(0, num_blocks, _BLOCKS_PER_PASS):
            search_groups = _build_search_groups(
                index,
                num_shard_groups,
                query_blocks,
                range(num_blocks)[first_block:][:_BLOCKS_PER_PASS],
            )
            candidates = map_batches(
                search_groups,
                partial(_search_shard_groups, k=k, relaxation=relaxation),
                _RESULT_SCHEMA,
            )
            results = settle(_select_top_k(candidates, k), results_dir)
    return spark.read.schema(results.schema).parquet(
        results_dir.path, recursiveFileLookup=True
    )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = DEFAULT_NUM_NEIGHBOURS,
    relaxation: float = RELAXATION,
    shard_values: int = SHARD_VALUES,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return the top ``k`` matches found per query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query never matches
    its own id, and ties go to the smaller id. Rows are dropped if the id is null or the vector is
    null, all zeros or contains a null or non-finite value. Rows are deduplicated by id, keeping the
    greatest vector. Shorter vectors are zero-padded. The result is empty if either input is empty.
    """
    with allocate_scratch_folder(vectors.sparkSession, "trees") as scratch_dir:
        index = build_index(vectors, scratch_dir.path, shard_values)
        return search_index(index, queries, k, relaxation, block_values)


def exact_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = DEFAULT_NUM_NEIGHBOURS
) -> DataFrame:
    return nearest_neighbours(vectors, queries, k, relaxation=1)


def recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours that were retrieved, for tuning ``relaxation``."""
    hits = approximate.select("query_id", "vec_id", F.lit(1).alias("hit"))
    hit_rate = exact.join(hits, ["query_id", "vec_id"], "left").agg(
        F.avg(F.zeroifnull("hit"))
    )
    return hit_rate.na.fill(1.0).first()[0]


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    valid_vectors = df.selectExpr("CAST(vec_id AS long) AS vec_id", "embedding").filter(
        F.forall("embedding", lambda value: F.abs(value) < math.inf)
        & F.exists("embedding", lambda value: value != 0)
    )
    return deduplicate_by_id(valid_vectors, key="vec_id", content="embedding")


def _count_embedding_values(df: DataFrame) -> int:
    return df.agg(F.sum(F.size("embedding"))).first()[0] or 1


def _write_packed_partitions(
    df: DataFrame, num_partitions: int, path: str, as_trees: bool
) -> DataFrame:
    """Hash-partition the rows by ``vec_id`` and write each partition as one serialized row."""
    partition_id = F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions))
    packed = map_buckets(
        df, partition_id, partial(_serialize_partition, as_tree=as_trees), _PACK_SCHEMA
    )
    with shuffle_cleanup(df.sparkSession):
        packed.write.option("maxRecordsPerFile", _PACKS_PER_FILE).parquet(path)
    return df.sparkSession.read.schema(_PACK_SCHEMA).parquet(path)


def _serialize_partition(part: pa.Table, as_tree: bool) -> pa.Table:
    (ids,), embeddings = (
        columns(part, "vec_id"),
        part.column("embedding").combine_chunks(),
    )
    sizes = embeddings.value_lengths().to_numpy()
    values = embeddings.flatten().to_numpy()
    vectors = np.zeros((len(ids), sizes.max()), np.result_type(values, np.float32))
    vectors[sizes_to_segment_ids(sizes), concat_ranges(0, sizes)] = values
    buffer = io.BytesIO()
    np.savez(
        buffer,
        *(astuple(VantagePointTree.grow(ids, vectors)) if as_tree else (ids, vectors)),
    )
    return pa.table({"part": part.column("bucket")[:1], "arrays": [buffer.getvalue()]})


def _deserialize_arrays(payload: bytes) -> list[np.ndarray]:
    return list(np.load(io.BytesIO(payload)).values())


def _build_search_groups(
    index: DataFrame, num_shard_groups: int, query_blocks: DataFrame, block_ids: range
) -> DataFrame:
    """Build one partition per query block and shard group: the queries, then the trees by shard."""
    queries = query_blocks.filter(F.col("part").isin(*block_ids)).select(
        "part",
        F.explode(F.sequence(F.lit(0), F.lit(num_shard_groups - 1))),
        F.lit(_NO_SHARD),
        "arrays",
    )
    trees = index.select(
        F.explode(F.lit(list(block_ids))),
        F.col("part") % num_shard_groups,
        "part",
        "arrays",
    )
    combined = queries.union(trees).toDF("block", "tour", "shard", "arrays")
    # Partition explicitly: Spark sizes tasks by bytes, which underestimates a search group's cost.
    num_tasks = len(block_ids) * num_shard_groups
    search_groups = combined.withColumn(
        "meeting", F.expr(f"int((block * {num_shard_groups} + tour) % {num_tasks})")
    )
    return search_groups.repartitionById(num_tasks, "meeting").sortWithinPartitions(
        "meeting", "shard"
    )


def _search_shard_groups(
    batches: Iterator[pa.RecordBatch], k: int, relaxation: float
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(*columns(batch, "meeting", "shard", "arrays"))
    )
    for _, search_group in groupby(rows, itemgetter(0)):
        searches = []
        for _, shard, payload in search_group:
            if shard == _NO_SHARD:
                searches = _create_batch_searches(
                    *_deserialize_arrays(payload), k, relaxation
                )
            else:
                tree = VantagePointTree(*_deserialize_arrays(payload))
                searches = [search.visit(tree) for search in searches]
        yield from (search.found() for search in searches)


def _create_batch_searches(
    ids: np.ndarray, queries: np.ndarray, k: int, relaxation: float
) -> list[TreeSearch]:
    batches = np.array_split(
        np.arange(len(ids)), math.ceil(len(ids) / _QUERY_BATCH_SIZE)
    )
    return [TreeSearch(ids[batch], queries[batch], k, relaxation) for batch in batches]


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def query_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours among all embeddings for each id divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 20 == 0))
