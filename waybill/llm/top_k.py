"""Exact top-k inner-product search with an M-tree whose subtrees are distributed across tasks.

The root node is a sample of at most MAX_CELLS pivots. Each vector is assigned to the *cell* of its
nearest pivot. Each cell forms one subtree, or several if it is too large for one task. A query
first searches its nearest cell. The k-th score from that search and the cells' covering radii are
then used to prune the remaining cells.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    xxhash64,
)

from waybill.llm.corpus import deduplicate_by_id
from waybill.llm.metric_tree import (
    NO_SCORE,
    MetricTree,
    Query,
    lift_to_sphere,
    nearest_pivots,
)
from waybill.llm.tasks import Columns, map_cogroups, map_slices, to_record_batch
from waybill.scratch import materialize, stores_result

MAX_CELLS = 1024
# Per-task size budget, applied separately to a subtree's vectors and to its block of queries.
TASK_BYTES = 4 << 20


def quantize_embeddings(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Quantize each embedding component to floor(scale * x), returning vec_id and ``vector``.

    Drops rows with a null id, and embeddings that are null, contain a null or non-finite
    component, or have a norm large enough to overflow a score. Rows are deduplicated by id,
    keeping the greatest embedding. Other columns are ignored.
    """
    df = embeddings.select(col("vec_id").cast("long"), "embedding")
    df = deduplicate_by_id(df, "vec_id", "embedding")
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm_bound = aggregate(
        scaled, lit(0.0), lambda acc, x: acc + F.pow(F.abs(x) + 1, 2)
    )
    vector = transform(scaled, lambda x: floor(x))
    return df.filter(squared_norm_bound < 2.0**63).select(
        "vec_id", vector.alias("vector")
    )


def _to_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten()
    )
    return matrix


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


class _PartitionedIndex:
    """Holds the root node, which is sent to every task, and each cell's materialized vectors."""

    def __init__(self, vectors: DataFrame, task_bytes: int):
        squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
        stats = vectors.agg(count("*"), F.max(size("vector")), F.max(squared_norm))
        num_vectors, dim, max_squared_norm = stats.first()
        self.width, self.length = dim, max_squared_norm = (
            dim or 1,
            max_squared_norm or 0.0,
        )
        self._task_rows = max(1, task_bytes // (8 * dim))
        num_cells = min(
            MAX_CELLS, self._task_rows, math.ceil(2 * num_vectors / self._task_rows)
        )
        sample = to_record_batch(
            vectors.orderBy(xxhash64("vec_id"), "vec_id").limit(num_cells).toArrow()
        )
        pivots = _to_matrix(sample["vector"], dim)
        lifted_pivots = lift_to_sphere(pivots, max_squared_norm)

        def assign_cells(batch: pa.RecordBatch) -> Columns:
            lifted_vectors = lift_to_sphere(
                _to_matrix(batch["vector"], dim), max_squared_norm
            )
            return *batch.columns, *nearest_pivots(lifted_vectors, lifted_pivots)

        schema = "vec_id long, vector array<long>, cell int, distance double"
        self._members = materialize(map_slices(vectors, assign_cells, schema))
        radii = dict(self._members.groupBy("cell").max("distance").collect())
        # A duplicate pivot has an empty cell, so no queries are routed to it.
        self.cells = np.array(sorted(radii), np.int32)
        self.pivots = pivots[self.cells]
        self.radii = np.array([radii[i] for i in sorted(radii)])

    def route(self, queries: DataFrame, probe_range: slice) -> DataFrame:
        """Pair each query with the cells that could meet its minimum score, ``floor``.

        ``probe_range`` selects which cells to consider, ordered from nearest to farthest.
        """
        dim, max_squared_norm = self.width, self.length
        cell_ids = self.cells
        pivots = self.pivots
        radii = self.radii

        def select_cells(batch: pa.RecordBatch) -> Columns:
            cells = []
            for vector, min_score in zip(
                _to_matrix(batch["vector"], dim), batch["floor"].to_numpy()
            ):
                query = Query(vector, max_squared_norm)
                distances = query.distance(pivots @ vector)
                indices = np.argsort(distances, kind="stable")[probe_range]
                cells.append(
                    cell_ids[indices][
                        (distances - radii)[indices] <= query.reach(min_score)
                    ]
                )
            return *batch.columns, cells

        schema = "vec_id long, vector array<long>, floor long, cell array<int>"
        routed = map_slices(
            queries.select("vec_id", "vector", "floor"), select_cells, schema
        )
        return materialize(routed).withColumn("cell", explode("cell"))

    def search(self, probes: DataFrame, k: int, skip_own: bool) -> DataFrame:
        """Return each routed query's top k matches per subtree that score at least ``floor``."""
        dim, max_squared_norm = self.width, self.length

        def search_subtree(members: pa.RecordBatch, probes: pa.RecordBatch) -> Columns:
            if not len(probes):
                return [], [], []
            member_vectors, query_vectors = (
                _to_matrix(batch["vector"], dim) for batch in (members, probes)
            )
            tree = MetricTree(
                members["vec_id"].to_numpy(), member_vectors, max_squared_norm
            )
            query_ids = probes["vec_id"].to_numpy()
            min_scores = probes["floor"].to_numpy()
            matches = (
                tree.search(
                    Query(vector, max_squared_norm),
                    k,
                    query_id if skip_own else None,
                    min_score,
                )
                for query_id, vector, min_score in zip(
                    query_ids, query_vectors, min_scores
                )
            )
            ids, scores = zip(*matches)
            return (
                np.repeat(query_ids, [*map(len, ids)]),
                np.hstack(ids),
                np.hstack(scores),
            )

        bucket_counts = self._tasks(self._members, "trees").join(
            self._tasks(probes, "blocks"), "cell"
        )
        # Safe to broadcast: there is only one row per cell.
        members, probes = (
            df.join(broadcast(bucket_counts), "cell") for df in (self._members, probes)
        )
        members = members.withColumns(
            {"tree": _hash_bucket("trees"), "block": _explode_buckets("blocks")}
        )
        probes = probes.withColumns(
            {"tree": _explode_buckets("trees"), "block": _hash_bucket("blocks")}
        )
        group_keys = ("cell", "tree", "block")
        return map_cogroups(
            members.select(*group_keys, "vec_id", "vector").groupBy(*group_keys),
            probes.select(*group_keys, "vec_id", "vector", "floor").groupBy(
                *group_keys
            ),
            search_subtree,
            "query_id long, vec_id long, score long",
        )

    def _tasks(self, df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("cell").agg(
            ceil(count("*") / self._task_rows).alias(output_col)
        )


def _hash_bucket(num_buckets_col: str) -> Column:
    return pmod(xxhash64("vec_id"), num_buckets_col)


def _explode_buckets(num_buckets_col: str) -> Column:
    return explode(sequence(lit(0), col(num_buckets_col) - 1))


@stores_result
def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    skip_own: bool = True,
    task_bytes: int = TASK_BYTES,
) -> DataFrame:
    """Return each query's top k inner products as query_id, rank (1-based), vec_id and score.

    Both inputs must match the output of ``quantize_embeddings``, which documents how invalid and
    duplicate rows are handled. Ties are broken by lowest vec_id, and ``skip_own`` excludes the
    candidate with the query's own id. Shorter vectors, including empty ones, are zero-padded. A
    query with fewer than k candidates returns all of them. If either input is empty, so is the
    result.
    """
    index = _PartitionedIndex(
        materialize(candidates.select("vec_id", "vector")), task_bytes
    )
    queries = queries.select(
        "vec_id", F.slice("vector", 1, index.width).alias("vector")
    )
    initial_probes = index.route(queries.withColumn("floor", lit(NO_SCORE)), slice(1))
    initial_matches = materialize(
        _rank_top_k(index.search(initial_probes, k, skip_own), k)
    )
    kth_scores = initial_matches.filter(col("rank") == k).selectExpr(
        "query_id AS vec_id", "score"
    )
    bounded_queries = initial_probes.join(kth_scores, "vec_id", "left").withColumn(
        "floor", coalesce("score", "floor")
    )
    remaining_matches = index.search(
        index.route(bounded_queries, slice(1, None)), k, skip_own
    )
    return _rank_top_k(initial_matches.drop("rank").union(remaining_matches), k)
