"""Exact top-k maximum inner product search.

Items are scanned in descending norm order. A query terminates early once item norms are too small
to beat its k-th best score. Until then, it prunes candidates by multiplying only the leading coordinates
in the SVD basis and bounding the residual with the Cauchy-Schwarz inequality (Li, Chan, Yiu and
Mamoulis, "FEXIPRO: Fast and Exact Inner Product Retrieval in Recommender Systems", SIGMOD 2017).

Items are sorted and materialized once. Queries are then broadcast in blocks, so items are never
reshuffled, regardless of the number of queries.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bunkhouse.llm.arrays import Lists, concat_ranges
from bunkhouse.llm.sums import sum_batches
from bunkhouse.storage.scratch import materialize, materialize_observed
from bunkhouse.storage.steps import shuffles_released

# Approximate number of vector components per query block, at eight bytes each.
BLOCK_VALUES = 1 << 21

# Number of largest-norm items used to initialize each query's score threshold.
_NUM_SEEDS = 256
# Fraction of the total squared norm that the leading coordinates must capture.
_LEADING_ENERGY = 0.85
# Tolerance relative to the product of the norms, well above any rounding error in a bound.
_ROUNDING_TOLERANCE = 1e-9
_PAIRS_PER_STEP = 1 << 19
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_QUERY_KEY = ["query_id", "version"]


def quantize(vector: Column | str, scale: int) -> Column:
    """Multiply each component by `scale` and round down. Results stay doubles to avoid integer overflow."""

    def round_down(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return F.rint(scaled) - (F.rint(scaled) > scaled).cast("double")

    return F.transform(vector, round_down)


def top_inner_products(
    queries: DataFrame, items: DataFrame, k: int, block_values: int = BLOCK_VALUES
) -> DataFrame:
    """Return each query's top `k` items, excluding its own id, as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and an integer-valued `vector`; other columns are ignored. Ties are broken by
    ascending `vec_id`. Rows with a null id, a null vector, or a null or non-finite component are dropped.
    Vectors are zero-padded to the same dimension, and scores are clamped to the 64-bit integer range.
    Duplicate items are separate candidates. Identical queries are deduplicated, while queries that share
    only an id are ranked separately. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    sc = items.sparkSession.sparkContext
    metrics = ("count(*) AS rows", "max(size(vector)) AS width")
    queries = _filter_valid_vectors(queries).selectExpr(
        "vec_id AS query_id", "xxhash64(vector) AS version", "vector", "length"
    )
    with shuffles_released(items.sparkSession):
        queries, query_stats = materialize_observed(
            queries.dropDuplicates(_QUERY_KEY), *metrics
        )
        items, item_stats = materialize_observed(_filter_valid_vectors(items), *metrics)
        dim = max(query_stats["width"] or 1, item_stats["width"] or 1)
        sorted_items = items.orderBy(F.desc("length"), "vec_id")
        seeds, items = sorted_items.limit(_NUM_SEEDS + k).toArrow(), materialize(
            sorted_items
        )
        rotation = _rotation(items, dim)
        queries = materialize(
            _with_score_thresholds(queries, sc.broadcast(seeds), rotation, k)
        )

        num_blocks = query_stats["rows"] * dim // block_values + 1
        results = []
        for block_id in range(num_blocks):
            query_block = sc.broadcast(
                queries.where(
                    F.pmod(F.xxhash64(*_QUERY_KEY), F.lit(num_blocks)) == block_id
                ).toArrow()
            )
            results.append(materialize(_search(query_block, items, rotation, k)))
            query_block.destroy()
    return reduce(DataFrame.union, results)


@dataclass(frozen=True)
class _SvdRotation:
    """The items' right singular vectors by descending singular value. Bounds use the first `leading` directly."""

    basis: np.ndarray
    leading: int

    def split(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leading coordinates and the residual norm. Their inner products upper-bound the exact ones."""
        rotated = vectors @ self.basis
        return np.column_stack(
            (
                rotated[:, : self.leading],
                np.linalg.norm(rotated[:, self.leading :], axis=1),
            )
        )


class _TopKScan:
    """Running top-k state for a set of queries. `floors` holds the minimum score to enter each query's top k."""

    def __init__(self, queries: pa.Table, rotation: _SvdRotation, k: int):
        self._queries = queries
        self._rotation = rotation
        self._k = k
        self._ids = queries["query_id"].to_numpy()
        self._lengths = queries["length"].to_numpy()
        self._vectors = _to_matrix(queries["vector"], len(rotation.basis))
        self._bounds = rotation.split(self._vectors)
        self.floors = queries["floor"].to_numpy().copy()
        # Each array has three rows: query indices, item ids and scores.
        self._finds = [np.empty((3, 0), np.int64)]

    def visit(self, items: pa.Table | pa.RecordBatch) -> None:
        items = items.sort_by([("length", "descending"), ("vec_id", "ascending")])
        item_ids = items["vec_id"].to_numpy()
        item_norms = items["length"].to_numpy()
        vectors = _to_matrix(items["vector"], len(self._rotation.basis))
        bounds = self._rotation.split(vectors)
        batch_size = _PAIRS_PER_STEP // max(len(self._ids), 1024) + 1
        for start in range(0, len(items), batch_size):
            max_scores = self._lengths * item_norms[start]
            thresholds = np.where(
                self.floors == _LOWEST,
                -np.inf,
                self.floors - max_scores * _ROUNDING_TOLERANCE,
            )
            active = np.flatnonzero(max_scores >= thresholds)
            if not len(active):
                break
            query_idx, item_idx = np.nonzero(
                self._bounds[active] @ bounds[start : start + batch_size].T
                >= thresholds[active, None]
            )
            query_idx = active[query_idx]
            item_idx = item_idx + start
            scores = _exact_products(
                self._vectors, vectors, query_idx, item_idx, max_scores[query_idx]
            )
            is_candidate = (scores >= self.floors[query_idx]) & (
                self._ids[query_idx] != item_ids[item_idx]
            )
            self._finds.append(
                np.stack((query_idx, item_ids[item_idx], scores))[:, is_candidate]
            )
            if sum(candidates.shape[1] + 1 for candidates in self._finds[1:]) > len(
                self._ids
            ):
                self._keep_best()
        self._keep_best()

    def best(self) -> pa.Table:
        query_idx, item_ids, scores = self._finds[0]
        return (
            self._queries.select(_QUERY_KEY)
            .take(query_idx)
            .append_column("vec_id", [item_ids])
            .append_column("score", [scores])
        )

    def _keep_best(self) -> None:
        candidates = np.concatenate(self._finds, axis=1)
        query_idx, _, scores = candidates = candidates[
            :, np.lexsort((candidates[1], ~candidates[2], candidates[0]))
        ]
        ranks = concat_ranges(1, np.bincount(query_idx))
        self.floors[query_idx[ranks == self._k]] = scores[ranks == self._k]
        self._finds = [candidates[:, ranks <= self._k]]


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    # The explode blocks predicate pushdown, which would otherwise evaluate the vector expression again in the filter.
    df = df.selectExpr(
        "bigint(vec_id) AS vec_id",
        "explode(array(CAST(vector AS array<double>))) AS vector",
    )
    df = df.withColumn(
        "length", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x))
    )
    return df.where(F.isnotnull("vec_id") & (F.col("length") < float("inf")))


def _rotation(items: DataFrame, dim: int) -> _SvdRotation:
    """Compute the SVD rotation of all items from their `dim` x `dim` Gram matrix."""

    def accumulate_gram(gram: np.ndarray, batch: pa.RecordBatch) -> None:
        vectors = _to_matrix(batch["vector"], dim)
        gram += (vectors.T @ vectors).ravel()

    gram = np.nan_to_num(
        sum_batches(items.select("vector"), dim * dim, accumulate_gram)
    )
    eigenvalues, basis = np.linalg.eigh(
        gram.reshape(dim, dim) / max(np.abs(gram).max(), 1)
    )
    cum_energy = np.cumsum(np.maximum(eigenvalues[::-1], 0))
    return _SvdRotation(
        basis[:, ::-1].copy(),
        1 + int(np.searchsorted(cum_energy, _LEADING_ENERGY * cum_energy[-1])),
    )


def _with_score_thresholds(
    queries: DataFrame, seeds: Broadcast[pa.Table], rotation: _SvdRotation, k: int
) -> DataFrame:
    """Add a `floor` column with each query's k-th best score among the seed items."""

    def score_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scan = _TopKScan(
                pa.table(batch.append_column("floor", np.full(len(batch), _LOWEST))),
                rotation,
                k,
            )
            scan.visit(seeds.value)
            yield batch.append_column("floor", scan.floors)

    return queries.mapInArrow(score_seeds, f"{queries.schema.toDDL()}, floor bigint")


def _search(
    query_block: Broadcast[pa.Table], items: DataFrame, rotation: _SvdRotation, k: int
) -> DataFrame:
    """Rank the items for one query block, skipping files whose item norms are too small for every query."""

    def scan_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = _TopKScan(query_block.value, rotation, k)
        for batch in batches:
            scan.visit(batch)
        yield from scan.best().to_batches()

    query_norms = np.maximum(query_block.value["length"].to_numpy(), 1) * (
        1 + _ROUNDING_TOLERANCE
    )
    min_item_norm = float(
        np.min(query_block.value["floor"].to_numpy() / query_norms, initial=np.inf)
    )
    schema = "query_id bigint, version bigint, vec_id bigint, score bigint"
    scores_df = items.where(F.col("length") >= min_item_norm).mapInArrow(
        scan_items, schema
    )
    rank = F.row_number().over(
        Window.partitionBy(*_QUERY_KEY).orderBy(F.desc("score"), "vec_id")
    )
    return scores_df.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    lists = Lists.from_arrow(vectors)
    matrix = np.zeros((len(lists), dim))
    matrix[np.arange(dim) < lists.lengths[:, None]] = lists.values
    return matrix


def _exact_products(
    queries: np.ndarray,
    items: np.ndarray,
    query_idx: np.ndarray,
    item_idx: np.ndarray,
    max_scores: np.ndarray,
) -> np.ndarray:
    """Compute exact inner products, using Python integers where they may exceed the 2^53 precision limit of doubles."""
    scores = np.empty(len(query_idx), np.int64)
    batch_size = _PAIRS_PER_STEP // queries.shape[1] + 1
    float_safe_pairs = np.flatnonzero(max_scores < 2.0**52)
    for start in range(0, len(float_safe_pairs), batch_size):
        pairs = float_safe_pairs[start : start + batch_size]
        scores[pairs] = np.einsum(
            "ij,ij->i", queries[query_idx[pairs]], items[item_idx[pairs]]
        )
    for pair in np.flatnonzero(max_scores >= 2.0**52):
        product = sum(
            int(x) * int(y)
            for x, y in zip(queries[query_idx[pair]], items[item_idx[pair]])
        )
        scores[pair] = max(_LOWEST, min(product, _HIGHEST))
    return scores
