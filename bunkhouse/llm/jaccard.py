"""An exact Jaccard similarity self-join on word shingles, using signature trees.

A document's shingle set is its distinct sequences of `width` words, split at ASCII whitespace and with
A-Z lowercased. A shorter text forms a single shingle. A null text, or one without words, has an empty
set and matches nothing.

A single tree over the whole corpus would have saturated bitmaps in its upper nodes, so one tree is built
per block. A block groups sets that each have one of their rarest shingles from the same source set, and
any two similar sets share at least one block. Blocks too large for one task are split into tiles: Spark
joins traverse the tree levels above the tiles, and tasks traverse the levels within them.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from bunkhouse.llm.arrays import Lists, map_slices
from bunkhouse.llm.signature_tree import FAN_OUT, SignatureTree, is_similar
from bunkhouse.llm.words import hash_words, build_shingles
from bunkhouse.operators.components import connected_components
from bunkhouse.operators.joins import semi_join_by_keys, aggregate_for_join
from bunkhouse.operators.running import with_running_totals
from bunkhouse.storage.scratch import materialize, materialize_counted
from bunkhouse.storage.steps import shuffles_released

# Target number of shingles per tile. Each set counts as at least `_MIN_WEIGHT` shingles.
TILE_SHINGLES = 1 << 20
_MIN_WEIGHT = 1 << 10


@dataclass(frozen=True)
class SimilarTexts:
    """All similar pairs of distinct texts (`links`), and the mapping from documents to those texts (`members`).

    links: `left_text`, `right_text`, `n_common`, `jaccard`. members: `doc_id`, `text_id`. A text's id is its SHA-256.
    """

    links: DataFrame
    members: DataFrame


def find_near_duplicate_groups(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

    Only `doc_id` and `text` are read. Each row is matched on its own text, even if its id is null or
    duplicated. `component_id` is null only if all ids in the group are null. Empty input yields empty output.
    """
    with shuffles_released(docs.sparkSession):
        corpus = _BlockedCorpus(docs, width, threshold, tile_shingles)
        texts = corpus.components()
    component_ids = aggregate_for_join(
        texts, ["component"], F.min("first_id").alias("component_id")
    )
    labeled = corpus.suspects.join(texts.join(component_ids, "component"), "text_id")
    return labeled.selectExpr(
        "doc_id",
        "size AS n_shingles",
        "if(size = 0, doc_id, component_id) AS component_id",
    ).unionByName(
        corpus.loners.selectExpr(
            "doc_id", "size AS n_shingles", "doc_id AS component_id"
        )
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each near-duplicate group, preserving all columns.

    Rows with the same id and text are deduplicated. Rows without words belong to no group.
    """
    with shuffles_released(docs.sparkSession):
        corpus = _BlockedCorpus(docs, width, threshold, TILE_SHINGLES)
        texts = corpus.components().where("size > 0")
    canonical = F.min_by(
        "text_id", F.struct(F.isnull("first_id"), "first_id", "text_id")
    ).alias("kept_text")
    labeled = corpus.suspects.join(
        texts.join(aggregate_for_join(texts, ["component"], canonical), "component"),
        "text_id",
    )
    duplicates = labeled.where("NOT (text_id = kept_text AND doc_id <=> first_id)")
    rows = docs.select(
        F.struct("doc_id", _text_id()).alias("key"), F.struct("*").alias("row")
    ).dropDuplicates(["key"])
    return rows.join(
        duplicates.select(F.struct("doc_id", "text_id").alias("key")),
        "key",
        "left_anti",
    ).select("row.*")


def find_similar_texts(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    tile_shingles: int = TILE_SHINGLES,
) -> SimilarTexts:
    """Return all similar text pairs. Output is quadratic in group size, which `find_near_duplicate_groups` avoids."""
    with shuffles_released(docs.sparkSession):
        corpus = _BlockedCorpus(docs, width, threshold, tile_shingles)
        links = corpus.all_links()
    for side in ("a", "b"):
        texts = corpus.sets.selectExpr(
            f"node AS {side}", f"text_id AS text_{side}", f"size AS size_{side}"
        )
        links = links.join(texts, side)
    links = links.selectExpr(
        "least(text_a, text_b) AS left_text",
        "greatest(text_a, text_b) AS right_text",
        "overlap AS n_common",
        "overlap / (size_a + size_b - overlap) AS jaccard",
    )
    return SimilarTexts(links, corpus.suspects.select("doc_id", "text_id"))


class _BlockedCorpus:
    """Documents grouped into blocks for the similarity join.

    `loners` holds documents proven to have no match, and `suspects` holds the remaining candidates. `sets`
    has one `node` per distinct candidate text, so exact duplicates are compared only once.
    """

    def __init__(
        self, docs: DataFrame, width: int, threshold: float, tile_shingles: int
    ):
        if not 0 < threshold <= 1:
            raise ValueError(
                f"The threshold must be above 0 and at most 1, not {threshold}"
            )
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._tile_shingles = tile_shingles
        self._weight = F.greatest("size", F.lit(_MIN_WEIGHT))

        docs = docs.select("doc_id", "text")
        self.loners = materialize(self._loners(docs, width))
        # Wrap the id in a struct to get a null-safe join key.
        keyed = docs.withColumn("key", F.struct("doc_id"))
        keys, key_count = materialize_counted(
            keyed.join(self.loners, "doc_id", "left_anti").select("key").distinct()
        )
        self.suspects = materialize(
            semi_join_by_keys(keyed, keys, key_count).select(
                "doc_id", "text", _text_id()
            )
        )
        texts = self.suspects.groupBy("text_id").agg(
            F.min("doc_id").alias("first_id"), F.first("text").alias("text")
        )
        sets = texts.withColumns(
            {
                "set": _sampled_shingle_set(width),
                "node": F.monotonically_increasing_id(),
            }
        )
        self.sets = materialize(sets.select("node", "text_id", "first_id", "set.*"))
        self._members = materialize(self._block_members())

    def components(self) -> DataFrame:
        """Return `sets` labeled with their connected `component` in the similarity graph.

        Each tile is first processed independently. This connects most of each near-duplicate group,
        leaving few tile pairs that could still merge two components.
        """
        tiles, multi_tile_rows = materialize_counted(
            self._tiles_with_hubs(), F.col("tiles") > 1
        )
        self_pairs = tiles.selectExpr(
            "block",
            "tile AS left",
            "tile AS right",
            "node AS side",
            "node",
            "node AS component",
        )
        labels = connected_components(self._spanning_links(self_pairs))
        texts = _relabel(
            self.sets.drop("shingles").withColumn("component", F.col("node")), labels
        )
        if multi_tile_rows:
            members = tiles.where("tiles > 1 AND (node != hub OR tile = 0)").withColumn(
                "component", F.col("node")
            )
            cross_tile_edges = self._spanning_links(
                self._tile_pairs(_relabel(members, labels))
            )
            texts = _relabel(texts, connected_components(cross_tile_edges))
        return texts

    def all_links(self) -> DataFrame:
        """Return every pair of similar nodes `a` and `b`, with their `overlap`."""
        threshold = self._threshold

        def join_tiles(table: pa.Table) -> pa.Table:
            tree, sides, nodes = _build_signature_tree(table)
            left, right, overlap = (
                np.array(list(tree.links(threshold, sides)), np.int64).reshape(-1, 3).T
            )
            return pa.table(
                [*np.sort([nodes[left], nodes[right]], axis=0), overlap],
                ["a", "b", "overlap"],
            )

        members = self._tile_pairs(self._members.withColumn("component", F.col("node")))
        return (
            self._by_tiles(members)
            .applyInArrow(join_tiles, "a bigint, b bigint, overlap bigint")
            .distinct()
        )

    def _can_link(self, max_overlap: Column) -> Column:
        """Check whether a set can meet the similarity threshold when it shares at most `max_overlap` shingles."""
        return (
            max_overlap * self._threshold.denominator
            >= F.col("size") * self._threshold.numerator
        )

    def _loners(self, docs: DataFrame, width: int) -> DataFrame:
        """Return the `doc_id` and `size` of documents with too many unshared shingles to match any other.

        Sampling part of the hash range finds enough unshared shingles to prune most documents.
        The remaining documents are compared in full.
        """
        sample_fraction = min(1, (1 - self._threshold) * Fraction(5, 3))
        sets = docs.select(
            "doc_id", _sampled_shingle_set(width, sample_fraction).alias("set")
        )
        by_shingle = sets.selectExpr(
            "doc_id", "set.size", "explode(set.shingles) AS shingle"
        ).groupBy("shingle")
        doc_freqs = by_shingle.agg(
            F.count("*").alias("holders"),
            *(F.min(c).alias(c) for c in ("doc_id", "size")),
        )
        unshared = (
            doc_freqs.where("holders = 1")
            .groupBy("doc_id")
            .agg(F.min("size").alias("size"), F.count("*").alias("own"))
        )
        singletons = unshared.where(~self._can_link(F.col("size") - F.col("own"))).drop(
            "own"
        )
        return singletons.join(
            docs.groupBy("doc_id").count().where("count = 1"), "doc_id", "left_semi"
        )

    def _block_members(self) -> DataFrame:
        """Assign nodes to blocks by prefix filtering, returning `node`, `size`, `block` and `reach`.

        Shingles are ordered rarest first, and a shingle's blocking key is the smallest node that contains it.
        Two sets are compared in the block of their rarest common shingle. `reach` counts the shingles from that
        one onward and is an upper bound on their overlap, so a set is assigned only where it can meet the threshold.
        """
        postings = self.sets.selectExpr("node", "size", "explode(shingles) AS shingle")
        doc_freqs = postings.groupBy("shingle").agg(
            F.count("*").alias("holders"), F.min("node").alias("block")
        )
        shared_postings = postings.join(
            materialize(doc_freqs.where("holders > 1")), "shingle"
        )
        counts = shared_postings.groupBy("node", "size", "holders", "block").count()
        by_freq_desc = Window.partitionBy("node").orderBy(
            F.desc("holders"), F.desc("block")
        )
        prefixes = counts.withColumn("reach", F.sum("count").over(by_freq_desc)).where(
            self._can_link(F.col("reach"))
        )
        return prefixes.groupBy("node", "size", "block").agg(
            F.max("reach").alias("reach")
        )

    def _tiles_with_hubs(self) -> DataFrame:
        """Hash-partition each block into `tiles`, replicating its most representative member (`hub`) to each `tile`."""
        block_stats = aggregate_for_join(
            self._members,
            ["block"],
            F.count("*").alias("members"),
            F.min("size").alias("smallest"),
            F.ceil(F.sum(self._weight) / self._tile_shingles).alias("tiles"),
            F.max_by("node", F.struct(F.col("reach") / F.col("size"), "node")).alias(
                "hub"
            ),
        )
        members = self._members.join(block_stats.where("members > 1"), "block")
        candidates = members.where(
            is_similar(
                F.col("reach"), F.col("size"), F.col("smallest"), self._threshold
            )
        )
        tile_expr = "explode(if(node = hub, sequence(0L, tiles - 1), array(pmod(xxhash64(node), tiles)))) AS tile"
        return candidates.selectExpr(*self._members.columns, "hub", "tiles", tile_expr)

    def _tile_pairs(self, members: DataFrame) -> DataFrame:
        """Range-partition blocks into tiles of comparable sets, and return the members of each candidate tile pair.

        Tree nodes above the tiles have no bitmap, since it would be saturated. Their `reach` bounds the overlap.
        """
        members = members.select(*self._members.columns, "component")
        component_weights = aggregate_for_join(
            members, ["block", "component"], F.sum(self._weight).alias("weight")
        )
        large_component = F.when(
            F.col("weight") * FAN_OUT >= self._tile_shingles, F.col("component")
        )
        weighted = members.join(component_weights, ["block", "component"]).withColumn(
            "crowd", large_component
        )
        offsets = with_running_totals(
            weighted,
            ["crowd", "size", "reach", "node"],
            {"end": self._weight},
            ["block"],
        )
        leaves = materialize(
            offsets.withColumn(
                "tile", F.floor((F.col("end") - self._weight) / self._tile_shingles)
            )
        )

        max_tile = leaves.agg(F.max("tile")).first()[0] or 0
        spans = [1]
        while spans[0] * FAN_OUT <= max_tile:
            spans.insert(0, spans[0] * FAN_OUT)
        pairs = leaves.selectExpr("block", "0L AS left", "0L AS right").distinct()
        for span in spans:
            pairs = self._descend(pairs, leaves, span)
        pair_tiles = pairs.selectExpr(
            "*", "explode(array_distinct(array(left, right))) AS tile"
        )
        return pair_tiles.join(leaves, ["block", "tile"]).selectExpr(
            "block",
            "left",
            "right",
            "if(left = right, node, tile) AS side",
            "node",
            "component",
        )

    def _descend(self, pairs: DataFrame, leaves: DataFrame, span: int) -> DataFrame:
        """Expand pairs of tree nodes into candidate pairs of their children. Each child covers `span` tiles."""
        summary = "struct(min(size) smallest, max(reach) reach, min(component) lowest, max(component) highest) AS node"
        children = leaves.groupBy("block", F.expr(f"tile div {span} AS number")).agg(
            F.expr(summary)
        )
        for side, name in (("left", "a"), ("right", "b")):
            parent = f"number div {FAN_OUT} AS {side}"
            pairs = pairs.join(
                children.selectExpr("block", parent, f"struct(number, node.*) {name}"),
                ["block", side],
            )
        can_match = is_similar(
            F.least("a.reach", "b.reach"),
            F.col("a.smallest"),
            F.col("b.smallest"),
            self._threshold,
        )
        cross_component = pairs.where(
            "a.number <= b.number AND (a.lowest != b.highest OR a.highest != b.lowest)"
        )
        return cross_component.where(can_match).selectExpr(
            "block", "a.number AS left", "b.number AS right"
        )

    def _spanning_links(self, members: DataFrame) -> DataFrame:
        """Return spanning edges `(a, b)` connecting the components that have similar members in each tile pair."""
        threshold = self._threshold

        def find_spanning_edges(table: pa.Table) -> pa.Table:
            tree, sides, components = _build_signature_tree(table)
            left, right, _ = (
                np.array(list(tree.spanning_links(threshold, sides, components)), int)
                .reshape(-1, 3)
                .T
            )
            return pa.table(
                list(_to_star_edges(components[left], components[right])), ["a", "b"]
            )

        return self._by_tiles(members).applyInArrow(
            find_spanning_edges, "a bigint, b bigint"
        )

    def _by_tiles(self, members: DataFrame) -> GroupedData:
        return members.join(
            self.sets.select("node", "size", "shingles"), "node"
        ).groupBy("block", "left", "right")


def _build_signature_tree(
    table: pa.Table,
) -> tuple[SignatureTree, np.ndarray, np.ndarray]:
    """Build a signature tree over one or two tiles, and return it with each leaf's side and component."""
    sort_columns = (
        ["size"] if table["left"][0] == table["right"][0] else ["side", "size"]
    )
    table = table.sort_by([(name, "ascending") for name in sort_columns])
    sets = Lists.from_arrow(table["shingles"])
    tree = SignatureTree(Lists(sets.values.view(np.uint64), sets.offsets))
    return tree, table["side"].to_numpy(), table["component"].to_numpy()


def _to_star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Convert each tree of edges to a star centered on its smallest node, so that it contracts in one pass."""
    nodes, endpoints = np.unique(np.stack((src, dst)), return_inverse=True)
    roots = nodes.copy()
    for left, right in endpoints.T:
        roots[(roots == roots[left]) | (roots == roots[right])] = min(
            roots[left], roots[right]
        )
    return roots[roots != nodes], nodes[roots != nodes]


def _relabel(df: DataFrame, labels: DataFrame) -> DataFrame:
    joined = df.join(labels.toDF("component", "merged"), "component", "left")
    return joined.withColumn("component", F.coalesce("merged", "component")).drop(
        "merged"
    )


def _text_id() -> Column:
    return F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_id")


def _sampled_shingle_set(width: int, fraction: Fraction | int = 1) -> Column:
    """Return the full shingle set `size` of `text`, and its `shingles` in the lowest `fraction` of the hash range."""
    max_hash = np.uint64(int(fraction * (2**64 - 1)))

    def build_shingle_sets(texts: pa.Array) -> pa.Array:
        sets = build_shingles(hash_words(texts), width).distinct()
        sampled = sets.where(sets.values <= max_hash)
        return pa.StructArray.from_arrays(
            [sets.lengths, sampled.to_arrow()], ["size", "shingles"]
        )

    return map_slices(
        "text", build_shingle_sets, "struct<size: bigint, shingles: array<bigint>>"
    )
