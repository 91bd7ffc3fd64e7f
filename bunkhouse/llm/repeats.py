"""Exact substring deduplication: remove long repeated byte strings from a corpus using suffix arrays.

A window is a fixed-length substring of one document. A single task cannot sort all suffixes in a
corpus, but it is enough to colocate equal windows. Each window is therefore bucketed by its anchor
(minimizer), the minimum hash of its shorter substrings. Adjacent windows usually share an anchor and
are shuffled together as one segment. Segments are first counted by hash alone. Only buckets that may
contain a duplicate fetch their bytes, once per distinct segment, for suffix sorting.

Buckets too large for one task are rebucketed with longer anchors. The longest anchor is the whole
window, so its buckets contain only identical segments, which were deduplicated during counting.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bunkhouse.llm.arrays import (
    Lists,
    get_lengths,
    map_slices,
    concat_ranges,
    slice_by_size,
    build_struct_lists,
)
from bunkhouse.llm.suffix_array import compute_lcp_array, build_suffix_array
from bunkhouse.llm.words import sliding_uint64, mix64
from bunkhouse.operators.joins import aggregate_for_join
from bunkhouse.storage.scratch import materialize, materialize_counted
from bunkhouse.storage.steps import shuffles_released

# Maximum number of distinct segments sorted together. With 400-byte windows this uses under 100 MB.
SEGMENTS_PER_BUCKET = 512

# Small slices keep the working arrays in the CPU cache.
_SEGMENTATION_BYTES = 1 << 15
_SORT_BYTES = 1 << 17

# A document is keyed by its id and text hash. A chunk's key adds its starting byte offset.
_ROW_KEY = ["owner", "version"]
_CHUNK_KEY = [*_ROW_KEY, "base"]
_SPANS_SCHEMA = "owner bigint, version bigint, start bigint, end bigint"


def remove_duplicate_substrings(
    docs: DataFrame, length: int = 400, bucket_pieces: int = SEGMENTS_PER_BUCKET
) -> DataFrame:
    """Remove every byte covered by a substring of `length` UTF-8 bytes that occurs more than once in the corpus.

    Returns each row's `doc_id`, `n_bytes`, maximal removed `spans` (start, exclusive end) and remaining
    bytes as `kept`, which may end mid-character. All occurrences are removed, including the first and
    those within a single document. Matches never cross document boundaries.

    Columns other than `doc_id` and `text` are ignored. Text is never truncated, and null text is treated as
    empty. Every row is a document, even with a null or duplicate id, so duplicate rows match each other.
    Empty input yields empty output. Segments with the same 64-bit anchor and 64-bit hash are assumed equal.
    """
    if length < 1:
        raise ValueError(f"A repeat has at least one byte, not {length}")
    keyed_docs = docs.selectExpr(
        "doc_id",
        "coalesce(bigint(doc_id), 0) AS owner",
        "xxhash64(text) AS version",
        "CAST(coalesce(text, '') AS binary) AS data",
    )
    chunks = keyed_docs.selectExpr(*_ROW_KEY, "0L AS base", "1L AS copies", "data")
    span_dfs = []
    with shuffles_released(docs.sparkSession):
        for anchor in sorted({length // 4 or 1, length - length // 16, length}):
            duplicate_spans, candidates = _deduplicate_segments(chunks, length, anchor)
            is_oversized = (F.col("bucket_size") > bucket_pieces) & F.lit(
                anchor < length
            )
            segments, n_oversized = materialize_counted(
                _with_segment_data(candidates, chunks), is_oversized
            )
            span_dfs += [
                duplicate_spans,
                _sort_buckets(segments.where(~is_oversized), length),
            ]
            if not n_oversized:
                break
            chunks = segments.where(is_oversized).select(*chunks.columns)
        spans = reduce(DataFrame.unionByName, span_dfs).groupBy(*_ROW_KEY)
        spans = materialize(
            spans.agg(
                F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
            )
        )

    result_schema = (
        "n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"
    )
    docs_with_spans = keyed_docs.join(spans, _ROW_KEY, "left").select(
        "doc_id", "data", "spans"
    )
    return docs_with_spans.mapInArrow(
        _remove_spans, f"doc_id {dict(keyed_docs.dtypes)['doc_id']}, {result_schema}"
    )


def _deduplicate_segments(
    chunks: DataFrame, length: int, anchor: int
) -> tuple[DataFrame, DataFrame]:
    """Return the spans of duplicate segments, and the distinct segments of buckets that still need checking."""
    segmented = chunks.select(
        *_CHUNK_KEY, "copies", _split_into_segments(length, anchor).alias("pieces")
    )
    segments = materialize(
        segmented.selectExpr(*_CHUNK_KEY, "copies", "inline(pieces)")
    )
    buckets = aggregate_for_join(
        segments, ["anchor"], F.expr("sum(copies) > 1 OR bool_or(echoes) AS may_repeat")
    )
    candidates = materialize(
        segments.join(buckets.where("may_repeat"), "anchor", "left_semi")
    )
    first = F.min(F.struct(*_CHUNK_KEY, "start", "size")).alias("first")
    distinct = materialize(
        candidates.groupBy("anchor", "digest").agg(
            F.sum("copies").alias("copies"), first
        )
    )

    duplicates = candidates.join(
        distinct.where("copies > 1"), ["anchor", "digest"], "left_semi"
    )
    bucket_stats = aggregate_for_join(
        distinct,
        ["anchor"],
        F.count("*").alias("bucket_size"),
        F.min("copies").alias("fewest"),
    )
    return (
        duplicates.selectExpr(
            *_ROW_KEY, "base + start AS start", "base + start + size AS end"
        ),
        distinct.join(bucket_stats.where("fewest = 1"), "anchor").select(
            "first.*", "anchor", "copies", "bucket_size"
        ),
    )


def _split_into_segments(length: int, anchor: int) -> Column:
    """Split `data` into segments. `echoes` flags those whose anchor recurs nearby, as they may repeat internally."""

    def segment_texts(texts: pa.Array) -> pa.Array:
        data = Lists.of_bytes(texts)
        hashes = _substring_hashes(data.values, anchor)
        anchors = _sliding_minimum(hashes, length - anchor + 1)
        starts, window_counts, text_indices = _group_windows_by_anchor(
            anchors, data.offsets, length
        )
        sizes = window_counts + length - 1
        anchors = anchors[starts]

        sorted_hashes = np.sort(hashes[hashes <= anchors.max(initial=0)])
        content = memoryview(data.values)
        digests = [
            xxhash.xxh3_64_intdigest(content[a:b])
            for a, b in zip(starts.tolist(), (starts + sizes).tolist())
        ]
        return build_struct_lists(
            text_indices,
            len(data),
            start=starts - data.offsets[text_indices],
            size=sizes,
            anchor=anchors.view(np.int64),
            digest=np.array(digests, np.uint64).view(np.int64),
            echoes=np.searchsorted(sorted_hashes, anchors, "right")
            - np.searchsorted(sorted_hashes, anchors)
            > 1,
        )

    segment_schema = "struct<start: bigint, size: bigint, anchor: bigint, digest: bigint, echoes: boolean>"
    return map_slices(
        "data", segment_texts, f"array<{segment_schema}>", _SEGMENTATION_BYTES
    )


def _substring_hashes(data: np.ndarray, size: int) -> np.ndarray:
    width = min(size, 8)
    hashes = sliding_uint64(data) << np.uint64(64 - 8 * width)
    while step := min(width, size - width):
        hashes = mix64(hashes[:-step] + np.uint64(width)) + hashes[step:]
        width = width + step
    return mix64(hashes)


def _sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    width = 1
    while step := min(width, size - width):
        values = np.minimum(values[:-step], values[step:])
        width = width + step
    return values


def _group_windows_by_anchor(
    anchors: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Return the start, window count and text index of each run of up to `length` windows sharing an anchor."""
    stops = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    bounds = np.union1d(
        np.flatnonzero(anchors[1:] != anchors[:-1]) + 1,
        np.concatenate((offsets, stops)),
    )
    text_indices = np.searchsorted(offsets, bounds[:-1], "right") - 1
    n_segments = np.where(
        bounds[:-1] < stops[text_indices], -(-np.diff(bounds) // length), 0
    )
    starts = np.repeat(bounds[:-1], n_segments) + length * concat_ranges(0, n_segments)
    return (
        starts,
        np.minimum(np.repeat(bounds[1:], n_segments) - starts, length),
        np.repeat(text_indices, n_segments),
    )


def _with_segment_data(pieces: DataFrame, chunks: DataFrame) -> DataFrame:
    """Attach each segment's bytes as `data`, so that it can be processed as a chunk of its own."""

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_size(get_lengths(batch["data"])):
                sub_batch = batch[rows]
                data, segments = Lists.of_bytes(
                    sub_batch["data"]
                ), pa.RecordBatch.from_struct_array(sub_batch["wanted"].flatten())
                chunk_indices = np.repeat(
                    np.arange(len(sub_batch)), get_lengths(sub_batch["wanted"])
                )
                starts = (
                    data.offsets[chunk_indices] + segments["start"].to_numpy()
                ).tolist()
                content = [
                    data.values[pos : pos + size].tobytes()
                    for pos, size in zip(starts, segments["size"].tolist())
                ]
                yield pa.record_batch(
                    {name: sub_batch[name].take(chunk_indices) for name in _ROW_KEY}
                    | {
                        "base": pc.add(
                            sub_batch["base"].take(chunk_indices), segments["start"]
                        ),
                        "data": content,
                    }
                    | {
                        name: segments[name]
                        for name in ("anchor", "copies", "bucket_size")
                    }
                )

    segment = F.struct("start", "size", "anchor", "copies", "bucket_size")
    segments_by_chunk = pieces.groupBy(*_CHUNK_KEY).agg(
        F.collect_list(segment).alias("wanted")
    )
    schema = "owner bigint, version bigint, base bigint, data binary, anchor bigint, copies bigint, bucket_size bigint"
    return (
        chunks.drop("copies")
        .dropDuplicates(_CHUNK_KEY)
        .join(segments_by_chunk, _CHUNK_KEY)
        .mapInArrow(extract_segments, schema)
    )


def _sort_buckets(pieces: DataFrame, length: int) -> DataFrame:
    """Return the duplicate spans within each bucket. Small buckets share a suffix array."""

    def find_duplicate_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_size(batch["bytes"].to_numpy(), _SORT_BYTES):
                segments = pa.RecordBatch.from_struct_array(
                    batch["pieces"][rows].flatten()
                )
                segment_indices, starts, ends = _find_duplicate_runs(
                    Lists.of_bytes(segments["data"]), length
                )
                base = segments["base"].to_numpy()[segment_indices]
                key_columns = {
                    name: segments[name].take(segment_indices) for name in _ROW_KEY
                }
                yield pa.record_batch(
                    key_columns | {"start": base + starts, "end": base + ends}
                )

    segment_list = F.collect_list(F.struct(*_CHUNK_KEY, "data")).alias("pieces")
    buckets = pieces.groupBy("anchor").agg(
        segment_list, F.sum(F.length("data")).alias("bytes")
    )
    return buckets.mapInArrow(find_duplicate_spans, _SPANS_SCHEMA)


def _find_duplicate_runs(
    pieces: Lists, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the segment index, start and end of each run of windows that match a suffix array neighbour."""
    # Terminate each segment with 0xFF, which never occurs in UTF-8, so runs of equal bytes cannot span segments.
    joined = Lists.of_lengths(
        np.insert(pieces.values, pieces.offsets[1:], 0xFF), pieces.lengths + 1
    )
    segment_indices = joined.owners()
    suffix_array = build_suffix_array(joined.values, length)
    window_starts = suffix_array[
        suffix_array + length < joined.offsets[segment_indices[suffix_array] + 1]
    ]
    equals_next = compute_lcp_array(joined.values, window_starts, length) == length
    is_duplicate = np.zeros(len(suffix_array), bool)
    is_duplicate[window_starts[:-1][equals_next]] = is_duplicate[
        window_starts[1:][equals_next]
    ] = True
    starts, stops = (
        np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
    )
    base = joined.offsets[segment_indices[starts]]
    return segment_indices[starts], starts - base, stops - base + length - 1


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slice_by_size(get_lengths(batch["data"])):
            sub_batch = batch[rows]
            data = Lists.of_bytes(sub_batch["data"])
            spans = sub_batch["spans"].flatten()
            doc_indices = np.repeat(
                np.arange(len(sub_batch)), get_lengths(sub_batch["spans"])
            )
            starts = data.offsets[doc_indices] + spans.field("start").to_numpy()
            ends = np.maximum.accumulate(
                data.offsets[doc_indices] + spans.field("end").to_numpy()
            )
            is_gap = np.ones(len(doc_indices) + 1, bool)
            is_gap[1:-1] = (starts[1:] > ends[:-1]) | (
                doc_indices[1:] != doc_indices[:-1]
            )
            doc_indices = doc_indices[is_gap[:-1]]
            starts = starts[is_gap[:-1]]
            ends = ends[is_gap[1:]]

            bounds = np.stack((starts, ends), axis=1).ravel()
            keep_mask = np.repeat(
                np.arange(len(bounds) + 1) % 2 == 0,
                np.diff(bounds, prepend=0, append=len(data.values)),
            )
            remaining, base = data.where(keep_mask), data.offsets[doc_indices]
            yield pa.record_batch(
                {
                    "doc_id": sub_batch["doc_id"],
                    "n_bytes": data.lengths,
                    "spans": build_struct_lists(
                        doc_indices,
                        len(sub_batch),
                        start=starts - base,
                        end=ends - base,
                    ),
                    "kept": [remaining[row].tobytes() for row in range(len(sub_batch))],
                }
            )
