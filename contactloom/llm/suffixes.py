"""Remove repeated byte strings using a depth-limited suffix array.

Suffixes are sorted by most-significant-digit radix passes, eight bytes at a time, and only on their
first ``depth`` bytes. The groups still tied at that depth are exactly the repeated windows. Bytes
are compared rather than hashes, so the result is exact.

The array is partitioned into buckets by each window's minimizer: the smallest hash among its
substrings of a third of its length. Equal windows have equal minimizers, and adjacent windows
usually share one, so they are shuffled as one *segment* of text instead of one row each. A segment
that is alone in its bucket needs no sorting, and its bytes are never shuffled. To limit skew, hot
buckets are first deduplicated within each task, and the remainder is repartitioned by window hash.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from contactloom.llm import arrays
from contactloom.llm.frames import (
    Columns,
    add_computed_columns,
    iter_chunks,
    select_docs_with_id,
    map_partitions,
    checkpoint_step,
    get_shuffle_partitions,
)
from contactloom.llm.places import collect_per_document, find_repeated_occurrences

DEPTH = 100

_SEGMENT_SCHEMA = "bucket bigint, doc_id bigint, start bigint, end bigint, bytes binary"
_WINDOWS_PER_SEGMENT = 4096
_PRESORTED_BYTES = 1 << 22
# A bucket is hot if it exceeds both this fraction of a partition and this number of segments.
_HOT_BUCKET_SHARE = 1 / 16
_HOT_BUCKET_SEGMENTS = 256


def remove_repeated_bytes(docs: DataFrame, depth: int = DEPTH) -> DataFrame:
    """Remove every byte covered by a substring of ``depth`` bytes that also occurs earlier.

    Earlier means under a smaller ``doc_id``, or at a smaller offset in the same text. Substrings
    may overlap, never cross documents, and are matched on the original input. Adds ``kept``, the
    remaining UTF-8 bytes (a removal may split a character), and ``removed``, the maximal removed
    spans as ``start`` and ``end``.

    Nothing is removed from null, empty or too-short texts, or from rows with a null id. Rows with
    the same id are ordered only by offset, and a position removed from one of them is removed from
    all.
    """

    def remove_spans(chunk: pa.RecordBatch) -> Columns:
        data, offsets = arrays.flatten_bytes(chunk["text"])
        spans, text_idx = arrays.flatten_lists(chunk["spans"])
        bounds = (
            np.minimum(offsets[text_idx] + bound, offsets[text_idx + 1])
            for bound in spans.flatten()
        )
        is_removed = arrays.span_coverage_mask(*bounds, len(data))
        starts, ends = arrays.find_true_runs(is_removed, offsets)
        removed_before = arrays.sizes_to_offsets(ends - starts)[
            np.searchsorted(starts, offsets)
        ]
        kept_bytes = arrays.to_binary_array(data[~is_removed], offsets - removed_before)
        return kept_bytes, arrays.build_span_lists(starts, ends, offsets)

    spans = collect_per_document(
        find_repeated_spans(docs, depth), "spans", "start", "end"
    )
    return add_computed_columns(
        docs,
        "kept binary, removed array<struct<start:int,end:int>>",
        remove_spans,
        spans,
    )


def find_repeated_spans(docs: DataFrame, depth: int = DEPTH) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``end`` of the byte ranges to remove, which may overlap."""
    if depth < 1:
        raise ValueError("depth must be at least 1")
    docs = select_docs_with_id(docs)
    candidates = checkpoint_step(
        find_repeated_occurrences(docs, partial(_find_segments, depth=depth)), "shared"
    )
    candidates_by_doc = collect_per_document(candidates, "stretches", "key", "position")
    extract = partial(
        _extract_segments, depth=depth, crowded=_find_hot_buckets(candidates)
    )
    extracted = checkpoint_step(
        map_partitions(
            docs.join(candidates_by_doc, "doc_id"), _SEGMENT_SCHEMA, extract
        ),
        "stretches",
    )
    buckets = extracted.filter("bucket IS NOT NULL").repartition("bucket")
    shuffled_spans = map_partitions(
        buckets.sortWithinPartitions("bucket"),
        "doc_id bigint, start bigint, end bigint",
        lambda batches: (spans for spans, _ in _sort_buckets(batches, depth)),
    )
    local_spans = extracted.filter("bucket IS NULL").select(*shuffled_spans.columns)
    return checkpoint_step(shuffled_spans, "spans").unionByName(local_spans)


def find_tied_suffixes(
    data: np.ndarray, suffixes: np.ndarray, is_group_start: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Radix-sort each group of suffixes on the first ``depth`` bytes, dropping the unique ones.

    Returns the remaining suffixes in order, and a mask of the first in each group of equal ones.
    """
    digits = (
        arrays.sliding_uint64(data) & arrays.LOW_BYTE_MASKS[min(depth, 8)]
    ).byteswap()
    suffixes = suffixes.copy()
    is_group_start = is_group_start.copy()
    for offset in _digit_offsets(depth):
        digit = digits[offset:].take(suffixes)
        mismatches = np.flatnonzero(arrays.run_start_mask(digit) > is_group_start)
        if len(mismatches):
            bounds = np.append(np.flatnonzero(is_group_start), len(suffixes))
            groups_to_split = np.searchsorted(bounds, mismatches) - 1
            groups_to_split = groups_to_split[arrays.run_start_mask(groups_to_split)]
            sizes = bounds[groups_to_split + 1] - bounds[groups_to_split]
            rows = arrays.concat_ranges(bounds[groups_to_split], sizes)
            digit_order = np.argsort(digit[rows])
            group_ids = arrays.segment_ids(sizes).astype(np.min_scalar_type(len(sizes)))
            order = rows[digit_order[np.argsort(group_ids[digit_order], kind="stable")]]
            suffixes[rows] = suffixes[order]
            is_group_start[rows] |= arrays.run_start_mask(digit[order])
        is_tied = ~(is_group_start & np.roll(is_group_start, -1))
        suffixes = suffixes[is_tied]
        is_group_start = is_group_start[is_tied]
    return suffixes, is_group_start


def _digit_offsets(length: int) -> list[int]:
    """Return the offsets of a string's eight-byte digits. The last may overlap the previous one."""
    return [*range(0, length - 8, 8), max(length - 8, 0)]


def _find_segments(chunk: pa.RecordBatch, depth: int) -> Columns:
    """Return each segment's minimizer, doc id, and start and end packed into one 64-bit integer."""
    data, offsets = arrays.flatten_bytes(chunk["text"])
    minimizer_len = max(depth // 3, 1)
    lanes = arrays.sliding_uint64(
        np.append(data, np.zeros(depth + minimizer_len, np.uint8))
    )
    lanes = arrays.mix64(lanes & arrays.LOW_BYTE_MASKS[min(minimizer_len, 8)])
    hashes = np.zeros(len(data) + depth - minimizer_len, np.uint64)
    for offset in _digit_offsets(minimizer_len):
        hashes *= arrays.ODD_MULTIPLIER
        hashes += lanes[offset : offset + len(hashes)]

    # The low 32 bits of a rank hold its position, so ties between hashes go to the leftmost.
    ranks = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while step := min(width, depth - minimizer_len + 1 - width):
        ranks = np.minimum(ranks[:-step], ranks[step:])
        width = width + step

    ends = np.maximum(offsets[1:] - depth + 1, offsets[:-1])
    boundaries = np.append(np.flatnonzero(arrays.run_start_mask(ranks)), offsets)
    starts, ends = arrays.find_true_runs(
        arrays.span_coverage_mask(offsets[:-1], ends, len(data)), boundaries
    )
    keys = hashes[ranks[starts] & 0xFFFFFFFF]
    text_idx = np.searchsorted(offsets, starts, side="right") - 1
    starts = starts - offsets[text_idx]
    ends = ends - offsets[text_idx] + depth - 1

    # In periodic text, consecutive segments share a minimizer. Merge such runs and emit them
    # twice so that their key still counts as repeated.
    is_run_start = arrays.run_start_mask(keys, text_idx, starts // _WINDOWS_PER_SEGMENT)
    first = np.flatnonzero(is_run_start)
    last = np.flatnonzero(np.roll(is_run_start, -1))
    columns = (
        keys[first],
        chunk["doc_id"].to_numpy()[text_idx[first]],
        starts[first] << 32 | ends[last],
    )
    return [np.repeat(column, 1 + (last > first)) for column in columns]


def _find_hot_buckets(candidates: DataFrame) -> np.ndarray:
    """Return the hot bucket keys. There are at most ``1 / _HOT_BUCKET_SHARE`` per partition."""
    threshold = max(
        candidates.count() * _HOT_BUCKET_SHARE / get_shuffle_partitions(candidates),
        _HOT_BUCKET_SEGMENTS,
    )
    hot_buckets = candidates.groupBy("key").count().filter(col("count") > threshold)
    return np.array(
        [row.key for row in checkpoint_step(hot_buckets, "crowded").collect()], np.int64
    )


def _extract_segments(
    batches: Iterator[pa.RecordBatch], depth: int, crowded: np.ndarray
) -> Iterator[Columns]:
    """Yield the segments to shuffle, plus locally resolved spans, which have a null bucket."""
    for chunk in iter_chunks(batches, _PRESORTED_BYTES):
        data, offsets = arrays.flatten_bytes(chunk["text"])
        candidates, text_idx = arrays.flatten_lists(chunk["stretches"])
        keys, packed_spans = (column.to_numpy() for column in candidates.flatten())
        rows = np.lexsort((packed_spans, text_idx))
        rows = rows[
            arrays.run_start_mask(text_idx[rows], packed_spans[rows], keys[rows])
        ]
        rows = rows[packed_spans[rows] & 0xFFFFFFFF <= np.diff(offsets)[text_idx[rows]]]
        keys, text_idx, starts, ends = (
            keys[rows],
            text_idx[rows],
            *np.divmod(packed_spans[rows], 1 << 32),
        )
        doc_ids = chunk["doc_id"].to_numpy()[text_idx]
        segments = _build_segment_batch(
            keys, doc_ids, starts, ends, data, offsets[text_idx] + starts
        )

        _, bucket_idx, bucket_sizes = np.unique(
            keys, return_inverse=True, return_counts=True
        )
        unresolved = [segments.filter(bucket_sizes[bucket_idx] == 1)]
        colocated = segments.filter(bucket_sizes[bucket_idx] > 1).sort_by("bucket")
        for spans, first_occurrences in _sort_buckets([colocated], depth):
            nulls = pa.nulls(len(spans[0]))
            yield nulls, *spans, nulls
            unresolved.append(first_occurrences)

        segments = pa.concat_batches(unresolved)
        is_hot = np.isin(segments["bucket"], crowded)
        yield segments.filter(~is_hot).columns
        for hot_chunk in iter_chunks(
            [segments.filter(is_hot)], _PRESORTED_BYTES // depth + 1, "bytes"
        ):
            yield _split_into_windows(hot_chunk, depth).columns


def _build_segment_batch(
    buckets: np.ndarray,
    doc_ids: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    data: np.ndarray,
    data_offsets: np.ndarray,
) -> pa.RecordBatch:
    buffer = data.tobytes()
    slices = [
        buffer[a:b]
        for a, b in zip(data_offsets.tolist(), (data_offsets + ends - starts).tolist())
    ]
    columns = [buckets, doc_ids, starts, ends, pa.array(slices, pa.binary())]
    return pa.record_batch(columns, ["bucket", "doc_id", "start", "end", "bytes"])


def _split_into_windows(segments: pa.RecordBatch, depth: int) -> pa.RecordBatch:
    """Explode segments into one segment per window, bucketed by the hash of the full window."""
    data, offsets = arrays.flatten_bytes(segments["bytes"])
    window_counts = np.diff(offsets) - depth + 1
    segment_idx = arrays.segment_ids(window_counts)
    data_offsets = arrays.concat_ranges(offsets[:-1], window_counts)
    starts = (
        segments["start"].to_numpy()[segment_idx] + data_offsets - offsets[segment_idx]
    )
    buckets = arrays.hash_ranges(data, data_offsets, data_offsets + depth).view(
        np.int64
    )
    doc_ids = segments["doc_id"].to_numpy()[segment_idx]
    return _build_segment_batch(
        buckets, doc_ids, starts, starts + depth, data, data_offsets
    )


def _sort_buckets(
    batches: Iterable[pa.RecordBatch], depth: int
) -> Iterator[tuple[Columns, pa.RecordBatch]]:
    """Yield the spans to remove and the first-occurrence segments, given segments sorted by bucket.

    When a bucket continues in the next chunk, only its first occurrences need to be carried over.
    """
    carryover: list[pa.RecordBatch] = []
    for chunk in iter_chunks(batches, by="bytes"):
        segments = pa.concat_batches([*carryover, chunk])
        spans, first_occurrences, source_rows = _split_repeats_from_first_occurrences(
            segments, depth
        )
        in_last_bucket = (
            first_occurrences["bucket"].to_numpy() == chunk["bucket"][-1].as_py()
        )
        carryover = [first_occurrences.filter(in_last_bucket).cast(chunk.schema)]
        yield spans, first_occurrences.filter(source_rows >= len(segments) - len(chunk))


def _split_repeats_from_first_occurrences(
    segments: pa.RecordBatch, depth: int
) -> tuple[Columns, pa.RecordBatch, np.ndarray]:
    """Return the repeated spans, the first occurrences as new segments, and those segments' source rows."""
    buckets, doc_ids, starts = (column.to_numpy() for column in segments.columns[:3])
    data, offsets = arrays.flatten_bytes(segments["bytes"])
    window_counts = np.diff(offsets) - depth + 1
    suffixes = arrays.concat_ranges(offsets[:-1], window_counts)
    tied_suffixes, is_group_start = find_tied_suffixes(
        data, suffixes, arrays.run_start_mask(np.repeat(buckets, window_counts)), depth
    )

    doc_rank = np.unique(doc_ids, return_inverse=True)[1]
    order_key = (
        np.repeat((doc_rank << 32) + starts - offsets[:-1], np.diff(offsets))[
            tied_suffixes
        ]
        + tied_suffixes
    )
    min_order_key = np.minimum.reduceat(order_key, np.flatnonzero(is_group_start))
    is_window, is_repeat = np.zeros((2, len(data)), bool)
    is_window[suffixes] = True
    is_repeat[tied_suffixes] = order_key > min_order_key[is_group_start.cumsum() - 1]

    def mask_to_spans(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, Columns]:
        run_starts, run_ends = arrays.find_true_runs(mask, offsets)
        row = np.searchsorted(offsets, run_starts, side="right") - 1
        shift = starts[row] - offsets[row]
        return (
            row,
            run_starts,
            (doc_ids[row], run_starts + shift, run_ends + shift + depth - 1),
        )

    source_rows, data_offsets, first_spans = mask_to_spans(is_window > is_repeat)
    return (
        mask_to_spans(is_repeat)[2],
        _build_segment_batch(buckets[source_rows], *first_spans, data, data_offsets),
        source_rows,
    )
