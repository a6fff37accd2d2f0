"""Remove word sequences that appear in an earlier document, using difference-cover anchors.

A difference cover is a set of residues such that any two positions both reach covered residues
after the same shift of less than one period (Burkhardt and Kärkkäinen, CPM 2003). Short n-grams,
the anchors, are hashed only at covered positions. Regardless of alignment, two equal sequences of
``window`` words then contain an equal anchor at the same offset. Every duplicated anchor is
extended left and right into the full windows that contain it, and only those are compared.

Anchors use 64-bit hashes, since a collision only costs extra work. Full windows use 128 bits.
"""

from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from contactloom.llm import arrays
from contactloom.llm.arrays import Words
from contactloom.llm.frames import (
    Columns,
    add_computed_columns,
    select_docs_with_id,
    checkpoint_step,
)
from contactloom.llm.places import (
    later_places,
    collect_per_document,
    find_repeated_occurrences,
)

WINDOW_WORDS = 13


def difference_cover(period: int) -> list[int]:
    """Greedily pick residues whose pairwise differences cover every residue modulo ``period``."""
    cover, uncovered = [0], set(range(1, period))

    def newly_covered(residue: int) -> set[int]:
        return uncovered & {
            sign * (residue - other) % period for other in cover for sign in (1, -1)
        }

    while uncovered:
        best = max(range(period), key=lambda residue: len(newly_covered(residue)))
        uncovered -= newly_covered(best)
        cover.append(best)
    return sorted(cover)


def remove_repeated_words(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every sequence of ``window`` words that also appears under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization, and matches are found
    on the original input. Repeats within one document are kept. Adds ``n_words``; ``kept``, the
    remaining words joined by single spaces; and ``removed``, the maximal removed spans as ``start``
    and ``end`` word offsets.

    Nothing is removed from null, empty or too-short texts, or from rows with a null id. Rows with
    the same id are not deduplicated against each other, and a position removed from one of them is
    removed from all.
    """

    def remove_windows(chunk: pa.RecordBatch) -> Columns:
        tokenized = [text.split() for text in arrays.to_byte_strings(chunk["text"])]
        offsets = arrays.sizes_to_offsets([len(words) for words in tokenized])
        positions, text_idx = arrays.flatten_lists(chunk["windows"])
        starts = offsets[text_idx] + positions
        text_ends = offsets[text_idx + 1]
        is_removed = arrays.span_coverage_mask(
            *np.minimum([starts, starts + window], text_ends), offsets[-1]
        )
        keep_mask = (~is_removed).tobytes()
        kept_texts = [
            b" ".join(compress(words, keep_mask[start : start + len(words)]))
            for words, start in zip(tokenized, offsets.tolist())
        ]
        return (
            np.diff(offsets),
            kept_texts,
            arrays.build_span_lists(
                *arrays.find_true_runs(is_removed, offsets), offsets
            ),
        )

    windows = collect_per_document(
        find_repeated_windows(docs, window), "windows", "position"
    )
    schema = "n_words bigint, kept string, removed array<struct<start:int,end:int>>"
    return add_computed_columns(docs, schema, remove_windows, windows)


def find_repeated_windows(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Return ``doc_id`` and word ``position`` of each window also found under a smaller ``doc_id``."""
    if window < 1:
        raise ValueError("window must be at least 1")
    # A longer period gives fewer but shorter anchors, which produce more false positives.
    period = (window + 1) // 2
    anchor = window - period + 1
    docs = select_docs_with_id(docs)
    repeated_anchors = find_repeated_occurrences(
        docs, partial(_find_anchors, period=period, anchor=anchor)
    )
    anchors = collect_per_document(
        checkpoint_step(repeated_anchors.drop("key"), "anchors"), "anchors", "position"
    )
    extend_anchors = partial(_extend_anchors, window=window, anchor=anchor)
    # Task retries need a deterministic row order, which only a sort-merge join guarantees. With
    # that join strategy the explicit sort is free.
    duplicates = later_places(
        docs.join(anchors, "doc_id").sortWithinPartitions("doc_id"), extend_anchors
    )
    return checkpoint_step(duplicates.select("doc_id", "position"), "windows")


def _find_anchors(chunk: pa.RecordBatch, period: int, anchor: int) -> Columns:
    words = Words.between_spaces(chunk["text"])
    ngram_counts = np.maximum(words.counts - anchor + 1, 0)
    text_idx = arrays.segment_ids(ngram_counts)
    position = arrays.concat_ranges(0, ngram_counts)
    is_covered = np.isin(np.arange(period), difference_cover(period))
    anchor_idx = np.flatnonzero(is_covered[position % period])
    text_idx = text_idx[anchor_idx]
    position = position[anchor_idx]
    keys = arrays.hash_ngrams(
        words.hashes(), words.offsets[text_idx] + position, anchor
    )
    return keys, chunk["doc_id"].to_numpy()[text_idx], position


def _extend_anchors(chunk: pa.RecordBatch, window: int, anchor: int) -> Columns:
    """Return two hashes, the doc id and the position of every window containing a repeated anchor."""
    words = Words.between_spaces(chunk["text"])
    positions, text_idx = arrays.flatten_lists(chunk["anchors"])
    anchor_starts = positions.to_numpy()
    window_counts = np.maximum(words.counts - window + 1, 0)[text_idx]
    start_ranges = words.offsets[text_idx] + np.clip(
        [anchor_starts + anchor - window, anchor_starts + 1], 0, window_counts
    )
    starts = np.flatnonzero(arrays.span_coverage_mask(*start_ranges, words.offsets[-1]))
    text_idx = arrays.segment_ids(words.counts)[starts]
    keys = (arrays.hash_ngrams(words.hashes(seed), starts, window) for seed in (1, 2))
    return *keys, chunk["doc_id"].to_numpy()[text_idx], starts - words.offsets[text_idx]
