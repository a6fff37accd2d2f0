"""Detect verbatim and paraphrased benchmark contamination in a corpus.

A document window matches a benchmark item based on their longest common subsequence (LCS). A lower
threshold applies if the item's answer also appears there, and one long verbatim quote is enough on
its own. Long items can leak partially, so their excerpts are checked in the same way. Only windows
that share too few words to match are pruned (see ``overlaps``), so the result is identical to a
brute-force comparison of every window with every item.

The benchmark is processed in blocks of bounded size, and only one block and its index are sent to
the tasks. Candidates are verified in the task that finds them, so documents are never shuffled.
"""

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from contactloom.llm.frames import (
    Columns,
    select_docs_with_id,
    map_chunks,
    checkpoint_step,
    exclude_docs,
)
from contactloom.llm.latent import PASSAGE_WORDS, Tokens, compute_idf
from contactloom.llm.overlaps import OverlapIndex, OverlapQuery
from contactloom.operators.combine import empty_table, union_by_name

BLOCK_BYTES = 400_000

_MATCH_SCHEMA = "doc_id bigint, item_id bigint, start int, end int, overlap double, has_answer boolean"
# Number of consecutive excerpts searched as one band. A band is keyed by its first word offset.
_BAND = 8
_BANDS_IN_CACHE = 512
# Sentinel band offset that refers to the whole item.
_WHOLE = -1


@dataclass(frozen=True)
class ContaminationThresholds:
    """Thresholds for matching a document window to a benchmark item.

    A window of 1.5 times the item's length must contain the fraction ``overlap`` of the item's
    words in order, or ``overlap_with_answer`` of them plus the verbatim answer. If an item has no
    answer, its last ``closing_words`` words are used instead. Overlaps of fewer than ``min_words``
    words occur by chance, so items that short must match exactly. For items longer than
    ``excerpt_words``, each excerpt of that many consecutive words is also treated as an item. A
    verbatim quote of ``run_words`` words matches regardless of the item's length.
    """

    overlap: float = 0.7
    overlap_with_answer: float = 0.5
    closing_words: int = 4
    min_words: int = 8
    excerpt_words: int = 64
    run_words: int = 20


class Item:
    """A benchmark item as word hashes, or an excerpt of an item with ``full_length`` words."""

    def __init__(
        self,
        words: list[int],
        answer: list[int],
        thresholds: ContaminationThresholds,
        full_length: int = 0,
    ):
        self.length = length = len(words)
        self._words, self._thresholds = words, thresholds
        self._whole_length = full_length or length
        self._answer = answer or words[-thresholds.closing_words :]
        self._places: dict[int, int] = {}
        for position, word in enumerate(words):
            self._places[word] = self._places.get(word, 0) | 1 << position
        self._needed, self._needed_with_answer = (
            max(math.ceil(fraction * length - 1e-9), min(thresholds.min_words, length))
            for fraction in (thresholds.overlap, thresholds.overlap_with_answer)
        )
        is_short = length < thresholds.min_words
        self._width = length if is_short else length + length // 2
        # Verbatim quotes from a long item are detected through its excerpts.
        self._run = (
            length if length > thresholds.excerpt_words else thresholds.run_words
        )

    def excerpt(self, start: int) -> "Item":
        """Return the excerpt at word offset ``start``. It inherits the item's answer."""
        words = self._words[start : start + self._thresholds.excerpt_words]
        return Item(words, self._answer, self._thresholds, self.length)

    def parts(self, band: int) -> list["Item"]:
        """Return the excerpts in a band, or the item itself for ``_WHOLE``."""
        if band == _WHOLE:
            return [self]
        starts = range(self.length - self._thresholds.excerpt_words + 1)
        return [self.excerpt(start) for start in starts[band : band + _BAND]]

    def probes(self) -> Iterator[tuple[int, int, OverlapQuery]]:
        """Yield queries for the minimum overlap needed to match the whole item and each band.

        Each result is ``(band, lookback, query)``, where ``lookback`` is the number of words by
        which a matching window may start before a query hit.
        """
        excerpt_size = self._thresholds.excerpt_words
        targets = [(_WHOLE, self._words, self)] if self.length else []
        if self.length > excerpt_size:
            bands, part = range(0, self.length - excerpt_size + 1, _BAND), self.excerpt(
                0
            )
            targets += [
                (band, self._words[band : band + excerpt_size + _BAND - 1], part)
                for band in bands
            ]
        for band, words, part in targets:
            yield band, 0, OverlapQuery(words, part._needed_with_answer, part._width)
            if part._run < part._needed_with_answer:
                yield band, part._width - part._run, OverlapQuery(
                    words, part._run, part._run
                )

    @cached_property
    def _quotes(self) -> set[tuple[int, ...]]:
        return set(_iter_ngrams(self._words, self._run))

    def common_words(self, words: Sequence[int]) -> int:
        """Compute the LCS length with a bit-parallel algorithm (Hyyrö, AWOCA 2004)."""
        row = full_mask = (1 << self.length) - 1
        for position_mask in filter(None, map(self._places.get, words)):
            matches = row & position_mask
            row = ((row + matches) | (row - matches)) & full_mask
        return self.length - row.bit_count()

    def best_match(
        self, words: list[int], starts: Iterable[int], min_overlap: float = 0
    ) -> tuple | None:
        """Return ``(start, end, overlap, has_answer)`` for the best matching window, or None.

        Windows whose overlap is below ``min_overlap``, that of an earlier match, are skipped.
        """
        min_lcs = max(
            min(self._needed_with_answer, self._run),
            round(min_overlap * self._whole_length),
        )
        if min_lcs > self.length:
            return None
        matches, next_start = [], 0
        for start in sorted(starts):
            if start < next_start:
                continue
            window = words[start : start + self._width]
            lcs = self.common_words(window)
            # Sliding the window by one word increases the LCS length by at most one.
            next_start = start + min_lcs - lcs
            if lcs >= min_lcs:
                end = start + self._width + PASSAGE_WORDS + len(self._answer)
                has_answer = _contains_phrase(words[start:end], self._answer)
                required_lcs = self._needed_with_answer if has_answer else self._needed
                if lcs >= required_lcs or not self._quotes.isdisjoint(
                    _iter_ngrams(window, self._run)
                ):
                    matches.append((lcs, has_answer, -start))
                    min_lcs = lcs
        if not matches:
            return None
        lcs, has_answer, start = max(matches)
        window = words[-start : self._width - start]
        offsets = range(len(window) + 1)
        end = bisect_left(offsets, lcs, key=lambda i: self.common_words(window[:i]))
        skip = bisect_left(
            offsets, True, key=lambda i: self.common_words(window[i:end]) < lcs
        )
        return skip - 1 - start, end - start, lcs / self._whole_length, has_answer


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: ContaminationThresholds = ContaminationThresholds(),
    answer_column: str | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per document and benchmark item that it contains, fully or partially.

    ``benchmark`` has ``item_id`` (bigint), ``text`` and an optional answer column. The result has
    ``doc_id``, ``item_id``, the ``start`` and ``end`` word offsets of the best match, ``overlap``
    (the fraction of the item's words matched) and ``has_answer``. Clean documents produce no rows.
    Case and punctuation are ignored. Texts and items without words never match, nor do rows with a
    null ``doc_id``. Duplicate rows and ids on either side are deduplicated to their best match.
    """
    docs = select_docs_with_id(docs)
    answer = col(answer_column) if answer_column else lit(None)
    items = benchmark.select(
        col("item_id").cast("bigint"), "text", answer.cast("string").alias("answer")
    ).distinct()
    total_bytes = items.agg(
        F.sum(octet_length(concat_ws(" ", "text", "answer")) + 16)
    ).first()[0]
    num_blocks = math.ceil((total_bytes or 0) / block_bytes)

    idf = compute_idf(docs) if num_blocks else None
    match_dfs = [empty_table(docs.sparkSession, StructType.fromDDL(_MATCH_SCHEMA))]
    for block_id in range(num_blocks):
        block = items.filter(
            pmod(xxhash64(*items.columns), lit(num_blocks)) == block_id
        ).toArrow()
        block = block.sort_by(
            [(name, "ascending") for name in items.columns]
        ).combine_chunks()
        match_dfs += (
            _search_benchmark_block(docs, idf, batch, thresholds)
            for batch in block.to_batches()
        )

    best_match = F.max(struct("overlap", "has_answer", "start", "end")).alias("best")
    matches = (
        union_by_name(match_dfs)
        .groupBy("doc_id", "item_id")
        .agg(best_match)
        .select("*", "best.*")
    )
    return matches.select(*match_dfs[0].columns)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: ContaminationThresholds = ContaminationThresholds(),
    answer_column: str | None = None,
) -> DataFrame:
    """Remove the documents flagged by ``find_contamination``."""
    return exclude_docs(
        docs, find_contamination(docs, benchmark, thresholds, answer_column)
    )


def _search_benchmark_block(
    docs: DataFrame,
    idf: np.ndarray,
    block: pa.RecordBatch,
    thresholds: ContaminationThresholds,
) -> DataFrame:
    text_tokens = Tokens.of(block["text"])
    answer_tokens = Tokens.of(block["answer"])
    item_ids = block["item_id"].to_pylist()
    items = [
        Item(
            text_tokens.of_text(i).tolist(),
            answer_tokens.of_text(i).tolist(),
            thresholds,
        )
        for i in range(len(block))
    ]
    probes = [(i, *probe) for i, item in enumerate(items) for probe in item.probes()]
    if not probes:
        return empty_table(docs.sparkSession, StructType.fromDDL(_MATCH_SCHEMA))
    index = OverlapIndex([query for *_, query in probes], idf)
    probe_metadata = [metadata for *metadata, _ in probes]

    def find_matches(chunk: pa.RecordBatch) -> Columns:
        tokens = Tokens.of(chunk["text"])

        @lru_cache(_BANDS_IN_CACHE)
        def get_item_parts(item_idx: int, band: int) -> list[Item]:
            return items[item_idx].parts(band)

        @cache
        def get_doc_words(doc_idx: int) -> list[int]:
            return tokens.of_text(doc_idx).tolist()

        start_ranges = defaultdict(list)
        for probe_idx, doc_idx, start, stop in index.search(tokens):
            item_idx, band, lookback = probe_metadata[probe_idx]
            start_ranges[doc_idx, item_idx, band].append(
                range(max(start - lookback, 0), stop)
            )

        rows, best_overlap = [], defaultdict(float)
        for doc_idx, item_idx, band in sorted(start_ranges):
            candidate_starts = set().union(*start_ranges[doc_idx, item_idx, band])
            for part in get_item_parts(item_idx, band):
                if match := part.best_match(
                    get_doc_words(doc_idx),
                    candidate_starts,
                    best_overlap[doc_idx, item_idx],
                ):
                    best_overlap[doc_idx, item_idx] = match[2]
                    rows.append(
                        (chunk["doc_id"][doc_idx].as_py(), item_ids[item_idx], *match)
                    )
        return [[row[column] for row in rows] for column in range(6)]

    return checkpoint_step(map_chunks(docs, _MATCH_SCHEMA, find_matches), "matches")


def _iter_ngrams(words: list[int], size: int) -> Iterator[tuple[int, ...]]:
    return (tuple(words[i : i + size]) for i in range(len(words) - size + 1))


def _contains_phrase(words: list[int], phrase: list[int]) -> bool:
    starts = (i for i, word in enumerate(words) if word == phrase[0])
    return any(words[i : i + len(phrase)] == phrase for i in starts)
