"""Find every candidate window of a text that may share enough words with one of many queries.

A query's most common words are assumed to match and only the rest are counted, each capped at its
frequency in the query (a prefix filter; Wang, Li and Feng, SIGMOD 2012). The total is an upper
bound on the length of the longest common subsequence, so there are no false negatives. Word
frequencies affect only the amount of work.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from contactloom.llm import arrays
from contactloom.llm.latent import VOCABULARY_SIZE, Tokens

# Maximum fraction of the required words assumed to match. Any value below 1 preserves recall.
_ASSUMED_MATCH_SHARE = 0.6
_HITS_PER_SORT = 1 << 16
_LOW_32_MASK = (1 << 32) - 1


class OverlapQuery(NamedTuple):
    """A query for windows of ``width`` words that contain at least ``needed`` of these hashes."""

    words: list[int]
    needed: int
    width: int


class OverlapIndex:
    """An index with one entry per (query, counted term) pair, in query order."""

    def __init__(self, queries: Sequence[OverlapQuery], idf: np.ndarray):
        terms, term_counts, min_matches = zip(
            *(_select_rare_terms(query, idf) for query in queries)
        )
        vocabulary, self._slot = np.unique(np.concatenate(terms), return_inverse=True)
        self._slot_of_term = np.full(VOCABULARY_SIZE, -1, np.int32)
        self._slot_of_term[vocabulary] = np.arange(len(vocabulary))
        n_entries = np.array([len(query_terms) for query_terms in terms])
        self._probe = arrays.segment_ids(n_entries)
        self._first_entry = arrays.sizes_to_offsets(n_entries)[:-1]
        self._copies = np.concatenate(term_counts)
        self._needed = np.array(min_matches)
        self._width = np.repeat([query.width for query in queries], n_entries)

    def search(self, tokens: Tokens) -> Iterator[tuple[int, int, int, int]]:
        """Yield a query index, a text index, and a half-open range of candidate window starts."""
        slots = self._slot_of_term.take(tokens.terms())
        matched_positions = np.flatnonzero(slots >= 0)
        slots = slots[matched_positions].astype(np.int64)
        positions = np.sort(slots << 32 | matched_positions) & _LOW_32_MASK
        occurrences = np.bincount(slots, minlength=self._slot.max() + 1)
        n_hits = occurrences[self._slot]
        first_hit = arrays.sizes_to_offsets(occurrences)[self._slot]
        word_to_text = arrays.segment_ids(np.diff(tokens.offsets))
        text_starts = tokens.offsets[word_to_text[positions]]

        # Process whole queries in batches so that memory use does not grow with the query count.
        batch_ids = arrays.sizes_to_offsets(n_hits)[self._first_entry] // _HITS_PER_SORT
        for low, high in pairwise(
            [*self._first_entry[arrays.run_start_mask(batch_ids)], len(n_hits)]
        ):
            entry = low + arrays.segment_ids(n_hits[low:high])
            hit = arrays.concat_ranges(first_hit[low:high], n_hits[low:high])
            # A hit counts in each window containing it, unless earlier hits there reach the term's cap.
            stop = positions[hit] + 1
            earlier_hit = hit - self._copies[entry]
            start = (positions.take(earlier_hit, mode="clip") + 1) * (
                earlier_hit >= first_hit[entry]
            )
            start = np.maximum(
                np.maximum(start, stop - self._width[entry]), text_starts[hit]
            )
            query_idx, start, stop = self._covered_enough(
                self._probe[entry], start, stop
            )
            text_idx = word_to_text[start]
            candidates = (
                query_idx,
                text_idx,
                start - tokens.offsets[text_idx],
                stop - tokens.offsets[text_idx],
            )
            yield from zip(*(column.tolist() for column in candidates))

    def _covered_enough(
        self, query_idx: np.ndarray, start: np.ndarray, stop: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the ranges covered by at least the required number of a query's intervals."""
        # Sweep line: the low bit marks a start event. Ends sort first, so no range spans two texts.
        keys = query_idx << 33
        events = np.sort(np.concatenate([keys | stop << 1, keys | start << 1 | 1]))
        is_covered = np.cumsum((events & 1) * 2 - 1) >= self._needed[events >> 33]
        starts, ends = (
            (events[np.diff(is_covered, prepend=False)] >> 1).reshape(-1, 2).T
        )
        return starts >> 32, starts & _LOW_32_MASK, ends & _LOW_32_MASK


def _select_rare_terms(
    query: OverlapQuery, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the query's rarer terms, their counts, and how many of them a window must contain."""
    tokens = Tokens(np.array(query.words, np.uint64), np.array([0, len(query.words)]))
    terms, counts = np.unique(tokens.terms(), return_counts=True)
    order = np.argsort(idf[terms], kind="stable")
    terms, counts = terms[order], counts[order]
    is_common = np.cumsum(counts) <= _ASSUMED_MATCH_SHARE * query.needed
    return (
        terms[~is_common],
        counts[~is_common],
        max(query.needed - counts[is_common].sum(), 1),
    )
