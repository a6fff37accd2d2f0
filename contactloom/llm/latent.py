"""Latent semantic retrieval of passages: TF-IDF, a distributed randomised SVD, and cosine search.

Texts are split into passages of 32 words, each an L2-normalized row of the TF-IDF matrix ``A``. The
right singular vectors of ``A`` are computed in a single pass: every task accumulates
``A.T @ (A @ G)`` over its passages for a shared random matrix ``G``, and the resulting sketch is
factorized by the Nyström method (Tropp, Yurtsever, Udell and Cevher, NeurIPS 2017).

A latent space is fitted for one set of query texts. The columns of ``A`` are the query terms, and
its rows are all corpus and query passages, with both groups given the same total weight. Otherwise
the leading vectors would capture only common words and miss the rare ones that identify a query.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from contactloom.llm import arrays
from contactloom.llm.frames import CHUNK_BYTES, Columns, iter_chunks, map_partitions

PASSAGE_WORDS = 32
RANK = 120
OVERSAMPLING = 8
# Number of hash buckets (terms) for words. Term 0 is reserved for padding.
VOCABULARY_SIZE = 1 << 18

_CELLS_PER_BLOCK = 1 << 12
_PASSAGES_IN_CACHE = 32
_PASSAGES_PER_PRODUCT = 512
_SKETCH_BYTES = 1 << 22


@dataclass(frozen=True)
class Tokens:
    """The word hashes of a batch. Text ``i`` has ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        """Tokenize into lowercase alphanumeric runs. Each kana or ideograph is a separate token."""
        data, offsets = arrays.flatten_bytes(pc.utf8_lower(texts))
        in_word = (data >= 0x80) | (data - ord("a") < 26) | (data - ord("0") < 10)
        # In UTF-8, Latin-1 symbols start with C2; other punctuation and symbols with E2 or E3 80.
        latin1 = np.flatnonzero(data == 0xC2)
        wide = np.flatnonzero(data - 0xE2 < 8)
        punct = wide[
            (data[wide] == 0xE2) | ((data[wide] == 0xE3) & (data[wide + 1] == 0x80))
        ]
        in_word[np.concatenate([latin1, latin1 + 1, punct, punct + 1, punct + 2])] = (
            False
        )
        starts, ends = arrays.find_true_runs(
            in_word, np.concatenate([offsets, wide, wide + 3])
        )
        return cls(
            arrays.hash_ranges(data, starts, ends), np.searchsorted(starts, offsets)
        )

    def of_text(self, text_idx: int) -> np.ndarray:
        return self.hashes[self.offsets[text_idx] : self.offsets[text_idx + 1]]

    def terms(self) -> np.ndarray:
        return np.maximum(self.hashes & (VOCABULARY_SIZE - 1), 1).astype(np.int32)


@dataclass(frozen=True)
class Passages:
    """The text index, starting word offset and distinct terms of each passage."""

    text: np.ndarray
    start: np.ndarray
    terms: np.ndarray

    @classmethod
    def of(cls, tokens: Tokens, stride: int) -> "Passages":
        """Start a passage every ``stride`` words, aligning the last one to the end of its text."""
        lengths = np.diff(tokens.offsets)
        max_start = np.maximum(lengths - PASSAGE_WORDS, 0)
        counts = -(-max_start // stride) + (lengths > 0)
        text_idx = arrays.segment_ids(counts)
        start = np.minimum(
            arrays.concat_ranges(0, counts) * stride, max_start[text_idx]
        )
        padded = np.append(tokens.terms(), np.zeros(PASSAGE_WORDS, np.int32))
        terms = sliding_window_view(padded, PASSAGE_WORDS)[
            tokens.offsets[text_idx] + start
        ]
        terms *= np.arange(PASSAGE_WORDS) < lengths[text_idx, None]
        terms.sort(axis=1)
        terms[:, 1:] *= terms[:, 1:] != terms[:, :-1]
        return cls(text_idx, start, terms)


class Projection:
    """Multiplies passages' TF-IDF vectors by a matrix that has one row per vocabulary term."""

    def __init__(self, idf: np.ndarray, vocabulary: np.ndarray, matrix: np.ndarray):
        self._squares = idf * idf
        self.row_of_term = np.full(VOCABULARY_SIZE, len(vocabulary), np.int32)
        self.row_of_term[vocabulary] = np.arange(len(vocabulary))
        self._rows = np.zeros((len(vocabulary) + 1, matrix.shape[1]), np.float32)
        self._rows[:-1] = matrix * idf[vocabulary, None]

    def __call__(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the projected unit vectors, and the input L2 norms computed over all terms."""
        rows = self.row_of_term.take(terms)
        products = np.empty((len(terms), self._rows.shape[1]), np.float32)
        for start in range(0, len(terms), _PASSAGES_IN_CACHE):
            block = slice(start, start + _PASSAGES_IN_CACHE)
            self._rows.take(rows[block].T, axis=0).sum(axis=0, out=products[block])
        norms = np.sqrt(self._squares.take(terms).sum(axis=1, keepdims=True))
        products /= norms
        return products, norms


@dataclass(frozen=True)
class LatentIndex:
    """Query passages projected into the latent space for comparison with corpus passages."""

    project: Projection
    directions: np.ndarray
    # Inner product of each direction with the TF-IDF vector of a passage containing the full query.
    full_overlap: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, idf: np.ndarray, queries: Passages, rank: int = RANK
    ) -> "LatentIndex":
        vocabulary = np.setdiff1d(queries.terms, [0])
        project = Projection(
            idf, vocabulary, compute_singular_vectors(docs, idf, queries, rank)[0]
        )
        latent, norms = project(queries.terms)
        latent_norms = np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)
        return cls(project, latent / latent_norms, latent_norms * norms)

    def search(self, passages: Passages, min_cosine: float) -> Iterator[np.ndarray]:
        """Yield blocks of (passage, query) indices whose cosine similarity meets the threshold.

        ``min_cosine`` is relative to the score the passage would get if it contained the whole
        query, so the rest of a passage does not dilute the score of a short query.
        """
        scaled = (self.directions / self.full_overlap).T
        for start in range(0, len(passages.terms), _PASSAGES_PER_PRODUCT):
            latent, norms = self.project(
                passages.terms[start : start + _PASSAGES_PER_PRODUCT]
            )
            hits = np.flatnonzero(latent @ scaled >= min_cosine / norms)
            yield np.stack([start + hits // scaled.shape[1], hits % scaled.shape[1]])


def compute_idf(docs: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of every term over all rows."""

    def add_doc_frequencies(chunk: pa.RecordBatch, totals: np.ndarray) -> None:
        tokens = Tokens.of(chunk["text"])
        keys = np.sort(
            arrays.segment_ids(np.diff(tokens.offsets)) * VOCABULARY_SIZE
            + tokens.terms()
        )
        np.add.at(
            totals, keys[arrays.run_start_mask(keys)] & (VOCABULARY_SIZE - 1), 1.0
        )
        totals[0] += len(chunk)

    counts = _sum_over_chunks(
        docs, (VOCABULARY_SIZE,), add_doc_frequencies, CHUNK_BYTES
    )
    idf = np.log((1 + counts[0]) / (1 + counts)) + 1
    idf[0] = 0
    return idf.astype(np.float32)


def compute_singular_vectors(
    docs: DataFrame, idf: np.ndarray, queries: Passages, rank: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the leading right singular vectors as columns, and their singular values."""
    vocabulary = np.setdiff1d(queries.terms, [0])
    gaussian = np.random.default_rng(0).standard_normal(
        (len(vocabulary), rank + OVERSAMPLING)
    )
    test_matrix = np.linalg.qr(gaussian)[0]
    project = Projection(idf, vocabulary, test_matrix)
    shape = len(vocabulary) + 1, test_matrix.shape[1]

    # Accumulate A.T @ (A @ G); its rows are IDF-scaled later. The extra last row counts passages.
    def add_passages(terms: np.ndarray, totals: np.ndarray) -> None:
        products, norms = project(terms)
        products /= norms
        rows = project.row_of_term.take(terms).ravel().astype(np.int64)
        cells = np.flatnonzero(rows < len(vocabulary))
        row, passage = np.divmod(
            np.sort(rows[cells] << 32 | cells // PASSAGE_WORDS), 1 << 32
        )
        for start, end in pairwise(
            [*np.flatnonzero(arrays.run_start_mask(row)).tolist(), len(row)]
        ):
            totals[row[start]] += products.take(passage[start:end], axis=0).sum(axis=0)
        totals[-1] += len(terms)

    def add_chunk(chunk: pa.RecordBatch, totals: np.ndarray) -> None:
        parts = (
            Passages.of(Tokens.of(part["text"]), PASSAGE_WORDS)
            for part in iter_chunks([chunk])
        )
        add_passages(np.concatenate([part.terms for part in parts]), totals)

    corpus_sum = _sum_over_chunks(docs, shape, add_chunk, _SKETCH_BYTES)
    query_sum = np.zeros(shape)
    add_passages(queries.terms, query_sum)
    means = [
        totals[:-1] / np.maximum(totals[-1], 1) for totals in (corpus_sum, query_sum)
    ]
    sketch = sum(means) * idf[vocabulary, None]

    core = test_matrix.T @ sketch
    eigenvalues, eigenvectors = np.linalg.eigh((core + core.T) / 2)
    is_significant = eigenvalues > eigenvalues[-1] * 1e-5
    factor = (
        sketch @ eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    )
    vectors, values, _ = np.linalg.svd(factor, full_matrices=False)
    return vectors[:, :rank], values[:rank]


def _sum_over_chunks(
    docs: DataFrame,
    shape: tuple[int, ...],
    accumulate: Callable[[pa.RecordBatch, np.ndarray], None],
    chunk_bytes: int,
) -> np.ndarray:
    """Accumulate chunks into one array per partition, then sum the arrays block by block."""
    schema = "block int, cells binary"

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = np.zeros(shape)
        for chunk in iter_chunks(batches, chunk_bytes):
            accumulate(chunk, totals)
        for start in range(0, totals.size, _CELLS_PER_BLOCK):
            if (cells := totals.ravel()[start : start + _CELLS_PER_BLOCK]).any():
                yield [start], [cells.tobytes()]

    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, cells in zip(batch["block"].to_pylist(), batch["cells"]):
                sums[start] = sums.get(start, 0) + np.frombuffer(cells.as_buffer())
        yield list(sums), [cells.tobytes() for cells in sums.values()]

    partials = map_partitions(docs.select("text"), schema, sum_partition)
    blocks = map_partitions(partials.repartition("block"), schema, sum_blocks)
    totals = np.zeros(shape)
    for start, cells in blocks.collect():
        totals.ravel()[start : start + _CELLS_PER_BLOCK] = np.frombuffer(cells)
    return totals
