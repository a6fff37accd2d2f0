"""Language identification with a small byte-level CNN (based on Kim, EMNLP 2014).

Each text is split into fixed-length windows. A window's bytes are embedded, convolved with filters
of several widths, max-pooled and passed through a softmax layer to get language probabilities. A
document's probabilities are the mean over all of its windows.

The network is trained in NumPy on a bounded sample. Inference takes one pass with no shuffle.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, lit, pmod, xxhash64

from contactloom.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
)
from contactloom.llm.frames import (
    Columns,
    add_computed_columns,
    alias_passthrough_columns,
)

UNDETERMINED = "und"
MIN_SCORE = 0.5
MAX_TRAINING_DOCUMENTS = 8_000
TRAINING_STEPS = 600

WINDOW_BYTES = 128
FILTER_WIDTHS = (2, 3, 4)
FILTERS_PER_WIDTH = 16
EMBEDDING_SIZE = 8

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_TRAINING_WINDOWS_PER_DOCUMENT = 6
_WINDOWS_PER_STEP = 64
_WINDOWS_IN_CACHE = 24
_LEARNING_RATE = 0.02


class Weights(NamedTuple):
    """Network parameters. Narrow filters are zero-padded to the maximum filter width."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def convolve(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the filter activations, indexed by position, window and filter."""
        inputs = self.embedding.take(ngrams, axis=0).reshape(-1, len(self.filters))
        return (inputs @ self.filters).reshape(*ngrams.shape[:2], -1)

    def classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute the hidden layer and class probabilities from the max-pooled activations."""
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logits = hidden @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    weights: Weights

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language probabilities as a length-weighted mean over its windows."""
        windows, lengths, offsets = _split_into_windows(texts)
        ngrams = _byte_ngrams(windows)
        pooled = [
            self.weights.convolve(ngrams[:, start : start + _WINDOWS_IN_CACHE]).max(
                axis=0
            )
            for start in range(0, len(windows), _WINDOWS_IN_CACHE)
        ]
        _, window_probs = self.weights.classify(np.concatenate(pooled))
        totals = np.add.reduceat(
            window_probs * np.maximum(lengths, 1)[:, None], offsets[:-1]
        )
        return totals / totals.sum(axis=1, keepdims=True)


def train_language_model(
    labelled_docs: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    steps: int = TRAINING_STEPS,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, ignoring rows with no language or no letters.

    At most ``max_documents`` rows are sampled by a hash of ``doc_id``, roughly balanced across
    languages, and a few evenly spaced windows from each are collected to the driver. The model
    does not depend on row order or partitioning. If no row is usable, it has no languages.
    """
    valid_docs = labelled_docs.select("doc_id", "text", "lang").filter(
        col("lang").isNotNull()
    )
    lang_counts = dict(valid_docs.groupBy("lang").count().collect())
    fractions = {
        lang: max_documents / len(lang_counts) / count
        for lang, count in lang_counts.items()
    }
    fraction_map = create_map(
        *(lit(value) for pair in fractions.items() for value in pair)
    )
    sample_key = pmod(xxhash64("doc_id", lit(seed)), lit(1 << 40)) / (1 << 40)
    sampled_docs = valid_docs.select("text", "lang", sample_key.alias("draw")).filter(
        (col("draw") < fraction_map.cast("map<string, double>")[col("lang")])
        & col("text").rlike(r"\p{L}")
    )
    sample_rows = (
        add_computed_columns(sampled_docs, "windows binary", _sample_training_windows)
        .select("draw", "lang", "windows")
        .orderBy("draw", "lang", "windows")
        .limit(max_documents)
        .collect()
    )

    languages, labels = np.unique(
        [row.lang for row in sample_rows], return_inverse=True
    )
    windows = np.frombuffer(b"".join(row.windows for row in sample_rows), np.uint8)
    weights = _fit(
        windows.reshape(-1, WINDOW_BYTES),
        np.repeat(labels, _TRAINING_WINDOWS_PER_DOCUMENT),
        len(languages),
        steps if len(languages) > 1 else 0,
        np.random.default_rng(seed),
    )
    return LanguageModel(tuple(languages.tolist()), weights)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its probability ``score``, using only the text.

    Null texts and texts without letters get ``und`` with a score of 0, as do all texts if the
    model has no languages. Ties are broken alphabetically.
    """

    def predict(chunk: pa.RecordBatch) -> Columns:
        if not model.languages:
            return [UNDETERMINED] * len(chunk), np.zeros(len(chunk))
        probs = model.probabilities(chunk["text"])
        predictions = pa.array(model.languages).take(probs.argmax(axis=1))
        has_letter = pc.match_substring_regex(chunk["text"], r"\p{L}").fill_null(False)
        score = probs.max(axis=1).round(4)
        return pc.if_else(has_letter, predictions, UNDETERMINED), pc.if_else(
            has_letter, score, 0.0
        )

    return add_computed_columns(docs, "lang_pred string, score double", predict)


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows with an identified language scoring at least ``min_score``, preserving columns."""
    is_confident = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    filtered_docs = identify_languages(alias_passthrough_columns(docs), model).filter(
        is_confident
    )
    return filtered_docs.drop("lang_pred", "score").toDF(*docs.columns)


def _split_into_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return zero-padded windows, their lengths, and the offsets delimiting each text's windows.

    Windows overlap just enough for the widest filter to cover every position in the text.
    """
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    stride = WINDOW_BYTES - _MAX_FILTER_WIDTH + 1
    window_counts = np.maximum(-(-np.diff(offsets) // stride), 1)
    text_ids = segment_ids(window_counts)
    starts = offsets[text_ids] + concat_ranges(0, window_counts) * stride
    lengths = np.minimum(offsets[text_ids + 1] - starts, WINDOW_BYTES)
    padded = np.concatenate([data, np.zeros(WINDOW_BYTES, np.uint8)])
    windows = sliding_window_view(padded, WINDOW_BYTES)[starts]
    return _truncate_windows(windows, lengths), lengths, sizes_to_offsets(window_counts)


def _truncate_windows(windows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return windows * (np.arange(WINDOW_BYTES) < lengths[:, None])


def _byte_ngrams(windows: np.ndarray) -> np.ndarray:
    """Return byte n-grams of the maximum filter width, indexed by position and window."""
    return sliding_window_view(windows.T, _MAX_FILTER_WIDTH, axis=0)


def _sample_training_windows(chunk: pa.RecordBatch) -> Columns:
    windows, _, offsets = _split_into_windows(chunk["text"])
    num_samples = _TRAINING_WINDOWS_PER_DOCUMENT
    midpoints = (
        np.diff(offsets)[:, None]
        * (2 * np.arange(num_samples) + 1)
        // (2 * num_samples)
    )
    window_indices = offsets[:-1, None] + midpoints
    sizes = np.full(len(chunk), num_samples * WINDOW_BYTES)
    return [to_binary_array(windows[window_indices].ravel(), sizes_to_offsets(sizes))]


def _fit(
    windows: np.ndarray,
    labels: np.ndarray,
    num_classes: int,
    steps: int,
    rng: np.random.Generator,
) -> Weights:
    """Minimize cross-entropy with Adam, randomly truncating windows to generalize to short texts."""
    widths = np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)
    filter_mask = (
        np.arange(_MAX_FILTER_WIDTH * EMBEDDING_SIZE)[:, None] < widths * EMBEDDING_SIZE
    )

    def init_normal(scale: float, *shape: int) -> np.ndarray:
        return scale * rng.standard_normal(shape, np.float32)

    weights = Weights(
        init_normal(0.3, 256, EMBEDDING_SIZE),
        init_normal(0.3, *filter_mask.shape) * filter_mask,
        np.zeros(len(widths), np.float32),
        init_normal(0.1, len(widths), num_classes),
        np.zeros(num_classes, np.float32),
    )
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in weights]
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(windows), size=_WINDOWS_PER_STEP)
        lengths = rng.integers(8, 2 * WINDOW_BYTES, size=_WINDOWS_PER_STEP)
        grads = compute_gradients(
            weights,
            _truncate_windows(windows[batch_indices], lengths),
            labels[batch_indices],
        )
        grads.filters[~filter_mask] = 0
        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, grad, (first_moment, second_moment) in zip(weights, grads, moments):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad * grad - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return weights


def compute_gradients(
    weights: Weights, windows: np.ndarray, labels: np.ndarray
) -> Weights:
    """Backpropagate the mean cross-entropy. Gradients flow only through each filter's argmax."""
    ngrams = _byte_ngrams(windows)
    row_indices = np.arange(len(windows))
    activations = weights.convolve(ngrams)
    hidden, grad_logits = weights.classify(activations.max(axis=0))
    grad_logits[row_indices, labels] -= 1
    grad_logits /= len(windows)

    grad_pooled = (grad_logits @ weights.output.T) * (hidden > 0)
    argmax_ngrams = ngrams[activations.argmax(axis=0), row_indices[:, None]]
    argmax_inputs = weights.embedding[argmax_ngrams].reshape(*grad_pooled.shape, -1)
    grad_inputs = (grad_pooled[:, :, None] * weights.filters.T).reshape(
        -1, EMBEDDING_SIZE
    )
    grad_embedding = [
        np.bincount(argmax_ngrams.ravel(), column, 256) for column in grad_inputs.T
    ]
    return Weights(
        np.stack(grad_embedding, axis=1),
        np.einsum("wfi,wf->if", argmax_inputs, grad_pooled),
        grad_pooled.sum(axis=0),
        hidden.T @ grad_logits,
        grad_logits.sum(axis=0),
    )
