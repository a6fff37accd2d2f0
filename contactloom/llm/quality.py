"""Document quality scoring, learned from pairwise preferences with the Bradley-Terry model.

Each document's strength is a linear function of features of its full text, and the probability that
one document is preferred to another is the logistic function of their strength difference. The
weights minimize the logistic loss on the feature differences of a bounded sample of pairs. All
documents are then scored in one pass and thresholded at a quantile of the strength distribution.
"""

import math
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    exp,
    floor,
    greatest,
    least,
    lit,
    xxhash64,
)

from contactloom.llm.arrays import (
    Words,
    flatten_bytes,
    hash_ngrams,
    segment_ids,
    concat_ranges,
    run_start_mask,
)
from contactloom.llm.frames import (
    Columns,
    add_computed_columns,
    select_docs_with_id,
    map_chunks,
    checkpoint_step,
)

MAX_TRAINING_ROWS = 20_000
PAIRS_PER_DOCUMENT = 4
PASS_THRESHOLD = 0.7

# Character classes whose frequencies are used as features. All other ASCII bytes form one more.
_CHARACTER_CLASSES = (
    ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    ascii_uppercase.encode(),
    digits.encode(),
    b" \t",
    b"\n\r",
    b".",
    b",;:",
    b"!?",
    b"\"'()-",
    b"<>[]{}/\\=_",
    b"|",
)
_NUM_CLASSES = len(_CHARACTER_CLASSES) + 1
_BYTE_TO_CLASS = np.array(
    [
        sum(n for n, members in enumerate(_CHARACTER_CLASSES, 1) if b in members)
        for b in range(256)
    ]
)
_WORD_LENGTH_LIMITS = (2, 3, 5, 8, 13, 25)
_REPEAT_NGRAM_SIZES = (1, 2, 5)
NUM_FEATURES = (
    2 * (_NUM_CLASSES + len(_WORD_LENGTH_LIMITS) + 1 + len(_REPEAT_NGRAM_SIZES) + 1) + 1
)

_L2_PENALTY = 0.01
_NEWTON_STEPS = 25
# Strengths are binned in steps of 1/256 over [-64, 64], a range far beyond any measurable odds.
_BINS_PER_UNIT = 256
_MAX_STRENGTH = 64


@dataclass(frozen=True)
class Ranker:
    """Linear ranker. If fitted to labels, ``offset`` calibrates strength to log-odds of being good."""

    weights: np.ndarray
    offset: float = 0.0


def fit_preferences(
    docs: DataFrame, preferences: DataFrame, max_pairs: int = MAX_TRAINING_ROWS
) -> Ranker:
    """Fit a ranker to ``winner`` and ``loser`` id pairs, sampling at most ``max_pairs`` by hash.

    Pairs with an unknown document are ignored. With no pairs, all documents get the same strength.
    """
    pairs = _sample_pairs(preferences.select("winner", "loser"), max_pairs)
    ids, features = _collect_features(docs, pairs.ravel())
    winners, losers = np.searchsorted(ids, pairs[np.isin(pairs, ids).all(axis=1)]).T
    return Ranker(_minimize_loss(features[winners] - features[losers]))


def fit_labels(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> Ranker:
    """Fit a ranker to ``doc_id`` and ``quality`` (1 or 0), sampling at most ``max_rows`` by hash.

    Each sampled document is paired with at least ``PAIRS_PER_DOCUMENT`` from the other class. Null
    labels and labels of unknown documents are ignored. If either class is missing, all documents
    get the same strength.
    """
    sample = _sample_pairs(labels.select("doc_id", "quality"), max_rows)
    ids, features = _collect_features(docs, sample[:, 0])
    sample = sample[np.isin(sample[:, 0], ids)]
    features = features[np.searchsorted(ids, sample[:, 0])]
    positives = features[sample[:, 1] > 0]
    negatives = features[sample[:, 1] <= 0]

    num_pairs = (
        PAIRS_PER_DOCUMENT * max(len(positives), len(negatives))
        if len(positives) and len(negatives)
        else 0
    )
    rng = np.random.default_rng(0)
    winners, losers = (
        rng.permutation(num_pairs) % max(len(examples), 1)
        for examples in (positives, negatives)
    )
    weights = _minimize_loss(positives[winners] - negatives[losers])
    return Ranker(weights, _fit_offset(features @ weights, len(positives)))


def add_strengths(docs: DataFrame, ranker: Ranker) -> DataFrame:
    """Add a ``strength`` column computed from the text alone. Rows are independent and need no id."""

    def compute_strengths(chunk: pa.RecordBatch) -> Columns:
        return [
            (extract_text_features(chunk["text"]) * ranker.weights).sum(axis=1)
            + ranker.offset
        ]

    return add_computed_columns(docs, "strength double", compute_strengths)


def classify_quality(
    docs: DataFrame,
    ranker: Ranker,
    reject_share: float | None = None,
    pass_threshold: float = PASS_THRESHOLD,
) -> DataFrame:
    """Return ``doc_id``, ``strength``, ``score`` and ``predicted`` for every row.

    The lowest-strength ``reject_share`` of rows are predicted 0 and the rest 1. The default share
    is the fraction of low-quality documents that a ranker fitted to labels expects in this corpus.
    Tied rows fall on the same side of the cutoff, whichever comes closer to the share. ``score``
    increases with strength from 0 to 1 and equals ``pass_threshold`` at the cutoff. Null and empty
    texts are scored like any other.
    """
    strengths = add_strengths(docs.select("doc_id", "text"), ranker).drop("text")
    strengths = checkpoint_step(strengths, "strengths")
    clipped = greatest(least("strength", lit(_MAX_STRENGTH)), lit(-_MAX_STRENGTH))
    histogram = strengths.groupBy(floor(clipped * _BINS_PER_UNIT)).count().collect()
    cutoff = _quantile(np.array(sorted(histogram)).reshape(-1, 2), reject_share)

    score = 1 / (
        1 + exp(cutoff - clipped - math.log(pass_threshold / (1 - pass_threshold)))
    )
    return strengths.withColumns(
        {"score": score, "predicted": (score >= pass_threshold).cast("int")}
    )


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return character-class, word-length and repeat fractions, their square roots, and log length."""
    words = Words.between_spaces(texts)
    num_texts = len(texts)
    hashes = words.hashes()
    word_text_idx = segment_ids(words.counts)

    def class_fractions(
        text_idx: np.ndarray, class_idx: np.ndarray, num_classes: int
    ) -> np.ndarray:
        counts = np.bincount(
            text_idx * num_classes + class_idx, minlength=num_texts * num_classes
        ).reshape(num_texts, num_classes)
        return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    def repeated_ngram_fraction(n: int) -> np.ndarray:
        ngram_counts = np.maximum(words.counts - n + 1, 0)
        text_idx = segment_ids(ngram_counts)
        keys = (
            hash_ngrams(hashes, concat_ranges(words.offsets[:-1], ngram_counts), n)
            >> 24
        )
        return class_fractions(
            text_idx, run_start_mask(np.sort(text_idx << 40 | keys.view(np.int64))), 2
        )[:, :1]

    byte_lengths = np.diff(flatten_bytes(texts)[1])
    length_class = np.searchsorted(
        _WORD_LENGTH_LIMITS, words.ends - words.starts, side="right"
    )
    fractions = np.hstack(
        [
            class_fractions(
                segment_ids(byte_lengths), _BYTE_TO_CLASS.take(words.data), _NUM_CLASSES
            ),
            class_fractions(word_text_idx, length_class, len(_WORD_LENGTH_LIMITS) + 1),
            *map(repeated_ngram_fraction, _REPEAT_NGRAM_SIZES),
            class_fractions(word_text_idx, run_start_mask(word_text_idx, hashes), 2)[
                :, :1
            ],
        ]
    )
    return np.hstack(
        [fractions, np.sqrt(fractions), np.log1p(byte_lengths)[:, None] / 10]
    )


def _sample_pairs(pairs: DataFrame, limit: int) -> np.ndarray:
    """Sample at most ``limit`` rows of two integer columns, independently of the input order."""
    non_null = pairs.dropna().select(
        *(col(name).cast("bigint") for name in pairs.columns)
    )
    sample = non_null.orderBy(xxhash64(*non_null.columns), *non_null.columns).limit(
        limit
    )
    # Checkpoint first: collecting a top-k directly sends every partition's top-k to the driver.
    return np.array(
        sorted(checkpoint_step(sample, "drawn").collect()), np.int64
    ).reshape(-1, 2)


def _collect_features(
    docs: DataFrame, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the requested ids that exist, sorted, and one feature vector for each."""

    def featurize(chunk: pa.RecordBatch) -> Columns:
        return chunk["doc_id"], [
            row.tobytes() for row in extract_text_features(chunk["text"])
        ]

    ids_df = docs.sparkSession.createDataFrame(pa.table({"doc_id": np.unique(doc_ids)}))
    selected_docs = select_docs_with_id(docs).join(
        broadcast(ids_df), "doc_id", "left_semi"
    )
    features_df = map_chunks(selected_docs, "doc_id bigint, features binary", featurize)
    rows = sorted(features_df.groupBy("doc_id").agg(F.min("features")).collect())
    features = np.frombuffer(b"".join(row[1] for row in rows)).reshape(-1, NUM_FEATURES)
    return np.array([row[0] for row in rows], np.int64), features


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _minimize_loss(differences: np.ndarray) -> np.ndarray:
    """Minimize the L2-regularized logistic loss on winner-minus-loser features by Newton's method."""
    weights = np.zeros(NUM_FEATURES)
    for _ in range(_NEWTON_STEPS):
        error_prob = _sigmoid(-differences @ weights)
        gradient = _L2_PENALTY * weights - error_prob @ differences
        hessian = (differences.T * (error_prob * (1 - error_prob))) @ differences
        step = np.linalg.solve(hessian + _L2_PENALTY * np.eye(NUM_FEATURES), gradient)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _fit_offset(strengths: np.ndarray, num_positives: int) -> float:
    """Bisect for the intercept at which the expected number of positives equals the observed one."""
    low = -strengths.max(initial=0) - 20
    high = -strengths.min(initial=0) + 20
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _sigmoid(strengths + middle).sum() <= num_positives
            else (low, middle)
        )
    return float(low)


def _quantile(histogram: np.ndarray, fraction: float | None) -> float:
    """Return a strength cutoff between non-empty bins, with about ``fraction`` of the rows below."""
    if not len(histogram):
        return 0.0
    bin_centers = (histogram[:, 0] + 0.5) / _BINS_PER_UNIT
    counts = histogram[:, 1]
    target_count = (
        counts @ _sigmoid(-bin_centers) if fraction is None else fraction * counts.sum()
    )
    cutoffs = np.r_[
        bin_centers[0] - 1,
        (bin_centers[1:] + bin_centers[:-1]) / 2,
        bin_centers[-1] + 1,
    ]
    return float(cutoffs[np.abs(np.r_[0, np.cumsum(counts)] - target_count).argmin()])
