"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

Every n-gram of ``k`` words is hashed. In each window of ``window`` consecutive hashes, the smallest
(the rightmost on a tie) is selected as a fingerprint, along with its position. Two texts that share
``k + window - 1`` consecutive words are therefore guaranteed to share a fingerprint, whose positions
locate the match. About ``2 / (window + 1)`` of the hashes are selected.

Fingerprinting is a column expression: it runs in the JVM, needs no shuffle, and takes time linear
in the length of the text.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    bitwise_not,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    lower,
    regexp_extract_all,
    size,
    struct,
    transform,
    try_divide,
    xxhash64,
    zip_with,
)

from contactloom.llm.frames import select_docs_with_id
from contactloom.operators.combine import join_skewed

NGRAM_WORDS = 5
WINDOW = 4

# Hashes are compared by their upper 33 bits. The low 31 bits hold the inverted position.
_POSITION_MASK = (1 << 31) - 1


def fingerprint_documents(
    docs: DataFrame, k: int = NGRAM_WORDS, window: int = WINDOW
) -> DataFrame:
    """Add a ``marks`` column with the output of ``winnow``. Rows are independent and need no id."""
    return docs.withColumn("marks", winnow(col("text"), k, window))


def winnow(text: Column, k: int = NGRAM_WORDS, window: int = WINDOW) -> Column:
    """Return a text's fingerprints in order, as structs of 0-based word ``position`` and ``hash``.

    Case and the type and amount of whitespace are ignored. A text too short for one full window
    gets one fingerprint, and a null or blank text gets none.
    """
    if k < 1 or window < 1:
        raise ValueError("k and window must be at least 1")

    def select_fingerprints(hashes: Column) -> Column:
        def to_fingerprint(rank: Column) -> Column:
            position = bitwise_not(rank).bitwiseAND(_POSITION_MASK).cast("int")
            return struct(position.alias("position"), hashes[position].alias("hash"))

        ranks = transform(
            hashes, lambda value, index: value.bitwiseOR(_POSITION_MASK) - index
        )
        return transform(
            array_distinct(_rolling_reduce(ranks, window, least)), to_fingerprint
        )

    words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(r"\S+"), 0)
    word_hashes = transform(words, lambda word: xxhash64(word))
    return _let(_rolling_reduce(word_hashes, k, xxhash64), select_fingerprints)


def distinct_hashes(fingerprints: Column) -> Column:
    """Return the distinct fingerprint hashes, in order of first occurrence."""
    return array_distinct(fingerprints["hash"])


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two hash sets, or 1.0 if both are empty."""
    total_size = size(left) + size(right)
    return _let(
        size(array_intersect(left, right)),
        lambda overlap: coalesce(try_divide(overlap, total_size - overlap), lit(1.0)),
    )


def find_repeated_fingerprints(
    docs: DataFrame, k: int = NGRAM_WORDS, window: int = WINDOW
) -> DataFrame:
    """Find every fingerprint whose hash also appears under a smaller ``doc_id``.

    Returns ``doc_id`` and ``position``, with the ``source_id`` and ``source_position`` of the hash's
    first occurrence. Every copied sequence of ``k + window - 1`` words contains at least one match.
    """
    fingerprints = select_docs_with_id(docs).select(
        "doc_id", inline(winnow(col("text"), k, window))
    )
    sources = (
        fingerprints.groupBy("hash")
        .agg(
            F.min(struct("doc_id", "position")).alias("first"),
            F.max("doc_id").alias("last"),
        )
        .filter(col("first.doc_id") < col("last"))
        .select("hash", "first.*")
        .toDF("hash", "source_id", "source_position")
    )
    matched = join_skewed(fingerprints, sources, ["hash"]).filter(
        col("doc_id") > col("source_id")
    )
    return matched.drop("hash").distinct()


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``body`` or a nested lambda references it."""
    return transform(array(value), body)[0]


def _rolling_reduce(
    values: Column, width: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Reduce each sliding window of ``width`` values. A shorter, non-empty array is one window.

    Each window is built from two windows of about half its width, so this takes ``log(width)`` passes.
    """

    def merge_windows(windows: Column, shift: int) -> Column:
        count = greatest(size(windows) - shift, lit(1))
        left = F.slice(windows, 1, count)
        right = F.slice(windows, -count, count)
        return zip_with(left, right, lambda a, b: combine(a, b))

    if width == 1:
        return values
    return _let(
        _rolling_reduce(values, width - width // 2, combine),
        lambda windows: merge_windows(windows, width // 2),
    )
