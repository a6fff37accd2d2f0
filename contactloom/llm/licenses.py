"""Detect license notices by diagonal voting, using only DataFrame operations.

Every ``k``-word n-gram of a document is hashed and joined to its occurrences in the templates.
Each match votes for its diagonal: the offset between its document and template positions. A
verbatim notice puts all of its votes on one diagonal; each inserted or deleted word shifts the
remaining votes to an adjacent one. Nearby diagonals are therefore merged into bands, and the span
a band covers is verified by counting the template words that it contains in order.

Only the templates are broadcast and only the votes are shuffled. Votes are grouped by document,
so a notice that appears in most documents does not cause skew.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    flatten,
    greatest,
    inline,
    lag,
    least,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from contactloom.llm.frames import alias_passthrough_columns

NGRAM_WORDS = 3
MAX_DRIFT = 8
MIN_SCORE = 0.7
MAX_TEMPLATE_CHARS = 10_000_000

# ASCII letters and digits, and all non-ASCII characters.
_WORD_PATTERN = r"[\p{Alnum}\P{ASCII}]+"
# The only non-ASCII character that lowercases to an ASCII letter, and its caseless replacement.
_KELVIN_SIGN, _STAND_IN = "\u212a", "\ufffd"
_ROW_KEY = ("doc_id", "text_hash")


@dataclass(frozen=True)
class LicenseTemplate:
    """License text to search for. A ``base`` template is a phrase that must match verbatim."""

    label: str
    text: str
    base: bool = False


# The names of common licenses, and the opening words of their standard notices.
TEMPLATES = (
    LicenseTemplate("mit", "under the MIT License", base=True),
    LicenseTemplate("apache-2", "Apache License, Version 2", base=True),
    LicenseTemplate("cc-by-nc", "CC BY-NC", base=True),
    LicenseTemplate("agpl", "GNU Affero General Public License"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
    LicenseTemplate(
        "apache-2",
        "you may not use this file except in compliance with the License. You may obtain a copy"
        " of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc0", "CC0 1.0 Universal"),
    LicenseTemplate("gpl", "GNU General Public License"),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ),
    LicenseTemplate("lgpl", "GNU Lesser General Public License"),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
    ),
    LicenseTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    k: int = NGRAM_WORDS,
    max_drift: int = MAX_DRIFT,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add a summary of ``find_license_spans`` to each row, based on its text regardless of its id.

    The added columns are ``n_words``; ``n_base``, the number of base phrase matches; ``first_word``
    and ``last_word``, the start positions of the first and last such match, or null;
    ``base_labels`` and ``labels``, as sorted arrays; and ``score``, the best span score, or 0. A
    null or empty text has no words and no labels. Duplicate rows are kept and get the same summary.
    """
    is_base = col("verified") & col("base")
    base_start = when(is_base, col("start").cast("bigint"))

    def collect_labels(condition: Column) -> Column:
        return sort_array(collect_set(when(condition, col("label"))))

    summaries = (
        _score_diagonal_bands(docs, templates, k, max_drift, min_score)
        .groupBy(*_ROW_KEY)
        .agg(
            F.max("n_words").cast("bigint").alias("n_words"),
            count(base_start).alias("n_base"),
            F.min(base_start).alias("first_word"),
            F.max(base_start).alias("last_word"),
            collect_labels(is_base).alias("base_labels"),
            collect_labels(col("verified")).alias("labels"),
            F.max(when(col("verified"), col("score")).otherwise(0.0)).alias("score"),
        )
    )
    summary_cols = summaries.columns[len(_ROW_KEY) :]
    rows = alias_passthrough_columns(docs).withColumn("text_hash", xxhash64("text"))
    join_condition = [
        col(f"own.{key}").eqNullSafe(col(f"found.{key}")) for key in _ROW_KEY
    ]
    passthrough_cols = [
        col(f"own.{name}").alias(original)
        for name, original in zip(rows.columns, docs.columns)
        if original.lower() not in summary_cols
    ]
    return (
        rows.alias("own")
        .join(summaries.alias("found"), join_condition)
        .select(*passthrough_cols, *summary_cols)
    )


def find_license_spans(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    k: int = NGRAM_WORDS,
    max_drift: int = MAX_DRIFT,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return one row per notice: ``doc_id``, ``label``, ``base``, ``start``, ``end``, ``score``.

    Positions are zero-based word offsets, and ``end`` is exclusive. Matching is case-insensitive
    and ASCII punctuation separates words. ``score`` is the number of template words found in order,
    divided by the length of the template or of the span, whichever is longer. Diagonals up to
    ``max_drift`` apart are merged. A fuzzy match must contain at least ``3 * k`` template words,
    because license names can differ by a single word. Spans from duplicate rows are deduplicated.
    """
    spans = _score_diagonal_bands(docs, templates, k, max_drift, min_score).filter(
        "verified"
    )
    return spans.select("doc_id", "label", "base", "start", "end", "score")


def _score_diagonal_bands(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate],
    k: int,
    max_drift: int,
    min_score: float,
) -> DataFrame:
    """Score and verify each band of diagonals. Unmatched texts keep a row for their word count."""
    ngrams = _explode_ngrams(
        docs.select("doc_id", xxhash64("text").alias("text_hash"), "text"), k
    )
    template_ngrams = broadcast(_build_template_ngrams(docs.sparkSession, templates, k))
    is_first = coalesce("position", lit(0)) == 0
    hits = ngrams.join(template_ngrams, "hash", "left").filter(
        col("template").isNotNull() | is_first
    )

    # Compare the n-grams themselves so that hash collisions do not count as votes.
    vote = when(col("gram") == col("template_gram"), struct("position", "place"))
    group_keys = (*_ROW_KEY, "n_words", "template", "label", "base", "length")
    diagonals = (
        hits.repartition(*_ROW_KEY)
        .groupBy(*group_keys, (col("position") - col("place")).alias("diagonal"))
        .agg(collect_set(vote).alias("votes"))
        .withColumn("verbatim", size("votes") == col("length") - k + 1)
    )

    diagonal_window = Window.partitionBy(*group_keys, "verbatim").orderBy("diagonal")
    drift = col("diagonal") - lag("diagonal").over(diagonal_window)
    is_band_start = when(~col("verbatim") & (drift <= max_drift), 0).otherwise(1)
    bands = (
        diagonals.withColumn("opens_band", is_band_start)
        .withColumn("band", F.sum("opens_band").over(diagonal_window))
        .groupBy(*group_keys, "verbatim", "band")
        .agg(sort_array(flatten(collect_list("votes"))).alias("votes"))
    )

    spans = bands.withColumns(
        {
            "start": array_min("votes.position"),
            "end": array_max("votes.position") + k,
            "matched": _count_aligned_words(col("votes"), k),
        }
    ).withColumn(
        "score", col("matched") / greatest("length", col("end") - col("start"))
    )
    is_fuzzy_match = (col("score") >= min_score) & (col("matched") >= 3 * k)
    return spans.withColumn(
        "verified", col("verbatim") | (is_fuzzy_match & ~col("base"))
    )


def _count_aligned_words(votes: Column, k: int) -> Column:
    """Count the words covered by votes that advance in both the document and the template."""

    def make_state(doc_pos: Column, template_pos: Column, n_words: Column) -> Column:
        return struct(
            doc_pos.alias("position"),
            template_pos.alias("place"),
            n_words.alias("words"),
        )

    def merge_vote(acc: Column, vote: Column) -> Column:
        gain = least(
            vote["position"] - acc["position"], vote["place"] - acc["place"], lit(k)
        )
        next_state = make_state(vote["position"], vote["place"], acc["words"] + gain)
        return when(gain > 0, next_state).otherwise(acc)

    return aggregate(votes, make_state(lit(-k), lit(-k), lit(0)), merge_vote)["words"]


def _explode_ngrams(texts: DataFrame, k: int) -> DataFrame:
    """Replace ``text`` with its word count and one row per ``k``-gram, or a null row if none."""
    text = coalesce("text", lit(""))
    lowered = lower(replace(text, lit(_KELVIN_SIGN), lit(_STAND_IN)))
    tokenized = texts.withColumn(
        "words", regexp_extract_all(lowered, lit(_WORD_PATTERN), 0)
    )
    n_ngrams = greatest(col("n_words") - k + 1, lit(0))
    ngrams = arrays_zip(*(F.slice("words", shift + 1, n_ngrams) for shift in range(k)))
    return (
        tokenized.withColumn("n_words", size("words"))
        .select("*", posexplode_outer(ngrams).alias("position", "gram"))
        .withColumn("hash", xxhash64("gram"))
        .drop("text", "words")
    )


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[LicenseTemplate], k: int
) -> DataFrame:
    if not 0 < sum(len(template.text) for template in templates) <= MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"scan for 1 to {MAX_TEMPLATE_CHARS} characters of templates at a time"
        )
    rows = (
        struct(*map(lit, (i, t.label, t.base, t.text))) for i, t in enumerate(templates)
    )
    templates_df = spark.range(1, numPartitions=1).select(inline(array(*rows)))
    ngrams = _explode_ngrams(templates_df.toDF("template", "label", "base", "text"), k)
    if short_template := ngrams.filter(col("n_words") < k).first():
        raise ValueError(
            f"a template of {short_template.label} has fewer than {k} words"
        )
    return ngrams.withColumnsRenamed(
        {"n_words": "length", "position": "place", "gram": "template_gram"}
    )
