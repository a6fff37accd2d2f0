import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from contactloom.llm import queries
from contactloom.llm.contamination import (
    Item,
    ContaminationThresholds,
    drop_contaminated,
    find_contamination,
)
from contactloom.llm.latent import (
    PASSAGE_WORDS,
    Passages,
    Tokens,
    compute_idf,
    compute_singular_vectors,
)
from tests.llm.corpora import (
    with_conflicting_columns,
    make_documents,
    make_edge_case_rows,
    generate_text,
)

# A synthetic benchmark question.
QUESTION = (
    "Which river flows through the old capital of Veloria before it reaches the northern salt"
    " marshes near Port Ansel"
)


def make_benchmark(spark, rows, *extra_columns):
    return make_documents(spark, rows, *extra_columns).withColumnRenamed(
        "doc_id", "item_id"
    )


def tokenize(text):
    return re.findall(r"[^\W_]+", text.lower())


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    tables = (
        queries.read_table(spark, sample_dir, name)
        for name in ("documents", "benchmark")
    )
    return [[tuple(row[:2]) for row in table.collect()] for table in tables]


@given(
    st.lists(st.integers(0, 4), min_size=1, max_size=90), st.lists(st.integers(0, 5))
)
def test_lcs_length_matches_dynamic_programming(item_words, doc_words):
    lengths = [0] * (len(doc_words) + 1)
    for item_word in item_words:
        prev_lengths = lengths.copy()
        for i, doc_word in enumerate(doc_words):
            lengths[i + 1] = max(
                prev_lengths[i] + (doc_word == item_word),
                prev_lengths[i + 1],
                lengths[i],
            )
    assert (
        Item(item_words, [], ContaminationThresholds()).common_words(doc_words)
        == lengths[-1]
    )


def test_distributed_svd_matches_dense_svd(spark):
    texts = [generate_text(n, 10 + 7 * n, "abc") for n in range(30)]
    docs = make_documents(spark, list(enumerate(texts)))
    idf = compute_idf(docs)
    doc_frequency = sum("abc" in text.split() for text in texts)
    (term,) = Tokens.of(pa.array(["ABC!"])).terms()
    assert idf[term] == pytest.approx(np.log(31 / (1 + doc_frequency)) + 1)

    query_passages = Passages.of(
        Tokens.of(pa.array([generate_text("q", 200, "abc")])), 8
    )
    vocabulary = np.setdiff1d(query_passages.terms, [0])

    def build_weighted_rows(terms):
        rows = np.array([np.isin(vocabulary, row) for row in terms]) * idf[vocabulary]
        return (
            rows / np.linalg.norm(idf[terms], axis=1, keepdims=True) / len(terms) ** 0.5
        )

    corpus_passages = Passages.of(Tokens.of(pa.array(texts)), PASSAGE_WORDS)
    matrix = np.vstack(
        [
            build_weighted_rows(corpus_passages.terms),
            build_weighted_rows(query_passages.terms),
        ]
    )
    vectors, values = compute_singular_vectors(
        docs, idf, query_passages, rank=len(vocabulary) - 12
    )
    assert values[:10] == pytest.approx(
        np.linalg.svd(matrix, compute_uv=False)[:10], rel=0.02
    )
    assert np.linalg.norm(matrix @ vectors[:, :10], axis=0) == pytest.approx(
        values[:10], rel=0.02
    )


def test_query_returns_exactly_the_verbatim_matches(spark, sample_dir, sample):
    docs, items = (
        [(key, f" {' '.join(tokenize(t))} ") for key, t in rows] for rows in sample
    )
    expected = {
        (doc_id, item_id)
        for doc_id, text in docs
        for item_id, item_text in items
        if item_text in text
    }
    actual = queries.benchmark_contamination(spark, sample_dir).collect()
    assert expected and sorted(row[:2] for row in actual) == sorted(expected)


def test_paraphrase_recall_matches_exhaustive_search(spark, sample):
    rng, (docs, items) = random.Random(0), sample
    rows = []
    for doc_id, text in docs[:300]:
        words = tokenize(text)[:150]
        paraphrase = tokenize(rng.choice(items)[1])
        for _ in range(int(len(paraphrase) * rng.uniform(0.1, 0.4))):
            pos = rng.randrange(len(paraphrase))
            paraphrase[pos : pos + rng.randint(0, 1)] = rng.choices(
                words, k=rng.randint(0, 1)
            )
            paraphrase[rng.randrange(len(paraphrase))] += rng.choice(["", "s"])
        pos = rng.randrange(len(words))
        rows.append((doc_id, " ".join(words[:pos] + paraphrase + words[pos:])))

    expected = set()
    for item_id, text in items:
        item = Item(tokenize(text), [], ContaminationThresholds())
        for doc_id, words in ((doc_id, text.split()) for doc_id, text in rows):
            is_candidate = 2 * item.common_words(words) >= item.length
            if is_candidate and item.best_match(words, range(len(words))):
                expected.add((doc_id, item_id))
    matches = find_contamination(
        make_documents(spark, rows), make_benchmark(spark, items)
    )
    actual = {tuple(row[:2]) for row in matches.collect()}
    assert actual <= expected and len(expected) > 200
    assert actual == expected


@pytest.mark.parametrize(("percent", "kept_at_end"), [(25, 0), (30, 0), (50, 4)])
def test_detects_all_paraphrases_with_rarest_words_replaced(
    spark, sample, percent, kept_at_end
):
    rng, (docs, items) = random.Random(2), sample
    doc_frequency = Counter(word for _, text in docs for word in set(tokenize(text)))
    # Simulate paraphrases by replacing the rarest words, optionally preserving the trailing answer.
    contaminated_rows, expected = [], set()
    for doc_id in range(-200, 0):
        item_id, text = items[doc_id % len(items)]
        words, context = tokenize(text), tokenize(rng.choice(docs)[1])[:80]
        rarest_positions = sorted(
            range(len(words) - kept_at_end), key=lambda pos: doc_frequency[words[pos]]
        )
        for pos in rarest_positions[: len(words) * percent // 100]:
            words[pos] = f"other{rng.randrange(10**6)}"
        contaminated_rows.append(
            (doc_id, " ".join([*context[rng.randrange(90) :], *words, *context]))
        )
        expected.add((doc_id, item_id))
    matches = find_contamination(
        make_documents(spark, contaminated_rows + docs), make_benchmark(spark, items)
    )
    assert len(expected & {row[:2] for row in matches.collect()}) == 200


@pytest.mark.parametrize("run_words", [20, 4])
def test_matches_brute_force_over_all_excerpts_and_windows(spark, run_words):
    rng = random.Random(3)
    thresholds = ContaminationThresholds(excerpt_words=24, run_words=run_words)
    # Use a tiny vocabulary so that many windows score close to the thresholds by chance.
    items = [
        rng.choices("abcdefg", k=length) for length in (1, 3, 8, 15, 24, 25, 33, 50)
    ]
    texts = [rng.choices("abcdefg", k=rng.randrange(90)) for _ in range(60)]
    expected = {}
    for item_id, words in enumerate(items):
        item = Item(words, [], thresholds)
        parts = [
            item,
            *map(item.excerpt, range(item.length - thresholds.excerpt_words + 1)),
        ]
        for doc_id, text in enumerate(texts):
            candidates = (
                part.best_match(text, [pos])
                for part in parts
                for pos in range(len(text))
            )
            if match_scores := [match[2:] for match in candidates if match]:
                expected[doc_id, item_id] = max(match_scores)
    doc_rows, item_rows = (
        list(enumerate(map(" ".join, word_lists))) for word_lists in (texts, items)
    )
    actual = find_contamination(
        make_documents(spark, doc_rows), make_benchmark(spark, item_rows), thresholds
    ).collect()
    assert len(expected) > 80 and {row[:2]: row[4:] for row in actual} == expected


def test_detects_passages_of_long_items_without_false_positives(spark, sample):
    rng, (docs, short_items) = random.Random(1), sample
    # Shuffle the words so that the long items share vocabulary with the corpus but no passages.
    word_pool = [word for _, text in short_items for word in tokenize(text)]
    items = [rng.sample(word_pool, length) for length in (65, 90, 150, 400, 1_000)]
    contaminated_rows, expected_starts = [], {}
    for doc_id in range(-100, 0):
        item_id = doc_id % len(items)
        start = rng.randrange(len(items[item_id]) - 50)
        context = tokenize(rng.choice(docs)[1] or "")[:100]
        contaminated_rows.append(
            (
                doc_id,
                " ".join([*context, *items[item_id][start : start + 51], *context]),
            )
        )
        expected_starts[doc_id, item_id] = len(context)

    benchmark = make_benchmark(
        spark, [(item_id, " ".join(words)) for item_id, words in enumerate(items)]
    )
    full_copy = (-101, " ".join(items[3]))
    actual = sorted(
        find_contamination(
            make_documents(spark, [full_copy, *contaminated_rows, *docs]), benchmark
        ).collect()
    )
    assert actual[0][:5] == (-101, 3, 0, 400, 1.0)
    assert [row[:2] for row in actual[1:]] == list(expected_starts)
    for row in actual[1:]:
        # The LCS may drop words at the passage boundaries in favor of coincidental matches.
        assert (
            min(row.end, expected_starts[row[:2]] + 51)
            - max(row.start, expected_starts[row[:2]])
            >= 45
        )
        assert 51 <= round(row.overlap * len(items[row.item_id])) <= 65


def test_detects_long_contiguous_quote_regardless_of_item_length(spark):
    items = [
        [f"q{length}w{n}" for n in range(length)]
        for length in (30, 40, 44, 59, 64, 65, 300)
    ]
    rows, expected = [], []
    for item_id, words in enumerate(items):
        for start, size in [(0, 20), (3, 20), (5, min(max(len(words) // 2, 20), 44))]:
            quote = " ".join(words[start : start + size])
            offset = 9 * start
            expected.append(
                (len(rows), item_id, offset, offset + size, size / len(words), False)
            )
            rows.append(
                (
                    len(rows),
                    f"{generate_text(1, offset)} {quote} {generate_text(2, offset)}",
                )
            )
        for near_miss in (words[:19], [*words[:10], "and", *words[10:20]]):
            rows.append(
                (
                    len(rows),
                    " ".join([generate_text(3, 30), *near_miss, generate_text(4, 30)]),
                )
            )
    docs = make_documents(spark, rows)
    benchmark = make_benchmark(spark, list(enumerate(map(" ".join, items))))
    actual = sorted(map(tuple, find_contamination(docs, benchmark).collect()))
    assert len(actual) == 21 and actual == expected
    assert drop_contaminated(docs, benchmark).count() == 14


def test_handles_answers_short_items_and_non_latin_scripts(spark):
    paraphrase = "Which stream flows past the capital of Veloria until it reaches the salt flats by Ansel"
    items = [
        (1, QUESTION, "the Amber Run"),
        (2, "blue paper lantern", None),
        (3, "古都を流れる川", ""),
    ]
    rows = [
        (1, f"{generate_text(1, 50)} “{QUESTION.upper()}” {generate_text(2, 50)}"),
        (2, f"{generate_text(3, 40)} {paraphrase}? It is the Amber Run."),
        (3, f"{generate_text(4, 40)} {paraphrase}? Nobody knows."),
        (4, f"{generate_text(5, 40)} a blue paper lantern {generate_text(6, 9)}"),
        (5, f"{generate_text(7, 40)} a blue and paper lantern"),
        (6, "問題：古都を流れる川はどれか。"),
    ]
    benchmark = make_benchmark(spark, items, "solution")
    actual = find_contamination(
        make_documents(spark, rows), benchmark, answer_column="solution"
    ).collect()
    assert sorted(row[:2] for row in actual) == [(1, 1), (2, 1), (4, 2), (6, 3)]
    assert min(actual)[2:5] == (50, 69, 1.0)
    assert [row.has_answer for row in sorted(actual)[:2]] == [False, True]


def test_handles_edge_case_documents_and_items_across_blocks(spark):
    rows = make_edge_case_rows()
    suffix = max((text or "" for _, text in rows), key=len)[-300:]
    rows += [(70, QUESTION), (70, QUESTION), (None, QUESTION)]
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (None, suffix),
        (3, None),
        (4, ""),
        (5, "?!"),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows), "item_id")
    actual = find_contamination(
        docs, with_conflicting_columns(make_benchmark(spark, items)), block_bytes=200
    ).collect()
    matching_doc_ids = [doc_id for doc_id, text in rows if text and suffix in text]
    assert sorted(row[:2] for row in actual) == [
        *((doc_id, None) for doc_id in matching_doc_ids),
        (70, 1),
    ]


def test_handles_empty_inputs(spark):
    docs = with_conflicting_columns(make_documents(spark, [(1, QUESTION)]))
    assert (
        drop_contaminated(docs, make_benchmark(spark, [])).collect() == docs.collect()
    )
    assert find_contamination(
        make_documents(spark, []), make_benchmark(spark, [(1, QUESTION)])
    ).isEmpty()
