"""Synthetic text generators and assertion helpers shared by the operator tests."""

import random

import pyarrow as pa
from pyspark.sql.functions import lit

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    *(
        "key",
        "check",
        "position",
        "hash",
        "words",
        "spans",
        "windows",
        "lost",
        "start",
        "end",
    ),
    *("text_hash", "label", "count", "draw", "first", "shard", "_0", "a.b"),
)


def generate_text(
    seed,
    num_words,
    syllables=("ka", "lo", "mi", "ren", "tu", "sa", "né", "vor", "pi", "do"),
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_edge_case_rows():
    """Return null, blank, short, repetitive, non-ASCII, very long and (near-)duplicate texts."""
    passage = generate_text("passage", 70)
    long_text = generate_text("long", 30_000)
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "Two WORDS",
        "12 345 ... !!!",
        "日本語のテキスト 😀 naïve İ Kelvin \x00 \x1f\x85 ▁x",
        "a" * 9_000,
        "tick tock " * 300,
        passage,
        passage,
        passage.upper(),
        f"{generate_text(1, 31)}\n{passage}\r\n{generate_text(2, 9)}",
        f"{generate_text(3, 5)}  {passage[150:]} {passage[:300]} {passage[150:]}",
        long_text,
        f"{generate_text(4, 20)} {long_text[-2_000:]}",
        "tock tick " * 40,
        None,
    ]
    ids = [-(2**62), *range(-3, len(texts) - 5), 2**62]
    return list(zip(ids, texts, strict=True))


def make_documents(spark, rows, *extra_columns):
    """Create a DataFrame with ``doc_id``, ``text`` and any extra string columns."""
    fields = [
        ("doc_id", pa.int64()),
        *((name, pa.string()) for name in ("text", *extra_columns)),
    ]
    columns = [[row[i] for row in rows] for i in range(len(fields))]
    return spark.createDataFrame(pa.table(columns, schema=pa.schema(fields)))


def with_conflicting_columns(docs, *extra_columns):
    return docs.select(
        *(lit("extra").alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)),
        "*",
    )


def collect_by_id(df):
    """Collect rows keyed by ``doc_id``, asserting that pass-through columns are unchanged."""
    rows = df.collect()
    assert len(set(df.columns)) == len(df.columns)
    assert all(
        row[name] == "extra"
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name in df.columns
    )
    assert len({row["doc_id"] for row in rows}) == len(rows)
    return {row["doc_id"]: row for row in rows}


def find_true_runs(flags):
    """Return the start and exclusive end of each maximal run of true values."""
    padded = [False, *map(bool, flags), False]
    boundaries = [i for i in range(len(flags) + 1) if padded[i] != padded[i + 1]]
    return list(zip(boundaries[::2], boundaries[1::2]))


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_native_plan(df):
    plan = get_physical_plan(df)
    assert not any(
        operator in plan for operator in ("Python", "Pandas", "MapInArrow", "Cartesian")
    )
