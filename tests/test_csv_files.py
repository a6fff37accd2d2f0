"""Tests for CSV reading and writing. All inputs are synthetic, and many are deliberately malformed."""

import random

import pytest

from contactloom.model import FLAT_FIELDS
from contactloom.sources.csv_files import scan_files, scan_uploads, write_files
from tests.by_hand import parse_csv
from tests.folders import HEADER, make_csv_text, day, make_df
from tests.stated import assert_same_rows

_CELLS = [None, "", " a ", "007", ",", '"', '""']
_CELLS += ["\\", '\\"', "\n", "a\r\n\nb", "\r", "é🌿", "#", "\0"]


def _rows(rng, count):
    return [{name: rng.choice(_CELLS) for name in FLAT_FIELDS} for _ in range(count)]


def _make_csv_texts():
    rng = random.Random(5)
    valid_texts = [
        make_csv_text(_rows(rng, rng.randrange(5)), rng.choice(["\n", "\r\n"]))
        for _ in range(25)
    ]

    def corrupt_text(text):
        pos = rng.randrange(len(text) - 2)
        return (
            text[:pos]
            + rng.choice(["", '"', '""', ",", "\n", 'x"y"z'])
            + text[pos + 1 :]
        )

    ten_commas = "," * 10
    return [
        *valid_texts,
        *map(corrupt_text, valid_texts * 2),
        make_csv_text(_rows(rng, 400)),
        HEADER,
        "\n",
        "",
        f"{HEADER}\n{ten_commas}",
        f"{HEADER}\n{ten_commas}Sales\r",
        f'\N{BYTE ORDER MARK}{HEADER}\r\n"two\nlines"{ten_commas}Sales\r',
        f'{HEADER}\nstray"{ten_commas}\n{(ten_commas + chr(10)) * 300},stray"{ten_commas}\n',
        f"{HEADER}\n{ten_commas}\n\n",
        f'\N{BYTE ORDER MARK}"any\nheader"\r\nmid"quo,ted"part{ten_commas}\r\n',
        f'h\n"{"long, " * 3 + chr(10)}{(chr(10) + "x" * 20) * 300}"{ten_commas}\n',
    ]


def _assert_scan_matches_reference(scan, texts):
    parse_results = dict(enumerate(map(parse_csv, texts), start=1))
    errors = {
        n: result for n, result in parse_results.items() if isinstance(result, str)
    }
    assert {"unclosed_quote", "field_count"} <= set(errors.values())
    assert_same_rows(
        scan.files.select("file_id", "problem", "records").collect(),
        [
            (n, errors.get(n), None if n in errors else len(result))
            for n, result in parse_results.items()
        ],
    )
    assert_same_rows(
        scan.rows.drop("received_at").collect(),
        [
            (n, *record)
            for n, records in parse_results.items()
            if n not in errors
            for record in records
        ],
    )


def test_scan_uploads_matches_reference_parser(spark):
    texts = [*_make_csv_texts(), None, "", f'h\n"{chr(34) * 200_000}"{"," * 10}']
    uploads = [(n, "list.csv", day(0), text) for n, text in enumerate(texts, start=1)]
    _assert_scan_matches_reference(
        scan_uploads(make_df(spark, "upload_files", uploads)), texts
    )


@pytest.mark.parametrize("split_bytes", ["128m", "1500"])
def test_scan_files_matches_reference_parser_for_any_split_size(
    spark, tmp_path, settings, split_bytes
):
    settings({"spark.sql.files.maxPartitionBytes": split_bytes})
    settings({"spark.sql.files.openCostInBytes": "0"})
    texts = _make_csv_texts()
    for n, text in enumerate(texts):
        (tmp_path / f"list {n:03d}+é.csv").write_bytes(text.encode())
    scan = scan_files(spark, str(tmp_path))
    _assert_scan_matches_reference(scan, texts)
    assert scan.files.filter("file_id = 1").first().file_name == "list 000+é.csv"


def test_scan_files_includes_hidden_empty_and_nested_files(spark, tmp_path):
    single_record_csv = make_csv_text(_rows(random.Random(7), 1)).encode()
    (tmp_path / "_sub=1").mkdir()
    contents = {
        ".a.csv": single_record_csv,
        "_SUCCESS": b"",
        "_b.csv": single_record_csv,
        "c.csv": b"",
    }
    for name, content in {**contents, "_sub=1/d.csv": single_record_csv}.items():
        (tmp_path / name).write_bytes(content)

    def get_record_counts(path):
        files_df = scan_files(spark, str(path)).files.orderBy("file_id")
        return files_df.select("file_name", "records").collect()

    assert get_record_counts(tmp_path) == [
        (".a.csv", 1),
        ("_b.csv", 1),
        ("d.csv", 1),
        ("c.csv", 0),
    ]
    assert get_record_counts(tmp_path / "_b.csv") == [("_b.csv", 1)]
    (tmp_path / "none").mkdir()
    assert get_record_counts(tmp_path / "none") == []


def test_scan_files_raises_on_missing_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        scan_files(spark, str(tmp_path / "absent.csv"))


def test_round_trip_preserves_all_values(spark, tmp_path):
    rows = _rows(random.Random(6), 300) + [
        dict.fromkeys(FLAT_FIELDS, cell) for cell in _CELLS
    ]
    output_dir = tmp_path / "out"
    write_files(make_df(spark, "staged_rows", rows).repartition(3), str(output_dir))

    assert [f.read_bytes().split(b"\n")[0] for f in output_dir.glob("*.csv")] == [
        HEADER.encode()
    ] * 3
    actual_df = scan_files(spark, str(output_dir)).rows.select(*FLAT_FIELDS)
    assert_same_rows(actual_df.collect(), rows)
