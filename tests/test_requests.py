"""Tests for write requests. Request bodies are synthetic, and many are deliberately malformed."""

import random

import pytest

from contactloom.jobs.writes import apply_requests
from contactloom.plans.requests import validate_fields
from tests import by_hand
from tests.folders import make_edge_case_tables, make_df, make_request

BAD_FIELDS = {
    '{"email": "a@b.c"}': None,
    ' {"email": "a@b.c", "zip": null, "x": {"y": 1, "y": [2]}}\n': None,
    '{"email": 1, "email": "a@b.c"}': None,
    '{"\\u0065mail": "a\\u0040b.c"}': None,
    '{"email": "a@b.c", "email": null}': "email",
    '{"Email": "a@b.c"}': "email",
    '{"email": "a@b.c", "corrupt": "no", "value": 1}': None,
    '{"email": "a@b.c", "x": ' + "9" * 5_000 + "}": None,
    '{"email": "a@b.c", "x": ' + "[" * 90_000 + "]" * 90_000 + "}": None,
    '{"email": "a@b.c", "' + 'n\\"' * 60_000 + '" : {"' + "m" * 60_000 + '": 1}}': None,
    '{"email": "a@b.c", "' + "n" * 60_000 + '\\x": 1}': "body",
    '{"email": "a@b.c", "zip": ' + "9" * 5_000 + "}": "zip",
    "{}": "email",
    '{"email": "a@b.c", "zip": 123, "city": true, "state": ""}': "city,state,zip",
    '{"email": "a@b.c", "address": {"k": 1, "k": 2}}': "address",
    '{"email": ["a@b.c"], "zip": 1e999}': "email,zip",
    **dict.fromkeys(
        [
            None,
            "",
            "null",
            '"text"',
            '[{"email": "a@b.c"}]',
            '{"email": "a@b.c"',
            '{"email": "a@b.c",}',
            "{'email': 'a@b.c'}",
            '{"email": "a@b.c", "x": NaN}',
            '{"email": "a@b.c", "x": 01}',
            '{"email": "a@b.c", "x": "raw\ttab"}',
            '{"email": "a@b.c", "zip": "line break for a quote\n}',
            '{"email": "a@b.c", "zip": "short escape \\u12"}',
            '{"email": "a@b.c"} trailing',
            '{"email": "a@b.c"}} trailing',
            '{"email": "a@b.c"},"value":{"email": "a@b.c"}',
            '{"email": "a@b.c"}] trailing',
            '{"email": "a@b.c"},null] trailing',
            '{"email": "a@b.c"},{"email": "a@b.c"}',
        ],
        "body",
    ),
}


def test_bodies_must_be_strict_json_objects_of_strings(spark):
    requests = [
        make_request(seq, "post_address", body) for seq, body in enumerate(BAD_FIELDS)
    ]
    validated_df = validate_fields(make_df(spark, "api_requests", requests))
    assert dict(validated_df.select("body", "bad_fields").collect()) == BAD_FIELDS


def test_fuzzed_body_validation_matches_reference(spark):
    rng = random.Random(9)
    fuzz_tokens = [*"\"\\,:{}[]' \n\t\0", "", "null", "\\u12", "//", "Infinity"]

    def corrupt_body(body):
        pos = rng.randrange(len(body) + 1)
        return body[:pos] + rng.choice(fuzz_tokens) + body[pos + rng.randint(0, 1) :]

    base_requests = [
        row for row in make_edge_case_tables(seed=9)["api_requests"] if row["body"]
    ] * 200
    requests = [
        {**row, "seq": seq, "body": corrupt_body(row["body"])}
        for seq, row in enumerate(base_requests)
    ]
    serve = by_hand.ReferenceDirectory({}).serve
    validated_df = validate_fields(
        make_df(spark, "api_requests", requests).repartition(4)
    )
    rejected_seqs = {
        row.seq
        for row in validated_df.filter("bad_fields IS NOT NULL").select("seq").collect()
    }
    assert rejected_seqs == {
        row["seq"] for row in requests if serve(row) == "invalid_field"
    }


def test_fields_of_other_routes_are_ignored(spark):
    body = {
        "name": "\tDover ",
        "state_code": " de",
        "code": 5,
        "email": "a@b.c",
        "state": "NV",
    }
    (row,) = validate_fields(
        make_df(spark, "api_requests", [make_request(1, "post_city", body)])
    ).collect()
    assert (row.name, row.state, row.email, row.bad_fields) == (
        "Dover",
        "DE",
        None,
        None,
    )


@pytest.mark.parametrize("seed", [2, 3])
def test_bulk_apply_matches_sequential_requests(spark, stored, many_partitions, seed):
    tables = make_edge_case_tables(seed)
    expected, reasons = by_hand.simulate_requests(tables)
    bodies = {row["seq"]: row["body"] for row in tables["api_requests"]}
    assert len(set(reasons.values())) == 5

    result = apply_requests(
        stored(**tables), make_df(spark, "api_requests", tables["api_requests"])
    )
    assert by_hand.collect_snapshot(result.snapshot) == expected
    rejected = (
        result.snapshot.table("rejected_requests")
        .select("seq", "reason", "body")
        .collect()
    )
    assert sorted(rejected) == [
        (seq, reason, bodies[seq]) for seq, reason in reasons.items() if reason
    ]


def test_request_sees_only_rows_created_by_earlier_requests(spark, blank):
    contact = {"first_name": "Ada", "last_name": "Oak", "email": "ada@EXAMPLE.com"}
    address = {"email": "ada@example.com", "city": "Dover", "state": "de"}
    requests = [
        make_request(1, "post_address", address),
        make_request(2, "post_contact", {**contact, "company": "A"}),
        make_request(3, "post_address", address),
        make_request(4, "post_state", {"code": "DE", "name": "Delaware"}),
        make_request(5, "post_address", address),
        make_request(
            6, "put_contact", {**contact, "company": "C"}, param="Ada@example.com"
        ),
        make_request(
            7, "put_contact", {**contact, "company": "B"}, param="ada@example.COM"
        ),
    ]
    result = apply_requests(blank, make_df(spark, "api_requests", requests))
    statuses = [row.status for row in result.decided.orderBy("seq").collect()]
    assert statuses == [404, 201, 400, 201, 201, 400, 200]
    tables = by_hand.collect_snapshot(result.snapshot)
    assert tables["companies"] == {"A", "B"}
    timestamps = requests[1]["received_at"], requests[6]["received_at"]
    assert tables["contacts"] == {
        "ada@example.com": ("Ada", "Oak", "B", None, *timestamps)
    }


def test_existing_state_is_matched_case_insensitively(spark, stored):
    initial = stored(states=[(7, "nv", "Nevada")], cities=[(1, "Reno", 7)])
    names = enumerate(["Reno", "Ely"])
    requests = [
        make_request(seq, "post_city", {"name": name, "state_code": "NV"})
        for seq, name in names
    ]
    snapshot = apply_requests(
        initial, make_df(spark, "api_requests", requests), ["post_city"]
    ).snapshot
    assert sorted(snapshot.table("cities").collect()) == [(1, "Reno", 7), (2, "Ely", 7)]


def test_company_creation_is_idempotent(spark, blank):
    names = ["Birch", "birch", " Birch"]
    requests = [
        make_request(seq, "post_company", {"name": name})
        for seq, name in enumerate(names)
    ]

    def run(snapshot):
        result = apply_requests(
            snapshot, make_df(spark, "api_requests", requests), ["post_company"]
        )
        responses_df = (
            result.answers("companies").orderBy("seq").select("company_id", "created")
        )
        return result.snapshot, responses_df.collect()

    first_snapshot, responses = run(blank)
    assert responses == [(1, True), (2, True), (1, False)]
    assert run(first_snapshot)[1] == [(1, False), (2, False), (1, False)]
