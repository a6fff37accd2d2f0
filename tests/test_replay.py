"""Test chronological replay of all four inputs against a sequential reference implementation."""

import random

from contactloom.jobs.recovery import replay_history
from contactloom.model import FLAT_FIELDS, INPUT_SCHEMAS
from contactloom.plans.requests import WRITE_ROUTES
from tests import by_hand
from tests.folders import (
    make_edge_case_tables,
    make_contact,
    day,
    make_df,
    make_request,
    make_staged_row,
)


def _replay_sequentially(tables):
    reference = by_hand.ReferenceDirectory(tables)
    rejected_requests = []
    refused_deletions = []
    events = {}
    for event_id in {row["batch_no"] for row in tables["staged_rows"]}:
        rows = [row for row in tables["staged_rows"] if row["batch_no"] == event_id]
        events[max(row["loaded_at"] for row in rows), 0, event_id] = rows
    for event_id, _, event_time, text in tables["upload_files"]:
        if not isinstance(records := by_hand.parse_csv(text), str):
            events[event_time, 1, event_id] = [
                dict(zip(FLAT_FIELDS, record)) for record in records
            ]
    writes = (row for row in tables["api_requests"] if row["route"] in WRITE_ROUTES)
    events |= {(row["received_at"], 2, row["seq"]): row for row in writes}
    events |= {
        (row["asked_at"], 3, row["deletion_id"]): row for row in tables["deletions"]
    }

    for (event_time, event_type, event_id), event in sorted(events.items()):
        if event_type < 2:
            reference.load(event, event_time)
        elif event_type == 3:
            refused_deletions += [
                (event_id, *refusal) for refusal in reference.delete(event)
            ]
        elif reason := reference.serve(event):
            rejected_requests.append((event_id, reason))
    return reference.tables, sorted(rejected_requests), sorted(refused_deletions)


def _replay_with_spark(spark, stored, tables):
    snapshot = replay_history(
        stored(**tables), *(make_df(spark, n, tables[n]) for n in INPUT_SCHEMAS)
    )
    rejected_df = snapshot.table("rejected_requests").select("seq", "reason")
    refused_df = snapshot.table("refused_deletions").select(
        "deletion_id", "table_name", "blocking_rows"
    )
    actual = (
        by_hand.collect_snapshot(snapshot),
        sorted(rejected_df.collect()),
        sorted(refused_df.collect()),
    )
    assert actual == _replay_sequentially(tables)
    return snapshot, *actual


def test_edge_case_history_matches_sequential_replay(spark, stored):
    tables = make_edge_case_tables(seed=11)
    rng = random.Random(11)
    id_columns = INPUT_SCHEMAS["deletions"].names[2:]
    for deletion_id in range(100, 125):
        ids = {column: rng.randrange(10) for column in rng.sample(id_columns, 2)}
        tables["deletions"].append(
            {"deletion_id": deletion_id, "asked_at": day(rng.randrange(33)), **ids}
        )
    _replay_with_spark(spark, stored, tables)


def test_rows_are_deleted_once_unreferenced_and_can_be_recreated(spark, stored):
    def make_deletion(deletion_id, **ids):
        return {"deletion_id": deletion_id, "asked_at": day(deletion_id), **ids}

    def make_post(seq, route, **body):
        return make_request(seq, f"post_{route}", body, received_at=day(seq))

    first_email = "c1@example.com"
    second_email = "c2@example.com"
    tables = {
        "states": [(1, "OR", "Oregon")],
        "cities": [(1, "Salem", 1)],
        "companies": [(1, "Acme")],
        "departments": [(1, "Sales")],
        "contacts": [
            make_contact(1),
            make_contact(2, department_id=1),
            make_contact(3, company_id=1),
        ],
        "addresses": [(2, 1, "2 Elm Rd", None)],
        "phones": [(1, "fax", "555-0100")],
        "staged_rows": [
            make_staged_row(
                1, email=first_email, department="Sales", phone1="555-0101"
            ),
            make_staged_row(
                8,
                email=first_email,
                department="Sales",
                company_name="Acme",
                state="or",
            ),
        ],
        "upload_files": [],
        "api_requests": [
            make_post(5, "phone", email=first_email, kind="fax", number="555-0102"),
            make_post(6, "city", name="Bend", state_code="OR"),
            make_post(9, "city", name="Salem", state_code="OR"),
        ],
        "deletions": [
            make_deletion(2, state_id=1, department_id=1),
            make_deletion(4, contact_id=1, city_id=1, state_id=1, department_id=1),
            make_deletion(10, contact_id=1, company_id=1, state_id=1, department_id=1),
        ],
    }
    snapshot, actual, rejected_requests, refused_deletions = _replay_with_spark(
        spark, stored, tables
    )
    assert refused_deletions == [(2, "departments", 1), (2, "states", 1)]
    assert rejected_requests == [(5, "unknown_contact"), (6, "unknown_state")]
    assert actual["contacts"][first_email] == (
        "Ada",
        "Oak",
        None,
        "Sales",
        day(8),
        day(10),
    )
    assert actual["contacts"][second_email] == (
        "Ada",
        "Oak",
        None,
        None,
        day(-30),
        day(4),
    )
    assert (actual["phones"], actual["addresses"][second_email]) == (
        {},
        ("2 Elm Rd", None, None),
    )
    assert snapshot.table("cities").collect() == [(2, "Salem", 2)]
    assert sorted(row.contact_id for row in snapshot.table("contacts").collect()) == [
        2,
        3,
        4,
    ]
