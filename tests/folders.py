"""Builders for small test data folders. All names, emails and malformed text are synthetic."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_type

from contactloom.model import FLAT_FIELDS, INPUT_SCHEMAS, TABLES

SCHEMAS = {**INPUT_SCHEMAS, **{name: table.schema for name, table in TABLES.items()}}
HEADER = ",".join(FLAT_FIELDS)


def day(offset):
    return datetime(2025, 3, 1) + timedelta(days=offset)


def make_arrow_table(table_name, rows):
    """Build an Arrow table from dicts (missing columns are null) or tuples in schema order."""
    schema = pa.schema(
        [(field.name, to_arrow_type(field.dataType)) for field in SCHEMAS[table_name]]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark, table_name, rows):
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_folder(folder, **tables):
    """Write a data folder with one Parquet file per table. Omitted tables are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


def count_rows_written(snapshot):
    """Return the total row count of the Parquet files written by the snapshot's version."""
    files = Path(snapshot.folder.removeprefix("file:")).glob(
        f"*/v{snapshot.version}-*/*.parquet"
    )
    return sum(pq.read_metadata(path).num_rows for path in files)


def make_staged_row(batch_no=1, **fields):
    defaults = {"first_name": "Ada", "last_name": "Oak", "email": "ada@example.com"}
    row = {
        "batch_no": batch_no,
        "loaded_at": day(batch_no),
        **dict.fromkeys(FLAT_FIELDS),
    }
    return {**row, **defaults, **fields}


def make_contact(contact_id, **fields):
    defaults = {
        "first_name": "Ada",
        "last_name": "Oak",
        "email": f"c{contact_id}@example.com",
    }
    timestamps = {"created_at": day(-30), "updated_at": day(-20)}
    return {"contact_id": contact_id, **defaults, **timestamps, **fields}


def make_request(seq, route, body=None, **columns):
    body_text = json.dumps(body) if isinstance(body, dict) else body
    received_at = day(0) + timedelta(minutes=seq % 10_000)
    return {
        "seq": seq,
        "received_at": received_at,
        "route": route,
        "body": body_text,
        "param": None,
        **columns,
    }


def make_csv_text(rows, line_terminator="\n"):
    def format_cell(value):
        if value is None:
            return ""
        needs_quotes = value == "" or any(char in value for char in ',"\r\n')
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value

    lines = [
        HEADER,
        *(",".join(format_cell(row[name]) for name in FLAT_FIELDS) for row in rows),
    ]
    return line_terminator.join(lines) + line_terminator


_BLANKS = [None, "", "  "]
_EMAILS = [
    *(f"p{n}@example.com" for n in range(14)),
    *(
        "P0@example.com",
        "P1@EXAMPLE.COM",
        "p2@Example.com",
        "P9@example.com",
        "no-at-sign",
    ),
    *("ÉVA@example.com", "éva@example.com", "p3@example.com\t"),
]
_STAGED_FIELD_VALUES = {
    "first_name": ["Ada", "ada", " Bo ", "Ýr", "🌿", "ｚ", ""],
    "last_name": ["Oak", "Oaks", "Oak\n", "O'Fir", " "],
    "company_name": [
        "Acme, Ltd",
        " Acme, Ltd",
        "ACME LTD",
        'The "G" Co',
        "B\\C",
        "#1",
        *_BLANKS,
    ],
    "address": ["1 Elm Rd", "2 Elm Rd\r\nFloor 3", '""', "x" * 3000, *_BLANKS],
    "city": ["Salem", "salem", " Reno", "Åre", "\t", *_BLANKS],
    "state": [
        "OR",
        "or",
        " nv ",
        "MA",
        "ZZ",
        "Texas",
        "O1",
        "OR\t",
        "OR\n",
        "éa",
        *_BLANKS,
    ],
    "zip": ["01970", "1970", "97301-0001", *_BLANKS],
    "phone1": ["555-0101", " (555) 0101", "555-0102", *_BLANKS],
    "phone2": ["555-0103", "\xa0555-0104", *_BLANKS],
    "email": [*_EMAILS, " p0@example.com ", *_BLANKS],
    "department": [
        "Sales",
        "sales",
        " Sales",
        "Audit",
        "Légal",
        "LÉGAL",
        "New\tTeam",
        *_BLANKS,
    ],
}
_BODY_FIELD_VALUES = {
    "email": [
        *_EMAILS[:18],
        "\tp4@EXAMPLE.com\xa0",
        "q1@example.com",
        "q2@example.com",
        "a@b",
    ],
    "first_name": ["Ada", " Cy\n", "Ýr", "🌿"],
    "last_name": ["Oak", "Fir", "\xa0Yew"],
    "company": ["Acme, Ltd", "Birch", " Birch ", None],
    "department": ["Sales", "Night  Shift", None],
    "address": [" 9 Elm Rd ", "", None],
    "zip": ["123", "", None],
    "city": ["Salem", "Dover", " ", "", None],
    "state": ["or", " NV", "de", "UT", None],
    "state_code": ["or", "DE", "ut", "QQ", "O1"],
    "code": ["or", "de", "UT", "ORE"],
    "kind": ["principal", "fax", " fax", "fax2", "Fax"],
    "number": ["555-0199", " 12345 ", "1234 ", "🌿🌿🌿🌿🌿"],
    "name": ["Salem", "Sales", "Acme, Ltd", " Birch", "birch"],
}
_BODY_FIELDS_BY_ROUTE = {
    "post_contact": "first_name last_name email company department",
    "put_contact": "first_name last_name email company department",
    "post_address": "email address zip city state",
    "post_phone": "email kind number",
    "post_company": "name",
    "post_department": "name",
    "post_state": "code name",
    "post_city": "name state_code",
}


def make_edge_case_tables(seed):
    """Generate all twelve tables from small pools of edge-case values to exercise every rule."""
    rng = random.Random(seed)
    tables = _make_edge_case_directory(rng)

    def make_batch_rows(batch_no, count):
        rows = [
            make_staged_row(
                batch_no,
                **{
                    name: rng.choice(pool)
                    for name, pool in _STAGED_FIELD_VALUES.items()
                },
            )
            for _ in range(count)
        ]
        return rows + rows[: count // 8]

    null_name_row = make_staged_row(
        3, first_name=None, email="alone@example.com", department="Never"
    )
    tables["staged_rows"] = [
        *(row for batch_no in (1, 2, 3, 7) for row in make_batch_rows(batch_no, 45)),
        null_name_row,
        make_staged_row(2, loaded_at=day(0), email=None),
        make_staged_row(
            7, loaded_at=day(9), last_name=None, email=" ", department="Orphan"
        ),
        make_staged_row(8, email=None),
    ]

    csv_texts = [
        make_csv_text(make_batch_rows(0, 9), rng.choice(["\n", "\r\n"]))
        for _ in range(7)
    ]
    csv_texts += [
        None,
        "",
        HEADER,
        csv_texts[0].rstrip(),
        csv_texts[1] + "\n",
        csv_texts[2] + 'a,"b',
        csv_texts[3],
    ]
    csv_texts += [
        make_csv_text([null_name_row]),
        '"two\nlines"' + csv_texts[4][len(HEADER) :],
        csv_texts[5] + "a,b\n",
    ]
    rng.shuffle(csv_texts)
    tables["upload_files"] = [
        (2**33 + 3 * n, f"list{n % 4}.csv", day(rng.randrange(30)), text)
        for n, text in enumerate(csv_texts)
    ]

    requests = [
        _make_edge_case_request(rng, seq) for seq in range(2**32 - 300, 2**32 + 300, 2)
    ]
    tables["api_requests"] = rng.sample(requests, len(requests)) + rng.sample(
        requests, 30
    )
    ids_to_delete = {
        "contact_id": [1, 1, 4, 2**35, 99],
        "company_id": [2, 99],
        "department_id": [1, 2, 3, 99],
        "city_id": [7],
        "state_id": [1, 4, 5, 99],
    }
    deletion_targets = [
        {column: row_id} for column, ids in ids_to_delete.items() for row_id in ids
    ]
    deletion_targets += [{}, {"contact_id": 5, "company_id": 9}]
    tables["deletions"] = [
        {"deletion_id": n, "asked_at": day(rng.randrange(10)), **target}
        for n, target in enumerate(deletion_targets)
    ]
    return tables


def _make_edge_case_directory(rng):
    contact_ids = [1, 2, 4, 5, 9, 10, 11, 15, 20, 2**35]
    emails = [
        *_EMAILS[:6],
        "P0@example.com",
        "p2@Example.com",
        "no-at-sign",
        "ÉVA@example.com",
    ]
    contacts = [
        make_contact(
            contact_id,
            email=email,
            first_name=rng.choice(["Ada", "ADA", "Adá", ""]),
            last_name=rng.choice(["Oak", "Oaks", ' O"ak\\', "Oak🌿"]),
            company_id=rng.choice([1, 2, 9, None]),
            department_id=rng.choice([1, 2, 3, 6, None]),
            updated_at=day(-rng.randrange(3)),
        )
        for contact_id, email in zip(contact_ids, emails)
    ]
    phone_numbers = ["555-0101", "(555) 0101", "555-0177", "12", ""]
    return {
        "states": [(1, "OR", "Oregon"), (4, "NV", "NV"), (5, "WY", "Wyoming")],
        "cities": [(1, "Salem", 1), (2, "SALEM", 1), (3, "", 1), (7, "Salem", 4)],
        "companies": [(1, "Acme, Ltd"), (2, "acme, ltd"), (5, "Acme Ltda"), (9, "")],
        "departments": [
            (1, "Sales"),
            (2, "Audit"),
            (3, "SALES"),
            (6, "Late\r"),
            (8, "Idle"),
        ],
        "contacts": contacts,
        "addresses": [
            (
                contact_id,
                rng.choice([1, 1, 7, None]),
                rng.choice(_STAGED_FIELD_VALUES["address"]),
                rng.choice(_BLANKS),
            )
            for contact_id in contact_ids[1:]
        ],
        "phones": [
            (contact_id, kind, rng.choice(phone_numbers))
            for contact_id in contact_ids[:-1]
            for kind in rng.sample(["principal", "alterno", "fax", "Fax"], 2)
        ],
        "memberships": [(1, 1), (2, 1), (2, 6), (4, 2), (9, 1), (9, 1)],
    }


def _make_edge_case_request(rng, seq):
    read_routes = ["get_contact"] * 3 + [
        "get_address",
        "get_phones",
        "list_cities",
        "list_contacts",
    ]
    write_routes = [*_BODY_FIELDS_BY_ROUTE, "put_contact", "post_address", "post_phone"]
    route = rng.choice([*write_routes, *read_routes, "unheard_of"])
    received_at = day(rng.randrange(9)) + rng.choice(
        [timedelta(0), timedelta(minutes=59, seconds=59)]
    )
    delay = rng.choice(
        [timedelta(seconds=2), timedelta(hours=1), timedelta(0, 3600, 1), None]
    )
    timestamps = {"received_at": received_at, "sent_at": delay and received_at - delay}
    if route == "list_contacts":
        limit = rng.choice([None, -1, 0, 3, 2**63 - 1])
        offset = rng.choice([None, -1, 0, 8, 10, 2**63 - 1])
        return make_request(
            seq, route, page_limit=limit, page_offset=offset, **timestamps
        )
    if route not in _BODY_FIELDS_BY_ROUTE:
        state_codes = ["or", "OR", "wy", " nv", "QQ"]
        pool = state_codes if route == "list_cities" else _BODY_FIELD_VALUES["email"]
        return make_request(seq, route, param=rng.choice([*pool, None]), **timestamps)

    body = {
        name: rng.choice(_BODY_FIELD_VALUES[name])
        for name in _BODY_FIELDS_BY_ROUTE[route].split()
    }
    param = rng.choice(
        [body.get("email")] * 4 + ["p1@example.com", "P0@example.com", None]
    )
    if rng.random() < 0.15:
        body[rng.choice([*body, "Name", "email"])] = rng.choice(
            [7, True, ["x"], {}, " \t", None]
        )
    text = json.dumps(body, ensure_ascii=rng.random() < 0.5)
    malformed_bodies = [
        None,
        "",
        "null",
        f"[{text}]",
        text[:-3],
        text + " x",
        '{"name": 1, ' + text[1:],
    ]
    return make_request(
        seq,
        route,
        rng.choice([text] * 50 + malformed_bodies),
        param=param,
        **timestamps,
    )
