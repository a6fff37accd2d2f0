"""Definitions of the eight directory tables and the raw input schemas."""

from collections.abc import Iterable, Mapping
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from contactloom.functions.text import TWO_LETTERS_PATTERN
from contactloom.operators.combine import union_by_name
from contactloom.operators.constraints import OnDelete, ForeignKey, Table, TableReader

_ID = LongType()
_TEXT = StringType()
_TIME = TimestampType()


def _build_schema(optional: Iterable[str] = (), **columns: DataType) -> StructType:
    nullable = set(optional)
    return StructType(
        [
            StructField(name, data_type, name in nullable)
            for name, data_type in columns.items()
        ]
    )


STATES = Table(
    "states",
    _build_schema(state_id=_ID, code=_TEXT, name=_TEXT),
    unique_keys=[["state_id"], ["code"]],
    checks={"code is two letters": f"code RLIKE r'{TWO_LETTERS_PATTERN}'"},
)
CITIES = Table(
    "cities",
    _build_schema(city_id=_ID, name=_TEXT, state_id=_ID),
    unique_keys=[["city_id"], ["name", "state_id"]],
    references=[ForeignKey(STATES, OnDelete.RESTRICT)],
)
COMPANIES = Table(
    "companies",
    _build_schema(company_id=_ID, name=_TEXT),
    unique_keys=[["company_id"], ["name"]],
)
DEPARTMENTS = Table(
    "departments",
    _build_schema(department_id=_ID, name=_TEXT),
    unique_keys=[["department_id"], ["name"]],
)
CONTACTS = Table(
    "contacts",
    _build_schema(
        contact_id=_ID,
        first_name=_TEXT,
        last_name=_TEXT,
        email=_TEXT,
        company_id=_ID,
        department_id=_ID,
        created_at=_TIME,
        updated_at=_TIME,
        optional=["company_id", "department_id"],
    ),
    unique_keys=[["contact_id"], ["email"]],
    references=[
        ForeignKey(COMPANIES, OnDelete.SET_NULL),
        ForeignKey(DEPARTMENTS, OnDelete.SET_NULL),
    ],
)
ADDRESSES = Table(
    "addresses",
    _build_schema(
        contact_id=_ID,
        city_id=_ID,
        address=_TEXT,
        zip=_TEXT,
        optional=["city_id", "address", "zip"],
    ),
    unique_keys=[["contact_id"]],
    references=[
        ForeignKey(CONTACTS, OnDelete.CASCADE),
        ForeignKey(CITIES, OnDelete.SET_NULL),
    ],
)
PHONES = Table(
    "phones",
    _build_schema(contact_id=_ID, kind=_TEXT, number=_TEXT),
    unique_keys=[["contact_id", "kind"]],
    references=[ForeignKey(CONTACTS, OnDelete.CASCADE)],
)
MEMBERSHIPS = Table(
    "memberships",
    _build_schema(contact_id=_ID, department_id=_ID),
    unique_keys=[["contact_id", "department_id"]],
    references=[
        ForeignKey(CONTACTS, OnDelete.CASCADE),
        ForeignKey(DEPARTMENTS, OnDelete.RESTRICT),
    ],
)

# Parents come before their children.
_TABLES_IN_DEPENDENCY_ORDER = (
    STATES,
    CITIES,
    COMPANIES,
    DEPARTMENTS,
    CONTACTS,
    ADDRESSES,
    PHONES,
    MEMBERSHIPS,
)
TABLES = {table.name: table for table in _TABLES_IN_DEPENDENCY_ORDER}

# The eleven columns of an input contact list, in file order.
FLAT_FIELDS = (
    "first_name",
    "last_name",
    "company_name",
    "address",
    "city",
    "state",
    "zip",
    "phone1",
    "phone2",
    "email",
    "department",
)

# Maps each input phone column to its ``kind`` in the phones table.
PHONE_KINDS = {"phone1": "principal", "phone2": "alterno"}

_DELETABLE_IDS = ("contact_id", "company_id", "department_id", "city_id", "state_id")

INPUT_SCHEMAS = {
    "staged_rows": _build_schema(
        batch_no=_ID,
        loaded_at=_TIME,
        **dict.fromkeys(FLAT_FIELDS, _TEXT),
        optional=FLAT_FIELDS,
    ),
    "upload_files": _build_schema(
        file_id=_ID,
        file_name=_TEXT,
        received_at=_TIME,
        csv_text=_TEXT,
        optional=["csv_text"],
    ),
    "api_requests": _build_schema(
        seq=_ID,
        received_at=_TIME,
        sent_at=_TIME,
        route=_TEXT,
        param=_TEXT,
        page_limit=LongType(),
        page_offset=LongType(),
        body=_TEXT,
        optional=["sent_at", "param", "page_limit", "page_offset", "body"],
    ),
    "deletions": _build_schema(
        deletion_id=_ID,
        asked_at=_TIME,
        **dict.fromkeys(_DELETABLE_IDS, _ID),
        optional=_DELETABLE_IDS,
    ),
}


def with_parent_tables(names: Iterable[str]) -> list[str]:
    """Return the given table names plus all tables they reference, directly or transitively."""
    required = set(names)
    for table in reversed(_TABLES_IN_DEPENDENCY_ORDER):
        if table.name in required:
            required.update(foreign_key.parent.name for foreign_key in table.references)
    return [name for name in TABLES if name in required]


def get_child_references(name: str) -> list[tuple[Table, ForeignKey]]:
    """Return a (child table, foreign key) pair for each reference to the named table."""
    return [
        (table, foreign_key)
        for table in _TABLES_IN_DEPENDENCY_ORDER
        for foreign_key in table.references
        if foreign_key.parent.name == name
    ]


class Directory:
    """A snapshot of the eight tables, indexed by name. Each table is read lazily on first access.

    ``used_ids`` holds each table's id high-water mark from before rows were deleted, so that the id
    of a deleted row is never reused.
    """

    def __init__(self, read: TableReader, used_ids: Mapping[str, int] | None = None):
        self.read = cache(read)
        self.used_ids = dict(used_ids or {})

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name)

    def highest_ids(self, names: Iterable[str]) -> dict[str, int]:
        """Return the highest id ever assigned in each table, or 0 if there is none."""
        high_water_marks = {name: self.used_ids.get(name) for name in names}
        ids = union_by_name(
            self[n].select(lit(n), TABLES[n].id_column).toDF("of", "id")
            for n in high_water_marks
        )
        max_stored_ids = dict(ids.groupBy("of").max("id").collect())
        return {
            name: max(
                (i for i in (max_used_id, max_stored_ids.get(name)) if i is not None),
                default=0,
            )
            for name, max_used_id in high_water_marks.items()
        }

    def replacing(self, tables: Mapping[str, DataFrame]) -> "Directory":
        """Return a copy of this directory with the given tables replaced."""
        return Directory(
            lambda name: tables[name] if name in tables else self[name], self.used_ids
        )
