"""Declarative table constraints, validated in one scan and one shuffle.

Every row emits *claims*: an ownership claim for each of its unique keys, and a reference claim for
each of its foreign keys. Claims from all tables are aggregated together. A key with several owners
is a duplicate, and a key with no owner is a dangling reference. Partial aggregation runs before the
shuffle, so a heavily referenced parent key does not cause skew.

Validation packs adjacent ids into 64-bit bitmaps, so that a task does not need an aggregation entry
for every id that it reads.
"""

import zlib
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    coalesce,
    col,
    count_if,
    expr,
    isnotnull,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructType

from contactloom.functions.id_words import bit_mask, word_index
from contactloom.functions.json_text import to_json_object
from contactloom.operators.combine import union_by_name
from contactloom.operators.scratch import materialize

TableReader = Callable[[str], DataFrame]

# The kinds of constraint violation that a row can have.
VIOLATION_KINDS = BAD_VALUE, REPEATED_KEY, ORPHAN = (
    "bad_value",
    "repeated_key",
    "orphan",
)

_CLAIM_KEY_COLUMNS = ["space", "first_id", "second_id", "text"]
_CLAIM_TYPE = (
    "struct<kind:string,rule:string,space:int,first_id:long,second_id:long,text:string>"
)


class OnDelete(Enum):
    """The referential action applied to a child row when its parent is deleted."""

    CASCADE = "cascade"
    SET_NULL = "set null"
    RESTRICT = "restrict"


@dataclass(frozen=True)
class ForeignKey:
    """A column that references the id column of ``parent`` and has the same name."""

    parent: "Table"
    on_delete: OnDelete

    @property
    def column(self) -> str:
        return self.parent.id_column


@dataclass(frozen=True)
class Table:
    """A table's schema and constraints.

    Non-nullable fields are required. The first unique key is the primary key; a key may have up to
    two integer columns and one string column. ``checks`` maps descriptions to SQL conditions that
    no row may violate.
    """

    name: str
    schema: StructType
    unique_keys: Sequence[Sequence[str]]
    references: Sequence[ForeignKey] = ()
    checks: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def id_column(self) -> str:
        (column,) = self.unique_keys[0]
        return column


class ConstraintError(ValueError):
    """Raised when tables violate a declared constraint."""


def require_valid(
    read_table: TableReader,
    tables: Sequence[Table],
    kinds: Sequence[str] = VIOLATION_KINDS,
    written: Mapping[str, DataFrame] | None = None,
) -> dict[str, int]:
    """Raise :class:`ConstraintError` if the tables have violations of the given kinds.

    If the tables were valid before a write, pass the ``written`` rows to check only their claims.
    Returns each table's row count, computed by the same query.
    """
    claims_df = _select_claims_to_check(read_table, tables, kinds, written)
    owner_count = col("owners")
    owned_bitmap = col("owned")
    key_space_stats = (
        _aggregate_claim_bitmaps(claims_df)
        .groupBy("space")
        .agg(
            bool_or(owner_count > bit_count(owned_bitmap)).alias("repeated"),
            F.sum(bit_count(col("claimed").bitwiseXOR(owned_bitmap))).alias("unowned"),
            F.sum(owner_count).alias("count"),
        )
    )
    # Every valid row owns one primary key, so a full uniqueness check already yields the row counts.
    primary_key_codes = {
        t.name: _unique_key_claim(t, t.unique_keys[0]).space_code for t in tables
    }
    if written is not None or REPEATED_KEY not in kinds:
        all_rows = union_by_name(
            read_table(n).select(lit(code).alias("space"))
            for n, code in primary_key_codes.items()
        )
        key_space_stats = union_by_name(
            [key_space_stats.drop("count"), all_rows.groupBy("space").count()]
        )
    results = key_space_stats.collect()

    claims_by_code = {
        c.space_code: c
        for _, table_claims in _claims_by_table(tables, kinds)
        for c in table_claims
    }
    errors = []
    for code, has_duplicates, missing_count, _ in results:
        if not (has_duplicates or missing_count):
            continue
        claim = claims_by_code[code]
        if has_duplicates:
            duplicate_keys = _count_key_owners(
                claims_df.filter(col("space") == code)
            ).filter(owner_count > 1)
            errors.append(f"repeated keys in {claim.space}: {duplicate_keys.count()}")
        if claim.kind == BAD_VALUE:
            errors.append(f"broken rule: {claim.rule}")
        elif missing_count:
            errors.append(
                f"referenced keys missing from {claim.space}: {missing_count}"
            )
    if errors:
        raise ConstraintError("; ".join(sorted(errors)))
    row_counts = {code: count for code, *_, count in results if count is not None}
    return {name: row_counts.get(code, 0) for name, code in primary_key_codes.items()}


def find_violations(read_table: TableReader, tables: Sequence[Table]) -> DataFrame:
    """Return one record for each distinct invalid row and rule that it violates.

    Columns: ``table_name``; ``kind``; ``rule``; ``row``, as JSON; and ``copies``, the number of
    identical rows.
    """
    claimed_key = struct(*_CLAIM_KEY_COLUMNS).alias("claimed_key")
    invalid_keys = _count_key_owners(
        _select_claims_to_check(read_table, tables, VIOLATION_KINDS)
    ).filter(col("owners") != 1)
    invalid_keys = materialize(invalid_keys.select(claimed_key), "broken-keys")
    if invalid_keys.isEmpty():
        # limit(0) tells the optimizer that this is empty, avoiding a second scan of valid tables.
        invalid_keys = invalid_keys.limit(0)

    def find_table_violations(table: Table) -> DataFrame:
        fields = struct("*").alias("fields")
        claims_df = read_table(table.name).select(
            fields, _explode_claims(table, _build_claims(table))
        )
        invalid_rows = claims_df.select("*", claimed_key).join(
            invalid_keys, "claimed_key", "left_semi"
        )
        table_name = lit(table.name).alias("table_name")
        return invalid_rows.select(
            table_name, "kind", "rule", to_json_object("fields").alias("row")
        )

    violations = union_by_name(map(find_table_violations, tables))
    return violations.groupBy(*violations.columns).agg(F.count("*").alias("copies"))


def find_dangling_references(
    read_table: TableReader, tables: Sequence[Table]
) -> DataFrame:
    """Return the ``row_count`` of orphaned rows per ``reference_name`` and ``missing_id``."""

    def find_missing_ids(table: Table, foreign_key: ForeignKey) -> DataFrame:
        column = foreign_key.column
        reference_counts = (
            read_table(table.name).filter(isnotnull(column)).groupBy(column).count()
        )
        return reference_counts.join(
            read_table(foreign_key.parent.name), column, "left_anti"
        ).select(
            lit(f"{table.name}.{column}").alias("reference_name"),
            col(column).alias("missing_id"),
            col("count").alias("row_count"),
        )

    return union_by_name(
        find_missing_ids(table, foreign_key)
        for table in tables
        for foreign_key in table.references
    )


@dataclass(frozen=True)
class _Claim:
    """A rule's requirement that a row own or reference a ``key`` in the key space ``space``."""

    kind: str
    rule: str
    space: str
    key: Sequence[str] = ()
    only_if: str = "TRUE"

    @property
    def space_code(self) -> int:
        """An integer code for the key space name that is cheap to hash and shuffle."""
        return zlib.crc32(self.space.encode()) >> 1

    def sql(self, table: Table) -> str:
        """Return SQL that evaluates to the claim struct, or to null if it does not apply to the row."""
        string_cols = [
            name for name in self.key if table.schema[name].dataType == StringType()
        ]
        id_cols = [name for name in self.key if name not in string_cols]
        key_fields = ", ".join(
            [*id_cols, *["NULL"] * (2 - len(id_cols)), *(string_cols or ["NULL"])]
        )
        condition = " AND ".join(
            [self.only_if, *(f"{name} IS NOT NULL" for name in self.key)]
        )
        claim_struct = (
            f"struct('{self.kind}', '{self.rule}', {self.space_code}, {key_fields})"
        )
        return f"IF({condition}, CAST({claim_struct} AS {_CLAIM_TYPE}), NULL)"


def _unique_key_claim(table: Table, key: Sequence[str]) -> _Claim:
    key_space = f"{table.name}({', '.join(key)})"
    return _Claim(REPEATED_KEY, f"{key_space} is unique", key_space, key)


def _build_claims(table: Table) -> list[_Claim]:
    """Build a table's claims. Invalid values claim an unowned key, so one aggregation covers all."""
    claims = [_unique_key_claim(table, key) for key in table.unique_keys]
    for foreign_key in table.references:
        key = [foreign_key.column]
        rule = f"{table.name}.{foreign_key.column} refers to {foreign_key.parent.name}"
        claims.append(
            _Claim(ORPHAN, rule, _unique_key_claim(foreign_key.parent, key).space, key)
        )

    required_cols = (column.name for column in table.schema if not column.nullable)
    checks = {
        **{f"{name} is required": f"{name} IS NOT NULL" for name in required_cols},
        **table.checks,
    }
    for description, condition in checks.items():
        rule = f"{table.name}.{description}"
        claims.append(_Claim(BAD_VALUE, rule, rule, only_if=f"NOT ({condition})"))
    return claims


def _claims_by_table(
    tables: Sequence[Table], kinds: Sequence[str]
) -> list[tuple[Table, list[_Claim]]]:
    """Return each table's claims of the given kinds, plus its parents' primary key claims."""
    by_name = {
        t.name: (t, [claim for claim in _build_claims(t) if claim.kind in kinds])
        for t in tables
    }
    for parent in (
        foreign_key.parent for table in tables for foreign_key in table.references
    ):
        _, table_claims = by_name.setdefault(parent.name, (parent, []))
        if (
            primary_key_claim := _unique_key_claim(parent, parent.unique_keys[0])
        ) not in table_claims:
            table_claims.append(primary_key_claim)
    return [
        (table, table_claims)
        for table, table_claims in by_name.values()
        if table_claims
    ]


def _explode_claims(table: Table, claims: Sequence[_Claim]) -> Column:
    """Return a generator expression with one row per claim, all null if the claim does not apply."""
    return expr(f"inline(array({', '.join(claim.sql(table) for claim in claims)}))")


def _union_claims(
    sources: Iterable[tuple[DataFrame, Table, Sequence[_Claim]]],
) -> DataFrame:
    claim_dfs = (
        df.select(_explode_claims(table, claims)) for df, table, claims in sources
    )
    return union_by_name(claim_dfs).filter(isnotnull("kind"))


def _select_claims_to_check(
    read_table: TableReader,
    tables: Sequence[Table],
    kinds: Sequence[str],
    written: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Select all claims, or only those of the ``written`` rows and the owners of their keys."""
    by_table = _claims_by_table(tables, kinds)
    claims_df = _union_claims(
        (read_table(table.name), table, table_claims)
        for table, table_claims in by_table
    )
    is_owner = col("kind") == REPEATED_KEY
    if written is not None:
        new_claims = _union_claims(
            (written[t.name], t, table_claims)
            for t, table_claims in by_table
            if t.name in written
        )
        key_hash = xxhash64(*_CLAIM_KEY_COLUMNS).alias("hash")
        affected_hashes = materialize(new_claims.select(key_hash).distinct(), "claimed")
        owner_claims = (
            claims_df.filter(is_owner)
            .select("*", key_hash)
            .join(affected_hashes, "hash", "left_semi")
        )
        claims_df = union_by_name([owner_claims, new_claims.filter(~is_owner)])
    return claims_df.select(*_CLAIM_KEY_COLUMNS, is_owner.alias("is_owner"))


def _count_key_owners(claims_df: DataFrame) -> DataFrame:
    """Count the ``owners`` of each claimed key. A valid key has exactly one."""
    return claims_df.groupBy(*_CLAIM_KEY_COLUMNS).agg(
        count_if("is_owner").alias("owners")
    )


def _aggregate_claim_bitmaps(claims_df: DataFrame) -> DataFrame:
    """Aggregate keys that differ only in the low six bits of their first id into one row.

    Each row has ``claimed`` and ``owned`` bitmaps, with one bit per key, and an ``owners`` count.
    """
    mask = bit_mask(coalesce("first_id", lit(0)))
    return claims_df.groupBy(
        "space", word_index(col("first_id")), "second_id", "text"
    ).agg(
        bit_or(mask).alias("claimed"),
        bit_or(when(col("is_owner"), mask).otherwise(0)).alias("owned"),
        count_if("is_owner").alias("owners"),
    )
