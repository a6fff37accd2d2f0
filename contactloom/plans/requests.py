"""Parse, validate and evaluate logged write requests, and convert them to table changes.

Each request is first validated independently against its route's schema. Its acceptance then
depends on earlier requests only through the step at which a contact or state first exists, and the
requests that create those have no dependencies. Two joins therefore replace a sequential replay.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    bool_or,
    broadcast,
    coalesce,
    col,
    isnotnull,
    isnull,
    length,
    lit,
    upper,
    when,
)

from contactloom.functions.emails import canonical_email
from contactloom.functions.json_text import (
    is_object,
    member_is_not_null,
    member_string,
    parse_json_objects,
)
from contactloom.functions.text import is_filled, is_two_letters, null_if_empty, strip
from contactloom.model import TABLES, Directory
from contactloom.operators.combine import prevent_inlining, join_skewed, union_by_name
from contactloom.operators.scratch import materialize
from contactloom.plans.merge import Changes
from contactloom.plans.views import CONTACT_VALUES

MIN_NUMBER_LENGTH = 5


def _normalize_state_code(value: Column) -> Column:
    return when(is_two_letters(value), upper(value))


def _validate_phone_number(value: Column) -> Column:
    return when(length(value) >= MIN_NUMBER_LENGTH, value)


# Maps each body field to a rule that normalizes its stripped value, or returns null if the value
# is invalid. Fields without a rule are kept exactly as sent.
_FIELD_RULES: dict[str, Callable[[Column], Column] | None] = {
    "email": canonical_email,
    "first_name": null_if_empty,
    "last_name": null_if_empty,
    "company": null_if_empty,
    "department": null_if_empty,
    "address": None,
    "zip": None,
    "city": None,
    "state": _normalize_state_code,
    "state_code": _normalize_state_code,
    "code": _normalize_state_code,
    "kind": null_if_empty,
    "number": _validate_phone_number,
    "name": null_if_empty,
}

# Three routes use different field names for the state code. Change records store it in one column.
_STATE_FIELDS = ("state", "state_code", "code")
_VALUE_COLUMNS = (
    "target_email",
    *(name for name in _FIELD_RULES if name not in _STATE_FIELDS[1:]),
)
RECORD_COLUMNS = ("seq", "route", *_VALUE_COLUMNS)


@dataclass(frozen=True)
class Route:
    """A route's request body schema and the tables it writes to."""

    required: Collection[str]
    writes: Collection[str]
    optional: Collection[str] = ()

    @property
    def members(self) -> tuple[str, ...]:
        return (*self.required, *self.optional)


_CONTACT_ROUTE = Route(
    required=("first_name", "last_name", "email"),
    optional=("company", "department"),
    writes=("companies", "departments", "contacts"),
)
WRITE_ROUTES = {
    "post_contact": _CONTACT_ROUTE,
    "put_contact": _CONTACT_ROUTE,
    "post_address": Route(
        required=("email",),
        optional=("address", "zip", "city", "state"),
        writes=("cities", "addresses"),
    ),
    "post_phone": Route(required=("email", "kind", "number"), writes=("phones",)),
    "post_company": Route(required=("name",), writes=("companies",)),
    "post_department": Route(required=("name",), writes=("departments",)),
    "post_state": Route(required=("code", "name"), writes=("states",)),
    "post_city": Route(required=("name", "state_code"), writes=("cities",)),
}
CONTACT_ROUTES = ("post_contact", "put_contact")
_ROUTES_REQUIRING_CONTACT = ("post_address", "post_phone")
_ROUTES_REQUIRING_STATE = ("post_address", "post_city")
_DEPENDENT_ROUTES = frozenset(_ROUTES_REQUIRING_CONTACT + _ROUTES_REQUIRING_STATE)

# HTTP status for each rejection reason, listed in the order in which the checks run.
REJECTION_STATUS = {
    "invalid_field": 422,
    "key_mismatch": 400,
    "unknown_contact": 404,
    "unknown_state": 400,
}


def matches_route(*routes: str) -> Column:
    """Return a predicate that is true for requests on any of the given routes."""
    return col("route").isin(*routes)


def deduplicate_requests(
    log: DataFrame, routes: Collection[str], *columns: str
) -> DataFrame:
    """Filter the log to the given routes and deduplicate by ``seq``."""
    return (
        log.filter(matches_route(*routes))
        .select(*(columns or log.columns))
        .dropDuplicates(["seq"])
    )


def validate_fields(
    requests: DataFrame, routes: Collection[str] = tuple(WRITE_ROUTES)
) -> DataFrame:
    """Parse and validate each body against its route's schema. Stateless, so it supports streaming.

    Adds the change record columns and ``bad_fields``, which holds the sorted names of the invalid
    fields, just ``body`` if the body is not a JSON object, or null if the request is valid.
    """
    fields = [
        f
        for f in _FIELD_RULES
        if any(f in WRITE_ROUTES[name].members for name in routes)
    ]
    raw_values = {"target_email": when(matches_route("put_contact"), strip("param"))}
    failures = {"param": matches_route("put_contact") & isnull("target_email")}
    for field in fields:
        column = "state" if field in _STATE_FIELDS else field
        is_declared = matches_route(
            *(name for name in routes if field in WRITE_ROUTES[name].members)
        )
        is_required = matches_route(
            *(name for name in routes if field in WRITE_ROUTES[name].required)
        )
        raw_value = (
            strip(member_string(field)) if _FIELD_RULES[field] else member_string(field)
        )
        raw_values[column] = when(is_declared, raw_value).otherwise(
            raw_values.get(column)
        )
        failures[field] = isnull(column) & (
            is_required | is_declared & member_is_not_null(field)
        )

    rules = {**_FIELD_RULES, "target_email": canonical_email}
    clean_values = {
        name: lit(None).cast("string")
        for name in _VALUE_COLUMNS
        if name not in raw_values
    }
    clean_values.update(
        {name: rules[name](col(name)) for name in raw_values if rules[name]}
    )

    # array_compact keeps this wide expression out of whole-stage code generation, where it would
    # make one method too large for the JIT compiler.
    failed_fields = array_compact(
        array(*(when(failures[name], name) for name in sorted(failures)))
    )
    bad_fields = when(
        is_object(), null_if_empty(array_join(failed_fields, ","))
    ).otherwise("body")
    validated = (
        parse_json_objects(requests, "body", fields)
        .withColumns(raw_values)
        .withColumns(clean_values)
        .select(*requests.columns, *_VALUE_COLUMNS, bad_fields.alias("bad_fields"))
    )
    return prevent_inlining(validated, "bad_fields")


def stateless_rejection_reason() -> Column:
    """Return a validated request's rejection reason regardless of table state, or null if none."""
    is_key_mismatch = col("target_email") != col("email")
    return when(isnotnull("bad_fields"), "invalid_field").when(
        is_key_mismatch, "key_mismatch"
    )


def _references_city() -> Column:
    is_address_with_city = (
        matches_route("post_address") & is_filled("city") & isnotnull("state")
    )
    return is_address_with_city | matches_route("post_city")


def prevalidate_requests(
    log: DataFrame, routes: Collection[str] = tuple(WRITE_ROUTES)
) -> DataFrame:
    """Deduplicate the requests on the given routes, run stateless validation and materialize them.

    The result has the columns of :func:`validate_fields`, ``seq`` copied to ``step``, and any
    rejection ``reason`` so far. Only requests that are or may yet be rejected keep their ``body``.
    """
    deduplicated = deduplicate_requests(
        log, routes, "seq", "received_at", "route", "param", "body"
    )
    validated = validate_fields(deduplicated, routes).withColumn(
        "reason", stateless_rejection_reason()
    )
    body = when(isnotnull("reason") | matches_route(*_DEPENDENT_ROUTES), col("body"))
    return materialize(
        validated.withColumns({"body": body, "step": col("seq")}), "requests"
    )


def compute_key_lifetimes(
    stored: DataFrame, writes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each natural key with its ``is_stored`` flag and its first write step (``born``).

    ``gone`` is the step at which the stored row is deleted, if ``stored`` has that column.
    """
    deletion_step = F.max("gone") if "gone" in stored.columns else lit(None)
    return (
        union_by_name([stored, writes.select(*keys, "step")])
        .groupBy(*keys)
        .agg(
            bool_or(isnull("step")).alias("is_stored"),
            deletion_step.alias("gone"),
            F.min("step").alias("born"),
        )
    )


def require_contact(requests: DataFrame, contact_lifetimes: DataFrame) -> DataFrame:
    """Reject requests whose contact is absent at their step, per :func:`compute_key_lifetimes`."""
    joined = join_skewed(requests, contact_lifetimes, ["email"], "left")
    return _reject_unknown(
        joined, matches_route(*_ROUTES_REQUIRING_CONTACT), "unknown_contact"
    )


def require_state(requests: DataFrame, state_lifetimes: DataFrame) -> DataFrame:
    """Reject requests whose state is absent at their step.

    ``state_lifetimes`` has one row per two-letter code, so it is small enough to broadcast.
    """
    joined = requests.join(broadcast(state_lifetimes), "state", "left")
    return _reject_unknown(joined, _references_city(), "unknown_state")


def _reject_unknown(
    joined: DataFrame, requires_reference: Column, reason: str
) -> DataFrame:
    step = col("step")
    is_still_stored = col("is_stored") & (isnull("gone") | (step < col("gone")))
    exists = coalesce(is_still_stored | (col("born") < step), lit(False))
    first_reason = coalesce("reason", when(requires_reference & ~exists, reason))
    return joined.withColumn("reason", first_reason).drop("is_stored", "gone", "born")


def evaluate_requests(
    log: DataFrame, directory: Directory, routes: Collection[str] = tuple(WRITE_ROUTES)
) -> DataFrame:
    """Accept or reject each request on the given routes, as if processed in ``seq`` order.

    The result has the columns of :func:`prevalidate_requests` plus ``status``. ``reason`` is null
    for accepted requests.
    """
    validated = prevalidate_requests(log, routes)
    if not _DEPENDENT_ROUTES.intersection(routes):
        return with_status(validated)

    dependent = validated.filter(matches_route(*_DEPENDENT_ROUTES))
    changes = build_request_changes(validated)
    if any(name in _ROUTES_REQUIRING_CONTACT for name in routes):
        emails = directory["contacts"].select("email")
        referenced_emails = join_skewed(emails, dependent, ["email"], "left_semi")
        dependent = require_contact(
            dependent,
            compute_key_lifetimes(referenced_emails, changes["contacts"], ["email"]),
        )
    if any(name in _ROUTES_REQUIRING_STATE for name in routes):
        state_codes = directory["states"].select(upper("code").alias("state"))
        dependent = require_state(
            dependent, compute_key_lifetimes(state_codes, changes["states"], ["state"])
        )
    independent = validated.filter(~matches_route(*_DEPENDENT_ROUTES))
    return with_status(union_by_name([independent, materialize(dependent, "requests")]))


def with_status(evaluated: DataFrame) -> DataFrame:
    """Add the HTTP ``status`` that corresponds to each request's ``reason``."""
    status = when(
        isnull("reason"), when(matches_route("put_contact"), 200).otherwise(201)
    )
    for reason, code in REJECTION_STATUS.items():
        status = status.when(col("reason") == reason, code)
    return evaluated.withColumn("status", status)


def filter_accepted(evaluated: DataFrame) -> DataFrame:
    """Return the accepted requests."""
    return evaluated.filter(isnull("reason"))


def filter_rejected(evaluated: DataFrame) -> DataFrame:
    """Return the rejected requests with their original payload and rejection details."""
    return evaluated.filter(isnotnull("reason")).select(
        "seq", "received_at", "route", "param", "body", "status", "reason", "bad_fields"
    )


def with_natural_keys(evaluated: DataFrame) -> DataFrame:
    """Copy ``name`` into ``company``, ``department`` or ``city``, depending on the route."""
    key_column_by_route = {
        "post_company": "company",
        "post_department": "department",
        "post_city": "city",
    }
    return evaluated.withColumns(
        {
            column: when(matches_route(route), col("name")).otherwise(col(column))
            for route, column in key_column_by_route.items()
        }
    )


def build_request_changes(
    evaluated: DataFrame, routes: Collection[str] = tuple(WRITE_ROUTES)
) -> Changes:
    """Build the changes to each table from the accepted requests.

    A request creates its company, department or city even if a later request overwrites it.
    """
    accepted = with_natural_keys(filter_accepted(evaluated)).withColumnRenamed(
        "received_at", "written_at"
    )

    def null_if_no_city(column: str) -> Column:
        return when(_references_city(), col(column)).alias(column)

    changes = {
        "states": accepted.filter(matches_route("post_state")).select(
            "state", "name", "step"
        ),
        "cities": accepted.filter(_references_city()).select("state", "city", "step"),
        "companies": accepted.select("company", "step").dropna(),
        "departments": accepted.select("department", "step").dropna(),
        "contacts": accepted.filter(matches_route(*CONTACT_ROUTES)).select(
            "email", *CONTACT_VALUES, "written_at", "step"
        ),
        "addresses": accepted.filter(matches_route("post_address")).select(
            "email",
            "address",
            "zip",
            null_if_no_city("city"),
            null_if_no_city("state"),
            "step",
        ),
        "phones": accepted.filter(matches_route("post_phone")).select(
            "email", "kind", "number", "step"
        ),
    }
    target_tables = {table for name in routes for table in WRITE_ROUTES[name].writes}
    return {name: changes[name] for name in TABLES if name in target_tables}
