"""Compute the responses clients would have received if their requests had run serially.

A lookup sees exactly the writes logged before it. Results come from as-of joins on ``seq``, which
distribute even a single email's history across many tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from contactloom.functions.json_text import to_json_object
from contactloom.model import Directory
from contactloom.operators.combine import join_skewed, union_by_name
from contactloom.operators.ordering import expand_ranges, join_as_of, add_running_totals
from contactloom.plans import views
from contactloom.plans.merge import Changes, Merge
from contactloom.plans.reads import parse_requested_emails, lookup_status
from contactloom.plans.requests import (
    CONTACT_ROUTES,
    filter_accepted,
    matches_route,
    with_natural_keys,
)
from contactloom.plans.views import (
    CONTACT_VALUES,
    LOCATION_COLUMNS,
    NATURAL_KEYS,
    PERSON_COLUMNS,
)

# For each table with ids: the routes that respond with one of its rows, and the response fields.
_RESPONSE_SPECS = {
    "states": (["post_state"], ["state_id", "state AS code", "name"]),
    "cities": (["post_city"], ["city_id", "name", "state AS state_code"]),
    "companies": (["post_company"], ["company_id", "name"]),
    "departments": (["post_department"], ["department_id", "name"]),
    "contacts": (CONTACT_ROUTES, PERSON_COLUMNS),
}


def build_write_responses(validated_requests: DataFrame, merge: Merge) -> DataFrame:
    """Return the ``status`` and JSON ``response`` of each write request.

    The response is the written row with its id, ``{"ok":true}`` for an address or a phone, or the
    error details for a rejected request.
    """
    accepted = with_natural_keys(filter_accepted(validated_requests))
    response_sources = [
        (validated_requests.filter(isnotnull("reason")), ["reason", "bad_fields"]),
        (accepted.filter(matches_route("post_address", "post_phone")), ["true AS ok"]),
    ]
    for table, (routes, fields) in _RESPONSE_SPECS.items():
        writes = accepted.filter(matches_route(*routes)).join(
            merge.ids(table), NATURAL_KEYS[table]
        )
        response_sources.append((writes, fields))

    def build_response(fields: Sequence[str]) -> Column:
        return to_json_object(struct(*map(expr, fields))).alias("response")

    return union_by_name(
        df.select("seq", "route", "status", build_response(exprs))
        for df, exprs in response_sources
    )


def _filter_to_requested_emails(versions: DataFrame, requests: DataFrame) -> DataFrame:
    return join_skewed(
        versions, requests.select("email").distinct(), ["email"], "left_semi"
    )


def _join_as_of(
    lookups: DataFrame, versions: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Join each lookup to the latest earlier version for its email. Stored rows have null ``seq``."""
    requests = parse_requested_emails(lookups)
    return join_as_of(
        requests,
        _filter_to_requested_emails(versions, requests),
        ["email"],
        "seq",
        "found",
    ).select(
        "seq",
        lookup_status("found"),
        col("found.seq").alias("written_by"),
        *(f"found.{name}" for name in columns),
    )


def lookup_contacts_as_of(
    lookups: DataFrame, directory: Directory, writes: DataFrame
) -> DataFrame:
    """Resolve contact lookups against the stored contacts and the ``writes``, ordered by ``seq``."""
    columns = ("email", *CONTACT_VALUES)
    versions = union_by_name([writes, views.build_people_view(directory)]).select(
        "seq", *columns
    )
    return _join_as_of(lookups, versions, columns)


def lookup_addresses_as_of(
    lookups: DataFrame, directory: Directory, changes: Changes
) -> DataFrame:
    """Resolve address lookups. A newly inserted contact starts with an all-null address."""
    stored_addresses = views.get_addresses_by_email(directory)
    new_contacts = changes["contacts"].groupBy("email").agg(F.min("step").alias("step"))
    new_contacts = new_contacts.join(directory["contacts"], "email", "left_anti")
    versions = union_by_name(
        [changes["addresses"], new_contacts, stored_addresses]
    ).withColumnRenamed("step", "seq")
    return _join_as_of(
        lookups, versions.select("email", "seq", *LOCATION_COLUMNS), LOCATION_COLUMNS
    )


def lookup_phones_as_of(
    lookups: DataFrame, directory: Directory, changes: Changes
) -> DataFrame:
    """Return one row per lookup and phone that the contact had as of that lookup."""
    requests = parse_requested_emails(lookups)
    stored_phones = views.get_phones_by_email(directory).drop("contact_id")
    versions = _filter_to_requested_emails(
        union_by_name(
            [changes["phones"].withColumnRenamed("step", "seq"), stored_phones]
        ),
        requests,
    )

    # Number each contact's phone kinds by first appearance; a lookup sees those that precede it.
    first_seq = when(~bool_or(isnull("seq")), F.min("seq")).alias("seq")
    kinds = versions.groupBy("email", "kind").agg(first_seq, lit(1).alias("is_kind"))
    running_totals = add_running_totals(
        union_by_name([requests, kinds]), ["seq", "kind"], {"nth": "is_kind"}, ["email"]
    )
    lookups = running_totals.filter(isnull("is_kind")).select("seq", "email", "nth")
    lookups_by_kind = join_skewed(
        expand_ranges(lookups, lit(1), col("nth"), "nth"),
        running_totals.filter("is_kind = 1").select("email", "nth", "kind"),
        ["email", "nth"],
    )
    results = join_as_of(lookups_by_kind, versions, ["email", "kind"], "seq", "found")
    return results.select(
        "seq", "kind", "found.number", col("found.seq").alias("written_by")
    )
