"""Queries that validate and apply the logged write requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from contactloom.jobs import recovery, writes
from contactloom.jobs.publishing import add_step_columns
from contactloom.model import INPUT_SCHEMAS
from contactloom.operators.scratch import materialize
from contactloom.plans import listings, log_order, requests, views
from contactloom.plans.merge import Merge
from contactloom.plans.requests import CONTACT_ROUTES, WRITE_ROUTES
from contactloom.queries.trial import create_empty_tables, open_scratch_tables
from contactloom.sources.inputs import read_input
from contactloom.sources.snapshots import read_directory


def _read_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "api_requests")


def _apply_logged_requests(
    spark: SparkSession, data_dir: str, *routes: str
) -> writes.AppliedRequests:
    return writes.apply_requests(
        open_scratch_tables(spark, data_dir), _read_request_log(spark, data_dir), routes
    )


def _evaluate_logged_requests(
    spark: SparkSession, data_dir: str, *routes: str
) -> DataFrame:
    return requests.evaluate_requests(
        _read_request_log(spark, data_dir), read_directory(spark, data_dir), routes
    )


def _build_merge(
    spark: SparkSession, data_dir: str, routes: Sequence[str], *tables: str
) -> Merge:
    changes = requests.build_request_changes(
        _evaluate_logged_requests(spark, data_dir, *routes)
    )
    return Merge(
        read_directory(spark, data_dir), {name: changes[name] for name in tables}
    )


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each write request against its route's schema, and quarantine the invalid ones."""
    deduplicated = requests.deduplicate_requests(
        _read_request_log(spark, data_dir), WRITE_ROUTES
    )
    raw_if_invalid = when(isnotnull("bad_fields"), struct(*deduplicated.columns)).alias(
        "invalid"
    )
    validated = requests.validate_fields(deduplicated).select(
        "seq", "route", "bad_fields", raw_if_invalid
    )
    validated = materialize(validated, "checked-requests")
    invalid = validated.filter(isnotnull("bad_fields")).select(
        "invalid.*", "bad_fields"
    )
    create_empty_tables(spark).write({"invalid_requests": invalid}).publish()
    return validated.select(
        "seq", "route", isnull("bad_fields").alias("valid"), "bad_fields"
    )


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid write requests into one table of typed, cleaned change records."""
    request_log = _read_request_log(spark, data_dir)
    deduplicated = requests.deduplicate_requests(
        request_log, WRITE_ROUTES, "seq", "route", "param", "body"
    )
    valid = requests.validate_fields(deduplicated).filter(isnull("bad_fields"))
    return valid.select(*requests.RECORD_COLUMNS)


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of each write request, accounting for rows created by earlier requests."""
    return _evaluate_logged_requests(spark, data_dir, *WRITE_ROUTES).select(
        "seq", "route", "status", "reason"
    )


def request_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON response to each write request: the written row with its id, or the error."""
    evaluated = _evaluate_logged_requests(spark, data_dir, *WRITE_ROUTES)
    merge = Merge(
        read_directory(spark, data_dir), requests.build_request_changes(evaluated)
    )
    return log_order.build_write_responses(evaluated, merge)


def lookup_addresses_as_logged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve each address lookup as of its log position, reflecting all earlier writes."""
    lookups = requests.deduplicate_requests(
        _read_request_log(spark, data_dir), ["get_address"], "seq", "param"
    )
    evaluated = _evaluate_logged_requests(
        spark, data_dir, "post_address", "post_state", *CONTACT_ROUTES
    )
    changes = requests.build_request_changes(evaluated)
    return log_order.lookup_addresses_as_of(
        lookups, read_directory(spark, data_dir), changes
    )


def lookup_phones_as_logged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve each phone lookup as of its log position, reflecting all earlier writes."""
    lookups = requests.deduplicate_requests(
        _read_request_log(spark, data_dir), ["get_phones"], "seq", "param"
    )
    changes = requests.build_request_changes(
        _evaluate_logged_requests(spark, data_dir, "post_phone", *CONTACT_ROUTES)
    )
    return log_order.lookup_phones_as_of(
        lookups, read_directory(spark, data_dir), changes
    )


def list_contacts_as_logged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve each request for a page of contacts as of its log position."""
    request_log = _read_request_log(spark, data_dir)
    page_requests = requests.deduplicate_requests(
        request_log, ["list_contacts"], "seq", "page_limit", "page_offset"
    )
    return listings.list_contact_pages_as_of(
        page_requests, _build_merge(spark, data_dir, CONTACT_ROUTES, "contacts")
    )


def list_states_as_logged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve each request to list states as of its log position."""
    list_requests = requests.deduplicate_requests(
        _read_request_log(spark, data_dir), ["list_states"], "seq"
    )
    return listings.list_states_as_of(
        list_requests, _build_merge(spark, data_dir, ["post_state"], "states")
    )


def list_cities_as_logged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the newly visible cities for each list request, rejecting malformed state codes."""
    list_requests = requests.deduplicate_requests(
        _read_request_log(spark, data_dir), ["list_cities"], "seq", "param"
    )
    routes = ["post_city", "post_address", "post_state", *CONTACT_ROUTES]
    return listings.list_new_cities_as_of(
        list_requests, _build_merge(spark, data_dir, routes, "states", "cities")
    )


def apply_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all write requests, and return the resulting contacts with all of their phones."""
    return views.flatten_with_phone_text(
        _apply_logged_requests(spark, data_dir, *WRITE_ROUTES).snapshot.directory
    )


def upsert_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert or rename states, and return all states with the last request that wrote each."""
    published = _apply_logged_requests(spark, data_dir, "post_state").snapshot
    states = add_step_columns(published, "states", "added_in", "written_in")
    is_new = isnotnull("added_in")
    last_seq = col("written_in")
    return states.select(
        "state_id", "code", "name", is_new.alias("is_new"), last_seq.alias("last_seq")
    )


def upsert_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Get or create companies, and return the company id for each valid request."""
    responses = _apply_logged_requests(spark, data_dir, "post_company").answers(
        "companies"
    )
    return requests.filter_accepted(responses).select(
        "seq", "name", "created", "company_id"
    )


def upsert_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Get or create departments, and return the department id for each valid request."""
    responses = _apply_logged_requests(spark, data_dir, "post_department").answers(
        "departments"
    )
    return requests.filter_accepted(responses).select(
        "seq", "name", "created", "department_id"
    )


def upsert_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Get or create cities in existing states, and return the outcome of each valid request."""
    responses = _apply_logged_requests(spark, data_dir, "post_city").answers("cities")
    outcome = coalesce("reason", when(col("created"), "created").otherwise("existing"))
    return responses.filter(isnull("bad_fields")).select(
        "seq",
        "name",
        col("state").alias("state_code"),
        outcome.alias("outcome"),
        "city_id",
    )


def upsert_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert contacts, and return all contacts with their audit timestamps."""
    published = _apply_logged_requests(spark, data_dir, "post_contact").snapshot
    return views.build_people_view(published.directory, "created_at", "updated_at")


def update_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply PUT requests whose email parameter matches the body, and return every outcome."""
    responses = _apply_logged_requests(spark, data_dir, "put_contact").answers(
        "contacts"
    )
    outcome = coalesce("reason", when(col("created"), "inserted").otherwise("updated"))
    contact_columns = (
        when(isnull("reason"), col(name)).alias(name) for name in views.PERSON_COLUMNS
    )
    return responses.select("seq", outcome.alias("outcome"), *contact_columns)


def upsert_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert addresses of existing contacts, and return all with the last request that wrote each."""
    published = _apply_logged_requests(spark, data_dir, "post_address").snapshot
    addresses = add_step_columns(published, "addresses", "written_in")
    directory = published.directory.replacing({"addresses": addresses})
    return views.build_locations_view(directory, "written_in").withColumnRenamed(
        "written_in", "last_seq"
    )


def upsert_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert phones of existing contacts, and return all with the last request that wrote each."""
    published = _apply_logged_requests(spark, data_dir, "post_phone").snapshot
    return add_step_columns(published, "phones", "written_in").withColumnRenamed(
        "written_in", "last_seq"
    )


def merge_loads_and_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply loads and requests in time order, and return each contact with its last writer."""
    staged = read_input(spark, data_dir, "staged_rows")
    published, merge = writes.apply_in_time_order(
        open_scratch_tables(spark, data_dir), staged, _read_request_log(spark, data_dir)
    )
    write_stats = (
        merge.changes["contacts"]
        .groupBy("email")
        .agg(F.max("step")["writer"].alias("last_writer"), count("*").alias("writes"))
    )
    return (
        views.build_people_view(published.directory, "updated_at")
        .join(write_stats, "email", "left")
        .fillna({"last_writer": "stored", "writes": 0})
        .select("email", *views.CONTACT_VALUES, "last_writer", "updated_at", "writes")
    )


def replay_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay loads, files, requests and deletions in time order, and return the final contacts."""
    inputs = (read_input(spark, data_dir, name) for name in INPUT_SCHEMAS)
    directory = recovery.replay_history(
        open_scratch_tables(spark, data_dir), *inputs
    ).directory
    membership_counts = directory["memberships"].groupBy("contact_id").count()
    flat_contacts = views.flatten_with_phone_text(directory, "created_at", "updated_at")
    return flat_contacts.join(membership_counts, "contact_id", "left").select(
        *views.PERSON_COLUMNS,
        *views.LOCATION_COLUMNS,
        "phone_list",
        coalesce("count", lit(0)).alias("membership_count"),
        "created_at",
        "updated_at",
    )
