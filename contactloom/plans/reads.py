"""Lookup and list queries, for either a single request or a DataFrame of requests."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    isnotnull,
    isnull,
    least,
    lit,
    upper,
    when,
)

from contactloom.functions.emails import normalize_email
from contactloom.functions.text import is_two_letters
from contactloom.model import Directory
from contactloom.operators.combine import join_skewed
from contactloom.operators.ordering import expand_ranges, add_row_numbers
from contactloom.operators.scratch import materialize
from contactloom.plans import views
from contactloom.plans.views import LOCATION_COLUMNS, PERSON_COLUMNS

DEFAULT_PAGE_SIZE = 20

# Pages whose offset + limit is within this threshold are served with a top-k query.
_TOP_K = 10_000


def _prune_to_contacts(directory: Directory, contacts: DataFrame) -> Directory:
    """Filter the directory to a small set of contacts, using broadcast joins to avoid shuffles."""

    def semi_join(table: str, keys_df: DataFrame, join_key: str) -> DataFrame:
        return directory[table].join(
            broadcast(keys_df.select(join_key)), join_key, "left_semi"
        )

    addresses = semi_join("addresses", contacts, "contact_id")
    return directory.replacing(
        {
            "contacts": contacts,
            "companies": semi_join("companies", contacts, "company_id"),
            "phones": semi_join("phones", contacts, "contact_id"),
            "addresses": addresses,
            "cities": semi_join("cities", addresses, "city_id"),
        }
    )


def _prune_to_email(directory: Directory, email: str) -> Directory:
    matches_email = col("email") == normalize_email(lit(email))
    return _prune_to_contacts(directory, directory["contacts"].filter(matches_email))


def get_contact(directory: Directory, email: str) -> DataFrame:
    """Return the contact with the given email, if any. The filter is pushed down to the scan."""
    return views.build_people_view(_prune_to_email(directory, email))


def get_address(directory: Directory, email: str) -> DataFrame:
    """Return the contact's address: all nulls if it has none, no rows if the contact is unknown."""
    return views.get_addresses_by_email(_prune_to_email(directory, email)).select(
        *LOCATION_COLUMNS
    )


def list_phones(directory: Directory, email: str) -> DataFrame:
    """Return the contact's phones, ordered by kind."""
    return (
        _prune_to_email(directory, email)["phones"]
        .select("kind", "number")
        .orderBy("kind")
    )


def list_contacts(
    directory: Directory, limit: int = DEFAULT_PAGE_SIZE, offset: int = 0
) -> DataFrame:
    """Return one page of contacts ordered by id, at any offset. Early pages use a top-k query."""
    if limit < 0 or offset < 0:
        raise ValueError("limit and offset must not be negative")
    contacts = directory["contacts"]
    if offset + limit <= _TOP_K:
        page = contacts.orderBy("contact_id").offset(offset).limit(limit)
        return views.build_people_view(_prune_to_contacts(directory, page)).orderBy(
            "contact_id"
        )
    request = contacts.sparkSession.range(1).toDF("seq")
    request = request.withColumns(
        {"page_limit": lit(limit), "page_offset": lit(offset)}
    )
    return (
        paginate_contacts(request, directory).orderBy("place").select(*PERSON_COLUMNS)
    )


def parse_requested_emails(requests: DataFrame) -> DataFrame:
    """Return each request's ``seq`` and normalized ``email``, which is null if malformed."""
    return requests.select("seq", normalize_email("param").alias("email"))


def lookup_status(match_column: str) -> Column:
    """Return the HTTP status of an ``email`` lookup. ``match_column`` is null if not found."""
    return (
        when(isnull("email"), 422)
        .when(isnull(match_column), 404)
        .otherwise(200)
        .alias("status")
    )


def lookup_contacts(requests: DataFrame, directory: Directory) -> DataFrame:
    """Look up the contact for each request (``seq``, ``param``).

    The status is 200 if the contact is found, 404 if it is unknown and 422 for a malformed email.
    """
    joined = parse_requested_emails(requests).join(
        directory["contacts"], "email", "left"
    )
    responses = views.with_employer(joined, directory).select(
        "seq", lookup_status("contact_id"), *PERSON_COLUMNS
    )
    return responses.withColumn("email", when(isnotnull("contact_id"), col("email")))


def lookup_addresses(requests: DataFrame, directory: Directory) -> DataFrame:
    """Look up the address for each request, with the same statuses as :func:`lookup_contacts`.

    A known contact without an address returns 200 with null address columns.
    """
    return (
        parse_requested_emails(requests)
        .join(directory["contacts"], "email", "left")
        .join(directory["addresses"], "contact_id", "left")
        .join(views.get_id_mapping(directory, "cities"), "city_id", "left")
        .select("seq", lookup_status("contact_id"), *LOCATION_COLUMNS)
    )


def lookup_phones(requests: DataFrame, directory: Directory) -> DataFrame:
    """Return one row per request and phone of the requested contact, ranked by kind (``place``)."""
    row_number = F.row_number().over(Window.partitionBy("seq").orderBy("kind"))
    return (
        parse_requested_emails(requests)
        .join(directory["contacts"], "email")
        .join(directory["phones"], "contact_id")
        .select("seq", row_number.alias("place"), "kind", "number")
    )


def paginate_contacts(requests: DataFrame, directory: Directory) -> DataFrame:
    """Return a page of contacts in id order per request (``seq``, ``page_limit``, ``page_offset``).

    Row numbers are assigned once, to the ids only, and every page is an equi-join on those numbers,
    so the cost of a page does not grow with its offset.
    """
    ids = add_row_numbers(
        directory["contacts"].select("contact_id"), ["contact_id"], "position"
    )
    page_ids = join_skewed(
        explode_page_positions(requests, lit(ids.count())), ids, ["position"]
    )
    page_rows = join_skewed(
        materialize(page_ids, "pages"), directory["contacts"], ["contact_id"]
    )
    return views.with_employer(page_rows, directory).select(
        "seq", "place", *PERSON_COLUMNS
    )


def explode_page_positions(requests: DataFrame, total: Column) -> DataFrame:
    """Explode each request into one row per item on its page.

    ``place`` is the 1-based index within the page, and ``position`` is the index within the full
    listing of ``total`` rows.
    """
    offset = col("page_offset")
    limit = col("page_limit")
    pages = (
        requests.fillna({"page_offset": 0, "page_limit": DEFAULT_PAGE_SIZE})
        .filter((offset >= 0) & (offset < total) & (limit > 0))
        .select("seq", offset, least(limit, total - offset).alias("size"))
    )
    exploded = expand_ranges(pages, lit(1), col("size"), "place")
    return exploded.select("seq", "place", (offset + col("place")).alias("position"))


def list_states(directory: Directory) -> DataFrame:
    """Return all states, ranked by code (``place``).

    The unpartitioned window is safe because there are few enough two-letter codes for one task.
    """
    row_number = F.row_number().over(Window.orderBy("code")).cast("long")
    return directory["states"].select(
        row_number.alias("place"), "state_id", "code", "name"
    )


def state_code(text: str) -> str:
    """Validate a two-letter state code and return it in uppercase."""
    if not (len(text) == 2 and text.isascii() and text.isalpha()):
        raise ValueError(f"a state code is two letters, not {text!r}")
    return text.upper()


def _cities(directory: Directory) -> DataFrame:
    return views.get_id_mapping(directory, "cities").toDF(
        "city_id", "name", "state_code"
    )


def list_cities(directory: Directory, state: str | None = None) -> DataFrame:
    """Return cities ranked by state code and name (``place``), optionally filtered by ``state``.

    The filter is case-insensitive. An unknown state returns no rows, while a value that is not two
    letters raises ValueError.
    """
    cities = _cities(directory)
    if state is not None:
        cities = cities.filter(upper("state_code") == state_code(state))
    return add_row_numbers(cities, ["state_code", "name"], "place").select(
        "place", *cities.columns
    )


def list_cities_by_state(requests: DataFrame, directory: Directory) -> DataFrame:
    """Return the cities of each state requested in ``param``, ranked by name within the state."""
    # Both broadcast tables are small: one row per two-letter code.
    request_counts = (
        requests.filter(is_two_letters("param"))
        .groupBy(upper("param").alias("asked"))
        .agg(count("*").alias("requests"))
    )
    cities = _cities(directory).join(
        broadcast(request_counts), upper("state_code") == col("asked")
    )
    numbered = add_row_numbers(cities, ["state_code", "name"], "position")
    start_positions = numbered.groupBy("state_code").agg(
        F.min("position").alias("start")
    )
    rank_in_state = col("position") - col("start") + 1
    return numbered.join(broadcast(start_positions), "state_code").select(
        "state_code", rank_in_state.alias("place"), "city_id", "name", "requests"
    )
