"""Point-in-time results for list requests, each evaluated as of its position in the request log.

Requests never delete rows, so each row is visible from the request that inserted it onwards.
Running totals over the log express that visibility as integer ranges, which lets requests be
matched to rows with equi-joins instead of a cross join.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    row_number,
    upper,
    when,
)

from contactloom.functions.text import is_two_letters
from contactloom.operators.combine import join_skewed, union_by_name
from contactloom.operators.ordering import (
    expand_ranges,
    join_as_of,
    add_row_numbers,
    add_rank_at_arrival,
    add_running_totals,
)
from contactloom.operators.scratch import materialize
from contactloom.plans import views
from contactloom.plans.merge import Merge
from contactloom.plans.reads import explode_page_positions
from contactloom.plans.views import PERSON_COLUMNS

_ALL_STATES = "*"


def list_contact_pages_as_of(requests: DataFrame, merge: Merge) -> DataFrame:
    """Return one row per request and contact on its page, with values as of that request.

    A negative limit or offset gives status 500. Such requests and empty pages each produce a
    single row with null contact columns.
    """
    stored_ids = merge.stored["contacts"].select("contact_id")
    inserted_ids = _get_inserted_ids(merge, "contacts")
    timeline = union_by_name([requests, _with_flag(inserted_ids.select("seq"), "new")])
    request_totals = add_running_totals(timeline, ["seq"], {"created": "new"}).filter(
        isnull("new")
    )
    page_positions = explode_page_positions(
        request_totals, total=col("created") + stored_ids.count()
    )

    numbered_ids = add_row_numbers(
        stored_ids.union(inserted_ids.select("contact_id")), ["contact_id"], "position"
    )
    page_contacts = materialize(
        join_skewed(page_positions, numbered_ids, ["position"]).drop("position"),
        "pages",
    )
    writes = join_skewed(merge.changes["contacts"], merge.ids("contacts"), ["email"])
    versions = union_by_name(
        [writes.withColumnRenamed("step", "seq"), views.build_people_view(merge.stored)]
    )
    page_contact_ids = page_contacts.select("contact_id").distinct()
    versions = versions.select("seq", *PERSON_COLUMNS).join(
        page_contact_ids, "contact_id", "left_semi"
    )
    pages = join_as_of(page_contacts, versions, ["contact_id"], "seq", "then")

    status = when((col("page_limit") < 0) | (col("page_offset") < 0), 500).otherwise(
        200
    )
    return join_skewed(requests, pages, ["seq"], "left").select(
        "seq",
        status.alias("status"),
        "place",
        *(f"then.{name}" for name in PERSON_COLUMNS),
    )


def list_states_as_of(requests: DataFrame, merge: Merge) -> DataFrame:
    """Return one row per request and state visible to it, with the name as of that request."""
    inserted_states = _get_inserted_ids(merge, "states").withColumnRenamed(
        "state", "code"
    )
    timeline = union_by_name(
        [_with_flag(requests, "asks"), merge.stored["states"], inserted_states]
    )
    running_totals = add_running_totals(timeline, ["seq"], {"number": "asks"})
    states = running_totals.filter(isnull("asks")).select(
        "state_id", "code", "name", "number"
    )
    visible_states = expand_ranges(
        states, col("number") + 1, lit(requests.count()), "number"
    )
    request_states = visible_states.join(
        running_totals.filter("asks = 1").select("number", "seq"), "number"
    )

    renames = merge.changes["states"].withColumnRenamed("step", "seq")
    request_states = request_states.withColumn("state", upper("code"))
    with_latest_name = join_as_of(request_states, renames, ["state"], "seq", "last")
    position = row_number().over(Window.partitionBy("seq").orderBy("code")).cast("long")
    return with_latest_name.select(
        "seq",
        position.alias("place"),
        "state_id",
        "code",
        coalesce("last.name", "name").alias("name"),
        col("last.seq").alias("written_by"),
    )


def list_new_cities_as_of(requests: DataFrame, merge: Merge) -> DataFrame:
    """Return each request's result size and the cities no earlier request of its scope returned.

    A null ``param`` selects all cities and a two-letter code selects one state; anything else gives
    status 422. ``place`` is a city's position in the full result, ordered by state code and name.
    A request with no new cities produces a single row with null city columns.
    """
    state_code = when(is_two_letters("param"), upper("param"))
    scoped_requests = requests.select(
        "seq", state_code.when(isnull("param"), _ALL_STATES).alias("scope")
    )

    state_codes = union_by_name([merge.stored["states"], merge.added("states")]).select(
        "state_id", "code"
    )
    cities = (
        union_by_name(
            [
                merge.stored["cities"],
                merge.added("cities").withColumnRenamed("added_in", "seq"),
            ]
        )
        .join(broadcast(state_codes), "state_id")
        .withColumn("scope", explode(array(upper("code"), lit(_ALL_STATES))))
    )
    timeline = union_by_name(
        [_with_flag(scoped_requests.dropna(), "asks"), _with_flag(cities, "adds")]
    )
    total_columns = {"number": "asks", "listed": "adds"}
    running_totals = add_running_totals(
        timeline, ["seq", "city_id"], total_columns, ["scope"]
    )

    # A city is first returned by the next request in its scope after it was inserted.
    new_cities = running_totals.filter("adds = 1").withColumn(
        "number", col("number") + 1
    )
    new_cities = new_cities.withColumnsRenamed(
        {"code": "state_code", "seq": "created_by"}
    )
    request_keys = ["scope", "number"]
    city_columns = ["city_id", "name", "state_code", "created_by"]
    new_cities = new_cities.select(*request_keys, *city_columns)
    ranked_cities = add_rank_at_arrival(
        new_cities, ["scope"], ["state_code", "name"], "number", "place"
    )

    request_totals = running_totals.filter("asks = 1").select(
        "seq", *request_keys, "listed"
    )
    with_new_cities = join_skewed(ranked_cities, request_totals, request_keys)
    without_new_cities = request_totals.join(
        new_cities.select(*request_keys).distinct(), request_keys, "left_anti"
    )
    status = when(isnull("scope"), 422).otherwise(200).alias("status")
    responses = union_by_name(
        [with_new_cities, without_new_cities, scoped_requests.filter(isnull("scope"))]
    )
    return responses.select("seq", status, "listed", "place", *city_columns)


def _with_flag(df: DataFrame, flag_column: str) -> DataFrame:
    return df.withColumn(flag_column, lit(1))


def _get_inserted_ids(merge: Merge, table: str) -> DataFrame:
    return (
        merge.ids(table)
        .filter(isnotnull("added_in"))
        .withColumnRenamed("added_in", "seq")
    )
