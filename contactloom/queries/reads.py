"""Views, lookups, listings and exports of the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get_json_object

from contactloom.jobs import exports
from contactloom.model import FLAT_FIELDS
from contactloom.operators.scratch import new_scratch_path
from contactloom.plans import headcounts, reads, views
from contactloom.plans.requests import deduplicate_requests
from contactloom.sources.csv_files import scan_files
from contactloom.sources.inputs import read_input
from contactloom.sources.json_lines import read_json_lines
from contactloom.sources.snapshots import read_directory


def _read_requests(spark: SparkSession, data_dir: str, route: str) -> DataFrame:
    request_log = read_input(spark, data_dir, "api_requests")
    param_columns = (
        ("page_limit", "page_offset") if route == "list_contacts" else ("param",)
    )
    return deduplicate_requests(request_log, [route], "seq", *param_columns)


def contacts_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the flat view of contacts with company, primary department and location."""
    return views.register_flat_view(read_directory(spark, data_dir))


def lookup_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response to each logged contact lookup by email."""
    requests = _read_requests(spark, data_dir, "get_contact")
    return reads.lookup_contacts(requests, read_directory(spark, data_dir))


def lookup_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response to each logged address lookup by email."""
    requests = _read_requests(spark, data_dir, "get_address")
    return reads.lookup_addresses(requests, read_directory(spark, data_dir))


def lookup_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response to each logged phone lookup by email."""
    requests = _read_requests(spark, data_dir, "get_phones")
    return reads.lookup_phones(requests, read_directory(spark, data_dir))


def list_contact_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page of contacts for each logged list request."""
    requests = _read_requests(spark, data_dir, "list_contacts")
    return reads.paginate_contacts(requests, read_directory(spark, data_dir))


def list_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all states, numbered in code order."""
    return reads.list_states(read_directory(spark, data_dir))


def list_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cities, numbered in order of state code and name."""
    return reads.list_cities(read_directory(spark, data_dir))


def list_cities_in_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cities of each state in the logged requests, numbered in name order."""
    requests = _read_requests(spark, data_dir, "list_cities")
    return reads.list_cities_by_state(requests, read_directory(spark, data_dir))


def headcount_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up contact, company and reachability counts by city, by state and overall."""
    return headcounts.count_by_location(read_directory(spark, data_dir))


def department_headcounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count contacts per company and department, by primary assignment and by membership."""
    return headcounts.count_by_department(read_directory(spark, data_dir))


def contact_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one nested record per contact, and read the records back."""
    return exports.export_cards(
        read_directory(spark, data_dir), new_scratch_path(spark, "cards")
    )


def export_contacts_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the contacts as JSON Lines, and read the lines back."""
    output_dir = new_scratch_path(spark, "json")
    exports.export_json(read_directory(spark, data_dir), output_dir)
    contact_id = get_json_object("json_line", "$.contact_id").cast("long")
    return read_json_lines(spark, output_dir).select(
        contact_id.alias("contact_id"), "json_line"
    )


def export_contacts_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the directory as CSV files in the ingest format, and read the records back."""
    output_dir = new_scratch_path(spark, "csv")
    exports.export_csv(read_directory(spark, data_dir), output_dir)
    return scan_files(spark, output_dir).rows.select(*FLAT_FIELDS)
