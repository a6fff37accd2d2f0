"""Export the directory for downstream systems. The output folder must not already exist."""

from pyspark.sql import DataFrame

from contactloom.model import Directory
from contactloom.plans import views
from contactloom.sources.csv_files import write_files
from contactloom.sources.json_lines import write_json_lines
from contactloom.sources.parquet_files import write_and_reopen


def export_json(directory: Directory, folder: str) -> None:
    """Write JSON Lines with one object per contact, using the client-facing schema."""
    write_json_lines(views.build_people_view(directory), folder)


def export_csv(directory: Directory, folder: str) -> None:
    """Write CSV files in the load input format, with one record per contact and department."""
    write_files(views.to_load_format(directory), folder)


def export_cards(directory: Directory, folder: str) -> DataFrame:
    """Write one nested Parquet record per contact, including all phones and memberships."""
    return write_and_reopen(views.build_contact_cards(directory), folder)
