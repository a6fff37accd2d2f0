"""Transform staged batches into table changes.

A batch is rejected entirely if any of its survivors (the rows left after deduplication) has a null
first or last name. This check is independent of other batches and of the stored tables, so all
batches are validated in one pass.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    get,
    isnotnull,
    isnull,
    lit,
    max_by,
    trim,
    when,
)

from contactloom.functions.emails import email_key
from contactloom.functions.text import (
    is_filled,
    is_two_letters,
    concat_matching_names,
    null_if_empty,
)
from contactloom.model import PHONE_KINDS, TABLES, Directory
from contactloom.operators.combine import join_skewed, union_by_name
from contactloom.operators.ordering import add_running_totals
from contactloom.operators.scratch import materialize
from contactloom.operators.upsert import find_new_keys
from contactloom.plans.merge import Changes
from contactloom.plans.survivors import find_hot_email_hashes, pick_survivors
from contactloom.plans.views import CONTACT_VALUES, LOCATION_COLUMNS
from contactloom.sources.csv_files import CsvScan

# Exit code of a single-file load, keyed by verdict.
EXIT_CODES = {
    "ok": 0,
    "unclosed_quote": 1,
    "field_count": 1,
    "missing": 2,
    "null_name": 3,
}
REJECTION_VERDICTS = [verdict for verdict, code in EXIT_CODES.items() if code]


@dataclass(frozen=True)
class Load:
    """Deduplicated staged rows, with aggregated row counts and one summary row per batch.

    ``tally`` counts the ``rows`` per batch, raw email and raw department. ``batches`` has
    ``batch_no``; ``status`` (``loaded`` or ``refused``); the rejection ``reason``; the batch's
    latest ``loaded_at``; and the row counts ``staged``, ``without_email``, ``survivors`` and
    ``losers``.
    """

    tally: DataFrame
    survivors: DataFrame
    batches: DataFrame

    def only(self, batch_condition: Column) -> "Load":
        """Filter the load to the batches whose ``batch_no`` satisfies the condition."""
        dfs = (self.tally, self.survivors, self.batches)
        return Load(*(df.filter(batch_condition) for df in dfs))

    def changes(
        self, tables: Iterable[str] = TABLES, step: Column | None = None
    ) -> Changes:
        """Build the changes that the accepted batches write to the given tables.

        Departments and memberships come from all staged rows; other tables use only survivors.
        ``step`` defaults to ``batch_no`` and may be an expression over that and ``written_at``.
        """
        contacts = self.written_contacts(step)
        department_rows = (
            self._accepted(self.tally, step)
            .withColumns(
                {"email_key": email_key("email"), "department": trim("department")}
            )
            .filter(col("department") != "")
        )
        phones = contacts.withColumnsRenamed(PHONE_KINDS).unpivot(
            ["email", "step"], list(PHONE_KINDS.values()), "kind", "number"
        )
        changes = {
            "states": contacts.filter(is_two_letters("code")).selectExpr(
                "code AS state", "step"
            ),
            "cities": contacts.select("state", "city", "step").dropna(),
            "companies": contacts.select("company", "step").dropna(),
            "departments": department_rows.select("department", "step"),
            "contacts": contacts.select("email", *CONTACT_VALUES, "written_at", "step"),
            "addresses": contacts.select("email", *LOCATION_COLUMNS, "step"),
            "phones": phones.filter(col("number") != ""),
            "memberships": department_rows.filter(col("email_key") != "").select(
                "email_key", "department", "step"
            ),
        }
        return {name: changes[name] for name in tables}

    def written_contacts(self, step: Column | None = None) -> DataFrame:
        """Return the survivors of accepted batches, normalized to match the flat view.

        City and state are kept only if the city is non-empty and the state is well-formed.
        ``code`` holds the input state regardless.
        """
        has_valid_location = is_filled("city") & is_two_letters("state")
        return self._accepted(self.survivors, step).select(
            "step",
            "written_at",
            "email",
            "first_name",
            "last_name",
            null_if_empty("company_name").alias("company"),
            "department",
            null_if_empty("address").alias("address"),
            null_if_empty("zip").alias("zip"),
            when(has_valid_location, col("city")).alias("city"),
            when(has_valid_location, col("state")).alias("state"),
            col("state").alias("code"),
            *PHONE_KINDS,
        )

    def _accepted(self, df: DataFrame, step: Column | None) -> DataFrame:
        loaded_batches = self.batches.filter(col("status") == "loaded")
        batch_timestamps = loaded_batches.select(
            "batch_no", col("loaded_at").alias("written_at")
        )
        accepted_rows = join_skewed(df, batch_timestamps, ["batch_no"])
        return accepted_rows.withColumn(
            "step", col("batch_no") if step is None else step
        )


def prepare_load(staged: DataFrame, declared_batches: DataFrame | None = None) -> Load:
    """Deduplicate the staged rows and accept or reject each batch.

    The input is scanned twice, plus once more if any emails are hot keys.
    ``declared_batches`` has the ``batch_no``, ``loaded_at`` and ``problem`` of batches that may
    have no rows because they were empty or unreadable.
    """
    counts = staged.groupBy("batch_no", "email", "department").agg(
        count("*").alias("rows"), F.max("loaded_at").alias("loaded_at")
    )
    counts = materialize(counts, "tally")
    row_count = counts.agg(F.sum("rows")).first()[0] or 0
    survivors = pick_survivors(
        staged, crowded=find_hot_email_hashes(counts), row_count=row_count
    )
    survivors = materialize(survivors.drop("email_key", "dept_count"), "survivors")

    null_name_reason = when(isnull("first_name") | isnull("last_name"), "null_name")
    dfs = [
        counts,
        survivors.select("batch_no", "source_rows", null_name_reason.alias("problem")),
    ]
    staged_count, with_email_count = (
        coalesce(F.sum(name), lit(0)) for name in ("rows", "source_rows")
    )
    batches = (
        union_by_name(dfs if declared_batches is None else [*dfs, declared_batches])
        .groupBy("batch_no")
        .agg(
            # Encode the reason as an index, because aggregating a string would sort all rows.
            F.max(array_position(lit(REJECTION_VERDICTS), col("problem"))).alias(
                "reason"
            ),
            F.max("loaded_at").alias("loaded_at"),
            staged_count.alias("staged"),
            (staged_count - with_email_count).alias("without_email"),
            count("source_rows").alias("survivors"),
            (with_email_count - count("source_rows")).alias("losers"),
        )
        .withColumn(
            "reason", get(lit(REJECTION_VERDICTS), col("reason").cast("int") - 1)
        )
    )
    status = when(isnull("reason"), "loaded").otherwise("refused").alias("status")
    batches = batches.select("batch_no", status, *batches.columns[1:])
    return Load(counts, survivors, materialize(batches, "batches"))


def summarize_batches(batches: DataFrame) -> Row:
    """Count staged rows and rejected batches, and get the last accepted batch and rejection reason.

    ``last_batch`` and ``last_refusal`` are null if no batch was accepted or rejected, respectively.
    """
    is_rejected = isnotnull("reason")
    return batches.agg(
        coalesce(F.sum("staged"), lit(0)).alias("staged_rows"),
        count_if(is_rejected).alias("refused_batches"),
        F.max(when(~is_rejected, col("batch_no"))).alias("last_batch"),
        max_by("reason", when(is_rejected, col("batch_no"))).alias("last_refusal"),
    ).first()


def prepare_file_load(scan: CsvScan) -> Load:
    """Prepare a load with one batch per scanned file, including empty and malformed files."""
    declared_batches = scan.files.selectExpr(
        "file_id AS batch_no", "received_at AS loaded_at", "problem"
    )
    return prepare_load(scan.as_batches(), declared_batches)


def file_verdicts(files: DataFrame, load: Load) -> DataFrame:
    """Return each file's ``verdict`` (``ok`` or a rejection reason), ``records`` and ``survivors``."""
    return files.join(
        load.batches.withColumnRenamed("batch_no", "file_id"), "file_id"
    ).select(
        "file_id",
        "file_name",
        coalesce("reason", lit("ok")).alias("verdict"),
        "records",
        when(isnull("problem"), col("survivors")).alias("survivors"),
    )


def get_file_outcomes(
    verdicts: DataFrame, insert_file_ids: DataFrame, initial_contact_count: int
) -> DataFrame:
    """Return each file's exit code, with running totals of contacts and rejected files after it.

    ``insert_file_ids`` has one row per new contact, holding the id of the file that inserted it.
    """
    insert_counts = insert_file_ids.toDF("file_id").groupBy("file_id").count()
    exit_code_map = create_map(
        *(lit(item) for pair in EXIT_CODES.items() for item in pair)
    )
    files = verdicts.join(insert_counts, "file_id", "left").withColumns(
        {
            "exit_code": exit_code_map[col("verdict")],
            "refused": (col("verdict") != "ok").cast("int"),
        }
    )
    running_totals = add_running_totals(
        files, ["file_id"], {"inserted": "count", "refused_so_far": "refused"}
    )
    return running_totals.select(
        "file_id",
        "file_name",
        "verdict",
        "exit_code",
        col("records").alias("staged"),
        (col("inserted") + initial_contact_count).alias("contacts_after"),
        "refused_so_far",
    )


def get_quarantine_rules() -> dict[str, Column]:
    """Return the conditions that prevent a staged row from becoming a contact, keyed by reason."""
    return {
        "null_first_name": isnull("first_name"),
        "null_last_name": isnull("last_name"),
        "blank_email": ~is_filled(trim("email")),
    }


def split_invalid_rows(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split staged rows into valid and invalid rows, adding only a ``reason`` to the invalid ones."""
    flagged = staged.withColumn("reason", concat_matching_names(get_quarantine_rules()))
    return flagged.filter(isnull("reason")).drop("reason"), flagged.filter(
        isnotnull("reason")
    )


def compute_batch_stats(load: Load, directory: Directory) -> DataFrame:
    """Return each batch's row counts, plus ``inserted``, ``updated`` and ``contacts_after``."""
    contacts = directory["contacts"]
    insert_counts = (
        find_new_keys(contacts, load.written_contacts(), ["email"])
        .groupBy(col("added_in").alias("batch_no"))
        .agg(count("*").alias("inserted"))
    )
    is_loaded = col("status") == "loaded"
    batch_counts = load.batches.drop("loaded_at", "reason")
    batch_stats = batch_counts.join(insert_counts, "batch_no", "left").fillna(0)
    return batch_stats.withColumns(
        {
            "updated": when(is_loaded, col("survivors") - col("inserted")).otherwise(0),
            "contacts_after": contacts.count()
            + F.sum("inserted").over(Window.orderBy("batch_no")),
        }
    )
