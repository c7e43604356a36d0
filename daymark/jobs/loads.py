"""Jobs that load fact tables enriched with calendar columns."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, coalesce, col, count, when, xxhash64

from daymark.functions import dates
from daymark.functions.holidays import is_business_day
from daymark.functions.money import sum_amounts
from daymark.operators.dimension import enrich
from daymark.operators.joins import join_lookup, get_shuffle_partitions
from daymark.reports.postings import (
    filter_to_calendar_range,
    left_out,
    drop_null_accounts,
    deduplicate_postings,
    aggregate_postings_by,
)
from daymark.sources.feeds import parse_entries
from daymark.sources.store import StoredTable
from daymark.sources.workspace import checkpoint
from daymark.spec import STANDARD_SPEC, CalendarSpec


def load_enriched(
    facts: DataFrame,
    date_col: str,
    calendar: DataFrame | CalendarSpec,
    columns: Sequence[str],
    target: StoredTable,
) -> None:
    """Overwrite ``target`` with the facts enriched with the selected calendar columns.

    Exact duplicates are dropped. Facts with no matching calendar row are kept.
    """
    target.replace(enrich(facts.distinct(), date_col, calendar, columns))


def ingest_feed(
    lines: DataFrame,
    entries: StoredTable,
    quarantine: StoredTable,
    spec: CalendarSpec = STANDARD_SPEC,
) -> DataFrame:
    """Load the latest valid line per ``entry_ref`` and quarantine rejected lines, overwriting both tables.

    Returns every line's ``status``: its error reason, ``superseded`` by a later line, or ``loaded``.
    """
    is_rejected = col("fault").isNotNull()
    # Checkpoint so that lines are parsed only once, keeping the raw text only for rejected lines.
    parsed_lines = checkpoint(
        parse_entries(lines, spec).withColumn(
            "raw_line", when(is_rejected, col("raw_line"))
        )
    )
    quarantine.replace(
        parsed_lines.filter(is_rejected).select(
            "line_id",
            "file_name",
            "line_format",
            "raw_line",
            col("fault").alias("status"),
        )
    )

    valid_lines = parsed_lines.filter(~is_rejected)
    duplicate_refs = (
        valid_lines.groupBy("entry_ref")
        .agg(F.max("line_id").alias("last_line"), count("*").alias("deliveries"))
        .filter(col("deliveries") > 1)
        .select("entry_ref", "last_line")
    )
    all_lines = join_lookup(valid_lines, duplicate_refs, ["entry_ref"]).unionByName(
        parsed_lines.filter(is_rejected), allowMissingColumns=True
    )
    status = coalesce(
        "fault",
        when(col("line_id") < col("last_line"), "superseded").otherwise("loaded"),
    )
    calendar_date = col("calendar_date")
    report = all_lines.select(
        "line_id",
        status.alias("status"),
        "entry_ref",
        calendar_date,
        dates.date_key(calendar_date).alias("date_key"),
        "amount",
    )
    entries.replace(report.filter(col("status") == "loaded").drop("status"))
    return report


class _Batch(NamedTuple):
    """Fingerprint of one year's postings, used to detect a replayed batch."""

    year: int
    postings: int
    first_received: str
    checksum: int

    @classmethod
    def all_in(cls, postings: DataFrame) -> list["_Batch"]:
        agg_exprs = (
            count("*"),
            F.min("received_at").cast("string"),
            bit_xor(xxhash64("posting_id")),
        )
        by_year = deduplicate_postings(postings, "batch", "received_at").groupBy(
            "batch"
        )
        return sorted(cls(*row) for row in by_year.agg(*agg_exprs).collect())

    def continues(self, previous: "_Batch") -> bool:
        return (
            self.postings > previous.postings
            and self.first_received <= previous.first_received
        )


class DailyTotals:
    """Daily totals per account, stored under ``path`` and updated incrementally from batches of postings.

    A batch is the postings received in one year. Duplicates of a posting share their ``received_at``, so they
    always land in the same batch. Postings with no account or calendar day are quarantined in ``left_out``.
    """

    _KEY = ("account_id", "calendar_date")
    _SCHEMA = """
        account_id bigint, calendar_date date, date_key int, is_business_day boolean, posting_count bigint,
        amount decimal(24,2), first_batch int, last_batch int"""

    def __init__(
        self, spark: SparkSession, path: str, spec: CalendarSpec = STANDARD_SPEC
    ) -> None:
        self.totals = StoredTable(
            spark, f"{path}/totals", self._SCHEMA, "year(calendar_date)"
        )
        self.left_out = StoredTable(spark, f"{path}/left_out", partition_by="batch")
        self._additions = StoredTable(spark, f"{path}/additions", partition_by="batch")
        self._spec = spec

    @property
    def applied_batches(self) -> list[int]:
        """The batches included in the totals. The list is committed with the totals, so they are always consistent."""
        return sorted(self._applied())

    def _applied(self) -> dict[int, _Batch]:
        return {fields[0]: _Batch(*fields) for fields in self.totals.progress or []}

    def apply(self, postings: DataFrame) -> list[int]:
        """Merge new or extended batches, oldest first, and return their years. Each batch must be passed in full.

        All pending batches are aggregated in a single pass. A new batch rewrites only the year partitions it
        affects; if an applied batch has gained postings, the totals are recomputed from all per-batch aggregates.
        Any other change to an applied batch raises a ``ValueError`` before anything is written.
        """
        postings, applied = (
            postings.withColumn("batch", F.year(dates.as_date("received_at"))),
            self._applied(),
        )
        pending_batches = [
            batch
            for batch in _Batch.all_in(postings)
            if batch != applied.get(batch.year)
        ]
        changed_batches = {
            batch.year: batch for batch in pending_batches if batch.year in applied
        }
        if incomplete_years := [
            year
            for year, batch in changed_batches.items()
            if not batch.continues(applied[year])
        ]:
            raise ValueError(
                f"The batches {incomplete_years} lack postings that were applied before; pass them whole"
            )
        if not (pending_years := [batch.year for batch in pending_batches]):
            return []
        pending_postings = postings.filter(col("batch").isin(pending_years))
        self.left_out.replace_partitions(
            pending_years,
            left_out(pending_postings, self._spec, needs_account=True).distinct(),
        )
        self._additions.replace_partitions(
            pending_years,
            aggregate_postings_by(
                filter_to_calendar_range(
                    drop_null_accounts(pending_postings), self._spec
                ),
                "batch",
                *self._KEY,
            ),
        )

        if changed_batches:
            applied |= changed_batches
            recomputed_totals = self._added_up(
                self.totals.read([]), self._additions.read(applied)
            )
            self.totals.replace(recomputed_totals, progress=list(applied.values()))
        for batch in pending_batches:
            if batch.year not in changed_batches:
                applied[batch.year], batch_totals = batch, self._additions.read(
                    [batch.year]
                )
                partitions = self.totals.partitions_of(batch_totals)
                merged_totals = self._added_up(
                    self.totals.read(partitions), batch_totals
                )
                self.totals.replace_partitions(
                    partitions, merged_totals, progress=list(applied.values())
                )
        return pending_years

    def _added_up(self, stored_totals: DataFrame, batch_totals: DataFrame) -> DataFrame:
        """Merge the totals. Both are pre-aggregated, so one range shuffle suffices and yields few, evenly sized files."""
        calendar_date = col("calendar_date")
        batch = col("batch")
        calendar_columns = {
            "date_key": dates.date_key(calendar_date),
            "is_business_day": is_business_day(calendar_date, self._spec.holidays),
        }
        batch_totals = batch_totals.withColumns(
            {"first_batch": batch, "last_batch": batch}
        )
        return (
            stored_totals.unionByName(batch_totals, allowMissingColumns=True)
            .repartitionByRange(
                get_shuffle_partitions(stored_totals.sparkSession),
                calendar_date,
                "account_id",
            )
            .withColumns(calendar_columns)
            .groupBy(*self._KEY, "date_key", "is_business_day")
            .agg(
                F.sum("posting_count").alias("posting_count"),
                sum_amounts("amount").alias("amount"),
                F.min("first_batch").alias("first_batch"),
                F.max("last_batch").alias("last_batch"),
            )
        )
