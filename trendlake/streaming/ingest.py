"""Incrementally clean and stage new or modified raw files, and refresh the published tables.

Spark's file source never reprocesses a path it has seen, and it skips old, empty and hidden
files. The stream here therefore acts only as a trigger. In each micro-batch a task lists the
directory, and an anti join against the ingest log finds files with a new name, size or mtime.
"""

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when
from pyspark.sql.streaming import DataStreamWriter

from trendlake.operators.analytics import PUBLISH_INPUT_COLUMNS
from trendlake.operators.cleaning import DEFAULT_RULES, CleaningRules, clean_records
from trendlake.operators.relational import aliased_exprs
from trendlake.plans.cleaning import validate_and_report_files
from trendlake.plans.ledgers import SUMMARIES, TOP_LISTS, SummaryLedger, TopListLedger
from trendlake.plans.publishing import (
    WriteOutcome,
    ProcessedZone,
    PublishFailed,
    PublishReport,
    write_tables,
)
from trendlake.plans.zones import Zones
from trendlake.scratch import materialize, scoped_intermediates
from trendlake.session import map_concurrently
from trendlake.sources import raw_csv, storage
from trendlake.sources.csv_pieces import split_csv_files
from trendlake.sources.database import Database
from trendlake.sources.files import list_files
from trendlake.sources.staging import read_change_token, read_staging, replace_sources
from trendlake.sources.versioned import VersionedTable

_FILE_VERSION_COLUMNS = ["file_name", "size_bytes", "modified_at"]
_LOG_SCHEMA = "file_name string, size_bytes bigint, modified_at timestamp, verdict string, records bigint"


class FileIngest:
    """Watch a raw directory, stage accepted CSV files, and record every CSV file in the ingest log.

    A file replaces all rows previously staged under its name, even if it is rejected. It is logged
    last, so replaying a batch is idempotent. The log is stored in the staging zone and is reset
    when a full refresh rebuilds the zone.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        staging: str,
        reports_dir: str,
        rules: CleaningRules = DEFAULT_RULES,
    ):
        self._spark = spark
        self._folder = storage.resolve_uri(spark, folder)
        self._staging = storage.resolve_uri(spark, staging)
        self._reports = reports_dir
        self._rules = rules
        self._log = VersionedTable(
            spark, f"{self._staging}/_ingest_log", _LOG_SCHEMA, ["file_name"]
        )

    def writer(self) -> DataStreamWriter:
        """Build the stream writer. The caller must set a checkpoint location and a trigger."""
        for folder in (self._folder, self._staging):
            storage.make_folder(folder)
        trigger_stream = self._spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1
        )
        return trigger_stream.writeStream.foreachBatch(
            lambda batch_df, batch_id: self.catch_up()
        )

    def catch_up(self) -> None:
        """Ingest all new or changed files, however old their modification times are."""
        with scoped_intermediates():
            csv_files = raw_csv.filter_csv_files(list_files(self._spark, self._folder))
            self.ingest(
                materialize(
                    csv_files.join(self._log.read(), _FILE_VERSION_COLUMNS, "anti"),
                    "arrivals",
                )
            )

    def ingest(self, files: DataFrame) -> None:
        """Validate, stage and log the CSV files in a file set."""
        if raw_csv.filter_csv_files(files).isEmpty():
            return
        verdicts, accepted_chunks = validate_and_report_files(
            split_csv_files(files), f"{self._reports}/last_batch"
        )
        cleaned_df = clean_records(raw_csv.read_records(accepted_chunks), self._rules)
        self._stage(cleaned_df, verdicts.selectExpr("file_name AS source_file"))
        file_versions = files.unionByName(self._log.read().limit(0), True).select(
            *_FILE_VERSION_COLUMNS
        )
        self._log.upsert(verdicts.join(file_versions, "file_name"))

    def report(self) -> DataFrame:
        """Return the ingest log with each accepted file's current staged row and view totals."""
        staged_by_file = read_staging(self._spark, self._staging).groupBy(
            *aliased_exprs(file_name="source_file")
        )
        totals = staged_by_file.agg(
            *aliased_exprs(rows="count(*)", total_views="sum(views)")
        )
        rows_staged = when(
            col("verdict") == raw_csv.ACCEPTED, expr("coalesce(rows, 0)")
        )
        return (
            self._log.read()
            .join(totals, "file_name", "left")
            .withColumn("rows_staged", rows_staged)
            .selectExpr(
                "file_name",
                "verdict",
                "records AS rows_in",
                "rows_staged",
                "total_views",
            )
        )

    def _stage(self, cleaned_df: DataFrame, delivered_sources: DataFrame) -> None:
        replace_sources(cleaned_df, self._staging, delivered_sources)


class LiveRefresh(FileIngest):
    """A :class:`FileIngest` that also publishes the five tables after every micro-batch.

    The tables are derived from ledgers, which each batch updates incrementally with its own files.
    If another job or an interrupted batch modified staging, the ledgers are rebuilt from it.

    A failed table write doesn't stop the other tables or the stream, and is retried in the next
    batch. Write outcomes are saved to ``reports/last_publication.json``.
    """

    def __init__(
        self,
        spark: SparkSession,
        zones: Zones,
        database: Database | None = None,
        rules: CleaningRules = DEFAULT_RULES,
    ):
        super().__init__(spark, zones.raw_video, zones.staging, zones.reports, rules)
        self._zone = ProcessedZone(zones.processed)
        self._database = database
        ledgers_dir = f"{self._staging}/_ledgers"
        self._summaries = SummaryLedger(spark, f"{ledgers_dir}/summaries")
        self._lists = {
            name: TopListLedger(spark, f"{ledgers_dir}/{name}", name)
            for name in TOP_LISTS
        }
        self._progress_uri = f"{ledgers_dir}/progress.json"
        self._outcomes_uri = f"{zones.reports}/last_publication.json"

    def catch_up(self) -> None:
        super().catch_up()
        if not self._progress():
            staged_df = read_staging(self._spark, self._staging)
            ledgers = [self._summaries, *self._lists.values()]
            with scoped_intermediates():
                # Staging has one file per source, so materialize it to avoid a scan per table.
                staged_df = materialize(
                    staged_df.select(*PUBLISH_INPUT_COLUMNS, "source_file"), "staged"
                )
                map_concurrently(
                    self._spark, lambda ledger: ledger.start(staged_df), ledgers
                )
            self._record("in_ledgers")
        if self._progress() != "published":
            self._publish()

    def raise_if_unpublished(self) -> None:
        """Raise :class:`PublishFailed` if the most recent write of any table failed."""
        outcomes = storage.read_json_if_exists(self._outcomes_uri) or []
        report = PublishReport(None, [WriteOutcome(**outcome) for outcome in outcomes])
        if report.failures:
            raise PublishFailed(report)

    def _stage(self, cleaned_df: DataFrame, delivered_sources: DataFrame) -> None:
        if not self._progress():
            super()._stage(cleaned_df, delivered_sources)
            return
        cleaned_df = materialize(cleaned_df, "cleaned")
        super()._stage(cleaned_df, delivered_sources)
        load_staged = partial(read_staging, self._spark, self._staging)
        updates = [
            partial(ledger.apply, staged=load_staged) for ledger in self._lists.values()
        ]
        updates.append(self._summaries.apply)
        map_concurrently(
            self._spark, lambda update: update(cleaned_df, delivered_sources), updates
        )
        self._record("in_ledgers")

    def _publish(self) -> None:
        table_builders = {name: ledger.table for name, ledger in self._lists.items()}
        table_builders |= {
            name: partial(self._summaries.table, name) for name in SUMMARIES
        }
        try:
            report = write_tables(
                self._spark, table_builders, self._zone, self._database
            )
        except PublishFailed as exc:
            report = exc.report
        storage.write_json(
            self._outcomes_uri, [asdict(outcome) for outcome in report.outcomes]
        )
        if not report.failures:
            self._record("published")

    def _progress(self) -> str | None:
        """Return the last completed step, ``in_ledgers`` or ``published``.

        Return None if no progress is recorded or staging has changed since.
        """
        progress = storage.read_json_if_exists(self._progress_uri)
        is_current = progress and progress["staging"] == read_change_token(
            self._spark, self._staging
        )
        return progress["step"] if is_current else None

    def _record(self, step: str) -> None:
        progress = {
            "staging": read_change_token(self._spark, self._staging),
            "step": step,
        }
        storage.write_json(self._progress_uri, progress)
