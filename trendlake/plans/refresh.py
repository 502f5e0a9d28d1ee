"""Full refresh of an environment: land, clean, publish."""

import threading
from collections.abc import Callable
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from trendlake.operators.analytics import PUBLISH_INPUT_COLUMNS, PUBLISHED_TABLES
from trendlake.operators.cleaning import DEFAULT_RULES, CleaningRules
from trendlake.operators.relational import fingerprint
from trendlake.plans import landing
from trendlake.plans.cleaning import clean_files
from trendlake.plans.publishing import WriteOutcome, ProcessedZone, publish
from trendlake.plans.zones import Zones
from trendlake.scratch import materialize
from trendlake.sources import storage
from trendlake.sources.csv_pieces import split_csv_files
from trendlake.sources.database import Database
from trendlake.sources.files import list_files, check_no_input_overwrite
from trendlake.sources.staging import read_staging
from trendlake.sources.tables import save_and_load

STAGES = ("land", "clean", "publish")
FINISHED = "finished"
_TINY_FILE_ROWS = 5_000


class StageNotReady(RuntimeError):
    """Raised when a stage is started before its upstream stage has finished."""


@dataclass
class Refresh:
    """Runs the three stages of a full refresh and persists their progress.

    Progress is stored in ``reports/status.json``. A stage is marked ``started`` before it modifies
    its zone, which also invalidates downstream stages, and ``finished`` only once all its output
    is written. Partial output is therefore never treated as complete, even after a crash.

    Attributes:
        database: optional sink to publish to in addition to the processed zone.
        side_by_side: whether the five tables are published concurrently.
        on_progress: called with the name of each stage and table once its completion is recorded.
        staging_format: ``parquet`` or ``csv``.
    """

    spark: SparkSession
    zones: Zones
    database: Database | None = None
    rules: CleaningRules = DEFAULT_RULES
    side_by_side: bool = True
    on_progress: Callable[[str], None] = lambda step: None
    staging_format: str = "parquet"
    _lock: threading.Lock = field(
        default_factory=threading.Lock, init=False, repr=False
    )

    def run(self, deliveries_df: DataFrame, resume: bool = False) -> dict[str, Any]:
        """Run the stages in order and return :meth:`status`.

        With ``resume``, stages and tables completed by a previous run are skipped, provided
        that it had the same input deliveries. Otherwise the refresh starts from scratch.
        """
        landed_fingerprint = self.status().get("land", {}).get("deliveries")
        if not (
            resume
            and landed_fingerprint
            and landed_fingerprint == fingerprint(deliveries_df)
        ):
            self.land(deliveries_df)
        if not self.has_finished("clean"):
            self.clean(landing.landed_files(self.spark, self.zones.raw, "video"))
        if not self.has_finished("publish"):
            self.publish(resume=True)
        return self.status()

    def land(self, deliveries_df: DataFrame) -> None:
        """Overwrite the raw zone from either ZIP archives or individual files."""
        zones = self.zones
        check_no_input_overwrite(
            deliveries_df, zones.raw, zones.staging, zones.processed, zones.reports
        )
        land_fn = (
            landing.land_archives
            if "archive_id" in deliveries_df.columns
            else landing.land_files
        )

        def run_landing() -> dict[str, Any]:
            manifest_df = land_fn(deliveries_df, zones.raw, replace_zone=True)
            manifest_df = save_and_load(
                manifest_df, f"{zones.reports}/landing_manifest"
            )
            folder_summaries = [
                row.asDict()
                for row in landing.summarize_manifest(manifest_df).collect()
            ]
            return {
                "deliveries": fingerprint(deliveries_df),
                "folders": folder_summaries,
            }

        self._run_stage("land", run_landing)

    def clean(self, files_df: DataFrame | None = None) -> None:
        """Overwrite the staging zone with the cleaned rows from the raw video folder.

        Pass ``files_df`` to skip listing the folder.
        """
        self._require_input("clean", self.zones.raw_video)
        if files_df is None:
            files_df = list_files(self.spark, self.zones.raw_video)

        def run_cleaning() -> dict[str, Any]:
            chunks = split_csv_files(files_df)
            staging_path = self.zones.staging
            reports_path = self.zones.reports
            counts_df = clean_files(
                chunks, staging_path, reports_path, self.rules, self.staging_format
            )
            total_exprs = [
                f"coalesce(sum({name}), 0) AS {name}"
                for name in ("rows_in", "rows_out")
            ]
            return (
                counts_df.selectExpr("count(*) AS accepted_files", *total_exprs)
                .first()
                .asDict()
            )

        self._run_stage("clean", run_cleaning, staging_format=self.staging_format)

    def publish(self, resume: bool = False) -> None:
        """Overwrite the five tables. With ``resume``, skip those already published."""
        self._require_input("publish", self.zones.staging)
        previous_outcomes = (
            self.status().get("publish", {}).get("tables", {}) if resume else {}
        )
        table_outcomes = {
            table: outcomes
            for table, outcomes in previous_outcomes.items()
            if all(outcome["status"] == "written" for outcome in outcomes)
        }

        def record_outcomes(outcomes: list[WriteOutcome]) -> None:
            with self._lock:
                table_outcomes[outcomes[0].table_name] = [
                    asdict(outcome) for outcome in outcomes
                ]
                self._record("publish", "started", tables=table_outcomes)
            self.on_progress(outcomes[0].table_name)

        def run_publishing() -> dict[str, Any]:
            report = publish(
                self._staged_rows(),
                ProcessedZone(self.zones.processed),
                self.database,
                tables=[
                    table for table in PUBLISHED_TABLES if table not in table_outcomes
                ],
                side_by_side=self.side_by_side,
                on_table=record_outcomes,
            )
            return {"staged_rows": report.staged_rows}

        self._run_stage("publish", run_publishing, tables=table_outcomes)

    def status(self) -> dict[str, Any]:
        """Return the ``status`` and run details of each stage that has started."""
        return storage.read_json_if_exists(self._record_uri) or {}

    def has_finished(self, stage: str) -> bool:
        return self.status().get(stage, {}).get("status") == FINISHED

    def format_in_staging(self) -> str:
        """Return the output format of the last clean stage, defaulting to ``staging_format``."""
        return self.status().get("clean", {}).get("staging_format", self.staging_format)

    @property
    def _record_uri(self) -> str:
        return f"{self.zones.reports}/status.json"

    def _staged_rows(self) -> DataFrame:
        """Read staging, materializing CSV or small files because they are expensive to rescan."""
        clean_status = self.status().get("clean")
        file_format = self.format_in_staging()
        staged_df = read_staging(self.spark, self.zones.staging, file_format).select(
            *PUBLISH_INPUT_COLUMNS
        )
        has_small_files = (
            clean_status
            and clean_status["rows_out"]
            < clean_status["accepted_files"] * _TINY_FILE_ROWS
        )
        return (
            materialize(staged_df, "staged-counts")
            if has_small_files or file_format == "csv"
            else staged_df
        )

    def _run_stage(
        self, stage: str, stage_fn: Callable[[], dict[str, Any]], **details: Any
    ) -> None:
        self._record(stage, "started", **details)
        try:
            results = stage_fn()
        except Exception as error:
            self._record(
                stage, "failed", **details, error=str(error).partition("\n")[0]
            )
            raise
        self._record(stage, FINISHED, **details, **results)
        self.on_progress(stage)

    def _record(self, stage: str, status: str, **details: Any) -> None:
        entry = {"status": status, **details}
        storage.write_json(
            self._record_uri, {**self._recorded_before(stage), stage: entry}
        )

    def _recorded_before(self, stage: str) -> dict[str, Any]:
        upstream_stages = STAGES[: STAGES.index(stage)]
        return {
            name: entry
            for name, entry in self.status().items()
            if name in upstream_stages
        }

    def _require_input(self, stage: str, input_path: str) -> None:
        """Raise unless the upstream stage has finished or another job populated the input zone.

        The latter is accepted only if no upstream stage has a recorded status.
        """
        upstream_stage = STAGES[STAGES.index(stage) - 1]
        populated_externally = not self._recorded_before(stage) and storage.exists(
            input_path
        )
        if not (self.has_finished(upstream_stage) or populated_externally):
            raise StageNotReady(
                f"Can't {stage} before the {upstream_stage} stage has finished."
            )


def full_refresh(
    deliveries_df: DataFrame,
    base_path: str,
    environment: str = "dev",
    database: Database | None = None,
    resume: bool = False,
    staging_format: str = "parquet",
) -> Zones:
    """Rebuild an environment of the data lake at ``base_path`` from archives or individual files.

    Its zones are fully overwritten. The input deliveries and other environments aren't
    modified. Raises :class:`~trendlake.plans.publishing.PublishFailed` if a table write fails.
    """
    spark = deliveries_df.sparkSession
    zones = Zones.of(spark, base_path, environment)
    Refresh(spark, zones, database, staging_format=staging_format).run(
        deliveries_df, resume
    )
    return zones
