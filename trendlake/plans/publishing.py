"""The analytics job: compute the five tables and publish them to Parquet and to a database."""

import logging
import threading
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64

from trendlake.operators.analytics import PUBLISH_INPUT_COLUMNS, PUBLISHED_TABLES
from trendlake.operators.relational import union_all
from trendlake.scratch import materialize, scoped_intermediates
from trendlake.session import map_concurrently
from trendlake.sources import storage
from trendlake.sources.database import Database
from trendlake.sources.tables import load_table, save_table

log = logging.getLogger(__name__)

_STATUS_SCHEMA = pa.schema(
    {
        "table_name": pa.string(),
        "sink": pa.string(),
        "status": pa.string(),
        "row_count": pa.int64(),
        "error": pa.string(),
        "run_failed": pa.bool_(),
    }
)


@dataclass(frozen=True)
class ProcessedZone:
    """Parquet sink for the published tables, with the same interface as :class:`Database`."""

    path: str

    def location(self, table: str) -> str:
        return f"{self.path}/{table}"

    def write(self, table: str, df: DataFrame) -> None:
        """Overwrite a table, leaving existing data intact until ``df`` is fully materialized."""
        location = storage.resolve_uri(df.sparkSession, self.location(table))
        with scoped_intermediates():
            save_table(
                materialize(df, table) if storage.exists(location) else df, location
            )

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return load_table(
            spark, self.location(table), schema=PUBLISHED_TABLES[table].schema
        )

    def count(self, spark: SparkSession, table: str) -> int:
        return self.read(spark, table).count()

    def read_all(self, spark: SparkSession) -> DataFrame:
        """Return the union of all five tables, with a ``table_name`` column."""
        return union_all(
            self.read(spark, table).selectExpr(f"'{table}' AS table_name", "*")
            for table in PUBLISHED_TABLES
        )


@dataclass(frozen=True)
class WriteOutcome:
    """Result of writing one table to one sink: ``written``, ``failed`` or ``skipped``."""

    table_name: str
    sink: str
    status: str
    row_count: int | None = None
    error: str | None = None


@dataclass(frozen=True)
class PublishReport:
    """Write outcomes of one publish run. ``staged_rows`` is None if staging wasn't read."""

    staged_rows: int | None
    outcomes: list[WriteOutcome]

    @property
    def failures(self) -> list[WriteOutcome]:
        return [outcome for outcome in self.outcomes if outcome.status == "failed"]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the report as a DataFrame with one row per table and sink."""
        rows = [
            {**asdict(outcome), "run_failed": bool(self.failures)}
            for outcome in self.outcomes
        ]
        return spark.createDataFrame(pa.Table.from_pylist(rows, _STATUS_SCHEMA))


class PublishFailed(RuntimeError):
    """Raised if any write failed, after all tables were attempted. See ``report`` for details."""

    def __init__(self, report: PublishReport):
        failed = ", ".join(
            f"{outcome.table_name} ({outcome.sink})" for outcome in report.failures
        )
        super().__init__(f"Couldn't publish {failed}.")
        self.report = report


def publish(
    staged: DataFrame,
    zone: ProcessedZone,
    database: Database | None = None,
    tables: Iterable[str] = tuple(PUBLISHED_TABLES),
    side_by_side: bool = True,
    on_table: Callable[[list[WriteOutcome]], None] = lambda outcomes: None,
) -> PublishReport:
    """Recompute the published tables from ``staged`` and overwrite them.

    Each table is computed once: the database is loaded from the Parquet output, and is skipped
    if that write failed. A failure doesn't block other tables; :class:`PublishFailed` is raised
    at the end. All required input columns are scanned first, so unreadable staging data fails
    the job before anything is written.

    Args:
        side_by_side: submit the tables concurrently, so that the cluster isn't idle while one of
            them waits for straggler tasks or for the database.
        on_table: called with each table's write outcomes as soon as that table completes.
    """
    staged_row_count, _ = staged.select(
        F.count("*"), bit_xor(xxhash64(*PUBLISH_INPUT_COLUMNS))
    ).first()
    log.info("Publishing from %d staged rows", staged_row_count)
    table_builders = {
        table: partial(PUBLISHED_TABLES[table].compute, staged) for table in tables
    }
    return write_tables(
        staged.sparkSession,
        table_builders,
        zone,
        database,
        side_by_side,
        on_table,
        staged_row_count,
    )


def write_tables(
    spark: SparkSession,
    table_builders: Mapping[str, Callable[[], DataFrame]],
    zone: ProcessedZone,
    database: Database | None = None,
    side_by_side: bool = True,
    on_table: Callable[[list[WriteOutcome]], None] = lambda outcomes: None,
    staged_row_count: int | None = None,
) -> PublishReport:
    """Write tables to both sinks (see :func:`publish`). Also used by merge and streaming jobs."""
    # Serialize database writes to limit connections and avoid DROP/CREATE deadlocks.
    database_lock = threading.Lock()

    def publish_table(table: str) -> list[WriteOutcome]:
        outcomes = [
            _try_write_table(spark, table, "parquet", zone, table_builders[table])
        ]
        if database and outcomes[0].status == "written":
            parquet_df = zone.read(spark, table)
            with database_lock:
                outcomes.append(
                    _try_write_table(
                        spark, table, "database", database, lambda: parquet_df
                    )
                )
        elif database:
            outcomes.append(WriteOutcome(table, "database", "skipped"))
        on_table(outcomes)
        return outcomes

    if side_by_side:
        results = map_concurrently(spark, publish_table, table_builders)
    else:
        results = [publish_table(table) for table in table_builders]

    report = PublishReport(
        staged_row_count, [outcome for outcomes in results for outcome in outcomes]
    )
    if report.failures:
        raise PublishFailed(report)
    return report


def _try_write_table(
    spark: SparkSession,
    table: str,
    sink_name: str,
    sink: ProcessedZone | Database,
    build_table: Callable[[], DataFrame],
) -> WriteOutcome:
    try:
        sink.write(table, build_table())
        return WriteOutcome(
            table, sink_name, "written", row_count=sink.count(spark, table)
        )
    except Exception as error:
        message = str(error).partition("\n\tat ")[0].strip()
        include_traceback = log.isEnabledFor(logging.DEBUG)
        log.error(
            "Couldn't publish %s to %s: %s",
            table,
            sink_name,
            message,
            exc_info=include_traceback,
        )
        return WriteOutcome(
            table, sink_name, "failed", error=f"{type(error).__name__}: {message}"
        )
