"""JDBC access to the database that serves the published tables to dashboards."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from trendlake.scratch import new_folder, runs_locally
from trendlake.sources import storage

SETTINGS_PREFIX = "spark.trendlake.jdbc."


@dataclass(frozen=True)
class Database:
    """A JDBC database. The caller supplies the URL, credentials and JDBC driver JAR.

    Attributes:
        url: the JDBC connection URL.
        properties: ``user``, ``password`` and any other option of Spark's JDBC source.
        connections: the maximum number of concurrent connections.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Database | None":
        """The database in the settings ``spark.trendlake.jdbc.url``, ``.user`` and so on."""
        if spark.conf.get(f"{SETTINGS_PREFIX}url", None) is None:
            return None
        options = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        return cls(options.pop("url"), options)

    @classmethod
    def in_memory(cls, spark: SparkSession) -> "Database":
        """Create an empty in-memory Derby database in Spark's JVM, for running jobs locally."""
        if not runs_locally(spark):
            raise RuntimeError(
                f"Executors can't reach an in-memory database; set {SETTINGS_PREFIX}url."
            )
        log_folder = new_folder(spark, "derby")
        storage.make_folder(log_folder)
        log_file = f"{storage.get_filesystem_and_path(log_folder)[1]}/derby.log"
        spark.sparkContext.setSystemProperty("derby.stream.error.file", log_file)
        return cls(f"jdbc:derby:memory:trendlake_{uuid.uuid4().hex};create=true")

    def write(self, table: str, df: DataFrame) -> None:
        """Drop the table if it exists and recreate it with the schema and rows of ``df``."""
        options = {"batchsize": "10000", "numPartitions": str(self.connections)}
        df.write.jdbc(self.url, table, "overwrite", {**options, **self.properties})

    def read(
        self, spark: SparkSession, table: str, split_by: str | None = None
    ) -> DataFrame:
        """Read a table, in parallel over all connections if ``split_by`` names an integer column.

        Rows are partitioned by modulo instead of by range, because counts are heavy-tailed.
        """
        predicates = None
        if split_by:
            bucket_expr = f'COALESCE(ABS(MOD("{split_by}", {self.connections})), 0)'
            predicates = [
                f"{bucket_expr} = {bucket}" for bucket in range(self.connections)
            ]
        # Disable predicate pushdown, since a database may ignore case or padding in strings.
        options = {
            "fetchsize": "10000",
            "pushDownPredicate": "false",
            **self.properties,
        }
        return spark.read.jdbc(
            self.url, table, predicates=predicates, properties=options
        )

    def count(self, spark: SparkSession, table: str) -> int:
        """Return a table's row count, computed in the database."""
        count_df = self.read(
            spark, f"(SELECT COUNT(*) AS row_count FROM {table}) counted"
        )
        return int(count_df.first()[0])
