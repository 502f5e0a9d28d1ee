"""Overwrite a table with rows derived from it, without losing data if the job is interrupted."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from trendlake.sources import storage
from trendlake.sources.tables import load_table, save_table


@dataclass(frozen=True)
class WriteAheadJournal:
    """Persists new rows in ``folder`` until ``write`` has written all of them to the table.

    Every job that modifies the table must call :meth:`finish` first.
    """

    spark: SparkSession
    folder: str
    write: Callable[[DataFrame], None]

    @property
    def attachments(self) -> str:
        """Folder for sidecar files from the new rows' final stage, kept as long as the rows are."""
        return f"{self.folder}/rows/_attachments"

    def rewrite(self, df: DataFrame) -> None:
        save_table(df, f"{self.folder}/rows")
        storage.write_json(f"{self.folder}/is_pending", True)
        self.finish()

    def finish(self) -> None:
        """Complete the pending or interrupted rewrite, if there is one."""
        if storage.read_json_if_exists(f"{self.folder}/is_pending"):
            self.write(load_table(self.spark, f"{self.folder}/rows"))
            storage.write_json(f"{self.folder}/is_pending", False)
            save_table(self.spark.range(0), f"{self.folder}/rows")
