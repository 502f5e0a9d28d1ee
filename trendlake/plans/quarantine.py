"""Quarantine raw rows that fail validation, and reprocess those that can be recovered."""

from pyspark.sql import DataFrame, SparkSession

from trendlake.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    clean_records,
    rejected_rows,
)
from trendlake.operators.relational import fingerprint
from trendlake.schema import STAGED_COLUMNS
from trendlake.scratch import materialize
from trendlake.sources import storage
from trendlake.sources.journal import WriteAheadJournal
from trendlake.sources.staging import append_staging
from trendlake.sources.tables import load_table, save_and_load, save_table


def quarantine(
    raw_df: DataFrame, path: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Overwrite the table at ``path`` with the invalid raw rows and their rejection ``reason``."""
    _journal(raw_df.sparkSession, path).finish()
    return save_and_load(rejected_rows(raw_df, rules), path)


def repair(
    spark: SparkSession, path: str, staging_path: str, rules: CleaningRules
) -> DataFrame:
    """Move quarantined rows that pass the more permissive ``rules`` to staging, and return them.

    The returned rows keep their original rejection ``reason``. Other rows remain quarantined.
    If interrupted, rerunning with the same rules completes the move without duplicating rows.
    """
    journal = _journal(spark, path)
    journal.finish()
    quarantined_df = load_table(spark, path)
    repaired_df = materialize(clean_records(quarantined_df, rules), "repaired")
    if not repaired_df.isEmpty():
        # File names are unique to each write, so they identify the quarantine table's version.
        batch_id = f"repair-{fingerprint(quarantined_df.select('_metadata.file_name'))}-{fingerprint(repaired_df)}"
        append_staging(repaired_df.drop("reason"), staging_path, batch_id)
        still_invalid_df = rejected_rows(
            quarantined_df.withColumnRenamed("reason", "first_reason"), rules
        )
        journal.rewrite(
            still_invalid_df.drop("reason").withColumnRenamed("first_reason", "reason")
        )
    return repaired_df.select(*STAGED_COLUMNS, "reason")


def _journal(spark: SparkSession, path: str) -> WriteAheadJournal:
    path = storage.resolve_uri(spark, path)
    return WriteAheadJournal(spark, f"{path}.journal", lambda df: save_table(df, path))
