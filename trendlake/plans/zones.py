"""Storage layout of a data lake environment."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from trendlake.sources import storage

ENVIRONMENTS = ("dev", "test", "prod")


@dataclass(frozen=True)
class Zones:
    """Zone paths of one environment. Data flows from ``raw`` to ``staging`` to ``processed``."""

    root: str

    @classmethod
    def of(
        cls, spark: SparkSession, base_path: str, environment: str = "dev"
    ) -> "Zones":
        """Return the zones of ``environment`` (case-insensitive) in the lake at ``base_path``."""
        if environment.lower() not in ENVIRONMENTS:
            raise ValueError(
                f"Unknown environment {environment!r}; use one of {', '.join(ENVIRONMENTS)}."
            )
        return cls(f"{storage.resolve_uri(spark, base_path)}/{environment.lower()}")

    @property
    def raw(self) -> str:
        """Path to the unmodified source files, in the ``video`` and ``category`` folders."""
        return f"{self.root}/raw"

    @property
    def raw_video(self) -> str:
        return f"{self.raw}/video"

    @property
    def raw_category(self) -> str:
        return f"{self.raw}/category"

    @property
    def staging(self) -> str:
        """Path to the cleaned, typed rows, partitioned by source file."""
        return f"{self.root}/staging"

    @property
    def processed(self) -> str:
        """Path to the published tables, with one Parquet folder per table."""
        return f"{self.root}/processed"

    @property
    def reports(self) -> str:
        """Path to the job status and data quality reports."""
        return f"{self.root}/reports"
