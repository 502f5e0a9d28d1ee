"""A versioned Parquet table with atomic commits for merges and streaming writes."""

import contextlib
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from trendlake.operators.relational import null_safe_join
from trendlake.sources import storage

DELETED_COLUMN = "_deleted"
_VERSION_COLUMN = "_version"


class VersionedTable:
    """A merge-on-read table made of a full snapshot and subsequent keyed deltas.

    Each write goes to a new directory and becomes visible only once a manifest in ``versions/``
    references it, so an interrupted job leaves the previous version intact. An upsert writes only
    its delta; beyond ``fold_after`` deltas, compaction into a new snapshot keeps reads cheap.

    A stream passes its batch ID as ``version`` and reads ``before`` it, so a replayed batch starts
    from the same rows and replaces its first attempt. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str] = (),
        fold_after: int = 16,
    ):
        self.spark = spark
        self.path = storage.resolve_uri(spark, path)
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self.keys = list(keys)
        self.fold_after = fold_after
        self._own_folders: set[str] = set()

    def latest_version(self, before: int | None = None) -> int:
        """Return the latest version number (below ``before``, if given), or -1 if there is none."""
        if not storage.exists(f"{self.path}/versions"):
            return -1
        entries = storage.entries_of(f"{self.path}/versions")
        versions = [
            int(entry.base_name) for entry in entries if entry.base_name.isdigit()
        ]
        return max(
            (version for version in versions if before is None or version < before),
            default=-1,
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest version, or the latest one below ``before`` if given."""
        manifest = self._parts(before)
        snapshot_df = self._scan(manifest["full"], self.schema)
        if not manifest["changes"]:
            return snapshot_df
        return self._apply(snapshot_df, self._changes(manifest))

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``df`` as a new snapshot."""
        version = self._checked(version)
        folder = self._write(df.selectExpr(*self.columns), version)
        self._commit(version, {"full": [folder], "changes": []})

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Upsert one row per key. A row with ``_deleted`` set to true deletes its key."""
        version = self._checked(version)
        deleted_expr = (
            DELETED_COLUMN
            if DELETED_COLUMN in df.columns
            else f"false AS {DELETED_COLUMN}"
        )
        changes_df = df.selectExpr(
            *self.columns, deleted_expr, f"{version}L AS {_VERSION_COLUMN}"
        )
        manifest = self._parts(before=version)
        manifest["changes"].append(self._write(changes_df, version))
        if len(manifest["changes"]) > self.fold_after:
            compacted_df = self._apply(
                self._scan(manifest["full"], self.schema), self._changes(manifest)
            )
            self.replace(compacted_df, version)
        else:
            self._commit(version, manifest)

    def _checked(self, version: int | None) -> int:
        latest = self.latest_version()
        if version is not None and version < latest:
            raise ValueError(
                f"{self.path} is at version {latest}, so version {version} would never be read. "
                "Was its stream started with a new checkpoint?"
            )
        return latest + 1 if version is None else version

    def _parts(self, before: int | None) -> dict[str, list[str]]:
        version = self.latest_version(before)
        if version < 0:
            return {"full": [], "changes": []}
        return storage.read_json(f"{self.path}/versions/{version}")

    def _scan(self, folders: list[str], schema: str) -> DataFrame:
        df = self.spark.read.schema(schema).parquet(
            *[f"{self.path}/{name}" for name in folders]
        )
        return df if folders else df.limit(0)

    def _changes(self, manifest: dict[str, list[str]]) -> DataFrame:
        return self._scan(
            manifest["changes"],
            f"{self.schema}, {DELETED_COLUMN} boolean, {_VERSION_COLUMN} bigint",
        )

    def _apply(self, snapshot_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        value_columns = ", ".join(
            name for name in (*self.columns, DELETED_COLUMN) if name not in self.keys
        )
        latest_values = expr(
            f"max_by(struct({value_columns}), {_VERSION_COLUMN}) AS row"
        )
        latest_df = changes_df.groupBy(*self.keys).agg(latest_values)
        upserts_df = latest_df.selectExpr(*self.keys, "row.*").where(
            f"NOT {DELETED_COLUMN}"
        )
        unchanged_df = null_safe_join(
            snapshot_df, changes_df.select(*self.keys), self.keys, "left_anti"
        )
        return unchanged_df.union(upserts_df.selectExpr(*self.columns))

    def _write(self, df: DataFrame, version: int) -> str:
        folder = f"rows-{version}-{uuid.uuid4().hex}"
        df.write.parquet(f"{self.path}/{folder}")
        self._own_folders.add(folder)
        return folder

    def _commit(self, version: int, manifest: dict[str, list[str]]) -> None:
        storage.write_json(f"{self.path}/versions/{version}", manifest)
        # Only clean up directories written by this instance, and retain the previous version
        # for in-flight readers.
        retained_manifests = (manifest, self._parts(before=version))
        referenced_folders = {
            folder
            for retained in retained_manifests
            for folder in retained["full"] + retained["changes"]
        }
        for folder in self._own_folders - referenced_folders:
            filesystem, path = storage.get_filesystem_and_path(f"{self.path}/{folder}")
            with contextlib.suppress(FileNotFoundError):
                filesystem.delete_dir(path)
        self._own_folders &= referenced_folders
