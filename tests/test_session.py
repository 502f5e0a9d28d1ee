"""Tests for using the library with an externally configured SparkSession."""

from types import SimpleNamespace

import pytest

from trendlake import scratch
from trendlake.queries.inputs import serving_database
from trendlake.session import LISTING_PARALLELISM_KEY, temporary_settings
from trendlake.sources import storage


def make_stub_session(**settings):
    """Return a stub session with only the given ``spark.`` settings."""
    return SimpleNamespace(
        conf={
            f"spark.{name.replace('_', '.')}": value for name, value in settings.items()
        },
        sparkContext=SimpleNamespace(getCheckpointDir=lambda: None),
    )


def test_temporary_settings_respect_user_config_and_are_reverted(spark):
    with temporary_settings(
        spark, {"spark.sql.shuffle.partitions": 3, LISTING_PARALLELISM_KEY: 3}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        assert spark.conf.get(LISTING_PARALLELISM_KEY) == "3"
    assert spark.conf.get(LISTING_PARALLELISM_KEY, None) is None


def test_cluster_does_not_fall_back_to_local_directory():
    cluster_session = make_stub_session(
        master="yarn", checkpoint_dir="hdfs://nodes/scratch/"
    )
    assert scratch.new_folder(cluster_session, "x").startswith(
        "hdfs://nodes/scratch/trendlake/x-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_folder(make_stub_session(master="yarn"), "x")


def test_cluster_does_not_fall_back_to_in_memory_database():
    cluster_session = make_stub_session(master="local-cluster[2,1,1024]")
    assert serving_database(cluster_session) is None
    with pytest.raises(RuntimeError, match="jdbc.url"):
        serving_database(cluster_session, required=True)


def test_paths_resolve_to_canonical_uri(spark, tmp_path):
    equivalent_paths = [
        tmp_path,
        f"{tmp_path}/a/..",
        f"file:{tmp_path}/",
        f"file://{tmp_path}",
    ]
    assert {storage.resolve_uri(spark, path) for path in equivalent_paths} == {
        f"file://{tmp_path}"
    }
    assert storage.resolve_uri(spark, "s3a://bucket/a b//c/") == "s3a://bucket/a b/c"
