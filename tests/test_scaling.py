"""Tests for query plan and job properties that matter only at scale."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, row_number

from tests.support import assert_same_rows, collect_tuples, make_staged_df
from trendlake import scratch
from trendlake.operators import analytics, auditing, charts, cleaning
from trendlake.operators.ranking import number_rows, top_per_group
from trendlake.plans import landing
from trendlake.queries import deliveries
from trendlake.queries.inputs import feed_archives, feed_files, raw_records, staged_rows
from trendlake.sources import raw_csv, storage
from trendlake.sources.files import list_files
from trendlake.sources.staging import write_staging


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture
def small_tasks(spark):
    """Return a session configured to split even a few thousand rows across many tasks."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.mark.parametrize("table", analytics.PUBLISHED_TABLES)
def test_published_tables_prune_columns_and_reduce_before_shuffle(
    spark, sample_dir, plan_of, table
):
    plan = plan_of(
        analytics.PUBLISHED_TABLES[table].compute(staged_rows(spark, sample_dir))
    )
    assert "description" not in plan and "tags" not in plan
    assert "TakeOrderedAndProject" in plan or "partial_count" in plan


def test_parsing_and_cleaning_run_in_jvm_with_one_shuffle(spark, sample_dir, plan_of):
    parsed_df = raw_csv.read_records(feed_files(spark, sample_dir))
    for raw_df in (raw_records(spark, sample_dir), parsed_df):
        plan = plan_of(cleaning.clean_records(raw_df))
        assert "Python" not in plan and "Arrow" not in plan
        assert plan.count(") Exchange") == 1


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(charts.top_videos_per_country(staged_rows(spark, sample_dir)))
    assert "row_number(), 100, Partial" in plan


@pytest.mark.parametrize("report", [auditing.coverage_gaps, charts.country_overlap])
def test_reports_do_not_rescan_staging(spark, sample_dir, report):
    assert "trending_staged" not in str(
        report(staged_rows(spark, sample_dir)).inputFiles()
    )


def test_raw_files_are_listed_only_on_executors(
    spark, awkward_dir, plan_of, monkeypatch
):
    # This patch only affects the driver because tasks run in separate processes.
    monkeypatch.setattr(storage, "entries_of", None)
    for read_fn in (list_files, deliveries.read_raw_csv_files):
        result_df = read_fn(spark, awkward_dir)
        assert "LocalTableScan" not in plan_of(result_df) and not result_df.isEmpty()


def test_landing_does_not_shuffle_archive_content(
    small_tasks, awkward_dir, tmp_path, plan_of, monkeypatch
):
    plans = []
    original_save_table = landing.save_table

    def explain_and_save(df, *args, **kwargs):
        plans.append(plan_of(df))
        original_save_table(df, *args, **kwargs)

    monkeypatch.setattr(landing, "save_table", explain_and_save)
    landing.land_archives(feed_archives(small_tasks, awkward_dir), tmp_path)
    assert "Exchange" in plans[0] and "content" not in plans[0]


def test_top_n_tie_breaking_does_not_depend_on_partitioning(spark):
    rows = [{"video_id": f"{i:04}", "views": 5} for i in range(1001)]
    random.Random(6).shuffle(rows)
    for num_partitions in (1, 7):
        top_df = analytics.top_videos_by_views(
            make_staged_df(spark, rows).repartition(num_partitions)
        )
        assert [row[0] for row in collect_tuples(top_df)] == [
            f"{i:04}" for i in range(1000)
        ]


def test_distributed_row_numbering_matches_window_functions(small_tasks):
    df = small_tasks.range(20_000, numPartitions=4).selectExpr(
        "id", "if(id % 4 > 0, NULL, id % 12) AS key", "pmod(xxhash64(id), 50) AS amount"
    )
    order_by = [desc("amount"), col("id")]
    window = Window.partitionBy("key")
    expected_df = df.select(
        "*",
        row_number().over(window.orderBy(*order_by)).alias("place"),
        count("*").over(window),
        F.sum("amount").over(window.orderBy(*order_by)),
        F.sum("amount").over(window),
    )
    assert_same_rows(
        collect_tuples(number_rows(df, ["key"], order_by, "amount")),
        collect_tuples(expected_df),
    )
    expected_top_df = expected_df.select(*df.columns, "place").where("place <= 2000")
    assert_same_rows(
        collect_tuples(top_per_group(df, ["key"], order_by, 2000)),
        collect_tuples(expected_top_df),
    )


def test_skewed_source_is_written_by_multiple_tasks(small_tasks, sample_dir, tmp_path):
    source_col = expr("if(country = 'JP', 'small', 'dominant')")
    staged_df = staged_rows(small_tasks, sample_dir).withColumn(
        "source_file", source_col
    )
    write_staging(scratch.materialize(staged_df.repartition(6), "input"), str(tmp_path))
    assert len(list(tmp_path.glob("source_key=dominant-*/*.parquet"))) > 1


def test_intermediate_tables_remain_in_checkpoint_dir_until_released(spark):
    (file_uri,) = scratch.materialize(
        spark.range(3, numPartitions=1), "numbers"
    ).inputFiles()
    assert file_uri.startswith(
        storage.resolve_uri(spark, spark.conf.get("spark.checkpoint.dir"))
    )
    scratch.release_intermediates()
    assert not storage.exists(file_uri)


def test_scope_releases_only_its_own_intermediate_tables(spark):
    (outer_uri,) = scratch.materialize(
        spark.range(3, numPartitions=1), "outer"
    ).inputFiles()
    with scratch.scoped_intermediates():
        (inner_uri,) = scratch.materialize(
            spark.range(3, numPartitions=1), "inner"
        ).inputFiles()
    assert storage.exists(outer_uri) and not storage.exists(inner_uri)
