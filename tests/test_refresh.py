"""Tests for the full refresh, using a synthetic feed small enough to verify by hand."""

import json

import pytest

from tests.awkward_data import zip_bytes
from trendlake.operators.analytics import PUBLISHED_TABLES
from trendlake.plans.refresh import Refresh, StageNotReady, full_refresh
from trendlake.plans.zones import Zones
from trendlake.sources.archives import list_archives
from trendlake.sources.files import list_files

HEADER = (
    "video_id,trending_date,title,channel_title,category_id,publish_time,"
    "views,likes,dislikes,comment_count,description\n"
)
ALPHA_ROW = "a,17.14.11,Alpha,North,10,2017-11-13T17:13:01.000Z,1000,100,10,15,first\n"
US_FILE = f'''{HEADER}{ALPHA_ROW}{ALPHA_ROW}\
a,17.14.11," Alpha ",North,10,2017-11-13T17:13:01.000Z,1000,100,10,15,first
b,17.01.12,"Beta, ""live""",North,24,2017-11-30T08:00:00.000Z,4000,800,100,100,"two
lines"
c,18.2.1,Gamma,South,24,2018-01-01T00:00:00.000Z,0,5,0,0,
d,99.31.12,Delta,,10,1999-12-30T00:00:00.000Z,200,20,2,,NA
,17.14.11,No id,South,10,2017-11-13T00:00:00.000Z,1,1,1,1,x
e,17.14.11,N/A,South,10,2017-11-13T00:00:00.000Z,1,1,1,1,x
f,18.31.02,Bad day,South,10,2017-11-13T00:00:00.000Z,1,1,1,1,x
g,17.14.11,Bad time,South,10,junk,1,1,1,1,x
'''


@pytest.fixture
def inbox(tmp_path):
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()
    members = [
        ("USvideos.csv", US_FILE),
        ("GBvideos.csv", HEADER + ALPHA_ROW),
        ("US.json", "{}"),
    ]
    (inbox_dir / "delivery.zip").write_bytes(zip_bytes(*members))
    return inbox_dir


@pytest.fixture
def lake(tmp_path):
    return str(tmp_path / "my lake")


def test_stage_rejects_stale_zone_but_accepts_externally_populated_zone(
    spark, tmp_path, inbox
):
    (tmp_path / "dev/raw/video").mkdir(parents=True)
    (tmp_path / "dev/raw/video/USvideos.csv").write_text(US_FILE)
    job = Refresh(spark, Zones.of(spark, tmp_path))
    job.clean()
    assert job.status()["clean"]["rows_out"] == 5
    job.land(list_archives(spark, inbox))
    with pytest.raises(StageNotReady):
        job.publish()


def test_rejects_unknown_environment_and_input_inside_zones(spark, tmp_path):
    with pytest.raises(ValueError, match="staging"):
        Zones.of(spark, tmp_path, "staging")
    raw_video_dir = tmp_path / "dev" / "raw" / "video"
    raw_video_dir.mkdir(parents=True)
    (raw_video_dir / "only-copy.csv").write_text(HEADER)
    table_path = str(tmp_path / "dev" / "staging" / "files")
    spark.sql("SELECT 'a.csv' AS file_name, binary('') AS content").write.parquet(
        table_path
    )
    for input_df in (list_files(spark, raw_video_dir), spark.read.parquet(table_path)):
        with pytest.raises(ValueError, match="outside"):
            full_refresh(input_df, tmp_path)
    assert (raw_video_dir / "only-copy.csv").exists()
