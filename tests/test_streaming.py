"""Streaming job tests with manually supplied input files, restarts and simulated failures."""

import csv
import gzip
import os
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from heritally import schemas
from heritally.streaming import activity, archive, leaderboards, relinking, standings
from heritally.streaming.runtime import StreamSettings
from tests.support import to_multiset, make_df, settlement, make_upload


def make_iso_timestamp(time_of_day: str) -> str:
    return f"2022-10-01T{time_of_day}:00Z"


def make_datetime(time_of_day: str) -> datetime:
    return datetime.fromisoformat(f"2022-10-01T{time_of_day}")


class StreamingJobHarness:
    """Run a streaming job with isolated input, output and checkpoint directories."""

    def __init__(
        self,
        spark,
        folder: Path,
        start,
        columns=schemas.UPLOAD_FILE.names,
        **job_kwargs,
    ):
        self.spark = spark
        self.start = start
        self.columns = columns
        self.arguments = job_kwargs
        self.inbox = folder / "in"
        self.output = str(folder / "out")
        self.checkpoint = folder / "checkpoint"
        self.inbox.mkdir()
        self.settings = StreamSettings(
            str(self.inbox),
            self.output,
            str(self.checkpoint),
            until_idle=True,
            state_partitions=2,
        )

    def deliver(self, *rows: dict) -> Path:
        staging_path = self.inbox / ".draft"
        with staging_path.open("w", newline="", encoding="utf-8") as file:
            writer = csv.DictWriter(file, self.columns, extrasaction="ignore")
            writer.writeheader()
            writer.writerows(rows)
        return staging_path.rename(
            self.inbox / f"{len(list(self.inbox.iterdir()))}.csv"
        )

    def run(self, *rows: dict):
        """Write the rows, if any, to a new input file and run until all files are processed."""
        if rows:
            self.deliver(*rows)
        query = self.start(self.spark, self.settings, **self.arguments)
        query.awaitTermination()
        return query

    def repeat_last_batch(self):
        """Replay the last micro-batch, simulating a crash between the sink write and the checkpoint commit."""
        last_commit = max(
            self.checkpoint.glob("*/commits/[0-9]*"), key=lambda path: int(path.name)
        )
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
        assert self.run().recentProgress[0].batchId == int(last_commit.name)


@pytest.fixture
def gazetteer(spark):
    return make_df(
        spark, schemas.GAZETTEER, [settlement("UA1402001001", "Zoria", adm1_en="East")]
    )


@pytest.fixture
def windowed(spark, tmp_path, gazetteer):
    start = leaderboards.start_windowed_leaderboard
    return StreamingJobHarness(
        spark,
        tmp_path,
        start,
        gazetteer=gazetteer,
        window="10 minutes",
        delay="2 minutes",
    )


def collect_published_windows(job: StreamingJobHarness) -> list[tuple]:
    leaderboard_df = leaderboards.read_windowed_leaderboard(job.spark, job.output)
    return sorted(
        leaderboard_df.select(
            "window_start", "author", "region_name", "monuments_pictured"
        ).collect()
    )


def test_window_is_published_exactly_once_on_close(windowed, capsys):
    windowed.run(
        make_upload("Ann", make_iso_timestamp("10:00"), "14-1"),
        make_upload("Bo", make_iso_timestamp("10:11"), "99-1"),
    )
    assert collect_published_windows(windowed) == []

    query = windowed.run(
        make_upload("Ann", make_iso_timestamp("10:05"), "14-2;14-1"),
        make_upload("Bo", make_iso_timestamp("10:12"), "99-2"),
    )
    assert collect_published_windows(windowed) == [
        (make_datetime("10:00"), "Ann", "East", 2)
    ]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1
    assert "East" in capsys.readouterr().out

    windowed.repeat_last_batch()
    windowed.run(
        make_upload("Ann", make_iso_timestamp("10:09"), "14-3"),
        make_upload("Cy", make_iso_timestamp("10:22"), "14-1"),
    )
    windowed.run()
    assert collect_published_windows(windowed) == [
        (make_datetime("10:00"), "Ann", "East", 2),
        (make_datetime("10:10"), "Bo", None, 2),
    ]


def test_running_stream_ingests_new_files_and_drops_late_rows(spark, windowed):
    query = windowed.start(
        spark, replace(windowed.settings, until_idle=False), **windowed.arguments
    )
    try:
        windowed.deliver(
            make_upload("Bo", make_iso_timestamp("10:25"), "14-1"),
            make_upload("Cy", make_iso_timestamp("10:38"), "99-1"),
        )
        query.processAllAvailable()
        windowed.deliver(make_upload("Ann", make_iso_timestamp("10:00"), "14-1"))
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_published_windows(windowed) == [
        (make_datetime("10:20"), "Bo", "East", 1)
    ]


def test_start_rejects_existing_output_without_checkpoint(spark, windowed, tmp_path):
    windowed.run(make_upload("Ann", make_iso_timestamp("10:00"), "14-1"))
    with pytest.raises(RuntimeError, match="resume from its checkpoint"):
        windowed.start(
            spark,
            replace(windowed.settings, checkpoint_dir=f"{tmp_path}/new"),
            **windowed.arguments,
        )


def test_files_are_ingested_regardless_of_modification_time(spark, tmp_path):
    job = StreamingJobHarness(spark, tmp_path, archive.start_pairs_archive)
    job.run(make_upload("Ann", None, "a"))
    os.utime(job.deliver(make_upload("Ann", None, "b")), (1e9, 1e9))
    job.run()
    assert archive.read_pairs_archive(spark, job.output).count() == 2


def test_starting_stream_preserves_session_config(spark, windowed):
    original_conf = spark.conf.getAll
    windowed.run(make_upload("Ann", make_iso_timestamp("10:00"), "14-1"))
    assert spark.conf.getAll == original_conf


def test_cumulative_snapshot_is_replaced_without_double_counting(
    spark, tmp_path, gazetteer
):
    job = StreamingJobHarness(
        spark, tmp_path, leaderboards.start_cumulative_leaderboard, gazetteer=gazetteer
    )
    job.run(
        make_upload("Ann", make_iso_timestamp("10:00"), "14-1"),
        make_upload("", None, "x"),
    )
    job.run(make_upload("Ann", "1999-01-01", "14-1;14-2"))
    job.repeat_last_batch()
    job.run()
    snapshot_df = leaderboards.read_cumulative_leaderboard(spark, job.output)
    assert snapshot_df.collect() == [
        ("Ann", "14", "East", 2, 3),
        (None, "", None, 1, 1),
    ]


def test_failed_batch_preserves_previous_snapshot(spark, tmp_path, gazetteer):
    job = StreamingJobHarness(
        spark, tmp_path, leaderboards.start_cumulative_leaderboard, gazetteer=gazetteer
    )
    job.run(make_upload("Ann", None, "14-1"))
    export_path = job.deliver(make_upload("Ann", None, "14-2"))
    # Force a read failure by giving an uncompressed copy of the export a .gz extension.
    corrupt_path = job.inbox / "broken.csv.gz"
    corrupt_path.write_bytes(export_path.read_bytes())
    with pytest.raises(StreamingQueryException):
        job.run()
    assert spark.read.parquet(f"{job.output}/cumulative").collect() == [
        ("Ann", "14", "East", 1, 1)
    ]

    corrupt_path.write_bytes(gzip.compress(export_path.read_bytes()))
    job.run()
    assert leaderboards.read_cumulative_leaderboard(spark, job.output).collect() == [
        ("Ann", "14", "East", 2, 3)
    ]


def test_exact_leaderboard_writes_only_affected_rows(spark, tmp_path):
    job = StreamingJobHarness(spark, tmp_path, standings.start_exact_leaderboard)
    job.run(
        make_upload(None, make_iso_timestamp("10:00"), "14-1;14-1"),
        make_upload("Bo", None, "14-1"),
    )
    job.run(
        make_upload(None, make_iso_timestamp("09:00"), "14-2"),
        make_upload(None, make_iso_timestamp("11:00"), "14-1"),
    )
    job.repeat_last_batch()

    updated_row = (None, "14", 2, make_datetime("11:00"))
    assert to_multiset(
        standings.read_exact_leaderboard(spark, job.output)
    ) == to_multiset([updated_row, ("Bo", "14", 1, None)])
    changes_df = spark.read.parquet(
        f"{job.output}/leaderboard/changes/from_0/batch_id=1"
    )
    assert changes_df.drop("bucket").collect() == [updated_row]


def test_late_arriving_earlier_upload_replaces_first_photo(spark, tmp_path):
    listings = [("a",), ("b",), ("c",), ("c", None, None, "c.jpg")]
    job = StreamingJobHarness(
        spark,
        tmp_path,
        standings.start_first_photos,
        catalog=make_df(spark, schemas.CATALOG, listings),
    )
    job.run(make_upload("Bo", make_iso_timestamp("10:00"), "a;b;c;unlisted"))
    job.run(
        make_upload("Cy", make_iso_timestamp("09:00"), "a"),
        make_upload("Ann", make_iso_timestamp("10:00"), "b"),
        make_upload(None, make_iso_timestamp("08:00"), "a;b"),
    )
    job.repeat_last_batch()
    first_photos = sorted(standings.read_first_photos(spark, job.output).collect())
    assert first_photos == [
        ("a", "Cy", make_datetime("09:00")),
        ("b", "Ann", make_datetime("10:00")),
    ]


def test_live_coverage_counts_each_monument_once(spark, tmp_path):
    rows = [
        ("a", "D1", "a.jpg"),
        ("b", "D1"),
        ("c", "D1"),
        ("d", "D1"),
        ("c", "D2"),
        ("e", "D3"),
    ]
    linked_df = make_df(spark, "id string, adm2 string, image string", rows)
    job = StreamingJobHarness(
        spark, tmp_path, standings.start_live_coverage, linked=linked_df
    )

    def collect_coverage():
        return sorted(standings.read_live_coverage(spark, job.output).collect())

    job.run(make_upload("Ann", None, "a;b;b"))
    assert collect_coverage() == [
        ("D1", 4, 2, 50.0),
        ("D2", 1, 0, 0.0),
        ("D3", 1, 0, 0.0),
    ]
    job.run(make_upload("Bo", None, "b;c"))
    job.repeat_last_batch()
    assert collect_coverage() == [
        ("D1", 4, 3, 75.0),
        ("D2", 1, 1, 100.0),
        ("D3", 1, 0, 0.0),
    ]


def test_archive_is_partitioned_by_year_and_idempotent_on_replay(spark, tmp_path):
    job = StreamingJobHarness(spark, tmp_path, archive.start_pairs_archive)
    job.run(make_upload("Ann", "2023-01-01T00:00:00Z", "a;a"))
    job.run(
        make_upload("Ann", "2023-01-01T00:00:00+02:00", "b"),
        make_upload("Ann", None, "c"),
    )
    job.repeat_last_batch()

    archived_df = archive.read_pairs_archive(spark, job.output).select(
        "monument", "upload_year"
    )
    assert to_multiset(archived_df) == to_multiset(
        [("a", 2023), ("a", 2023), ("b", 2022), ("c", None)]
    )
    assert Path(job.output, "pairs", "upload_year=2022").is_dir()


def test_deduplication_state_persists_across_restarts(spark, tmp_path):
    job = StreamingJobHarness(spark, tmp_path, archive.start_distinct_uploads)
    job.run(
        make_upload("Ann", make_iso_timestamp("10:00"), "a;a", page_id="1"),
        make_upload("Ann", make_iso_timestamp("10:00"), "a"),
    )
    job.run(make_upload("Bo", "2030-01-01", "a;b", page_id="1"))
    job.repeat_last_batch()
    distinct_rows = sorted(archive.read_distinct_uploads(spark, job.output).collect())
    assert distinct_rows == [
        ("1", "a", "Ann", make_datetime("10:00")),
        ("1", "b", "Bo", datetime(2030, 1, 1)),
    ]


def test_closed_sliding_windows_are_published_and_evicted_from_state(spark, tmp_path):
    window_options = {
        "window": "30 minutes",
        "slide": "10 minutes",
        "delay": "1 minute",
    }
    job = StreamingJobHarness(
        spark, tmp_path, activity.start_sliding_activity, **window_options
    )
    job.run(
        make_upload("Ann", make_iso_timestamp("10:00"), "14-1"),
        make_upload(None, make_iso_timestamp("10:11"), "14-1;14-2"),
    )
    query = job.run(
        make_upload("Bo", make_iso_timestamp("10:01"), "14-3"),
        make_upload("Bo", make_iso_timestamp("12:00"), "14-1"),
    )
    job.repeat_last_batch()

    assert sorted(
        activity.read_sliding_activity(spark, job.output)
        .drop("window_start", "region")
        .collect()
    ) == [
        (make_datetime("10:10"), 1, 1, 1),
        (make_datetime("10:20"), 4, 2, 3),
        (make_datetime("10:30"), 4, 2, 3),
        (make_datetime("10:40"), 2, 0, 2),
    ]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 3


def test_author_session_counts_monuments_from_previously_closed_subsessions(
    spark, tmp_path
):
    job = StreamingJobHarness(
        spark, tmp_path, activity.start_author_sessions, delay="1 minute"
    )
    job.run(
        make_upload("Ann", make_iso_timestamp("10:00"), "a;a"),
        make_upload("Ann", make_iso_timestamp("10:30"), "b"),
        make_upload("Ann", make_iso_timestamp("11:00"), "c"),
    )
    assert activity.read_author_sessions(spark, job.output).isEmpty()

    job.run(
        make_upload("Ann", make_iso_timestamp("11:20"), "a"),
        make_upload("Ann", make_iso_timestamp("11:51"), "d"),
        make_upload("Ann", make_iso_timestamp("12:20"), "e"),
    )
    job.repeat_last_batch()
    first_session = ("Ann", make_datetime("10:00"), make_datetime("11:20"), 5, 3)
    assert activity.read_author_sessions(spark, job.output).collect() == [first_session]

    query = job.run(make_upload("Bo", make_iso_timestamp("12:51"), "a"))
    second_session = ("Ann", make_datetime("11:51"), make_datetime("12:20"), 2, 2)
    assert sorted(activity.read_author_sessions(spark, job.output).collect()) == [
        first_session,
        second_session,
    ]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2


def test_stale_edit_does_not_override_newer_update_or_delete(
    spark, tmp_path, gazetteer
):
    def make_edit(edit_id, time_of_day, id_suffix, name=None, municipality="Зоря"):
        listing = {
            "id": f"14-101-{id_suffix}",
            "name": name,
            "municipality": name and municipality,
        }
        return {
            "edit_id": edit_id,
            "changed_at": make_iso_timestamp(time_of_day),
            "removed": name is None,
            **listing,
        }

    catalog_df = make_df(
        spark,
        schemas.CATALOG,
        [(f"14-101-{id_suffix}", "listed", "Зоря") for id_suffix in (1, 1, 2, 3, 4, 4)],
    )
    crosswalk_df = make_df(
        spark, schemas.CROSSWALK, [("UA14020010010000002", "1410180001", "C", "Зоря")]
    )
    tables = {"catalog": catalog_df, "crosswalk": crosswalk_df, "gazetteer": gazetteer}
    job = StreamingJobHarness(
        spark,
        tmp_path,
        relinking.start_relinking,
        schemas.CATALOG_EDITS.names,
        **tables,
    )
    job.run(
        make_edit(1, "10:00", 1, "newer"),
        make_edit(2, "10:00", 2),
        make_edit(3, "10:00", 3, "moved", "Ніде"),
    )
    job.run(
        make_edit(4, "09:00", 1, "older"),
        make_edit(5, "09:00", 2, "older"),
        make_edit(6, "09:00", 5, "added"),
    )
    job.repeat_last_batch()

    assert sorted(
        relinking.read_linked_catalog(spark, job.output).select("id", "name").collect()
    ) == [
        ("14-101-1", "newer"),
        ("14-101-4", "listed"),
        ("14-101-4", "listed"),
        ("14-101-5", "added"),
    ]


@pytest.mark.parametrize(
    "start",
    [
        leaderboards.start_windowed_leaderboard,
        leaderboards.start_cumulative_leaderboard,
        activity.start_sliding_activity,
    ],
)
def test_state_partitions_are_processed_once_per_batch(
    spark, tmp_path, gazetteer, start
):
    job_kwargs = (
        {} if start is activity.start_sliding_activity else {"gazetteer": gazetteer}
    )
    job = StreamingJobHarness(spark, tmp_path, start, **job_kwargs)
    job.settings = replace(job.settings, state_partitions=11)
    query = job.run(
        make_upload("Ann", "2022-10-01", "14-1"),
        make_upload("Bo", "2023-10-01", "14-2"),
    )

    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(str(query.runId))
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    task_counts = [
        stage.numCompletedTasks
        for stage in map(tracker.getStageInfo, stage_ids)
        if stage
    ]
    assert task_counts.count(11) == query.lastProgress.batchId + 1
