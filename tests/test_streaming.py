"""Check that streaming results match batch results across micro-batches, restarts and replays."""

import os
import re
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, when

from tallyloom.media.decoding import decode_rgb, png_size
from tallyloom.plans.media.baselines import BASELINE_MASK_MODEL, BASELINE_FACE_DETECTOR
from tallyloom.plans.population import sql as population_sql
from tallyloom.plans.population.edits import REJECTED_EDITS_TABLE
from tallyloom.plans.population.yearbooks import FIELDS, parse_records
from tallyloom.plans.shop.sql import DAILY_SALES_SUMMARY_SQL
from tallyloom.sources.tables import SCHEMAS, read_table
from tallyloom.streaming import cameras, frames, records, sales
from tallyloom.streaming.ranges import RangePartitionedTable
from tallyloom.streaming.sinks import KeyedTable, StreamTarget
from tallyloom.streaming.sources import read_stream, deduplicate_within_partitions
from tallyloom.workspace import get_shared_folder
from tests import brute_force
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    fetch_rows,
    collect_rows,
)
from tests.media_samples import make_face_image


class StreamInputFolder:
    """File source that splits a table into three files in stored order, so duplicates span batches."""

    def __init__(self, spark, data_dir, name, folder):
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        offsets = [len(table) * n // 3 for n in range(4)]
        self._parts = [table[start:end] for start, end in zip(offsets, offsets[1:])]
        self._folder = folder
        folder.mkdir()
        self.stream = read_stream(spark, str(folder), name, files_per_batch=1)

    def deliver(self, *part_indices):
        for index in part_indices:
            path = self._folder / f"{index}.parquet"
            pq.write_table(self._parts[index], self._folder / ".draft")
            os.utime(self._folder / ".draft", (1_700_000_000 + index,) * 2)
            (self._folder / ".draft").rename(path)


@pytest.fixture
def target(spark, tmp_path):
    return StreamTarget(spark, str(tmp_path / "job"))


@pytest.fixture(params=["odd_dir", "small_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def run_with_crash(spark, data_dir, tmp_path, target):
    """Run two batches, delete the second commit to simulate a crash, then restart with more input."""

    def run(table_name, start_query):
        source = StreamInputFolder(spark, data_dir, table_name, tmp_path / "inbox")
        source.deliver(0, 1)
        start_query(source.stream).awaitTermination()
        for commit_file in ("1", ".1.crc"):
            Path(target.root, "checkpoint", "commits", commit_file).unlink()
        source.deliver(2)
        start_query(source.stream).awaitTermination()

    return run


@pytest.fixture
def deliveries(data_dir):
    return fetch_rows(
        data_dir, "SELECT DISTINCT * FROM camera_frames ORDER BY frame_id"
    )


def test_daily_sales_match_batch_summary(run_with_crash, data_dir, target):
    run_with_crash(
        "shop_orders", lambda orders_df: sales.start_daily_sales(orders_df, target)
    )
    assert_matches_sql(
        sales.daily_sales(target).read(), data_dir, DAILY_SALES_SUMMARY_SQL
    )


def test_streamed_edits_match_batch_merge(spark, run_with_crash, data_dir, target):
    def list_scratch_paths():
        return set(Path(get_shared_folder(spark)).glob("tallyloom/*/step-*"))

    initial_df = parse_records(read_table(spark, data_dir, "population_lines"))
    paths_before = list_scratch_paths()
    run_with_crash(
        "population_edits",
        lambda edits_df: records.start_record_edits(edits_df, initial_df, target),
    )
    assert list_scratch_paths() == paths_before
    expected_sql = population_sql.EDITED_RECORDS_WITH_LAST_EDIT_SQL
    assert_matches_sql(records.read_current_records(target), data_dir, expected_sql)
    rejected_edits = [
        row[:2]
        for row in fetch_rows(data_dir, population_sql.EDIT_OUTCOMES_SQL)
        if row[2] is None
    ]
    assert_same_rows(
        collect_rows(
            target.log(REJECTED_EDITS_TABLE).read().select("edit_id", "reason")
        ),
        rejected_edits,
    )


@pytest.mark.parametrize("horizon", [None, "1 hour"])
def test_every_frame_is_routed_to_exactly_one_output(
    run_with_crash, deliveries, target, horizon
):
    run_with_crash(
        "camera_frames", lambda stream: frames.start_routing(stream, target, horizon)
    )
    valid_frames, errors = [], []
    for *metadata, payload in deliveries:
        image = brute_force.decode_frame_payload(payload)
        if png_size(image):
            valid_frames.append((*metadata, image, *png_size(image)))
        else:
            errors.append(
                (*metadata, {None: "bad_base64", b"": "empty"}.get(image, "bad_image"))
            )
    assert_same_rows(collect_rows(target.log(frames.GOOD_FRAMES).read()), valid_frames)
    assert_same_rows(collect_rows(target.log(frames.ERROR_EVENTS).read()), errors)


def test_every_frame_is_scored_and_archived_once(run_with_crash, deliveries, target):
    model_source = frames.make_static_model_source(BASELINE_MASK_MODEL)
    run_with_crash(
        "camera_frames",
        lambda stream: frames.start_scoring(
            stream, BASELINE_FACE_DETECTOR, model_source, target
        ),
    )
    expected = {frame[0]: brute_force.detections(frame[-1]) for frame in deliveries}
    events = target.log(frames.RESULTS).read().collect()
    assert sorted(event.frame_id for event in events) == sorted(expected)
    for event in events:
        faces = expected[event.frame_id]
        assert event.status == ("error" if faces is None else "ok")
        assert (event.detections, event.face_count) == (faces or [], len(faces or []))

    archive_df = frames.get_archive_log(target).read()
    expected_images = [
        (frame_id, brute_force.decode_frame_payload(payload))
        for frame_id, *_, payload in deliveries
        if expected[frame_id] is not None
    ]
    assert (
        sorted(collect_rows(archive_df.select("frame_id", "image"))) == expected_images
    )
    assert all("/archive/processing_date=2" in path for path in archive_df.inputFiles())
    filtered_df = archive_df.filter("processing_date = DATE '2000-01-01'")
    assert "PartitionFilters: [isnotnull(processing_date" in str(
        filtered_df._jdf.queryExecution()
    )
    assert frames.get_archive_log(target).read(last=date(2000, 1, 1)).inputFiles() == []


def test_throttle_matches_sequential_reference(run_with_crash, deliveries, target):
    run_with_crash(
        "camera_frames", lambda stream: cameras.start_throttle(stream, target)
    )
    last_emitted_by_camera, expected = {}, []
    for frame_id, camera_id, captured_at, _ in deliveries:
        last_emitted = last_emitted_by_camera.get(camera_id)
        if captured_at and (
            last_emitted is None or captured_at - last_emitted >= cameras.MIN_FRAME_GAP
        ):
            gap_us = last_emitted and round(
                (captured_at - last_emitted).total_seconds() * 1e6
            )
            expected.append((frame_id, camera_id, captured_at, gap_us))
            last_emitted_by_camera[camera_id] = captured_at
    assert_same_rows(collect_rows(cameras.kept_frames(target).read()), expected)


def test_throttle_processes_record_batches_lazily():
    batches = iter(
        pa.record_batch(columns, ["camera_id", "frame_id", "micros"])
        for columns in (
            [[1, 1, 1], [None, 1, 2], [0, 39, 40]],
            [[1, 1, 2], [3, 4, 5], [79, 85, 86]],
        )
    )
    throttled_batches = cameras.keep_spaced(batches, gap=40)
    assert (
        next(throttled_batches)["frame_id"].to_pylist() == [2]
        and batches.gi_frame is not None
    )
    assert next(throttled_batches)["gap_us"].to_pylist() == [45, None]


def test_frame_counts_do_not_shuffle_images(spark, odd_dir, tmp_path, target):
    source = StreamInputFolder(spark, odd_dir, "camera_frames", tmp_path / "inbox")
    source.deliver(0)
    query = cameras.start_frame_counts(
        source.stream, replace(target, state_partitions=3)
    )
    query.awaitTermination()
    plan_lines = query._jsq.explainInternal(False).splitlines()
    exchange_index = next(
        n
        for n, line in enumerate(plan_lines)
        if re.search(r"partitioning\(frame_id.*, 3\)", line)
    )
    shuffled_columns = plan_lines[exchange_index + 1].rpartition("[")[2]
    assert re.findall(r"(\w+)#", shuffled_columns) == [
        "frame_id",
        "camera_id",
        "readable",
    ]


@pytest.mark.parametrize("data_dir", ["odd_dir"], indirect=True)
def test_custom_decoder_applies_to_all_camera_outputs(
    run_with_crash, deliveries, target
):
    unmasked_image = make_face_image((20, 10, 60, 60, False))

    def fake_decode(image):
        """Simulate a custom format by decoding any non-empty, non-PNG input as one unmasked face."""
        return None if not image or decode_rgb(image) is not None else unmasked_image

    detector = replace(BASELINE_FACE_DETECTOR, decode=fake_decode)
    model_source = frames.make_static_model_source(BASELINE_MASK_MODEL)
    run_with_crash(
        "camera_frames",
        lambda stream: cameras.start_camera_job(stream, detector, model_source, target),
    )
    valid_frames = [
        frame
        for frame in deliveries
        if fake_decode(brute_force.decode_frame_payload(frame[3])) is not None
    ]
    for output in (target.log(frames.GOOD_FRAMES), frames.get_archive_log(target)):
        assert sorted(collect_rows(output.read().select("frame_id"))) == [
            frame[:1] for frame in valid_frames
        ]
    assert target.log(frames.ERROR_EVENTS).read().count() == len(deliveries) - len(
        valid_frames
    )
    expected_counts = []
    for camera_id in {frame[1] for frame in deliveries}:
        total_count, valid_count = (
            sum(frame[1] == camera_id for frame in rows)
            for rows in (deliveries, valid_frames)
        )
        expected_counts.append(
            (
                camera_id,
                valid_count,
                total_count - valid_count,
                valid_count,
                valid_count,
            )
        )
    counts_df = cameras.frame_counts(target).read().drop("png_count", "jpeg_count")
    assert_same_rows(collect_rows(counts_df), expected_counts)
    sorted_frames = sorted(
        valid_frames, key=lambda frame: frame[2].timestamp() if frame[2] else 0
    )
    snapshots_df = cameras.snapshots(target).read().select("camera_id", "frame_id")
    assert (
        dict(collect_rows(snapshots_df))
        == {frame[1]: frame[0] for frame in sorted_frames}
        != {}
    )


def test_edit_reads_one_partition_and_deletes_old_versions(
    spark, tmp_path, target, monkeypatch
):
    scanned_ranges = []
    original_read = RangePartitionedTable.read

    def spy_read(table, before=None, ranges=None):
        df = original_read(table, before, ranges)
        scanned_ranges.append(
            {re.search(r"id_range=(\d+)", path)[1] for path in df.inputFiles()}
        )
        return df

    monkeypatch.setattr(RangePartitionedTable, "read", spy_read)
    edits = [(n, None, "update", 25, '{"year": "new"}') for n in range(3)]
    edits_df = spark.createDataFrame(edits, SCHEMAS["population_edits"]).coalesce(1)
    edits_df.write.option("maxRecordsPerFile", 1).parquet(f"{tmp_path}/inbox")
    stream = read_stream(
        spark, f"{tmp_path}/inbox", "population_edits", files_per_batch=1
    )
    initial_df = spark.range(50).withColumns(dict.fromkeys(FIELDS, lit("old")))
    records.start_record_edits(
        stream, initial_df, target, ids_per_range=10
    ).awaitTermination()
    assert scanned_ranges[1:] == [{"2"}] * 3
    assert len(list(Path(target.root).glob("population/data/*/id_range=2"))) == 2
    year_by_id = dict(
        collect_rows(records.read_current_records(target).select("id", "year"))
    )
    assert year_by_id == dict.fromkeys(range(50), "old") | {25: "new"}


def test_frames_are_counted_once(run_with_crash, deliveries, target):
    run_with_crash(
        "camera_frames", lambda stream: cameras.start_frame_counts(stream, target)
    )
    counts_by_camera = {frame[1]: [0, 0] for frame in deliveries}
    for _, camera_id, _, payload in deliveries:
        counts_by_camera[camera_id][
            png_size(brute_force.decode_frame_payload(payload)) is None
        ] += 1
    expected = [(camera_id, *counts) for camera_id, counts in counts_by_camera.items()]
    assert_same_rows(collect_rows(cameras.frame_counts(target).read()), expected)


def test_late_or_corrupt_frame_does_not_replace_snapshot(
    run_with_crash, deliveries, target
):
    run_with_crash(
        "camera_frames",
        lambda stream: cameras.start_snapshots(stream, BASELINE_FACE_DETECTOR, target),
    )
    valid_frames = [
        frame
        for frame in deliveries
        if png_size(brute_force.decode_frame_payload(frame[-1]))
    ]
    sorted_frames = sorted(
        valid_frames, key=lambda frame: frame[2].timestamp() if frame[2] else 0
    )
    latest_by_camera = {frame[1]: frame for frame in sorted_frames}
    expected = [
        (
            camera_id,
            frame_id,
            captured_at,
            brute_force.decode_frame_payload(payload),
            len(brute_force.detections(payload)),
        )
        for frame_id, camera_id, captured_at, payload in latest_by_camera.values()
    ]
    assert_same_rows(collect_rows(cameras.snapshots(target).read()), expected)
    display_images = [
        brute_force.decode_frame_payload(row.image)
        for row in cameras.read_display_snapshots(target).collect()
    ]
    assert sorted(display_images) == sorted(row[3] for row in expected)


def test_keyed_table_reads_consistently_across_snapshots_and_deletes_old_versions(
    spark, target
):
    table = KeyedTable(
        target.log("snapshots"), target.log("changes"), "key", batches_per_snapshot=2
    )
    expected_state = {}
    for batch_id, keys in enumerate(
        [["a", "untouched"], [None, "b"], [], ["a"], [None, "a"], []]
    ):
        previous_rows = list(expected_state.items())
        expected_state |= dict.fromkeys(keys, batch_id)
        updates_df = spark.createDataFrame(
            [(key, batch_id) for key in keys], "key string, value int"
        )
        table.upsert(updates_df, batch_id)
        if batch_id:
            assert_same_rows(collect_rows(table.read(before=batch_id)), previous_rows)
    assert list(table.snapshots.folder.versions()) == [4, 6]
    assert list(table.changes.folder.versions()) == [4, 5]
    assert_same_rows(collect_rows(table.read()), list(expected_state.items()))
    lookup_keys_df = spark.createDataFrame(
        [("a",), ("untouched",), ("unknown",)], "key string"
    )
    assert sorted(collect_rows(table.read(keys=lookup_keys_df))) == [
        ("a", 4),
        ("untouched", 0),
    ]


def test_hot_key_is_deduplicated_within_partitions_before_shuffle(spark):
    key_col = when(col("id") % 3 == 0, -1).otherwise(col("id")).alias("key")
    keys = [
        row.key
        for row in deduplicate_within_partitions(
            spark.range(0, 900, 1, 3).select(key_col), "key"
        ).collect()
    ]
    assert sorted(keys) == [-1] * 3 + [n for n in range(900) if n % 3]
