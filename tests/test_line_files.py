"""Tests for writing and replaying many small text files. All input lines are synthetic."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, timestamp_seconds

from millrace.sinks.line_files import write_line_files
from millrace.sources.replay import Replay
from tests.support import collect_tuples

RAW_LINE_SCHEMA = "slot int, file_id long, raw_line string"


@pytest.mark.parametrize("deliveries", [0, 1, 2])
def test_replay_avoids_per_file_directories_and_checksums_and_cleans_up(
    spark, path, deliveries
):
    lines_df = spark.range(600).selectExpr(
        "id % 200 AS file_id", "string(id) AS raw_line"
    )
    delivery_time = timestamp_seconds(col("file_id") % 2)
    work_dir = Path(path("a feed"))
    with Replay(
        lines_df, str(work_dir), delivery_time, format="text", files_by=["file_id"]
    ) as replay:
        assert len(list(work_dir.rglob("file_id=*.txt"))) == 200
        assert len(list(work_dir.rglob("*"))) < 2 * 200
        for _ in range(deliveries):
            replay.deliver_next()
        assert collect_tuples(replay.read()) == sorted(
            (str(n),) for n in range(600) if n % 2 < deliveries
        )
    assert not list(work_dir.iterdir())


def test_write_line_files_preserves_content_and_is_idempotent(spark, frame, path):
    lines = ["", " \t", "é😀\u2028", "return\r", "nul\0", "twice", "twice"]
    lines_df = frame(RAW_LINE_SCHEMA, *((0, -7, line) for line in lines)).repartition(
        2, "file_id"
    )
    for _ in range(2):
        write_line_files(lines_df, path("lines"), "raw_line", "slot", ["file_id"])
    stored_df = spark.read.text(path("lines"), lineSep="\n", recursiveFileLookup=True)
    actual_df = stored_df.select("_metadata.file_name", "value")
    assert collect_tuples(actual_df) == [
        ("file_id=-7.txt", line) for line in sorted(lines)
    ]
