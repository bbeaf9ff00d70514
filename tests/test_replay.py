"""Check that a table is staged for replay without a sort."""

import glob
import time

import pyarrow as pa

from ovenlog.streaming import replay


def test_partitioned_write_starts_before_input_is_fully_read(
    spark, tmp_path, monkeypatch
):
    scratch_dir = str(tmp_path)
    part_col = replay.PART_COLUMN

    def yield_rows_then_file_count(_):
        for _ in range(10):
            yield pa.record_batch(
                {"n_files": [0] * 30_000, part_col: [1, 2, 3] * 10_000}
            )
        deadline = time.monotonic() + 20
        while (
            len(files := glob.glob(f"{scratch_dir}/**/part-*", recursive=True)) < 3
            and time.monotonic() < deadline
        ):
            time.sleep(0.05)
        yield pa.record_batch({"n_files": [len(files)], part_col: [1]})

    monkeypatch.setattr(replay, "scratch_folder", lambda *_: scratch_dir)
    df = spark.range(1, numPartitions=1).mapInArrow(
        yield_rows_then_file_count, f"n_files bigint, {part_col} bigint"
    )
    replay.Replay(df, "n_files bigint")
    assert spark.read.parquet(f"{scratch_dir}/held").selectExpr(
        "count(*)", "max(n_files)"
    ).first() == (300_001, 3)
