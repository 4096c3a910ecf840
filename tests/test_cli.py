"""The command-line entry point finds every runnable query and writes a result."""

from __future__ import annotations

from tallyspark.__main__ import main, runnable


def test_main_writes_output(spark, small_dir, work_dir):
    assert main(["item_count_extremes", small_dir, "--output", f"{work_dir}/out"]) == 0
    row = spark.read.parquet(f"{work_dir}/out").first()
    assert row.total_interactions > 0
