"""Streams give the same result for a table in one file and in a folder of part files."""

from __future__ import annotations

import os

from panelwise.plans import streams


def test_single_file_and_folder(spark, data_dir, scratch_dir):
    root = f"{data_dir}/sf0.001"
    for name in os.listdir(root):
        os.symlink(f"{root}/{name}", f"{scratch_dir}/{name}") if name != "payroll.parquet" else None
    spark.read.parquet(f"{root}/payroll.parquet").repartition(4).write.parquet(f"{scratch_dir}/payroll.parquet")
    one, many = streams.annual_wages_stream(spark, root), streams.annual_wages_stream(spark, scratch_dir)
    assert one.count() > 0 and one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0
