"""Working folders: the checkpoint folder comes from the session; intermediates are written under it."""

from __future__ import annotations

from pyspark.sql import functions as F

from steeped.session import checkpoint_dir, materialize, work_path


def test_work_paths_are_fresh_and_under_the_checkpoint_folder(spark):
    base = checkpoint_dir(spark)
    a, b = work_path(spark, "x"), work_path(spark, "x")
    assert a != b and a.startswith(base.rstrip("/") + "/")


def test_materialize_keeps_rows_and_types(spark):
    df = spark.range(10).select(F.col("id"), F.lit("2025-01-01 10:00:00").cast("timestamp_ntz").alias("ts"))
    out = materialize(df, "test")
    assert out.schema == df.schema or [f.dataType for f in out.schema] == [f.dataType for f in df.schema]
    assert sorted(r.id for r in out.collect()) == list(range(10))
