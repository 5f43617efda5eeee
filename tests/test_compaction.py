"""Merging the files of the ride archive."""

from __future__ import annotations

import pytest

from ridelake.sources.tables import read_raw
from ridelake.streaming import compaction


def test_few_files_with_every_message(spark, small_dir, scratch_dir):
    read_raw(spark, small_dir, "ride_messages").repartition(40).write.parquet(scratch_dir + "/landed")
    landed = spark.read.parquet(scratch_dir + "/landed")
    copy = compaction.compact(spark, landed, rows_per_file=landed.count() // 2)
    assert len(copy.inputFiles()) <= 3 < len(landed.inputFiles())
    assert copy.exceptAll(landed).count() == landed.exceptAll(copy).count() == 0
    assert sorted(copy.inputFiles()) == sorted(spark.table(compaction.COMPACT_TABLE).inputFiles())


@pytest.mark.parametrize("damage", ["offset > 5", "nullif(value, X'') as value"])
def test_a_copy_that_differs_is_not_published(spark, small_dir, monkeypatch, damage):
    # Made-up damage while writing: a lost message, or an empty value that becomes NULL.
    messages = read_raw(spark, small_dir, "ride_messages").selectExpr(
        "key", "if(offset < 3, X'', value) as value", "topic", "partition", "offset", "timestamp")

    def write(df, path, **_):
        (df.where(damage) if " as " not in damage else df.selectExpr("key", damage, *df.columns[2:])).write.parquet(path)

    monkeypatch.setattr(compaction, "write_parquet", write)
    with pytest.raises(RuntimeError, match="nothing published"):
        compaction.compact(spark, messages, table="never_published")
    assert not spark.catalog.tableExists("never_published")


def test_no_messages(spark, small_dir):
    none = read_raw(spark, small_dir, "ride_messages").where("false")
    assert compaction.message_figures(compaction.compact(spark, none)).count() == 0
