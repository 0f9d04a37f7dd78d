"""Intermediate tables are removed at the end of their block, and nothing else is."""

from relaykit.session import folder_exists, fresh_dir, intermediates, materialise


def test_intermediates_are_removed(spark):
    kept, outer = fresh_dir(spark, "kept"), materialise(spark.range(3), "outer")
    with intermediates(spark):
        table = materialise(spark.range(5), "inner")
        inner = table.inputFiles()[0].rsplit("/", 1)[0]
        table.write.parquet(kept)
    assert not folder_exists(spark, inner)
    assert outer.count() == 3 and spark.read.parquet(kept).count() == 5
