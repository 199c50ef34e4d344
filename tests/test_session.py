import os

from orderlake import session


def test_remove_intermediate_removes_only_its_own_tables(spark):
    session.remove_intermediate(spark)
    kept = session.scratch_path(spark, "kept")
    spark.range(3).write.parquet(kept)
    stored = session.cut_lineage(spark.range(5), "numbers")
    folder = os.path.dirname(stored.inputFiles()[0].removeprefix("file://"))
    assert stored.count() == 5 and os.path.isdir(folder)
    assert session.remove_intermediate(spark) == 1
    assert not os.path.exists(folder)
    assert spark.read.parquet(kept).count() == 3
