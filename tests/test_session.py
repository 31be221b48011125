import os

from quarry.session import SHUFFLE_CLEANUP, discard, materialize


def test_discard_deletes_only_folders_named_by_materialize(spark, tmp_path):
    own = materialize(spark.range(10), "scratch")
    given = materialize(spark.range(10), path=str(tmp_path / "kept"))
    folder = os.path.dirname(own.inputFiles()[0].removeprefix("file://"))
    assert own.count() == 10 and os.path.isdir(folder)
    discard(own, given, spark.range(3))
    assert not os.path.exists(folder)
    assert given.count() == 10


def test_materialize_leaves_the_session_settings_alone(spark):
    before = spark.conf.get(SHUFFLE_CLEANUP)
    grouped = spark.range(100).selectExpr("id % 7 AS k").groupBy("k").count()
    assert materialize(grouped).count() == grouped.count() == 7
    assert spark.conf.get(SHUFFLE_CLEANUP) == before
