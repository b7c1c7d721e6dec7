"""The work folder comes from the session; the recommended settings apply."""

from __future__ import annotations

from meterline import session


def test_work_root_is_the_sessions_checkpoint_folder(spark):
    root = session.work_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    assert session.work_root(spark) == root


def test_build_session_applies_recommended_settings():
    spark = session.build_session("local[2]")
    for key in ("spark.sql.session.timeZone", "spark.sql.codegen.hugeMethodLimit", "spark.sql.adaptive.enabled"):
        assert spark.conf.get(key) == session.RECOMMENDED_CONF[key]
