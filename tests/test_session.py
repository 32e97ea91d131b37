"""Session preparation: UTC, a checkpoint folder, and unique run folders."""

from stratus.session import prepare_session, run_dir, shared_root


def test_prepare_session_pins_utc_and_checkpoint_folder(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    prepare_session(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    assert spark.sparkContext.getCheckpointDir()


def test_run_folders_are_unique_and_under_the_shared_root(spark):
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(shared_root(spark)) and b.startswith(shared_root(spark))
