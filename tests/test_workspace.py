from sensorflow.workspace import checkpoint_root, pin_utc, run_dir


def test_run_dirs_are_new_folders_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b
    assert a.startswith(f"{root}/sensorflow/job/") and b.startswith(f"{root}/sensorflow/job/")


def test_checkpoint_root_reads_the_session_setting(spark):
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert configured is not None
    assert checkpoint_root(spark) == configured.rstrip("/")


def test_pin_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Montevideo")
    pin_utc(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
