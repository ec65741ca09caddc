from vacancyscope import workspace


def test_store_root_follows_the_checkpoint_folder(spark):
    previous = spark.conf.get(workspace.STORE_CONF, None)
    if previous:
        spark.conf.unset(workspace.STORE_CONF)
    try:
        root = workspace.store_root(spark)
        assert root.startswith(spark.sparkContext.getCheckpointDir().rstrip("/"))
    finally:
        if previous:
            spark.conf.set(workspace.STORE_CONF, previous)


def test_configured_store_folder_wins(spark, tmp_dir):
    previous = spark.conf.get(workspace.STORE_CONF, None)
    spark.conf.set(workspace.STORE_CONF, tmp_dir)
    try:
        assert workspace.store_root(spark) == tmp_dir
        first, second = workspace.new_run_dir(spark, "job"), workspace.new_run_dir(spark, "job")
        assert first != second and first.startswith(tmp_dir + "/job/")
    finally:
        if previous:
            spark.conf.set(workspace.STORE_CONF, previous)
        else:
            spark.conf.unset(workspace.STORE_CONF)
