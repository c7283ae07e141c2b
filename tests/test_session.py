"""What stored rows leave on disk."""

import os
import time

from ledgerlens import session


def shuffle_files(spark):
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}


def test_storing_rows_leaves_no_shuffle_files(spark):
    before = shuffle_files(spark)
    rows = session.stored(spark.range(1000).repartition(5, "id"))
    end = time.time() + 10
    while (left := shuffle_files(spark) - before) and time.time() < end:
        time.sleep(0.2)
    assert not left and rows.count() == 1000
    assert spark.conf.get(session.SHUFFLE_CLEANUP_CONF, "false") == "false"


def test_rows_stored_for_now_are_deleted_at_the_end(spark):
    folder = session.ensure_checkpoint_dir(spark).removeprefix("file:")
    before = set(os.listdir(folder))
    with session.stored_for_now(spark) as store:
        assert store(spark.range(7)).count() == 7 and store(spark.range(3)).count() == 3
        assert len(set(os.listdir(folder)) - before) == 1
    assert set(os.listdir(folder)) == before
