"""Steps of a stored job don't keep their shuffle files."""

import subprocess

from pyspark.sql import functions as F

from staylens.session import without_old_shuffles

SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def test_shuffle_files_go_when_a_step_ends(spark, tmp_path):
    def shuffle_bytes():
        manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        return sum(int(subprocess.check_output(["du", "-sb", str(folder)]).split()[0])
                   for folder in manager.localDirs())

    @without_old_shuffles
    def store(rows, name):
        assert rows.sparkSession.conf.get(SETTING) == "true"
        rows.groupBy("key").agg(F.count("*").alias("n")).write.parquet(str(tmp_path / name))

    rows = spark.range(500_000).select(F.xxhash64("id").alias("key"))
    before = shuffle_bytes()
    store(rows, "counts")
    assert shuffle_bytes() - before < 1_000_000  # the shuffle itself takes several MB
    assert spark.conf.get(SETTING) == "false"
    assert spark.read.parquet(str(tmp_path / "counts")).count() == 500_000
