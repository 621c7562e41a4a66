"""Streaming counts survive stops, restarts and a replayed batch."""

import os
import shutil

from pyspark.sql import functions as F

from staylens.operators.calendar import booked_nights_per_listing
from staylens.operators.guests import review_counts_by_city
from staylens.plans.streams import run_booked_nights, run_review_counts
from staylens.sources.tables import CALENDAR, LISTINGS, REVIEWS, load
from staylens.streaming.counts import SNAPSHOTS
from tests.compare import assert_same_rows
from tests.conftest import sf_dir


def _split(df, folder, parts):
    """Write ``df`` as ``parts`` Parquet folders of shuffled rows; return their paths."""
    shuffled = df.withColumn("_part", (F.rand(seed=11) * parts).cast("int"))
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part{i}")
        shuffled.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _move_in(paths, incoming):
    os.makedirs(incoming, exist_ok=True)
    for path in paths:
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                shutil.copy(os.path.join(path, name),
                            os.path.join(incoming, f"{os.path.basename(path)}-{name}"))


def test_booked_nights_resume_after_stop_and_replay(spark, scratch):
    base = sf_dir("sf0.01")
    calendar = load(spark, base, CALENDAR)
    work = os.path.join(scratch, "stream-booked")
    parts = _split(calendar, os.path.join(work, "staged"), 4)
    incoming = os.path.join(work, "incoming")
    job = os.path.join(work, "job")

    _move_in(parts[:2], incoming)
    first = run_booked_nights(spark, incoming, job, max_files_per_trigger=1, state_partitions=4)
    assert first.count() > 0

    # Forget the last commit, as if the job died after writing that batch's
    # output: the batch must run again without counting twice.
    commits = os.path.join(job, "checkpoint", "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)

    _move_in(parts[2:], incoming)
    final = run_booked_nights(spark, incoming, job, max_files_per_trigger=1)
    assert_same_rows(final.collect(), booked_nights_per_listing(calendar).collect())


def test_snapshots_replace_earlier_batches(spark, scratch):
    """Reading takes the newest complete snapshot and later batches; a replay changes nothing."""
    calendar = load(spark, sf_dir("odd"), CALENDAR)
    work = os.path.join(scratch, "stream-snapshots")
    parts = _split(calendar, os.path.join(work, "staged"), 6)
    incoming, job = os.path.join(work, "incoming"), os.path.join(work, "job")
    result = os.path.join(job, "result")
    _move_in(parts[:5], incoming)
    run_booked_nights(spark, incoming, job, max_files_per_trigger=1, snapshot_every=2)
    stored = os.listdir(os.path.join(result, SNAPSHOTS))
    assert sorted(name.split("-")[0] for name in stored) == ["through=1", "through=3"]

    # A snapshot that was cut off (made up here, without the mark of a complete write) is not read.
    os.makedirs(os.path.join(result, SNAPSHOTS, "through=4-cut-off"))
    commits = os.path.join(job, "checkpoint", "commits")
    for name in ("4", ".4.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    _move_in(parts[5:], incoming)
    final = run_booked_nights(spark, incoming, job, max_files_per_trigger=1, snapshot_every=2)
    assert_same_rows(final.collect(), booked_nights_per_listing(calendar).collect())
    read = {part for path in final.inputFiles() for part in path.split("/") if "=" in part}
    assert {name.split("-")[0] for name in read} == {"through=3", "batch_id=4", "batch_id=5"}


def test_review_counts_resume(spark, scratch):
    base = sf_dir("odd")
    reviews, listings = load(spark, base, REVIEWS), load(spark, base, LISTINGS)
    work = os.path.join(scratch, "stream-reviews")
    parts = _split(reviews, os.path.join(work, "staged"), 3)
    incoming = os.path.join(work, "incoming")
    job = os.path.join(work, "job")
    _move_in(parts[:1], incoming)
    run_review_counts(spark, incoming, listings, job)
    _move_in(parts[1:], incoming)
    final = run_review_counts(spark, incoming, listings, job)
    assert_same_rows(final.collect(), review_counts_by_city(reviews, listings).collect())
