"""The command line lists every report and writes one."""

import os

from staylens.__main__ import main
from staylens.plans.catalog import all_queries
from tests.conftest import sf_dir


def test_list_names_every_report(capsys):
    assert main(["list"]) == 0
    names = [line.split("\t")[0] for line in capsys.readouterr().out.splitlines()]
    assert names == sorted(all_queries())
    assert all(line.split("\t")[1] for line in capsys.readouterr().out.splitlines())


def test_run_writes_the_report(spark, scratch):
    out = os.path.join(scratch, "cli-top-hosts")
    assert main(["run", "top_hosts_by_city", "--tables", sf_dir("sf0.01"), "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["city", "host_id", "income", "rank"]
    assert written.count() > 0


def test_explain_prints_the_plan(spark, capsys):
    assert main(["explain", "booked_nights_per_listing", "--tables", sf_dir("sf0.01")]) == 0
    out = capsys.readouterr().out
    assert "Physical Plan" in out and "EqualTo(available,f)" in out
