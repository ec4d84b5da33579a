"""The command-line runner: every job is reachable by name, and a run writes the job's result."""

import os

import pytest

from tradewind.__main__ import main


def test_settings_reach_the_job(spark, sf, scratch):
    assert main(["trade_metrics", sf, f"{scratch}/five", "--set", "length=5 minutes"]) == 0
    got = spark.read.parquet(f"{scratch}/five")
    assert got.where("unix_seconds(window_end) - unix_seconds(window_start) <> 300").count() == 0 < got.count()


def test_two_runs_on_one_checkpoint_publish_once(spark, sf, scratch):
    folders = ["--set", f"checkpoint={scratch}/checkpoint", "--set", f"output={scratch}/topic"]
    main(["ingest_frames_stream", sf, f"{scratch}/first", *folders])
    main(["ingest_frames_stream", sf, f"{scratch}/second", *folders])
    first, second = (spark.read.parquet(f"{scratch}/{n}") for n in ("first", "second"))
    assert first.count() == second.count() == second.select("recv_id").distinct().count() > 0


def test_unknown_settings_are_refused():
    with pytest.raises(SystemExit, match="unknown setting"):
        main(["trade_metrics", "in", "out", "--set", "colour=red"])
