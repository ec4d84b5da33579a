"""Run one job over a folder of feed tables and write its result as Parquet.

    python -m tradewind trade_metrics /data/feed /data/out/trade_metrics

Jobs take their settings by name, such as window length, watermark delay, time
stamp, checkpoint and output folders:

    python -m tradewind trade_metrics /data/feed /data/out/five --set length="5 minutes"
    python -m tradewind ingest_frames_stream /data/feed /data/out/topic --set checkpoint=/data/ckpt --set output=/data/topic

The session comes from the environment (``spark-submit`` settings or a local
default); set ``spark.checkpoint.dir`` to shared storage on a cluster.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import json
import sys

from pyspark.sql import SparkSession

from tradewind.plans import consumers, feed, history, prices, records, sessions, store, streams

JOBS = {
    name: getattr(module, attr)
    for module, names in (
        (feed, ("classify_frames", "frame_outcome_counts", "rejected_frames", "routing_key_load", "frame_trades",
                "mixed_symbol_frames", "session_activity", "feed_gaps", "duplicate_frames", "frames_to_metrics",
                "ingest_frames", "watchlist_coverage", "unsubscribed_trades",
                "session_window_metrics", "payload_schema_drift")),
        (records, ("trade_metrics", "decode_trades", "decode_failures", "dedup_records", "metrics_deduplicated",
                   "record_key_mismatch", "partition_load", "ingest_delay_quantiles", "wild_trade_times",
                   "field_quality_report", "land_trades_by_day", "symbol_activity", "window_metrics_multi",
                   "sliding_window_metrics", "price_ema_job", "pending_windows", "late_trade_drops",
                   "lateness_histogram", "preview_batch", "approx_symbols_per_hour", "conform_metrics",
                   "watchlist_metrics", "upsert_metrics_store", "reconcile_store", "symbol_volume_leaders",
                   "trade_candles", "lost_records", "rekey_topic")),
        (store, ("write_metrics_by_day", "symbol_window_lookup", "compact_stored_metrics", "stored_replays",
                 "latest_stored_metrics", "stored_window_lengths", "export_metrics_jdbc")),
        (streams, ("trade_metrics_stream", "metrics_to_store", "frames_to_metrics_stream", "stream_frame_outcomes",
                   "ingest_frames_stream", "stream_decode_failures", "price_jump_alerts", "feed_to_store")),
        (consumers, ("late_trade_corrections", "quiet_feed_flush", "stream_progress_log", "open_window_state")),
        (sessions, ("session_match_stream",)),
        (history, ("metrics_rollup_store", "write_with_counts", "symbol_point_lookup")),
        (prices, ("quarantine_bad_prices", "symbol_correlations")),
    )
    for attr in names
    for name in (attr.removesuffix("_job"),)
}


def settings(job, given: list[str]) -> dict:
    """``name=value`` settings as keyword arguments of ``job``; numbers and times take the type of the default."""
    known, out = inspect.signature(job).parameters, {}
    for setting in given:
        name, sign, value = setting.partition("=")
        if not sign or name not in list(known)[2:]:
            raise SystemExit(f"unknown setting {setting!r}; the job has {', '.join(list(known)[2:]) or 'none'}")
        default = known[name].default
        if isinstance(default, dt.datetime):
            out[name] = dt.datetime.fromisoformat(value)
        else:
            is_text = isinstance(default, str) or "str" in str(known[name].annotation)
            out[name] = value if is_text else json.loads(value)
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tradewind", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("base", help="folder holding <table>.parquet for each feed table")
    parser.add_argument("output", help="folder to write the job's result to (replaced)")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a setting of the job")
    args = parser.parse_args(argv)
    chosen = settings(JOBS[args.job], args.set)
    spark = SparkSession.builder.appName(f"tradewind-{args.job}").config("spark.sql.session.timeZone", "UTC").getOrCreate()
    JOBS[args.job](spark, args.base, **chosen).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
