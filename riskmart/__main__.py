"""Command line.

    python -m riskmart JOB --data DIR --out DIR [--as-of DATE] [--extracts DIR]
    python -m riskmart stream STREAM --data LANDING --out TABLE --checkpoint DIR [--continuous] [--runs RUNS]
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from riskmart.jobs import JOBS


STREAMS = ["validator-run-counts", "order-intake-counts", "telco-scores", "points-state"]


def stream_main(argv) -> None:
    from riskmart.streaming.jobs import run_landing_stream

    parser = argparse.ArgumentParser(prog="riskmart stream")
    parser.add_argument("stream", choices=STREAMS)
    parser.add_argument("--data", required=True, help="landing folder of appended Parquet files")
    parser.add_argument("--out", required=True, help="stored table folder")
    parser.add_argument("--checkpoint", required=True, help="checkpoint folder on shared storage")
    parser.add_argument("--runs", default=None, help="landing folder of validator runs (telco-scores)")
    parser.add_argument("--continuous", action="store_true", help="keep running, one batch a minute")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"riskmart-stream-{args.stream}").getOrCreate()
    run_landing_stream(spark, args.stream, args.data, args.out, args.checkpoint, not args.continuous, args.runs)


def main(argv=None) -> None:
    import sys

    argv = sys.argv[1:] if argv is None else argv
    if argv and argv[0] == "stream":
        stream_main(argv[1:])
        return
    parser = argparse.ArgumentParser(prog="riskmart")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--data", required=True, help="folder of landing tables")
    parser.add_argument("--out", required=True, help="folder of outputs")
    parser.add_argument("--as-of", default=None, help="run date (audit and mart jobs)")
    parser.add_argument("--extracts", default=None, help="folder of optional extracts (mart jobs)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"riskmart-{args.job}").getOrCreate()
    kwargs = {}
    if args.as_of and args.job in ("validator-audit", "order-mart", "validator-mart"):
        kwargs["as_of"] = args.as_of
    if args.extracts and args.job in ("order-mart", "validator-mart"):
        kwargs["extracts_dir"] = args.extracts
    result = JOBS[args.job](spark, args.data, args.out, **kwargs)
    if result is not None:
        print(json.dumps(result, default=str))


if __name__ == "__main__":
    main()
