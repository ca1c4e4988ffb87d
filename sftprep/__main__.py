"""Command line: ``python -m sftprep --input <landed JSON> --output <folder>``."""

import argparse
import logging
import sys

from pyspark.sql import SparkSession

from sftprep.plans.batch import prepare_dataset
from sftprep.session import build_session


def parse_args(argv=None) -> argparse.Namespace:
    """Flags of the batch job; --input and --output are required."""
    p = argparse.ArgumentParser(prog="sftprep", description="Prepare an instruction-tuning dataset.")
    p.add_argument("--input", required=True, help="landed JSON files (folder or glob), or a Parquet table of them")
    p.add_argument("--output", required=True, help="output folder; earlier output there is replaced")
    p.add_argument("--input-format", choices=("json", "record-table"), default="json")
    p.add_argument("--split", choices=("random", "content-hash"), default="random")
    p.add_argument("--seed", type=int, default=42)
    p.add_argument("--mode", choices=("PERMISSIVE", "FAILFAST"), default="PERMISSIVE",
                   help="PERMISSIVE reads a broken file as one empty record; FAILFAST stops the job")
    p.add_argument("--max-output-words", type=int, default=400)
    return p.parse_args(argv)


def main(argv=None) -> int:
    """Run the batch job; a session the caller already has is kept open."""
    args = parse_args(argv)
    logger = logging.getLogger("sftprep")
    logger.setLevel(logging.INFO)
    if not any(getattr(h, "stream", None) is sys.stdout for h in logger.handlers):
        report = logging.StreamHandler(sys.stdout)
        report.setFormatter(logging.Formatter("%(message)s"))
        logger.addHandler(report)
    existing = SparkSession.getActiveSession()
    spark = build_session()
    try:
        prepare_dataset(
            spark,
            args.input,
            args.output.rstrip("/"),
            input_format=args.input_format,
            split_method=args.split,
            seed=args.seed,
            max_len=args.max_output_words,
            mode=args.mode,
        )
    finally:
        if existing is None:
            spark.stop()
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
