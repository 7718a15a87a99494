"""CLI for the report job. Run ``python -m logtally CONFIG OUTPUT``, or pass this file to spark-submit."""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import SparkSession

from logtally.jobs.log_report import run_from_config
from logtally.jobs.settings import InvalidSettingsError


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job and print its output folders. Exit with status 2 on invalid arguments or settings."""
    parser = argparse.ArgumentParser(
        prog="logtally", description="Report each day's top visitors and top URLs."
    )
    parser.add_argument("config", help="TOML file with the settings")
    parser.add_argument(
        "output", help="folder in which each output gets a folder of its own"
    )
    parser.add_argument(
        "--stamp",
        help="suffix of the output folders (default: the time in milliseconds)",
    )
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("logtally").getOrCreate()
    try:
        outputs = run_from_config(spark, args.config, args.output, args.stamp)
    except InvalidSettingsError as error:
        parser.error(str(error))
    for name, folder in asdict(outputs).items():
        if folder:
            print(f"{name}: {folder}")


if __name__ == "__main__":
    main()
