"""Command-line interface for running file-based jobs and exporting predefined queries to Parquet."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import SparkSession

from ladderkey.errors import LadderKeyError
from ladderkey.jobs import csv_keys, protect
from ladderkey.plans.catalog import all_queries
from ladderkey.session import open_session


class Command(NamedTuple):
    """A subcommand whose ``function`` takes a SparkSession plus ``arguments``, listed in command-line order."""

    summary: str
    function: Callable[..., object]
    arguments: Sequence[str]


def _with_parquet_input(job: Callable[..., object]) -> Callable[..., object]:
    return lambda spark, table_path, **kwargs: job(
        spark.read.parquet(table_path), **kwargs
    )


def _write_query(
    spark: SparkSession, name: str, data_dir: str, output_path: str
) -> None:
    all_queries()[name](spark, data_dir).write.parquet(output_path)


COMMANDS = {
    "build-key-file": Command(
        "write the compat key of the value column of CSV files as one CSV file",
        csv_keys.build_key_file,
        ["input_path", "output_path", "threshold", "--members-path"],
    ),
    "resume-key-file": Command(
        "finish a build-key-file that stopped after writing its member folder",
        csv_keys.resume_key_file,
        ["input_path", "output_path", "members_path"],
    ),
    "encode-csv": Command(
        "write CSV files with codes under a key file in place of the value column",
        csv_keys.encode_csv,
        ["input_path", "key_path", "output_path"],
    ),
    "restore-csv": Command(
        "give coded CSV files their exact numbers back, from the key file and its member folder",
        csv_keys.restore_csv,
        ["coded_path", "key_path", "members_path", "output_path"],
    ),
    "ingest-csv": Command(
        "turn CSV files into a typed Parquet table, and quarantine bad files and lines",
        csv_keys.ingest_csv,
        ["input_path", "output_path"],
    ),
    "build-monotone-key": Command(
        "write the order-preserving key of one column of a Parquet table",
        _with_parquet_input(protect.build_monotone_key),
        ["table_path", "column", "threshold", "key_path"],
    ),
    "encode-table": Command(
        "write that key, and the table with codes in place of the column",
        _with_parquet_input(protect.encode_table),
        ["table_path", "column", "threshold", "key_path", "output_path"],
    ),
    "decode-table": Command(
        "write a coded table with its column restored from the stored key",
        _with_parquet_input(protect.decode_table),
        ["table_path", "key_path", "output_path", "column"],
    ),
    "query": Command(
        "write the result of a ready-made query to a new Parquet folder",
        _write_query,
        ["name", "data_dir", "output_path"],
    ),
}


def _build_parser() -> argparse.ArgumentParser:
    argument_options = {
        "threshold": {
            "type": int,
            "help": "the most distinct values that a bucket may hold",
        },
        "name": {
            "choices": sorted(all_queries()),
            "metavar": "name",
            "help": "one of: %(choices)s",
        },
    }
    parser = argparse.ArgumentParser(
        prog="ladderkey", description="Order-preserving keys and codes."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.summary, description=command.summary
        )
        subparser.set_defaults(function=command.function)
        for argument in command.arguments:
            subparser.add_argument(argument, **argument_options.get(argument, {}))
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. On ``LadderKeyError``, print a one-line message and return exit status 1."""
    args = vars(_build_parser().parse_args(argv))
    try:
        args.pop("function")(open_session(), **args)
    except LadderKeyError as error:
        print(f"ladderkey: {error}", file=sys.stderr)
        return 1
    return 0
