"""Command-line interface: ``python -m tillroll JOB DATA_DIR``."""

import argparse
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, format_string, isnotnull, when

from tillroll.plans.catalog import JOBS, job_options
from tillroll.session import build_session
from tillroll.sources.csv_files import write_csv

Jobs = Mapping[str, Callable[..., DataFrame]]

_OPTION_HELP = {
    "output_dir": "folder for the job's tables (default: a new one under spark.checkpoint.dir)",
    "namespace": "how the catalog's namespaces for the three layers begin (default: ecommerce)",
}
_PERCENTAGE_SUFFIXES = ("share", "_rate", "_probability")


def main(
    argv: Sequence[str] | None = None, jobs: Jobs = JOBS, program: str = "tillroll"
) -> None:
    args = _build_parser(jobs, program).parse_args(argv)
    spark = build_session(args.master, dict(args.conf))
    job = jobs[args.job]
    result_df = job(
        spark, args.data_dir, **{name: getattr(args, name) for name in job_options(job)}
    )
    if args.save_csv:
        write_csv(result_df, args.save_csv)
    elif args.save_parquet:
        result_df.write.parquet(args.save_parquet)
    else:
        format_for_display(result_df).show(args.rows, truncate=40)


def format_for_display(df: DataFrame) -> DataFrame:
    """Format fractions as percentages with one decimal place, and correlations with two decimal places."""
    formatted_cols = {}
    for name in df.columns:
        if name.endswith(_PERCENTAGE_SUFFIXES):
            formatted_cols[name] = format_string("%.1f%%", col(name) * 100)
        elif name == "pearson_r":
            formatted_cols[name] = format_string("%.2f", name)
    return df.withColumns(
        {name: when(isnotnull(name), text) for name, text in formatted_cols.items()}
    )


def _build_parser(jobs: Jobs, program: str) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog=program, description="Run a job on the tables of a data folder."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        summary = job.__doc__.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=job.__doc__)
        subparser.add_argument(
            "data_dir", help="folder with the input tables, or with a warehouse"
        )
        for option in job_options(job):
            subparser.add_argument(
                f"--{option.replace('_', '-')}", help=_OPTION_HELP.get(option)
            )
        output_group = subparser.add_mutually_exclusive_group()
        output_group.add_argument(
            "--rows", type=int, default=20, help="rows of the result to print"
        )
        output_group.add_argument(
            "--save-csv", metavar="PATH", help="write the result to this new folder"
        )
        output_group.add_argument(
            "--save-parquet", metavar="PATH", help="write the result to this new folder"
        )
        subparser.add_argument(
            "--master", help="Spark master (default: that of spark-submit, or local)"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            type=_parse_setting,
            metavar="KEY=VALUE",
            help="Spark setting",
        )
    return parser


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value
