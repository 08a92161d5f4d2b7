"""Build, update and query a warehouse of fund trades from the command line."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from fundflow.extract.mapping import CompanyMapping
from fundflow.plans.catalog import discover_jobs
from fundflow.session import build_session
from fundflow.sources.database import read_options
from fundflow.sources.warehouse import Warehouse

DEFAULT_JOB = "create_and_append_companies"


def _parse_setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


# Maps each job parameter to its command-line flag and argparse settings.
_OPTIONS = {
    "data_dir": (
        "--input",
        {
            "required": True,
            "metavar": "SOURCE[,SOURCE]",
            "help": "crawls, warehouses or JSON files of JDBC options",
        },
    ),
    "warehouse_dir": (
        "--warehouse",
        {"required": True, "metavar": "DIR", "help": "the warehouse folder"},
    ),
    "pages_dir": (
        "--pages",
        {"metavar": "DIR", "help": "a folder of saved HTML files with its listing"},
    ),
    "fund_codes": (
        "--funds",
        {"nargs": "+", "metavar": "CODE", "help": "only these funds"},
    ),
    "symbols": (
        "--symbols",
        {"nargs": "+", "metavar": "TICKER", "help": "only these stocks"},
    ),
    "n": (
        "--top",
        {"type": int, "help": "how many funds to list (default %(default)s)"},
    ),
    "host": (
        "--host",
        {"help": "scheme and host of the trade site (default %(default)s)"},
    ),
    "pages_per_side": (
        "--pages-per-side",
        {"type": int, "help": "pages read of each history (default %(default)s)"},
    ),
    "exact": (
        "--exact",
        {"action": "store_true", "help": "miss nothing, however long that takes"},
    ),
    "view": (
        "--view",
        {
            "metavar": "NAME",
            "help": "a view of id and fund whose rows to count as well",
        },
    ),
    "years": (
        "--years",
        {"type": int, "help": "how many years stay live (default %(default)s)"},
    ),
    "steps": (
        "--steps",
        {"type": int, "help": "how many commits to load in (default %(default)s)"},
    ),
    "stop_after": (
        "--stop-after",
        {"type": int, "metavar": "STEPS", "help": "leave the rest to a later run"},
    ),
    "interval": (
        "--every",
        {
            "metavar": "INTERVAL",
            "help": "keep running, looking for new files this often",
        },
    ),
    "jdbc_options": (
        "--jdbc-options",
        {
            "type": read_options,
            "required": True,
            "metavar": "FILE",
            "help": "JSON with url, user and password",
        },
    ),
    "table_names": (
        "--tables",
        {
            "type": _parse_setting,
            "nargs": "+",
            "metavar": "TABLE=NAME",
            "help": "what the database calls a table",
        },
    ),
    "mapping": (
        "--mapping",
        {
            "type": CompanyMapping.from_file,
            "metavar": "FILE",
            "help": "JSON with further headers and synonyms",
        },
    ),
    "statement": (
        "--statement",
        {"required": True, "metavar": "SQL", "help": "a Spark SQL query"},
    ),
}


def sql(spark: SparkSession, warehouse_dir: str, statement: str) -> DataFrame:
    """Query the tables of a warehouse by name."""
    Warehouse(spark, warehouse_dir).register_views()
    return spark.sql(statement)


def warehouse_folders(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """List each table's folders, starting with the obsolete ones eligible for cleanup."""
    warehouse = Warehouse(spark, warehouse_dir)
    rows = []
    for name in warehouse.table_names():
        rows += [(name, folder, True) for folder in warehouse.obsolete_folders(name)]
        rows += [(name, folder, False) for folder in warehouse.folders(name)]
    return spark.createDataFrame(
        rows, "table_name string, folder string, is_obsolete boolean"
    )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing the job's parameters as options."""
    parser = argparse.ArgumentParser(
        "fundflow", description=__doc__, epilog=f"The default job is {DEFAULT_JOB}."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in {
        **discover_jobs(),
        "sql": sql,
        "warehouse_folders": warehouse_folders,
    }.items():
        description = inspect.getdoc(job).replace("``", "")
        _add_options(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )
    return parser


def _add_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        flag, settings = _OPTIONS[parameter.name]
        parser.add_argument(
            flag, dest=parameter.name, default=parameter.default, **settings
        )
    parser.add_argument(
        "--output", metavar="DIR", help="write the whole result to this new folder"
    )
    parser.add_argument(
        "--format",
        choices=("parquet", "csv", "json"),
        default="parquet",
        help="of --output",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print without --output",
    )
    parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    parser.set_defaults(job=job)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified in ``argv``, then print or write its result."""
    argv = list(sys.argv[1:] if argv is None else argv)
    if argv and argv[0].startswith("--") and argv[0] != "--help":
        argv.insert(0, DEFAULT_JOB)
    arguments = vars(build_parser().parse_args(argv))
    job, output, file_format, show_limit = (
        arguments.pop(name) for name in ("job", "output", "format", "show")
    )

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fundflow").setLevel(logging.INFO)
    spark = build_session(settings=dict(arguments.pop("conf") or []))
    result = job(spark, **arguments)
    if output:
        result.write.format(file_format).option("header", True).save(output)
    else:
        result.show(show_limit, truncate=False)
