"""Command-line interface to run the refresh jobs, query their output, or run a built-in query."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from fleetfolio.functions.top_matches import SearchSpec
from fleetfolio.operators.fleet.measures import EQUIPMENT_METRICS
from fleetfolio.operators.search.vector_index import INDEX_SUFFIX, get_index
from fleetfolio.plans.equipment import refresh_equipment, load_fleet_views
from fleetfolio.plans.search import refresh_index
from fleetfolio.plans.snapshots import count_table_rows, count_stored_table_rows
from fleetfolio.queries.inputs import get_feed_paths
from fleetfolio.queries.registry import discover_queries
from fleetfolio.session import create_local_session
from fleetfolio.sources.files import FileFolder, FileSource, PackedFiles
from fleetfolio.sources.keyed_table import TableNotFound
from fleetfolio.sources.warehouse import Warehouse
from fleetfolio.streaming.documents import CHUNK_TABLE

# Parsers for query options, keyed by the type of the option's default value.
OPTION_PARSERS = {
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:33} {inspect.getdoc(query).splitlines()[0]}")
        return
    spark = (
        create_local_session()
        if arguments.local
        else SparkSession.builder.getOrCreate()
    )
    try:
        result_df = arguments.action(spark, arguments)
        if arguments.save:
            result_df.write.parquet(arguments.save)
        else:
            result_df.show(arguments.rows, truncate=arguments.width)
    except (AnalysisException, FileExistsError, TableNotFound, ValueError) as error:
        raise SystemExit(f"fleetfolio: {error}") from error


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Run a built-in query over a folder of input tables."""
    query = discover_queries()[arguments.name]
    defaults = query.__kwdefaults__ or {}
    if unknown := [name for name, _ in arguments.set if name not in defaults]:
        raise ValueError(
            f"{arguments.name} has no option {unknown[0]}; it has: {', '.join(defaults) or 'none'}"
        )
    options = {
        name: OPTION_PARSERS.get(type(defaults[name]), str)(text)
        for name, text in arguments.set
    }
    return query(spark, arguments.data, **options)


def _refresh_equipment(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Ingest new reports and feed files, rebuild the views, and show each table's row count."""
    warehouse = Warehouse.at(spark, arguments.warehouse)
    feeds = get_feed_paths(arguments.feeds)
    stored_tables = refresh_equipment(
        warehouse, arguments.reports, feeds, arguments.as_of
    )
    return count_stored_table_rows(warehouse, stored_tables, "table")


def _query_metrics(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Evaluate measures over a refreshed warehouse, or list the model's fields if no measures are given."""
    if not arguments.measures:
        return EQUIPMENT_METRICS.describe(spark).drop("sql")
    views = load_fleet_views(Warehouse.at(spark, arguments.warehouse), arguments.as_of)
    return EQUIPMENT_METRICS.query(
        views, arguments.by, arguments.measures, dict(arguments.where)
    )


def _refresh_search(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Parse, chunk and index new library files, and show the index's row count."""
    index = refresh_index(
        Warehouse.at(spark, arguments.warehouse),
        arguments.library,
        pattern=arguments.pattern,
    )
    return count_table_rows({CHUNK_TABLE + INDEX_SUFFIX: index.read()}, "table")


def _search(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Search an indexed library for the passages most similar to each question."""
    index = get_index(
        Warehouse.at(spark, arguments.warehouse), CHUNK_TABLE + INDEX_SUFFIX
    )
    questions_df = spark.createDataFrame(
        [(text,) for text in set(arguments.questions)], "question string"
    )
    spec = SearchSpec(
        "question",
        ("source_uri", "chunk_position"),
        arguments.k,
        carried=("chunk_to_retrieve",),
    )
    return index.search(questions_df, "question", spec)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fleetfolio", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")

    def add_command(
        name: str, action, needs_warehouse: bool = True, needs_as_of: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        subparser.add_argument(
            "--local",
            action="store_true",
            help="use a session tuned for this machine alone",
        )
        subparser.add_argument(
            "--rows", type=int, default=60, help="how many result rows to show"
        )
        subparser.add_argument(
            "--width",
            type=int,
            default=60,
            help="how many characters of a value to show; 0 for all",
        )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the whole result to a new Parquet folder instead",
        )
        if needs_warehouse:
            subparser.add_argument(
                "--warehouse", required=True, help="the folder of the stored tables"
            )
        if needs_as_of:
            subparser.add_argument(
                "--as-of",
                type=date.fromisoformat,
                default=date.today(),
                help="by default, today",
            )
        return subparser

    run_parser = add_command("run", _run_query, needs_warehouse=False)
    run_parser.add_argument("name", choices=discover_queries(), metavar="NAME")
    run_parser.add_argument(
        "--data", required=True, help="the folder of the input tables"
    )
    run_parser.add_argument(
        "--set", type=_parse_key_value, nargs="+", default=[], metavar="OPTION=VALUE"
    )

    equipment_parser = add_command(
        "refresh-equipment", _refresh_equipment, needs_as_of=True
    )
    equipment_parser.add_argument(
        "--reports",
        type=_create_file_source,
        required=True,
        help="a folder of files, or a .parquet table",
    )
    equipment_parser.add_argument(
        "--feeds", required=True, help="the folder of the four operational feeds"
    )

    metrics_parser = add_command("metrics", _query_metrics, needs_as_of=True)
    metrics_parser.add_argument("--measures", nargs="+", default=[])
    metrics_parser.add_argument("--by", nargs="+", default=[], metavar="DIMENSION")
    metrics_parser.add_argument(
        "--where",
        type=_parse_key_value,
        nargs="+",
        default=[],
        metavar="DIMENSION=VALUE",
    )

    library_parser = add_command("refresh-search", _refresh_search)
    library_parser.add_argument(
        "--library",
        type=_create_file_source,
        required=True,
        help="a folder of files, or a .parquet table",
    )
    library_parser.add_argument(
        "--pattern", default="*.pdf", help="which file names to take"
    )

    search_parser = add_command("search", _search)
    search_parser.add_argument("questions", nargs="+", metavar="QUESTION")
    search_parser.add_argument("-k", type=int, default=5, help="passages per question")
    return parser


def _create_file_source(path: str) -> FileSource:
    return (
        PackedFiles(path) if path.rstrip("/").endswith(".parquet") else FileFolder(path)
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


if __name__ == "__main__":
    main()
