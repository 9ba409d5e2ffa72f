"""Command-line interface. Run ``python -m starsift COMMAND --help`` for details on each job."""

from __future__ import annotations

import inspect
from argparse import (
    ArgumentParser,
    ArgumentTypeError,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from starsift.models import queries as model_queries
from starsift.operators import queries as operator_queries
from starsift.plans import analysis, loading
from starsift.plans import queries as plan_queries
from starsift.reports import queries as report_queries
from starsift.reports.samples import HEAD_SIZES, head_sample_bias
from starsift.schema import DETAIL_COLUMNS, EXPORT_COLUMNS, HEAD_RECORDS, REVIEW_COLUMNS
from starsift.session import build_session
from starsift.sources.csv_reports import read_report, write_report
from starsift.sources.filesystem import is_within, join_path
from starsift.sources.head import read_head
from starsift.sources.review_files import read_reviews
from starsift.sources.store import Store
from starsift.sources.tables import (
    CLEAN_VIEW,
    FEED_TABLE,
    REVIEWS_TABLE,
    register_reviews,
    read_valid_reviews,
    write_table,
)
from starsift.streaming import activity, products, reviews, sessions
from starsift.streaming import queries as stream_queries
from starsift.streaming.runner import feed_stream, review_stream

PREVIEW_ROWS = 20

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        operator_queries,
        report_queries,
        plan_queries,
        stream_queries,
        model_queries,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

# Streaming job name -> (input reader, query starter, result reader).
STREAMS = {
    "clean_reviews": (
        review_stream,
        reviews.start_cleaning,
        reviews.CLEAN_REVIEWS.read,
    ),
    "monthly_trend": (
        review_stream,
        reviews.start_monthly_trend,
        reviews.MONTHLY_TREND.read,
    ),
    "daily_ratings": (
        feed_stream,
        activity.start_daily_ratings,
        activity.daily_ratings,
    ),
    "product_ratings": (
        feed_stream,
        products.start_product_ratings,
        products.product_ratings,
    ),
    "trending_products": (
        feed_stream,
        activity.start_trending_products,
        activity.trending_products,
    ),
    "customer_sessions": (
        feed_stream,
        sessions.start_customer_sessions,
        sessions.customer_sessions,
    ),
    "rating_drop_alerts": (
        feed_stream,
        activity.start_rating_drop_alerts,
        activity.rating_drop_alerts,
    ),
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, creating one if needed."""
    options = _build_parser().parse_args(arguments)
    spark = SparkSession.getActiveSession() or build_session(
        f"starsift {options.command}", settings=dict(options.conf)
    )
    _validate_no_path_overlap(spark, options)
    options.run(spark, options)


def _validate_no_path_overlap(spark: SparkSession, options: Namespace) -> None:
    """Exit if an output path equals or is nested under an input path."""
    provided_options = {name: value for name, value in vars(options).items() if value}
    table_paths = (
        [
            join_path(provided_options["data_dir"], name)
            for name in (REVIEWS_TABLE, FEED_TABLE)
        ]
        if "data_dir" in provided_options
        else []
    )
    for source in table_paths or [options.input]:
        for target in (
            provided_options[name]
            for name in ("output", "store", "summary")
            if name in provided_options
        ):
            if is_within(spark, target, source):
                raise SystemExit(
                    f"{target} is part of the input {source}; choose another folder"
                )


def _full_analysis(spark: SparkSession, options: Namespace) -> None:
    """Validate tab-separated exports, summarize them and write the six standard CSV reports."""
    try:
        _preview_results(
            analysis.run_full_analysis(
                spark, options.input, options.output, options.strict
            )
        )
    except analysis.MalformedValueError as error:
        raise SystemExit(f"{error}; no report was changed") from error


def _head_analysis(spark: SparkSession, options: Namespace) -> None:
    """Run a quick analysis on the first records of tab-separated exports."""
    _preview_results(
        analysis.run_head_analysis(
            spark, options.input, options.output, options.sample_size
        )
    )


def _sample_bias(spark: SparkSession, options: Namespace) -> None:
    """Measure the bias of head samples and the hash sample relative to the full exports."""
    head_df = read_head(spark, options.input, max(HEAD_SIZES), REVIEW_COLUMNS)
    _output_result(
        head_sample_bias(read_reviews(spark, options.input), head_df),
        options.output,
        "csv",
    )


def _convert(spark: SparkSession, options: Namespace) -> None:
    """Convert tab-separated exports into a data folder for the query and sql commands."""
    raw_df = read_reviews(spark, options.input, EXPORT_COLUMNS)
    write_table(raw_df, join_path(options.output, REVIEWS_TABLE))


def _strict_load(spark: SparkSession, options: Namespace) -> None:
    """Load only exports with no malformed numbers or dates, and report one error per rejected export."""
    status_df = loading.load_strict(spark, options.input, options.output)
    _preview_results(
        {
            "exports": status_df,
            "faults": loading.read_strict_load_errors(spark, options.output),
        }
    )


def _ingest(spark: SparkSession, options: Namespace) -> None:
    """Incrementally ingest new exports into a store of clean and quarantined records."""
    store = loading.ingest_new_files(spark, options.input, options.output)
    print(f"{loading.LOADED_FILES.read(store).count()} files are loaded")
    if options.summary:
        _output_result(
            loading.ingest_summary(store).orderBy("file_name", "review_year"),
            options.summary,
            "csv",
        )


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a named report, job or model on a data folder."""
    query = QUERIES[options.name]
    if options.store and "out_dir" not in inspect.signature(query).parameters:
        raise SystemExit(
            f"{options.name} keeps nothing of its own; use --output for its result"
        )
    result_df = (
        query(spark, options.data_dir, options.store)
        if options.store
        else query(spark, options.data_dir)
    )
    _output_result(result_df, options.output, options.format)


def _sql(spark: SparkSession, options: Namespace) -> None:
    """Run a SQL statement over the clean reviews of a data folder."""
    register_reviews(
        read_valid_reviews(spark, options.data_dir, *DETAIL_COLUMNS), CLEAN_VIEW
    )
    _output_result(spark.sql(options.statement), options.output, options.format)


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job on a folder of incoming Parquet files. Reruns resume from the checkpoint."""
    read_input, start_query, read_result = STREAMS[options.name]
    input_dfs = [read_input(spark, options.input, options.max_files)]
    if start_query is activity.start_rating_drop_alerts:
        if not options.history:
            raise SystemExit(f"{options.name} needs --history")
        input_dfs.append(read_valid_reviews(spark, options.history))
    start_query(*input_dfs, options.store, options.interval).awaitTermination()
    _preview_results({options.name: read_result(Store(spark, options.store))})


def _output_result(df: DataFrame, path: str | None, file_format: str) -> None:
    if path and file_format == "csv":
        write_report(df, path, single_file=False)
        df = read_report(df.sparkSession, path, df.schema)
    elif path:
        df = write_table(df, path)
    df.show(PREVIEW_ROWS, truncate=False)


def _preview_results(results: Mapping[str, DataFrame]) -> None:
    for name, df in results.items():
        print(name)
        df.show(PREVIEW_ROWS, truncate=False)


def _positive(text: str) -> int:
    if not text.isdigit() or not int(text):
        raise ArgumentTypeError(f"{text!r} is not a positive whole number")
    return int(text)


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="starsift",
        description="Analytics for very large exports of product reviews.",
    )
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        help="a Spark setting, as NAME=VALUE",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str,
        handler: Callable[[SparkSession, Namespace], None],
        epilog: str | None = None,
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            epilog=epilog,
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        return subparser

    def add_file_command(
        name: str, handler: Callable[[SparkSession, Namespace], None]
    ) -> ArgumentParser:
        subparser = add_command(name, handler)
        subparser.add_argument(
            "input", help="a tab-separated file, a folder of them, or a glob"
        )
        subparser.add_argument("output", help="the folder to write to")
        return subparser

    full_parser = add_file_command("full-analysis", _full_analysis)
    full_parser.add_argument(
        "--strict",
        action="store_true",
        help="stop at a malformed number or date, changing no report",
    )
    head_parser = add_file_command("head-analysis", _head_analysis)
    head_parser.add_argument(
        "--sample-size",
        type=_positive,
        default=HEAD_RECORDS,
        help="default: %(default)s records",
    )
    add_file_command("sample-bias", _sample_bias)
    add_file_command("convert", _convert)
    add_file_command("strict-load", _strict_load)
    ingest_parser = add_file_command("ingest", _ingest)
    ingest_parser.add_argument(
        "--summary",
        help="also write the store's counts per export and year to this folder",
    )

    query_help = "\n".join(
        f"  {name:32}{function.__doc__}" for name, function in QUERIES.items()
    )
    query_parser = add_command("query", _query, f"names:\n{query_help}")
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the names below"
    )
    sql_parser = add_command("sql", _sql)
    sql_parser.add_argument("statement", help=f"a statement over the view {CLEAN_VIEW}")
    for subparser in (query_parser, sql_parser):
        subparser.add_argument(
            "data_dir", help=f"the folder that holds {REVIEWS_TABLE}"
        )
        subparser.add_argument("--output", help="write the result to this folder")
        subparser.add_argument(
            "--format",
            choices=("csv", "parquet"),
            default="csv",
            help="default: %(default)s",
        )
    query_parser.add_argument(
        "--store", help="where a job keeps its own table, report or model"
    )

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument("input", help="the folder in which files arrive")
    stream_parser.add_argument(
        "store", help="the folder for the job's tables and checkpoint"
    )
    stream_parser.add_argument(
        "--interval",
        help="keep running with a batch every so often, such as '1 minute'",
    )
    stream_parser.add_argument(
        "--max-files", type=_positive, help="the most files in one batch"
    )
    stream_parser.add_argument(
        "--history", help="for alerts: the data folder whose reviews set the baselines"
    )
    return parser
