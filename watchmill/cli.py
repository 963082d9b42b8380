"""Turn a TV service's viewing and search logs into audience tables."""

from __future__ import annotations

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from watchmill.domain import (
    DEFAULT_RULES,
    GENRES,
    PERIOD_LABELS,
    DateRange,
    Period,
    ViewingRules,
)
from watchmill.errors import ConfigurationError, WatchmillError
from watchmill.language_models import HintModel, LanguageModel, configured_model
from watchmill.operators.labels import build_genre_lookup, parse_label_entries
from watchmill.plans.category_comparison import (
    CATEGORY_TABLE,
    TypedLoad,
    category_column_types,
    run_category_comparison,
)
from watchmill.plans.classification import CallPolicy, run_classification
from watchmill.plans.content_summary import SUMMARY_TABLE, run_content_summary
from watchmill.plans.dictionary import GenreDictionary, validate_label_file
from watchmill.plans.profile_history import IncrementalProfiles, backfill_snapshots
from watchmill.plans.search_comparison import run_search_comparison
from watchmill.plans.search_to_categories import run_search_to_categories
from watchmill.plans.viewing_store import (
    ViewingLogStore,
    ingest_viewing_lines,
    load_clean_views,
)
from watchmill.queries.catalog import QUERIES
from watchmill.session import build_session
from watchmill.sources import schemas
from watchmill.sources.database import Database, FolderDatabase, get_configured_database
from watchmill.sources.logs import scan_daily_json
from watchmill.sources.response_log import ResponseLog
from watchmill.sources.text_files import DIALECTS, CsvFormat, read_label_lines
from watchmill.streaming.base import (
    StreamJob,
    read_viewing_stream,
    read_parquet_stream,
    read_search_stream,
)
from watchmill.streaming.responses import ResponseDictionary
from watchmill.streaming.search import HourlyGenres, NewKeywordQueue, TopKeywords
from watchmill.streaming.sessions import SearchSessions
from watchmill.streaming.viewing import (
    CorrectedDailyTotals,
    HighActivity,
    MonthlyProfiles,
)

logger = logging.getLogger(__name__)

Handler = Callable[[SparkSession, Namespace], None]
Option = tuple[str, dict[str, Any]]

_COMMANDS: list[tuple[Handler, Sequence[Option]]] = []

_MONTHLY_STREAMS = {
    "monthly-profiles": MonthlyProfiles,
    "high-activity": HighActivity,
    "top-keywords": TopKeywords,
}
_GENRE_STREAMS = {"hourly-genres": HourlyGenres, "new-keywords": NewKeywordQueue}
_OTHER_STREAMS = {
    "daily-totals": CorrectedDailyTotals,
    "sessions": SearchSessions,
    "response-dictionary": ResponseDictionary,
}


def _command(*options: Option) -> Callable[[Handler], Handler]:
    """Register a function as a subcommand of the same name, using its docstring as help text."""

    def register(handler: Handler) -> Handler:
        _COMMANDS.append((handler, options))
        return handler

    return register


def _make_option(name: str, description: str, **kwargs: Any) -> Option:
    return name, {"help": description, **kwargs}


def _make_required_option(name: str, description: str, **kwargs: Any) -> Option:
    return _make_option(name, description, required=True, **kwargs)


def _make_flag(name: str, description: str) -> Option:
    return _make_option(name, description, action="store_true")


def _day(text: str) -> date:
    return datetime.strptime(text.replace("-", ""), "%Y%m%d").date()


def _period(text: str) -> Period:
    prefix, label = text.split(":")
    return Period(prefix, label)


def _key_and_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


_DATE_RANGE_OPTIONS = (
    _make_required_option("--start", "first day, as yyyyMMdd", type=_day),
    _make_required_option("--end", "last day, included", type=_day),
)
_DAY_FOLDER_OPTION = _make_required_option(
    "--input", "folder of yyyyMMdd.json viewing files"
)
_DAY_FILE_OPTIONS = (
    _DAY_FOLDER_OPTION,
    *_DATE_RANGE_OPTIONS,
    _make_flag("--skip-missing", "warn about missing days, do not fail"),
)
_PERIOD_OPTIONS = (
    _make_required_option("--input", "folder of daily search folders"),
    _make_required_option(
        "--previous", "folder prefix and label, such as 202206:June", type=_period
    ),
    _make_required_option(
        "--current", "folder prefix and label, such as 202207:July", type=_period
    ),
)
_MODEL_OPTIONS = (
    _make_flag("--stand-in", "answer by the lexical hints instead of calling a model"),
    _make_option(
        "--batch-size", "keywords per call", type=int, default=CallPolicy.batch_size
    ),
    _make_option(
        "--concurrency", "calls at a time", type=int, default=CallPolicy.concurrency
    ),
    _make_flag("--allow-gaps", "finish even if the model leaves keywords unanswered"),
)
_CSV_FORMAT_OPTIONS = (
    _make_option(
        "--dialect",
        "backslash for Spark's default CSV",
        choices=DIALECTS,
        default="export",
    ),
    _make_flag(
        "--no-line-breaks",
        "no field holds a line break, so a file can be split among tasks",
    ),
)
_OUTPUT_OPTION = _make_required_option("--output", "folder to write")
_STATE_OPTION = _make_required_option(
    "--state", "folder that the job keeps from run to run"
)
_LINES_OPTION = _make_required_option(
    "--lines", "Parquet table of delivered viewing lines"
)
_SINGLE_FILE_OPTION = _make_flag("--single-file", "write each CSV export as one file")
_TABLE_FOLDER_OPTION = _make_option(
    "--table-folder", "publish to this folder instead of the JDBC database"
)


def _build_database(spark: SparkSession, args: Namespace) -> Database:
    if args.table_folder:
        return FolderDatabase(spark, args.table_folder)
    if database := get_configured_database(spark):
        return database
    raise ConfigurationError(
        "Set WATCHMILL_JDBC_URL, or publish to a folder with --table-folder"
    )


def _build_model(spark: SparkSession, args: Namespace) -> LanguageModel:
    if args.stand_in:
        return HintModel()
    if model := configured_model(spark):
        return model
    raise ConfigurationError(
        "Set WATCHMILL_MODEL_URL and WATCHMILL_MODEL_NAME, or use --stand-in"
    )


def _build_csv_format(args: Namespace) -> CsvFormat:
    return CsvFormat(args.dialect, line_breaks=not args.no_line_breaks)


def _build_typed_load(args: Namespace) -> TypedLoad | None:
    if not args.column_types:
        return None
    if not args.quarantine:
        raise ConfigurationError(
            "--column-types needs --quarantine for the rows that do not fit"
        )
    return TypedLoad(
        category_column_types(*args.column_types, args.period_labels), args.quarantine
    )


def _build_stream_job(spark: SparkSession, args: Namespace) -> StreamJob:
    if args.job in _MONTHLY_STREAMS:
        return _MONTHLY_STREAMS[args.job](
            spark, args.state, late_months=args.late_months
        )
    if args.job in _OTHER_STREAMS:
        return _OTHER_STREAMS[args.job](spark, args.state)
    if not args.labels:
        raise ConfigurationError(f"{args.job} needs --labels")
    genre_lookup = build_genre_lookup(
        parse_label_entries(read_label_lines(spark, args.labels))
    )
    return _GENRE_STREAMS[args.job](spark, args.state, genre_lookup)


def _read_input_stream(spark: SparkSession, args: Namespace, schema: str) -> DataFrame:
    if not args.raw:
        return read_parquet_stream(spark, args.input, schema, args.files_per_batch)
    if schema == schemas.VIEWING_LOG:
        return read_viewing_stream(spark, args.input, args.files_per_batch)
    if schema == schemas.SEARCH_LOG:
        return read_search_stream(spark, args.input, args.files_per_batch)
    raise ConfigurationError(f"{args.job} has no raw input")


@_command(
    *_DAY_FILE_OPTIONS,
    _OUTPUT_OPTION,
    _make_option("--table", "table to publish", default=SUMMARY_TABLE),
    _make_option(
        "--active-threshold",
        "a contract is High above this many active days",
        type=int,
        default=DEFAULT_RULES.active_threshold,
    ),
    _make_option(
        "--duration-type", "double or decimal(p,s) to sum fractions", default="bigint"
    ),
    _make_option(
        "--quarantine", "folder for unusable lines, which otherwise stop the job"
    ),
    _TABLE_FOLDER_OPTION,
    _SINGLE_FILE_OPTION,
)
def content_summary(spark: SparkSession, args: Namespace) -> None:
    """Profile each contract over a range of day files, export the profiles and publish them."""
    run_content_summary(
        spark,
        args.start,
        args.end,
        args.input,
        args.output,
        _build_database(spark, args),
        args.table,
        args.skip_missing,
        args.single_file,
        ViewingRules(active_threshold=args.active_threshold),
        args.duration_type,
        args.quarantine,
    )


@_command(
    *_PERIOD_OPTIONS,
    _make_required_option("--comparison", "folder for the comparison CSV"),
    _make_required_option("--vocabulary", "folder for the vocabulary CSV"),
    _SINGLE_FILE_OPTION,
)
def search_comparison(spark: SparkSession, args: Namespace) -> None:
    """Export each user's top keyword of two periods, and the distinct winning keywords."""
    run_search_comparison(
        spark,
        args.input,
        args.previous,
        args.current,
        args.comparison,
        args.vocabulary,
        args.single_file,
    )


@_command(
    _make_required_option("--keywords", "one-column CSV with the header keyword"),
    _make_required_option("--response-log", "folder that keeps every model call"),
    _make_option("--labels", "also write all responses to this folder as a label file"),
    *_MODEL_OPTIONS,
    *_CSV_FORMAT_OPTIONS,
)
def classify(spark: SparkSession, args: Namespace) -> None:
    """Ask the model for the genre of each keyword that the response log has no answer for."""
    run = run_classification(
        spark,
        args.keywords,
        args.response_log,
        _build_model(spark, args),
        args.batch_size,
        args.concurrency,
        csv_format=_build_csv_format(args),
    )
    if args.labels:
        ResponseLog(spark, args.response_log).export_label_text(args.labels)
    if not args.allow_gaps:
        run.require_complete()


@_command(
    _make_required_option("--comparison", "comparison CSV"),
    _make_required_option("--labels", "label file"),
    _OUTPUT_OPTION,
    _make_option(
        "--period-labels", "labels of the two periods", nargs=2, default=PERIOD_LABELS
    ),
    _make_option("--table", "table to publish", default=CATEGORY_TABLE),
    _make_flag("--genres-only", "ignore labels that are not one of the 13 genres"),
    _make_option(
        "--column-types", "such as INT 'VARCHAR(255)'", nargs=2, metavar=("ID", "TEXT")
    ),
    _make_option(
        "--quarantine", "folder for the rows that do not fit the column types"
    ),
    *_CSV_FORMAT_OPTIONS,
    _TABLE_FOLDER_OPTION,
    _SINGLE_FILE_OPTION,
)
def category_comparison(spark: SparkSession, args: Namespace) -> None:
    """Attach categories to a keyword comparison, export the result and publish it."""
    run_category_comparison(
        spark,
        args.comparison,
        args.labels,
        args.output,
        _build_database(spark, args),
        args.table,
        args.period_labels,
        GENRES if args.genres_only else None,
        args.single_file,
        _build_csv_format(args),
        _build_typed_load(args),
    )


@_command(
    *_PERIOD_OPTIONS,
    _STATE_OPTION,
    _make_option("--table", "table to publish", default=CATEGORY_TABLE),
    *_MODEL_OPTIONS,
    _TABLE_FOLDER_OPTION,
)
def search_to_categories(spark: SparkSession, args: Namespace) -> None:
    """Run comparison, classification and lookup in one go; run it again to resume."""
    run_search_to_categories(
        spark,
        args.input,
        args.previous,
        args.current,
        args.state,
        _build_model(spark, args),
        _build_database(spark, args),
        args.table,
        CallPolicy(args.batch_size, args.concurrency),
        args.allow_gaps,
    )


@_command(*_DAY_FILE_OPTIONS, _OUTPUT_OPTION)
def load_views(spark: SparkSession, args: Namespace) -> None:
    """Store the valid views of some day files by day, replacing those days only."""
    date_range = DateRange(args.start, args.end)
    load_clean_views(
        scan_daily_json(spark, args.input, date_range, args.skip_missing), args.output
    )


@_command(_DAY_FOLDER_OPTION, _STATE_OPTION)
def update_profiles(spark: SparkSession, args: Namespace) -> None:
    """Add the day files that are new to the running contract profiles."""
    IncrementalProfiles(spark, args.state).load_folder(args.input)


@_command(
    _make_required_option("--views", "table written by load-views"),
    *_DATE_RANGE_OPTIONS,
    _OUTPUT_OPTION,
)
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the 30-day profile snapshots of the Sundays in a range."""
    backfill_snapshots(
        spark.read.parquet(args.views), args.output, DateRange(args.start, args.end)
    )


@_command(
    _LINES_OPTION,
    _OUTPUT_OPTION,
    _make_option("--delivery", "its name; by default a digest of its lines"),
)
def ingest_lines(spark: SparkSession, args: Namespace) -> None:
    """Load the good lines of a delivery by day and quarantine the others."""
    lines = spark.read.schema(schemas.VIEWING_LINES).parquet(args.lines)
    ingest_viewing_lines(lines, args.output, args.delivery)


@_command(*_DAY_FILE_OPTIONS, _STATE_OPTION)
def load_log(spark: SparkSession, args: Namespace) -> None:
    """Copy some day files into the stored viewing log that takes corrections."""
    viewing_log = scan_daily_json(
        spark, args.input, DateRange(args.start, args.end), args.skip_missing
    )
    ViewingLogStore(spark, args.state).load(viewing_log)


@_command(_LINES_OPTION, _STATE_OPTION)
def merge_lines(spark: SparkSession, args: Namespace) -> None:
    """Merge late records and corrections into the stored viewing log."""
    lines = spark.read.schema(schemas.VIEWING_LINES).parquet(args.lines)
    ViewingLogStore(spark, args.state).merge(lines)


@_command(_make_required_option("--labels", "label file"), _OUTPUT_OPTION)
def validate_labels(spark: SparkSession, args: Namespace) -> None:
    """Sort the lines of a label file into accepted, quarantined and skipped."""
    validate_label_file(read_label_lines(spark, args.labels), args.output)


@_command(
    _STATE_OPTION,
    _make_option("--labels", "label file"),
    _make_option("--response-log", "model calls"),
)
def update_dictionary(spark: SparkSession, args: Namespace) -> None:
    """Add a label file, newer model calls or both to the stored genre dictionary."""
    dictionary = GenreDictionary(spark, args.state)
    if args.labels:
        dictionary.add_label_file(read_label_lines(spark, args.labels))
    if args.response_log:
        changes = dictionary.merge_calls(ResponseLog(spark, args.response_log).read())
        logger.info(
            "Keywords by action: %s", dict(changes.groupBy("action").count().collect())
        )


@_command(
    _make_option(
        "job",
        "the stream",
        choices=[*_MONTHLY_STREAMS, *_GENRE_STREAMS, *_OTHER_STREAMS],
    ),
    _make_required_option(
        "--input", "folder in which Parquet files of the job's input table appear"
    ),
    _STATE_OPTION,
    _make_flag("--raw", "the input is the service's own day files or search folders"),
    _make_option("--labels", "label file, for the streams that need genres"),
    _make_option(
        "--late-months",
        "monthly streams drop rows later than this many months",
        type=int,
    ),
    _make_option(
        "--every", "keep running and look for input this often, such as '5 minutes'"
    ),
    _make_option("--files-per-batch", "most files to take at a time", type=int),
    _make_option(
        "--output", "after catching up, write the result to this folder as Parquet"
    ),
)
def stream(spark: SparkSession, args: Namespace) -> None:
    """Catch up with the files that have arrived, or keep following them."""
    job = _build_stream_job(spark, args)
    job.follow(_read_input_stream(spark, args, job.input_schema), args.every)
    if args.output:
        job.result().write.parquet(args.output, mode="overwrite")


@_command(
    _make_option(
        "name", f"one of: {', '.join(QUERIES)}", choices=QUERIES, metavar="NAME"
    ),
    _make_required_option("--data", "folder with the logs as Parquet tables"),
    _make_option(
        "--output",
        "new folder for the result as Parquet; by default its start is shown",
    ),
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run one of the ready-made queries."""
    result = QUERIES[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="watchmill", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_key_and_value,
        metavar="KEY=VALUE",
        help="a Spark setting; may be repeated",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in _COMMANDS:
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for option, kwargs in options:
            subparser.add_argument(option, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("watchmill").setLevel(logging.INFO)
    try:
        args.handler(build_session(dict(args.conf)), args)
    except WatchmillError as error:
        logger.error("%s", error)
        return 1
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        logger.error("There is nothing at %s", error.getMessageParameters()["path"])
        return 1
    return 0
