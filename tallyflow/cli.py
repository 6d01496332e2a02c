"""Run declared loads, check delivered files, run a job by name, follow a feed, or look after a table."""

from __future__ import annotations

import inspect
import logging
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import replace
from datetime import date
from pathlib import Path
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from tallyflow.errors import CheckFailedError, TallyflowError
from tallyflow.jobs.catalog import JOBS
from tallyflow.jobs.loads.archive import backfill_archive
from tallyflow.jobs.quality.delivered import check_sex_totals, check_year_changes
from tallyflow.plans.audit import audit_outputs
from tallyflow.plans.declaration import Declaration
from tallyflow.plans.runner import run_declaration
from tallyflow.plans.settings import RunSettings
from tallyflow.sinks.files import SAVE_MODES, FileTarget, write_files
from tallyflow.sinks.table import MAX_DATA_FILES, Table
from tallyflow.sources.files import parse_years
from tallyflow.storage import Location, staged
from tallyflow.streaming import revisions
from tallyflow.streaming.follow import Feed
from tallyflow.streaming.yearly_files import load_arriving_files

log = logging.getLogger("tallyflow")

STREAM_CONSUMERS = {
    "yearly-files": load_arriving_files,
    "latest-figures": revisions.keep_latest_figures,
    "revision-log": revisions.log_each_revision_once,
    "daily-counts": revisions.count_daily_revisions,
    "sex-totals": revisions.watch_sex_totals,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Carry out a command and return the exit status: 0, or 1 after the first error.

    A session that is passed in or already active is left running; otherwise one is started and stopped.
    """
    words = list(sys.argv[1:] if argv is None else argv)
    if words and words[0].startswith("--") and words[0] != "--help":
        words.insert(0, "run")
    options = _build_parser().parse_args(words)
    running = spark or SparkSession.getActiveSession()
    try:
        with nullcontext(running) if running else _managed_session(options) as session:
            options.action(session, options)
    except Exception as error:
        log.error("%s", error, exc_info=not isinstance(error, TallyflowError))
        return 1
    return 0


def run(spark: SparkSession, options: Namespace) -> None:
    """Run the dataflows of a declaration in order. This is the default command."""
    declaration = _load_declaration(spark, options)
    count_rows = not (options.no_row_counts or options.dry_run)
    cache_inputs = not options.no_cache
    settings = replace(
        _build_run_settings(spark, options),
        count_rows=count_rows,
        cache_inputs=cache_inputs,
    )
    run_declaration(spark, declaration, settings, dry_run=options.dry_run)


def audit(spark: SparkSession, options: Namespace) -> None:
    """Compare the outputs of a finished run with its inputs, and fail if any of them lacks rows."""
    counts = audit_outputs(
        spark, _load_declaration(spark, options), _build_run_settings(spark, options)
    ).collect()
    for row in counts:
        log.info(
            "output '%s': %d rows expected, %d of them missing, %d other rows", *row
        )
    if lacking := [row.output for row in counts if row.missing_rows]:
        raise CheckFailedError(f"rows are missing from {', '.join(lacking)}")


def compare_years(spark: SparkSession, options: Namespace) -> None:
    """List the totals that changed between two yearly files, and fail if none did."""
    settings = RunSettings(
        input_dir=options.input_dir, reader_options=dict(options.option)
    )
    report = check_year_changes(
        spark,
        _load_declaration(spark, options),
        options.start_year,
        options.end_year,
        settings,
    )
    _save_result(report.findings, options)


def check_totals(spark: SparkSession, options: Namespace) -> None:
    """List the places of a yearly file whose stated total is not men plus women."""
    settings = RunSettings(
        input_dir=options.input_dir, reader_options=dict(options.option)
    )
    _save_result(
        check_sex_totals(
            spark, _load_declaration(spark, options), options.year, settings
        ).findings,
        options,
    )


def job(spark: SparkSession, options: Namespace) -> None:
    """Run one of the jobs over a data folder."""
    function = JOBS[options.job]
    arguments = {
        parameter.name: getattr(options, parameter.name)
        for parameter in _get_job_parameters(function)
    }
    rows = function(spark, options.data_dir, **arguments)
    if options.fail_above is None:
        _show_or_save(rows, options)
        return
    with staged(rows, "findings") as findings:
        _show_or_save(findings, options)
        if (count := findings.count()) > options.fail_above:
            raise CheckFailedError(
                f"{options.job} has {count} rows, more than the {options.fail_above} allowed"
            )


def backfill(spark: SparkSession, options: Namespace) -> None:
    """Merge the listed files of an archive into a table. A file sent later wins."""
    backfill_archive(
        options.archive_dir,
        spark.read.parquet(options.listing),
        Table(spark, options.table),
    )


def follow(spark: SparkSession, options: Namespace) -> None:
    """Keep a table current from a folder in which files arrive."""
    feed = Feed(
        options.feed_dir, options.progress_dir, options.interval, dict(options.option)
    )
    STREAM_CONSUMERS[options.consumer](
        feed, Table(spark, options.table)
    ).awaitTermination()


def read_table(spark: SparkSession, options: Namespace) -> None:
    """Show the current rows of a table, or export them for other tools."""
    _show_or_save(Table(spark, options.table).read(), options)


def compact(spark: SparkSession, options: Namespace) -> None:
    """Rewrite a table of many files into fewer, clustered by its key."""
    if not Table(spark, options.table).compact(options.key, options.max_files):
        log.info("%s needs no compaction", options.table)


def unused_files(spark: SparkSession, options: Namespace) -> None:
    """List the data files that a table no longer reads, for whatever enforces retention."""
    _show_or_save(Table(spark, options.table).unused_files(), options)


def _build_parser() -> ArgumentParser:
    session, declared, load, result, table = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    session.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    settings = {
        "action": "append",
        "type": _key_and_value,
        "default": [],
        "metavar": "KEY=VALUE",
    }
    session.add_argument("--conf", **settings, help="a Spark setting")
    declared.add_argument(
        "--declaration",
        "--metadata",
        required=True,
        help="the JSON file with the dataflows",
    )
    declared.add_argument(
        "--input-dir", help="the folder below which the declared input paths lie"
    )
    declared.add_argument(
        "--option",
        **settings,
        help="a reader option for every input, such as multiLine=false",
    )
    declared.add_argument(
        "--dataflow",
        action="append",
        help="use only the dataflow of this name; may be repeated",
    )
    load.add_argument(
        "--years-file",
        "--years_file",
        required=True,
        help="the values for {{ year }}, one a line",
    )
    load.add_argument(
        "--output-dir", help="the folder below which the declared output paths lie"
    )
    load.add_argument(
        "--tables-dir", default=RunSettings.tables_dir, help="the folder of the tables"
    )
    load.add_argument(
        "--run-date",
        type=date.fromisoformat,
        help="the value of current_date(), as YYYY-MM-DD",
    )
    load.add_argument(
        "--run-id", help="makes the run restartable: start it again with the same id"
    )
    result.add_argument(
        "--result",
        help="a folder for the whole result; otherwise only some rows are shown",
    )
    result.add_argument("--result-format", default="parquet")
    result.add_argument("--result-mode", default="error", choices=SAVE_MODES)
    table.add_argument("--table", required=True, help="the folder of the table")

    parser = ArgumentParser(prog="tallyflow", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def command(action: Callable, *parents: ArgumentParser) -> ArgumentParser:
        name = action.__name__.replace("_", "-")
        added = commands.add_parser(
            name, parents=parents, help=action.__doc__, description=action.__doc__
        )
        added.set_defaults(action=action)
        return added

    add = command(run, session, declared, load).add_argument
    add(
        "--dry-run",
        action="store_true",
        help="open the inputs and check the expressions, but write nothing",
    )
    add(
        "--no-row-counts",
        action="store_true",
        help="do not count the rows of each input file",
    )
    add(
        "--no-cache",
        action="store_true",
        help="parse text inputs again for each output",
    )

    command(audit, session, declared, load)

    add = command(compare_years, session, declared, result).add_argument
    add("start_year")
    add("end_year")

    command(check_totals, session, declared, result).add_argument("year")

    jobs = command(job).add_subparsers(dest="job", required=True, metavar="JOB")
    for name, function in JOBS.items():
        text = inspect.getdoc(function)
        summary = text.partition("\n\n")[0]
        _add_job_arguments(
            jobs.add_parser(
                name, parents=[session, result], help=summary, description=text
            ),
            function,
        )

    add = command(backfill, session, table).add_argument
    add(
        "--archive-dir",
        required=True,
        help="the folder below which the listed files lie",
    )
    add(
        "--listing",
        required=True,
        help="Parquet rows with file_path, file_year and modified_at",
    )

    add = command(follow, session, table).add_argument
    add("consumer", choices=STREAM_CONSUMERS)
    add("--feed-dir", required=True, help="the folder in which files arrive")
    add("--progress-dir", required=True, help="where this consumer keeps its progress")
    add(
        "--interval",
        help="keep looking this often, such as '1 minute'; otherwise stop when caught up",
    )
    add(
        "--option",
        **settings,
        help="an option for Spark's stream reader, such as maxBytesPerTrigger",
    )

    command(read_table, session, table, result)
    command(unused_files, session, table, result)
    add = command(compact, session, table).add_argument
    add("--key", nargs="+", required=True, help="the columns to cluster by")
    add(
        "--max-files",
        type=int,
        default=MAX_DATA_FILES,
        help="leave a table with no more files than this alone",
    )
    return parser


def _key_and_value(text: str) -> tuple[str, str]:
    key, equals, value = text.partition("=")
    if not equals:
        raise ArgumentTypeError(f"'{text}' is not KEY=VALUE")
    return key, value


def _get_job_parameters(function: Callable) -> list[inspect.Parameter]:
    """What a job takes besides the session and the data folder. Keyword-only parameters are for Python callers."""
    further = list(inspect.signature(function).parameters.values())[2:]
    return [
        parameter
        for parameter in further
        if parameter.kind is not parameter.KEYWORD_ONLY
    ]


def _add_job_arguments(parser: ArgumentParser, function: Callable) -> None:
    parser.add_argument(
        "--data-dir", required=True, help="the folder with the Parquet datasets"
    )
    parser.add_argument(
        "--fail-above",
        type=int,
        metavar="ROWS",
        help="fail if the result has more rows than this",
    )
    for parameter in _get_job_parameters(function):
        default = date.today() if parameter.name == "run_date" else parameter.default
        parse = {int: int, float: float, date: date.fromisoformat}.get(
            type(default), str
        )
        shown = (
            "a new folder below spark.checkpoint.dir" if default is None else default
        )
        flag = f"--{parameter.name.replace('_', '-')}"
        parser.add_argument(flag, type=parse, default=default, help=f"default: {shown}")


@contextmanager
def _managed_session(options: Namespace) -> Iterator[SparkSession]:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    settings = {"spark.ui.enabled": "false", **dict(options.conf)}
    builder = SparkSession.builder.appName(f"tallyflow {options.command}").config(
        map=settings
    )
    with (
        builder.master(options.master) if options.master else builder
    ).getOrCreate() as spark:
        log.info(
            "running on %s with %d cores",
            spark.sparkContext.master,
            spark.sparkContext.defaultParallelism,
        )
        yield spark


def _load_declaration(spark: SparkSession, options: Namespace) -> Declaration:
    declaration = Declaration.from_json(_read_text(spark, options.declaration))
    return declaration.only(options.dataflow) if options.dataflow else declaration


def _build_run_settings(spark: SparkSession, options: Namespace) -> RunSettings:
    return RunSettings(
        years=parse_years(_read_text(spark, options.years_file)),
        input_dir=options.input_dir,
        output_dir=options.output_dir,
        tables_dir=options.tables_dir,
        reader_options=dict(options.option),
        run_date=options.run_date,
        run_id=options.run_id,
    )


def _read_text(spark: SparkSession, path: str) -> str:
    """A settings file: local unless its path has a scheme, whatever the cluster's default file system is."""
    return (
        Location(spark, path).read_text()
        if urlsplit(path).scheme
        else Path(path).read_text("utf-8-sig")
    )


def _save_result(rows: DataFrame, options: Namespace) -> None:
    if options.result:
        header = {"header": True} if options.result_format == "csv" else {}
        write_files(
            rows,
            FileTarget(
                options.result,
                options.result_format,
                options.result_mode,
                options=header,
            ),
        )


def _show_or_save(rows: DataFrame, options: Namespace) -> None:
    if options.result:
        _save_result(rows, options)
    else:
        rows.show(truncate=False)
