"""The command line: publish, refresh or watch deliveries, or run a job over the registry."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession

from wellbook import plans
from wellbook.errors import WellbookError
from wellbook.publishing.edition import Edition
from wellbook.publishing.export import RunReport
from wellbook.publishing.integrity import find_damaged_tables
from wellbook.publishing.revisions import diff_detail_tables, roll_back
from wellbook.publishing.runs import (
    publish_landing_folder,
    publish_sources,
    restate_groups,
)
from wellbook.publishing.stores import fact_store
from wellbook.session import build_session
from wellbook.settings import DEFAULT_SETTINGS, Settings
from wellbook.sources.csv_files import create_source
from wellbook.sources.rules import load_company_rules, load_spellings
from wellbook.storage.files import literal
from wellbook.storage.workspace import discarding_intermediates
from wellbook.streaming.landing import LandingStream

log = logging.getLogger(__name__)

OK, FAILED, PARTLY_PUBLISHED = 0, 1, 3

# Manifest keys whose values are too long to print.
_FILE_LIST_KEYS = ("archivos", "columnas", "partes")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wellbook").setLevel(logging.INFO)
    try:
        return options.command(options)
    except WellbookError as error:
        log.error("%s", error)
        return FAILED


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the ``(spark, data_dir)`` job functions in ``wellbook.plans``, keyed by name."""
    jobs_by_name = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, member in vars(importlib.import_module(module_info.name)).items():
            if (
                inspect.isfunction(member)
                and "data_dir" in inspect.signature(member).parameters
            ):
                jobs_by_name[name] = member
    return jobs_by_name


def _publish(options: argparse.Namespace) -> int:
    spark = build_session()
    folders = (options.landing, options.output)
    extra_args = (options.precedence, options.adapt_keys)
    return _print_publish_report(
        publish_landing_folder(spark, *folders, _settings(spark, options), *extra_args)
    )


def _republish(options: argparse.Namespace) -> int:
    spark = build_session()
    settings = _settings(spark, options)
    sources = [
        create_source(name, rank, path)
        for rank, (name, path) in enumerate(options.sources, 1)
    ]
    extra_args = options.cache, options.refresh, options.adapt_keys
    return _print_publish_report(
        publish_sources(spark, sources, options.output, settings, *extra_args)
    )


def _restate(options: argparse.Namespace) -> int:
    spark = build_session()
    settings = _settings(spark, options)
    if not settings.company_rules:
        raise WellbookError("give the new rules with --company-rules or --settings")
    return _print_publish_report(
        restate_groups(fact_store(spark, options.store), options.output, settings)
    )


def _editions(options: argparse.Namespace) -> int:
    for edition in Edition.numbered(build_session(), options.output).history():
        print(json.dumps(_summarize_manifest(edition), ensure_ascii=False))
    return OK


def _verify(options: argparse.Namespace) -> int:
    edition = Edition.numbered(build_session(), options.output, options.edition)
    damaged_tables = find_damaged_tables(edition, not options.names_only)
    print(json.dumps(damaged_tables, ensure_ascii=False, indent=2))
    return FAILED if damaged_tables else OK


def _changes(options: argparse.Namespace) -> int:
    spark = build_session()
    edition = Edition.numbered(spark, options.output, options.edition)
    since = edition.number - 1 if options.since is None else options.since
    return _output_result(
        diff_detail_tables(Edition.numbered(spark, options.output, since), edition),
        options,
    )


def _rollback(options: argparse.Namespace) -> int:
    edition = roll_back(
        build_session(), options.output, options.edition, not options.names_only
    )
    print(json.dumps(_summarize_manifest(edition), ensure_ascii=False, indent=2))
    return OK


def _superseded(options: argparse.Namespace) -> int:
    for path in Edition.standing(build_session(), options.output).superseded(
        options.keep
    ):
        print(path)
    return OK


def _watch(options: argparse.Namespace) -> int:
    spark = build_session()
    stream = LandingStream(
        spark, options.landing, options.store, _settings(spark, options)
    )
    if options.every:
        stream.start(processingTime=options.every).awaitTermination()
    else:
        stream.catch_up()
    return OK


@discarding_intermediates()
def _run(options: argparse.Namespace) -> int:
    job = jobs()[options.job]
    optional_args = {"settings": options.settings, "output_dir": options.output_dir}
    kwargs = {name: value for name, value in optional_args.items() if value}
    if not kwargs.keys() <= inspect.signature(job).parameters.keys():
        raise WellbookError(
            f"{options.job} writes no files of its own; use --save for its result"
        )
    return _output_result(job(build_session(), options.data_dir, **kwargs), options)


def _output_result(result_df: DataFrame, options: argparse.Namespace) -> int:
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(truncate=40)
    return OK


def _list(_: argparse.Namespace) -> int:
    for name, job in jobs().items():
        print(f"{name:31}{inspect.getdoc(job).splitlines()[0]}")
    return OK


def _settings(spark: SparkSession, options: argparse.Namespace) -> Settings:
    """Return the settings, overridden by any rule tables and flags from the command line."""
    overrides = {
        name: loader(spark.read.parquet(literal(path)))
        for name, loader, path in (
            ("company_rules", load_company_rules, options.company_rules),
            ("spellings", load_spellings, options.column_spellings),
        )
        if path
    }
    infer_dates = options.infer_dates or options.settings.infer_date_layouts
    return replace(options.settings, infer_date_layouts=infer_dates, **overrides)


def _print_publish_report(report: RunReport) -> int:
    """Print the manifest summary and per-source results, and return the exit status."""
    source_summary = {
        "fuentes": list(map(asdict, report.sources)),
        "omitidas": report.skipped_sources,
    }
    print(
        json.dumps(
            _summarize_manifest(report.edition) | source_summary,
            ensure_ascii=False,
            indent=2,
        )
    )
    return PARTLY_PUBLISHED if report.failures else OK


def _summarize_manifest(edition: Edition) -> dict[str, object]:
    return {
        key: value
        for key, value in edition.manifest.items()
        if key not in _FILE_LIST_KEYS
    }


def _named_path(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if not (name and path):
        raise argparse.ArgumentTypeError(f"expected NAME=PATH, not {text!r}")
    return name, path


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wellbook", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, summary: str, default_settings: Settings | None
    ):
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=handler)
        subparser.add_argument(
            "--settings",
            type=Settings.from_toml,
            default=default_settings,
            help="a TOML file of settings",
        )
        return subparser

    def add_command_with_rules(name: str, handler: Callable, summary: str):
        subparser = add_command(name, handler, summary, DEFAULT_SETTINGS)
        for option, columns in (
            ("--company-rules", "rule_id, grupo and patron"),
            ("--column-spellings", "spelling_id, canonico and variante"),
        ):
            subparser.add_argument(
                option, metavar="PATH", help=f"a Parquet table of {columns}"
            )
        subparser.add_argument(
            "--infer-dates",
            action="store_true",
            help="let a source's rows settle its date layout",
        )
        return subparser

    publish = add_command_with_rules(
        "publish", _publish, "turn CSV files into the published tables"
    )
    publish.add_argument("landing", help="the folder of delivered CSV files")
    publish.add_argument("output", help="the folder for the tables and the manifest")
    publish.add_argument(
        "--precedence",
        nargs="+",
        default=(),
        metavar="FILE",
        help="files that win, best first",
    )

    republish = add_command_with_rules(
        "republish", _republish, "publish from cached CSV or Parquet files"
    )
    republish.add_argument("output", help="the folder for the tables and the manifest")
    republish.add_argument(
        "sources",
        nargs="+",
        type=_named_path,
        metavar="NAME=PATH",
        help="the sources, best first",
    )
    republish.add_argument(
        "--cache", metavar="FOLDER", help="where fetched sources are kept"
    )
    republish.add_argument(
        "--refresh",
        nargs="+",
        default=(),
        metavar="NAME",
        help="cached sources to fetch again",
    )
    for command in (publish, republish):
        command.add_argument(
            "--adapt-keys",
            action="store_true",
            help="drop from the keys a column that no file has",
        )

    restate = add_command_with_rules(
        "restate", _restate, "apply edited company rules to the stored facts"
    )
    restate.add_argument("store", help="the folder in which the fact table was stored")
    restate.add_argument("output", help="the folder for the tables and the manifest")

    watch = add_command_with_rules(
        "watch", _watch, "load each newly landed CSV file exactly once"
    )
    watch.add_argument("landing", help="the folder of delivered CSV files")
    watch.add_argument(
        "store", help="the folder for the loaded rows and the saved progress"
    )
    watch.add_argument(
        "--every", metavar="INTERVAL", help="keep running, e.g. '10 minutes'"
    )

    run = add_command(
        "run", _run, "run one job over the registry's Parquet tables", None
    )
    run.add_argument(
        "job", choices=jobs(), metavar="job", help="a name that 'jobs' lists"
    )
    run.add_argument("data_dir", help="the folder of Parquet tables")
    run.add_argument(
        "--output-dir", help="the folder for whatever the job publishes or stores"
    )

    def add_edition_command(name: str, handler: Callable, summary: str):
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=handler)
        subparser.add_argument(
            "output", help="the folder with the tables and the manifest"
        )
        return subparser

    add_edition_command("editions", _editions, "list the editions that were published")
    verify = add_edition_command(
        "verify", _verify, "check the published files against the manifest"
    )
    changes = add_edition_command(
        "changes", _changes, "list the reports that an edition changed"
    )
    changes.add_argument(
        "--since", type=int, metavar="N", help="default: the edition before"
    )
    rollback = add_edition_command(
        "rollback", _rollback, "publish an earlier edition again"
    )
    rollback.add_argument("edition", type=int, help="a number that 'editions' lists")
    for command in (verify, changes):
        command.add_argument(
            "--edition", type=int, metavar="N", help="default: the standing one"
        )
    for command in (verify, rollback):
        command.add_argument(
            "--names-only", action="store_true", help="do not read the files"
        )
    for command in (run, changes):
        command.add_argument(
            "--save", metavar="PATH", help="write the rows to a new Parquet table"
        )

    superseded = add_edition_command(
        "superseded", _superseded, "list what no longer is published"
    )
    superseded.add_argument(
        "--keep",
        type=int,
        default=1,
        metavar="N",
        help="leave out what the last N editions use",
    )

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list)
    return parser
