"""Command-line interface. Run with `python -m typefill <command>` or through `spark-submit`."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from typefill import queries
from typefill.plans import completion, conversion, incremental, stored_scoring
from typefill.plans.stored_scoring import MAX_CONCURRENT_EDITIONS
from typefill.session import get_session
from typefill.sources.batch_table import DifferentRelease
from typefill.sources.editions import checked
from typefill.sources.line_files import LANG_PLACEHOLDER, ReleaseFiles
from typefill.sources.statistics_store import IncompleteStatistics, StatisticsStore
from typefill.sources.tables import SCHEMAS, read_graph, read_table
from typefill.streaming.dumps import DumpIngest, LiveDistributions
from typefill.streaming.graph_state import LiveScores, StatementState
from typefill.streaming.job import StreamJob
from typefill.streaming.monitors import EditSessions, HourlyChanges, UntypedAlerts
from typefill.streaming.sources import dump_stream, feed_stream
from typefill.vocabulary import ACCEPT_THRESHOLD, RDF_TYPE, SCORE_FLOOR

Arguments = argparse.Namespace

_LOCATION_HELP = "a folder of lang=<code> folders, or a path with a {lang} placeholder"

_OPTIONS = {
    "properties": {"required": True, "help": f"the property files: {_LOCATION_HELP}"},
    "types": {"required": True, "help": f"the type files: {_LOCATION_HELP}"},
    "tables": {
        "required": True,
        "help": "the folder with graph_edges.parquet and the others",
    },
    "prefix": {
        "required": True,
        "help": "how an edition's own IRIs begin; may hold {lang}",
    },
    "store": {"required": True, "help": "the folder of the stored statistics"},
    "landing": {"required": True, "help": "the folder in which new files arrive"},
    "output": {
        "required": True,
        "help": "the folder below which the results are written",
    },
    "langs": {"nargs": "+", "type": checked, "help": "language codes (default: all)"},
    "threshold": {
        "type": float,
        "default": ACCEPT_THRESHOLD,
        "help": "lowest accepted score",
    },
    "min-score": {"type": float, "default": SCORE_FLOOR, "help": "lowest stored score"},
    "type-predicate": {
        "default": RDF_TYPE,
        "help": "the IRI that states a type in the input",
    },
    "force": {"action": "store_true", "help": "also redo editions that are up to date"},
    "at-once": {
        "type": int,
        "default": MAX_CONCURRENT_EDITIONS,
        "help": "editions to finish together",
    },
    "files-per-batch": {"type": int, "help": "the most files that one batch takes"},
    "every": {
        "help": "keep running at this interval, such as '1 minute' (default: catch up)"
    },
}


def _get_release_files(args: Arguments) -> ReleaseFiles:
    return ReleaseFiles(args.properties, args.types)


def convert(spark: SparkSession, args: Arguments) -> None:
    """Convert N-Triples dumps to CSV, keeping all links and decoding escapes."""
    conversion.convert_dumps(spark, _get_release_files(args), args.output, args.langs)


def convert_in_namespace(spark: SparkSession, args: Arguments) -> None:
    """Convert dumps to CSV, filtering links by edition namespace and types by predicate."""
    if not args.langs:
        raise SystemExit("typefill: --prefix needs --langs")
    prefixes = [
        (lang, args.prefix.replace(LANG_PLACEHOLDER, lang)) for lang in set(args.langs)
    ]
    editions = spark.createDataFrame(prefixes, SCHEMAS["language_editions"])
    conversion.convert_dumps_in_namespace(
        spark,
        _get_release_files(args),
        editions,
        args.output,
        args.langs,
        args.type_predicate,
    )


def load_csv(spark: SparkSession, args: Arguments) -> None:
    """Load CSV files into a directory of tables."""
    conversion.load_csv(spark, _get_release_files(args), args.output, args.langs)


def complete(spark: SparkSession, args: Arguments) -> None:
    """Infer and export the types of untyped resources from tables."""
    graph = read_graph(spark, args.tables)
    completion.complete_types(*graph, args.output, args.langs, args.threshold)


def complete_from_dumps(spark: SparkSession, args: Arguments) -> None:
    """Infer and export types directly from N-Triples dumps."""
    completion.complete_from_dumps(
        spark, _get_release_files(args), args.output, args.langs, args.threshold
    )


def complete_from_csv(spark: SparkSession, args: Arguments) -> None:
    """Infer and export types from CSV files, storing every stage."""
    completion.complete_from_csv(
        spark, _get_release_files(args), args.output, args.langs, args.threshold
    )


def fit(spark: SparkSession, args: Arguments) -> None:
    """Fit statistics and store them."""
    store = StatisticsStore(spark, args.store)
    stored_scoring.fit_statistics(*read_graph(spark, args.tables), store, args.langs)


def score_all(spark: SparkSession, args: Arguments) -> None:
    """Score every resource from stored statistics."""
    store = StatisticsStore(spark, args.store)
    stored_scoring.score_all_resources(store, args.output, args.langs, args.min_score)


def export(spark: SparkSession, args: Arguments) -> None:
    """Export inferred types for all or selected editions from stored statistics."""
    store = StatisticsStore(spark, args.store)
    exported_langs = stored_scoring.export_editions(
        store, args.output, args.langs, args.threshold, args.force, args.at_once
    )
    print(
        "Exported:", " ".join(exported_langs) or "nothing, all editions were up to date"
    )


def refresh(spark: SparkSession, args: Arguments) -> None:
    """Apply the edit feed to the state in the output directory and refresh stored statistics."""
    feed = read_table(spark, args.tables, "triple_changes")
    graph = read_graph(spark, args.tables)
    incremental.refresh_statistics(*graph, [feed], args.output, args.type_predicate)
    incremental.RunningStatistics(spark, args.output).save_to(
        StatisticsStore(spark, args.store)
    )


def _run_streaming_job(job: StreamJob, read_stream: Callable, args: Arguments) -> None:
    source = read_stream(job.spark, args.landing, args.files_per_batch)
    if args.every:
        job.start(source, processingTime=args.every).awaitTermination()
    else:
        job.catch_up(source)


def stream_ingest(spark: SparkSession, args: Arguments) -> None:
    """Append links from incoming dump files and update their counts."""
    _run_streaming_job(DumpIngest(spark, args.output), dump_stream, args)


def stream_model(spark: SparkSession, args: Arguments) -> None:
    """Update the model as new dump files arrive."""
    _run_streaming_job(LiveDistributions(spark, args.output), dump_stream, args)


def stream_state(spark: SparkSession, args: Arguments) -> None:
    """Track the state of every statement in the edit feed."""
    _run_streaming_job(
        StatementState(spark, args.output, args.type_predicate), feed_stream, args
    )


def stream_scores(spark: SparkSession, args: Arguments) -> None:
    """Score the resources affected by the edit feed."""
    job = LiveScores(spark, args.output, args.type_predicate, args.threshold)
    job.seed(*read_graph(spark, args.tables))
    _run_streaming_job(job, feed_stream, args)


def stream_hours(spark: SparkSession, args: Arguments) -> None:
    """Count edit feed events per hour."""
    _run_streaming_job(
        HourlyChanges(spark, args.output, args.type_predicate), feed_stream, args
    )


def stream_sessions(spark: SparkSession, args: Arguments) -> None:
    """Sessionize the edit feed by subject."""
    _run_streaming_job(EditSessions(spark, args.output), feed_stream, args)


def stream_alerts(spark: SparkSession, args: Arguments) -> None:
    """Alert on resources that get links but no type."""
    job = UntypedAlerts(spark, args.output, args.type_predicate)
    job.seed(read_table(spark, args.tables, "type_assertions"))
    _run_streaming_job(job, feed_stream, args)


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query and write its result to <output>/<name> as Parquet."""
    result = queries.run(args.name, spark, args.tables, args.output)
    result.write.mode("overwrite").parquet(f"{args.output}/{args.name}")


_STREAM_OPTIONS = "landing output files-per-batch every"

_COMMANDS = {
    convert: "properties types output langs",
    convert_in_namespace: "properties types prefix output langs type-predicate",
    load_csv: "properties types output langs",
    complete: "tables output langs threshold",
    complete_from_dumps: "properties types output langs threshold",
    complete_from_csv: "properties types output langs threshold",
    fit: "tables store langs",
    score_all: "store output langs min-score",
    export: "store output langs threshold force at-once",
    refresh: "tables output store type-predicate",
    stream_ingest: _STREAM_OPTIONS,
    stream_model: _STREAM_OPTIONS,
    stream_state: f"{_STREAM_OPTIONS} type-predicate",
    stream_scores: f"{_STREAM_OPTIONS} tables type-predicate threshold",
    stream_hours: f"{_STREAM_OPTIONS} type-predicate",
    stream_sessions: _STREAM_OPTIONS,
    stream_alerts: f"{_STREAM_OPTIONS} tables type-predicate",
    query: "tables output",
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="typefill", description="Infer missing entity types."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for handler, options in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for option in options.split():
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    subparsers.choices["query"].add_argument(
        "name", choices=queries.catalog(), metavar="name", help="see the command 'list'"
    )
    subparsers.add_parser("list", help="List the named queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query_fn in queries.catalog().items():
            print(f"{name:32} {query_fn.__doc__}")
        return
    try:
        args.handler(get_session(), args)
    except (DifferentRelease, IncompleteStatistics) as error:
        raise SystemExit(f"typefill: {error}") from error
