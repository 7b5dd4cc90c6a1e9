"""Card-fraud analytics on Apache Spark. Paths may be local or on any file system Spark can reach.

A command never replaces a folder that is named as an argument, only its own outputs inside it.
"""

import logging
import sys
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from inspect import signature

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cardsift.functions.signals import FIRST_TEST_MONTH
from cardsift.jobs import JOBS
from cardsift.models.features import MAX_CATEGORY_SLOTS, training_rows
from cardsift.models.training import TrainingLimits
from cardsift.plans.cards.history import backfill_history
from cardsift.plans.cards.store import CardStore
from cardsift.plans.ingest.copies import export_in_time_order
from cardsift.plans.ingest.corrections import CorrectableTable
from cardsift.plans.ingest.landing import analyze_landed, land
from cardsift.plans.ingest.validation import ingest_lines
from cardsift.plans.ingest.warehouse import load_warehouse
from cardsift.plans.quality.cleaning import clean
from cardsift.plans.quality.reconciliation import CHECKS, reconcile, recount_lines
from cardsift.plans.reports.analysis import analyze, model_overview
from cardsift.plans.reports.sql_suite import (
    run_standard_queries,
    load_custom_queries,
    run_suite_on_source,
)
from cardsift.plans.scoring.trained import score_feed, select_best_model
from cardsift.schemas import (
    CARD_PROFILE,
    CELL_PUT,
    CORRECTION,
    LABEL_EVENT,
    PAYMENT_EVENT,
    TRANSACTION,
)
from cardsift.session import get_session
from cardsift.sources.delimited import (
    SOURCE_FORMATS,
    read_lines,
    read_transactions,
    read_unnumbered_lines,
)
from cardsift.sources.sample_data import sample_transactions
from cardsift.sources.sinks import publish_table, write_csv
from cardsift.streaming import alerts, events, files, labels, scoring, totals
from cardsift.streaming.job import StreamJob, read_parquet_stream

STREAMING_JOBS = {
    "landing": events.EventLanding,
    "hourly-rates": totals.HourlyRates,
    "daily-trend": totals.DailyTrend,
    "card-profiles": totals.LiveCardProfiles,
    "velocity-alerts": alerts.VelocityAlerts,
    "bursts": alerts.RapidRepeatBursts,
}

DISPLAY_TRUNCATE_WIDTH = 60

Handler = Callable[[SparkSession, Namespace], DataFrame | None]


class ChecksFailed(Exception):
    """The results were compared and do not agree."""


def _load_transactions(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_transactions(spark, args.source, args.format)


def _build_training_limits(args: Namespace) -> TrainingLimits:
    return TrainingLimits(args.max_category_slots, args.max_tree_rows)


def _sample(spark: SparkSession, args: Namespace) -> None:
    """Write invented transactions as header CSV into OUT/transactions."""
    write_csv(
        sample_transactions(spark, args.rows, args.seed), f"{args.out}/transactions"
    )


def _land(spark: SparkSession, args: Namespace) -> DataFrame:
    """Land delivered CSV files in the raw zone, verify them and optionally analyse them."""
    inventory = land(spark, args.delivery, args.base, args.overwrite)
    return (
        model_overview(spark, analyze_landed(spark, args.base).metrics)
        if args.analyze
        else inventory
    )


def _analyze(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the full analysis into BASE/processed and BASE/results."""
    analysis = analyze(
        _load_transactions(spark, args),
        args.base,
        args.test_from,
        _build_training_limits(args),
        args.few_files,
    )
    return model_overview(spark, analysis.metrics)


def _questions(spark: SparkSession, args: Namespace) -> DataFrame:
    """Answer the eight SQL questions, one CSV each."""
    return run_standard_queries(spark, args.source, args.results, args.format)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run each .sql file of FOLDER on the table 'transactions', one CSV each."""
    for name, answer in run_suite_on_source(
        spark, args.source, args.results, load_custom_queries(args.folder), args.format
    ).items():
        print(name)
        answer.show(args.show, truncate=DISPLAY_TRUNCATE_WIDTH)


def _recount(spark: SparkSession, args: Namespace) -> DataFrame:
    """Recount the channels straight from delivered CSV files."""
    return recount_lines(read_unnumbered_lines(spark, args.delivery), args.results)


def _reconcile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Check that analyze, questions and recount wrote results that agree; exit with 1 if not."""
    checks = reconcile(_load_transactions(spark, args), args.results)
    if failed := checks.filter("NOT ok").collect():
        reasons = (
            f"{row.check_id}, that {CHECKS[row.check_id]}: {row.value_a} is not {row.value_b}"
            for row in failed
        )
        raise ChecksFailed("failed checks: " + "; ".join(reasons))
    return checks


def _warehouse(spark: SparkSession, args: Namespace) -> DataFrame:
    """Open a raw zone or folder of CSV files to SQL and load it into a month-partitioned ORC table."""
    warehouse = load_warehouse(
        spark, args.raw, args.database, args.location, args.catalogue, args.few_files
    )
    return warehouse.monthly_totals()


def _validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Split delivered CSV files into a typed table and a quarantine under OUT/validated."""
    return (
        ingest_lines(read_lines(spark, args.delivery), args.out)
        .groupBy("reject_reason")
        .count()
    )


def _clean(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write OUT/clean_transactions, a table without unusable rows, duplicate ids or gaps."""
    return clean(_load_transactions(spark, args), args.out)


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export transactions as CSV in one overall time order into OUT/export."""
    export_in_time_order(_load_transactions(spark, args), args.out)


def _correct(spark: SparkSession, args: Namespace) -> None:
    """Merge Parquet corrections into TABLE, which starts as SOURCE; read it later with --format corrected."""
    table = CorrectableTable(spark, args.table)
    table.create_if_absent(_load_transactions(spark, args))
    months = table.merge(
        spark.read.schema(CORRECTION).parquet(args.corrections), args.quarantine
    )
    print(f"months rewritten: {months}")


def _backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Derive the history columns of a Parquet payment feed and write it as OUT/feed_transactions."""
    return backfill_history(
        spark.read.schema(PAYMENT_EVENT).parquet(args.feed), args.out
    )


def _store_load(spark: SparkSession, args: Namespace) -> None:
    """Bulk load profile CSV files into a card store."""
    store = CardStore(spark, args.store)
    if args.quoted:
        store.load_published(args.delivery)
    else:
        store.bulk_load(read_lines(spark, args.delivery), args.quarantine)


def _store_put(spark: SparkSession, args: Namespace) -> None:
    """Apply a Parquet table of single-cell writes to a card store."""
    CardStore(spark, args.store).apply_puts(
        spark.read.schema(CELL_PUT).parquet(args.puts), args.quarantine
    )


def _store_refresh(spark: SparkSession, args: Namespace) -> None:
    """Fold a named period of transactions into a card store, unless it is there already."""
    added = CardStore(spark, args.store).refresh(
        _load_transactions(spark, args), args.period
    )
    print(f"{args.period}: {'added' if added else 'was added before'}")


def _store_read(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read one card, the cards with a flag or the first cards of a store; by default describe it."""
    store = CardStore.existing(spark, args.store)
    if args.card is not None:
        return store.get(args.card).select(*CARD_PROFILE.names)
    if args.flag is not None:
        return store.flagged(args.flag).select(*CARD_PROFILE.names)
    if args.first is not None:
        return store.first(args.first).select(*CARD_PROFILE.names)
    return store.describe()


def _train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train the three models and save the best."""
    queue = select_best_model(
        _load_transactions(spark, args),
        args.model,
        args.test_from,
        _build_training_limits(args),
    )
    return queue.orderBy("queue_rank")


def _score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score a Parquet payment feed with a saved model into OUT/event_scores."""
    return score_feed(
        spark.read.schema(PAYMENT_EVENT).parquet(args.feed), args.model, args.out
    )


def _release(spark: SparkSession, args: Namespace) -> None:
    """Train the regression and save it with its review threshold, for stream-scores."""
    scoring.release_model(
        training_rows(_load_transactions(spark, args), args.test_from), args.model
    )


def _run_streaming_job(job: StreamJob, stream: DataFrame, args: Namespace) -> DataFrame:
    job.start(stream, args.every).awaitTermination()
    return job.result()


def _stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Follow a folder that receives the payment feed as Parquet files."""
    return _run_streaming_job(
        STREAMING_JOBS[args.kind](spark, args.out),
        read_parquet_stream(spark, args.feed),
        args,
    )


def _stream_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the CSV files that arrive in a folder, each once."""
    return _run_streaming_job(
        files.FileIngest(spark, args.out),
        files.read_line_stream(spark, args.inbox),
        args,
    )


def _stream_lookup(spark: SparkSession, args: Namespace) -> DataFrame:
    """Attach the profiles of a card store to the payment feed."""
    job = events.ProfileLookup(
        spark, args.out, CardStore.existing(spark, args.store).read()
    )
    return _run_streaming_job(job, read_parquet_stream(spark, args.feed), args)


def _stream_labels(spark: SparkSession, args: Namespace) -> DataFrame:
    """Match the Parquet files of transactions and of labels that arrive in two folders."""
    streams = read_parquet_stream(spark, args.inbox, TRANSACTION), read_parquet_stream(
        spark, args.labels, LABEL_EVENT
    )
    return _run_streaming_job(
        labels.LabelMatching(spark, args.out),
        labels.union_payments_and_labels(*streams),
        args,
    )


def _stream_scores(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score the Parquet transaction files that arrive in a folder with a released model."""
    job = scoring.ModelScoring(
        spark, args.out, args.model, CardStore.existing(spark, args.store).read()
    )
    return _run_streaming_job(
        job, read_parquet_stream(spark, args.inbox, TRANSACTION), args
    )


def _run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named job on a folder of the input tables."""
    job = JOBS[args.job]
    takes_out = "out" in signature(job).parameters
    result = (
        job(spark, args.data_dir, out=args.out)
        if takes_out
        else job(spark, args.data_dir)
    )
    return (
        publish_table(result, f"{args.out}/{args.job}")
        if args.out and not takes_out
        else result
    )


def _format_choices_help(argument: str, choices: Mapping[str, Callable]) -> str:
    entries = (
        f"  {name}\n      {choice.__doc__.splitlines()[0]}"
        for name, choice in choices.items()
    )
    return "\n".join([f"{argument.upper()} is one of:", *entries])


def build_parser() -> ArgumentParser:
    """The command line. Each command is named after its handler and described by its docstring."""
    parser = ArgumentParser(prog="cardsift", description=__doc__)
    parser.add_argument(
        "--show",
        type=int,
        default=100,
        metavar="ROWS",
        help="how many result rows to print",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(handler: Handler, *positionals: str) -> ArgumentParser:
        name = handler.__name__.strip("_").replace("_", "-")
        sub = commands.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=RawDescriptionHelpFormatter,
        )
        sub.set_defaults(handler=handler)
        for positional in positionals:
            choices = {"job": JOBS, "kind": STREAMING_JOBS}.get(positional)
            sub.add_argument(positional, metavar=positional.upper(), choices=choices)
            if choices:
                sub.epilog = _format_choices_help(positional, choices)
        if "source" in positionals:
            sub.add_argument(
                "--format",
                choices=SOURCE_FORMATS,
                help="of SOURCE; by default taken from its suffix",
            )
        if name in ("analyze", "warehouse"):
            sub.add_argument(
                "--few-files",
                action="store_true",
                help="shuffle by month before writing the copy",
            )
        if name in ("analyze", "train"):
            sub.add_argument(
                "--max-tree-rows",
                type=int,
                help="train on a draw of at most this many rows",
            )
            sub.add_argument(
                "--max-category-slots", type=int, default=MAX_CATEGORY_SLOTS
            )
        if name in ("analyze", "train", "release"):
            about = "the time at which the test period starts; by default October of any year"
            sub.add_argument(
                "--test-from",
                type=datetime.fromisoformat,
                default=FIRST_TEST_MONTH,
                help=about,
            )
        if name.startswith("stream"):
            sub.add_argument(
                "--every", help="keep running at this interval, such as '1 minute'"
            )
        return sub

    sample = command(_sample, "out")
    sample.add_argument("--rows", type=int, default=1_000_000)
    sample.add_argument("--seed", type=int, default=1)
    landing = command(_land, "delivery", "base")
    landing.add_argument(
        "--overwrite", action="store_true", help="replace files that are landed already"
    )
    landing.add_argument(
        "--analyze", action="store_true", help="analyse the raw zone afterwards"
    )
    command(_analyze, "source", "base")
    command(_questions, "source", "results")
    command(_sql, "source", "folder", "results")
    command(_recount, "delivery", "results")
    command(_reconcile, "source", "results")
    warehouse = command(_warehouse, "raw", "database")
    warehouse.add_argument("--location", help="where a new database keeps its tables")
    warehouse.add_argument(
        "--catalogue", help="a folder for the partition list and the table descriptions"
    )
    command(_validate, "delivery", "out")
    command(_clean, "source", "out")
    command(_export, "source", "out")
    command(_correct, "source", "corrections", "table", "quarantine")
    command(_backfill, "feed", "out")
    loading = command(_store_load, "delivery", "store", "quarantine")
    loading.add_argument(
        "--quoted",
        action="store_true",
        help="the files are profiles that cardsift published",
    )
    command(_store_put, "puts", "store", "quarantine")
    command(_store_refresh, "source", "period", "store")
    reads = command(_store_read, "store").add_mutually_exclusive_group()
    reads.add_argument("--card")
    reads.add_argument("--flag")
    reads.add_argument("--first", type=int)
    command(_train, "source", "model")
    command(_score, "feed", "model", "out")
    command(_release, "source", "model")
    command(_stream, "kind", "feed", "out")
    command(_stream_files, "inbox", "out")
    command(_stream_lookup, "feed", "store", "out")
    command(_stream_labels, "inbox", "labels", "out")
    command(_stream_scores, "inbox", "model", "store", "out")
    command(_run, "job", "data_dir").add_argument(
        "--out", help="where to keep the job's outputs"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("cardsift").setLevel(logging.INFO)
    try:
        result = args.handler(get_session(), args)
    except (
        AnalysisException,
        ChecksFailed,
        FileExistsError,
        FileNotFoundError,
    ) as error:
        print(f"cardsift: {error}", file=sys.stderr)
        return 1
    if result is not None:
        result.show(args.show, truncate=DISPLAY_TRUNCATE_WIDTH)
    return 0
