"""The command line: one command per job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from flightlag.models.boosted import BoostedModel, Boosting, model_paths
from flightlag.models.inputs import (
    CORRECTED_FEATURES,
    PRE_DEPARTURE_FEATURES,
    STANDARD_FEATURES,
)
from flightlag.models.minutes import (
    COVERAGE_PERCENT,
    MinutesModel,
    fit_minutes_model,
    minutes_model_paths,
)
from flightlag.models.registry import ModelRegistry, load_model
from flightlag.operators.csv_lines import classify_lines, rejected_lines
from flightlag.plans import experiments, upkeep
from flightlag.plans.end_to_end import run_pipeline
from flightlag.plans.explore import explore
from flightlag.plans.prepare import prepare_deliveries, prepare_reports, quarantine
from flightlag.plans.publish import publish
from flightlag.plans.score import recalibrate, score_table
from flightlag.plans.train import train_and_save
from flightlag.queries import (
    TABLES,
    analysis,
    evaluation,
    preparation,
    realtime,
    steps,
    training,
)
from flightlag.reports import quality
from flightlag.schemas import REPORT_SCHEMA, to_ddl
from flightlag.session import get_shared_dir
from flightlag.sources.clean_table import CleanTable
from flightlag.sources.csv_files import (
    LINE_BREAKS_KEY,
    read_lines,
    stream_lines,
    write_csv,
)
from flightlag.sources.keyed_table import KeyedTable
from flightlag.sources.storage import check_no_overlap
from flightlag.sources.tables import (
    read_clean,
    read_reports,
    overwrite_table,
    table_path,
)
from flightlag.sources.topics import open_topic, stream_parquet
from flightlag.streaming import ingest, monitors, retraining, serving
from flightlag.streaming.jobs import StreamJob

log = logging.getLogger("flightlag")

FEATURE_SETS = {
    "standard": STANDARD_FEATURES,
    "pre-departure": PRE_DEPARTURE_FEATURES,
    "corrected": CORRECTED_FEATURES,
}
NON_SCORING_STREAMS = {
    "records": ingest.ingest_messages,
    "dead-letters": ingest.route_messages,
    "weekdays": monitors.track_weekdays,
    "delayed-departures": monitors.track_delayed_departures,
}
SCORING_STREAMS = {
    "features": lambda messages, model, job: serving.serve_features(
        messages, model.features, job
    ),
    "score-once": serving.score_once,
    "latest-verdicts": serving.keep_latest_verdicts,
    "hourly-predictions": monitors.track_hourly_predictions,
    "accuracy": monitors.track_accuracy,
}
PREVIEW_ROWS = 20

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (preparation, analysis, training, evaluation, realtime, steps)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

Arguments = argparse.Namespace


def _prepare(spark: SparkSession, args: Arguments) -> None:
    """Clean raw reports into the clean table and the streaming sample, both CSV."""
    paths = (args.reports, args.clean, args.sample)
    options = {"wrap_midnight": args.wrap_midnight, "single_file": args.single_file}
    if args.quarantine:
        prepare_deliveries(spark, *paths, args.quarantine, **options)
    else:
        prepare_reports(spark, *paths, **options)


def _explore(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the correlation matrix and the late arrivals per weekday."""
    return explore(spark, args.clean, args.output).late_by_weekday


def _train(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train the late-arrival model, report its held-out quality and save it."""
    options = (
        FEATURE_SETS[args.inputs],
        _build_boosting_params(args),
        args.balance_classes,
        args.overwrite,
    )
    return train_and_save(spark, args.clean, args.model, *options).summary()


def _score(spark: SparkSession, args: Arguments) -> None:
    """Score a clean table in one batch."""
    score_table(spark, args.clean, args.model, args.output)


def _train_minutes(spark: SparkSession, args: Arguments) -> None:
    """Train a model of the arrival delay in minutes, with a likely range, and save it."""
    check_no_overlap(spark, minutes_model_paths(args.model), [args.clean])
    model = fit_minutes_model(read_clean(spark, args.clean), args.coverage)
    model.save(spark, args.model, args.overwrite)


def _estimate(spark: SparkSession, args: Arguments) -> None:
    """Store a clean table with the minutes and ranges that a model of `train-minutes` gives."""
    check_no_overlap(spark, [args.output], [args.clean, args.model])
    model = MinutesModel.load(spark, args.model)
    overwrite_table(model.score(read_clean(spark, args.clean)), args.output)


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Send each clean flight to a topic as one JSON message."""
    publish(spark, args.clean, open_topic(args.topic), args.log)


def _serve(spark: SparkSession, args: Arguments) -> None:
    """Score the messages of a topic and append the verdicts to FOLDER/result."""
    messages = _read_message_stream(spark, args)
    job = StreamJob(args.folder, args.every)
    if args.registry:
        query = serving.serve_from_registry(
            messages, ModelRegistry(spark, args.model), job
        )
    elif args.classifier:
        query = serving.serve(
            messages, BoostedModel.load(spark, args.model, args.classifier), job
        )
    else:
        query = serving.serve(messages, load_model(spark, args.model), job)
    query.awaitTermination()


def _watch(spark: SparkSession, args: Arguments) -> None:
    """Score the messages of a topic into FOLDER/result, and print a preview of each batch."""
    messages = _read_message_stream(spark, args)
    job = StreamJob(args.folder, args.every)
    serving.serve_with_preview(
        messages, load_model(spark, args.model), job, PREVIEW_ROWS
    ).awaitTermination()


def _follow(spark: SparkSession, args: Arguments) -> None:
    """Run one of the other jobs on the messages of a topic, with its tables in FOLDER."""
    messages = _read_message_stream(spark, args)
    job = StreamJob(args.folder, args.every)
    if args.kind in NON_SCORING_STREAMS:
        query = NON_SCORING_STREAMS[args.kind](messages, job)
    elif args.model:
        query = SCORING_STREAMS[args.kind](messages, load_model(spark, args.model), job)
    else:
        raise SystemExit(f"{args.kind} needs --model")
    query.awaitTermination()


def _episodes(spark: SparkSession, args: Arguments) -> DataFrame:
    """Store the spells of delayed departures that `follow ... delayed-departures` has seen."""
    check_no_overlap(spark, [args.output], [args.folder])
    slots = StreamJob(args.folder).read_live(spark)
    return overwrite_table(monitors.delay_episodes(slots), args.output)


def _clean_reports(spark: SparkSession, args: Arguments) -> None:
    """Clean Parquet reports from an inbox as they arrive, into FOLDER/result."""
    reports = stream_parquet(spark, args.inbox, to_ddl(REPORT_SCHEMA), args.max_files)
    ingest.clean_reports(reports, StreamJob(args.folder, args.every)).awaitTermination()


def _validate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Copy the reports with impossible values to QUARANTINE, and count them by flight and rule."""
    check_no_overlap(spark, [args.quarantine], [args.reports])
    impossible = quality.impossible_reports(read_reports(spark, args.reports))
    return quality.broken_rule_counts(quarantine(impossible, args.quarantine))


def _check_deliveries(spark: SparkSession, args: Arguments) -> DataFrame:
    """Copy the lines of delivered CSV files that cannot be loaded to QUARANTINE."""
    check_no_overlap(spark, [args.quarantine], [args.inbox])
    lines = classify_lines(read_lines(spark, args.inbox), REPORT_SCHEMA)
    return quarantine(rejected_lines(lines), args.quarantine)


def _recalibrate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Fit a correction of each version's probabilities to a log of scores, and store it."""
    return recalibrate(spark, args.scores, args.correction)


def _snapshot(spark: SparkSession, args: Arguments) -> DataFrame:
    """Copy the present rows of a table that is updated by key into plain Parquet."""
    check_no_overlap(spark, [args.output], [args.table])
    return overwrite_table(KeyedTable(spark, args.table).read(), args.output)


def _tune(spark: SparkSession, args: Arguments) -> DataFrame:
    """Try several settings of the classifier, and save a model with the best."""
    check_no_overlap(spark, model_paths(args.model), [args.clean])
    return experiments.tune(
        read_clean(spark, args.clean), args.model, overwrite=args.overwrite
    )


def _run(spark: SparkSession, args: Arguments) -> DataFrame:
    """Prepare, train, publish and serve in one go, inside a new folder."""
    return run_pipeline(spark, args.reports, args.folder, _build_boosting_params(args))


def _export(spark: SparkSession, args: Arguments) -> None:
    """Export a clean table as CSV, one folder per month or one file in all."""
    check_no_overlap(spark, [args.output], [args.clean])
    by_month = () if args.single_file else ("Year", "Month")
    write_csv(read_clean(spark, args.clean), args.output, args.single_file, by_month)


def _load_deliveries(spark: SparkSession, args: Arguments) -> None:
    """Load CSV files from an inbox into FOLDER/raw, each once, and keep a manifest."""
    lines = stream_lines(spark, args.inbox, args.max_files)
    job = StreamJob(args.folder, args.every)
    ingest.load_deliveries(lines, job).awaitTermination()


def _load_clean(spark: SparkSession, args: Arguments) -> None:
    """Add a Parquet load of raw reports to a clean table that is stored by month."""
    CleanTable(spark, args.table).add(spark.read.parquet(args.reports))


def _merge_filings(spark: SparkSession, args: Arguments) -> None:
    """Merge a Parquet load of raw reports into the table of current flights."""
    table = upkeep.current_flights_table(spark, args.table)
    upkeep.upsert_filings(table, spark.read.parquet(args.reports))


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Store logged scores, and fill in unknown outcomes from raw reports."""
    table = upkeep.outcome_log_table(spark, args.table)
    upkeep.store_scores(table, spark.read.parquet(args.scores))
    upkeep.backfill_outcomes(table, spark.read.parquet(args.reports))


def _promote(spark: SparkSession, args: Arguments) -> None:
    """Put a version into service; with --model, add it to the registry first."""
    registry = ModelRegistry(spark, args.registry)
    if args.model:
        registry.add(args.version, load_model(spark, args.model))
    registry.decide(args.version)


def _challenge(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train a new version, and promote it if it beats the one in service on the latest year."""
    flights = read_clean(spark, args.clean)
    registry = ModelRegistry(spark, args.registry)
    return experiments.retrain_and_promote(
        flights, registry, args.version, _build_boosting_params(args)
    )


def _retrain(spark: SparkSession, args: Arguments) -> None:
    """Retrain on a clean table and the labelled messages of a topic, promoting each model."""
    messages = _read_message_stream(spark, args)
    history = read_clean(spark, args.clean)
    registry = ModelRegistry(spark, args.registry)
    job = StreamJob(args.folder, args.every)
    query = retraining.retrain_on_messages(
        messages, history, registry, job, _build_boosting_params(args)
    )
    query.awaitTermination()


def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a named query on a folder of Parquet tables."""
    if not args.output:
        return QUERIES[args.name](spark, args.tables)
    check_no_overlap(
        spark, [args.output], [table_path(args.tables, name) for name in TABLES]
    )
    return overwrite_table(QUERIES[args.name](spark, args.tables), args.output)


def _read_message_stream(spark: SparkSession, args: Arguments) -> DataFrame:
    return open_topic(args.topic, args.max_files).stream(spark)


def _build_boosting_params(args: Arguments) -> Boosting:
    return Boosting(args.trees, args.depth, args.step)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="flightlag", description="Flight punctuality on Spark."
    )
    parser.add_argument(
        "--line-breaks",
        action="store_true",
        help="CSV from other tools has text that spans lines",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    boosted = argparse.ArgumentParser(add_help=False)
    boosted.add_argument("--trees", type=int, default=Boosting.n_trees)
    boosted.add_argument("--depth", type=int, default=Boosting.max_depth)
    boosted.add_argument("--step", type=float, default=Boosting.step_size)
    streamed = argparse.ArgumentParser(add_help=False)
    streamed.add_argument(
        "--every", help='keep running, with a batch every "10 seconds", say'
    )
    streamed.add_argument(
        "--max-files", type=int, help="take a backlog in batches of this size"
    )

    def command(handler: Callable, operands: str, *parents) -> argparse.ArgumentParser:
        name = handler.__name__.lstrip("_").replace("_", "-")
        summary = handler.__doc__
        added = commands.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        added.set_defaults(handler=handler)
        for operand in operands.split():
            added.add_argument(operand, metavar=operand.upper())
        return added

    prepare = command(_prepare, "reports clean sample")
    prepare.add_argument(
        "--quarantine", help="read strict deliveries and put broken lines here"
    )
    prepare.add_argument(
        "--wrap-midnight", action="store_true", help="mend delays across midnight"
    )
    prepare.add_argument(
        "--single-file", action="store_true", help="write CLEAN as one file"
    )
    command(_explore, "clean output")
    train = command(_train, "clean model", boosted)
    train.add_argument("--inputs", choices=FEATURE_SETS, default="standard")
    train.add_argument(
        "--balance-classes", action="store_true", help="weigh both classes equally"
    )
    train.add_argument("--overwrite", action="store_true", help="replace a saved model")
    command(_score, "clean model output")
    minutes = command(_train_minutes, "clean model")
    minutes.add_argument(
        "--coverage", type=int, default=COVERAGE_PERCENT, help="in percent"
    )
    minutes.add_argument(
        "--overwrite", action="store_true", help="replace a saved model"
    )
    command(_estimate, "clean model output")
    command(_publish, "clean topic").add_argument(
        "--log", help="a table to add the sent lines to"
    )
    model_kind = command(
        _serve, "topic model folder", streamed
    ).add_mutually_exclusive_group()
    model_kind.add_argument(
        "--registry", action="store_true", help="MODEL is a registry to follow"
    )
    model_kind.add_argument(
        "--classifier", help="a saved MLlib classifier; MODEL is its pipeline"
    )
    command(_watch, "topic model folder", streamed)
    follow = command(_follow, "topic folder", streamed)
    follow.add_argument("kind", choices=[*NON_SCORING_STREAMS, *SCORING_STREAMS])
    follow.add_argument("--model", help="the model's folder, for the kinds that score")
    command(_episodes, "folder output")
    command(_clean_reports, "inbox folder", streamed)
    command(_validate, "reports quarantine")
    command(_check_deliveries, "inbox quarantine")
    command(_recalibrate, "scores correction")
    command(_snapshot, "table output")
    command(_tune, "clean model").add_argument("--overwrite", action="store_true")
    command(_run, "reports folder", boosted)
    command(_export, "clean output").add_argument("--single-file", action="store_true")
    command(_load_deliveries, "inbox folder", streamed)
    command(_load_clean, "reports table")
    command(_merge_filings, "reports table")
    command(_backfill, "scores reports table")
    command(_promote, "registry version").add_argument(
        "--model", help="a saved model's folder"
    )
    command(_challenge, "clean registry version", boosted)
    command(_retrain, "topic clean registry folder", boosted, streamed)
    query = command(_query, "")
    query.add_argument(
        "name", metavar="NAME", choices=sorted(QUERIES), help="one of: %(choices)s"
    )
    query.add_argument(
        "tables", metavar="TABLES", help=f"a folder with {', '.join(TABLES)}"
    )
    query.add_argument("--output", help="a Parquet table to replace with the result")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in the current Spark session, or in a new one as Spark is configured."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    log.setLevel(logging.INFO)
    spark = SparkSession.builder.appName("flightlag").getOrCreate()
    log.info("Intermediate data goes to %s", get_shared_dir(spark))
    if args.line_breaks:
        spark.conf.set(LINE_BREAKS_KEY, "true")
    result = args.handler(spark, args)
    if result is not None:
        result.show(PREVIEW_ROWS, truncate=False)
