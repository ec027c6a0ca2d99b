"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from fareloom.inputs import read_raw_tickets, read_typed_tickets, read_pending_tickets
from fareloom.models.encoding import RULE_CHOICES, EncodingRules
from fareloom.models.matrix import FeatureMatrix
from fareloom.models.package import verify_package
from fareloom.models.ready_matrix import ReadyFiles, read_ready_matrix
from fareloom.models.search import SearchSettings
from fareloom.operators.prices import MIN_HOTSPOT_SUPPORT
from fareloom.operators.reading import TIME_FORMAT_CHOICES
from fareloom.plans import (
    indicators,
    ingest,
    monitoring,
    preprocess,
    pricing,
    profile,
    release,
    stakeholders,
    training,
    workflows,
)
from fareloom.plans.preprocess import Preparation
from fareloom.schema import FARE, get_display_name
from fareloom.session import start_session
from fareloom.sources.tables import (
    TABLE_SCHEMAS,
    read_parquet,
    repartition_documents,
    stream_parquet,
)
from fareloom.streaming import requests, tickets

Options = argparse.Namespace
Command = Callable[[SparkSession, Options], DataFrame | None]

_COMMAND_REGISTRY: dict[str, tuple[Command, Sequence[str], dict[str, Any]]] = {}
_REPORT_SETTINGS = {
    "top_drivers": 20,
    "top_hotspots": 15,
    "min_support": MIN_HOTSPOT_SUPPORT,
}
_STREAM_SETTINGS = {"interval": "", "files_per_batch": 0}
_SPLIT_SETTINGS = {
    name: default for name, default in vars(Preparation()).items() if name != "rules"
}
_PREPARATION_SETTINGS = _SPLIT_SETTINGS | asdict(EncodingRules())
_CHOICES = RULE_CHOICES | {"time_format": TIME_FORMAT_CHOICES}


def _register_command(
    name: str, *path_args: str, **defaults: Any
) -> Callable[[Command], Command]:
    """Register a subcommand with its required path arguments and the defaults for its optional arguments."""

    def decorator(handler: Command) -> Command:
        _COMMAND_REGISTRY[name] = (handler, path_args, defaults)
        return handler

    return decorator


def _build_settings(settings_cls: type, options: Options) -> Any:
    return settings_cls(
        **{field.name: getattr(options, field.name) for field in fields(settings_cls)}
    )


def _build_preparation_config(options: Options) -> Preparation:
    split_settings = {name: getattr(options, name) for name in _SPLIT_SETTINGS}
    return Preparation(rules=_build_settings(EncodingRules, options), **split_settings)


def _read_documents(spark: SparkSession, options: Options) -> DataFrame:
    return repartition_documents(read_parquet(spark, options.input))


def _read_input_stream(
    spark: SparkSession, options: Options, table_name: str
) -> DataFrame:
    return stream_parquet(
        spark, options.input, TABLE_SCHEMAS[table_name], options.files_per_batch
    )


@_register_command("ingest", "input", "output")
def _ingest(spark: SparkSession, options: Options) -> DataFrame:
    """Ingest a table of CSV exports into a single raw ticket table."""
    return ingest.ingest_exports(_read_documents(spark, options), options.output)


@_register_command("merge", "input", "output")
def _merge(spark: SparkSession, options: Options) -> DataFrame:
    """Merge new CSV exports into a deduplicated ticket store."""
    return ingest.merge_exports(_read_documents(spark, options), options.output)


@_register_command("profile", "input", "output", head_rows=5)
def _profile(spark: SparkSession, options: Options) -> DataFrame:
    """Stage 1: profile raw tickets."""
    return profile.profile_tickets(
        read_raw_tickets(spark, options.input),
        options.output,
        head_rows=options.head_rows,
    )


@_register_command("preprocess", "input", "output", **_PREPARATION_SETTINGS)
def _preprocess(spark: SparkSession, options: Options) -> DataFrame:
    """Stage 2: clean, split and encode raw tickets."""
    return preprocess.preprocess(
        read_raw_tickets(spark, options.input),
        options.output,
        _build_preparation_config(options),
    )


@_register_command("quarantine", "input", "output", time_format=Preparation.time_format)
def _quarantine(spark: SparkSession, options: Options) -> DataFrame:
    """Quarantine the raw tickets dropped during cleaning, with their rejection reasons."""
    raw_df = read_raw_tickets(spark, options.input)
    return preprocess.quarantine(
        raw_df, options.output, time_format=options.time_format
    )


@_register_command("indicators", "input", "output", top_routes=5, boxplot_routes=15)
def _indicators(spark: SparkSession, options: Options) -> DataFrame:
    """Stage 3: compute and write price indicators for clean tickets."""
    clean_df = read_typed_tickets(spark, options.input)
    return indicators.report_indicators(
        clean_df, options.output, options.top_routes, options.boxplot_routes
    )


@_register_command("baseline", "input", "output")
def _baseline(spark: SparkSession, options: Options) -> DataFrame:
    """Stage 4: fit the linear baseline on the output of preprocess."""
    return training.train_baseline(
        FeatureMatrix.load(spark, options.input), options.output
    )


@_register_command("tune", "input", "output", **asdict(SearchSettings()))
def _tune(spark: SparkSession, options: Options) -> DataFrame:
    """Stage 5: tune and compare five model families on the output of preprocess."""
    settings = _build_settings(SearchSettings, options)
    return training.tune_and_compare(
        FeatureMatrix.load(spark, options.input), options.output, settings
    )


@_register_command(
    "train-ready",
    *ReadyFiles._fields,
    "output",
    target=get_display_name(FARE),
    **asdict(SearchSettings()),
)
def _train_on_prepared_data(spark: SparkSession, options: Options) -> DataFrame:
    """Run stages 4 and 5 on externally prepared CSV files of numeric features and labels."""
    files = ReadyFiles(*(getattr(options, name) for name in ReadyFiles._fields))
    matrix = read_ready_matrix(spark, files, options.target)
    return training.train_all(
        matrix, options.output, _build_settings(SearchSettings, options)
    )


@_register_command(
    "interpret", "input", "output", tuning="", runs="", impacts="", **_REPORT_SETTINGS
)
def _interpret(spark: SparkSession, options: Options) -> DataFrame:
    """Stage 6: report on clean tickets and a training run (the output of tune, or the latest in the run tables)."""
    if options.tuning:
        runs_df, impacts_df = stakeholders.read_training_run(spark, options.tuning)
    elif options.runs and options.impacts:
        runs_df = read_parquet(spark, options.runs)
        impacts_df = read_parquet(spark, options.impacts)
    else:
        raise ValueError("Give either --tuning, or both --runs and --impacts")
    limits = (options.top_drivers, options.top_hotspots, options.min_support)
    clean_df = read_typed_tickets(spark, options.input)
    return stakeholders.write_stakeholder_report(
        clean_df, runs_df, impacts_df, options.output, *limits
    )


@_register_command(
    "release",
    "model",
    "input",
    "output",
    version="v1",
    id_column="row_id",
    smoke_rows=20,
)
def _release(spark: SparkSession, options: Options) -> DataFrame:
    """Stage 7: package a saved model and smoke test it on the first clean tickets."""
    clean_df = read_typed_tickets(spark, options.input)
    settings = (options.version, options.id_column, options.smoke_rows)
    return release.release_model(
        options.model,
        clean_df,
        options.output,
        *settings,
        sources={"tickets": options.input},
    )


@_register_command("verify", "package")
def _verify(spark: SparkSession, options: Options) -> None:
    """Verify a model package against the checksums in its manifest."""
    verify_package(spark, options.package)


@_register_command("score", "package", "input", "output")
def _score(spark: SparkSession, options: Options) -> DataFrame:
    """Predict fares for raw tickets using a model package."""
    return pricing.score_tickets(
        options.package, read_pending_tickets(spark, options.input), options.output
    )


@_register_command("score-requests", "package", "input", "output")
def _score_requests(spark: SparkSession, options: Options) -> DataFrame:
    """Score a table of JSON pricing requests using a model package."""
    return pricing.score_requests(
        options.package, _read_documents(spark, options), options.output
    )


@_register_command(
    "score-forms", "package", "input", "history", "output", id_column="fare_id"
)
def _score_forms(spark: SparkSession, options: Options) -> DataFrame:
    """Score a table of quote forms using a model package."""
    forms_df = read_parquet(spark, options.input)
    history_df = read_typed_tickets(spark, options.history)
    return pricing.score_forms(
        options.package, forms_df, history_df, options.output, options.id_column
    )


@_register_command("monitor", "package", "input", "output")
def _monitor(spark: SparkSession, options: Options) -> DataFrame:
    """Report a model package's monthly prediction error on newly sold raw tickets."""
    return monitoring.monitor_accuracy(
        options.package, read_raw_tickets(spark, options.input), options.output
    )


@_register_command(
    "run-all",
    "input",
    "output",
    runs="",
    impacts="",
    restart=False,
    **_PREPARATION_SETTINGS,
)
def _run_all(spark: SparkSession, options: Options) -> DataFrame:
    """Run stages 1 to 4 on raw tickets, plus stage 6 if runs are given. An interrupted run resumes where it stopped."""
    if bool(options.runs) != bool(options.impacts):
        raise ValueError("Give both --runs and --impacts, or neither")
    raw_df = read_raw_tickets(spark, options.input)
    runs_df, impacts_df = (
        read_parquet(spark, path) if path else None
        for path in (options.runs, options.impacts)
    )
    return workflows.run_analysis(
        raw_df,
        runs_df,
        impacts_df,
        options.output,
        not options.restart,
        _build_preparation_config(options),
    )


@_register_command(
    "retrain",
    "input",
    "waiting",
    "output",
    version="v1",
    **asdict(SearchSettings()) | _PREPARATION_SETTINGS,
)
def _retrain(spark: SparkSession, options: Options) -> DataFrame:
    """Run stages 2, 5 and 7 on raw tickets, then score pending tickets using the new model package."""
    settings = _build_settings(SearchSettings, options), _build_preparation_config(
        options
    )
    raw_df = read_raw_tickets(spark, options.input)
    pending_df = read_pending_tickets(spark, options.waiting)
    return workflows.retrain_and_release(
        raw_df, pending_df, options.output, options.version, *settings
    )


@_register_command("stream-clean", "input", "output", **_STREAM_SETTINGS)
def _stream_clean(spark: SparkSession, options: Options) -> None:
    """Clean a stream of raw tickets."""
    raw_stream = _read_input_stream(spark, options, "raw_tickets")
    tickets.start_cleaning(
        raw_stream, options.output, options.interval
    ).awaitTermination()


@_register_command("stream-routes", "input", "output", **_STREAM_SETTINGS)
def _stream_routes(spark: SparkSession, options: Options) -> None:
    """Maintain per-route fare statistics from a stream of typed tickets."""
    typed_stream = _read_input_stream(spark, options, "fare_history")
    tickets.start_route_statistics(
        typed_stream, options.output, options.interval
    ).awaitTermination()


@_register_command("stream-status", "input", "output", **_STREAM_SETTINGS)
def _stream_status(spark: SparkSession, options: Options) -> None:
    """Maintain hourly counts of accepted and rejected requests."""
    request_stream = _read_input_stream(spark, options, "predict_requests")
    requests.start_status_counts(
        request_stream, options.output, options.interval
    ).awaitTermination()


@_register_command("stream-score", "package", "input", "output", **_STREAM_SETTINGS)
def _stream_score(spark: SparkSession, options: Options) -> None:
    """Score a stream of pricing requests using a model package."""
    request_stream = _read_input_stream(spark, options, "predict_requests")
    requests.start_scoring(
        options.package, request_stream, options.output, options.interval
    ).awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fareloom", description="Airline fare analytics and pricing on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, if the launcher does not set one"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, path_args, defaults) in _COMMAND_REGISTRY.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(
                f"--{path_arg.replace('_', '-')}", required=True, metavar="LOCATION"
            )
        for setting, default in defaults.items():
            flag = f"--{setting.replace('_', '-')}"
            if default is False:
                subparser.add_argument(flag, action="store_true")
            else:
                choices = _CHOICES.get(setting)
                help_text = f"default: {default or 'none'}"
                subparser.add_argument(
                    flag,
                    type=type(default),
                    default=default,
                    choices=choices,
                    help=help_text,
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fareloom").setLevel(logging.INFO)
    result_df = options.run(start_session(options.master), options)
    if result_df is not None:
        result_df.show(truncate=40)
