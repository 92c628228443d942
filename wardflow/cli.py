"""Run wardflow's jobs. The exit code is 1 when a gate fails, an input is missing or a store is in use."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import fields, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from wardflow.catalog import jobs
from wardflow.models import early_warning, mortality
from wardflow.models.logistic import LogisticModel
from wardflow.operators.extraction import with_configured_vitals
from wardflow.plans.extraction.publish import import_extraction
from wardflow.plans.refresh.gates import Mode, Refresh, RefreshFailed
from wardflow.session import start_session
from wardflow.settings import DEFAULTS, Settings
from wardflow.sources.record_files import RecordFiles
from wardflow.sources.records import DecodedRecords
from wardflow.sources.tables import read_configured_vitals, read_readings, read_table
from wardflow.storage.store import FORMAT_OPTIONS, Store
from wardflow.streaming.streams import STREAMS

log = logging.getLogger("wardflow")


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except (RefreshFailed, FileNotFoundError, FileExistsError) as error:
        log.error("%s", error)
        return 1
    return 0


def _list(_: argparse.Namespace) -> None:
    """List the available jobs and their descriptions."""
    for name, job in jobs().items():
        print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")


def _run(arguments: argparse.Namespace) -> None:
    """Run one job and show its first rows; with --store, also publish its result there."""
    job = jobs()[arguments.job]
    job_params = inspect.signature(job).parameters
    if arguments.subject and "subject_id" not in job_params:
        raise SystemExit(f"{arguments.job} covers all subjects and takes no --subject")
    spark = _get_or_create_session()
    optional_kwargs = {
        "out_dir": arguments.store,
        "settings": _load_settings(spark, arguments),
        "subject_id": arguments.subject,
    }
    result_df = job(
        spark,
        arguments.data,
        **{
            name: value for name, value in optional_kwargs.items() if name in job_params
        },
    )
    _output_result(result_df, f"{arguments.job}_result", arguments)


def _score(arguments: argparse.Namespace) -> None:
    """Score new patients or readings with a model saved in a store, and publish the scores there."""
    spark = _get_or_create_session()
    model = LogisticModel.load(Store(spark, arguments.store), arguments.model)
    readings_df = read_readings(spark, arguments.data)
    if arguments.model == mortality.MODEL_NAME:
        scores_df = mortality.score_patients(
            model, readings_df, read_table(spark, arguments.data, "patients")
        )
    else:
        scores_df = early_warning.score_readings(
            model, readings_df, _load_settings(spark, arguments)
        )
    _output_result(scores_df, f"{arguments.model}_scores", arguments)


def _refresh(arguments: argparse.Namespace) -> None:
    """Run the gated refresh of a store."""
    spark = _get_or_create_session()
    source_reader = None
    if arguments.record_folder:
        source_reader = partial(RecordFiles.read, spark, arguments.record_folder)
    elif arguments.record_tables:
        source_reader = partial(DecodedRecords.read, spark, arguments.record_tables)
    readings_df = (
        read_readings(spark, arguments.readings) if arguments.readings else None
    )
    refresh = Refresh(
        Store(spark, arguments.store),
        source_reader,
        readings_df,
        _load_settings(spark, arguments),
        arguments.trial,
    )
    refresh.run(arguments.mode)


def _follow(arguments: argparse.Namespace) -> None:
    """Stream incoming files from a folder into a store."""
    spark = _get_or_create_session()
    stream = STREAMS[arguments.stream]
    store = Store(spark, arguments.store)
    settings = _load_settings(spark, arguments)
    if arguments.every is None:
        stream.catch_up(arguments.inbox, store, settings)
    else:
        stream.follow(
            arguments.inbox, store, arguments.every, settings
        ).awaitTermination()


def _import(arguments: argparse.Namespace) -> None:
    """Import vitals and summary CSV files as a store's extracted data."""
    import_extraction(
        Store(_get_or_create_session(), arguments.store),
        arguments.vitals,
        arguments.summary,
    )


def _tables(arguments: argparse.Namespace) -> None:
    """Show a store's current release and the location of each table."""
    release = Store(_get_or_create_session(), arguments.store).current()
    print(f"release {release.number}")
    for name in release.tables:
        print(f"{name:30} {release.location(name)}")


def _expired(arguments: argparse.Namespace) -> None:
    """List the folders that a store's latest releases no longer reference. Nothing is deleted."""
    for folder in Store(_get_or_create_session(), arguments.store).expired_folders(
        arguments.keep
    ):
        print(folder)


def _rollback(arguments: argparse.Namespace) -> None:
    """Roll back a store to an earlier release."""
    Store(_get_or_create_session(), arguments.store).roll_back(arguments.release)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wardflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    command_parsers = {}
    for command in (
        _list,
        _run,
        _score,
        _refresh,
        _follow,
        _import,
        _tables,
        _expired,
        _rollback,
    ):
        command_parsers[command] = subparsers.add_parser(
            command.__name__.lstrip("_"), help=command.__doc__
        )
        command_parsers[command].set_defaults(command=command)
        if command is not _list:
            command_parsers[command].add_argument(
                "--store",
                required=command is not _run,
                help="folder of published tables",
            )

    run_parser = command_parsers[_run]
    run_parser.add_argument("job", choices=jobs(), metavar="JOB")
    run_parser.add_argument(
        "--subject", help="the patient to show, for patient_drilldown"
    )

    score_parser = command_parsers[_score]
    score_parser.add_argument(
        "model", choices=(mortality.MODEL_NAME, early_warning.MODEL_NAME)
    )

    for data_parser in (run_parser, score_parser):
        data_parser.add_argument(
            "--data",
            required=True,
            help="folder of input tables, or the store of a refresh",
        )
        data_parser.add_argument(
            "--format",
            choices=FORMAT_OPTIONS,
            default="parquet",
            help="of the published result",
        )

    refresh_parser = command_parsers[_refresh]
    refresh_parser.add_argument(
        "--mode", choices=list(Mode), type=Mode, default=Mode.FULL
    )
    source_group = refresh_parser.add_mutually_exclusive_group()
    source_group.add_argument("--record-folder", help="tree of header and signal files")
    source_group.add_argument(
        "--record-tables", help="folder with record_headers and record_frames"
    )
    refresh_parser.add_argument(
        "--readings",
        help="folder with vital_readings, used while the store has no vitals",
    )
    refresh_parser.add_argument(
        "--trial",
        action="store_true",
        help="extract only the first sample_size subjects",
    )

    stream_parser = command_parsers[_follow]
    stream_parser.add_argument("stream", choices=STREAMS)
    stream_parser.add_argument(
        "--inbox", required=True, help="folder in which Parquet files arrive"
    )
    stream_parser.add_argument(
        "--every",
        type=int,
        metavar="SECONDS",
        help="keep running; without it, catch up and stop",
    )

    for settings_parser in (run_parser, score_parser, refresh_parser, stream_parser):
        settings_parser.add_argument(
            "--set", type=_setting, action="append", default=[], metavar="NAME=JSON"
        )
        settings_parser.add_argument(
            "--channels",
            help="folder with a channel_config table to use for the standard vitals",
        )

    command_parsers[_import].add_argument("--vitals", required=True)
    command_parsers[_import].add_argument("--summary", required=True)
    command_parsers[_expired].add_argument(
        "--keep", type=int, required=True, help="releases to keep for rolling back"
    )
    command_parsers[_rollback].add_argument("release", type=int)
    return parser


def _output_result(
    result_df: DataFrame, table_name: str, arguments: argparse.Namespace
) -> None:
    if arguments.store:
        store = Store(result_df.sparkSession, arguments.store)
        result_df = store.publish(table_name, result_df, arguments.format)
        log.info("Published %s", store.current().location(table_name))
    result_df.show(truncate=False)


def _setting(text: str) -> tuple[str, Any]:
    name, _, value = text.partition("=")
    valid_names = [field.name for field in fields(Settings) if field.name != "vitals"]
    if name not in valid_names:
        raise argparse.ArgumentTypeError(
            f"choose a setting from {', '.join(valid_names)}"
        )
    return name, json.loads(value)


def _load_settings(spark: SparkSession, arguments: argparse.Namespace) -> Settings:
    settings = replace(DEFAULTS, **dict(arguments.set))
    if arguments.channels:
        settings = with_configured_vitals(
            settings, read_configured_vitals(spark, arguments.channels)
        )
    return settings


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or start_session()
