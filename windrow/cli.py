"""Command-line interface: ``windrow JOB [--settings FILE] [options]``.

A job's options are derived from its function's parameters. They can also be set in a TOML settings
file, in a table named after the job, where ``${NAME}`` expands to an environment variable.
"""

import argparse
import inspect
import logging
import os
import sys
import tomllib
from collections.abc import Sequence
from pathlib import Path
from string import Template

from windrow.jobs import (
    backfill,
    consumer,
    flow,
    ingestion,
    maintenance,
    models,
    sliding,
    sql_tables,
    trailing,
    validation,
)
from windrow.options import add_options, build_job_arguments
from windrow.plans.export import export_query
from windrow.session import build_session

JOBS = {
    "publish": ingestion.publish_readings,
    "publish-binary": ingestion.publish_frames,
    "flag": ingestion.flag_messages,
    "forward": ingestion.forward_records,
    "enrich": ingestion.enrich_readings,
    "archive": ingestion.archive_messages,
    "trailing": trailing.publish_trailing_features,
    "trailing-binary": trailing.publish_binary_features,
    "trailing-typed": trailing.stream_queue_means,
    "trailing-without-resends": trailing.stream_resend_free_means,
    "state-function": trailing.stream_state_function,
    "snapshot-queues": trailing.snapshot_queues,
    "start-warm": trailing.start_from_snapshot,
    "backfill-and-go-live": trailing.backfill_and_go_live,
    "sliding": sliding.publish_sliding_features,
    "sliding-typed": sliding.stream_closed_windows,
    "sliding-partitioned": sliding.stream_partitioned_windows,
    "sliding-corrected": sliding.update_windows,
    "sliding-two-topics": sliding.update_joint_windows,
    "consume": consumer.consume_features,
    "latest-features": consumer.upsert_latest_features,
    "audit": consumer.audit_deliveries,
    "flow": flow.run_feature_flow,
    "sql-select": sql_tables.stream_select,
    "sql-insert": sql_tables.insert_features,
    "sql-topics": sql_tables.insert_between_topics,
    "sql-sensor-means": sql_tables.insert_sensor_means,
    "copy-table": sql_tables.copy_rows,
    "validate": validation.validate_messages,
    "validate-strictly": validation.check_strictly,
    "salvage": validation.salvage_messages,
    "decode": validation.store_decoded_messages,
    "decode-binary": validation.store_decoded_frames,
    "unify": validation.unify_records,
    "late-messages": validation.store_late_messages,
    "backfill-trailing": backfill.backfill_trailing_features,
    "backfill-trailing-typed": backfill.backfill_queue_means,
    "backfill-trailing-maps": backfill.backfill_trailing_maps,
    "backfill-sliding": backfill.backfill_sliding_features,
    "backfill-sliding-typed": backfill.backfill_window_means,
    "backfill-sliding-maps": backfill.backfill_sliding_maps,
    "window-function": backfill.backfill_window_function,
    "daily-load": maintenance.apply_load,
    "refresh": maintenance.refresh_features,
    "store-live-windows": maintenance.store_live_windows,
    "repair-windows": maintenance.repair_windows,
    "fit-sensor-forecasts": models.fit_sensor_forecasts,
    "fit-project-forecasts": models.fit_project_forecasts,
    "forecast": models.publish_forecasts,
    "detect-faults": models.detect_faults,
    "query": export_query,
}


def _build_settings_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False, allow_abbrev=False)
    parser.add_argument(
        "--settings", type=Path, help="a TOML file with options for this job"
    )
    return parser


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="windrow", description="Features for sensor streams."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "'")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            parents=[_build_settings_parser()],
            allow_abbrev=False,
        )
        add_options(subparser, job)
    return parser


def _format_flag(name: str, value: object) -> str:
    name = name.replace("_", "-")
    if isinstance(value, bool):
        return f"--{name}" if value else f"--no-{name}"
    text = ",".join(map(str, value)) if isinstance(value, list) else str(value)
    return f"--{name}={Template(text).substitute(os.environ)}"


def parse_arguments(argv: Sequence[str]) -> argparse.Namespace:
    """Parse command-line arguments, which take precedence over the settings file."""
    parser = build_parser()
    path = _build_settings_parser().parse_known_args(argv)[0].settings
    if path is None:
        return parser.parse_args(argv)
    job, *cli_args = argv
    try:
        settings = tomllib.loads(path.read_text(encoding="utf-8"))[job]
        file_args = [_format_flag(name, value) for name, value in settings.items()]
    except KeyError as missing_key:
        parser.error(f"{path}: there is no table or environment variable {missing_key}")
    except (OSError, ValueError) as error:
        parser.error(f"{path}: {error}")
    return parser.parse_args([job, *file_args, *cli_args])


def main(argv: Sequence[str] | None = None) -> None:
    options = parse_arguments(sys.argv[1:] if argv is None else argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    job = JOBS[options.job]
    spark = build_session(f"windrow {options.job}")
    job(**build_job_arguments(job, options, spark))
