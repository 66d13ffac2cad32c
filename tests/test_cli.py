"""Tests for running jobs from the command line and from settings files."""

import shlex
from importlib import resources

import pytest

from tests.brute_force.inputs import complete, filter_not_null
from tests.brute_force.sliding import medians
from tests.brute_force.trailing import consumed_features, shared_queue_history, smoothed
from tests.compare import assert_rows
from tests.pipes import raw
from windrow import cli
from windrow.sources.kafka import KafkaTopic

EXAMPLES_DIR = resources.files("windrow.examples")


@pytest.fixture
def run(spark, odd, tmp_path, monkeypatch):
    """Return a CLI runner that expands {data}, {out} and {examples} to directory paths."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    dirs = {"data": odd.folder, "out": tmp_path, "examples": EXAMPLES_DIR}
    return lambda line: cli.main([arg.format(**dirs) for arg in shlex.split(line)])


@pytest.fixture
def output(spark, tmp_path):
    return lambda name: spark.read.parquet(
        str(tmp_path / name), recursiveFileLookup=True
    )


@pytest.mark.parametrize("job", cli.JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.parse_arguments([job, "--help"])
    assert exc_info.value.code == 0 and "--settings" in capsys.readouterr().out


@pytest.mark.parametrize(
    "job", ["publish", "trailing", "sliding", "forward", "consume"]
)
def test_example_settings_provide_required_options(job, monkeypatch):
    monkeypatch.setenv("KAFKA_BROKERS", "broker:9092")
    monkeypatch.setenv("WINDROW_HOME", "/shared")
    options = cli.parse_arguments(
        [job, "--settings", str(EXAMPLES_DIR / "settings.toml")]
    )
    topics = [
        value for value in vars(options).values() if isinstance(value, KafkaTopic)
    ]
    assert options.follow and options.checkpoint == f"/shared/checkpoints/{job}"
    assert {topic.servers for topic in topics} == {"broker:9092"}


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("trailing --source a", "--sink"),
        ("sliding --windows 20", "--windows"),
        ("flag --source kafka://broker", "--source"),
        ("window-function --function {out}/missing.py:f", "missing.py"),
        ("flag --settings {examples}/settings.toml", "'flag'"),
        ("flag --settings {out}/missing.toml", "missing.toml"),
    ],
)
def test_invalid_arguments_fail_fast(run, capsys, line, complaint):
    with pytest.raises(SystemExit):
        run(line)
    assert complaint in capsys.readouterr().err.splitlines()[-1]


def test_cli_arguments_override_settings_file(run, pipes, tmp_path):
    (tmp_path / "jobs.toml").write_text(f"""
        [trailing]
        source = "{pipes.source.path}"
        sink = "{pipes.sink.path}"
        quarantine = "console"
        checkpoint = "{pipes.stream.checkpoint}"
        keys = ["project_guid"]
        seconds = 1
        follow = true
    """)
    pipes.publish_raw([raw(1, 0, 10), raw(2, 1, 99, "other"), raw(3, 60, 20)])
    run("trailing --settings {out}/jobs.toml --seconds 60 --no-follow")
    assert_rows(pipes.delivered("average_temperature"), [(10.0,), (99.0,), (15.0,)])


def test_flow_runs_publisher_feature_job_and_consumer(run, output, odd):
    run(
        "flow --source {data}/sensor_readings.parquet --raw-topic {out}/raw --log {out}/log"
        " --feature-topic {out}/features --quarantine {out}/faults --checkpoint {out}/checkpoint"
    )
    assert_rows(output("log").drop("received_at"), consumed_features(odd))
    assert output("faults").count() == len(odd.readings) - len(complete(odd.readings))


def test_backfill_replays_archive(run, output, odd):
    run(
        "archive --source {data}/raw_messages.parquet --archive {out}/a --checkpoint {out}/c"
    )
    run(
        "backfill-trailing --messages archive:{out}/a --table {out}/t --quarantine {out}/q"
    )
    assert_rows(output("t"), [(row[0], *row[2:]) for row in shared_queue_history(odd)])


def test_salvaged_messages_are_valid(run, output):
    run("validate --messages {data}/raw_messages.parquet --folder {out}/first")
    run("salvage --messages {out}/first/table=quarantine --sink {out}/mended")
    run(
        "validate-strictly --messages {out}/mended --sink {out}/passed --reports console"
    )
    assert output("passed").count() == output("mended").count() > 0


def test_enrich_quarantines_readings_without_project(run, output, odd):
    run(
        "enrich --source {data}/sensor_readings.parquet --statics {data}/project_statics.parquet"
        " --sink {out}/enriched --quarantine {out}/faults --checkpoint {out}/checkpoint"
    )
    valid = filter_not_null(odd.readings, "project_guid")
    assert_rows(
        output("enriched").select("msg_key"), [(row.project_guid,) for row in valid]
    )
    assert output("faults").filter("status = 'no_project'").count() == len(
        odd.readings
    ) - len(valid)


def test_loads_user_functions_from_files(run, output, odd):
    run(
        "window-function --readings {data}/sensor_readings.parquet --table {out}/medians"
        " --function {examples}/median_and_change.py:MEDIAN_AND_CHANGE"
    )
    assert_rows(output("medians"), medians(odd))
    run(
        "state-function --source {data}/sensor_readings.parquet --sink {out}/smoothed"
        " --checkpoint {out}/checkpoint --function {examples}/smoothing.py:SMOOTHING"
    )
    assert_rows(output("smoothed").drop("event_time", "temperature"), smoothed(odd))


def test_copy_table_accepts_custom_ddl_file(run, spark, odd, tmp_path):
    (tmp_path / "sink.sql").write_text(
        "CREATE TABLE IDENTIFIER(:name) (a STRING, b STRING, c STRING, d STRING, e STRING,"
        " f STRING, g STRING) USING orc LOCATION :location"
    )
    run(
        "copy-table --source own_source={data}/sql_sensor_rows.parquet"
        " --sink own_sink={out}/copy,{out}/sink.sql"
    )
    expected = [tuple(row.values()) for row in odd.rows("sql_sensor_rows")]
    assert_rows(spark.read.orc(str(tmp_path / "copy")), expected)


def test_exports_builtin_query(run, output):
    run("query --name watermark_delay_sweep --data-dir {data} --output {out}/sweep")
    assert output("sweep").count() == 6
