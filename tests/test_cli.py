"""In-process tests for the command-line interface."""

import pytest

from millrace.cli import main
from tests.building import message


@pytest.fixture
def stream_options(log, folder) -> list[str]:
    log.deliver(
        message(1, {"data": {"A": 28}, "receivedtime": "t"}, topic="hall"),
        message(2, "hello", topic="hall"),
    )
    return ["--log", str(log.path), "--out", folder.path, "--once"]


def test_ingest_to_console_and_peek_quarantine(stream_options, folder, capsys):
    main(
        [
            "ingest",
            *stream_options,
            "--route",
            "hall",
            "devices",
            "device_map",
            "--target",
            "console",
        ]
    )
    assert "|A  |28   |t" in capsys.readouterr().out
    main(["peek", "quarantine", "--out", (folder / "preview").path])
    assert "|hello|bad_json|" in capsys.readouterr().out


def test_database_target_requires_connections_option(stream_options):
    with pytest.raises(SystemExit, match="--connections"):
        main(["ingest", *stream_options, "--target", "database"])


def test_monitor_and_peek(stream_options, folder, capsys):
    main(["monitor", "latest-messages", *stream_options])
    main(["peek", "latest-messages", "--out", folder.path])
    assert "hello" in capsys.readouterr().out


def test_run_saves_full_result(spark, odd_dir, folder):
    main(["run", "consumer_lag", "--data", odd_dir, "--save", folder.path])
    assert spark.read.parquet(folder.path).filter("rewound").count() == 1
