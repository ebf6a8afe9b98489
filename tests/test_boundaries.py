"""Boundary-condition tests for the jobs, with expected results computed by hand instead of by SQL."""

from datetime import date

import pytest

from millrace.functions.times import HOUR, MINUTE, SECOND
from millrace.plans import broker, controllers, messages, monitors, sensors
from tests.building import SENSOR, at, compact, message, write_tables
from tests.comparing import assert_same_rows

TICK = 1e-6
LEAP_DAY = date(2024, 2, 29)
NEXT_DAY = date(2024, 3, 1)


def _make_reading_tables(*readings: tuple, tag: str = "hall/vib") -> dict:
    """Build the `datalist_records` input from (seconds, level[, msgid]) tuples."""
    datalist = [
        {
            "mac": SENSOR,
            "time": at(seconds).isoformat(),
            "payload": [0, level, 0, 0],
            "msgid": max(msgid, default=None),
        }
        for seconds, level, *msgid in readings
    ]
    return {"datalist_records": [(1, "ble", tag, datalist)]}


def _make_log_tables(*events: tuple) -> dict:
    """Build the `broker_messages` input from (topic, seconds, data[, received_seconds]) tuples, duplicating each."""
    log = []
    for offset, (topic, seconds, data, *received_seconds) in enumerate(events):
        value = {
            "data": data,
            "tag": "hall/any",
            "receivedtime": (
                at(received_seconds[0]).isoformat() if received_seconds else None
            ),
        }
        log.append(message(offset, value, topic=topic, seconds=seconds))
    return {"broker_messages": log * 2}


def _state_message(seconds: float, state: str) -> tuple:
    return "plc", seconds, {"state": state}


def _level_message(
    seconds: float, level: float, rssi=None, address: str = SENSOR
) -> tuple:
    return "ble", seconds, {address: {"payload": [0, level, 0, 0], "rssi": rssi}}


CASES = {
    "a baseline reaches back exactly half an hour and needs ten readings": (
        sensors.vibration_spikes,
        _make_reading_tables(
            *[(tick * TICK, 1) for tick in range(10)], (1800, 2), (1800 + 2 * TICK, 9)
        ),
        [(SENSOR, at(1800), 2.0, 10, 1.0, 1.0)],
    ),
    "a level is carried for less than five minutes": (
        sensors.level_resample,
        _make_reading_tables((0, 1), (60 + TICK, 2)),
        [
            *[(SENSOR, at(60 * minute), 1.0, at(0), minute > 0) for minute in range(2)],
            *[
                (SENSOR, at(60 * minute), 2.0, at(60 + TICK), minute > 2)
                for minute in range(2, 7)
            ],
        ],
    ),
    "the counter wraps, restarts at half its range, and rests after ten minutes": (
        sensors.device_counter_loss,
        _make_reading_tables(
            (2999, 0, 65535),
            (3000, 0, 0),
            (3600, 0, 32767),
            (3601, 0, 65535),
            (4201 + TICK, 0, 7),
        ),
        [
            (SENSOR, LEAP_DAY, 2, 0, 0, 0.0),
            (SENSOR, NEXT_DAY, 3, 32766, 1, 32766 / 32769),
        ],
    ),
    "a state holds five minutes at most and is divided at the hour": (
        controllers.plc_state_hours,
        _make_log_tables(
            _state_message(3540, "STOP"),
            _state_message(3540, "run"),
            _state_message(3900, "IDLE"),
            _state_message(3901, "?"),
            _state_message(3930, "RUN"),
        ),
        [
            ("hub", at(0), "RUN", MINUTE, 1 / 60),
            ("hub", at(3600), "RUN", 9 * MINUTE, 9 / 60),
            ("hub", at(3600), "IDLE", 30 * SECOND, 1 / 120),
        ],
    ),
    "pieces follow the receive time, and a reset gains its own count": (
        controllers.plc_hourly_output,
        _make_log_tables(
            ("plc", 9, {"count": 100}, 0),
            ("plc", 5, {"count": 130.0}, 1),
            ("plc", 6, {"count": 2**32}, 2),
            ("plc", 3600, {"count": 4}, 3),
        ),
        [("hub", at(0), 2, 30, 0, 130), ("hub", at(3600), 1, 4, 1, 4)],
    ),
    "a reading takes a state from its own moment to five minutes before": (
        controllers.reading_machine_state,
        _make_reading_tables((500 - TICK, 0), (500, 0), (800, 0), (800 + TICK, 0))
        | _make_log_tables(_state_message(500, "RUN"), _state_message(500, "idle")),
        [
            *[
                (SENSOR, at(seconds), "hall", 0.0, "IDLE", at(500))
                for seconds in (500, 800)
            ],
            *[
                (SENSOR, at(seconds), "hall", 0.0, None, None)
                for seconds in (500 - TICK, 800 + TICK)
            ],
        ],
    ),
    "a clock offset is the lower median, and half an hour rounds upward": (
        broker.sender_clock_offset,
        _make_log_tables(
            ("ble", 0, 1, -1800),
            ("other", 0, {"rssi": -64}, 99),
            ("ble", 3600, 1, 5400),
            ("ble", 3600, None, 0),
        ),
        [
            ("hub", LEAP_DAY, 2, -HOUR // 2, 0, -HOUR // 2),
            ("hub", NEXT_DAY, 1, HOUR // 2, 1, -HOUR // 2),
        ],
    ),
    "a fault's context includes both of its ends": (
        monitors.stream_fault_context,
        _make_log_tables(
            _state_message(400, "fault"),
            _state_message(9000, "FAULT"),
            *[
                _level_message(100 - TICK, 9),
                _level_message(100, 2),
                _level_message(400 + TICK, 9),
            ],
            *[
                _level_message(400, 1, address=SENSOR.lower()),
                _level_message(300, 1, address="02:00:00:00:00:BB"),
            ],
        ),
        [(0, 0, "hall", at(400), 3, 2, 2.0), (0, 1, "hall", at(9000), 0, 0, None)],
    ),
    "a window includes its start but not its end": (
        monitors.stream_signal_windows,
        _make_log_tables(
            _level_message(300 - TICK, 1, -70),
            _level_message(300, 2, "-1"),
            ("ble", 600, {"rssi": -64}),
        ),
        [
            ("hall", at(-300), 1, 0, 1, -70.0, 1.0),
            ("hall", at(0), 2, 0, 2, -70.0, 2.0),
            ("hall", at(300), 2, 1, 1, None, 2.0),
            ("hall", at(600), 1, 1, 0, None, None),
        ],
    ),
    "a fault episode ends at the next other state, or stays open": (
        controllers.plc_fault_episodes,
        _make_log_tables(
            _state_message(0, "FAULT"),
            _state_message(1, "?"),
            _state_message(2, "fault"),
            _state_message(3, "RUN"),
            _state_message(3, "FAULT"),
        ),
        [("hub", 1, at(0), at(3), 2, 3 * SECOND), ("hub", 2, at(3), None, 1, None)],
    ),
    "a sender's day ends at midnight, and only hubs need an object": (
        messages.sender_quality_daily,
        _make_log_tables(
            ("ble", 3600 - TICK, [1]),
            ("ble", 0, {"rssi": -64.0}),
            ("ble", 3600, None),
            ("plc", 0, [1]),
        ),
        [
            ("ble", "hub", LEAP_DAY, 2, 0, 0, 0, 1, 1, 0, 0.5),
            ("ble", "hub", NEXT_DAY, 1, 0, 0, 1, 0, 0, 0, 1.0),
            ("plc", "hub", LEAP_DAY, 1, 0, 0, 0, 0, 0, 1, 0.0),
        ],
    ),
    "drift compares first copies before the cutoff with readings from it on": (
        sensors.channel_distribution_drift,
        _make_reading_tables((-47 * 3600, 2), (0, 3), (-48 * 3600, 0))
        | {
            "ble_store": [
                (
                    row_id,
                    SENSOR.lower(),
                    compact(
                        {
                            "time": at(-3600 * hours).isoformat(),
                            "payload": [None, level],
                        }
                    ),
                    "",
                )
                for row_id, (hours, level) in enumerate(
                    [(50, 1), (50, 9), (49, 2), (48, 2), (48.5, 4), (47, 9)]
                )
            ]
        },
        [(SENSOR, 1, 4, 2, 2.0, 2.0, 0.25)],
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_job_handles_boundary_conditions(side_by_side, tmp_path_factory, case):
    def check(spark, case):
        job, tables, expected = CASES[case]
        assert_same_rows(
            job(spark, write_tables(tmp_path_factory.mktemp(job.__name__), **tables)),
            expected,
        )

    side_by_side(check)
