"""A small, synthetic plant dataset full of edge cases. All data, including the malformed messages, is test-only.

Timestamps are coarse-grained, so ties and exact window boundaries are common. The data is skewed: one sensor
produces over a third of the readings, and one message is duplicated a hundred times.
"""

import base64
import json
import random
from pathlib import Path

from tests.building import SENSOR, Message, at, compact, message, write_tables

_SENSORS = [SENSOR, SENSOR, SENSOR.lower(), *[f"02:00:00:00:00:0{n}" for n in range(3)]]
_TAGS = ["mill/vib"] * 4 + ["kühler/vib", "kühler", "MILL/vib", "/vib", None]
_STATES = ["RUN", "run", "IDLE", "STOP", "FAULT", "Fault", "ſtop", "BOOT", 7, None]
_LEVELS = [0.1, 0.2, 0.25, 0.499, 0.5, 0.7, 1.0, 1.6]
_BAD_TIMES = [
    "2024-02-30T00:00:00",
    "2024-02-29T24:00:00",
    "2024-02-29 23:00:00",
    "",
    "N/A",
    None,
]

_EDGE_CASE_TEXTS = [
    None,
    "",
    "  ",
    "plain text",
    "null",
    "7",
    "[1,2]",
    "{}",
    b'{"data":{"bad\xff\xfe":"\xe2\x82"},"tag":"mill/vib"}',
    '{"data":{"cut":{"rssi":-7',
    '{"data":{"a":1}',
    '{"Data":{"a":1}}',
    '{"data":null,"receivedtime":null}',
    '{"data":{},"receivedtime":17}',
    '{"data":{"ip":"192.0.2.1"},"receivedtime":{"z":1,"a":[true]}}',
    '{"data":{"ip":7,"IP":"x","":null,"n":"7","s":"{\\"a\\":1}"}}',
    '{"data":{"rssi":-64.0}}',
    '{"data":{"rssi":"-64"}}',
    '{"data":{"rssi":-59}}',
    '{"data":{"rssi":-64,"b":1}}',
    '{"data":{"temp":123.4}}',
    '{"data":"twelve chars"}',
    '{"data":"🔥🔥🔥🔥🔥🔥"}',
    '{"data":[1,[],{},[[["deep"]]]]}',
    '{"data":false}',
    '{"data":12500000}',
    '{"data":1,"data":{"last":"counts"}}',
    '{"data":{"first":1},"data":2}',
    '{"data":{"a/b":{"m~n":{"x.y":{"p":{"q":{"r":{"s":[0.0001,28.0,-0.5,123456789012]}}}}}}}}',
    '{"data":{"say \\"hi\\" ":"back\\\\slash \\n överlast 🔥"},"receivedtime":"a \\"quoted\\" time"}',
    '{\n "tag": "mill/vib",\n "data": {\n  "spaced": [ 1, 2.5, "a b" ]\n }\n}',
    '<14>relay: {"data":{"saved":{"rssi":-70}},"receivedtime":"t"}',
    'relay: {"data":{"rssi":-64}}',
    json.dumps('{"data":{"twice":1,"ip":"x"}}'),
    '{"data":"{\\"inner\\":{\\"rssi\\":-1}}","receivedtime":"t"}',
    '{"body":7}',
    '{"body":null,"status":null}',
    '{"status":{"code":0,"message":["x"]}}',
    '{"body":{"counts":"1","packets":{"packet":1}},"status":"OK"}',
    '{"body":{"counts":4.0,"packets":[null,7,{"packet":{"data":[]}},{"packet":{"data":{}}}]},"status":{"code":"0000"}}',
]


def _random_seconds(rng: random.Random) -> int:
    return 30 * rng.randrange(300)


def _random_timestamp_text(rng: random.Random) -> str | None:
    if rng.random() < 0.08:
        return rng.choice(_BAD_TIMES)
    return at(_random_seconds(rng)).isoformat() + rng.choice(
        ["", "Z", "Z", ".000000999Z", ".5"]
    )


def _random_payload(rng: random.Random) -> list[float]:
    axes = [rng.choice(_LEVELS), round(rng.random() / 10, 3), 0.05]
    return [
        float(rng.randrange(200, 220)),
        *axes,
        0.0,
        0.0,
        0.0,
        float(rng.randrange(100)),
    ]


def _random_sensor_object(rng: random.Random, mac: str):
    sensor = {
        "rssi": -rng.randrange(60, 64),
        "payload": _random_payload(rng),
        "msgId": 7,
        "time": _random_timestamp_text(rng),
        "mac": mac,
    }
    invalid_overrides = [
        {"rssi": "-60"},
        {"rssi": -60.5, "msgId": 2**63},
        {"rssi": 2**31, "msgId": 8.0, "mac": 5},
        {"rssi": True, "time": 1709251200},
        {"payload": [1, "2.5", None, {"a": 1}, [2], False]},
        {"payload": "none"},
        {"payload": []},
    ]
    draw = rng.random()
    return (
        rng.choice([None, "text", 3, [1]])
        if draw < 0.04
        else sensor | rng.choice(invalid_overrides) if draw < 0.2 else sensor
    )


def _random_hub_message(rng: random.Random, hub_id: int) -> dict:
    draw = rng.random()
    if draw < 0.15:
        sensors = [
            _random_sensor_object(rng, rng.choice(_SENSORS))
            for _ in range(rng.randrange(4))
        ]
        packets = [
            {
                "data": data,
                "received.time": _random_timestamp_text(rng),
                "tag": rng.choice(_TAGS),
            }
            for data in sensors
        ]
        status = {"code": rng.choice(["0000", "0000", "0500"]), "message": "OK"}
        return {
            "body": {
                "counts": 2,
                "packets": [{"packet": packet} for packet in packets],
            },
            "status": status,
        }
    # The first three hubs share the same sensors; the rest form a chain in which only adjacent hubs share a device.
    macs_in_range = (
        _SENSORS
        if hub_id < 3
        else [f"06:00:00:00:00:{device_id:02}" for device_id in (hub_id, hub_id + 1)]
    )
    devices = {
        mac: _random_sensor_object(rng, mac) for mac in rng.sample(macs_in_range, 2)
    }
    data = (
        {"rssi": -64}
        if draw < 0.3
        else {"ip": f"192.0.2.{rng.choice([1, 1, 1, 2])}", **devices}
    )
    return {
        "data": data,
        "receivedtime": _random_timestamp_text(rng),
        "tag": rng.choice(_TAGS),
    }


def _random_controller_message(rng: random.Random) -> dict:
    registers = {
        "state": rng.choice(_STATES),
        "count": rng.choice(
            [rng.randrange(50)] * 6 + [-1, 2**32, 2**32 - 1, 3.0, 3.5, "4"]
        ),
        "speed": rng.choice([1450, 1450, 1450.0, "1450 rpm", None]),
        "motor": {"amps": rng.choice([12.5, 13.0]), "phases": [{"v": 230}, {}]},
        "door": rng.random() < 0.1,
    }
    reported_registers = {
        name: value for name, value in registers.items() if rng.random() < 0.9
    }
    return {
        "data": reported_registers,
        "receivedtime": _random_timestamp_text(rng),
        "tag": rng.choice(_TAGS),
    }


def messages() -> list[Message]:
    """Generate the retained broker log in shuffled order."""
    rng = random.Random(1)
    records = [
        (topic, "odd", text) for topic in ("ble", "plc") for text in _EDGE_CASE_TEXTS
    ]
    for _ in range(330):
        hub_id = rng.choice([0] * 6 + [1] * 3 + list(range(2, 9)))
        topic = rng.choice(["ble"] * 12 + ["BLE", "lab", "diag"])
        records.append(
            (
                topic,
                rng.choice([f"hub-{hub_id}"] * 18 + [None, b"hub-\xff"]),
                _random_hub_message(rng, hub_id),
            )
        )
    records += [
        (
            "plc",
            rng.choice(["plc-1", "plc-1", "plc-2", "", None]),
            _random_controller_message(rng),
        )
        for _ in range(170)
    ]
    records += rng.sample(records, 25)
    offsets = rng.sample(range(2**33, 2**33 + 700), len(records))
    log = [
        message(
            offset,
            value,
            topic=topic,
            partition=rng.randrange(2),
            sender=sender,
            seconds=_random_seconds(rng),
        )
        for offset, (topic, sender, value) in zip(offsets, records)
    ]
    log += [message(-3, "before 1970", seconds=-2e9), message(2**62, "far ahead")]
    fault = {"data": {"state": "FAULT"}, "tag": "mill"}
    high_vibration = {"data": {SENSOR: {"payload": [0, 2, 0, 0]}}, "tag": "mill"}
    log += [message(offset, fault, topic="plc", seconds=600) for offset in range(10)]
    log += [message(offset, high_vibration, seconds=600) for offset in range(10)]
    log += rng.sample(log, 60) + [log[100]] * 100
    rng.shuffle(log)
    return log


def _generate_datalist_records(rng: random.Random) -> list[tuple]:
    def random_reading():
        payload = rng.choice(
            [_random_payload(rng)] * 12
            + [None, [], [1.0], [1.0, float("nan"), None, float("inf"), 2.0]]
        )
        mac = rng.choice(_SENSORS * 4 + [None, f"{SENSOR}\n", "02-00-00-00-00-AA"])
        msgid = rng.choice([rng.randrange(20)] * 4 + [65535, 65536, 32770, -1, None])
        return (
            None
            if rng.random() < 0.03
            else (
                msgid,
                _random_timestamp_text(rng),
                mac,
                payload,
                rng.choice([-60, None]),
            )
        )

    def make_series(mac: str, levels: list[float]) -> list[tuple]:
        return [
            (n, at(60 * n).isoformat(), mac, [20.0, level, 0.0, -0.0], -50)
            for n, level in enumerate(levels)
        ]

    datalists = [
        None,
        [],
        *[[random_reading() for _ in range(rng.randrange(1, 9))] for _ in range(130)],
    ]
    datalists.append(
        make_series("0A:00:00:00:00:01", [0.1] * 35 + [9.0] + [0.1] * 4 + [0.2] * 5)
    )
    datalists.append(
        make_series("0A:00:00:00:00:02", [0.3, 0.31] * 20 + [4.0**n for n in range(12)])
    )
    return [
        (record_id, "ble", rng.choice(_TAGS), readings)
        for record_id, readings in enumerate(datalists + datalists[:20])
    ]


def _generate_envelope_lines(rng: random.Random, log: list[Message]) -> list[tuple]:
    def make_envelope(msg: Message) -> dict:
        return {
            "key": rng.choice(
                [base64.b64encode(msg.msg_key or b"").decode()] * 5 + [None, "aHVi=", 5]
            ),
            "value": (
                None
                if msg.msg_value is None
                else msg.msg_value.decode(errors="replace")
            ),
            "topic": msg.topic,
            "partition": msg.msg_partition,
            "offset": msg.msg_offset - rng.choice([0, 1000, 1000]),
            "timestamp": rng.choice(
                [str(msg.msg_timestamp)] * 5 + ["2024-02-30 00:00:00", None, 0]
            ),
        }

    valid_envelope = make_envelope(log[0])
    invalid_overrides = [
        {"topic": 1},
        {"partition": "0"},
        {"partition": 2**31},
        {"offset": 1.5},
        {"value": {"data": 1}},
    ]
    lines = [
        None,
        "",
        "[]",
        compact(valid_envelope)[:-9],
        '{"topic":"ble","partition":0,"offset":1}',
    ]
    lines += [compact(valid_envelope | override) for override in invalid_overrides]
    lines += [
        rng.choice([compact, json.dumps])(make_envelope(msg)) for msg in log[:300]
    ]
    return list(enumerate(lines))


def _generate_stored_rows(rng: random.Random, log: list[Message]) -> list[tuple]:
    """Generate (mac, value, receivedtime) rows, randomly dropping some and duplicating others."""
    rows = [
        (None, "[]", None),
        (SENSOR, "", ""),
        (SENSOR, None, "null"),
        ("ip", "{", "2024-02-01T00:00:00"),
    ]
    for day in range(20):
        received_time = compact(at(-86400 * day).isoformat())
        reading_time = at(-86400 * (day - day % 2)).isoformat()
        payload = [day / 10] * 7 + [50.0 + day + day % 3]
        rows.append(
            (
                SENSOR.lower(),
                compact({"payload": payload, "time": reading_time}),
                received_time,
            )
        )
        rows.append(
            (_SENSORS[3], compact({"payload": [0.0] * 7 + [80.0]}), received_time)
        )
        rows.append(
            (
                None,
                compact({"ip": "x", SENSOR: _random_sensor_object(rng, SENSOR)}),
                received_time,
            )
        )
    for msg in dict.fromkeys(log):
        if msg.topic == "ble" and msg.msg_key == b"hub-0" and b'"ip"' in msg.msg_value:
            document = json.loads(msg.msg_value)
            rows += [
                (mac, compact(value), compact(document["receivedtime"]))
                for mac, value in document["data"].items()
            ]
    return [row for row in rows for _ in range(rng.choice([0, 1, 1, 1, 2]))]


def write(data_dir: Path) -> str:
    rng, log = random.Random(2), messages()
    stored_rows = _generate_stored_rows(rng, log)
    return write_tables(
        data_dir,
        broker_messages=log,
        datalist_records=_generate_datalist_records(rng),
        envelope_lines=_generate_envelope_lines(rng, log),
        ble_store=[(3 * index + 1, *row) for index, row in enumerate(stored_rows)],
        plc_store=[(2 * index + 1, *row[1:]) for index, row in enumerate(stored_rows)],
        offset_commits=[
            (0, "ble", 0, 2**33 + 600, at(0)),
            (0, "ble", 0, 2**33 + 300, at(9)),
            (1, "ble", 0, 2**33 + 400, at(9)),
            *[(1, "plc", 1, 2**33 + 350, at(9))] * 2,
            (1, "gone", 5, 1, at(9)),
        ],
        topic_routes=[
            ("ble", "devices", "device_map", 120, 5000),
            ("lab", "devices", "document", 500, 10000),
            ("silent", "../spare", "document", 120, 5000),
            ("diag", "diag", "off", 120, 5000),
        ],
    )
