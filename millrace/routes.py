"""Ingestion routing configuration: the target table, row shape and trigger intervals for each topic."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)

HUB_TOPIC = "ble"
CONTROLLER_TOPIC = "plc"

DEVICE_MAP = "device_map"
DOCUMENT = "document"
ROW_SHAPES = (DEVICE_MAP, DOCUMENT)


@dataclass(frozen=True)
class Pace:
    """Trigger timing for a job: poll every ``poll_ms`` when idle, and flush every ``flush_ms`` when busy."""

    poll_ms: int = 120
    flush_ms: int = 5_000

    def __post_init__(self) -> None:
        if self.poll_ms < 0 or self.flush_ms < 0:
            raise ValueError(f"intervals can't be negative: {self}")


@dataclass(frozen=True)
class Route:
    """A mapping from a topic to its target table.

    The ``device_map`` shape stores one row per field of a message's data; ``document`` stores all of it in one row.
    """

    topic: str
    target_table: str
    row_shape: str
    pace: Pace = Pace()

    def __post_init__(self) -> None:
        if self.row_shape not in ROW_SHAPES:
            raise ValueError(
                f"the route of topic {self.topic!r} has the unknown row shape {self.row_shape!r}"
            )


HUB_ROUTE = Route(HUB_TOPIC, "ble_data", DEVICE_MAP)
CONTROLLER_ROUTE = Route(CONTROLLER_TOPIC, "plc_data", DOCUMENT)
STANDARD_ROUTES = (HUB_ROUTE, CONTROLLER_ROUTE)


def get_topics(routes: Iterable[Route], row_shape: str | None = None) -> list[str]:
    """Return the topics of ``routes``, optionally filtered by row shape."""
    return [route.topic for route in routes if row_shape in (None, route.row_shape)]


def load_routes(settings_df: DataFrame) -> list[Route]:
    """Load routes from a settings table, logging and skipping any with an unknown row shape."""
    routes = []
    for row in sorted(settings_df.collect(), key=lambda row: row.topic):
        intervals = Pace(max(row.poll_ms, 0), max(row.flush_ms, 0))
        try:
            routes.append(Route(row.topic, row.target_table, row.row_shape, intervals))
        except ValueError as error:
            log.warning("%s; its messages are not ingested", error)
    return routes
