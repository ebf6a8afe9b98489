"""Current-state tables. Duplicates and out-of-order rows don't affect a max, so a streaming aggregate is exact."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.folders import Folder
from millrace.functions import nodes
from millrace.functions.layouts import NODE
from millrace.operators.devices import sightings
from millrace.operators.messages import LOG_ORDER, decode
from millrace.routes import HUB_TOPIC
from millrace.streaming.job import Batch, StreamJob
from millrace.streaming.tables import UpsertTable


class _UpsertedAggregate(StreamJob):
    """A streaming aggregate over ``key`` whose changed rows are upserted into a table after every batch."""

    output_mode = "update"

    def __init__(self, folder: Folder, table: str, schema: str, key: str) -> None:
        super().__init__(folder)
        self._table = UpsertTable(folder / table, schema, [key])

    def write_batch(self, batch_df: DataFrame, batch: Batch) -> None:
        if self._table.versions.has_batch(batch.number):
            # Force evaluation: Spark commits the aggregation state only if the batch is fully consumed.
            batch_df.count()
        else:
            self._table.upsert(batch.number, batch_df)

    def read(self) -> DataFrame:
        """Return one row per key. Safe to call from any session while the stream is running."""
        return self._table.read()


class LatestMessages(_UpsertedAggregate):
    """Tracks the latest message per topic, regardless of payload, so operators can check that data is arriving."""

    # Use few shuffle partitions: Spark opens a state store for each, and the state is only one row per topic.
    required_settings = {"spark.sql.shuffle.partitions": "4"}

    def __init__(self, folder: Folder) -> None:
        schema = (
            "topic string, msg_partition int, msg_offset bigint, msg_timestamp timestamp, sender string, "
            "message_text string"
        )
        super().__init__(folder, "latest_messages", schema, key="topic")

    def transform(self, messages: DataFrame) -> DataFrame:
        latest = F.max(
            F.struct(
                "msg_timestamp", "msg_offset", "msg_partition", "msg_key", "msg_value"
            )
        )
        return decode(
            messages.groupBy("topic")
            .agg(latest.alias("latest"))
            .select("topic", "latest.*")
        )


class LatestDevices(_UpsertedAggregate):
    """Tracks each device's latest entry in log order and its first-seen timestamp."""

    topics = (HUB_TOPIC,)

    def __init__(self, folder: Folder) -> None:
        schema = (
            "address string, value string, sender string, tag string, msg_partition int, msg_offset bigint, "
            "first_seen timestamp, last_seen timestamp"
        )
        super().__init__(folder, "latest_devices", schema, key="address")

    def transform(self, messages: DataFrame) -> DataFrame:
        devices = (
            sightings(messages, tag=NODE, exact_numbers=True)
            .groupBy("address")
            .agg(
                F.max(
                    F.struct(*LOG_ORDER, "member_name", "member", "sender", "tag")
                ).alias("latest"),
                F.min("msg_timestamp").alias("first_seen"),
            )
        )
        return devices.select("address", "first_seen", "latest.*").withColumns(
            {
                "value": nodes.as_json(F.col("member")),
                "tag": nodes.as_text(F.col("tag")),
                "last_seen": F.col("msg_timestamp"),
            }
        )
