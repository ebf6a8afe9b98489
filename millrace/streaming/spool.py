"""Queue every message durably as one line of text."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.folders import Folder
from millrace.operators.envelopes import envelope
from millrace.operators.messages import MESSAGE_KEY
from millrace.sinks.tables import AppendTable, Part
from millrace.streaming.job import Batch
from millrace.streaming.ledger import DeduplicatingJob

_MAX_LINES_PER_BATCH = 2**32


class EnvelopeSpool(DeduplicatingJob):
    """Writes one envelope line per message in ``topics`` (all topics if empty), without parsing the payload."""

    def __init__(self, folder: Folder, topics: Sequence[str] = ()) -> None:
        super().__init__(folder)
        self.topics = topics
        self.table = AppendTable(
            folder / "envelopes", "envelope string", file_format="text"
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        return messages.select(*MESSAGE_KEY, envelope().alias("envelope"))

    def add(self, new_rows: DataFrame, batch: Batch) -> None:
        self.table.append(new_rows, batch.name)

    def read(self) -> DataFrame:
        """Return all spooled lines in the ``envelope`` column."""
        return self.table.read()

    def lines(self, parts: Sequence[Part] | None = None) -> DataFrame:
        """Return the lines of ``parts`` (all parts by default) in the format that ``drain_spool`` expects.

        ``line_no`` increases across batches, with gaps. Lines within a batch are unordered, so their position is
        derived from a hash of the text.
        """
        lines = self.read() if parts is None else self.table.read_parts(parts)
        batch_number = F.regexp_extract(
            F.input_file_name(), r"-(\d+)/[^/]*\z", 1
        ).try_cast("long")
        position_in_batch = F.pmod(F.xxhash64("envelope"), F.lit(_MAX_LINES_PER_BATCH))
        return lines.select(
            (
                F.zeroifnull(batch_number) * _MAX_LINES_PER_BATCH + position_in_batch
            ).alias("line_no"),
            "envelope",
        )
