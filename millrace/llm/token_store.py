"""Binary storage for a tokenised corpus, with random access to any token. See ``dac`` for the file format."""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.execution import ensure_importable_on_workers, get_shuffle_partitions
from millrace.folders import Folder
from millrace.llm import dac
from millrace.llm.arrays import to_binary_array, slices
from millrace.llm.columns import text_or_empty
from millrace.llm.vocabularies import TextEncoder
from millrace.operators.hot_keys import LookupTable

TOKENS_PER_FILE = 2**24

_MANIFEST_SCHEMA = (
    "file string, task int, start_in_task bigint, n_tokens bigint, n_documents bigint"
)
_ENCODE_BATCH_SIZE = 2**23
_DECODE_BATCH_SIZE = 2**20
_POSITIONS_PER_BUCKET = 2**24

# (document ids, token count per document, concatenated token ids)
_EncodedBatch = tuple[pa.Array, np.ndarray, np.ndarray]


def _encode_batches(
    batches: Iterable[pa.RecordBatch], encoder: TextEncoder, eos_id: int
) -> Iterator[_EncodedBatch]:
    for batch in batches:
        for row_slice in slices(batch["text"], _ENCODE_BATCH_SIZE):
            token_ids, offsets = encoder.encode(batch["text"][row_slice])
            yield batch["doc_id"][row_slice], np.diff(offsets) + 1, np.insert(
                token_ids, offsets[1:], eos_id
            )


def _coalesce_batches(
    batches: Iterable[_EncodedBatch], file_tokens: int
) -> Iterator[_EncodedBatch]:
    """Merge consecutive batches until they reach ``file_tokens`` tokens. The last batch may be smaller."""
    buffer = []

    def flush() -> _EncodedBatch:
        doc_ids, lengths, token_ids = zip(*buffer)
        buffer.clear()
        return (
            pa.concat_arrays(doc_ids),
            np.concatenate(lengths),
            np.concatenate(token_ids),
        )

    for batch in batches:
        buffer.append(batch)
        if sum(len(token_ids) for _, _, token_ids in buffer) >= file_tokens:
            yield flush()
    if buffer:
        yield flush()


def _open(folder_uri: str, name: str) -> BinaryIO:
    fs, path = FileSystem.from_uri(folder_uri)
    return fs.open_input_file(f"{path}/{name}")


@dataclass(frozen=True)
class TokenStore:
    """A directory of token files and their manifest, on a file system accessible to both Spark and pyarrow.

    Each task attempt writes uniquely named files, and Spark commits the manifest rows of only one attempt. A lost
    executor therefore leaves at worst orphan files, and no renames are needed.
    """

    folder: Folder

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        eos_id: int,
        id_col: str = "doc_id",
        text_col: str = "text",
        chunk_widths: Sequence[int] = dac.CHUNK_WIDTHS,
        file_tokens: int = TOKENS_PER_FILE,
    ) -> "TokenStore":
        """Encode each text, append ``eos_id``, and write the tokens in ascending order of the integer ``id_col``.

        Null texts are treated as empty and produce only ``eos_id``. Null ids sort first. Rows with duplicate ids are
        all stored, ordered by text hash. Files roll over after reaching ``file_tokens`` tokens, without splitting a
        document. Empty input writes no token files. Other columns are ignored. Writing to an existing store fails.
        """
        dac.check_widths(chunk_widths)
        ensure_importable_on_workers(docs.sparkSession)
        encoder = docs.sparkSession.sparkContext.broadcast(TextEncoder(tokenizer_path))
        self.folder.create()
        folder_uri = self.folder.uri

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs, path = FileSystem.from_uri(folder_uri)
            partition_id = TaskContext.get().partitionId()
            attempt_id = uuid.uuid4().hex[:12]
            offset = 0
            file_batches = _coalesce_batches(
                _encode_batches(batches, encoder.value, eos_id), file_tokens
            )
            for file_idx, (doc_ids, lengths, token_ids) in enumerate(file_batches):
                name = f"tokens-{partition_id:07d}-{file_idx:05d}-{attempt_id}.dac"
                with fs.open_output_stream(f"{path}/{name}") as sink:
                    dac.write_file(sink, doc_ids, lengths, token_ids, chunk_widths)
                entry = dict(
                    file=name,
                    start_in_task=offset,
                    n_tokens=len(token_ids),
                    n_documents=len(doc_ids),
                )
                yield pa.RecordBatch.from_pylist([entry]).add_column(
                    1, "task", pa.array([partition_id], pa.int32())
                )
                offset += len(token_ids)

        texts = docs.select(
            F.col(id_col).cast("long").alias("doc_id"),
            text_or_empty(text_col).alias("text"),
        )
        sort_keys = ["doc_id", F.xxhash64("text")]
        entries = (
            texts.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(write_partition, _MANIFEST_SCHEMA)
        )
        entries.write.parquet((self.folder / "manifest").path)
        encoder.unpersist()
        return self

    def manifest(self) -> DataFrame:
        """Return one row per ``file`` with its ``n_tokens``, ``n_documents`` and global token offset ``start``."""
        files = self.folder.spark.read.schema(_MANIFEST_SCHEMA).parquet(
            (self.folder / "manifest").path
        )
        # This unpartitioned window only processes one row per write task.
        task_offset = F.sum("total").over(Window.orderBy("task")) - F.col("total")
        tasks = (
            files.groupBy("task")
            .agg(F.sum("n_tokens").alias("total"))
            .select("task", task_offset.alias("before"))
        )
        joined = files.join(tasks, "task")
        return joined.selectExpr(
            "file", "before + start_in_task AS start", "n_tokens", "n_documents"
        )

    def documents(self) -> DataFrame:
        """Read each document's ``doc_id``, ``start``, ``n_tokens`` and ``tokens`` (packed little-endian uint32 ids)."""
        ensure_importable_on_workers(self.folder.spark)
        folder_uri = self.folder.uri

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                with _open(folder_uri, entry["file"]) as source:
                    token_file = dac.TokenFile(source)
                    doc_ids, offsets = token_file.documents()
                    batch_starts = np.unique(
                        offsets[:-1] // _DECODE_BATCH_SIZE, return_index=True
                    )[1]
                    for start, stop in pairwise([*batch_starts, len(doc_ids)]):
                        bounds = offsets[start : stop + 1]
                        token_ids = token_file.tokens(
                            int(bounds[0]), int(bounds[-1])
                        ).astype("<u4", copy=False)
                        tokens = to_binary_array(
                            token_ids, 4 * (bounds - bounds[0])
                        ).cast(pa.binary())
                        columns = [
                            doc_ids[start:stop],
                            entry["start"] + bounds[:-1],
                            np.diff(bounds),
                            tokens,
                        ]
                        yield pa.record_batch(
                            columns, ["doc_id", "start", "n_tokens", "tokens"]
                        )

        # Manifest rows are tiny, so without an explicit partition count Spark would coalesce them into one task.
        files = self.manifest().repartition(
            get_shuffle_partitions(self.folder.spark), "file"
        )
        return files.mapInArrow(
            read_files, "doc_id bigint, start bigint, n_tokens bigint, tokens binary"
        )

    def tokens_at(
        self, positions: DataFrame, position_col: str = "position"
    ) -> DataFrame:
        """Look up the ``token_id`` at each global ``position``. Null and out-of-range positions are dropped."""
        ensure_importable_on_workers(self.folder.spark)
        folder_uri = self.folder.uri

        def look_up_tokens(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for name in pc.unique(batch["file"]).to_pylist():
                    requests = batch.filter(pc.field("file") == name)
                    with _open(folder_uri, name) as source:
                        token_ids = list(
                            map(
                                dac.TokenFile(source).__getitem__,
                                requests["place"].to_pylist(),
                            )
                        )
                    yield pa.record_batch(
                        [requests["position"], pa.array(token_ids, pa.int64())],
                        ["position", "token_id"],
                    )

        bucket_size = _POSITIONS_PER_BUCKET
        buckets = F.expr(
            f"explode(sequence(start div {bucket_size}, (start + n_tokens - 1) div {bucket_size}))"
        )
        file_lookup = LookupTable(
            self.manifest().withColumn("bucket", buckets), ["bucket"]
        )
        requests = positions.select(F.col(position_col).cast("long").alias("position"))
        return (
            file_lookup.join_to(
                requests.withColumn("bucket", F.expr(f"position div {bucket_size}"))
            )
            .filter("position >= start AND position < start + n_tokens")
            .selectExpr("position", "file", "position - start AS place")
            .sortWithinPartitions("position")
            .mapInArrow(look_up_tokens, "position bigint, token_id bigint")
        )
