"""SentencePiece encoding with reproducible segmentation sampling and lossless decoding."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.arrays import to_struct_array
from millrace.llm.columns import apply_arrow_udf, text_or_empty, expand_struct
from millrace.llm.lattice import PieceVocabulary

# The lattice uses about 60 bytes of memory per byte of text.
_SAMPLE_BATCH_SIZE = 2**20


def with_sampled_pieces(
    docs: DataFrame,
    model_path: str,
    key: str = "doc_id",
    text: str = "text",
    seed: int = 0,
    alpha: float = 0.5,
) -> DataFrame:
    """Add the ``piece_ids`` of a sampled segmentation, ``n_pieces``, and a ``lossless`` round-trip flag.

    Segmentations are sampled in proportion to their probability raised to ``alpha``; 0 gives uniform sampling.
    The result depends only on the text, the row's ``key`` and ``seed``, not on partitioning, batching or retries. Pass
    the epoch as ``seed`` to resample. Equal keys, including nulls, share a random seed. Text is not normalised.
    Out-of-vocabulary characters, including a literal whitespace marker, fall back to byte pieces. Null or empty text
    produces no ids. All rows are preserved, including duplicates, and existing columns with the output names are
    overwritten. No shuffle is required, and only the driver needs access to the model file.
    """
    if not 0 <= alpha <= 10:
        raise ValueError(f"alpha must lie between 0 and 10, not {alpha}")
    spark = docs.sparkSession
    vocabulary = spark.sparkContext.broadcast(PieceVocabulary.load(model_path))

    def sample_pieces(texts: pa.Array, seeds: pa.Array) -> pa.Array:
        ids = vocabulary.value.sample(texts, seeds.to_numpy(), alpha)
        lossless = pc.equal(vocabulary.value.decode(ids), texts.cast(pa.binary()))
        return to_struct_array(
            piece_ids=ids,
            n_pieces=pc.list_value_length(ids).cast(pa.int64()),
            lossless=lossless,
        )

    schema = "piece_ids array<int>, n_pieces bigint, lossless boolean"
    row_seed = F.xxhash64(F.lit(seed), key)
    sampled = apply_arrow_udf(
        spark,
        sample_pieces,
        schema,
        text_or_empty(text),
        row_seed,
        slice_size=_SAMPLE_BATCH_SIZE,
    )
    return expand_struct(docs, sampled)


def decode_pieces(
    spark: SparkSession, piece_ids: Column | str, model_path: str
) -> Column:
    """Decode piece ids to text. Null lists are treated as empty; null, control and unknown ids are skipped."""
    vocabulary = spark.sparkContext.broadcast(PieceVocabulary.load(model_path))

    def decode_batch(ids: pa.Array) -> pa.Array:
        return vocabulary.value.decode(ids)

    return F.make_valid_utf8(
        apply_arrow_udf(spark, decode_batch, "binary", piece_ids).cast("string")
    )
