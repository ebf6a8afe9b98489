"""Adding computed columns to tables whose other columns may have any names."""

import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.execution import ensure_importable_on_workers
from millrace.llm.arrays import SLICE_SIZE, slices
from millrace.operators.hot_keys import BROADCAST_THRESHOLD_BYTES, LookupTable

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_or_empty(text: Column | str) -> Column:
    """The text as valid UTF-8, and empty if it is null."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def row_key(row_id: str, text: str) -> Column:
    """128 bits that tell documents apart even where ids are null or repeat."""
    return F.struct(
        F.xxhash64(row_id).alias("of_id"), F.xxhash64(text).alias("of_text")
    )


def temp_column_name() -> str:
    return f"_{uuid.uuid4().hex}"


def apply_arrow_udf(
    spark: SparkSession,
    compute: Callable[..., pa.Array],
    data_type: str,
    *inputs: Column,
    slice_size: int = SLICE_SIZE,
) -> Column:
    """``compute`` applied to Arrow arrays of ``inputs``, in slices that bound its working memory.

    A slice holds about ``slice_size`` bytes or elements of the first input, or else a single row. Spark holds a whole
    batch of inputs and results on both sides, so a session that sets no limit on their bytes is given one.
    """
    ensure_importable_on_workers(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, 2 * SLICE_SIZE)

    def by_slice(*arrays: pa.Array) -> pa.Array:
        parts = slices(arrays[0], slice_size)
        return pa.concat_arrays(
            [compute(*(array[part] for array in arrays)) for part in parts]
        )

    by_slice.__name__ = compute.__name__
    # The result is deterministic. The mark stops Spark from running the function again for each filter on it.
    return F.arrow_udf(by_slice, data_type).asNondeterministic()(*inputs)


def expand_struct(rows: DataFrame, record: Column) -> DataFrame:
    """Add each field of a struct as a column, computing the struct once."""
    name = temp_column_name()
    packed = rows.withColumn(name, record)
    return packed.withColumns(
        {field: F.col(name)[field] for field in packed.schema[name].dataType.names}
    ).drop(name)


def join_lookup(
    rows: DataFrame,
    key: Column,
    facts: DataFrame,
    name: str,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Add as ``name`` the ``fact`` that ``facts`` holds for each row's ``key``, or null if it holds none."""
    packed = rows.select(F.struct("*").alias("row"), key.alias("key"))
    joined = LookupTable(facts.select("key", "fact"), ["key"], broadcast_bytes).join_to(
        packed, "left"
    )
    return joined.select("row.*", F.col("fact").alias(name))
