"""Near-duplicate detection with SimHash (Charikar, 2002), using Golay-code blocking keys to find candidate pairs."""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from millrace.execution import materialize
from millrace.llm import golay
from millrace.llm.arrays import WHITESPACE_TABLE, Words, lengths_to_offsets
from millrace.llm.columns import (
    apply_arrow_udf,
    row_key,
    text_or_empty,
    temp_column_name,
    join_lookup,
)
from millrace.operators.components import find_connected_components
from millrace.operators.hot_keys import LookupTable, with_group_aggregates

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HOT_BUCKET_SIZE = 64

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 2**15
_NUM_SALTS = 1024
# (bit offset, width) of each segment. Fingerprints within Hamming distance 2 match on at least one of the three.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words.split(texts, WHITESPACE_TABLE)
    keep_mask = words.data != 0x20
    keep_mask[words.stops] = True
    normalized = words.data[keep_mask].tobytes()
    offsets = lengths_to_offsets(words.stops - words.starts + 1)

    n_shingles = np.maximum(
        words.counts - shingle_words + 1, np.minimum(words.counts, 1)
    )
    bit_counts = np.zeros((len(texts), 64), np.int64)
    for text_idx, (first_word, n_words, count) in enumerate(
        zip(words.bounds, words.counts, n_shingles)
    ):
        size = min(shingle_words, n_words)
        for start in range(first_word, first_word + count, _SHINGLES_PER_BATCH):
            stop = min(start + _SHINGLES_PER_BATCH, first_word + count)
            byte_ranges = zip(
                offsets[start:stop].tolist(),
                (offsets[start + size : stop + size] - 1).tolist(),
            )
            shingles = [normalized[begin:end] for begin, end in byte_ranges]
            hashes = np.fromiter(
                map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8", len(shingles)
            )
            bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(
                -1, 64
            )
            bit_counts[text_idx] += bits.sum(axis=0, dtype=np.uint16)
    return pa.array(
        np.packbits(2 * bit_counts > n_shingles[:, None], bitorder="little").view("<i8")
    )


def fingerprint(
    spark: SparkSession, text_col: Column | str, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text column.

    Each bit is set if it is set in more than half of the XXH64 hashes of the text's shingles, counting duplicates.
    Words are split on ASCII whitespace and A-Z are lowercased. A text shorter than ``shingle_words`` forms a single
    shingle. Null texts and texts without words have fingerprint 0.
    """

    def simhash(texts: pa.Array) -> pa.Array:
        return _compute_fingerprints(texts, shingle_words)

    return apply_arrow_udf(spark, simhash, "bigint", text_or_empty(text_col))


def with_blocking_keys(fingerprints: DataFrame) -> DataFrame:
    """Explode each ``fingerprint`` into about 16 rows, so any two within Hamming distance 2 share a ``key``.

    A key combines one exact segment with the index of a Golay codeword near the next 23 bits. For any such pair, one
    segment matches exactly and the next 23 bits differ in at most two positions. Keys have at least 33 bits,
    compared with 21 for a segment alone.
    """
    value = F.col("fingerprint")
    segments = []
    for segment_idx, (bit_offset, width) in enumerate(_SEGMENTS):
        rotated = F.shiftrightunsigned(value, bit_offset).bitwiseOR(
            F.shiftleft(value, (64 - bit_offset) % 64)
        )
        segment_key = rotated.bitwiseAND(2**width - 1) * len(_SEGMENTS) + segment_idx
        next_bits = F.shiftrightunsigned(rotated, width).bitwiseAND(
            2**golay.WORD_BITS - 1
        )
        segments.append(
            F.struct(segment_key.alias("exact"), next_bits.alias("following"))
        )
    segmented = fingerprints.select(value, F.inline(F.array(*segments)))
    decoded = segmented.select(
        value,
        "exact",
        F.explode(golay.nearby_indices(F.col("following"))).alias("index"),
    )
    return decoded.select(
        value, (F.shiftleft("exact", golay.INDEX_BITS) + F.col("index")).alias("key")
    )


def _find_edges_by_midpoints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return at most 65 edges per fingerprint that give the same connected components as all near-duplicate pairs.

    Each fingerprint is exploded into 65 midpoints: itself and its 64 single-bit flips. Fingerprints that share a
    midpoint are within Hamming distance 2, so each only needs an edge to the one nearest that midpoint. A window
    partition holds at most 65 rows.
    """
    flip_masks = F.expr(
        "explode(transform(sequence(0, 64), bit -> if(bit = 64, 0L, shiftleft(1L, bit))))"
    )
    exploded = fingerprints.select("fingerprint", flip_masks.alias("flip"))
    midpoint_window = Window.partitionBy(F.expr("fingerprint ^ flip"))
    nearest = F.min(F.struct(F.bit_count("flip"), "fingerprint")).over(midpoint_window)[
        "fingerprint"
    ]
    edges = exploded.select("fingerprint", nearest.alias("other"))
    return edges.filter(
        F.expr("bit_count(fingerprint ^ other)").between(1, max_distance)
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    hot_bucket_size: int = HOT_BUCKET_SIZE,
) -> DataFrame:
    """Return edges (``fingerprint``, ``other``) connecting all distinct fingerprints within ``max_distance`` bits.

    Candidate pairs come from a self-join on the blocking keys and are verified by Hamming distance. Buckets larger
    than ``hot_bucket_size``, caused by large near-duplicate clusters, skip the pairwise join but still give exact
    connectivity. The result may contain duplicate edges.
    """
    if not 0 <= max_distance <= 2:
        raise ValueError(
            f"the keys cover distances of up to 2 bits, not {max_distance}"
        )
    keyed = with_blocking_keys(fingerprints)
    hot_keys = LookupTable(
        keyed.groupBy("key").count().filter(F.col("count") > hot_bucket_size), ["key"]
    )
    unskewed = keyed if hot_keys.is_empty else hot_keys.join_to(keyed, "left_anti")
    pairs = unskewed.join(
        unskewed.withColumnRenamed("fingerprint", "other").hint("shuffle_hash"), "key"
    )
    verified = pairs.filter(
        f"fingerprint < other AND bit_count(fingerprint ^ other) <= {max_distance}"
    ).drop("key")
    if hot_keys.is_empty:
        return verified
    return verified.union(
        _find_edges_by_midpoints(
            hot_keys.join_to(keyed).select("fingerprint").distinct(), max_distance
        )
    )


def _with_representatives(
    members: DataFrame, rank: Column, max_distance: int, hot_bucket_size: int
) -> DataFrame:
    """Add a ``leader`` column with the minimum ``rank`` in the connected component of each row's ``fingerprint``.

    Fingerprints are deduplicated before finding edges, and the labels are joined back with a salted join.
    """
    members = materialize(members).withColumn(
        "salt", F.pmod(F.hash(rank), F.lit(_NUM_SALTS))
    )
    fingerprints = members.groupBy("fingerprint").agg(
        F.min(rank).alias("lowest"), F.collect_set("salt").alias("salts")
    )
    fingerprints = materialize(fingerprints)
    components = find_connected_components(
        find_near_duplicate_edges(
            fingerprints.select("fingerprint"), max_distance, hot_bucket_size
        )
    )
    nodes = components.selectExpr(
        "explode(array(node, root)) AS fingerprint", "root"
    ).distinct()
    nodes = nodes.join(fingerprints.drop("salts"), "fingerprint")
    representatives = with_group_aggregates(
        nodes, ["root"], F.col("fingerprint"), leader=F.min("lowest")
    )
    labels = fingerprints.join(
        representatives.select("fingerprint", "leader"), "fingerprint", "left"
    ).select(
        "fingerprint",
        F.coalesce("leader", "lowest").alias("leader"),
        F.explode("salts").alias("salt"),
    )
    return members.join(labels.hint("shuffle_hash"), ["fingerprint", "salt"]).drop(
        "salt"
    )


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    hot_bucket_size: int = HOT_BUCKET_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Documents share an edge if their fingerprints differ in at most ``max_distance`` bits, including texts without
    words. Rows with a null id still connect other rows, and ``component_id`` is null only if every id in the
    component is null. Duplicate rows are preserved, other columns are ignored, and empty input returns no rows.
    """
    members = docs.select(
        id_col, fingerprint(docs.sparkSession, text_col, shingle_words)
    ).toDF("doc_id", "fingerprint")
    grouped = _with_representatives(
        members, F.col("doc_id"), max_distance, hot_bucket_size
    )
    return grouped.select(
        "doc_id", "fingerprint", F.col("leader").alias("component_id")
    )


def remove_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per ``near_duplicate_groups`` component, choosing the lowest id with nulls last."""
    key = row_key(id_col, text_col)
    rank = F.struct(
        F.col(id_col).isNull().alias("is_unnamed"),
        F.col(id_col).alias("id"),
        key.alias("key"),
    )
    ranked = docs.select(
        rank, fingerprint(docs.sparkSession, text_col, shingle_words)
    ).toDF("rank", "fingerprint")
    grouped = _with_representatives(
        ranked.groupBy("rank", "fingerprint").count(),
        F.col("rank"),
        max_distance,
        HOT_BUCKET_SIZE,
    )
    # Most documents have no duplicates and need no keep/drop flag.
    keep_flags = grouped.filter("rank <> leader OR count > 1").selectExpr(
        "rank.key", "rank = leader AS fact"
    )
    keep_flags = materialize(keep_flags)
    keep_col = temp_column_name()
    key_col = temp_column_name()
    flagged = join_lookup(docs, key, keep_flags, keep_col)
    deduped = flagged.filter(F.col(keep_col).isNull())
    if not keep_flags.filter("fact").isEmpty():
        deduped = deduped.union(
            flagged.filter(F.col(keep_col))
            .withColumn(key_col, key)
            .dropDuplicates([key_col])
            .drop(key_col)
        )
    return deduped.drop(keep_col)
