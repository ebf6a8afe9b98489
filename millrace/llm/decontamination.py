"""Detect and remove passages of test items in training documents."""

import pickle
import uuid
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.execution import ensure_importable_on_workers, materialize
from millrace.folders import get_workspace
from millrace.llm.arrays import PUNCTUATION_TABLE, Words, to_list_array, to_struct_array
from millrace.llm.automaton import NgramMatcher
from millrace.llm.columns import (
    apply_arrow_udf,
    row_key,
    text_or_empty,
    temp_column_name,
    join_lookup,
    expand_struct,
)

# A matcher over this many characters of test items uses about 150 MB in a Python worker.
SHARD_CHARS = 2**21

_HITS_SCHEMA = (
    "struct<words: array<int>, item_ids: array<string>, longest_match: bigint>"
)
_CONTAMINATION_SCHEMA = (
    "n_words bigint, n_hit bigint, longest_match bigint, item_ids array<string>, contaminated boolean, "
    "removed_spans array<struct<start: int, stop: int>>, clean_text string"
)


@dataclass(frozen=True)
class ContaminationThresholds:
    """Thresholds for matching test items, removing spans and flagging documents as contaminated."""

    # The n-gram size in words. A shorter item counts as a single n-gram.
    window: int = 13
    # A span of at least this many matched words is removed from any document.
    span_words: int = 13
    # A document with at least this fraction of matched words is contaminated, and its shorter spans are removed too.
    coverage: Fraction = Fraction(1, 20)


def _build_matcher_shards(
    items: DataFrame, ngram_size: int, shard_chars: int
) -> list[str]:
    """Hash items into shards of about ``shard_chars``, build their matchers on the executors, and return the URIs."""
    ensure_importable_on_workers(items.sparkSession)
    workspace = get_workspace(items.sparkSession, None)
    workspace.create()
    workspace_uri = workspace.uri

    def build_matcher(shard: pa.Table) -> pa.Table:
        matcher = NgramMatcher(
            shard["item_id"].to_pylist(), shard["text"].to_pylist(), ngram_size
        )
        # Each task attempt writes its own file, so readers never see a partial write.
        uri = f"{workspace_uri}/automaton-{uuid.uuid4().hex}"
        fs, path = FileSystem.from_uri(uri)
        with fs.open_output_stream(path) as sink:
            pickle.dump(matcher, sink)
        return pa.table({"uri": [uri]})

    distinct_items = materialize(items.distinct())
    total_chars = (
        distinct_items.agg(F.sum(F.length("item_id") + F.length("text"))).first()[0]
        or 1
    )
    sharded_items = distinct_items.withColumn(
        "shard",
        F.pmod(F.xxhash64("item_id", "text"), F.lit(-(-total_chars // shard_chars))),
    )
    return [
        row.uri
        for row in sharded_items.groupBy("shard")
        .applyInArrow(build_matcher, "uri string")
        .collect()
    ]


@lru_cache(maxsize=1)
def _load_matcher(uri: str | None) -> NgramMatcher:
    """Load the matcher at ``uri``, or an empty matcher for None. Each Python worker caches only the latest."""
    if uri is None:
        return NgramMatcher([], [], 1)
    fs, path = FileSystem.from_uri(uri)
    with fs.open_input_stream(path) as source:
        return pickle.loads(source.read())


def _find_hits(
    docs: DataFrame, matcher_uri: str, id_col: str, text_col: str
) -> DataFrame:
    """Return ``key`` and ``hits`` for the documents, typically few, that match one shard of test items."""

    def match_ngrams(texts: pa.Array) -> pa.Array:
        words = Words.split(texts, PUNCTUATION_TABLE)
        is_hit, item_ids, longest_match = _load_matcher(matcher_uri).find(words)
        hit_indices = np.flatnonzero(is_hit)
        relative_indices = (
            hit_indices - words.bounds[words.text_of(hit_indices)]
        ).astype(np.int32)
        return to_struct_array(
            words=to_list_array(
                relative_indices, np.searchsorted(hit_indices, words.bounds)
            ),
            item_ids=pa.array(map(sorted, item_ids), pa.list_(pa.string())),
            longest_match=longest_match,
        )

    hits = apply_arrow_udf(
        docs.sparkSession, match_ngrams, _HITS_SCHEMA, text_or_empty(text_col)
    )
    return docs.select(
        row_key(id_col, text_col).alias("key"), hits.alias("hits")
    ).filter("hits.longest_match > 0")


def _remove_spans(text: str, spans: list[dict]) -> str:
    starts = [0, *(span["stop"] for span in spans)]
    stops = [*(span["start"] for span in spans), len(text)]
    return "".join(text[start:stop] for start, stop in zip(starts, stops))


def _compute_contamination(
    texts: pa.Array,
    other_hits: pa.Array,
    matcher: NgramMatcher,
    thresholds: ContaminationThresholds,
) -> pa.Array:
    words = Words.split(texts, PUNCTUATION_TABLE)
    is_hit, item_ids, longest_match = matcher.find(words)
    for row, shard_hits in enumerate(other_hits.to_pylist()):
        for hits in shard_hits or ():
            is_hit[words.bounds[row] + hits["words"]] = True
            item_ids[row].update(hits["item_ids"])
            longest_match[row] = max(longest_match[row], hits["longest_match"])

    n_hit = np.diff(np.searchsorted(np.flatnonzero(is_hit), words.bounds))
    coverage = Fraction(thresholds.coverage).limit_denominator()
    contaminated = (n_hit > 0) & (
        n_hit * coverage.denominator >= words.counts * coverage.numerator
    )
    run_starts, run_ends = words.runs(is_hit)
    should_remove = (run_ends - run_starts + 1 >= thresholds.span_words) | contaminated[
        words.text_of(run_starts)
    ]
    spans = words.spans(run_starts[should_remove], run_ends[should_remove])
    # Return null for unchanged texts to avoid sending them back to the JVM.
    clean_texts = [
        _remove_spans(texts[row].as_py(), row_spans) if row_spans else None
        for row, row_spans in enumerate(spans.to_pylist())
    ]
    return to_struct_array(
        n_words=words.counts,
        n_hit=n_hit,
        longest_match=longest_match,
        item_ids=pa.array(map(sorted, item_ids), pa.list_(pa.string())),
        contaminated=contaminated,
        removed_spans=spans,
        clean_text=pa.array(clean_texts, pa.string()),
    )


def with_contamination(
    docs: DataFrame,
    items: DataFrame,
    thresholds: ContaminationThresholds = ContaminationThresholds(),
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_chars: int = SHARD_CHARS,
) -> DataFrame:
    """Match each document against a suffix automaton of ``items``, which has ``item_id`` and ``text`` columns.

    Words are split at non-alphanumeric ASCII characters, and A to Z are lower-cased. A word is a *hit* if it is part
    of a matching n-gram. Adds ``n_words``, ``n_hit``, ``longest_match`` (in words, 0 without hits), the distinct
    matched ``item_ids`` sorted as strings, ``contaminated``, the ``removed_spans`` in code points, and
    ``clean_text``, the text with those spans removed.

    Null texts have no words and stay null. An item without words matches nothing, and a null item id becomes an empty
    string. All rows are preserved, including duplicates, and existing columns with the output names are overwritten.

    Documents aren't shuffled as long as the items fit in one shard. Each additional ``shard_chars`` of items costs one
    more pass, whose hits are joined in; the results are the same. Matchers are built on the executors and distributed
    through the shared workspace, which must be on a file system that pyarrow supports.
    """
    normalized_items = items.select(
        text_or_empty(F.col("item_id").cast("string")), text_or_empty("text")
    ).toDF("item_id", "text")
    *other_uris, matcher_uri = _build_matcher_shards(
        normalized_items.filter("text <> ''"), thresholds.window, shard_chars
    ) or [None]
    other_hits_col = temp_column_name()
    if other_uris:
        hits = reduce(
            DataFrame.union,
            (_find_hits(docs, uri, id_col, text_col) for uri in other_uris),
        )
        hits_by_key = hits.groupBy("key").agg(F.collect_set("hits").alias("fact"))
        docs = join_lookup(docs, row_key(id_col, text_col), hits_by_key, other_hits_col)
    else:
        docs = docs.withColumn(
            other_hits_col, F.lit(None).cast(f"array<{_HITS_SCHEMA}>")
        )

    def match_items(texts: pa.Array, other_hits: pa.Array) -> pa.Array:
        return _compute_contamination(
            texts, other_hits, _load_matcher(matcher_uri), thresholds
        )

    contamination = apply_arrow_udf(
        docs.sparkSession,
        match_items,
        _CONTAMINATION_SCHEMA,
        text_or_empty(text_col),
        F.col(other_hits_col),
    )
    return (
        expand_struct(docs, contamination)
        .withColumn("clean_text", F.coalesce("clean_text", text_col))
        .drop(other_hits_col)
    )


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    thresholds: ContaminationThresholds = ContaminationThresholds(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop contaminated documents and remove long matching spans from the rest."""
    packed_docs = docs.select(
        F.struct("*").alias("row"),
        F.col(id_col).alias("doc_id"),
        F.col(text_col).alias("text"),
    )
    clean_docs = with_contamination(packed_docs, items, thresholds).filter(
        "NOT contaminated"
    )
    return clean_docs.select(
        F.col("row").withField(text_col, F.col("clean_text")).alias("row")
    ).select("row.*")
