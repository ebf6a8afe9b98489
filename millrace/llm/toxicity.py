"""Toxic span tagging with a conditional random field (CRF), and document scoring from its marginals."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.llm.arrays import (
    PUNCTUATION_TABLE,
    Words,
    lengths_to_offsets,
    to_struct_array,
    slices,
)
from millrace.llm.columns import apply_arrow_udf, text_or_empty, expand_struct
from millrace.llm.crf import ChainCrf, minimise, extract_stems

THRESHOLD = 0.3
SAMPLE_ROWS = 4_000
SAMPLE_BYTES = 2**25
MAX_EXAMPLE_BYTES = 2**17

_TOXICITY_SCHEMA = (
    "score double, toxic_words double, spans array<struct<start: int, stop: int>>"
)
_MIN_MARGINAL = 0.02
_VOTES = 4
_REMAINING_WEIGHT_RATIO = 0.75
# Non-ASCII punctuation, which would otherwise stay attached to words after splitting.
_UNICODE_PUNCTUATION = "".join(
    map(chr, [*range(0xA0, 0xC0), *range(0x2000, 0x2070), *range(0x3000, 0x3020)])
)


def _dictionary_encode_words(words: pa.Array) -> pa.DictionaryArray:
    """Dictionary-encode words, trimming Unicode punctuation and lowercasing. The dictionary may contain duplicates."""
    encoded = words.dictionary_encode()
    normalized = pc.utf8_lower(pc.utf8_trim(encoded.dictionary, _UNICODE_PUNCTUATION))
    return pa.DictionaryArray.from_arrays(encoded.indices, normalized)


def _sum_marginals(marginals: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the marginals per text, ignoring small values that would otherwise accumulate in any long text."""
    indices = np.flatnonzero(marginals > _MIN_MARGINAL)
    return np.bincount(
        np.searchsorted(offsets, indices, "right") - 1,
        marginals[indices],
        len(offsets) - 1,
    ).astype(float)


def _build_design_matrix(toxic_words: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(toxic_words)), toxic_words])


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class ToxicityModel:
    """A word-level CRF tagger and a logistic calibration curve mapping expected toxic word counts to scores."""

    tagger: ChainCrf
    curve: np.ndarray

    def findings(self, texts: pa.Array) -> pa.Array:
        words = Words.split(texts, PUNCTUATION_TABLE)
        marginals = self.tagger.marginals(
            _dictionary_encode_words(words.strings()), words.bounds
        )
        toxic_words = _sum_marginals(marginals, words.bounds).round(9)
        scores = _logistic(_build_design_matrix(toxic_words) @ self.curve).round(9)
        return to_struct_array(
            score=scores,
            toxic_words=toxic_words,
            spans=words.spans(*words.runs(marginals >= 0.5)),
        )


def _log_likelihood(toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
    total = np.maximum(toxic + clean, 1e-9)
    return toxic * np.log(np.maximum(toxic / total, 1e-12)) + clean * np.log(
        np.maximum(clean / total, 1e-12)
    )


def _count_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (left, right) pairs and their counts. Values must be non-negative 32-bit integers."""
    pairs = np.column_stack([right, left]).astype("<i4", copy=False).view("<i8").ravel()
    pairs.sort()
    run_starts = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1])[: len(pairs)])
    right, left = pairs[run_starts].view("<i4").reshape(-1, 2).T
    return left, right, np.diff(run_starts, append=len(pairs))


def _infer_tags(
    words: pa.DictionaryArray, offsets: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """Tag the words in toxic texts whose stems best separate toxic texts from clean ones.

    A text gives a stem one vote per distinct word with that stem, capped at ``_VOTES``. Stems are selected greedily by
    the likelihood ratio of their votes until none is significant after correcting for multiple testing. Each selected
    stem downweights the toxic texts it covers, so words that merely co-occur with it are not selected.
    """
    codes = words.indices.to_numpy()
    vocab_size = len(words.dictionary)
    text_id_by_position = np.repeat(
        np.arange(len(is_toxic), dtype=np.int32), np.diff(offsets)
    )
    text_ids, word_ids, _ = _count_pairs(text_id_by_position, codes)

    # List each (toxic text, word) pair once per candidate stem: one in multiple toxic texts, with mostly toxic votes.
    pair_indices = []
    candidate_ids = []
    clean_votes = []
    n_tested = 2
    for stems in extract_stems(words.dictionary):
        stem_ids = stems.dictionary_encode().indices.to_numpy()[word_ids]
        vote_texts, vote_stems, counts = _count_pairs(text_ids, stem_ids)
        votes, is_toxic_vote = np.minimum(counts, _VOTES), is_toxic[vote_texts]
        toxic, clean = (
            np.bincount(vote_stems[mask], votes[mask], vocab_size)
            for mask in (is_toxic_vote, ~is_toxic_vote)
        )
        is_tested = np.bincount(vote_stems[is_toxic_vote], minlength=vocab_size) > 1
        is_candidate = is_tested & (toxic > clean)
        pair_indices.append(np.flatnonzero(is_toxic[text_ids] & is_candidate[stem_ids]))
        candidate_ids.append(
            sum(map(len, clean_votes))
            + lengths_to_offsets(is_candidate)[stem_ids[pair_indices[-1]]]
        )
        clean_votes.append(clean[is_candidate])
        n_tested = max(n_tested, is_tested.sum())
    pair_indices = np.concatenate(pair_indices)
    candidate_ids = np.concatenate(candidate_ids)
    clean = np.concatenate(clean_votes)
    text_ids = text_ids[pair_indices]
    word_ids = word_ids[pair_indices]

    weights = is_toxic.astype(float)
    is_selected = np.zeros(vocab_size, bool)
    total_clean = _VOTES * (~is_toxic).sum()
    while len(candidate_ids):
        vote_stems, vote_texts, counts = _count_pairs(candidate_ids, text_ids)
        toxic = np.bincount(
            vote_stems, weights[vote_texts] * np.minimum(counts, _VOTES), len(clean)
        )
        total_toxic = _VOTES * weights.sum()
        gains = _log_likelihood(toxic, clean) + _log_likelihood(
            total_toxic - toxic, total_clean - clean
        )
        gains = np.where(
            toxic * total_clean > clean * total_toxic,
            gains - _log_likelihood(total_toxic, total_clean),
            0,
        )
        if gains.max() < math.log(n_tested):
            break
        is_covered = candidate_ids == gains.argmax()
        is_selected[word_ids[is_covered]] = True
        weights[text_ids[is_covered]] *= _REMAINING_WEIGHT_RATIO
        is_remaining = ~is_selected[word_ids]
        candidate_ids = candidate_ids[is_remaining]
        text_ids = text_ids[is_remaining]
        word_ids = word_ids[is_remaining]
    return is_selected[codes] & is_toxic[text_id_by_position]


def _spans_to_tags(text: pa.Array, spans: list[dict]) -> np.ndarray:
    """Return a boolean mask of the words in a single text that overlap any of ``spans``."""
    words = Words.split(text, PUNCTUATION_TABLE)
    word_indices = np.arange(len(words.starts))
    starts, stops = (
        field.to_numpy()
        for field in words.spans(word_indices, word_indices).values.flatten()
    )
    tags = np.zeros(len(word_indices), bool)
    for span in spans:
        tags[
            np.searchsorted(stops, span["start"], "right") : np.searchsorted(
                starts, span["stop"]
            )
        ] = True
    return tags


def _encode_training_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return all words encoded with one deduplicated dictionary, and each text's offset into them."""
    chunks, counts = [], []
    for row_slice in slices(texts):
        words = Words.split(texts[row_slice], PUNCTUATION_TABLE)
        encoded = _dictionary_encode_words(words.strings())
        chunks.append(encoded.dictionary.dictionary_encode().take(encoded.indices))
        counts.append(words.counts)
    return pa.concat_arrays(chunks), lengths_to_offsets(np.concatenate(counts))


def _fit_calibration_curve(
    toxic_words: np.ndarray, is_toxic: np.ndarray, l2_penalty: float = 0.1
) -> np.ndarray:
    features = _build_design_matrix(toxic_words)

    def loss(coefs: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        logits = features @ coefs
        probs = _logistic(logits)
        value = (
            np.logaddexp(0, logits).sum()
            - logits[is_toxic].sum()
            + l2_penalty / 2 * (coefs @ coefs)
        )
        return (
            value,
            (probs - is_toxic) @ features + l2_penalty * coefs,
            (probs - probs**2) @ features**2 + l2_penalty,
        )

    # Cap the intercept so a text with no toxic words scores at most about 0.1, regardless of class balance.
    return np.minimum(minimise(loss, np.zeros(2), 1e-8), [-2.2, np.inf])


def sample_training_data(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str,
    text_col: str,
    sample_rows: int,
    sample_bytes: int,
    max_example_bytes: int,
) -> DataFrame:
    """Sample ``text``, ``toxic`` and ``spans`` from labelled documents, ordered deterministically by id hash."""
    spans = F.col("spans") if "spans" in labels.columns else F.lit(None)
    spans = F.filter(
        spans.cast("array<struct<start: int, stop: int>>"),
        lambda span: span["start"] < span["stop"],
    )
    typed_labels = labels.select(id_col, F.col("toxic").cast("boolean"), spans).toDF(
        "doc_id", "toxic", "spans"
    )
    sort_keys = [F.xxhash64("doc_id"), "doc_id", "toxic", "spans"]
    sampled_labels = (
        typed_labels.dropna(subset=["doc_id", "toxic"])
        .orderBy(*sort_keys)
        .limit(sample_rows)
    )
    texts = docs.select(id_col, text_or_empty(text_col)).toDF("doc_id", "text")
    labelled = texts.join(F.broadcast(sampled_labels), "doc_id").filter(
        F.octet_length("text") <= max_example_bytes
    )
    labelled = labelled.orderBy(*sort_keys, "text").limit(sample_rows)
    cumulative_window = Window.orderBy(*sort_keys, "text").rowsBetween(
        Window.unboundedPreceding, 0
    )
    with_cumulative_bytes = labelled.withColumn(
        "bytes", F.sum(F.octet_length("text")).over(cumulative_window)
    )
    return with_cumulative_bytes.filter(F.col("bytes") <= sample_bytes).select(
        "text", "toxic", "spans"
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
    max_example_bytes: int = MAX_EXAMPLE_BYTES,
) -> ToxicityModel:
    """Fit a model on up to ``sample_rows`` full texts, at most ``max_example_bytes`` each and ``sample_bytes`` total.

    ``labels`` needs ``id_col`` and ``toxic``, and may have ``spans``: arrays of ``start`` and ``stop`` in code points.
    Spans provide word-level labels; where they are missing, word labels are inferred from the document labels.
    Labels with a null id or value are ignored. With no toxic words in the sample, no text reaches the threshold.
    """
    sample = sample_training_data(
        docs, labels, id_col, text_col, sample_rows, sample_bytes, max_example_bytes
    ).toArrow()
    # Always prepend an empty text as a clean example.
    texts = pa.concat_arrays([pa.array([""]), *sample["text"].cast(pa.string()).chunks])
    is_toxic = np.array([False, *sample["toxic"].to_pylist()])
    words, offsets = _encode_training_words(texts)
    pa.default_memory_pool().release_unused()

    tags = _infer_tags(words, offsets, is_toxic)
    for text_idx, spans in enumerate(sample["spans"].to_pylist(), 1):
        if spans is not None:
            tags[offsets[text_idx] : offsets[text_idx + 1]] = _spans_to_tags(
                texts[text_idx : text_idx + 1], spans
            )
    tagger = ChainCrf.fit(words, offsets, tags)
    return ToxicityModel(
        tagger,
        _fit_calibration_curve(
            _sum_marginals(tagger.marginals(words, offsets), offsets), is_toxic
        ),
    )


def toxicity(
    spark: SparkSession, text_col: Column | str, model: ToxicityModel
) -> Column:
    """Return a struct of the full text's ``score`` (0 to 1), expected number of ``toxic_words``, and toxic ``spans``.

    A span gives the code point offsets of consecutive words that each have a toxic probability of at least 0.5. Null
    and empty texts have no spans and score the same as a text with no toxic words.
    """
    broadcast_model = spark.sparkContext.broadcast(model)

    def tag_toxic_spans(texts: pa.Array) -> pa.Array:
        return broadcast_model.value.findings(texts)

    return apply_arrow_udf(
        spark, tag_toxic_spans, _TOXICITY_SCHEMA, text_or_empty(text_col)
    )


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add the ``toxicity`` struct fields as columns, replacing existing columns with the same names.

    All rows are preserved, including duplicates, and results depend only on the text. No shuffle is needed.
    """
    return expand_struct(docs, toxicity(docs.sparkSession, text_col, model))


def remove_toxic_docs(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the rows of ``docs`` with a toxicity score below ``threshold``."""
    return docs.filter(
        toxicity(docs.sparkSession, text_col, model)["score"] < threshold
    )
