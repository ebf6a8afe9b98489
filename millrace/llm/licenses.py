"""Detect file licences by TF-IDF cosine similarity to templates, falling back to the nearest licence file."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.execution import materialize
from millrace.llm.columns import (
    apply_arrow_udf,
    text_or_empty,
    temp_column_name,
    join_lookup,
    expand_struct,
)
from millrace.llm.license_templates import PROPRIETARY, TEMPLATES
from millrace.llm.passages import (
    BLOCK,
    SENTENCE,
    WHOLE_FILE,
    extract_passages,
    extract_raw_words,
    words_of,
)
from millrace.operators.hot_keys import BROADCAST_THRESHOLD_BYTES, LookupTable

MIN_SIMILARITY = 0.6

_LICENSE_FILE = r"(?i)(^|/)((un)?licen[cs]e|copying|copyright)([-_.][^/]*)?$"
_SOURCE_CODE = r"(?i)\.(c|cc|cpp|cs|go|h|java|js|kt|php|py|rb|rs|scala|sh|ts)$"
# Similarities are rounded, so only prune when the upper bound misses the threshold by more than this.
_ROUNDING_TOLERANCE = 1e-8
_BOUND_CACHE_SIZE = 2**12
_PASSAGES_TYPE = pa.list_(pa.struct({"text": pa.string(), "width": pa.int32()}))


def _split_words(texts: pa.Array) -> pa.Array:
    return pa.array(map(words_of, texts.to_pylist()), pa.list_(pa.string()))


def _compute_term_frequencies(texts: DataFrame, *keys: str) -> DataFrame:
    """Compute the log-scaled frequency ``tf`` of each unigram and bigram ``term`` in ``text``."""
    words_col = apply_arrow_udf(
        texts.sparkSession, _split_words, "array<string>", text_or_empty("text")
    )
    words = texts.select(*keys, words_col.alias("words"))
    bigrams = "transform(slice(words, 2, size(words)), (word, place) -> concat(words[place], ' ', word))"
    terms = words.selectExpr(*keys, f"explode(concat(words, {bigrams})) AS term")
    return terms.groupBy(*keys, "term").agg((1 + F.log(F.count("*"))).alias("tf"))


def _build_inverted_index(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return each template ``term`` with its ``idf`` and ``postings`` (its L2-normalised weight per template)."""
    rows = [(template_id, *template) for template_id, template in enumerate(templates)]
    templates_df = spark.createDataFrame(
        rows, "template int, license string, text string"
    ).coalesce(1)
    idf = 1 + F.log(
        (1 + len(templates)) / (1 + F.count("*").over(Window.partitionBy("term")))
    )
    norm = F.sqrt(
        F.sum(F.expr("pow(tf * idf, 2)")).over(Window.partitionBy("template"))
    )
    weighted = (
        _compute_term_frequencies(templates_df, "template", "license")
        .withColumn("idf", idf)
        .withColumn("norm", norm)
    )
    posting = F.expr("struct(template, license, norm, tf * idf / norm AS weight)")
    return weighted.groupBy("term", "idf").agg(
        F.collect_list(posting).alias("postings")
    )


def match_templates(
    passages: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES
) -> DataFrame:
    """Return the best ``license`` and its ``similarity`` for each ``key`` whose ``text`` shares a term with a template.

    IDF is computed over the templates, so terms are weighted by how well they distinguish licences. ``evidence``
    increases with the amount of template text matched. Ties go to the template listed first.
    """
    postings = LookupTable(
        _build_inverted_index(passages.sparkSession, templates), ["term"]
    )
    weight = F.col("tf") * F.coalesce("idf", 1 + F.log(F.lit(1 + len(templates))))
    terms = postings.join_to(
        _compute_term_frequencies(passages, "key"), "left"
    ).withColumn("own", weight)
    normalized = terms.withColumn(
        "own",
        F.col("own") / F.sqrt(F.sum(F.pow("own", 2)).over(Window.partitionBy("key"))),
    )
    grouped = normalized.select("key", "own", F.inline("postings")).groupBy(
        "key", "template", "license", "norm"
    )
    similarities = grouped.agg(
        F.round(F.sum(F.col("own") * F.col("weight")), 9).alias("similarity")
    )
    match = F.expr("struct(license, similarity, similarity * norm AS evidence)")
    best_match = F.max_by(match, F.expr("struct(similarity, -template)"))
    return (
        similarities.groupBy("key")
        .agg(best_match.alias("closest"))
        .select("key", "closest.*")
    )


class _CosineBound:
    """Prefilter that prunes texts that cannot reach ``min_similarity`` with any template.

    By the Cauchy-Schwarz inequality, cosine similarity is at most the product of the two unit vectors' norms restricted
    to their shared terms. A term can only be shared if the text contains all of its words.
    """

    def __init__(
        self,
        spark: SparkSession,
        templates: Sequence[tuple[str, str]],
        min_similarity: float,
    ) -> None:
        terms = (
            _build_inverted_index(spark, templates)
            .withColumn("words", F.split("term", " "))
            .collect()
        )
        self.vocabulary = frozenset(word for term in terms for word in term.words)
        self._codes = codes = {word: code for code, word in enumerate(self.vocabulary)}
        self._firsts, self._lasts = (
            np.array([codes[term.words[pos]] for term in terms], int) for pos in (0, -1)
        )
        self._idf_squares = np.array([term.idf**2 for term in terms])
        self._weight_squares = np.zeros((len(terms), len(templates)))
        for term_id, term in enumerate(terms):
            for posting in term.postings:
                self._weight_squares[term_id, posting.template] = posting.weight**2
        self._unknown_square = (1 + math.log(1 + len(templates))) ** 2
        self._least_square = max(0, min_similarity - _ROUNDING_TOLERANCE) ** 2
        self._remembered: dict[frozenset[str], tuple[float, float]] = {}

    def _squares(self, shared_words: frozenset[str]) -> tuple[float, float]:
        """Return the maximum squared template norm and the squared IDF norm over terms made of ``shared_words``."""
        if shared_words not in self._remembered:
            if len(self._remembered) >= _BOUND_CACHE_SIZE:
                self._remembered.clear()
            has_word = np.zeros(len(self._codes), bool)
            has_word[[self._codes[word] for word in shared_words]] = True
            term_ids = np.flatnonzero(has_word[self._firsts] & has_word[self._lasts])
            template_norm_sq = self._weight_squares[term_ids].sum(axis=0).max(initial=0)
            self._remembered[shared_words] = float(template_norm_sq), float(
                self._idf_squares[term_ids].sum()
            )
        return self._remembered[shared_words]

    def admits_part_of(self, words: list[str]) -> bool:
        """Return whether any passage within ``words`` could match a template."""
        return (
            self._squares(self.vocabulary.intersection(words))[0] >= self._least_square
        )

    def admits(self, words: list[str]) -> bool:
        """Return whether ``words`` as a whole could match a template."""
        shared_words = self.vocabulary.intersection(words)
        template_norm_sq, idf_norm_sq = self._squares(shared_words)
        if not shared_words or template_norm_sq < self._least_square:
            return False
        n_unknown = len(set(words)) - len(shared_words)
        max_known_sq = idf_norm_sq * (1 + math.log(len(words) - n_unknown)) ** 2
        # Each distinct out-of-vocabulary word adds a unigram, plus a bigram unless it is the last word.
        min_unknown_sq = max(0, 2 * n_unknown - 1) * self._unknown_square
        return template_norm_sq * max_known_sq >= self._least_square * (
            max_known_sq + min_unknown_sq
        )


def _extract_candidate_passages(
    files: DataFrame, templates: Sequence[tuple[str, str]], min_similarity: float
) -> DataFrame:
    """Return the ``text`` and ``width`` of every passage that could match a licence template."""
    bound = _CosineBound(files.sparkSession, templates, min_similarity)
    spellings = {
        word
        for _, template in templates
        for word in extract_raw_words(f"{template} {template.upper()}")
    }

    def is_license_name(word: str) -> bool:
        """Use case and punctuation to tell a standalone name such as "MIT" from the German "Mit." or "MIT!"."""
        return bool(extract_raw_words(word) & spellings) and not word.rstrip().endswith(
            ("!", "?")
        )

    def iter_candidates(text: str, is_license_file: bool) -> Iterator[tuple[str, int]]:
        if bound.admits_part_of(words_of(text)):
            for passage, width in extract_passages(
                text, is_license_file, bound.vocabulary
            ):
                words = words_of(passage)
                if bound.admits(words) and (
                    len(words) > 1 or width == WHOLE_FILE or is_license_name(passage)
                ):
                    yield passage, width

    def extract_candidates(texts: pa.Array, is_license_file: pa.Array) -> pa.Array:
        return pa.array(
            map(
                list,
                map(iter_candidates, texts.to_pylist(), is_license_file.to_pylist()),
            ),
            _PASSAGES_TYPE,
        )

    inputs = text_or_empty("text"), F.col("is_license_file")
    passages = apply_arrow_udf(
        files.sparkSession,
        extract_candidates,
        "array<struct<text: string, width: int>>",
        *inputs,
    )
    file_cols = ["file", "home", "path", "is_license_file"]
    return files.select(*file_cols, passages.alias("passages")).select(
        *file_cols, F.inline("passages")
    )


def _license_match_struct() -> Column:
    """Build a struct describing a licence match, ordered so that ``max`` picks the highest-priority match."""
    grants = F.col("license") != PROPRIETARY
    # Copyright lines can end in "All rights reserved." even when the file's licence is declared elsewhere.
    is_boilerplate = ~grants & (F.col("width") == SENTENCE) & ~F.col("is_license_file")
    width = F.greatest("width", F.lit(BLOCK)).alias("width")
    priority_cols = grants.alias("grants"), (~is_boilerplate).alias("is_firm"), width
    return F.struct(*priority_cols, "evidence", "similarity", "license", "path")


def _resolve_inherited_licenses(
    directories: DataFrame, matches: DataFrame, broadcast_bytes: int
) -> DataFrame:
    """Map each directory (``key``) to the match (``fact``) of the nearest licence file in it or an ancestor."""
    dir_licenses = (
        matches.filter("is_license_file")
        .groupBy(F.col("home").alias("ancestor"))
        .agg(F.max("fact").alias("fact"))
    )
    ancestors = "transform(sequence(1, size(home)), depth -> slice(home, 1, depth))"
    dir_ancestors = directories.distinct().selectExpr(
        "home AS key", f"posexplode({ancestors}) AS (depth, ancestor)"
    )
    candidates = LookupTable(dir_licenses, ["ancestor"], broadcast_bytes).join_to(
        dir_ancestors
    )
    return candidates.groupBy("key").agg(F.max_by("fact", "depth").alias("fact"))


def with_licenses(
    files: DataFrame,
    repository: str = "repository",
    path: str = "path",
    text: str = "text",
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Add each file's ``license``, its ``similarity``, the ``license_path`` that declares it, and ``license_origin``.

    ``templates`` are (licence, text) pairs. They are matched against whole files, licence file titles, and the comments,
    docstrings, paragraphs, runs of licence text, lines and sentences anywhere in a file. Each distinct passage is
    scored once, unless it is pruned by an upper bound on its cosine similarity. The origin is ``own`` if the file
    declares a licence, ``inherited`` if the licence comes from the nearest recognised licence file in its directory or
    an ancestor in the same repository, and otherwise ``none``, with nulls in the other new columns.

    When a file or directory has several matches, a licence grant takes precedence over a reservation of rights. Matches
    are then ranked by passage type (whole licence file, leading comments, title) and finally by strength. Outside
    licence files, an inherited licence also overrides a reservation that is just one sentence within a line. A single
    word matches only if it is an entire licence file, or if it is uppercase or spelled as in a template and does not
    end in "!" or "?".

    Null texts, paths and repositories are treated as empty strings, so a null path is at the repository root and a null
    repository is unnamed. All rows are preserved, including duplicates. Existing columns with the output names are
    overwritten.
    """
    repo_name = text_or_empty(F.col(repository).cast("string"))
    file_path = text_or_empty(path)
    file_key = F.struct(
        F.xxhash64(F.length(repo_name), repo_name, file_path).alias("of_path"),
        F.xxhash64(text).alias("of_text"),
    )
    dir_parts = F.filter(
        F.split(F.regexp_extract(file_path, "(?s)^.*/", 0), "/"),
        lambda part: ~part.isin("", "."),
    )
    directory = F.concat(F.array(repo_name), dir_parts)
    is_license_file = file_path.rlike(_LICENSE_FILE) & ~file_path.rlike(_SOURCE_CODE)
    keyed_files = files.select(file_key, directory, file_path, is_license_file, text)
    keyed_files = keyed_files.toDF("file", "home", "path", "is_license_file", "text")

    passages = materialize(
        _extract_candidate_passages(keyed_files, templates, min_similarity).withColumn(
            "key", F.unhex(F.md5("text"))
        )
    )
    scored = match_templates(
        passages.select("key", "text").dropDuplicates(["key"]), templates
    )
    match_lookup = LookupTable(
        scored.filter(F.col("similarity") >= min_similarity), ["key"], broadcast_bytes
    )
    matches = match_lookup.join_to(passages.drop("text"))
    matches = matches.withColumn("fact", _license_match_struct())

    own_col = temp_column_name()
    inherited_col = temp_column_name()
    by_file = matches.groupBy(F.col("file").alias("key")).agg(
        F.max("fact").alias("fact")
    )
    by_directory = _resolve_inherited_licenses(
        keyed_files.select("home"), matches, broadcast_bytes
    )
    joined = join_lookup(files, file_key, by_file, own_col, broadcast_bytes)
    joined = join_lookup(
        joined, directory, by_directory, inherited_col, broadcast_bytes
    )
    is_own = F.col(own_col).isNotNull() & (
        F.col(own_col)["is_firm"] | F.col(inherited_col).isNull()
    )
    best_match = F.when(is_own, F.col(own_col)).otherwise(F.col(inherited_col))
    origin = (
        F.when(is_own, "own")
        .when(F.col(inherited_col).isNotNull(), "inherited")
        .otherwise("none")
    )
    license_info = F.struct(
        best_match["license"].alias("license"),
        best_match["similarity"].alias("similarity"),
        best_match["path"].alias("license_path"),
        origin.alias("license_origin"),
    )
    return expand_struct(joined, license_info).drop(own_col, inherited_col)
