"""Queries that apply the operators to the tables in a data directory, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.folders import get_workspace
from millrace.llm.decontamination import with_contamination
from millrace.llm.line_dedup import remove_boilerplate_lines
from millrace.llm.main_text import with_main_text
from millrace.llm.pieces import with_sampled_pieces
from millrace.llm.simhash import near_duplicate_groups
from millrace.llm.tables import read_table, read_texts
from millrace.llm.token_store import TokenStore
from millrace.llm.top_k import quantise, top_k
from millrace.llm.toxicity import THRESHOLD, ToxicityModel, fit_toxicity, with_toxicity
from millrace.llm.vocabularies import vocabulary_path

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_OF_DOCUMENT = 2


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text of each web page, excluding boilerplate."""
    pages = with_main_text(read_texts(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def token_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset, length and checksum."""
    store = TokenStore(get_workspace(spark, out_dir) / "tokens")
    store.write(
        read_table(spark, data_dir, "documents"),
        vocabulary_path(WORD_TOKENIZER),
        END_OF_DOCUMENT,
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32")
    )


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a segmentation for each document and report whether it decodes to the original text."""
    encoded = with_sampled_pieces(
        read_texts(spark, data_dir, "documents"), vocabulary_path(PIECE_MODEL)
    )
    return encoded.select("doc_id", "piece_ids", "n_pieces", "lossless")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark, with a count and digest of the matching items."""
    overlap = with_contamination(
        read_texts(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    n_items = F.size("item_ids").cast("long").alias("n_items")
    digest = F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256")
    return overlap.select("doc_id", "n_words", "n_hit", n_items, digest, "contaminated")


def _is_held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels in ``data_dir``, holding out a quarter for evaluation."""
    labels = (
        read_table(spark, data_dir, "labels")
        .select("doc_id", "toxic")
        .filter(~_is_held_out())
    )
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans."""
    scored = with_toxicity(
        read_texts(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted,
        "toxic_words",
        "spans",
    )


def boilerplate_free_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more sources from each document."""
    cleaned = remove_boilerplate_lines(
        read_table(spark, data_dir, "documents"), count_as="n_removed"
    )
    return cleaned.select("doc_id", "text", "n_removed")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id among its exact and near duplicates."""
    groups = near_duplicate_groups(read_texts(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every 20th embedding by inner product, with vectors quantised to steps of 1/64."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantise("embedding", 64).alias("vector")
    )
    return top_k(vectors.filter("vec_id % 20 = 0"), vectors, 20)
