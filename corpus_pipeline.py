"""Convert raw documents to training token ids in five stages, each reading the previous stage's output.

Every stage but the last returns the ``documents`` schema, and updates ``n_chars`` when it modifies the text. The
filters treat null and empty texts like any other text without words, so they are all near-duplicates of each other
and only one is kept. An empty input produces an empty output. Extra input columns are dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.execution import repartition_small_input
from millrace.folders import get_workspace
from millrace.llm.decontamination import with_contamination
from millrace.llm.line_dedup import remove_boilerplate_lines
from millrace.llm.pieces import with_sampled_pieces
from millrace.llm.queries import PIECE_MODEL, train_toxicity_model
from millrace.llm.simhash import remove_near_duplicates
from millrace.llm.tables import read_table
from millrace.llm.toxicity import remove_toxic_docs
from millrace.llm.vocabularies import vocabulary_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _replace_text(docs: DataFrame, text_col: str, changed_expr: str) -> DataFrame:
    n_chars = F.when(F.expr(changed_expr), F.length(text_col).cast("long")).otherwise(
        F.col("n_chars")
    )
    return docs.withColumns({"text": F.col(text_col), "n_chars": n_chars}).select(
        COLUMNS
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labelled documents in ``sf_dir``."""
    return remove_toxic_docs(
        repartition_small_input(docs.select(COLUMNS)),
        train_toxicity_model(spark, sf_dir),
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in at least ten sources and ten distinct texts. No documents are dropped.

    Exact duplicates count as one text, so a widely copied text keeps its lines and is deduplicated in the next stage.
    """
    cleaned_df = remove_boilerplate_lines(
        docs.select(COLUMNS), count_as="n_removed", count_copies_once=True
    )
    return _replace_text(cleaned_df, "text", "n_removed > 0")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of exact and near-duplicates."""
    return remove_near_duplicates(docs.select(COLUMNS), shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap, and remove the overlapping spans from the rest."""
    flagged_df = with_contamination(
        docs.select(COLUMNS), read_table(spark, sf_dir, "benchmark")
    )
    return _replace_text(
        flagged_df.filter("NOT contaminated"), "clean_text", "size(removed_spans) > 0"
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document into sampled ``piece_ids``, and record whether they decode to the original text."""
    encoded_df = with_sampled_pieces(docs.select(COLUMNS), vocabulary_path(PIECE_MODEL))
    return encoded_df.select(
        "doc_id", "lang", "source", "n_chars", "piece_ids", "n_pieces", "lossless"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage writes ``<stage>.parquet``, which must not exist yet, to ``out_dir`` or to a new subfolder of the
    shared folder.
    """
    workspace = get_workspace(spark, out_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        path = (workspace / f"{name}.parquet").path
        result_df.write.parquet(path)
        docs = spark.read.schema(result_df.schema).parquet(path)
    return docs
