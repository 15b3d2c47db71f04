"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. Every stage
except the last preserves the ``documents`` schema and keeps ``n_chars`` in sync with the text. Null
and empty texts pass through every stage, and empty input produces an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.shapes import column_named
from tallyhouse.llm.jaccard_join import SimilarityConfig, drop_near_duplicates
from tallyhouse.llm.line_dedup import remove_repeated_lines
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.personal_data import redact_personal_data
from tallyhouse.llm.queries import END_OF_DOCUMENT, SEQUENCE_TOKENS, TOKENIZER
from tallyhouse.llm.storage import scratch, store
from tallyhouse.llm.tables import DOCUMENTS, LABELS, read_corpus
from tallyhouse.llm.toxicity import drop_toxic, train_toxicity
from tallyhouse.llm.vocabulary import get_tokenizer_path


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    training_docs, labels = (
        read_corpus(spark, sf_dir, name) for name in (DOCUMENTS, LABELS)
    )
    return drop_toxic(docs, train_toxicity(training_docs, labels))


def without_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate three-line windows, keeping the first, and drop documents that become blank."""
    nested_docs = docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("rest")
    )
    deduped = remove_repeated_lines(nested_docs, window=3)
    filtered = deduped.filter(
        (F.col("n_lines_removed") == 0) | F.col("text").rlike(r"\S")
    )
    return _recompute_n_chars(
        filtered.select("text", "rest.*").select(*map(column_named, docs.columns))
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near-duplicate documents, keeping the lowest id in each cluster."""
    return drop_near_duplicates(docs, SimilarityConfig(words=5, percent=80))


def without_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII with placeholders such as ``<EMAIL>``. No documents are dropped."""
    return _recompute_n_chars(redact_personal_data(docs))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids and its position in a training sequence."""
    return pack_documents(
        docs, get_tokenizer_path(TOKENIZER), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line_dedup", without_repeated_lines),
    ("near_duplicates", without_near_duplicates),
    ("personal_data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising the output to Parquet between stages."""
    docs = read_corpus(spark, sf_dir, DOCUMENTS)
    *cleaning_stages, (_, final_stage) = STAGES
    with scratch(spark) as materialise:
        for _, stage in cleaning_stages:
            docs = materialise(stage(spark, docs, sf_dir))
        return store(final_stage(spark, docs, sf_dir))


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))
