"""Queries that run the corpus operators on a data directory's tables with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.bpe import round_trip
from tallyhouse.llm.embedding_dedup import near_duplicate_vectors
from tallyhouse.llm.jaccard_join import SimilarityConfig, duplicate_groups
from tallyhouse.llm.line_dedup import remove_repeated_lines
from tallyhouse.llm.packing import pack_best_fit, count_streams, tokenize_into_pieces
from tallyhouse.llm.page_differencing import extract_main_text
from tallyhouse.llm.personal_data import KINDS, find_personal_data
from tallyhouse.llm.tables import DOCUMENTS, EMBEDDINGS, LABELS, PAGES, read_corpus
from tallyhouse.llm.toxicity import score_toxicity, train_toxicity
from tallyhouse.llm.url_filter import ALLOW, BLOCK, classify_urls, build_rule_table
from tallyhouse.llm.vocabulary import get_tokenizer_path

TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1

URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)
# Hostname keywords that mark a host as a blocklist seed: gambling, adult content and abuse.
BLOCKED_HOST_WORDS = (
    "bets",
    "betting",
    "casino",
    "poker",
    "adult",
    "porn",
    "xxx",
    "malware",
    "phishing",
    "pills",
    "spam",
    "viagra",
)


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings within each label that have a cosine similarity of 0.98 or more."""
    return near_duplicate_vectors(
        read_corpus(spark, data_dir, EMBEDDINGS), min_cosine=0.98
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate three-line windows from the documents, keeping the first occurrence."""
    docs = read_corpus(spark, data_dir, DOCUMENTS).select("doc_id", "text")
    return remove_repeated_lines(docs, window=3)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's checksum and its position in the packed training sequences."""
    docs = read_corpus(spark, data_dir, DOCUMENTS)
    pieces = tokenize_into_pieces(
        docs, get_tokenizer_path(TOKENIZER), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    with_checksums = pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop(
        "token_ids"
    )
    return pack_best_fit(with_checksums, SEQUENCE_TOKENS, count_streams(docs))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded text."""
    return round_trip(
        read_corpus(spark, data_dir, DOCUMENTS), get_tokenizer_path(TOKENIZER)
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    return extract_main_text(read_corpus(spark, data_dir, PAGES))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's recogniser spans, plus a list of all spans."""

    def serialize_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    base_spans = F.filter("spans", lambda span: span["base"])
    return find_personal_data(read_corpus(spark, data_dir, DOCUMENTS)).select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def shingle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose four-word shingles have a Jaccard similarity of 0.85 or more."""
    docs = read_corpus(spark, data_dir, DOCUMENTS)
    return duplicate_groups(docs, SimilarityConfig(words=4, percent=85))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to host reputation."""
    pages = read_corpus(spark, data_dir, PAGES)
    return classify_urls(pages, build_rule_table(spark, URL_RULES), BLOCKED_HOST_WORDS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model with 20% of the labels held out, then score every document."""
    docs = read_corpus(spark, data_dir, DOCUMENTS)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
    model = train_toxicity(
        docs, read_corpus(spark, data_dir, LABELS).filter(~is_held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "passages",
    )
