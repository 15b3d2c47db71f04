"""Corpus tables in a data directory, and their columns.

``documents``   doc_id, text, lang, source, n_chars
``labels``      doc_id, quality, toxic
``embeddings``  vec_id, embedding, label
``pages``       page_id, url, html
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.tables import table_path

DOCUMENTS = "documents"
LABELS = "labels"
EMBEDDINGS = "embeddings"
PAGES = "pages"


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))
