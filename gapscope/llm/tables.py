"""Readers for a corpus directory: one ``<table>.parquet`` each for documents, labels and pages."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapscope.functions.frames import is_true
from gapscope.llm.bpe import read_ranks
from gapscope.sources.filesystem import join_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(join_path(corpus_dir, "documents.parquet"))


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the holdout set, the third of IDs reserved for evaluation."""
    return is_true(F.crc32(F.col("doc_id").cast("string")) % 3 == 1)


def read_training_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read ``doc_id`` and the 0/1 ``quality`` and ``toxic`` labels, excluding the holdout set."""
    return spark.read.parquet(join_path(corpus_dir, "labels.parquet")).filter(
        ~is_held_out()
    )


def read_pages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the web pages table: ``page_id``, ``url`` and ``html``."""
    return spark.read.parquet(join_path(corpus_dir, "pages.parquet"))


def read_vocabulary(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """Read the multilingual byte-level vocabulary. The directory defaults to ``$TOKENIZER_DIR``."""
    return read_ranks(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
