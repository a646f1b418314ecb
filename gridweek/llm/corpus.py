"""Helpers for reading the corpus tables in a data folder and locating the matching tokenizer file."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from gridweek.llm.source_mixing import compute_capped_weights
from gridweek.storage.paths import Location


def read_corpus(
    spark: SparkSession, folder: str, table: str = "documents"
) -> DataFrame:
    """Read ``documents``, ``labels``, ``pages`` or ``embeddings``, each stored as ``<table>.parquet``."""
    return spark.read.parquet((Location(spark, folder) / f"{table}.parquet").path)


def is_held_out() -> Column:
    """Return a predicate matching the 25% of documents whose labels are held out for model evaluation."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_corpus(spark, folder, "labels").where(~is_held_out())


def source_weights(spark: SparkSession, folder: str, docs: DataFrame) -> DataFrame:
    """Read the ``source_weights`` table (``source``, ``weight``), falling back to capped size-based weights."""
    if (Location(spark, folder) / "source_weights.parquet").exists():
        return read_corpus(spark, folder, "source_weights")
    return compute_capped_weights(docs)


def get_tokenizer_path(folder: str | None = None) -> str:
    """Return the path of the 50,257-token byte-level vocabulary in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
