"""Pipeline from raw documents to training tokens: quality filtering, exact and near dedup, source mixing, tokenization.

Each stage consumes the full output of the previous one. All stages but the last preserve the input columns,
including any extra ones. Rows with a null id are dropped, repeated ids are deduplicated, null text is treated as
empty, long text is never truncated, and empty input yields empty output. Sort the tokens by ``mix_slot`` and
``mix_offset`` to get the training order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2

from gridweek.llm.bpe import BytePairCodec
from gridweek.llm.corpus import (
    read_corpus,
    source_weights,
    get_tokenizer_path,
    read_training_labels,
)
from gridweek.llm.exact_dedup import drop_exact_duplicates
from gridweek.llm.jaccard_join import JaccardJoin
from gridweek.llm.quality import QualityClassifier
from gridweek.llm.source_mixing import mix_sources, with_mix_order
from gridweek.storage.workspace import stage


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the labels in ``sf_dir``."""
    return QualityClassifier().keep_accepted(docs, read_training_labels(spark, sf_dir))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that are identical up to whitespace, keeping the smallest id."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return JaccardJoin(shingle_words=5, threshold=0.8).drop_near_duplicates(docs)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources by the target weights in ``sf_dir``, dropping whatever exceeds a source's share.

    ``compute_surplus_by_source(get_mix_schedule(result))`` reports how much was dropped. It works on both this
    stage's output and the tokenized output.
    """
    return mix_sources(docs, source_weights(spark, sf_dir, docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, the SHA-256 of its decoded text, and its position in the mix."""
    tokens = BytePairCodec.compile(docs, get_tokenizer_path()).encode(
        docs, decoded=True
    )
    return with_mix_order(
        tokens.select(
            "doc_id", "n_tokens", "ids", sha2("text", 256).alias("decoded_sha256")
        ),
        docs,
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", drop_copies),
    ("jaccard_join", drop_near_copies),
    ("source_mixing", balance_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = read_corpus(spark, sf_dir)
    for stage_name, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir), stage_name)
    return docs
