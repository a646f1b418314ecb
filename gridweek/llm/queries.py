"""Queries that run each corpus operator on a full table in a data folder, replacing large outputs with digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    collect_list,
    concat_ws,
    crc32,
    expr,
    lit,
    min_by,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    trim,
)

from gridweek.llm.block_search import quantize_embedding, search_top_k
from gridweek.llm.bpe import BytePairCodec
from gridweek.llm.corpus import (
    is_held_out,
    read_corpus,
    source_weights,
    get_tokenizer_path,
    read_training_labels,
)
from gridweek.llm.exact_dedup import find_exact_duplicates
from gridweek.llm.hard_negatives import HardNegativeMiner
from gridweek.llm.hilbert_shards import HilbertShards
from gridweek.llm.jaccard_join import JaccardJoin
from gridweek.llm.periodic_runs import PeriodicRuns
from gridweek.llm.pii import PiiTagger
from gridweek.llm.pii_examples import generate_labelled_examples
from gridweek.llm.pii_patterns import PII_KINDS
from gridweek.llm.quality import QualityClassifier
from gridweek.llm.source_mixing import schedule_fragments
from gridweek.llm.substring_dedup import remove_repeated_passages
from gridweek.llm.support.frames import deduplicate_by_id
from gridweek.llm.support.words import single_spaced, stored_size
from gridweek.llm.toxicity import ToxicityScorer
from gridweek.llm.warc import WarcArchive
from gridweek.storage.workspace import create_unique_folder


def hilbert_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents to eight equal-count shards, clustered by source, language and length, and read them back."""
    dimensions = ("source", "lang", "n_chars")
    shards = HilbertShards.write(
        read_corpus(spark, folder),
        _create_temp_output_dir(spark, "shards"),
        dimensions,
        n_shards=8,
    )
    return shards.read().select(
        "doc_id",
        stored_size("text").alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to a WARC archive and return the metadata of the records read back from it."""
    archive = WarcArchive.write(
        read_corpus(spark, folder, "pages"), _create_temp_output_dir(spark, "warc")
    )
    return archive.read().select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Detect PII in every document, using a tagger trained on the library's built-in examples."""
    return build_pii_report(
        read_corpus(spark, folder), generate_labelled_examples(spark)
    )


def build_pii_report(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Return per-document counts and a digest of the pattern matches, plus all spans including model predictions."""
    tagged = (
        PiiTagger.fit(labelled)
        .find(docs)
        .withColumn("proven", expr("filter(spans, span -> span.by_pattern)"))
    )
    return tagged.select(
        "doc_id",
        *(
            expr(
                f"bigint(size(filter(proven, span -> span.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in PII_KINDS
        ),
        sha2(_format_spans("proven"), 256).alias("base_sha256"),
        _format_spans("spans").alias("spans"),
    )


def source_mix(
    spark: SparkSession, folder: str, weights: DataFrame | None = None
) -> DataFrame:
    """Return each document's position in the source mix, with the slots of its fragments in ``pieces``.

    ``weights`` defaults to the data folder's source weights.
    """
    docs = read_corpus(spark, folder)
    fragments = schedule_fragments(
        docs, source_weights(spark, folder, docs) if weights is None else weights
    )
    first_fragment = min_by(
        struct(*fragments.drop("doc_id", "start", "end").columns), "start"
    ).alias("first")
    fragment_list = sort_array(
        collect_list(struct("start", "end", "slot", "in_mix"))
    ).alias("pieces")
    return (
        fragments.groupBy("doc_id")
        .agg(first_fragment, fragment_list)
        .select("doc_id", "first.*", "pieces")
    )


def jaccard_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return the connected components of documents with Jaccard similarity of at least 0.85 on four-word shingles."""
    return JaccardJoin(shingle_words=4, threshold=0.85).components(
        read_corpus(spark, folder)
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 13-word windows that occur in an earlier document, and return word counts and a digest of the result."""
    cleaned = remove_repeated_passages(read_corpus(spark, folder), window_words=13)
    normalized_text = trim(single_spaced("text"))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical document of its duplicate group, after whitespace normalization."""
    docs = deduplicate_by_id(read_corpus(spark, folder))
    digests = docs.select(
        "doc_id", sha2(single_spaced("text"), 256).alias("text_sha256")
    )
    return find_exact_duplicates(docs).join(digests, "doc_id")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten nearest neighbours by inner product for every hundredth embedding, excluding itself."""
    vectors = read_corpus(spark, folder, "embeddings").select(
        "vec_id", quantize_embedding("embedding").alias("vector")
    )
    return search_top_k(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def compute_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality with a model trained without the labels of the 25% held-out split.

    The labelled documents are a random sample, so their fraction of negative labels is used as the rejection quantile.
    """
    labels = read_training_labels(spark, folder)
    negative_rate = (
        labels.where("quality IN (0, 1)").agg(avg(1 - col("quality"))).first()[0]
    )
    scored = QualityClassifier(reject_share=negative_rate).score(
        read_corpus(spark, folder), labels
    )
    predicted = col("accepted").cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, "strength"
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document, and return digests of the token ids and the decoded text."""
    docs = read_corpus(spark, folder)
    codec = BytePairCodec.compile(docs, get_tokenizer_path())
    return codec.encode(docs, packed=True, decoded=True).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def mine_hard_negative_triples(embeddings: DataFrame) -> DataFrame:
    """For every hundredth embedding, pair its top five positives each with the five best negatives scoring below it."""
    return HardNegativeMiner(n_positives=5, n_negatives=5, scale=256).mine(
        embeddings, col("vec_id") % 100 == 0
    )


def toxicity_scores(
    spark: SparkSession, folder: str, threshold: float = 0.3
) -> DataFrame:
    """Return each document's toxicity score and most toxic passage. Training excludes the 25% held-out split's labels."""
    docs = read_corpus(spark, folder)
    scored = ToxicityScorer.fit(docs, read_training_labels(spark, folder)).score(docs)
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted,
        "worst_start",
        "worst_end",
    )


def build_periodic_run_report(docs: DataFrame) -> DataFrame:
    """Return each document's periodic run count, longest run, and digests of all runs and of the collapsed text."""
    sort_keys_expr = (
        "transform(runs, run -> struct(-run.length, run.start, run.period, run))"
    )
    runs_csv_expr = r"array_join(transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\n')), '')"
    collapsed = PeriodicRuns(min_words=6, min_repeats=4).collapse(docs)
    return collapsed.withColumn(
        "longest", expr(f"array_min({sort_keys_expr}).run")
    ).select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "longest.*",
        expr("1000 * longest.length DIV longest.period").alias("exponent_milli"),
        sha2(expr(runs_csv_expr), 256).alias("runs_sha256"),
        sha2(trim(single_spaced("text")), 256).alias("collapsed_sha256"),
        "n_dropped",
    )


def _format_spans(spans_col: str) -> Column:
    return array_join(
        transform(
            spans_col, lambda span: concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def _create_temp_output_dir(spark: SparkSession, label: str) -> str:
    """Create a temporary directory that is removed when the application exits, and return its path."""
    folder = create_unique_folder(spark, label)
    folder.remove_on_exit()
    return folder.path
