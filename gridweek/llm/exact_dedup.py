"""Exact deduplication: group documents by a 128-bit hash, then compare their bytes within each group."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    md5,
    pmod,
    size,
    unhex,
    xxhash64,
)

from gridweek.llm.support.frames import (
    StagingArea,
    broadcast_if_small,
    deduplicate_by_id,
    with_group_stats,
    exclude_ids,
)
from gridweek.llm.support.words import single_spaced
from gridweek.storage.workspace import stage

# Larger duplicate groups are salted into buckets of about this many rows to limit skew.
ROWS_PER_PART = 10_000


def md5_bytes(content: Column) -> Column:
    return unhex(md5(content))


def find_exact_duplicates(
    docs: DataFrame,
    normalize: Callable[[Column], Column] = single_spaced,
    content_hash: Callable[[Column], Column] = md5_bytes,
    rows_per_part: int = ROWS_PER_PART,
) -> DataFrame:
    """Group exact duplicates and return ``doc_id``, ``keep_id``, ``group_size`` and ``kept`` for each document.

    Texts are duplicates if they are byte-identical after ``normalize``, and the smallest id in each group is kept.
    The hash only identifies candidates: documents with a unique hash need no further check, and the rest are
    regrouped by content, so a hash collision never merges different texts.

    Null and empty texts are treated as equal, and long texts are compared in full. Rows with a null id are dropped,
    and the rest are deduplicated by id. Other columns are ignored, and empty input returns no rows.
    """
    return _find_duplicate_groups(
        deduplicate_by_id(docs), normalize, content_hash, rows_per_part
    )


def drop_exact_duplicates(
    docs: DataFrame, normalize: Callable[[Column], Column] = single_spaced
) -> DataFrame:
    """Return the documents that ``find_exact_duplicates`` keeps, with all columns unchanged."""
    docs = deduplicate_by_id(docs)
    return exclude_ids(
        docs,
        _find_duplicate_groups(docs, normalize, md5_bytes, ROWS_PER_PART).where(
            "NOT kept"
        ),
    )


def _find_duplicate_groups(
    docs: DataFrame, normalize: Callable, content_hash: Callable, rows_per_part: int
) -> DataFrame:
    content = normalize(coalesce("text", lit("")))
    with StagingArea(docs.sparkSession, "exact-duplicates") as staging:
        hashes_df = staging.stage(
            docs.select("doc_id", content_hash(content).alias("hash"))
        )
        groups_df = staging.stage(with_group_stats(hashes_df, "hash").drop("hash"))
        candidates_df = docs.select("doc_id", "text").join(
            broadcast_if_small(groups_df.where("group_size > 1")), "doc_id"
        )
        verified_df = _resolve_hash_collisions(
            candidates_df.withColumn("content", content), rows_per_part
        )
        unique_df = groups_df.where("group_size = 1").withColumnRenamed(
            "first_id", "keep_id"
        )
        return stage(
            unique_df.unionByName(verified_df).withColumn(
                "kept", expr("doc_id = keep_id")
            ),
            "exact-duplicates",
        )


def _resolve_hash_collisions(candidates_df: DataFrame, rows_per_part: int) -> DataFrame:
    """Regroup candidates by content using a salted two-stage aggregation.

    Each task shuffles a text once per salt bucket, along with the ids of its duplicates. The group-wide window
    then processes only one row per bucket.
    """
    salt = pmod(xxhash64("doc_id"), ceil(col("group_size") / rows_per_part))
    buckets_df = candidates_df.groupBy("first_id", "content", salt).agg(
        collect_list("doc_id").alias("ids")
    )
    content_window = Window.partitionBy("first_id", "content")
    totals_df = buckets_df.select(
        "ids",
        F.min(array_min("ids")).over(content_window).alias("keep_id"),
        F.sum(size("ids")).over(content_window).alias("group_size"),
    )
    return totals_df.select(explode("ids").alias("doc_id"), "keep_id", "group_size")
