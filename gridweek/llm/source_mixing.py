"""Mix sources to target weights with Pfair scheduling (Baruah et al., 1996), using only built-in Spark functions.

Each source is split into fixed-size blocks. For weight ``w``, block ``j`` is released at slot ``floor(j / w)``
and has deadline ``ceil((j + 1) / w)``. Each slot is assigned to the released block with the earliest deadline, so
after any number of slots every source is less than one block from its target share. This bound holds in bytes when
documents are split at block boundaries. Emitting a whole document at its first slot overshoots by less than its size.

Every source is scheduled separately, keyed by the ``lane`` column, however small its weight. Release times and
deadlines are computed with integer arithmetic.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    log10,
    split,
    struct,
    xxhash64,
)

from gridweek.llm.support.frames import (
    StagingArea,
    broadcast_if_small,
    deduplicate_by_id,
)
from gridweek.llm.support.ordering import with_running_totals
from gridweek.llm.support.timetable import assign_slots
from gridweek.llm.support.words import stored_size
from gridweek.storage.workspace import create_unique_folder, stage, write_table

BLOCK_BYTES = 16_384
RESOLUTION = 10_000

# Cap release times and deadlines so they fit in a long. This is far beyond the end of any mix.
_MAX_SLOT = 2**62
# Scale the total weight to this many digits, leaving 13 of a decimal's 38 digits for the block index.
_WEIGHT_DIGITS = 25
_BLOCKS_PER_ARRAY = 4096
_SCHEDULE_METADATA_KEY = "mix_schedule"


def compute_capped_weights(
    docs: DataFrame, max_ratio: float = 2.0, min_cap_share: float = 0.1
) -> DataFrame:
    """Weight each ``source`` by its size in bytes, capped at ``max_ratio`` times the mean source size.

    Many tiny sources lower the mean, so the cap is at least ``min_cap_share`` of the total bytes.
    As in the mix itself, rows with a null id are dropped and ids are deduplicated.
    """
    docs = deduplicate_by_id(docs)
    sizes = stage(
        docs.groupBy("source").agg(F.sum(stored_size("text")).alias("size")),
        "source-sizes",
    )
    cap = sizes.agg(
        greatest(avg("size") * max_ratio, F.sum("size") * min_cap_share)
    ).scalar()
    return sizes.select(
        "source", least(col("size").cast("double"), cap).alias("weight")
    )


def schedule_sources(
    docs: DataFrame,
    weights: DataFrame,
    block_bytes: int = BLOCK_BYTES,
    resolution: int = RESOLUTION,
    seed: int = 0,
) -> DataFrame:
    """Schedule every document in the mix defined by ``weights``, which holds a ``weight`` per ``source``.

    Each source's documents are shuffled by ``seed``, with ties broken by id, and concatenated. Documents are not split:
    each row has the starting ``offset`` and ``block``, that block's ``release``, ``deadline`` and ``slot``, and
    ``target_share``, the source's normalized weight. The mix ends when the first source is exhausted and includes the
    blocks released by then; ``in_mix`` is false for the surplus. Weights proportional to the source sizes in bytes
    leave no surplus. A surplus block that would be released after ``2 ** 62`` slots gets no slot.

    Ranges of ``resolution`` slots are processed in parallel, which does not affect the result. A null source is
    treated as a regular source. Sources without a positive weight get no slots, and weights of sources without
    documents are ignored. Null or empty text counts as one byte, and long text spans multiple blocks.
    Rows with a null id are dropped, and ids are deduplicated. Other columns are ignored, and empty input
    returns no rows.
    """
    return _filter_first_fragments(
        schedule_fragments(docs, weights, block_bytes, resolution, seed)
    )


def schedule_fragments(
    docs: DataFrame,
    weights: DataFrame,
    block_bytes: int = BLOCK_BYTES,
    resolution: int = RESOLUTION,
    seed: int = 0,
) -> DataFrame:
    """Like ``schedule_sources``, but return one fragment row for each block that a document overlaps.

    A fragment is the document's byte range ``[start, end)``, with the separator as the document's last byte. Each slot
    therefore holds exactly one full block, unless its source is exhausted. An unscheduled document is a single fragment.
    """
    return _build_schedule(
        deduplicate_by_id(docs), weights, block_bytes, resolution, seed
    )


def compute_surplus_by_source(schedule: DataFrame) -> DataFrame:
    """Aggregate ``schedule_sources`` output by source: target share, and mixed and surplus document and byte counts."""
    conditions = {"mixed": col("in_mix"), "surplus": ~col("in_mix")}
    counts = (
        count_if(condition).alias(f"{name}_docs")
        for name, condition in conditions.items()
    )
    sizes = (
        F.sum(col("size") * condition.cast("int")).alias(f"{name}_bytes")
        for name, condition in conditions.items()
    )
    return schedule.groupBy("source").agg(
        F.max("target_share").alias("target_share"), *counts, *sizes
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    block_bytes: int = BLOCK_BYTES,
    resolution: int = RESOLUTION,
    seed: int = 0,
) -> DataFrame:
    """Return the documents that ``schedule_sources`` includes in the mix, in schedule order and with all columns.

    Spark does not preserve write order when reading files back, so the schedule is persisted in the shared folder.
    Its path is stored in the ``doc_id`` column metadata, which Parquet preserves, for ``get_mix_schedule`` to read.
    """
    docs = deduplicate_by_id(docs)
    folder = create_unique_folder(docs.sparkSession, "mix") / "schedule"
    schedule = write_table(
        _filter_first_fragments(
            _build_schedule(docs, weights, block_bytes, resolution, seed)
        ),
        folder,
    )
    positions = broadcast_if_small(
        schedule.where("in_mix").select("doc_id", "slot", "offset")
    )
    mixed = (
        docs.select("doc_id", struct("*").alias("row"))
        .join(positions, "doc_id")
        .orderBy("slot", "offset")
    )
    return mixed.select("row.*").withMetadata(
        "doc_id", {_SCHEDULE_METADATA_KEY: folder.path}
    )


def get_mix_schedule(mixed: DataFrame) -> DataFrame | None:
    """Return the schedule of a ``mix_sources`` result, even after a write/read round trip, or None if it has none."""
    path = mixed.schema["doc_id"].metadata.get(_SCHEDULE_METADATA_KEY)
    return mixed.sparkSession.read.parquet(path) if path else None


def with_mix_order(df: DataFrame, mixed: DataFrame) -> DataFrame:
    """Add the sort keys ``mix_slot`` and ``mix_offset``, which restore mix order for rows derived from mixed documents.

    Both are null if the documents were never mixed.
    """
    if (schedule := get_mix_schedule(mixed)) is None:
        return df.withColumns(
            dict.fromkeys(("mix_slot", "mix_offset"), lit(None).cast("long"))
        )
    positions = schedule.where("in_mix").selectExpr(
        "doc_id", "slot AS mix_slot", "offset AS mix_offset"
    )
    joined = df.drop("mix_slot", "mix_offset").join(
        broadcast_if_small(positions), "doc_id", "left"
    )
    return joined.withMetadata("doc_id", mixed.schema["doc_id"].metadata)


def _filter_first_fragments(fragments: DataFrame) -> DataFrame:
    return fragments.where("start = 0").drop("start", "end")


def _build_schedule(
    docs: DataFrame, weights: DataFrame, block_bytes: int, resolution: int, seed: int
) -> DataFrame:
    with StagingArea(docs.sparkSession, "source-mix") as staging:
        shuffle_key = xxhash64("doc_id", lit(seed)).alias("draw")
        doc_sizes = staging.stage(
            docs.select(
                "doc_id", "source", stored_size("text").alias("weight"), shuffle_key
            )
        )
        doc_sizes = doc_sizes.withColumn("lane", _null_safe_source_key())
        allocations = staging.stage(
            _compute_source_allocations(doc_sizes, weights, block_bytes, staging)
        )
        blocks = staging.stage(_blocks(allocations))
        jobs = blocks.where(col("release") < _MAX_SLOT).select(
            "lane", "block", "release", "deadline"
        )
        slots = assign_slots(jobs, ["deadline", "lane"], resolution, staging).select(
            "lane", "block", "slot"
        )

        active_sources = broadcast_if_small(allocations.select("lane"))
        doc_offsets = with_running_totals(
            doc_sizes.join(active_sources, "lane", "left_semi"),
            ["draw", "doc_id"],
            staging,
            "lane",
        )
        block_range_expr = f"sequence(before div {block_bytes}, (before + weight - 1) div {block_bytes})"
        doc_offsets = doc_offsets.withColumn("block", explode(expr(block_range_expr)))
        block_schedule = blocks.join(slots, ["lane", "block"], "left")
        scheduled = doc_offsets.join(block_schedule, ["lane", "block"]).select(
            "doc_id",
            "source",
            col("weight").alias("size"),
            "target_share",
            col("before").alias("offset"),
            "block",
            "release",
            "deadline",
            "slot",
            "in_mix",
            expr(f"greatest(block * {block_bytes} - before, 0) AS start"),
            expr(f"least((block + 1) * {block_bytes} - before, weight) AS end"),
        )
        unscheduled = doc_sizes.join(active_sources, "lane", "left_anti").selectExpr(
            "doc_id",
            "source",
            "weight AS size",
            "false AS in_mix",
            "0L AS start",
            "weight AS end",
        )
        return stage(
            scheduled.unionByName(unscheduled, allowMissingColumns=True), "source-mix"
        )


def _compute_source_allocations(
    doc_sizes: DataFrame, weights: DataFrame, block_bytes: int, staging: StagingArea
) -> DataFrame:
    """Return the number of ``blocks`` and the integer-scaled weight (``units``) of each positively weighted source."""
    source_weights = weights.groupBy(_null_safe_source_key().alias("lane")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    block_counts = doc_sizes.groupBy("lane").agg(
        expr(f"(sum(weight) - 1) div {block_bytes} + 1 AS blocks")
    )
    source_weights = staging.stage(
        source_weights.where("weight > 0 AND weight < double('inf')").join(
            block_counts, "lane"
        )
    )
    exponent_shift = (
        _WEIGHT_DIGITS - 1 - source_weights.agg(floor(log10(F.sum("weight")))).scalar()
    )
    # Shift the exponent in the string representation, because multiplying a double would introduce rounding errors.
    weight_parts = split(col("weight").cast("string"), "E")
    exponent = coalesce(get(weight_parts, 1).cast("int"), lit(0)) + exponent_shift
    units = concat_ws("E", weight_parts[0], exponent.cast("string")).try_cast(
        "decimal(38)"
    )
    return source_weights.select(
        "lane", "blocks", "weight", greatest(units, lit(1)).alias("units")
    )


def _blocks(allocations: DataFrame) -> DataFrame:
    """Return one row per block of each source, with its ``release``, ``deadline`` and ``in_mix`` flag."""
    totals = allocations.selectExpr(
        "sum(units) AS all_units",
        "sum(weight) AS all_weight",
        "min_by(struct(blocks, units), struct(blocks / double(units), lane)) AS first_dry",
    )
    batch_starts = allocations.withColumn(
        "start", explode(expr(f"sequence(0, blocks - 1, {_BLOCKS_PER_ARRAY})"))
    )
    block_indices = expr(
        f"sequence(start, least(start + {_BLOCKS_PER_ARRAY}, blocks) - 1)"
    )
    blocks = (
        batch_starts.repartition("lane", "start")
        .crossJoin(broadcast(totals))
        .withColumn("block", explode(block_indices))
    )
    return blocks.select(
        "lane",
        "block",
        expr("weight / all_weight AS target_share"),
        _slots_to_accrue("block * all_units").alias("release"),
        _slots_to_accrue("(block + 1) * all_units + units - 1").alias("deadline"),
        expr("block * first_dry.units < first_dry.blocks * units AS in_mix"),
    )


def _slots_to_accrue(credit_expr: str) -> Column:
    """Return the slots needed to accrue ``credit_expr`` at ``units`` per slot, rounded down and capped at ``_MAX_SLOT``."""
    return expr(
        f"if(double({credit_expr}) / double(units) < {_MAX_SLOT}, ({credit_expr}) div units, {_MAX_SLOT})"
    )


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct to make it a null-safe join key."""
    return struct("source")
