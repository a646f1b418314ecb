"""Quantize embeddings to integer matrices for exact arithmetic, regardless of component magnitude."""

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import forall

from gridweek.llm.support.ragged import Ragged, ranges, row_sums

# If a vector's largest squared component times its dimension is below this, its inner products and their bounds fit int64.
_INT64_SAFE_LIMIT = 2.0**61


def is_finite(vector: Column | str) -> Column:
    """Return true if the vector is not null and none of its components is null, NaN or infinite."""
    return forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)


def iter_quantized_tiles(
    vectors: Ragged, scale: int, max_rows: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Quantize vectors as ``floor(scale * x)`` and yield tiles of ascending row indices and their zero-padded matrix.

    A tile is ``int64`` if its products with any other such tile fit that type. The rare vectors that could
    overflow go into separate tiles of Python integers. Vectors of very different dimensions are also tiled separately.
    """
    with np.errstate(over="ignore"):
        scaled = np.floor(vectors.values.astype(np.float64) * scale)
        may_overflow = (
            scaled * scaled * vectors.lengths[vectors.owners] >= _INT64_SAFE_LIMIT
        )
    needs_bigint = row_sums(may_overflow, vectors.offsets) > 0
    bucket_ids = 2 * np.frexp(vectors.lengths)[1] + needs_bigint
    for bucket_id in np.unique(bucket_ids):
        bucket_rows = np.flatnonzero(bucket_ids == bucket_id)
        for rows in np.array_split(bucket_rows, math.ceil(len(bucket_rows) / max_rows)):
            lengths = vectors.lengths[rows]
            indices = ranges(vectors.offsets[rows], lengths)
            matrix = np.zeros(
                (len(rows), lengths.max()),
                object if needs_bigint[rows[0]] else np.int64,
            )
            values = (
                _quantize_to_bigint(scaled[indices], vectors.values[indices], scale)
                if needs_bigint[rows[0]]
                else scaled[indices]
            )
            matrix[np.repeat(np.arange(len(rows)), lengths), ranges(0, lengths)] = (
                values
            )
            yield rows, matrix


def _quantize_to_bigint(
    scaled: np.ndarray, components: np.ndarray, scale: int
) -> np.ndarray:
    """Quantize to Python integers. Integral components are scaled as integers, since a double might round or overflow."""
    pairs = zip(scaled.tolist(), components.tolist())
    return np.array(
        [int(raw) * scale if raw == int(raw) else int(value) for value, raw in pairs],
        object,
    )
