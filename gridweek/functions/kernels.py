"""Vectorized UDF wrappers for NumPy kernels, for the few recurrences and solvers that SQL cannot express."""

from collections.abc import Callable, Iterable, Mapping
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, pandas_udf

import gridweek

# Pickle kernels by value so that executors need NumPy but not an installed copy of this package.
cloudpickle.register_pickle_by_value(gridweek)


def series_udf(kernel: Callable[..., tuple], schema: str) -> Callable[..., Column]:
    """Create a pandas UDF from ``kernel``, which maps the arrays of one series to the field values of a struct."""
    field_names = [field.split()[0] for field in schema.split(",")]

    def apply(*columns: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [kernel(*arrays) for arrays in zip(*columns)], columns=field_names
        )

    return pandas_udf(apply, schema)


def hourly_udf(
    kernel: Callable[..., tuple], field_types: Mapping[str, str]
) -> Callable[..., Column]:
    """Create an Arrow UDF like ``series_udf``, for a kernel that returns per-hour values. Array elements are not boxed.

    Inputs are arrays of doubles. Null elements are passed as NaN and null arrays as empty arrays. NaN in the
    output is converted to null.
    """

    def to_numpy_arrays(column: pa.Array) -> Iterable[np.ndarray]:
        values = column.flatten().to_numpy(zero_copy_only=False)
        end_offsets = column.value_lengths().fill_null(0).to_numpy().cumsum()
        return (values[start:end] for start, end in pairwise([0, *end_offsets]))

    def to_arrow_array(results: list, data_type: str) -> pa.Array:
        if not data_type.startswith("array"):
            return pa.array(results, from_pandas=True)
        offsets = pa.array(np.cumsum([0, *map(len, results)]), pa.int32())
        return pa.ListArray.from_arrays(
            offsets, pa.array(np.concatenate([[], *results]), from_pandas=True)
        )

    def apply(*columns: pa.Array) -> pa.Array:
        results = [kernel(*arrays) for arrays in zip(*map(to_numpy_arrays, columns))]
        field_arrays = [
            to_arrow_array([result[index] for result in results], data_type)
            for index, data_type in enumerate(field_types.values())
        ]
        return pa.StructArray.from_arrays(field_arrays, names=list(field_types))

    return arrow_udf(
        apply,
        ", ".join(f"{name} {data_type}" for name, data_type in field_types.items()),
    )


def matrix_udf(kernel: Callable[[np.ndarray], np.ndarray]) -> Callable[..., Column]:
    """Create a pandas UDF from ``kernel``, which takes a batch of rows as a matrix and returns one array per row."""

    def apply(*columns: pd.Series) -> pd.Series:
        return pd.Series(list(kernel(np.column_stack(columns))))

    return pandas_udf(apply, "array<double>")
