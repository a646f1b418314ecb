"""Exact integer matrix multiplication with Strassen's algorithm (Strassen, 1969).

Each recursion level replaces one of the eight half-size multiplications with 18 additions. Unlike floating-point
additions, integer additions introduce no rounding error.
"""

import numpy as np


def inner_products(
    left: np.ndarray, right: np.ndarray, leaf_size: int = 32
) -> np.ndarray:
    """Return the pairwise inner products of the rows of ``left`` and ``right``, treating missing columns as zeros.

    All three dimensions are zero-padded so that they can be halved until the smallest is at most ``leaf_size``.
    Intermediate ``int64`` sums may overflow, but the result is still exact as long as it fits in ``int64``.
    """
    inner_dim = min(left.shape[1], right.shape[1])
    depth = (
        max(min(len(left), len(right), inner_dim) - 1, 0) // leaf_size
    ).bit_length()
    dtype = np.result_type(left, right)

    def zero_pad(matrix: np.ndarray) -> np.ndarray:
        result = np.zeros(
            [dim + -dim % (1 << depth) for dim in (len(matrix), inner_dim)], dtype
        )
        result[: len(matrix), :inner_dim] = matrix[:, :inner_dim]
        return result

    return _multiply(zero_pad(left), zero_pad(right).T, depth)[
        : len(left), : len(right)
    ]


def _multiply(a: np.ndarray, b: np.ndarray, depth: int) -> np.ndarray:
    if depth == 0:
        return a @ b
    (a11, a12, a21, a22), (b11, b12, b21, b22) = _split_quadrants(a), _split_quadrants(
        b
    )
    m1 = _multiply(a11 + a22, b11 + b22, depth - 1)
    m2 = _multiply(a21 + a22, b11, depth - 1)
    m3 = _multiply(a11, b12 - b22, depth - 1)
    m4 = _multiply(a22, b21 - b11, depth - 1)
    m5 = _multiply(a11 + a12, b22, depth - 1)
    m6 = _multiply(a21 - a11, b11 + b12, depth - 1)
    m7 = _multiply(a12 - a22, b21 + b22, depth - 1)
    return np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])


def _split_quadrants(matrix: np.ndarray) -> tuple[np.ndarray, ...]:
    mid_row = matrix.shape[0] // 2
    mid_col = matrix.shape[1] // 2
    return (
        matrix[:mid_row, :mid_col],
        matrix[:mid_row, mid_col:],
        matrix[mid_row:, :mid_col],
        matrix[mid_row:, mid_col:],
    )
