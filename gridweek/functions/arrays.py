"""Statistics and small-scale linear algebra on array columns, so that per-series fits run inside the JVM.

Every function takes and returns SQL expression strings.
"""

from collections.abc import Iterable, Mapping


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def typed_array(columns: Iterable[str], element_type: str = "ARRAY<DOUBLE>") -> str:
    """Build an array of ``columns`` with an explicit cast, so that it has the right type even when empty."""
    return f"CAST(array({', '.join(columns)}) AS ARRAY<{element_type}>)"


def total(values: str, term: str = "value") -> str:
    """Sum ``term`` over an array, with each element bound to ``value``."""
    return f"aggregate({values}, 0D, (so_far, value) -> so_far + ({term}))"


def mean(values: str) -> str:
    """Compute the mean. Summing offsets from the first element makes it exact for a constant array."""
    shifted_mean = f"base + try_divide({total('sample', 'value - base')}, size(sample))"
    return let("sample", values, let("base", "get(sample, 0)", shifted_mean))


def median(values: str) -> str:
    midpoint = "(get(ranked, int((size(ranked) - 1) / 2)) + get(ranked, int(size(ranked) / 2))) / 2"
    return let("ranked", f"sort_array({values})", midpoint)


def dot(left: str, right: str) -> str:
    return total(f"zip_with({left}, {right}, (one, other) -> one * other)")


def weighted_sum(initial: str, columns: str, weights: str) -> str:
    """Add the weighted arrays in ``columns`` to ``initial`` element-wise. An array with weight 0 may be null."""
    return f"""aggregate(
        zip_with({columns}, {weights}, (entries, weight) -> named_struct('entries', entries, 'weight', weight)),
        CAST({initial} AS ARRAY<DOUBLE>),
        (sums, term) -> IF(term.weight = 0, sums,
            zip_with(sums, term.entries, (so_far, entry) -> so_far + term.weight * entry)))"""


def least_squares(
    columns: str, target: str, relative_ridge: str = "0D", ridge: str = "0D"
) -> str:
    """Compute the least-squares coefficients for regressing the array ``target`` on the arrays in ``columns``.

    Each coefficient's L2 penalty is ``ridge`` plus ``relative_ridge`` times its column's sum of
    squares. An all-zero column gets coefficient 0.
    """
    dot_product = total("rows", "regressor[value] * partner[value]")
    diagonal = f"{_sum_of_squares('regressor')} * (1 + {relative_ridge}) + {ridge}"
    # The normal equations are symmetric, so only the upper triangle is computed.
    upper_triangle = f"""transform(design, (regressor, i) -> transform(concat(design, array(goal)), (partner, j) ->
        CASE WHEN j > i THEN {dot_product} WHEN j = i THEN {diagonal} END))"""
    full_matrix = "transform(half, (sums, i) -> transform(sums, (entry, j) -> IF(j < i, half[j][i], entry)))"
    normal_equations = let(
        "rows",
        "slice(sequence(0, size(goal)), 1, size(goal))",
        let("half", upper_triangle, full_matrix),
    )
    solution = solve_linear_system(
        normal_equations, "transform(design, (regressor, i) -> i)"
    )
    return (
        f"zip_with(array({columns}), array({target}), (design, goal) -> {solution})[0]"
    )


def forecast_autoregression(
    history: str, inputs: str, lag_weights: Mapping[int, str]
) -> str:
    """Forecast an autoregressive process recursively.

    Each new value is the next element of ``inputs`` plus the lagged values weighted by
    ``lag_weights``. ``history`` holds the initial values; lags that reach before it are treated
    as zero. Only the forecast values are returned.
    """
    lag_terms = " + ".join(
        f"{weight} * coalesce(get(path, size(path) - {lag}), 0)"
        for lag, weight in lag_weights.items()
    )
    return f"""aggregate(
        {inputs},
        CAST({history} AS ARRAY<DOUBLE>),
        (path, given) -> concat(path, array(given + {lag_terms})),
        path -> slice(path, size({history}) + 1, size(path)))"""


def forecast_variance_ratios(steps: int, lag_weights: Mapping[int, str]) -> str:
    """Compute an autoregression's forecast variance at each step, relative to the one-step-ahead variance."""
    impulse_response = forecast_autoregression(
        "array()", f"concat(array(1D), array_repeat(0D, {steps - 1}))", lag_weights
    )
    return forecast_autoregression(
        "array()", f"transform({impulse_response}, echo -> echo * echo)", {1: "1"}
    )


def tail(values: str, count: int) -> str:
    """Return the last ``count`` elements, or the whole array if it is shorter."""
    return f"slice({values}, greatest(1, size({values}) - {count - 1}), {count})"


def solve_linear_system(augmented_matrix: str, pivots: str) -> str:
    """Solve by Gauss-Jordan elimination, which unlike Cramer's rule stays accurate for nearly collinear columns."""
    return f"""aggregate(
        {pivots},
        CAST({augmented_matrix} AS ARRAY<ARRAY<DOUBLE>>),
        (matrix, p) -> transform(matrix, (equation, i) -> zip_with(equation, matrix[p], (entry, pivot_entry) ->
            IF(i = p, 0, entry) + IF(i = p, 1, -equation[p]) * coalesce(try_divide(pivot_entry, matrix[p][p]), 0))),
        matrix -> transform(matrix, equation -> element_at(equation, -1)))"""


def _sum_of_squares(values: str) -> str:
    return total(values, "value * value")
