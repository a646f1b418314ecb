"""Small helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def quoted_col(name: str) -> Column:
    """The column of exactly this name, even if it holds a dot or a backtick."""
    return col(f"`{name.replace('`', '``')}`")


def to_aliased_columns(**formulas: str) -> list[Column]:
    """Turn SQL formulas into aliased columns, for ``select`` or ``agg``."""
    return [expr(f"{formula} AS {name}") for name, formula in formulas.items()]


def struct_expr(**fields: str) -> str:
    """A SQL formula for a struct with these fields."""
    entries = (f"'{name}', {formula}" for name, formula in fields.items())
    return f"named_struct({', '.join(entries)})"


def double(value: float) -> str:
    """A SQL literal that is read as exactly this double rather than as a decimal."""
    return f"{float(value)!r}D"
