"""Exact nearest-neighbor join of locations to sites, with no distance limit and no cross join.

Sites are indexed in a hierarchical 3D grid, so the poles and the antimeridian need no special handling. Each
location descends the grid through joins on the box ID. At each level, a box is pruned if its minimum distance
exceeds another box's maximum distance. A location is thus compared with only a few dozen boxes per level, and
finally with the sites in the remaining boxes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    coalesce,
    col,
    explode,
    expr,
    lit,
    min_by,
    sqrt,
    struct,
)

from gridweek.functions.columns import to_aliased_columns
from gridweek.operators.sizing import broadcast_if_small
from gridweek.storage.workspace import stage

EARTH_RADIUS_KM = 6371
LOCATION_COLUMNS = ("latitude", "longitude")

_AXES = "xyz"
# Each level divides the box side length by four, down to 12 metres. A box ID uses 20 bits per coordinate.
_LEVELS, _BITS = 10, 20
_SMALL_COUNT_THRESHOLD = 32
_MAX_BROADCAST_BOXES = 250_000


def has_valid_location() -> Column:
    """Return true for rows whose ``latitude`` and ``longitude`` are non-null and within range."""
    return coalesce((F.abs("latitude") <= 90) & (F.abs("longitude") <= 180), lit(False))


def find_nearest_sites(
    locations_df: DataFrame,
    sites_df: DataFrame,
    keys: Sequence[str] = (),
    tie_km: float = 1e-6,
) -> DataFrame:
    """Return each distinct valid location with its ``keys``, its nearest ``site`` as a struct, and ``distance_km``.

    A location only matches sites with valid coordinates and the same join keys, and is dropped if there are none.
    Great-circle distances within ``tie_km`` of the minimum are ties, broken by lowest latitude, then longitude.
    """
    location_window = Window.partitionBy(*keys, *LOCATION_COLUMNS)
    sites_df = _with_cartesian_coords(
        sites_df.select(*keys, *LOCATION_COLUMNS, struct("*").alias("site"))
    )
    sites_df = stage(
        sites_df.selectExpr(
            *keys,
            "site",
            *(f"{axis} AS site_{axis}" for axis in _AXES),
            _cell_code_expr(),
        ),
        "sites",
    )
    boxes_df = stage(_build_bounding_boxes(sites_df, keys), "boxes")
    level_counts, n_sites = _select_search_levels(boxes_df)

    parent_level = min(level_counts)
    root_boxes = [
        box
        for (box,) in boxes_df.where(col("level") == parent_level)
        .select("box")
        .distinct()
        .collect()
    ]
    candidates_df = _with_cartesian_coords(
        locations_df.select(*keys, *LOCATION_COLUMNS).distinct()
    )
    candidates_df = candidates_df.withColumn(
        "parent", explode(lit(root_boxes).cast("array<bigint>"))
    )
    for level, n_boxes in level_counts.items():
        children_df = boxes_df.where(col("level") == level).withColumn(
            "parent", expr(f"box & {_level_mask(parent_level)}")
        )
        joined_df = candidates_df.join(
            broadcast_if_small(children_df, n_boxes, _MAX_BROADCAST_BOXES),
            [*keys, "parent"],
        )
        # Chord lengths differ by less than their arc lengths, so this tolerance retains all potential ties.
        upper_bound = (
            F.min(_euclidean_norm("greatest(@ - low_@, high_@ - @)")).over(
                location_window
            )
            + 2 * tie_km / EARTH_RADIUS_KM
        )
        joined_df = joined_df.withColumn(
            "may_hold_it",
            _euclidean_norm("greatest(low_@ - @, @ - high_@, 0)")
            <= upper_bound + 1e-15,
        )
        candidates_df, parent_level = (
            joined_df.where("may_hold_it").selectExpr(
                *keys, *LOCATION_COLUMNS, *_AXES, "box AS parent"
            ),
            level,
        )

    children_df = sites_df.withColumn(
        "parent", expr(f"code & {_level_mask(parent_level)}")
    )
    joined_df = candidates_df.join(
        broadcast_if_small(children_df, n_sites, _MAX_BROADCAST_BOXES),
        [*keys, "parent"],
    )
    # Unlike the haversine formula, this is as accurate for antipodal points as for nearby ones.
    joined_df = joined_df.withColumn(
        "distance_km",
        2
        * EARTH_RADIUS_KM
        * atan2(_euclidean_norm("@ - site_@"), _euclidean_norm("@ + site_@")),
    )
    tied_df = joined_df.withColumn(
        "least", F.min("distance_km").over(location_window)
    ).where(f"distance_km <= least + {tie_km}")
    nearest_site = min_by(
        struct("site", "distance_km"), struct("site.latitude", "site.longitude")
    )
    return (
        tied_df.groupBy(*keys, *LOCATION_COLUMNS)
        .agg(nearest_site.alias("winner"))
        .select(*keys, *LOCATION_COLUMNS, "winner.*")
    )


def _with_cartesian_coords(df: DataFrame) -> DataFrame:
    """Filter to valid locations and add their Cartesian coordinates on the unit sphere."""
    lat_rad = "radians(latitude)"
    lon_rad = "radians(longitude)"
    coords = to_aliased_columns(
        x=f"cos({lat_rad}) * cos({lon_rad})",
        y=f"cos({lat_rad}) * sin({lon_rad})",
        z=f"sin({lat_rad})",
    )
    return df.where(has_valid_location()).select("*", *coords)


def _build_bounding_boxes(sites_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the minimum bounding box of the sites in each non-empty grid cell, at every level."""
    masks = ", ".join(
        f"{level}, code & {_level_mask(level)}" for level in range(1, _LEVELS + 1)
    )
    bounds = {
        f"{bound}_{axis}": f"{agg_func}(site_{axis})"
        for axis in _AXES
        for bound, agg_func in (("low", "min"), ("high", "max"))
    }
    site_boxes_df = sites_df.selectExpr("*", f"explode(map({masks})) AS (level, box)")
    return site_boxes_df.groupBy(*keys, "level", "box").agg(
        *to_aliased_columns(n_sites="count(*)", **bounds)
    )


def _select_search_levels(boxes_df: DataFrame) -> tuple[dict[int, int], int]:
    """Return the row count of each level to search, and the total number of sites.

    The search starts at the finest level with few boxes (at most 64) and ends at the first with few sites per box.
    """
    aggregates = to_aliased_columns(
        n_rows="count(*)",
        n_boxes="count(DISTINCT box)",
        n_sites="sum(n_sites)",
        fullest="max(n_sites)",
    )
    level_stats = sorted(boxes_df.groupBy("level").agg(*aggregates).collect())
    if not level_stats:
        return {1: 0}, 0
    first_level = max(
        (row.level for row in level_stats if row.n_boxes <= _SMALL_COUNT_THRESHOLD),
        default=1,
    )
    last_level = min(
        (
            row.level
            for row in level_stats
            if row.level >= first_level and row.fullest <= _SMALL_COUNT_THRESHOLD
        ),
        default=_LEVELS,
    )
    return {
        row.level: row.n_rows
        for row in level_stats
        if first_level <= row.level <= last_level
    }, level_stats[0].n_sites


def _cell_code_expr() -> str:
    cells = (
        f"least(floor(({axis} + 1) * {1 << _BITS - 1}), {(1 << _BITS) - 1})"
        for axis in _AXES
    )
    return (
        " | ".join(
            f"shiftleft({cell}, {_BITS * index})" for index, cell in enumerate(cells)
        )
        + " AS code"
    )


def _level_mask(level: int) -> int:
    """Return the bitmask that extracts the box ID at this level from a cell code."""
    axis_mask = (1 << _BITS) - (1 << _BITS - 2 * level)
    return sum(axis_mask << _BITS * index for index in range(len(_AXES)))


def _euclidean_norm(component_template: str) -> Column:
    """Return the norm of a vector whose components are given by a SQL template, with ``@`` as the axis placeholder."""
    return sqrt(
        expr(
            " + ".join(
                f"pow({component_template.replace('@', axis)}, 2)" for axis in _AXES
            )
        )
    )
