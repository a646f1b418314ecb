"""Reference data for the energy feed: source names, their numeric codes and their column mappings."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import create_map, lit, try_element_at

from gridweek.functions.columns import ColumnOrName, as_column

MIX = "mix"
PRODUCTION_SOURCES = ("sun", "land-wind", "sea-wind")
ALL_SOURCES = (MIX, *PRODUCTION_SOURCES)

# Codes that identify a reading in the feed.
TYPE_CODES = {"land-wind": 1, "sun": 2, "sea-wind": 17, "mix": 27}
FORECAST, MEASURED = 1, 2
QUARTER_HOURLY, HOURLY = 4, 5
UTC_TIMEZONE_CODE = 0
PROVIDING_ACTIVITY_CODE = 1

# For each source, maps its wide-table columns to the reading fields that populate them.
WIDE_COLUMNS = {
    "mix": {"total_volume": "volume", "emissionfactor": "emissionfactor"},
    "sun": {"volume_sun": "volume"},
    "land-wind": {"volume_land_wind": "volume"},
    "sea-wind": {"volume_sea_wind": "volume"},
}


def get_type_codes(sources: Iterable[str]) -> list[int]:
    """Return the type codes of ``sources``. An unknown name raises ``ValueError`` rather than matching nothing."""
    sources = list(sources)
    unknown = [source for source in sources if source not in TYPE_CODES]
    if unknown:
        raise ValueError(f"Unknown sources {unknown}; choose from {list(ALL_SOURCES)}")
    return [TYPE_CODES[source] for source in sources]


def type_code(source: ColumnOrName) -> Column:
    """Map a source name to its type code, or null if unknown."""
    return _map_lookup(source, TYPE_CODES)


def source_name(code: ColumnOrName) -> Column:
    """Map a type code to its source name, or null if unknown."""
    return _map_lookup(code, {number: name for name, number in TYPE_CODES.items()})


def _map_lookup(key: ColumnOrName, mapping: Mapping) -> Column:
    map_col = create_map(*(lit(item) for entry in mapping.items() for item in entry))
    return try_element_at(map_col, as_column(key))
