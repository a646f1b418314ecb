"""Known-in-advance covariates, defined once for both training and prediction."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gridweek.functions.clock import is_weekend


def with_covariates(hourly_df: DataFrame) -> DataFrame:
    """Add ``weekend``, ``volume_wind`` and ``volume_green``.

    Null volumes propagate to the totals. Treating them as zero would make missing data look like
    an hour with no wind or solar production.
    """
    wind_volume = col("volume_land_wind") + col("volume_sea_wind")
    return hourly_df.withColumns(
        {
            "weekend": is_weekend("time"),
            "volume_wind": wind_volume,
            "volume_green": col("volume_sun") + wind_volume,
        }
    )
