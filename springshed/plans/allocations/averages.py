"""Average allocations over the permitted years."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from springshed.plans import records
from springshed.sources.reader import Source, SourceLike, open_source

# Join key from an allocation to a station's use, and the use code hierarchy from coarse to fine.
WITHDRAWAL_KEY = ("site_id", "proj_wtr_srce_id", "stn_id")
USE_CODE_COLUMNS = (
    "use_lvl_1_tp_cd",
    "use_lvl_2_tp_cd",
    "use_lvl_3_tp_cd",
    "use_lvl_4_tp_cd",
)


def average_allocations(source: Source) -> DataFrame:
    """Return the allocation count (``amounts``) and mean in whole gallons, per withdrawal and use."""
    return (
        source.table("allocations")
        .groupBy(*WITHDRAWAL_KEY, *USE_CODE_COLUMNS)
        .agg(
            F.count("alloc_qty").alias("amounts"),
            F.round(F.avg("alloc_qty")).cast("bigint").alias("station_allocation_gpd"),
        )
    )


def station_allocation_averages(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute the average allocation per site, water source, station and water use."""
    source = open_source(spark, source)
    averages = records.with_labels(
        source, average_allocations(source), water_use_level_1=USE_CODE_COLUMNS[0]
    )
    return averages.select(
        *WITHDRAWAL_KEY,
        *USE_CODE_COLUMNS,
        "water_use_level_1",
        "amounts",
        "station_allocation_gpd"
    )
