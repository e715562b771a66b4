"""Approximate distinct location counts using HyperLogLog sketches.

A sketch takes at most about 8 kB. It is nearly exact at low cardinality, has about 1% error at high cardinality,
and can be merged with other sketches without double-counting locations.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    least,
    lit,
    trunc,
    xxhash64,
)

from placard.sources.warehouse import Table, Warehouse
from placard.visits.rollup import filter_visit_rows

MONTHLY_SKETCHES = "monthly_location_sketches"

_LOG2_REGISTERS = 13


def _location_sketch() -> Column:
    # Hash the ID first because the sketch ignores empty strings.
    return hll_sketch_agg(xxhash64("camis"), _LOG2_REGISTERS).alias("locations")


def approx_chain_violations(inspections: DataFrame, min_rows: int = 10) -> DataFrame:
    """Estimate the number of cited locations for each trade name and code with at least ``min_rows`` rows."""
    chain_rows = inspections.filter(isnotnull("dba") & isnotnull("camis"))
    per_code = chain_rows.groupBy("dba", "violation_code").agg(
        count("*").alias("row_count"), _location_sketch()
    )
    total_locations = hll_sketch_estimate(
        hll_union_agg("locations").over(Window.partitionBy("dba"))
    )
    cited_locations = least(
        hll_sketch_estimate("locations"), "total_locations", "row_count"
    )
    return (
        per_code.withColumn("total_locations", total_locations)
        .filter(isnotnull("violation_code") & (col("row_count") >= min_rows))
        .select(
            "dba",
            "violation_code",
            "row_count",
            cited_locations.alias("cited_locations"),
            "total_locations",
        )
    )


def store_monthly_sketches(inspections: DataFrame, warehouse: Warehouse) -> Table:
    """Store the row count and a location sketch per violation code and ``month``."""
    citations = filter_visit_rows(inspections).filter(isnotnull("violation_code"))
    monthly = citations.groupBy(
        "violation_code", trunc("visit_day", "month").alias("month")
    )
    return warehouse.table(MONTHLY_SKETCHES).replace(
        monthly.agg(count("*").alias("row_count"), _location_sketch())
    )


def approx_location_rollup(monthly_sketches: DataFrame) -> DataFrame:
    """Roll up the sketches into row counts and estimated location counts per code, by month, year and ``all``."""
    year, month = F.year("month"), F.month("month")
    periods = array(
        format_string("%d-%02d", year, month), year.cast("string"), lit("all")
    )
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("violation_code", "period")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("locations")).alias("approx_locations"),
        )
    )
