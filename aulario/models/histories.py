"""Yearly school and peer group shares, used as input to the enrolment models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    avg,
    col,
    get,
    shiftright,
    size,
    sort_array,
    when,
)

from aulario.functions.shares import participation_ratio
from aulario.functions.text import ascii_upper
from aulario.operators.joins import lookup_join
from aulario.registry.lookups import school_attributes
from aulario.schemas import SCHOOL_YEAR_KEY
from aulario.sources.scratch import materialize

PEER_GROUP_KEY = ("school_year", "region", "school_type")


def clamp_share(share: Column) -> Column:
    """Clamp a share to [0, 1], preserving nulls."""
    return when(share > 1, 1.0).when(share < 0, 0.0).otherwise(share)


def yearly_shares(observations: DataFrame, schools: DataFrame) -> DataFrame:
    """Aggregate by school and year, so that a window over a school has one row per year.

    ``share`` is the ratio of the year's summed counts, ``students`` is the mean across its rows,
    and ``peer_share`` is the mean share of schools with the same year, region and type.
    """
    per_year = observations.groupBy(*SCHOOL_YEAR_KEY).agg(
        participation_ratio(F.sum("irc_students"), F.sum("students")).alias("share"),
        avg("students").alias("students"),
    )
    attributes = school_attributes(
        schools.withColumn("school_type", ascii_upper("school_type")),
        ["region", "school_type"],
    )
    enriched = materialize(per_year.join(attributes, list(SCHOOL_YEAR_KEY), "left"))
    peer_shares = enriched.groupBy(*PEER_GROUP_KEY).agg(
        avg(clamp_share(col("share"))).alias("peer_share")
    )
    return lookup_join(enriched, peer_shares, PEER_GROUP_KEY, nulls_match=True)


def array_median(values: Column) -> Column:
    """Return the median of a short array's non-null values, or null if there are none."""
    ordered = sort_array(array_compact(values))
    last_idx = size(ordered) - 1
    return (
        get(ordered, shiftright(last_idx, 1))
        + get(ordered, shiftright(last_idx + 1, 1))
    ) / 2
