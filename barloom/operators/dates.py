"""Normalize non-ISO dates in raw rows so the cleaning pipeline can parse them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    min_by,
    when,
)

from barloom.functions.text import parse_formatted_time, parse_time
from barloom.plans.joins import LookupTable
from barloom.plans.scratch import materialize
from barloom.schema import SYMBOL, Keys

# Date layouts that can be inferred, in order of preference.
ISO = "iso"
LAYOUTS = (ISO, "MM/dd/yyyy", "dd/MM/yyyy", "MM.dd.yyyy", "dd.MM.yyyy", "yyyy/MM/dd")


def with_date_formats(raw: DataFrame, formats: Sequence[str]) -> DataFrame:
    """Convert each non-ISO `date_text` to ISO using the first matching format."""
    if not formats:
        return raw
    parsed_timestamps = (
        parse_formatted_time("date_text", pattern) for pattern in formats
    )
    return raw.withColumn(
        "date_text",
        coalesce(parse_time("date_text"), *parsed_timestamps).cast("string"),
    )


def infer_date_layouts(raw: DataFrame, keys: Keys = SYMBOL) -> DataFrame:
    """Infer each download's date `layout`, flag it if `ambiguous`, and use it to parse `ts`.

    The layout is the first one that matches the first parseable row in arrival order. It is
    ambiguous if another layout parses that row to a different timestamp. Rows that do not match
    the inferred layout get a null `ts`.
    """
    candidate_timestamps = array(*map(_parse_with_layout, LAYOUTS))
    is_parseable = coalesce(*map(_parse_with_layout, LAYOUTS)).isNotNull()
    first_parseable_df = (
        raw.filter(is_parseable)
        .groupBy(*keys)
        .agg(min_by("date_text", "seq").alias("date_text"))
    )
    layouts = first_parseable_df.select(
        *keys,
        coalesce(
            *(when(_parse_with_layout(name).isNotNull(), name) for name in LAYOUTS)
        ).alias("layout"),
        (array_min(candidate_timestamps) != array_max(candidate_timestamps)).alias(
            "ambiguous"
        ),
    )
    rows = LookupTable(materialize(layouts, "layouts"), keys).join(
        raw, "left", order="seq"
    )
    ts = coalesce(
        *(when(col("layout") == name, _parse_with_layout(name)) for name in LAYOUTS)
    )
    return rows.fillna({"ambiguous": False}).withColumn("ts", ts)


def with_inferred_dates(inferred_df: DataFrame) -> DataFrame:
    """Convert the output of `infer_date_layouts` back to raw rows with an ISO `date_text`."""
    return inferred_df.withColumn("date_text", col("ts").cast("string")).drop(
        "layout", "ambiguous", "ts"
    )


def layout_summary(inferred_df: DataFrame, keys: Keys = SYMBOL) -> DataFrame:
    """Return each download's layout, ambiguity flag, row count and `unreadable` date count."""
    counts = count("*").alias("rows"), count_if(isnull("ts")).alias("unreadable")
    return inferred_df.groupBy(*keys, "layout", "ambiguous").agg(*counts)


def _parse_with_layout(layout: str) -> Column:
    if layout == ISO:
        return parse_time("date_text")
    return coalesce(
        *(
            parse_formatted_time("date_text", layout + time_suffix)
            for time_suffix in ("", " HH:mm:ss")
        )
    )
