"""Audit reports for the cleaning pipeline: rejected rows, filled prices and their counts.

The functions take the raw rows and the result of `cleaning.fill_gaps` as needed, so a job that
both cleans and audits only has to measure and slice its input once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from barloom.functions.text import column_named, parse_time
from barloom.operators.cleaning import (
    RECEIVED,
    drop_reason,
    missing_count,
    missing_count_before_fill,
    normalize_numbers,
    filter_valid_bars,
)
from barloom.plans import measures
from barloom.plans.series import Series
from barloom.plans.slicing import SliceLayout
from barloom.schema import OHLCV, PRICES

AUDIT_COUNTS = (
    "rows_in",
    "bad_dates",
    "duplicates",
    "missing_cells",
    "filled_cells",
    "incomplete",
    "inverted",
    "rows_out",
)


def cleaning_audit(raw: DataFrame, filled: Series) -> DataFrame:
    """Count the issues each cleaning step found per series, among rows that passed earlier steps.

    `rows_in` is the sum of `bad_dates`, `duplicates`, `incomplete`, `inverted` and `rows_out`.
    """
    keys, reason = filled.keys, drop_reason()
    input_counts = raw.groupBy(*keys).agg(
        count("*").alias("rows_in"),
        count_if(parse_time("date_text").isNull()).alias("bad_dates"),
    )
    missing_cells = missing_count_before_fill(*OHLCV)
    validation_counts = filled.rows.groupBy(*keys).agg(
        count("*").alias("first_arrivals"),
        F.sum(missing_cells).alias("missing_cells"),
        F.sum(missing_cells - missing_count(*map(col, PRICES))).alias("filled_cells"),
        count_if(reason == "incomplete").alias("incomplete"),
        count_if(reason == "inverted").alias("inverted"),
        count_if(reason.isNull()).alias("rows_out"),
    )
    return (
        input_counts.join(validation_counts, keys, "left")
        .fillna(0, validation_counts.columns[len(keys) :])
        .withColumn("duplicates", expr("rows_in - bad_dates - first_arrivals"))
        .select(*keys, *AUDIT_COUNTS)
    )


def cleaning_summary(raw: DataFrame, filled: Series) -> DataFrame:
    """Return each series' row counts before and after cleaning, null flag and time range."""
    keys = filled.keys
    clean_df = filter_valid_bars(filled).frame().drop("seq", "date_text", RECEIVED)
    raw_counts = raw.groupBy(*keys).agg(count("*").alias("rows_before"))
    clean_stats = clean_df.groupBy(*keys).agg(
        count("*").alias("rows_after"),
        bool_or(missing_count(*map(column_named, clean_df.columns)) > 0).alias(
            "any_null"
        ),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return raw_counts.join(clean_stats, keys, "left").fillna(
        {"rows_after": 0, "any_null": False}
    )


def rejected_rows(raw: DataFrame, filled: Series) -> DataFrame:
    """Return each rejected raw row with all its original values and a rejection `reason`.

    Duplicates also get `first_seq`, the `seq` of the retained row, and `conflicting`, which is
    true if the two rows' original values differ.
    """
    bar_keys = [*filled.keys, "ts"]
    parsed_df = normalize_numbers(raw.withColumn("_row", struct("*"))).select(
        *filled.keys,
        parse_time("date_text").alias("ts"),
        "seq",
        struct(*OHLCV).alias("_values"),
        "_row",
    )
    deduplicated_df = filled.rows.select(
        *bar_keys,
        col("seq").alias("_first_seq"),
        RECEIVED,
        drop_reason().alias("_verdict"),
    )
    valid_date_df = parsed_df.filter(isnotnull("ts"))
    # Only a long series can have enough duplicates of one timestamp to need slicing.
    layout = (
        SliceLayout.measure(valid_date_df, bar_keys)
        if filled.layout.slice_rows
        else SliceLayout(tuple(bar_keys))
    )
    is_duplicate = col("seq") != col("_first_seq")
    classified_df = (
        Series.laid_out(valid_date_df, layout, "seq")
        .join(deduplicated_df)
        .rows.select(
            "_row.*",
            when(is_duplicate, "duplicate").otherwise(col("_verdict")).alias("reason"),
            when(is_duplicate, col("_first_seq")).alias("first_seq"),
            when(is_duplicate, col("_values") != col(RECEIVED)).alias("conflicting"),
        )
    )
    bad_date_df = parsed_df.filter(isnull("ts")).select(
        "_row.*", lit("bad_date").alias("reason")
    )
    return classified_df.filter(isnotnull("reason")).unionByName(
        bad_date_df, allowMissingColumns=True
    )


def fill_provenance(filled: Series) -> DataFrame:
    """Return one row per forward-filled price in a clean bar, identifying its source row."""
    row_metadata = struct("seq", "ts", drop_reason().isNotNull().alias("dropped"))
    has_original = {name: col(RECEIVED)[name].isNotNull() for name in PRICES}
    fill_sources = {
        f"_{name}_donor": measures.last_non_null(when(has_original[name], row_metadata))
        for name in PRICES
    }
    provenance_structs = [
        struct(
            lit(name).alias("column_name"),
            col(name).alias("filled_value"),
            when(~has_original[name], col(source_column)).alias("donor"),
        )
        for name, source_column in zip(PRICES, fill_sources)
    ]
    return (
        filter_valid_bars(filled.accumulate(so_far=fill_sources))
        .rows.filter(missing_count_before_fill(*PRICES) > 0)
        .select(*filled.keys, "ts", inline(array(*provenance_structs)))
        .filter(isnotnull("donor"))
        .withColumns(
            {
                "donor_seq": col("donor.seq"),
                "donor_ts": col("donor.ts"),
                "from_future": col("donor.ts") > col("ts"),
                "donor_dropped": col("donor.dropped"),
            }
        )
        .drop("donor")
    )
