"""Read and write typed tables as CSV files with a header row."""

import json
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    regexp_replace,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from barloom.functions.text import column_named, split_csv_fields, unquote
from barloom.plans.joins import LookupTable
from barloom.plans.scratch import materialize
from barloom.sources.folders import Folder

# File extensions of the compression codecs that Spark can read.
_COMPRESSIONS = ("gz", "bz2", "deflate", "lz4", "snappy", "zst")
CSV_SUFFIX_PATTERN = rf"\.[cC][sS][vV](\.({'|'.join(_COMPRESSIONS)}))?$"
CSV_GLOB = "*.[cC][sS][vV]{,." + ",.".join(_COMPRESSIONS) + "}"

_SCHEMA_FILE = "_schema.json"
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_READ_OPTIONS = {
    **_CSV_OPTIONS,
    # Reject files with a different column order; Spark would otherwise map columns by position.
    "enforceSchema": False,
    # Empty fields are always null; this stops quoted empty strings from becoming null too.
    "nullValue": "\0",
}
# Column types in external files are inferred from column names. Unknown columns remain strings.
_COLUMN_PATTERNS_BY_TYPE = {
    "timestamp_ntz": r"ts|\w+_(ts|at)",
    "date": r"\w+_date",
    "bigint": r"seq|quantity|volume|(file|request|update|trade)_id|(row|bar)_no",
    "double": (
        r"open|high|low|close|adj_close|price|ret|log_ret|bar_range|body_size|macd\w*"
        r"|bb_\w+|(sma|ema|rsi|roc|atr|adx|hist_vol|roll_\w+)_\d+"
    ),
}


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite `path` with CSV data and a schema sidecar file, then read the table back."""
    # Casting to string preserves microseconds and omits the fraction when it is zero.
    timestamp_cols = [name for name, dtype in df.dtypes if dtype == "timestamp_ntz"]
    output_df = df.withColumns(
        {name: column_named(name).cast("string") for name in timestamp_cols}
    )
    output_df.write.options(**_CSV_OPTIONS).csv(path, mode="overwrite")
    Folder(df.sparkSession, path).mark(_SCHEMA_FILE, df.schema.json())
    return _read_with_schema(df.sparkSession, path, df.schema)


def read_csv(
    spark: SparkSession,
    path: str,
    renames: dict[str, str] | None = None,
    filled: Sequence[str] = (),
) -> DataFrame:
    """Read `write_csv` output using its saved schema, or external files using their headers.

    External files may differ in their columns and column order. They are validated eagerly: a date
    or timestamp that is unparseable, or missing from a column in `filled`, raises ValueError.
    """
    sidecar = Folder(spark, path) / _SCHEMA_FILE
    if sidecar.exists():
        return _read_with_schema(
            spark, path, StructType.fromJson(json.loads(sidecar.read_text()))
        )
    return _cast_columns(
        _read_by_headers(spark, path).withColumnsRenamed(renames or {}), filled, path
    )


def get_numbered_lines(text_df: DataFrame) -> DataFrame:
    """Return the non-empty lines of text files with their `path` and a sortable `position`."""
    # Within a file split, the generated ID increases in line order.
    line_id = monotonically_increasing_id().alias("in_split")
    lines = text_df.select(
        col("_metadata.file_path").alias("path"),
        struct("_metadata.file_block_start", line_id).alias("position"),
        regexp_replace("value", r"\r\z", "").alias("line"),
    )
    return lines.filter("line != ''")


def _read_with_schema(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).options(**_READ_OPTIONS).csv(path, mode="FAILFAST")


def _read_by_headers(spark: SparkSession, path: str) -> DataFrame:
    """Read all fields as strings, using Spark's CSV reader if all files have the same header."""
    text_df = spark.read.text(path, pathGlobFilter=CSV_GLOB)
    headers = (
        get_numbered_lines(text_df)
        .groupBy("path")
        .agg(min_by("line", "position").alias("header"))
    )
    names = transform(split_csv_fields(col("header")), unquote)
    headers = materialize(headers.withColumn("names", names), "headers")
    layouts = sorted(headers.select("names").distinct().toArrow()["names"].to_pylist())
    if len(layouts) <= 1:
        return spark.read.options(**_READ_OPTIONS).csv(path, pathGlobFilter=CSV_GLOB)

    partition_cols = text_df.drop("value").columns
    lines = text_df.select("*", col("_metadata.file_path").alias("path"))
    data_lines = (
        LookupTable(headers, ["path"])
        .join(lines, order="value")
        .filter("value not in ('', header)")
    )

    def get_field(name: str) -> Column:
        value = get("fields", array_position("names", name).cast("int") - 1)
        return unquote(nullif(value, lit(""))).alias(name)

    columns = dict.fromkeys(
        name for names in layouts for name in names if name not in partition_cols
    )
    data_lines = data_lines.withColumn("fields", split_csv_fields(col("value")))
    return data_lines.select(*map(get_field, columns), *partition_cols)


def _cast_columns(df: DataFrame, filled: Sequence[str], path: str) -> DataFrame:
    dtypes = {
        name: dtype
        for dtype, pattern in _COLUMN_PATTERNS_BY_TYPE.items()
        for name in df.columns
        if re.fullmatch(pattern, name)
    }

    def find_invalid_value(name: str) -> Column:
        value = coalesce(name, lit("")) if name in filled else col(name)
        return F.min(when(value.try_cast(dtypes[name]).isNull(), value)).alias(name)

    check_cols = [
        n
        for n, dtype in dtypes.items()
        if n == "volume" or dtype in ("timestamp_ntz", "date")
    ]
    invalid_values = (
        df.agg(*map(find_invalid_value, check_cols)).first().asDict()
        if check_cols
        else {}
    )
    if invalid_values.pop("volume", None) is not None:
        dtypes["volume"] = "double"
    for name, value in invalid_values.items():
        if value is not None:
            raise ValueError(
                f"{path}: cannot read {value!r} in column {name} as a time"
            )
    return df.withColumns(
        {name: col(name).try_cast(dtype) for name, dtype in dtypes.items()}
    )
