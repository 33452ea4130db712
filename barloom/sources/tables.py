"""Read and write tables of bars, features and metrics as Parquet or CSV with a header row."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from barloom.schema import DOWNLOAD_COLUMNS, RESUME_POINT, TABLE_SCHEMAS
from barloom.sources.csv_files import CSV_SUFFIX_PATTERN, read_csv, write_csv
from barloom.sources.folders import Folder
from barloom.sources.keyed_table import KeyedTable
from barloom.sources.parquet import TABLE_COMPRESSION, save_parquet

FORMATS = ("parquet", "csv")


def table_path(folder: str, name: str) -> str:
    """Return the path of a standard table within a data folder."""
    return f"{folder}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Load a standard table from a data folder with its declared schema and any upserts applied."""
    return KeyedTable.open(spark, table_path(folder, name)).read(TABLE_SCHEMAS[name])


def detect_format(spark: SparkSession, path: str) -> str | None:
    """Return the format of the first CSV or Parquet file, or None. The path must exist."""
    for name in Folder(spark, path).require().data_files():
        if re.search(CSV_SUFFIX_PATTERN, name):
            return "csv"
        if name.lower().endswith(".parquet"):
            return "parquet"
    return None


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet or CSV table with any upserts applied. Raise if the path is missing."""
    if detect_format(spark, path) == "csv":
        return read_csv(spark, path)
    return KeyedTable.open(spark, path).read()


def read_bars(spark: SparkSession, path: str, symbol: str | None = None) -> DataFrame:
    """Read a table of cleaned bars or features. A missing or unparseable timestamp is an error.

    CSV files may also use the download header (`Date,Open,...`). If given, `symbol` filters the
    table, or is added as a literal column when the table has no symbol column.
    """
    if detect_format(spark, path) == "csv":
        bars = read_csv(spark, path, {**DOWNLOAD_COLUMNS, "Date": "ts"}, filled=["ts"])
    else:
        bars = KeyedTable.open(spark, path).read().drop(RESUME_POINT)
    if symbol is None:
        return bars
    if "symbol" in bars.columns:
        return bars.filter(col("symbol") == symbol)
    return bars.select(lit(symbol).alias("symbol"), "*")


def write_table(df: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Write `df` to `path`, overwriting any existing table, and return it read back from storage.

    Raise if the destination contains unrelated data or any of the input files of `df`.
    """
    if file_format not in FORMATS:
        raise ValueError(
            f"format must be one of {', '.join(FORMATS)}, not {file_format!r}"
        )
    destination = Folder(df.sparkSession, path)
    if destination.exists():
        destination.require_replaceable("part-")
        destination.require_unread(df)
    if file_format == "csv":
        return write_csv(df, path)
    save_parquet(df, path, "overwrite", compression=TABLE_COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)
