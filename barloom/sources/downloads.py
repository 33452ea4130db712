"""Read downloaded CSV files with per-file headers into a single table of raw rows.

Cleaning needs per-file headers and line numbers, and Spark's CSV reader supports neither.
Files are therefore read as text, and each line is parsed against its own file's header.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    array_remove,
    bool_and,
    coalesce,
    col,
    explode,
    get,
    greatest,
    lit,
    min_by,
    nullif,
    posexplode,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    url_decode,
    when,
)

from barloom.functions.text import parse_number, split_csv_fields, unquote
from barloom.plans import measures
from barloom.plans.scratch import materialize
from barloom.plans.series import Series
from barloom.schema import (
    BAR_VALUES,
    DOWNLOAD_COLUMNS,
    REQUIRED_HEADERS,
    require_columns,
)
from barloom.sources.csv_files import CSV_SUFFIX_PATTERN, CSV_GLOB, get_numbered_lines
from barloom.sources.folders import Folder, list_input_files, strip_scheme
from barloom.sources.tables import detect_format, read_table

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
# More distinct extra column names than this is assumed to indicate malformed headers.
_MAX_EXTRA_COLUMNS = 1000


@dataclass(frozen=True)
class Downloads:
    """Metadata and contents of a set of downloaded files.

    Attributes:
        files: One row per file, with its validation status, missing and found columns, and line
            count.
        lines: One row per data line of an accepted file, with its position, text and file header.
    """

    files: DataFrame
    lines: DataFrame

    @classmethod
    def read(
        cls, spark: SparkSession, path: str, symbol: str | None = None
    ) -> Downloads:
        """Read a folder of CSV files or a table of file contents. Raise if the path is missing."""
        if detect_format(spark, path) == "parquet":
            return cls.from_table(read_table(spark, path))
        return cls.from_folder(spark, path, symbol)

    @classmethod
    def from_table(cls, raw_files: DataFrame) -> Downloads:
        """Parse a table with `file_id`, `symbol` and `body` columns, without a shuffle."""
        require_columns(raw_files, ("file_id", "symbol", "body"))
        text = regexp_replace(coalesce("body", lit("")), f"^{_BYTE_ORDER_MARK}", "")
        lines = array_remove(split(replace(text, lit("\r\n"), lit("\n")), "\n"), "")
        files = raw_files.select("file_id", "symbol", lines.alias("lines")).withColumns(
            {
                "header": get("lines", 0),
                "data_lines": greatest(size("lines") - 1, lit(0)),
            }
        )
        files = _validate_headers(files)
        data_lines = posexplode(
            when(col("accepted"), F.slice("lines", 2, "data_lines"))
        )
        lines = files.select(
            "file_id",
            "symbol",
            "names",
            "positions",
            data_lines.alias("row_no", "line"),
        )
        return cls(_select_file_metadata(files), lines)

    @classmethod
    def from_folder(
        cls, spark: SparkSession, path: str, symbol: str | None = None
    ) -> Downloads:
        """Parse plain or compressed CSV files under a folder, splitting large files across tasks.

        Arrival order is the natural sort order of the paths. A file's symbol comes from `symbol`,
        falling back to its `symbol=...` partition folder, then its name without the extension.
        Spark cannot read files whose names start with a dot or an underscore, so they are rejected
        as `hidden`. Folders with such names are treated as working directories and skipped.
        """
        reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter=CSV_GLOB)
        text_df = reader.text(path, lineSep="\n")
        listing = _list_files(
            text_df, Folder(spark, path).hidden_files(CSV_GLOB), symbol
        )
        lines = materialize(
            get_numbered_lines(text_df).withColumn("path", strip_scheme("path")),
            "lines",
        )
        headers = lines.groupBy("path").agg(
            min_by("line", "position").alias("header"),
            (F.count("*") - 1).alias("data_lines"),
        )
        files = _validate_headers(
            listing.join(headers, "path", "left").fillna({"data_lines": 0})
        )
        data_lines = (
            Series.of(lines, ["path"], "position")
            .accumulate(before={"lines_before": measures.count()})
            .join(
                files.filter("accepted").select(
                    "path", "file_id", "symbol", "names", "positions"
                )
            )
            .rows.filter("lines_before > 0")
            .withColumn("row_no", col("lines_before") - 1)
        )
        return cls(_select_file_metadata(files, "path", "hidden"), data_lines)

    @property
    def rows(self) -> DataFrame:
        """One row per data line, with its position, raw date string and parsed numeric values."""
        return self.rows_with({})

    @property
    def refused(self) -> DataFrame:
        """Files rejected because they are unreadable or missing a required column."""
        return self.files.filter("not accepted").drop("accepted")

    def extra_columns(self, reserved: Iterable[str] = ()) -> dict[str, str]:
        """Map each non-standard header name to a unique column name.

        Spark column names are case-insensitive, so a name that collides with an existing or
        `reserved` name, ignoring case, gets a numeric suffix such as `ret (2)`.
        """
        extra_name = explode(array_except("names", lit(list(DOWNLOAD_COLUMNS))))
        names = (
            self.lines.filter("row_no = 0")
            .select(extra_name)
            .distinct()
            .limit(_MAX_EXTRA_COLUMNS + 1)
        )
        names = sorted(names.toArrow()[0].to_pylist())
        if len(names) > _MAX_EXTRA_COLUMNS:
            raise ValueError(
                f"the files have more than {_MAX_EXTRA_COLUMNS} different columns"
            )
        used_names = {name.lower() for name in ("", *self.rows.columns, *reserved)}
        columns = {}
        for name in names:
            candidates = (
                f"{name} ({suffix})" if suffix > 1 else name for suffix in count(1)
            )
            columns[name] = next(
                alias for alias in candidates if alias.lower() not in used_names
            )
            used_names.add(columns[name].lower())
        return columns

    def rows_with(self, extra_columns: Mapping[str, str]) -> DataFrame:
        """Return `rows` with extra string columns, using null for empty or missing values."""

        def get_field(position: Column) -> Column:
            return get("fields", position.cast("int"))

        def parse_string(value: Column) -> Column:
            return nullif(unquote(value), lit(""))

        standard_cols = {
            name: get_field(col("positions")[i])
            for i, name in enumerate(DOWNLOAD_COLUMNS.values())
        }
        return (
            self.lines.withColumn("fields", split_csv_fields(col("line")))
            .withColumns(standard_cols)
            .withColumns({name: unquote(col(name)) for name in BAR_VALUES})
            .select(
                *("file_id", col("row_no").cast("bigint"), "symbol"),
                parse_string(col("date_text")).alias("date_text"),
                *(parse_number(col(name)).alias(name) for name in BAR_VALUES),
                *(
                    parse_string(get_field(array_position("names", header) - 1)).alias(
                        name
                    )
                    for header, name in extra_columns.items()
                ),
            )
        )


def with_arrival_order(df: DataFrame) -> DataFrame:
    """Add the `seq` sort key used by cleaning, which orders rows by file and then by line."""
    return df.withColumn("seq", struct("file_id", "row_no")).drop("row_no")


def _validate_headers(files: DataFrame) -> DataFrame:
    names = coalesce(transform(split_csv_fields(col("header")), unquote), array())
    missing = array_except(lit(list(REQUIRED_HEADERS)), "names")
    positions = [
        array_position("names", name).cast("int") - 1 for name in DOWNLOAD_COLUMNS
    ]
    return files.withColumn("names", names).withColumns(
        {
            "missing": missing,
            "accepted": size(missing) == 0,
            "positions": array(*positions),
        }
    )


def _select_file_metadata(files: DataFrame, *extra_cols: str) -> DataFrame:
    return files.select(
        "file_id",
        "symbol",
        "accepted",
        array_join("missing", ",").alias("missing"),
        array_join("names", ",").alias("found"),
        col("data_lines").cast("bigint"),
        *extra_cols,
    )


def _list_files(
    text_df: DataFrame, hidden_paths: list[str], symbol: str | None
) -> DataFrame:
    """Return each file's `path`, `file_id`, `symbol` and `hidden` flag."""
    hidden_files = text_df.sparkSession.createDataFrame(
        [(path, True) for path in hidden_paths], "path string, hidden boolean"
    )
    files = (
        list_input_files(text_df).withColumn("hidden", lit(False)).union(hidden_files)
    )
    files = files.groupBy(strip_scheme("path").alias("path")).agg(
        bool_and("hidden").alias("hidden")
    )

    path = _percent_decode(col("path"))
    partition_regex = "/symbol=([^/]*)/"
    filename_regex = f"([^/]*){CSV_SUFFIX_PATTERN}"
    path_symbol = when(
        path.rlike(partition_regex), regexp_extract(path, partition_regex, 1)
    )
    path_symbol = _percent_decode(
        path_symbol.otherwise(regexp_extract(path, filename_regex, 1))
    )
    natural_sort_key = regexp_replace(
        regexp_replace("path", r"\d+", "0" * 20 + "$0"), r"0*(\d{20})", "$1"
    )
    files = files.withColumns(
        {
            "symbol": lit(symbol) if symbol else path_symbol,
            "listing": lit(0),
            "arrival": struct(natural_sort_key, "path"),
        }
    )
    numbered = Series.of(materialize(files, "files"), ["listing"], "arrival").numbered(
        "number", "all"
    )
    return numbered.rows.select(
        "path", (col("number") - 1).alias("file_id"), "symbol", "hidden"
    )


def _percent_decode(text: Column) -> Column:
    escaped = regexp_replace(
        replace(text, lit("+"), lit("%2B")), r"%(?!\p{XDigit}{2})", "%25"
    )
    return url_decode(escaped)
