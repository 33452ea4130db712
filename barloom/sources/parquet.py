"""Shared writer for all Parquet output in this library."""

from pyspark.sql import DataFrame

# Snappy only compresses repeated byte sequences, which are rare in price and feature data.
TABLE_COMPRESSION = "zstd"


def save_parquet(
    df: DataFrame,
    path: str,
    mode: str = "error",
    partition_by: str | None = None,
    compression: str | None = None,
) -> None:
    """Write Parquet with dictionary encoding disabled for double columns.

    Doubles rarely repeat, so dictionary encoding them only adds overhead.
    """
    double_cols = (name for name, dtype in df.dtypes if dtype == "double")
    options = {f"parquet.enable.dictionary#{name}": False for name in double_cols}
    writer = df.write.options(**options)
    writer.parquet(path, mode=mode, partitionBy=partition_by, compression=compression)
