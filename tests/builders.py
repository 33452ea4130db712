"""Builders for small in-memory tables of synthetic price data."""

import uuid
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barloom.schema import TABLE_SCHEMAS

NAN = float("nan")


def day(offset: float) -> datetime:
    """Return the timestamp `offset` days after Monday 1 January 2024."""
    return datetime(2024, 1, 1) + timedelta(days=offset)


def make_arrow_table(schema: str, rows: Sequence[Sequence]) -> pa.Table:
    """Build an Arrow table from rows; `schema` is a DDL string or a standard table name."""
    spark_schema = StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def table(spark: SparkSession, schema: str, rows: Sequence[Sequence]) -> DataFrame:
    """Build a DataFrame from rows using `make_arrow_table`."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), TABLE_SCHEMAS.get(schema, schema)
    )


def make_bars(
    spark: SparkSession,
    closes: Mapping[str, Sequence[float | None]],
    step_days: float = 1,
) -> DataFrame:
    """Build bars from close prices, with high and low at close +/- 1; None skips a bar."""
    rows = [
        (symbol, day(i * step_days), close, close + 1, close - 1, close, close, 100)
        for symbol, series in closes.items()
        for i, close in enumerate(series)
        if close is not None
    ]
    return table(spark, "price_bars", rows)


def update(
    update_id: int, symbol: str | None, bar_day: int, close: float, fetched: int
) -> tuple:
    """Build an update row for a daily bar, with prices derived as in `make_bars`."""
    return (
        update_id,
        symbol,
        day(bar_day),
        close,
        close + 1,
        close - 1,
        close,
        close,
        100,
        day(fetched),
    )


def random_walk(length: int, seed: int, step: float = 0.02) -> list[float]:
    """Generate a geometric random walk of positive prices starting near 100."""
    return (
        100 * np.exp(np.random.default_rng(seed).normal(0, step, length).cumsum())
    ).tolist()


def write_csv_files(files_df: DataFrame, output_dir: Path) -> list[int]:
    """Write each row's body as a CSV file, and return the file IDs in arrival order."""
    files = sorted(files_df.collect())
    for file_id, symbol, body in files:
        partition_dir = output_dir / str(file_id) / f"symbol={quote(symbol, safe='')}"
        partition_dir.mkdir(parents=True)
        (partition_dir / "download.csv").write_bytes((body or "").encode())
    return [file_id for file_id, _, _ in files]


def get_file_mtimes(root_dir: Path, pattern: str = "*") -> dict[Path, int]:
    """Return the modification time of each matching file under `root_dir`."""
    return {
        path: path.stat().st_mtime_ns
        for path in root_dir.rglob(pattern)
        if path.is_file()
    }


def corrupt_month_partition(root_dir: Path, month: int) -> None:
    """Corrupt the Parquet files for one month of 2024 so that reading the partition fails."""
    files = list(root_dir.rglob(f"month_no={2024 * 12 + month - 1}/*.parquet"))
    assert files
    for path in files:
        path.write_bytes(b"garbled on purpose")


def collect_column(
    df: DataFrame, column: str, order_by: str | Sequence[str] = "ts"
) -> list:
    """Collect one column's values, sorted by `order_by`."""
    return [row[column] for row in df.orderBy(order_by).collect()]


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    columns = columns or df.columns
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action, and return the total number of shuffle records written by its jobs."""
    return sum(
        stage.shuffleWriteRecords() for stage in collect_stage_metrics(spark, action)
    )


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run an action, and return the Spark metrics for each of its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return [
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
