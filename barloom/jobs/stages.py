"""Stage checkpoints for resuming an interrupted pipeline run."""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from barloom.sources.folders import Folder
from barloom.sources.tables import read_table, write_table

log = logging.getLogger(__name__)

_RUN, _FINISHED = "_RUN-", "_FINISHED-"


class StageCheckpoints:
    """Stage outputs stored in subfolders of a destination, each with a marker once fully written.

    The completion marker contains the run ID, so stale output from an earlier run is never
    mistaken for this run's, even if this run stopped before overwriting it.
    """

    def __init__(self, spark: SparkSession, destination: str, run_id: str = ""):
        """Open a destination to read its stages. Use `begin` to write them."""
        self.spark = spark
        self._folder = Folder(spark, destination)
        self._marker = _FINISHED + run_id

    @classmethod
    def begin(
        cls, spark: SparkSession, destination: str, run_signature: object, resume: bool
    ) -> StageCheckpoints:
        """Register a new run before it does any work, or `resume` the most recent one.

        `run_signature` describes the input and settings. Resuming raises ValueError if it changed.
        """
        folder = Folder(spark, destination)
        digest = hashlib.sha256(repr(run_signature).encode()).hexdigest()[:16]
        runs = (name.removeprefix(_RUN).split("-") for name in folder.children(_RUN))
        last_run_number, last_digest, run_id = max(
            runs, key=lambda run: int(run[0]), default=(0, None, None)
        )
        if not resume or run_id is None:
            run_id = uuid.uuid4().hex
            folder.mark(f"{_RUN}{int(last_run_number) + 1}-{digest}-{run_id}")
        elif digest != last_digest:
            raise ValueError(
                f"cannot resume in {destination}: the input or the settings differ"
            )
        return cls(spark, destination, run_id)

    def path(self, name: str) -> str:
        """Return the output path of a stage."""
        return (self._folder / name).path

    def run(self, name: str, write_fn: Callable[[str], object]) -> object | None:
        """Call `write_fn` with the stage's path, unless this run already completed the stage."""
        if self._marker in self._markers(name):
            log.info("stage %s: already finished", name)
            return None
        log.info("stage %s: writing %s", name, self.path(name))
        result = write_fn(self.path(name))
        (self._folder / name).mark(self._marker)
        return result

    def table(
        self, name: str, build_fn: Callable[[], DataFrame], file_format: str = "parquet"
    ) -> DataFrame:
        """Run a stage that writes a single table in `file_format` and return the saved table."""
        written_df = self.run(
            name, lambda path: write_table(build_fn(), path, file_format)
        )
        return self.saved_table(name) if written_df is None else written_df

    def saved_table(self, name: str) -> DataFrame:
        """Read a table completed by this or an earlier run, or raise FileNotFoundError."""
        if not self._markers(name):
            raise FileNotFoundError(f"no finished {name} stage in {self._folder.path}")
        return read_table(self.spark, self.path(name))

    def _markers(self, name: str) -> list[str]:
        return (self._folder / name).children(prefix=_FINISHED)
