"""Skew-aware joins between a large table with hot keys and a lookup table with unique keys."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, struct, to_json

from barloom.plans.series import Series
from barloom.plans.slicing import BROADCAST_BYTES
from barloom.schema import SYMBOL, Keys

_ROW_OVERHEAD_BYTES = 48


@dataclass(frozen=True)
class LookupTable:
    """A table with one row per series, broadcast only if its measured size is small enough."""

    table: DataFrame
    keys: Keys = SYMBOL

    def join(self, rows: DataFrame, how: str = "inner", order: str = "ts") -> DataFrame:
        """Join `rows` to the table. If it cannot be broadcast, slice long series by `order`."""
        if self.fits_broadcast:
            return rows.join(broadcast(self.table), list(self.keys), how)
        return Series.of(rows, self.keys, order).join(self.table, how).frame()

    @cached_property
    def fits_broadcast(self) -> bool:
        """Whether the table fits the broadcast limit. Uses JSON size, which exceeds binary size."""
        row_bytes = octet_length(to_json(struct("*"))) + _ROW_OVERHEAD_BYTES
        return (self.table.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES
