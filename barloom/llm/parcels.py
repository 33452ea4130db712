"""Shuffle large numbers of small fixed-width entries by batching them into binary blocks.

Each sender packs its entries into one block per destination address. With many addresses, each
block would hold very few entries, so a two-stage shuffle is used instead: each block first covers a
band of consecutive addresses, then an extra group-by repacks the blocks from each band of senders
into one block per address.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor

from barloom.llm.kernels.arrays import find_equal_runs, stable_argsort

SHUFFLE_BLOCK_SCHEMA = "address long, sender long, width int, entries binary"
# Up to this many addresses, a chunk's blocks are large enough for a single-stage shuffle.
DIRECT_ADDRESSES = 8192


@dataclass(frozen=True)
class ShuffleExchange:
    """Packs and routes `SHUFFLE_BLOCK_SCHEMA` rows, each covering `band` consecutive addresses."""

    band: int

    @staticmethod
    def between(num_addresses: int) -> ShuffleExchange:
        """Create an exchange sized for roughly `num_addresses` destinations and as many senders."""
        return ShuffleExchange(
            1 if num_addresses <= DIRECT_ADDRESSES else math.isqrt(num_addresses)
        )

    def pack(
        self, addresses: np.ndarray, sender: int, *columns: np.ndarray
    ) -> pa.Table:
        """Pack entries into shuffle blocks, which must then be routed through `deliver`.

        Each column is stored as byte planes (all first bytes, then all second bytes, and so on)
        so that low-entropy bytes compress well in the shuffle.
        """
        bands, band_offsets = np.divmod(addresses.astype(np.int64), self.band)
        return _encode_blocks(
            bands, sender, _to_byte_planes(band_offsets.astype(np.uint16), *columns)
        )

    def deliver(self, blocks: DataFrame) -> DataFrame:
        """Return blocks keyed by their entries' final addresses, repacking them if needed."""
        if self.band == 1:
            return blocks
        sender_band = floor(col("sender") / self.band)
        grouped = blocks.withColumn("senders", sender_band).groupBy(
            "address", "senders"
        )
        return grouped.applyInArrow(
            lambda group: self._repack(group), SHUFFLE_BLOCK_SCHEMA
        )

    def _repack(self, blocks: pa.Table) -> pa.Table:
        """Repack entries by final address, replacing address-band with sender-band offsets."""
        senders, planes = _decode_blocks(blocks)
        first_address = np.int64(blocks["address"][0].as_py() * self.band)
        addresses = first_address + _from_byte_planes(planes[:2], np.uint16)
        planes[:2] = _to_byte_planes((senders % self.band).astype(np.uint16))
        return _encode_blocks(
            addresses, blocks["senders"][0].as_py() * self.band, planes
        )


def unpack_blocks(blocks: pa.Table, *dtypes: type) -> list[np.ndarray]:
    """Unpack delivered blocks into each entry's sender ID, followed by one array per column."""
    if len(blocks) == 0:
        return [np.empty(0, kind) for kind in (np.int64, *dtypes)]
    senders, planes = _decode_blocks(blocks)
    ends = np.cumsum([np.dtype(kind).itemsize for kind in (np.uint16, *dtypes)])
    band_offsets, *columns = map(
        _from_byte_planes, np.split(planes, ends), (np.uint16, *dtypes)
    )
    return [senders + band_offsets, *columns]


def _to_byte_planes(*columns: np.ndarray) -> np.ndarray:
    """Transpose the columns into a byte matrix of shape (bytes per entry, number of entries)."""
    matrices = (
        np.ascontiguousarray(c).view(np.uint8).reshape(-1, c.itemsize) for c in columns
    )
    return np.array([plane for matrix in matrices for plane in matrix.T])


def _from_byte_planes(planes: np.ndarray, kind: type) -> np.ndarray:
    return np.stack(planes, axis=1).view(kind).ravel()


def _encode_blocks(addresses: np.ndarray, sender: int, planes: np.ndarray) -> pa.Table:
    if (addresses[1:] < addresses[:-1]).any():
        order = stable_argsort(addresses - addresses.min())
        addresses, planes = addresses[order], planes.take(order, axis=1)
    starts, sizes = find_equal_runs(addresses)
    entries = [
        planes[:, start:end].tobytes() for start, end in zip(starts, starts + sizes)
    ]
    return pa.table(
        {
            "address": addresses[starts],
            "sender": np.full(len(starts), sender, np.int64),
            "width": np.full(len(starts), len(planes), np.int32),
            "entries": pa.array(entries, pa.binary()),
        }
    )


def _decode_blocks(blocks: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    width = blocks["width"][0].as_py()
    payloads = blocks["entries"]
    parts = [
        np.frombuffer(value.as_buffer(), np.uint8).reshape(width, -1)
        for value in payloads
    ]
    senders = np.repeat(blocks["sender"].to_numpy(), [part.shape[1] for part in parts])
    return senders, np.hstack(parts)
