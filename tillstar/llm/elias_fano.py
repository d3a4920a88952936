"""Increasing integers in little space, on storage that all executors share.

In Elias-Fano form each number's trailing bits lie in an array, and the leading bits in
a bitmap that holds, for every leading value, a one per number and then a zero. The
bitmap is searched as it is, with the ones before each 64 bits counted on opening.
"""

from __future__ import annotations

import io
import uuid
from dataclasses import dataclass

import numpy as np
from pyarrow import fs

_AT_ONCE = 1 << 15  # places looked for in one step


def open_path(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def save_array(path: str, array: np.ndarray) -> None:
    """Write a ``.npy`` file in one step, so that a repeated task does no harm."""
    system, place = open_path(path)
    buffer = io.BytesIO()
    np.save(buffer, array)
    part = f"{place}.{uuid.uuid4().hex}"
    with system.open_output_stream(part) as file:
        file.write(buffer.getbuffer())
    system.move(part, place)


def load_array(path: str) -> np.ndarray:
    """A ``.npy`` file, memory-mapped where the file system allows it."""
    system, place = open_path(path)
    if isinstance(system, fs.LocalFileSystem):
        return np.load(place, mmap_mode="r")
    with system.open_input_stream(place) as file:
        return np.load(io.BytesIO(file.read()))


@dataclass(frozen=True)
class EliasFano:
    """Numbers from ``first`` on: ``bitmap`` of leading bits, ``low`` with the others."""

    bitmap: np.ndarray
    low: np.ndarray
    first: np.uint64
    low_bits: np.uint64
    ones: np.ndarray
    zeros: np.ndarray

    @staticmethod
    def save(path: str, values: np.ndarray) -> None:
        """Store increasing (not always rising) unsigned numbers."""
        first = values[0] if len(values) else np.uint64(0)
        values = values - first
        top = int(values[-1]) + 1 if len(values) else 1
        low_bits = max(0, (top // max(1, len(values))).bit_length() - 1)
        lead = (values >> np.uint64(low_bits)).astype(np.int64)
        bits = np.zeros((len(values) + (top >> low_bits) + 1 | 63) + 1, bool)
        bits[lead + np.arange(len(values))] = True
        size = next(t for t in (np.uint8, np.uint16, np.uint32, np.uint64)
                    if low_bits <= 8 * np.dtype(t).itemsize)
        save_array(f"{path}-high.npy", np.packbits(bits, bitorder="little").view(np.uint64))
        save_array(f"{path}-low.npy", (values & np.uint64((1 << low_bits) - 1)).astype(size))
        save_array(f"{path}-form.npy", np.array([first, low_bits], np.uint64))

    @staticmethod
    def load(path: str) -> EliasFano:
        bitmap, low, form = (load_array(f"{path}-{part}.npy") for part in ("high", "low", "form"))
        ones = np.append(0, np.cumsum(np.bitwise_count(bitmap), dtype=np.int64))
        return EliasFano(bitmap, low, form[0], form[1], ones, 64 * np.arange(len(ones)) - ones)

    def _places(self, before: np.ndarray, numbers: np.ndarray, sought: int) -> np.ndarray:
        """Place in the bitmap of the ones or zeros with these numbers (from 0)."""
        found = []
        for at in range(0, len(numbers), _AT_ONCE):
            number = numbers[at:at + _AT_ONCE]
            word = np.searchsorted(before, number, "right") - 1
            bits = np.unpackbits(self.bitmap[word].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            counted = np.cumsum(bits == sought, axis=1, dtype=np.uint8)
            found.append(64 * word + np.argmax(counted > (number - before[word])[:, None], axis=1))
        return np.concatenate(found) if found else np.zeros(0, np.int64)

    def values(self, places: np.ndarray) -> np.ndarray:
        """The numbers at these places."""
        lead = self._places(self.ones, places, 1) - places
        return self.first + (lead.astype(np.uint64) << self.low_bits | self.low[places].astype(np.uint64))

    def find(self, values: np.ndarray) -> np.ndarray:
        """The first place of each number, or -1: a successor search."""
        inside = values >= self.first
        values = np.where(inside, values - self.first, np.uint64(0))
        lead = (values >> self.low_bits).astype(np.int64)
        inside &= lead < self.zeros[-1]
        lead[~inside] = 0
        rest = values & ((np.uint64(1) << self.low_bits) - np.uint64(1))
        # Numbers with one leading value stand between two zeros.
        start = np.where(lead > 0, self._places(self.zeros, np.maximum(lead - 1, 0), 0) - lead + 1, 0)
        end = stop = self._places(self.zeros, lead, 0) - lead
        while (open_ := start < stop).any():
            middle = (start + stop) // 2
            less = open_ & (self.low[np.minimum(middle, len(self.low) - 1)] < rest)
            start = np.where(less, middle + 1, start)
            stop = np.where(open_ & ~less, middle, stop)
        found = inside & (start < end)
        found[found] = self.low[start[found]] == rest[found]
        return np.where(found, start, -1)
