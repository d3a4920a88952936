"""Words, word hashes and duplicate finding shared by the text operators.

A word is a maximal run of characters other than the space and the ASCII
control characters 9 to 13; ``bytes.split()`` cuts UTF-8 text exactly so.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over their range."""
    values = (values ^ (values >> np.uint64(30))) * _MIX[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX[1]
    return values ^ (values >> np.uint64(31))


_GAP = np.zeros(256, bool)
_GAP[[9, 10, 11, 12, 13, 32]] = True
_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64) * MULTIPLIER)
#: Powers of an odd base and of its inverse modulo 2**64, by byte position.
_BLOCK = 1 << 16
_BASE = 0x5851F42D4C957F2D
_POWERS = np.cumprod(np.full(_BLOCK, _BASE, np.uint64))
_INVERSE = np.cumprod(np.full(_BLOCK, pow(_BASE, -1, 1 << 64), np.uint64))


def find_words(raw: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and 64-bit hash of every word of a text in UTF-8.

    A word's hash comes from the difference of two prefix sums over the text,
    so that no object is made per word.
    """
    data = np.frombuffer(raw, np.uint8)
    edges = np.flatnonzero(np.diff(_GAP[data], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    hashes = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):
        first = starts[done]
        upto = int(np.searchsorted(ends, first + _BLOCK, side="right"))
        if upto == done:  # one word longer than a block
            hashes[done] = xxhash.xxh3_64_intdigest(raw[first:ends[done]])
            done += 1
            continue
        part = data[first:ends[upto - 1]]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_CODE[part] * _POWERS[:len(part)], out=sums[1:])
        at = starts[done:upto] - first
        hashes[done:upto] = mix((sums[ends[done:upto] - first] - sums[at]) * _INVERSE[at])
        done = upto
    return starts, ends, hashes


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Rolling hash of every run of ``n`` words; empty for shorter texts."""
    size = len(hashes) - n + 1
    if size <= 0:
        return hashes[:0]
    total = hashes[:size].copy()
    for i in range(1, n):
        total = total * MULTIPLIER + hashes[i:i + size]
    return total


def repeated(values: np.ndarray) -> np.ndarray:
    """True where a value occurs at least twice, first occurrence included."""
    order = np.argsort(values)
    ordered = values[order]
    same = ordered[1:] == ordered[:-1]
    flags = np.zeros(len(values), bool)
    flags[order[1:][same]] = True
    flags[order[:-1][same]] = True
    return flags


def covered(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """True for the positions that windows of ``width`` from ``starts`` cover."""
    edges = np.bincount(starts, minlength=size + 1) - np.bincount(
        np.minimum(starts + width, size), minlength=size + 1)
    return np.cumsum(edges[:size]) > 0


def to_bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def map_rows(df: DataFrame, columns: list[str], schema: str,
             function: Callable[[Iterator[tuple]], Iterable[tuple]]) -> DataFrame:
    """Apply a generator over row tuples to each partition, in Arrow batches.

    ``function`` gets the tuples of ``columns`` of one partition and yields
    tuples in the order of ``schema``. No rows are moved between partitions.
    """
    spark = df.sparkSession
    target = spark.createDataFrame([], schema).schema
    arrow = to_arrow_schema(target)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                yield from zip(*(c.to_pylist() for c in batch.columns))

        def flush(block: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(values, f.type) for values, f in zip(zip(*block), arrow)],
                schema=arrow)

        block: list[tuple] = []
        for row in function(rows()):
            block.append(row)
            if len(block) == 2000:
                yield flush(block)
                block = []
        if block:
            yield flush(block)

    return df.select(*(df[c] for c in columns)).mapInArrow(run, target)


def map_arrays(df: DataFrame, columns: list[str], schema: str,
               function: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple]]) -> DataFrame:
    """Like ``map_rows``, for functions that take batches and yield columns as arrays."""
    target = df.sparkSession.createDataFrame([], schema).schema
    arrow = to_arrow_schema(target)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in function(batches):
            for at in range(0, len(found[0]), 100_000):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c[at:at + 100_000], f.type) for c, f in zip(found, arrow)],
                    schema=arrow)

    return df.select(*(df[c] for c in columns)).mapInArrow(run, target)
