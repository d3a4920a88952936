"""Remove passages that already stand earlier in the corpus.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts earlier:
in a document with a smaller id, or further up in the same one. Strings never
reach over the end of a document, and all are judged on the texts as given.

Sorting all suffixes of a corpus would take many times its size, so only sampled
suffixes are sorted: in every string, the place where the hash of ``ANCHOR`` bytes
is least. Equal strings have equal anchors, and neighbouring strings share theirs,
so that one entry stands for a run of some thirty strings.

The corpus is indexed in batches, in order of its ids (:class:`PassageIndex`):

1. The sampled suffixes of a batch are sorted by anchor and by the digest of the
   text around it, and scanned against the sorted levels of earlier batches. Of
   entries with equal surroundings all but the earliest go as a whole, and only
   the earliest is indexed. Two levels of one size merge into one of twice the
   size, so that an entry is written again only when the corpus has doubled.
2. Where the surroundings of an anchor differ, entries may still share some
   strings. Only for them is the text fetched and every string compared: anchor by
   anchor, or, where an anchor stands in very many texts, string by string. Of equal
   strings read by one task only the earliest is then sent on.
3. Each document is put together from what is left.

Cases: a NULL or empty text, and one shorter than ``LENGTH`` bytes, loses nothing;
overlapping repeats count; of repeated rows with one id, all are treated as the
same document and lose what the id loses; a NULL id is an id of its own, later
than all others; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.words import map_arrays, map_rows, mix, to_bytes
from tillstar.session import scratch_path

LENGTH = 100
ANCHOR = 32
#: Batches in which a whole corpus is indexed.
BATCHES = 4
#: Bytes hashed at a time; longer texts are read in overlapping blocks.
_BLOCK = 1 << 16
_PLACE = np.uint64(_BLOCK - 1)
_BASE = 0x2545F4914F6CDD1D
_CODE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_POWERS = np.cumprod(np.full(_BLOCK, _BASE, np.uint64))
_INVERSE = np.cumprod(np.full(_BLOCK + 1, pow(_BASE, -1, 1 << 64), np.uint64))
#: Bytes of texts whose entries are dealt out together.
_BATCH_BYTES = 1 << 25
_LAST_ID = (1 << 63) - 1
#: About the most differing texts around one anchor that a task compares at once.
MAX_TEXTS = 4096
#: Strings of crowded anchors that a task sorts at a time.
_BATCH_STRINGS = 1 << 20
_CROWD_BITS = 20

# Columns of packed arrays: index entries, runs that repeat as a whole, and runs
# whose strings are to be compared one by one.
_ENTRY = {"anchors": np.uint64, "digests": np.uint64, "ids": np.int64, "starts": np.uint32,
          "counts": np.uint8}
_WHOLE = {"whole_ids": np.int64, "whole_starts": np.uint32, "whole_counts": np.uint8}
_OPEN = {"open_anchors": np.uint64, "open_ids": np.int64, "open_starts": np.uint32,
         "open_counts": np.uint8}


def _schema(*groups: dict) -> str:
    return ", ".join(["part int", *(f"{name} binary" for group in groups for name in group)])


def _prefix_sums(data: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODE[data] * _POWERS[:len(data)], out=sums[1:])
    return sums


def _least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def anchors(raw: bytes, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Per run of strings with one anchor: anchor, digest of the run's text, first start, starts."""
    found: list[tuple[np.ndarray, ...]] = []
    data = np.frombuffer(raw, np.uint8)
    for at in range(0, max(0, len(data) - length + 1), _BLOCK - length + 1):
        part = data[at:at + _BLOCK]
        if len(part) < length:
            break
        sums = _prefix_sums(part)
        grams = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * _INVERSE[:len(part) - ANCHOR + 1])
        # The place in the low bits makes the first of equal hashes the anchor.
        places = np.arange(len(grams), dtype=np.uint64)
        least = _least_in_windows(grams & ~_PLACE | places, length - ANCHOR + 1)
        cuts = np.flatnonzero(least[1:] != least[:-1]) + 1
        first = np.concatenate(([0], cuts))
        last = np.concatenate((cuts, [len(least)])) - 1
        # Runs of unequal length differ, too.
        digest = mix((sums[last + length] - sums[first]) * _INVERSE[first]) + (
            last - first).astype(np.uint64)
        found.append((grams[(least[first] & _PLACE).astype(np.int64)], digest, first + at, last - first + 1))
    if not found:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64))
    return tuple(map(np.concatenate, zip(*found)))


def string_hashes(raw: bytes, length: int = LENGTH) -> np.ndarray:
    """Hash of every string of ``length`` bytes in a short text."""
    sums = _prefix_sums(np.frombuffer(raw, np.uint8))
    return mix((sums[length:] - sums[:-length]) * _INVERSE[:len(sums) - length])


def _pack(values: np.ndarray) -> bytes:
    """The first byte of every value, then the second: sorted values compress well so."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unpack(packed: Iterable[bytes], kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.concatenate([np.empty(0, kind), *(
        np.frombuffer(raw, np.uint8).reshape(size, -1).T.copy().view(kind).ravel() for raw in packed)])


def _read(rows: list, columns: dict) -> tuple[np.ndarray, ...]:
    return tuple(_unpack([row[name] for row in rows], kind) for name, kind in columns.items())


def _in_order(columns: Iterable[np.ndarray]) -> list[np.ndarray]:
    """Columns sorted by anchor, digest, id and start."""
    columns = list(columns)
    order = np.lexsort(columns[3::-1])
    return [column[order] for column in columns]


def _changes(values: np.ndarray) -> np.ndarray:
    """True where a value differs from the one before it."""
    return np.diff(values, prepend=~values[:1]) != 0


def _entries(docs: DataFrame, parts: int) -> DataFrame:
    """Packed index entries by part of the anchors' range.

    What repeats within the texts at hand is known to go, and is not sent to the
    part of its anchor: a passage that stands in a third of all documents costs
    its part one entry per ``_BATCH_BYTES`` of text.
    """
    def cut(rows: Iterator[tuple]) -> Iterable[tuple]:
        found: list[tuple] = []
        size = 0

        def flush() -> Iterator[tuple]:
            columns = _in_order(map(np.concatenate, zip(*found)))
            first = _changes(columns[0]) | _changes(columns[1])
            if not first.all():
                known = [column[~first] for column in columns[2:]]
                yield True, int(known[0][0] % parts), b"", b"", *map(_pack, known)
            columns = [column[first] for column in columns]
            part = (columns[0] % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            cuts = np.searchsorted(part[order], np.arange(parts + 1))
            columns = [column[order] for column in columns]
            for i in np.flatnonzero(np.diff(cuts)).tolist():
                yield False, i, *(_pack(column[cuts[i]:cuts[i + 1]]) for column in columns)

        for key, text in rows:
            raw = to_bytes(text)
            anchor, digest, starts, counts = anchors(raw)
            if len(anchor):
                found.append((anchor, digest, np.full(len(anchor), key, np.int64),
                              starts.astype(np.uint32), counts.astype(np.uint8)))
            size += len(raw)
            if size > _BATCH_BYTES and found:
                yield from flush()
                found, size = [], 0
        if found:
            yield from flush()

    return map_rows(docs, ["id", "text"], f"known boolean, {_schema(_ENTRY)}", cut)


def _scan(rows: Iterator[tuple]) -> Iterable[tuple]:
    """Compare the entries of a batch with each other and with the levels before it."""
    for part, fresh, *levels in rows:
        known = _read([row for row in fresh if row["known"]], _ENTRY)[2:]
        new = _in_order(_read([row for row in fresh if not row["known"]], _ENTRY))
        old = _read([level for level in levels if level], _ENTRY)
        at = np.searchsorted(new[0], old[0])
        met = at < len(new[0])
        met[met] = new[0][at[met]] == old[0][met]
        is_new = np.arange(met.sum() + len(new[0])) >= met.sum()
        *columns, is_new = _in_order(
            [*(np.concatenate((a[met], b)) for a, b in zip(old, new)), is_new])
        anchor, digest, ids, starts, counts = columns
        new_anchor = _changes(anchor)
        first = new_anchor | _changes(digest)
        group = np.cumsum(new_anchor) - 1
        texts = np.bincount(group, first)[group]
        held = np.bincount(group, first & ~is_new)[group]
        again = is_new & ~first
        # An indexed entry is opened once, when its anchor first meets another text.
        opened = first & (texts > 1) & (is_new | (held == 1))
        yield (part, *(_pack(column[is_new & first]) for column in columns),
               *(_pack(np.concatenate((a, b[again]))) for a, b in zip(known, (ids, starts, counts))),
               *(_pack(column[opened]) for column in (anchor, ids, starts, counts)))


def _merge(rows: Iterator[tuple]) -> Iterable[tuple]:
    for part, *levels in rows:
        yield part, *map(_pack, _in_order(_read([level for level in levels if level], _ENTRY)))


def _unpacked(columns: dict) -> Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]]:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield tuple(_unpack(packed.to_pylist(), kind).astype(np.int64)
                        for packed, kind in zip(batch.columns, columns.values()))
    return read


def _runs(ids: np.ndarray, starts: np.ndarray) -> Iterator[tuple]:
    """Strings as runs of neighbouring starts: ids, first starts and counts."""
    if len(ids):
        order = np.lexsort((starts, ids))
        ids, starts = ids[order], starts[order]
        new = (np.diff(ids, prepend=~ids[:1]) != 0) | (np.diff(starts, prepend=-9) != 1)
        at = np.flatnonzero(new)
        yield ids[at], starts[at], np.diff(at, append=len(ids))


def _sorted_strings(texts: list[tuple]) -> tuple[np.ndarray, ...]:
    """Hash, id and start of every string of (id, start, text), and which are not the first of their hash."""
    hashes = [string_hashes(text) for _, _, text in texts]
    sizes = np.fromiter(map(len, hashes), np.int64, len(hashes))
    codes = np.concatenate(hashes)
    ids = np.repeat([t[0] for t in texts], sizes)
    starts = np.repeat([t[1] for t in texts], sizes) + np.arange(len(codes)) - np.repeat(
        np.cumsum(sizes) - sizes, sizes)
    order = np.lexsort((starts, ids, codes))
    return codes[order], ids[order], starts[order], ~_changes(codes[order])


def _first_strings(texts: list[tuple]) -> Iterator[tuple]:
    """Rows for ``_compare_strings``: the earliest of equal strings, and runs known to repeat."""
    codes, ids, starts, again = _sorted_strings(texts)
    for found in _runs(ids[again], starts[again]):
        yield from ((key, key, start, count, None) for key, start, count in zip(*(c.tolist() for c in found)))
    first = [c[~again].tolist() for c in (codes.view(np.int64), ids, starts)]
    yield from ((code, key, start, 0, None) for code, key, start in zip(*first))


def _compare_strings(batches: Iterator[pa.RecordBatch]) -> Iterable[tuple]:
    """Runs of strings that also start earlier.

    Rows come in order of key, id and start. A row with a text has its anchor as
    key, one without has the hash of a single string; one with a count is a result.
    """
    def flush(texts: list[tuple]) -> Iterator[tuple]:
        _, ids, starts, again = _sorted_strings(texts)
        yield from _runs(ids[again], starts[again])

    texts: list[tuple] = []
    size, anchor, code = 0, None, None
    for batch in batches:
        keys, ids, starts, counts = (c.to_numpy() for c in batch.columns[:4])
        known = counts > 0
        if known.any():
            yield ids[known], starts[known], counts[known]
        single = batch.column(4).is_null().to_numpy(zero_copy_only=False)
        alone = np.flatnonzero(single & ~known)
        if len(alone):
            codes = keys[alone]
            again = alone[np.diff(codes, prepend=~codes[0] if code is None else code) == 0]
            code = codes[-1]
            yield from _runs(ids[again], starts[again])
        for key, *row in zip(*(c.to_pylist() for c in batch.filter(pa.array(~single)).columns)):
            if size > 1 << 22 and key != anchor:
                yield from flush(texts)
                texts, size = [], 0
            anchor = key
            texts.append((row[0], row[1], row[3]))
            size += len(row[3])
    if texts:
        yield from flush(texts)


class PassageIndex:
    """Sorted sampled suffixes of a corpus that grows batch by batch.

    Levels are tables with one packed row per part of the anchors' range, stored
    in buckets of that part under the checkpoint folder: a batch meets them
    without moving them. On leaving the context their catalog entries go.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        # The number of shuffle partitions is set to suit the data; each takes a few parts.
        self._buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._levels: list[tuple[int, str]] = []
        self._paths: dict[str, str] = {}
        self._scanned: list[str] = []

    def __enter__(self) -> PassageIndex:
        return self

    def __exit__(self, *error: object) -> None:
        for table in self._paths:
            self._spark.sql(f"DROP TABLE IF EXISTS {table}")

    def _store(self, rows: DataFrame) -> str:
        path = scratch_path(self._spark, "passages")
        table = path.rsplit("/", 1)[-1].replace("-", "_")
        self._paths[table] = path
        rows.write.bucketBy(self._buckets, "part").option("path", path).saveAsTable(table)
        return table

    def _level(self, table: str, name: str) -> DataFrame:
        return self._spark.table(table).select("part", F.struct(*_ENTRY).alias(name))

    def add(self, docs: DataFrame, last: bool = False) -> None:
        """Index documents (``id``, ``text``) with ids greater than all before them.

        After the ``last`` ones nothing more can be added, so that their entries are not stored.
        """
        while len(self._levels) > 1 and self._levels[-1][0] == self._levels[-2][0]:
            (size, newer), (_, older) = self._levels.pop(), self._levels.pop()
            both = self._level(older, "older").join(self._level(newer, "newer"), "part", "full")
            merged = map_rows(both, ["part", "older", "newer"], _schema(_ENTRY), _merge)
            self._levels.append((2 * size, self._store(merged)))
        rows = (_entries(docs, 4 * self._buckets).repartition(self._buckets, "part").groupBy("part")
                .agg(F.collect_list(F.struct("known", *_ENTRY)).alias("fresh")))
        for number, (_, table) in enumerate(self._levels):
            rows = rows.join(self._level(table, f"level{number}"), "part", "left")
        scanned = map_rows(rows, rows.columns, _schema(_ENTRY, _WHOLE, _OPEN), _scan)
        table = self._store(scanned.drop(*_ENTRY) if last else scanned)
        self._levels.append((1, table))
        self._scanned.append(self._paths[table])

    def _crowded(self, scanned: DataFrame) -> np.ndarray:
        """Bitmap, by leading bits, of the anchors with very many differing texts.

        Another anchor with the same bits is only compared string by string, too.
        """
        # An anchor with more texts than allowed has at least this many in one batch.
        least = max(2, MAX_TEXTS // len(self._scanned))

        def find(batches: Iterator[pa.RecordBatch]) -> Iterable[tuple]:
            for batch in batches:
                found, counts = np.unique(_unpack(batch.column(0).to_pylist(), np.uint64), return_counts=True)
                yield (np.unique(found[counts >= least] >> np.uint64(64 - _CROWD_BITS)).astype(np.int64),)

        crowded = np.zeros(1 << _CROWD_BITS, bool)
        leads = map_arrays(scanned, ["open_anchors"], "lead long", find).distinct().toPandas()["lead"]
        crowded[leads.to_numpy(np.int64)] = True
        return crowded

    def repeats(self, docs: DataFrame) -> DataFrame:
        """``id``, ``start`` and ``count``: runs of strings that also start earlier.

        ``docs`` are all documents added so far.
        """
        scanned = self._spark.read.schema(_schema(_ENTRY, _WHOLE, _OPEN)).parquet(*self._scanned)
        packed = self._spark.sparkContext.broadcast(np.packbits(self._crowded(scanned)))
        whole = map_arrays(scanned, list(_WHOLE), "id long, start long, count long", _unpacked(_WHOLE))
        opened = (map_arrays(scanned, list(_OPEN), "anchor long, id long, start long, count long",
                             _unpacked(_OPEN))
                  .groupBy("id").agg(F.collect_list(F.struct("anchor", "start", "count")).alias("runs")))

        def cut(rows: Iterator[tuple]) -> Iterable[tuple]:
            crowded = np.unpackbits(packed.value).astype(bool)
            waiting: list[tuple] = []
            size = 0
            for key, text, runs in rows:
                raw = to_bytes(text)
                for run in runs:
                    start = run["start"]
                    part = raw[start:start + run["count"] + LENGTH - 1]
                    if not crowded[run["anchor"] >> 64 - _CROWD_BITS & (1 << _CROWD_BITS) - 1]:
                        yield run["anchor"], key, start, 0, part
                        continue
                    waiting.append((key, start, part))
                    size += run["count"]
                    if size >= _BATCH_STRINGS:
                        yield from _first_strings(waiting)
                        waiting, size = [], 0
            if waiting:
                yield from _first_strings(waiting)

        texts = map_rows(docs.join(opened, "id"), ["id", "text", "runs"],
                         "key long, id long, start long, count long, text binary", cut)
        texts = texts.repartition("key").sortWithinPartitions("key", "id", "start")
        return whole.union(map_arrays(texts, texts.columns, "id long, start long, count long",
                                      _compare_strings))


def find_repeats(docs: DataFrame, id_col: str, text_col: str, batches: int = BATCHES) -> DataFrame:
    """``id``, ``start`` and ``count``: runs of strings that also start earlier."""
    docs = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_LAST_ID)).alias("id"),
                       F.col(text_col).alias("text"))
    shares = [i / batches for i in range(1, batches)]
    cuts = docs.agg(F.percentile_approx("id", shares, 1000)).first()[0] if shares else None
    edges = [None, *sorted(set(cuts or ())), None]
    with PassageIndex(docs.sparkSession) as index:
        for low, high in zip(edges, edges[1:]):
            batch = docs if low is None else docs.where(F.col("id") > low)
            index.add(batch if high is None else batch.where(F.col("id") <= high), last=high is None)
        return index.repeats(docs)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its bytes, those removed, the removed runs, and what is left."""
    kind = docs.schema[id_col].dataType.simpleString()
    runs = (find_repeats(docs, id_col, text_col).groupBy("id")
            .agg(F.collect_list(F.struct("start", "count")).alias("runs")))
    rows = docs.select(F.col(id_col).alias("own"), F.col(text_col).alias("text"),
                       F.coalesce(F.col(id_col).cast("long"), F.lit(_LAST_ID)).alias("id"))

    def cut(found: Iterator[tuple]) -> Iterable[tuple]:
        for key, text, repeats in found:
            raw = to_bytes(text)
            spans: list[list[int]] = []
            for start, count in sorted((r["start"], r["count"]) for r in repeats or ()):
                end = min(start + count + LENGTH - 1, len(raw))
                if spans and start <= spans[-1][1]:
                    spans[-1][1] = max(end, spans[-1][1])
                elif start < end:
                    spans.append([start, end])
            edges = [0, *(edge for span in spans for edge in span), len(raw)]
            left = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2]))
            yield (key, len(raw), len(raw) - len(left), len(spans),
                   hashlib.sha256(left).hexdigest(), left)

    return map_rows(rows.join(runs, "id", "left"), ["own", "text", "runs"],
                    f"`{id_col}` {kind}, n_bytes long, n_removed long, n_spans long, "
                    "kept_sha256 string, kept binary", cut)
