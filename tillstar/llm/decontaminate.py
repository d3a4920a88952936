"""Find documents that carry benchmark questions, re-parameterised ones too.

Documents and benchmark items are reduced to templates: lower-case words
without punctuation, with numbers, names (capitalised inside a sentence) and
units replaced by typed placeholders. Windows of a template are joined by hash.
The windows that match in line must also use their placeholders alike: where the
item repeats a value, the document repeats one, and where the item's values
differ, so do the document's.

Windows that are mostly placeholders say too little to be matched as templates, and
a name is not always told from the first word of a sentence. So the plain words of
every window are joined as well, and a place in the item counts as matched by either
form. A document leaks an item when enough of the item's places are matched, or
enough of those that have a template.

Before the join, a fixed-size bitmap of the benchmark's hashes drops nearly all
windows of the documents where they are read; it never drops a match.

Cases: NULL and empty texts match nothing; items shorter than a window are
matched as a whole; equal items are reported each under its own id; a document
id that occurs twice is reported once per item; empty tables give no rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.words import find_words, map_rows, mix, ngram_hashes, to_bytes

#: Words of a window, and the share of an item's windows that makes a leak.
WINDOW = 8
MIN_SHARE = 0.5
#: Fewest words of an item for which documents are dropped.
MIN_ITEM_WORDS = 3

UNITS = (b"mm cm m km in inch inches ft feet foot yd yard yards mile miles mg g kg gram grams "
         b"kilogram kilograms lb lbs pound pounds oz ounce ounces ml l liter liters litre litres "
         b"gallon gallons ms s sec second seconds min minute minutes h hour hours day days week "
         b"weeks month months year years usd eur dollar dollars euro euros cent cents percent "
         b"degree degrees meter meters metre metres kilometer kilometers").split()

_BITS = 22
_PLAIN = bytearray(range(256))
for _byte in range(128):
    if not chr(_byte).isalnum():
        _PLAIN[_byte] = 32
    elif 65 <= _byte <= 90:
        _PLAIN[_byte] = _byte + 32
_SENTENCE_END = np.zeros(256, bool)
_SENTENCE_END[list(b".!?:\n")] = True
_NUMBER, _NAME, _UNIT = mix(np.arange(1, 4, dtype=np.uint64))
_UNIT_HASHES = np.array([find_words(unit)[2][0] for unit in UNITS])


def template(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of a text's template words, of its words, and which are placeholders."""
    raw = to_bytes(text)
    data = np.frombuffer(raw, np.uint8)
    starts, _, words = find_words(raw.translate(bytes(_PLAIN)))
    if not len(words):
        return words, words, np.zeros(0, bool)
    first = data[starts]
    number = (first >= 48) & (first <= 57)
    ended = np.cumsum(_SENTENCE_END[data])[starts]
    opens = np.diff(ended, prepend=-1) > 0
    name = (first >= 65) & (first <= 90) & ~opens
    unit = np.isin(words, _UNIT_HASHES)
    unit[0] = False
    unit[1:] &= number[:-1]
    kinds = np.where(number, _NUMBER, np.where(name, _NAME, np.where(unit, _UNIT, words)))
    return kinds, words, number | name | unit


def windows(found: tuple[np.ndarray, np.ndarray, np.ndarray], size: int,
            keep: np.ndarray | None) -> Iterator[tuple]:
    """(hash, position, placeholder values) of a template's windows in both forms.

    All windows come as plain words, without values. Those with placeholders, but
    no more of them than plain words, also come as templates. ``keep`` is the
    bitmap of wanted hashes, by their leading bits.
    """
    kinds, words, slots = found
    if len(words) < size:
        return
    before = np.concatenate(([0], np.cumsum(slots)))
    held = before[size:] - before[:-size]
    for form, values, wanted in ((0, words, held >= 0), (1, kinds, (held > 0) & (2 * held <= size))):
        hashes = mix(ngram_hashes(values, size) + np.uint64(2 * size + form))
        if keep is not None:
            wanted = wanted & keep[hashes >> np.uint64(64 - _BITS)]
        for i in np.flatnonzero(wanted).tolist():
            inside = slots[i:i + size] & bool(form)
            yield (int(hashes[i].view(np.int64)), i,
                   words[i:i + size][inside].view(np.int64).tolist())


def benchmark_windows(items: DataFrame, id_col: str = "item_id", text_col: str = "text",
                      window: int = WINDOW) -> DataFrame:
    """Windows of every item, with the counts of its places and of those with a template."""
    kind = items.schema[id_col].dataType.simpleString()

    def cut(rows: Iterator[tuple]) -> Iterable[tuple]:
        for key, text in rows:
            found = template(text)
            size = min(window, len(found[0]))
            if not size:
                continue
            before = np.concatenate(([0], np.cumsum(found[2])))
            typed = 2 * (before[size:] - before[:-size]) <= size
            for code, place, values in windows(found, size, None):
                yield (key, size, len(typed), int(typed.sum()), code, place, bool(typed[place]), values)

    return map_rows(items, [id_col, text_col], f"`{id_col}` {kind}, size int, n_windows int, n_typed int, "
                    "code long, item_place int, typed boolean, item_values array<long>", cut)


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW,
               min_share: float = MIN_SHARE) -> DataFrame:
    """Pairs of a document and an item it carries, with the share of the item matched."""
    cut_items = benchmark_windows(items, item_col, item_text_col, window)
    # At most `window` sizes and 2**22 leading-bit values, however large the benchmark is.
    sizes = [r.size for r in cut_items.select("size").distinct().collect()]
    lead = F.shiftrightunsigned("code", 64 - _BITS).cast("int").alias("lead")
    keep = np.zeros(1 << _BITS, bool)
    keep[cut_items.select(lead).distinct().toPandas()["lead"].to_numpy(np.int64)] = True
    packed = docs.sparkSession.sparkContext.broadcast(np.packbits(keep))
    kind = docs.schema[id_col].dataType.simpleString()

    def cut(rows: Iterator[tuple]) -> Iterable[tuple]:
        wanted = np.unpackbits(packed.value).astype(bool)
        for key, text in rows:
            words = template(text)
            for size in sizes:
                for found in windows(words, size, wanted):
                    yield key, size, *found

    found = map_rows(docs, [id_col, text_col], f"`{id_col}` {kind}, size int, code long, "
                     "doc_place int, doc_values array<long>", cut)
    matched = (found.join(cut_items, ["code", "size"])
               .groupBy(id_col, item_col, "n_windows", "n_typed",
                        (F.col("doc_place") - F.col("item_place")).alias("shift"))
               .agg(F.collect_set(F.struct("item_place", "typed")).alias("places"), F.min("doc_place").alias("first"),
                    F.array_distinct(F.flatten(F.collect_set(
                        F.arrays_zip("doc_values", "item_values")))).alias("pairs")))
    used_alike = F.expr("size(pairs) = size(array_distinct(pairs.doc_values))"
                        " AND size(pairs) = size(array_distinct(pairs.item_values))")
    typed_place = F.when(F.col("place.typed"), F.col("place.item_place"))
    return (matched.where(used_alike)
            .select(id_col, item_col, "n_windows", "n_typed", "first", F.explode("places").alias("place"))
            .groupBy(id_col, item_col, "n_windows", "n_typed")
            .agg(F.count_distinct("place.item_place").alias("n_matched"),
                 F.count_distinct(typed_place).alias("typed_matched"), F.min("first").alias("first_word"))
            .withColumn("share", F.greatest(F.col("n_matched") / F.col("n_windows"),
                                            F.try_divide("typed_matched", "n_typed")))
            .where(F.col("share") >= min_share).drop("n_typed", "typed_matched"))


def drop_leaking_documents(docs: DataFrame, items: DataFrame, text_col: str = "text",
                           item_text_col: str = "text", min_words: int = MIN_ITEM_WORDS,
                           **options) -> DataFrame:
    """The rows, with all their columns, whose text carries no item.

    Items of fewer than ``min_words`` words are ordinary phrases and drop nothing;
    ``find_leaks`` reports them.
    Texts are told apart by digest, so ids may be NULL or repeated.
    """
    key = "text_digest"
    while key in docs.columns:
        key += "_"
    digest = F.sha2(F.coalesce(docs[text_col], F.lit("")), 256)
    long_enough = F.size(F.split(F.trim(item_text_col), r"\s+")) >= min_words
    leaks = find_leaks(docs.select(digest.alias(key), docs[text_col]), items.where(long_enough), key, text_col,
                       item_text_col=item_text_col, **options)
    return (docs.withColumn(key, digest)
            .join(leaks.select(key).distinct(), key, "left_anti").select(*docs.columns))
