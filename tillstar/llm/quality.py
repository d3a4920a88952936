"""Repetition rules: how much of a text lies inside repeated runs of words.

Rolling hashes of all runs of 3 to 10 words mark the runs that occur more than
once in a text; the characters that their later occurrences cover, as a share
of the characters of all words, measure repetition that a reader would notice.
Repeated lines are measured the same way. A text is kept if it has enough words and every share
stays under its limit.

Cases: a NULL or blank text has no words and is rejected; repeated rows are
judged alike, each on its own; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame

from tillstar.llm.words import (MULTIPLIER, covered, find_words, map_rows, ngram_hashes,
                                repeated, to_bytes)

SYMBOLS = b"#*$%&|<>"


@dataclass(frozen=True)
class QualityRules:
    """Limits of a text that is kept; shares are of the characters in words."""

    min_words: int = 50
    max_repeat_words: float = 0.5
    max_symbols: float = 0.05
    max_repeat_lines: float = 0.3
    #: Longest allowed share inside repeated runs, by words in a run.
    max_repeat_runs: dict[int, float] = field(default_factory=lambda: {
        3: 0.30, 4: 0.25, 5: 0.20, 6: 0.19, 7: 0.18, 8: 0.17, 9: 0.16, 10: 0.15})


MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, "
            "n_repeat_words long, base_failed boolean, kept boolean, "
            "repeat_line_share double, repeat_run_shares map<int,double>")

_CHARACTER = np.ones(256, np.int64)
_CHARACTER[0x80:0xC0] = 0  # continuation bytes of UTF-8
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(SYMBOLS)] = True


def measure_text(text: str | None, rules: QualityRules) -> tuple:
    """The measures of one text, in the order of ``MEASURES``."""
    raw = to_bytes(text)
    data = np.frombuffer(raw, np.uint8)
    starts, ends, ids = find_words(raw)
    n_symbols = int(_SYMBOL[data].sum())
    if not len(ids):
        return 0, 0, n_symbols, 0, 0, True, False, 0.0, {}
    seen: set[bytes] = set()
    n_dup_lines = dup_line_chars = 0
    for line in raw.split(b"\n"):
        if line in seen:
            n_dup_lines += 1
            dup_line_chars += len(b"".join(line.split()).decode("utf-8", "surrogatepass"))
        elif line and not line.isspace():
            seen.add(line)

    before = np.zeros(len(data) + 1, np.int64)
    np.cumsum(_CHARACTER[data], out=before[1:])
    chars = before[ends] - before[starts]
    total = int(chars.sum())
    shares = dict.fromkeys(rules.max_repeat_runs, 0.0)
    n_repeat_words = 0
    runs = ngram_hashes(ids, 3)
    places = np.arange(len(runs))
    for n in range(3, max(rules.max_repeat_runs, default=3) + 1):
        if n > 3:  # a repeated run starts with a repeated shorter run
            fits = places + n <= len(ids)
            places = places[fits]
            runs = runs[fits] * MULTIPLIER + ids[places + n - 1]
        again = repeated(runs)
        places, runs = places[again], runs[again]
        if not len(places):
            break
        if n == 3:
            n_repeat_words = int(covered(places, n, len(ids)).sum())
        if n in shares:
            later = np.delete(places, np.unique(runs, return_index=True)[1])
            shares[n] = float(chars[covered(later, n, len(ids))].sum() / total)
    base_failed = (len(ids) < rules.min_words
                   or n_repeat_words > rules.max_repeat_words * len(ids))
    line_share = dup_line_chars / total
    kept = (not base_failed and n_symbols <= rules.max_symbols * total
            and line_share <= rules.max_repeat_lines
            and all(share <= rules.max_repeat_runs[n] for n, share in shares.items()))
    return (len(ids), total, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept,
            line_share, shares)


def measure_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    rules: QualityRules = QualityRules()) -> DataFrame:
    """One row of measures and the verdict ``kept`` per document."""
    kind = docs.schema[id_col].dataType.simpleString()

    def measure(rows: Iterator[tuple]) -> Iterable[tuple]:
        for key, text in rows:
            yield key, *measure_text(text, rules)

    return map_rows(docs, [id_col, text_col], f"`{id_col}` {kind}, {MEASURES}", measure)


def keep_good_documents(docs: DataFrame, text_col: str = "text",
                        rules: QualityRules = QualityRules()) -> DataFrame:
    """The rows, with all their columns, whose text passes the rules."""
    import pyarrow as pa

    at = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flags = [measure_text(t.as_py(), rules)[6] for t in batch.column(at)]
            yield batch.filter(pa.array(flags, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
