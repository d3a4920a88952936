"""Language-model scores from an n-gram trie in Elias-Fano form.

Word and word-pair counts are gathered with Spark. The trie has two levels:

* Words, sorted by hash and cut into shards of bounded size. Beside each word stands
  how many tokens the words before it have; its count is the difference to the next.
* Successors of words, cut into pieces of bounded size by these same sums, so that the
  piece of a pair is known without an index. A word with more tokens than a piece may
  hold has its successors cut by range. In a piece, rising pointers lead from each word
  to its successors, and these are numbered on from word to word, so that they rise, too.

Both are stored compactly and memory-mapped. A pair is searched among the successors of
its first word only. Probabilities are smoothed by absolute discounting with
interpolation and stored in 16 bits.

Shards and pieces lie in the shared scratch folder. A task scores a block of tokens at a
time and opens one of them after another, so its memory depends on neither the model's
size nor the corpus.

Cases: a NULL or empty text is the end token alone; unseen words get the
probability of one unseen word; rows are scored alike however often they repeat;
without training documents every token is unseen; an empty table gives no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.elias_fano import EliasFano, load_array, open_path, save_array
from tillstar.llm.words import find_words, map_arrays, mix, to_bytes
from tillstar.session import scratch_path

#: The end of a text, as a word hash.
END = mix(np.full(1, 0xE0D, np.uint64))[0]
#: Mass taken from each counted pair for the pairs not counted.
DISCOUNT = 0.75
#: About the most words of a shard, tokens of a piece, and tokens of a block in a task.
SHARD_WORDS = 1 << 19
PIECE_TOKENS = 1 << 20
BLOCK_TOKENS = 1 << 20
_STEP = 2.0 ** -12  # of stored log10 probabilities
_NONE = np.zeros(0, np.int64)


@dataclass(frozen=True)
class Model:
    """Where the trie is, and what scoring needs to know of the corpus.

    ``first_numbers`` and ``first_tokens`` tell for each shard how many words and tokens
    come before it. ``cut_words`` are those whose successors lie in several pieces, and
    ``cut_successors`` how many they have.
    """

    path: str
    shard_bits: int
    tokens: int
    words: int
    piece_tokens: int
    first_numbers: np.ndarray = field(default_factory=lambda: _NONE)
    first_tokens: np.ndarray = field(default_factory=lambda: _NONE)
    cut_words: np.ndarray = field(default_factory=lambda: _NONE)
    cut_successors: np.ndarray = field(default_factory=lambda: _NONE)

    def unseen(self) -> float:
        return self.tokens + self.words + 1

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(40) >> np.uint64(24 - self.shard_bits)).astype(np.int64)

    def piece_of(self, before: np.ndarray, counts: np.ndarray, successors: np.ndarray) -> np.ndarray:
        """The piece of pairs, from the tokens before and of their first words."""
        parts = -(-counts // self.piece_tokens)
        return before // self.piece_tokens + np.maximum(successors, 0) * parts // max(1, self.words)


@dataclass(frozen=True)
class Found:
    """Words looked up: their numbers (-1: unseen), counts, and tokens of words before them."""

    numbers: np.ndarray
    counts: np.ndarray
    before: np.ndarray


@lru_cache(maxsize=4)
def _word_shard(path: str, shard: int) -> tuple[EliasFano, np.ndarray]:
    return EliasFano.load(f"{path}/{shard}-words"), load_array(f"{path}/{shard}-tokens.npy")


def look_up_words(model: Model, words: np.ndarray) -> Found:
    """Find distinct word hashes in the trie."""
    numbers = np.full(len(words), -1, np.int64)
    counts, before = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
    shards = model.shard_of(words)
    for shard in np.unique(shards).tolist() if model.words else ():
        inside = np.flatnonzero(shards == shard)
        hashes, tokens = _word_shard(model.path, shard)
        places = hashes.find(words[inside])
        inside, places = inside[places >= 0], places[places >= 0]
        numbers[inside] = places + model.first_numbers[shard]
        before[inside] = tokens[places] + model.first_tokens[shard]
        counts[inside] = tokens[places + 1] - tokens[places]
    return Found(numbers, counts, before)


def _counts_in_order(model: Model, first: int, last: int) -> np.ndarray:
    """Counts of the words with numbers from ``first`` to ``last``."""
    shards = np.searchsorted(model.first_numbers, [first, last], "right") - 1
    found = []
    for shard in range(shards[0], shards[1] + 1):
        start = model.first_numbers[shard]
        found.append(np.diff(_word_shard(model.path, shard)[1][max(0, first - start):last - start + 2]))
    return np.concatenate(found)


def token_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of (ids, first token of each document, distinct hashes, place of each token in them).

    Each document ends with the end token, which is also taken to stand before it.
    """
    ids: list = []
    parts: list[np.ndarray] = []
    size = 0

    def block() -> tuple:
        distinct, tokens = np.unique(np.concatenate(parts), return_inverse=True)
        return ids, np.cumsum([0, *map(len, parts[:-1])]), distinct, tokens

    for batch in batches:
        for key, text in zip(*(c.to_pylist() for c in batch.columns)):
            ids.append(key)
            parts.append(np.append(find_words(to_bytes(text).lower())[2], END))
            size += len(parts[-1])
            if size >= BLOCK_TOKENS:
                yield block()
                ids, parts, size = [], [], 0
    if ids:
        yield block()


def distinct_pairs(starts: np.ndarray, distinct: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct (first, second) pairs of a block, the pair of each token, and their counts."""
    first = np.roll(tokens, 1)
    first[starts] = np.searchsorted(distinct, END)
    pairs, of_token, counts = np.unique(first * len(distinct) + tokens, return_inverse=True, return_counts=True)
    return pairs // len(distinct), pairs % len(distinct), of_token, counts


def _grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[np.ndarray]]]:
    """The further columns of each value of the first, from rows in its order."""
    group, parts = None, []
    for batch in batches:
        groups, *columns = (c.to_numpy() for c in batch.columns)
        cuts = np.flatnonzero(np.diff(groups, prepend=groups[:1] - 1)) if len(groups) else []
        for start, stop in zip(cuts, [*cuts[1:], len(groups)]):
            if group is not None and groups[start] != group:
                yield int(group), [np.concatenate(c) for c in zip(*parts)]
                parts = []
            group = groups[start]
            parts.append([c[start:stop] for c in columns])
    if group is not None:
        yield int(group), [np.concatenate(c) for c in zip(*parts)]


def _store(rows: DataFrame, schema: str, store) -> list:
    """Bring the rows of each value of the first column to one task, store them, and collect the results."""
    key = rows.columns[0]
    return map_arrays(rows.repartition(key).sortWithinPartitions(key), rows.columns, schema, store).collect()


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          piece_tokens: int = PIECE_TOKENS) -> Model:
    """Count words and pairs of words in all rows and store the trie."""
    spark = docs.sparkSession
    path = scratch_path(spark, "ngrams")
    open_path(path)[0].create_dir(open_path(path)[1], recursive=True)
    columns = [id_col, text_col]

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterable[tuple]:
        for _, _, distinct, tokens in token_blocks(batches):
            yield distinct.view(np.int64), np.bincount(tokens)

    counted = (map_arrays(docs, columns, "word long, n long", count_words)
               .groupBy("word").agg(F.sum("n").alias("n")).checkpoint())
    size = counted.agg(F.count("*").alias("words"), F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()
    bits = max(0, math.ceil(math.log2(max(1, size.words / SHARD_WORDS))))
    model = Model(path, bits, size.n, size.words, piece_tokens)

    def store_words(batches: Iterator[pa.RecordBatch]) -> Iterable[tuple]:
        for shard, (words, counts) in _grouped(batches):
            order = np.argsort(words.view(np.uint64))
            EliasFano.save(f"{path}/{shard}-words", words.view(np.uint64)[order])
            save_array(f"{path}/{shard}-tokens.npy", np.append(0, np.cumsum(counts[order])))
            yield [shard], [len(words)], [counts.sum()]

    shard = F.shiftrightunsigned(F.shiftrightunsigned("word", 40), 24 - bits)
    sizes = np.zeros((2, 1 << bits), np.int64)
    for row in _store(counted.select(shard.alias("shard"), "word", "n"), "shard long, words long, n long",
                      store_words):
        sizes[:, row.shard] = row.words, row.n
    first_numbers, first_tokens = np.cumsum(sizes, axis=1) - sizes
    model = replace(model, first_numbers=first_numbers, first_tokens=first_tokens)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterable[tuple]:
        for _, starts, distinct, tokens in token_blocks(batches):
            found = look_up_words(model, distinct)
            first, second, _, counts = distinct_pairs(starts, distinct, tokens)
            successors = found.numbers[second]
            yield (model.piece_of(found.before[first], found.counts[first], successors),
                   found.numbers[first], successors, counts)

    def store_pairs(batches: Iterator[pa.RecordBatch]) -> Iterable[tuple]:
        for piece, (words, successors, counts) in _grouped(batches):
            cut = _store_piece(model, piece, words, successors, counts)
            if len(cut[0]):
                yield cut

    pairs = map_arrays(docs, columns, "piece long, word long, successor long, n long", count_pairs)
    cut: dict[int, int] = {}
    # At most one word a piece is cut.
    for row in _store(pairs, "word long, successors long", store_pairs):
        cut[row.word] = cut.get(row.word, 0) + row.successors
    words = np.array(sorted(cut), np.int64)
    return replace(model, cut_words=words, cut_successors=np.array([cut[w] for w in words.tolist()], np.int64))


def _store_piece(model: Model, piece: int, words: np.ndarray, successors: np.ndarray,
                 counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Store the pairs of a piece; returns its cut words and their successors in it."""
    order = np.lexsort((successors, words))
    words, successors, counts = words[order], successors[order], counts[order]
    new = np.flatnonzero((np.diff(words, prepend=-1) != 0) | (np.diff(successors, prepend=-1) != 0))
    words, successors, counts = words[new], successors[new], np.add.reduceat(counts, new)
    first, last = int(words[0]), int(words[-1])
    totals = _counts_in_order(model, first, last)
    place = words - first
    pointers = np.searchsorted(place, np.arange(last - first + 2))
    sizes = np.diff(pointers)
    # Successors are numbered on after the last one of the word before.
    spans = np.where(sizes > 0, successors[pointers[1:] - 1] + 1, 0)
    EliasFano.save(f"{model.path}/{piece}-pointers", pointers.astype(np.uint64))
    EliasFano.save(f"{model.path}/{piece}-successors",
                   (successors + (np.cumsum(spans) - spans)[place]).astype(np.uint64))
    save_array(f"{model.path}/{piece}-shares.npy", store_log((counts - DISCOUNT) / totals[place]))
    save_array(f"{model.path}/{piece}-first.npy", np.array([first]))
    cut = np.flatnonzero((totals > model.piece_tokens) & (sizes > 0))
    return cut + first, sizes[cut]


def store_log(values: np.ndarray) -> np.ndarray:
    """Values up to 1 as 16-bit steps of their negative log10."""
    return np.minimum(np.round(-np.log10(np.maximum(values, 1e-15)) / _STEP), 65535).astype(np.uint16)


def read_log(stored: np.ndarray) -> np.ndarray:
    return 10.0 ** (-_STEP * stored.astype(np.float64))


@lru_cache(maxsize=2)
def _piece(path: str, piece: int) -> tuple[int, EliasFano, EliasFano, np.ndarray] | None:
    system, place = open_path(f"{path}/{piece}-first.npy")
    if system.get_file_info(place).type == fs.FileType.NotFound:
        return None  # no pair lies in this range of successors
    return (int(load_array(f"{path}/{piece}-first.npy")[0]), EliasFano.load(f"{path}/{piece}-pointers"),
            EliasFano.load(f"{path}/{piece}-successors"), load_array(f"{path}/{piece}-shares.npy"))


def probabilities(model: Model, found: Found, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Smoothed probability of each second word after its first; both are places in ``found``."""
    alone = (found.counts[second] + 1) / model.unseen()
    known = np.flatnonzero(found.numbers[first] >= 0)
    words, successors = found.numbers[first[known]], found.numbers[second[known]]
    pieces = model.piece_of(found.before[first[known]], found.counts[first[known]], successors)
    share, followers = np.zeros(len(known)), np.zeros(len(known), np.int64)
    order = np.argsort(pieces, kind="stable")
    cuts = np.flatnonzero(np.diff(pieces[order], prepend=-1))
    for inside in np.split(order, cuts[1:]) if len(order) else ():
        if (stored := _piece(model.path, int(pieces[inside[0]]))) is None:
            continue
        start, pointers, sequence, shares = stored
        held, back = np.unique(words[inside] - start, return_inverse=True)
        here = (held >= 0) & (held < len(pointers.low) - 1)
        held = np.where(here, held, 0)
        low, high = pointers.values(held).astype(np.int64), pointers.values(held + 1).astype(np.int64)
        high = np.where(here, high, low)
        base = np.where(low > 0, sequence.values(np.maximum(low - 1, 0)) + np.uint64(1), np.uint64(0))
        followers[inside] = (high - low)[back]
        places = sequence.find(base[back] + np.maximum(successors[inside], 0).astype(np.uint64))
        hit = (successors[inside] >= 0) & (places >= low[back]) & (places < high[back])
        share[inside[hit]] = read_log(shares[places[hit]])
    if len(model.cut_words):
        at = np.minimum(np.searchsorted(model.cut_words, words), len(model.cut_words) - 1)
        followers = np.where(model.cut_words[at] == words, model.cut_successors[at], followers)
    result = alone.copy()
    result[known] = share + DISCOUNT * followers / found.counts[first[known]] * alone[known]
    return result


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: tokens, known tokens, and log10 probabilities of the text.

    ``base_score`` comes from word counts alone, ``score`` from the trie.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterable[tuple]:
        for ids, starts, distinct, tokens in token_blocks(batches):
            found = look_up_words(model, distinct)
            first, second, of_token, _ = distinct_pairs(starts, distinct, tokens)
            chances = np.log10(probabilities(model, found, first, second))
            base = np.log10((found.counts + 1) / model.unseen())
            yield (ids, np.diff(starts, append=len(tokens)),
                   np.add.reduceat((found.counts > 0)[tokens], starts, dtype=np.int64),
                   np.full(len(ids), model.tokens), np.add.reduceat(base[tokens], starts),
                   np.add.reduceat(chances[of_token], starts))

    return map_arrays(docs, [id_col, text_col], f"`{id_col}` {kind}, n_tokens long, n_known long, "
                      "train_tokens long, base_score double, score double", run)
