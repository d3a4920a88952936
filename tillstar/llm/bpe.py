"""Byte-level BPE encoding and decoding with a public rank file.

The rank file lists tokens as base64 bytes with their ranks. The tokenizers
library wants merges of token pairs instead, written in an alphabet that maps
each byte to a printable character; both are derived here from the ranks.
Texts are cut by the split pattern in Arrow batches; the distinct pieces are
encoded together and remembered, since a corpus repeats most of them. Decoding
turns ids back into bytes through the reversed byte table, so that a character
split over tokens comes back whole.

Cases: a NULL or empty text has no tokens; strings that look like special
tokens are ordinary text; repeated rows are encoded alike; an empty table gives
no rows.
"""

from __future__ import annotations

import base64
import hashlib
import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import regex
from pyspark.sql import DataFrame
from tokenizers import Regex, Tokenizer, pre_tokenizers

from tillstar.llm.words import map_rows

#: How the published rank files cut a text before merging.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")

#: Distinct pieces a task remembers before it starts anew; bounds its memory.
REMEMBERED_PIECES = 400_000


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte value.

    Printable Latin-1 bytes stand for themselves; the others take the
    characters from 256 on, in order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


def read_ranks(lines: Iterable[bytes]) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merges_of(ranks: dict[bytes, int]) -> list[tuple[bytes, bytes]]:
    """For every longer token, the pair that merging by lower ranks ends in."""
    merges = []
    for token, rank in sorted(ranks.items(), key=lambda item: item[1]):
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            best = min(range(len(parts) - 1),
                       key=lambda i: ranks.get(parts[i] + parts[i + 1], rank))
            if ranks.get(parts[best] + parts[best + 1], rank) >= rank:
                break
            parts[best:best + 2] = [parts[best] + parts[best + 1]]
        if len(parts) == 2:
            merges.append((parts[0], parts[1]))
    return merges


class ByteBPE:
    """Encoder and decoder for one rank file, given as its content."""

    def __init__(self, content: bytes):
        ranks = read_ranks(content.splitlines())
        alphabet = byte_alphabet()
        spell = lambda token: "".join(alphabet[b] for b in token)
        model = {"type": "BPE", "dropout": None, "unk_token": None,
                 "continuing_subword_prefix": None, "end_of_word_suffix": None,
                 "fuse_unk": False, "byte_fallback": False, "ignore_merges": False,
                 "vocab": {spell(token): rank for token, rank in ranks.items()},
                 "merges": [[spell(a), spell(b)] for a, b in merges_of(ranks)]}
        self.tokenizer = Tokenizer.from_str(json.dumps(
            {"version": "1.0", "truncation": None, "padding": None, "added_tokens": [],
             "normalizer": None, "pre_tokenizer": None, "post_processor": None,
             "decoder": None, "model": model}))
        self.tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False)
        byte_of = {char: byte for byte, char in enumerate(alphabet)}
        self.token_bytes = {i: bytes(map(byte_of.__getitem__, token))
                            for token, i in self.tokenizer.get_vocab().items()}
        self.rare_split = pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated")
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        pieces = [self.pieces(text) for text in texts]
        if len(self.known) > REMEMBERED_PIECES:
            self.known.clear()
        new = list({piece for one in pieces for piece in one}.difference(self.known))
        if new:
            found = self.tokenizer.encode(new, is_pretokenized=True, add_special_tokens=False)
            ids = np.array(found.ids, "<u4").tobytes()
            ends = 4 * np.cumsum(np.bincount(found.word_ids, minlength=len(new)))
            start = 0
            for piece, end in zip(new, ends.tolist()):
                self.known[piece] = ids[start:end]
                start = end
        return [b"".join(map(self.known.__getitem__, one)) for one in pieces]

    def pieces(self, text: str) -> list[str]:
        """The matches of the split pattern.

        Beyond the basic plane the two regular expression engines know letters
        of different Unicode versions; there the tokenizers library decides.
        """
        if len(text.encode("utf-16-le")) == 2 * len(text):
            return self.split(text)
        return [piece for piece, _ in self.rare_split.pre_tokenize_str(text)]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist()))

    def offsets(self, text: str, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First character of each token and the one after its last.

        A character whose bytes lie in several tokens belongs to each of them.
        """
        ends = np.cumsum([len(self.token_bytes[i]) for i in ids.tolist()], dtype=np.int64)
        raw = np.frombuffer(text.encode(), np.uint8)
        char_of = np.cumsum((raw & 0xC0) != 0x80) - 1
        starts = np.concatenate(([0], ends[:-1])) if len(ends) else ends
        return char_of[starts], char_of[ends - 1] + 1


@lru_cache(maxsize=2)
def _coder(content: bytes) -> ByteBPE:
    return ByteBPE(content)


def read_rank_file(path: str | None = None) -> bytes:
    """A rank file's content; by default the multilingual one in TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        return file.read()


def _encoded(rows: Iterator[tuple], content: bytes) -> Iterator[tuple]:
    """Rows (key, text), in blocks, as (key, text, ids)."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks fill the cores
    coder = _coder(content)
    while block := list(islice(rows, 256)):
        texts = [text or "" for _, text in block]
        for (key, _), text, ids in zip(block, texts, coder.encode(texts)):
            yield key, text, np.frombuffer(ids, "<u4")


def encode_documents(docs: DataFrame, content: bytes, id_col: str = "doc_id",
                     text_col: str = "text", offsets: bool = True) -> DataFrame:
    """Token ids of every document, by default with the characters each token covers."""
    kind = docs.schema[id_col].dataType.simpleString()

    def encode(rows: Iterator[tuple]) -> Iterable[tuple]:
        for key, text, ids in _encoded(rows, content):
            yield key, ids, *(_coder(content).offsets(text, ids) if offsets else ())

    return map_rows(docs, [id_col, text_col], f"`{id_col}` {kind}, ids array<int>"
                    + ", starts array<int>, ends array<int>" * offsets, encode)


def decode_documents(encoded: DataFrame, content: bytes, id_col: str = "doc_id",
                     ids_col: str = "ids") -> DataFrame:
    """The bytes of every row of token ids; NULL ids give no bytes."""
    kind = encoded.schema[id_col].dataType.simpleString()

    def decode(rows: Iterator[tuple]) -> Iterable[tuple]:
        coder = _coder(content)
        for key, ids in rows:
            yield key, coder.decode(np.array(ids or [], np.int64))

    return map_rows(encoded, [id_col, ids_col], f"`{id_col}` {kind}, content binary", decode)


def round_trip_digests(docs: DataFrame, content: bytes, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Per document, the token count and digests of its ids and decoded bytes.

    Encoding and decoding share one pass, so no ids are stored or moved.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def digest(rows: Iterator[tuple]) -> Iterable[tuple]:
        coder = _coder(content)
        for key, _, ids in _encoded(rows, content):
            yield (key, len(ids), hashlib.sha256(ids.tobytes()).hexdigest(),
                   hashlib.sha256(coder.decode(ids)).hexdigest())

    return map_rows(docs, [id_col, text_col], f"`{id_col}` {kind}, n_tokens long, "
                    "ids_sha256 string, decoded_sha256 string", digest)
