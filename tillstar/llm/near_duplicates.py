"""Near-duplicate documents by bottom-k sketches and exact Jaccard similarity.

A document's set holds the hashes of its word shingles; its sketch keeps the
smallest of them. The steps:

1. Documents with equal sets form a class; only one per class goes on.
2. Inverted lists of the retained values count how many classes hold each. Two
   sets that are similar enough share a good part of their sketches, so a class
   with few shared values is out, and each class needs to look only at its
   rarest shared values: common passages do not bring unrelated texts together.
3. Classes that meet in a list form candidate groups, found as connected
   components of one edge per list entry, so no pairs are made.
4. Each group is cut into blocks of bounded size, and every two blocks meet in
   one task. There the retained values that two sets share rule most pairs out,
   then their similarity as estimated from the smallest values of both sketches
   together. The exact similarity of full sets confirms links, and only the
   links that join documents not yet joined are kept.
5. Components of the confirmed links name each document's group.

Two sets at the least similarity fail to share the retained values asked for
with a probability of about one in a million; nothing else is approximate.

Cases: a document without words, or with a NULL text, is linked with nothing;
one with fewer words than a shingle has its whole text as its only shingle; rows
with the same id count as one document; a NULL id is linked with nothing; an
empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.components import connected_components
from tillstar.llm.words import find_words, map_rows, mix, ngram_hashes, to_bytes
from tillstar.session import ensure_checkpoint_dir

SHINGLE_WORDS = 5
MIN_PERCENT = 80
SKETCH_SIZE = 32
#: Least estimate, from the sketches, for two sets that are similar enough.
MIN_SHARED = 0.44
#: Most documents, and about the most shingles, of a block.
BLOCK_DOCUMENTS = 400
BLOCK_SHINGLES = 1_000_000


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of a text's word shingles; A-Z count as a-z."""
    hashes = find_words(to_bytes(text).lower())[2]
    if 0 < len(hashes) < words:
        return mix(ngram_hashes(hashes, len(hashes)) + np.uint64(len(hashes)))
    return np.unique(mix(ngram_hashes(hashes, words)))


def sketch_documents(docs: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame:
    """``id``, ``n_shingles``, ``digest`` of the set and its ``sketch``."""
    kind = docs.schema[id_col].dataType.simpleString()

    def sketch(rows: Iterator[tuple]) -> Iterable[tuple]:
        for key, text in rows:
            found = shingle_set(text, words)
            digest = hashlib.blake2b(found.tobytes(), digest_size=16).digest()
            yield key, len(found), digest, found[:SKETCH_SIZE].view(np.int64)

    return map_rows(docs, [id_col, text_col],
                    f"id {kind}, n_shingles long, digest binary, sketch array<long>", sketch)


def candidate_groups(classes: DataFrame) -> DataFrame:
    """``id`` and ``root`` of classes that may be similar to another one."""
    held = classes.select("id", F.size("sketch").alias("retained"),
                          F.explode("sketch").alias("value"))
    lists = held.groupBy("value").count().where("count > 1")
    least = F.greatest(F.lit(1), F.floor(F.col("retained") * MIN_SHARED)).cast("int")
    # The rarest shared values of a class: a similar one shares at least one of them.
    keys = (held.join(lists, "value").groupBy("id", "retained")
            .agg(F.array_sort(F.collect_list(F.struct("count", "value"))).alias("shared"))
            .where(F.size("shared") >= least)
            .select("id", F.explode(F.slice("shared", F.lit(1), F.size("shared") - least + 1))
                    .alias("key"))
            .select("id", "key.value").checkpoint())
    hubs = keys.groupBy("value").agg(F.min("id").alias("hub"))
    groups = connected_components(keys.join(hubs, "value").select("id", "hub"))
    return (groups.select(F.col("node").alias("id"), "root")
            .union(groups.select("root", "root").distinct()))


def estimate_similarity(sketches: np.ndarray, sketch: np.ndarray) -> np.ndarray:
    """Similarity of sets to another, from the smallest values of the two sketches' union.

    Sketches are sorted; those of small sets are filled up with -1.
    """
    both = np.sort(np.hstack([sketches, np.broadcast_to(sketch, sketches.shape)]), axis=1)
    real = both[:, 1:] >= 0
    again = real & (both[:, 1:] == both[:, :-1])
    distinct = (both[:, :1] >= 0) + np.cumsum(real & ~again, axis=1)
    size = np.minimum(distinct[:, -1], SKETCH_SIZE)
    return (again & (distinct <= SKETCH_SIZE)).sum(axis=1) / size


def block_links(sets: list[np.ndarray], min_percent: int) -> list[tuple[int, int]]:
    """Links that join all similar sets, by exact similarity, without redundant ones.

    Starting from the set whose shingles are the most common, everything similar
    is joined and leaves the search, so close groups take few comparisons.
    """
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    rank = np.arange(len(codes)) - np.repeat(offsets[:-1], sizes)
    common = counts[codes] > 1
    central = np.bincount(owner, counts[codes], len(sets)) / sizes
    retained = np.minimum(sizes, SKETCH_SIZE)
    left_codes, left_owner = codes[common], owner[common]
    top = common & (rank < SKETCH_SIZE)
    top_codes, top_owner = codes[top], owner[top]
    sketches = np.full((len(sets), SKETCH_SIZE), -1)
    sketches[owner[rank < SKETCH_SIZE], rank[rank < SKETCH_SIZE]] = codes[rank < SKETCH_SIZE]
    waiting = np.ones(len(sets), bool)
    mark = np.zeros(len(counts), bool)
    links: list[tuple[int, int]] = []
    for seed in np.argsort(-central, kind="stable").tolist():
        if not waiting[seed]:
            continue
        waiting[seed] = False
        queue = [seed]
        while queue:
            one = queue.pop()
            own = codes[offsets[one]:offsets[one + 1]]
            mark[own[:SKETCH_SIZE]] = True
            shared = np.bincount(top_owner[mark[top_codes]], minlength=len(sets))
            mark[own] = True
            likely = waiting & (shared >= np.maximum(
                1, np.floor(np.minimum(retained, retained[one]) * MIN_SHARED)))
            maybe = np.flatnonzero(likely)
            likely[maybe] = estimate_similarity(sketches[maybe], sketches[one]) >= MIN_SHARED - 0.5 / SKETCH_SIZE
            if likely.any():
                both = np.bincount(left_owner[mark[left_codes]], minlength=len(sets))
                near = np.flatnonzero(
                    likely & (100 * both >= min_percent * (sizes + sizes[one] - both)))
                if len(near):
                    links += [(one, other) for other in near.tolist()]
                    queue += near.tolist()
                    waiting[near] = False
                    stays = waiting[left_owner]
                    left_codes, left_owner = left_codes[stays], left_owner[stays]
                    stays = waiting[top_owner]
                    top_codes, top_owner = top_codes[stays], top_owner[stays]
            mark[own] = False
    return links


def confirmed_links(docs: DataFrame, groups: DataFrame, id_col: str, text_col: str, words: int,
                    min_percent: int) -> DataFrame:
    """``a`` and ``b``: links that join all similar documents of each group."""
    sizes = groups.groupBy("root").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_DOCUMENTS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES))
        .cast("int").alias("blocks"))
    dealt = (groups.join(sizes, "root")
             .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("id", F.xxhash64("root", F.least("block", "other"),
                                      F.greatest("block", "other")).alias("task")))
    texts = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
             .join(groups.select("id"), "id", "left_semi"))
    kind = docs.schema[id_col].dataType.simpleString()

    def pack(rows: Iterator[tuple]) -> Iterable[tuple]:
        for key, text in rows:
            yield key, shingle_set(text, words).tobytes()

    packed = map_rows(texts, ["id", "text"], f"id {kind}, shingles binary", pack)

    def link(rows: Iterator[tuple]) -> Iterable[tuple]:
        for _, block in groupby(rows, key=lambda row: row[0]):
            members = {key: np.frombuffer(found, np.uint64) for _, key, found in block}
            ids = list(members)
            for a, b in block_links(list(members.values()), min_percent):
                yield ids[a], ids[b]

    ready = packed.join(dealt, "id").repartition("task").sortWithinPartitions("task")
    return map_rows(ready, ["task", "id", "shingles"], f"a {kind}, b {kind}", link)


def find_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = SHINGLE_WORDS,
                         min_percent: int = MIN_PERCENT) -> DataFrame:
    """Per document: its number of shingles, its group's smallest id, and ``kept``.

    ``kept`` is true for one document of each group, the one with that id.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sketches = sketch_documents(docs, id_col, text_col, shingle_words).checkpoint()
    linked = sketches.where("id IS NOT NULL AND n_shingles > 0")
    classes = (linked.groupBy("digest")
               .agg(F.min(F.struct("id", "n_shingles", "sketch")).alias("least"))
               .select("digest", "least.*").checkpoint())
    groups = (candidate_groups(classes).join(classes.select("id", "n_shingles"), "id")
              .checkpoint())
    links = confirmed_links(docs, groups, id_col, text_col, shingle_words, min_percent)
    # Equal ids in two classes are one document, so classes are linked by id alone.
    same = linked.join(classes.select("digest", F.col("id").alias("first")), "digest")
    roots = connected_components(
        links.union(same.where("id != first").select("id", "first")))
    return (sketches.join(roots, sketches["id"] == roots["node"], "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.coalesce("root", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     **options) -> DataFrame:
    """The rows, with all their columns, without copies and near copies.

    Rows without an id lose only exact repeats.
    """
    found = find_near_duplicates(docs, id_col, text_col, **options)
    gone = found.where("NOT kept").select(id_col).distinct()
    return docs.join(gone, id_col, "left_anti").select(*docs.columns).dropDuplicates(
        [id_col, text_col])
