"""Licence notices in texts, found with a positional index of rare words.

Every known notice is indexed by its rarest words: the ones that the fewest
documents contain. For each text, the places of those words vote for where a
notice would have to start; a start with two votes or more is a candidate, and
it counts only if the notice's key phrase stands at its exact place. The score
is the share of the notice's words found in place.

Everything is a column expression on the row itself, so no text is moved
between partitions.

Cases: a NULL or empty text has no words, no labels and score 0; a text may
carry several licences; repeated rows are labelled alike; an empty table gives
no rows. Notices are matched on lower-case words of ASCII letters and digits
or any other script.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_GAP = r"[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"

#: Label, key phrase and words of each notice.
Notices = tuple[tuple[str, str, str], ...]

#: Phrases that name a licence outright, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Standard notices: label, key phrase, words of the notice. The key phrase is part of the notice.
NOTICES = (
    ("mit", "the mit license", "released under the mit license"),
    ("mit", "free of charge to any person obtaining",
     "permission is hereby granted free of charge to any person obtaining a copy of this "
     "software and associated documentation files"),
    ("apache", "the apache license", "licensed under the apache license version 2 0"),
    ("gpl", "the gnu general public license",
     "this work is licensed under the gnu general public license version 3"),
    ("gpl", "the terms of the gnu general public license",
     "redistribute it and or modify it under the terms of the gnu general public license as "
     "published by the free software foundation"),
    ("lgpl", "gnu lesser general public license",
     "under the terms of the gnu lesser general public license as published by the free "
     "software foundation"),
    ("bsd", "redistribution and use in source and binary forms",
     "redistribution and use in source and binary forms with or without modification are "
     "permitted provided that the following conditions are met"),
    ("mpl", "the mozilla public license",
     "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("cc-by", "under cc by 4 0", "licensed under cc by 4 0"),
    ("cc-by-sa", "under cc by sa 4 0", "licensed under cc by sa 4 0"),
    ("cc-by-nc", "under cc by nc 4 0", "licensed under cc by nc 4 0"),
    ("cc-by", "creative commons attribution 4 0",
     "this work is licensed under a creative commons attribution 4 0 international license"),
    ("cc0", "cc0 1 0 universal", "dedicated to the public domain under cc0 1 0 universal"),
    ("isc", "permission to use copy modify and or distribute this software",
     "permission to use copy modify and or distribute this software for any purpose with or "
     "without fee is hereby granted"),
    ("unlicense", "free and unencumbered software",
     "this is free and unencumbered software released into the public domain"),
    ("epl", "the eclipse public license",
     "made available under the terms of the eclipse public license"),
    ("artistic", "the artistic license", "under the terms of the artistic license"),
    ("boost", "the boost software license", "distributed under the boost software license version 1 0"),
    ("boost", "free of charge to any person or organization obtaining",
     "permission is hereby granted free of charge to any person or organization obtaining a copy of "
     "the software and accompanying documentation covered by this license"),
)
#: Rare words of a notice that are indexed.
RARE_WORDS = 3


def _texts(words: list[str]) -> str:
    return "array(" + ", ".join(f"'{word}'" for word in words) + ")"


def split_words(docs: DataFrame, text_col: str) -> DataFrame:
    """The rows with their lower-case words in a column ``words``."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    plain = F.translate(F.coalesce(docs[text_col], F.lit("")), upper, lower)
    cut = docs.withColumn("cut", F.split(plain, WORD_GAP.replace(r"\\", "\\")))
    # A text that starts or ends with a gap leaves an empty word there.
    return cut.withColumn("words", F.expr(
        "slice(cut, 1 + int(cut[0] = ''), greatest(0, size(cut) - int(cut[0] = '')"
        " - int(size(cut) > 1 AND cut[size(cut) - 1] = '')))")).drop("cut")


def word_frequencies(docs: DataFrame, text_col: str = "text",
                     notices: Notices = NOTICES) -> dict[str, int]:
    """For each word of the notices, how many texts contain it."""
    vocabulary = sorted({word for *_, notice in notices for word in notice.split()})
    counts = (split_words(docs.select(text_col), text_col)
              .select(F.explode(F.expr(f"array_intersect(words, {_texts(vocabulary)})")).alias("w"))
              .groupBy("w").count())
    return dict.fromkeys(vocabulary, 0) | {r["w"]: r["count"] for r in counts.collect()}


def positional_index(frequencies: dict[str, int], notices: Notices = NOTICES) -> dict[str, list[tuple[int, int]]]:
    """Notice number and place in the notice of each notice's rarest words.

    Words that no document contains come last, since they can find nothing.
    """
    index: dict[str, list[tuple[int, int]]] = {}
    for number, (_, _, notice) in enumerate(notices):
        words = notice.split()
        idf = {word: -math.log(frequencies.get(word) or math.inf) for word in words}
        places = sorted(range(len(words)), key=lambda p: (-idf[words[p]], p))[:RARE_WORDS]
        for place in places:
            index.setdefault(words[place], []).append((number, place))
    return index


def find_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  frequencies: dict[str, int] | None = None, notices: Notices = NOTICES) -> DataFrame:
    """Named licences, labels of recognised notices and a score, per document.

    ``notices`` can be extended or replaced; its words are lower-case and separated by
    one blank, and a text is matched by them as they stand.
    """
    index = positional_index(frequencies or word_frequencies(docs, text_col, notices), notices)
    postings = "map(" + ", ".join(
        f"'{word}', array(" + ", ".join(f"struct({n} AS notice, {p} AS place)" for n, p in found)
        + ")" for word, found in index.items()) + ")"
    known = "array(" + ", ".join(
        f"struct('{label}' AS label, {_texts(notice.split())} AS words, {_texts(key.split())} AS key, "
        f"{notice.split(key)[0].count(' ')} AS key_place)" for label, key, notice in notices) + ")"
    phrases = "array(" + ", ".join(
        f"struct('{label}' AS label, {_texts(phrase.split())} AS words)"
        for phrase, label in PHRASES.items()) + ")"
    last_words = sorted({phrase.split()[-1] for phrase in PHRASES})

    def places_of(words: list[str]) -> str:
        return (f"filter(transform(words, (w, i) -> IF(w IN ({str(words)[1:-1]}), i, NULL)),"
                " i -> i IS NOT NULL)")

    rows = split_words(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "text")
    rows = rows.select(
        "id", "words", F.expr(places_of(last_words)).alias("ends"),
        F.expr(places_of(sorted(index))).alias("rare"))
    rows = rows.select("id", "words", F.expr(
        f"""flatten(transform({phrases}, phrase -> transform(
              filter(ends, i -> i + 1 >= size(phrase.words) AND
                slice(words, greatest(1, i + 2 - size(phrase.words)), size(phrase.words)) = phrase.words),
              i -> struct(i + 1 - size(phrase.words) AS start, phrase.label AS label))))""").alias("named"),
        F.expr(
        f"""array_sort(flatten(transform(rare, i -> transform({postings}[words[i]],
              p -> struct(p.notice AS notice, i - p.place AS start)))))""").alias("votes"))
    rows = rows.select("id", "words", "named", F.expr(
        "array_distinct(filter(votes, (v, k) -> v = get(votes, k + 1)))").alias("starts"))
    rows = rows.select("id", "words", "named", F.expr(
        f"""filter(transform(starts, s -> struct(s.start AS start, {known}[s.notice] AS notice)),
              s -> s.start + s.notice.key_place >= 0 AND
                slice(words, greatest(1, s.start + s.notice.key_place + 1), size(s.notice.key))
                  = s.notice.key)""").alias("found"))
    return rows.select(
        F.col("id").alias(id_col), F.size("words").cast("long").alias("n_words"),
        F.size("named").cast("long").alias("n_base"),
        F.expr("array_min(named.start)").cast("long").alias("first_word"),
        F.expr("array_max(named.start)").cast("long").alias("last_word"),
        F.expr("array_join(array_sort(array_distinct(named.label)), ',')").alias("base_labels"),
        F.expr("array_join(array_sort(array_union(named.label, found.notice.label)), ',')")
        .alias("labels"),
        F.expr("""coalesce(array_max(transform(found, s -> size(filter(s.notice.words,
                    (w, p) -> w = get(words, s.start + p))) / size(s.notice.words))), 0D)""")
        .alias("score"))
