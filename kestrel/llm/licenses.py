"""License scan: a positional index of rare licence words.

Words that are rare tell most about a licence notice.  The scan first counts in how many
texts of the table each licence word stands, and indexes those words of each notice that
have the highest inverse document frequency (IDF) among its own.  For each text it looks up
where the notices have its indexed words, and counts how many agree on one position of the
notice in the text.  A notice counts as found where enough of them agree and the text has
every phrase that the notice must have.  Words are ranked within their notice and only
those in place count, so neither a second notice nor licence words elsewhere in the text
can hide a notice.
"""

from __future__ import annotations

from itertools import pairwise
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.tables import let, read_table, written

#: Letters, digits and everything beyond ASCII, in lower case.
TOKEN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that name a licence family wherever they stand.
FAMILIES = (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))

#: (label, notice, phrases that a text must have).  Public licence notices.
NOTICES = (
    ("mit-notice", "released under the mit license", ("mit license",)),
    ("mit-text", "permission is hereby granted free of charge to any person obtaining a copy of this software "
     "and associated documentation files to deal in the software without restriction",
     ("permission is hereby granted free of charge",)),
    ("apache-2.0", "licensed under the apache license version 2 0", ("apache license", "version 2")),
    ("gpl-3.0", "this work is licensed under the gnu general public license version 3",
     ("gnu general public license version 3",)),
    ("gpl-2.0", "this work is licensed under the gnu general public license version 2",
     ("gnu general public license version 2",)),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
     "provided that the following conditions are met", ("redistribution and use in source and binary forms",)),
    ("cc-by", "licensed under cc by 4 0", ("cc by 4",)),
    ("cc-by-nc", "licensed under cc by nc 4 0", ("cc by nc",)),
    ("cc-by-sa", "licensed under cc by sa 4 0", ("cc by sa",)),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
     "granted provided that the above copyright notice and this permission notice appear in all copies",
     ("permission to use copy modify", "with or without fee")),
    ("lgpl", "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser "
     "general public license as published by the free software foundation", ("gnu lesser general public license",)),
    ("gpl-header", "this program is free software you can redistribute it and or modify it under the terms of the gnu "
     "general public license as published by the free software foundation", ("terms of the gnu general public license",)),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0",
     ("mozilla public license",)),
)


def document_frequency(words: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """In how many rows of ``words`` (arrays in the column ``words``) each of ``vocabulary`` stands.

    No more rows than ``vocabulary`` has words come to the driver.
    """
    present = F.array_intersect("words", F.array(*[F.lit(w) for w in vocabulary]))
    return {r["word"]: r["n"] for r in words.select(F.explode(present).alias("word")).groupBy("word").agg(F.count("*").alias("n")).collect()}


def telling_words(notice: str, frequency: dict[str, int], share: float = 0.75, least: int = 4) -> set[str]:
    """The ``share`` of the notice's words with the highest IDF, ``least`` of them at least.

    Words that no text has cannot be found and do not count; ties go by the alphabet.
    """
    known = sorted((w for w in set(notice.split()) if w in frequency), key=lambda w: (frequency[w], w))
    return set(known[:max(least, ceil(share * len(known)))])


def _places(words: Column, phrase: str) -> Column:
    """Where the words of ``phrase`` stand one after the other: the places of the first."""
    parts = phrase.split()
    last = len(parts) - 1
    ends = F.filter(F.transform(words, lambda w, i: F.when(w == parts[last], i)), lambda i: i.isNotNull())
    return F.transform(F.filter(ends, lambda i: _all_true(
        [F.get(words, i - last + k) == parts[k] for k in range(last)])), lambda i: (i - last).cast("long"))


def _all_true(conditions: list[Column]) -> Column:
    """True where every condition is; a missing word makes it false."""
    result = F.lit(True)
    for c in conditions:
        result = result & F.coalesce(c, F.lit(False))
    return result


def scan_licenses(docs: DataFrame, text: str = "text", keep=("doc_id",), notices=NOTICES,
                  full_share: int = 6, least_agreement: float = 0.6) -> DataFrame:
    """Return ``keep`` of every row with its licences.

    n_words; families: array of (label, place) for each family phrase; notices: array
    of (label, place, share), one for each place where the notice's telling words stand at
    the right distance.  ``full_share`` of them, or all of a notice that has fewer, make
    a share of 1.  Null texts are empty; repeated rows each get their result; other
    columns are ignored.  The texts are read twice, first for the frequency of words.
    """
    # Lower-casing beyond A-Z changes neither the number of words nor any word looked for.
    split = F.regexp_extract_all(F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit(TOKEN), F.lit(0)).alias("words")
    frequency = document_frequency(docs.select(split), sorted({w for _, notice, _ in notices for w in notice.split()}))
    telling = {label: telling_words(notice, frequency) for label, notice, _ in notices}
    vocabulary = sorted(set().union(*telling.values())) or [""]
    phrases = sorted({p for _, _, needed in notices for p in needed})
    words = F.col("words")
    known = F.array(*[F.lit(w) for w in vocabulary])
    families = F.concat(*[F.transform(_places(words, phrase), _labelled(label)) for phrase, label in FAMILIES])
    hits = F.filter(F.transform(words, lambda w, i: F.struct(
        w.alias("word"), i.alias("at"), F.get(words, i + 1).alias("next"))),
                    lambda x: x["word"].isin(vocabulary))
    present = let(F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" ")), lambda body: F.filter(
        F.array(*[F.lit(p) for p in phrases]), lambda p: body.contains(F.concat(F.lit(" "), p, F.lit(" ")))))
    some = F.arrays_overlap(words, known)
    rows = written(
        docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*keep).alias("kept"), split)
        .select("row", "kept", F.size("words").cast("long").alias("n_words"),
                F.when(F.array_contains("words", "license"), families).alias("families"),
                F.when(some, hits).alias("hits"), F.when(some, present).alias("phrases")), "license-words")

    postings = docs.sparkSession.createDataFrame(
        [(w, after, label, at, needed) for label, notice, needed in notices
         for at, (w, after) in enumerate(pairwise([*notice.split(), None])) if w in telling[label]],
        "word string, notice_next string, label string, notice_at int, needed array<string>")
    enough = {label: max(min(full_share, len(own)), 1) for label, own in telling.items()}
    sizes = F.create_map(*[F.lit(x) for pair in enough.items() for x in pair])

    found = (rows.where((F.size("hits") > 0) & (F.size("phrases") > 0))
             .select("row", "phrases", F.explode("hits").alias("hit"))
             .select("row", "phrases", "hit.*")
             .join(F.broadcast(postings), "word")
             .where(F.size(F.array_except("needed", "phrases")) == 0)
             .groupBy("row", "label", (F.col("at") - F.col("notice_at")).cast("long").alias("place"))
             .agg(F.count("*").alias("agree"), F.count_if(F.col("next") == F.col("notice_next")).alias("followed"))
             .withColumn("share", F.least(F.col("agree") / F.element_at(sizes, F.col("label")), F.lit(1.0)))
             .where(F.col("share") >= least_agreement)
             # Versions of a notice differ only in the word after a rare one: the version in place wins.
             .groupBy("row", "place").agg(F.max("followed").alias("most"),
                                          F.collect_list(F.struct("label", "place", "share", "followed")).alias("claims"))
             .select("row", F.explode(F.filter("claims", lambda x: x["followed"] == F.col("most"))).alias("claim"))
             .groupBy("row").agg(F.sort_array(F.collect_list(
                 F.struct("claim.label", "claim.place", "claim.share"))).alias("notices")))
    return rows.select("row", "kept", "n_words", "families").join(found, "row", "left").select(
        "kept.*", "n_words",
        F.coalesce("families", F.array().cast("array<struct<label:string,place:bigint>>")).alias("families"),
        F.coalesce("notices", F.array().cast("array<struct<label:string,place:bigint,share:double>>")).alias("notices"))


def _labelled(label: str):
    return lambda place: F.struct(F.lit(label).alias("label"), place.alias("place"))


def license_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence labels of each document, with the places of the family phrases.

    ``score``: the largest share of a notice's rare words found in place; 0 without a notice.
    """
    places = F.col("families.place")

    def joined(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return scan_licenses(read_table(spark, base_dir, "documents")).select(
        "doc_id", "n_words", F.size(places).cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        joined(F.col("families.label")).alias("base_labels"),
        joined(F.concat("families.label", "notices.label")).alias("labels"),
        F.coalesce(F.array_max("notices.share"), F.lit(0.0)).alias("score"))
