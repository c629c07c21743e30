"""Repeated passages against a count of every substring."""

import hashlib
from collections import Counter

import pytest

from kestrel.llm import passages

SCHEMA = "doc_id long, text string, spans int, text_a string"


def plain(texts, length):
    """(bytes, removed, spans, rest) of each text, from all its substrings."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    for d in data:
        gone = bytearray(len(d) + 1)
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        spans = sum(gone[i] and not (i and gone[i - 1]) for i in range(len(d)))
        yield len(d), sum(gone), spans, bytes(x for x, g in zip(d, gone) if not g)


def found(spark, texts, length):
    docs = spark.createDataFrame([(i, t, 1, "clash") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    return [(r.n_bytes, r.n_bytes - len(r.rest), len(r.spans or ()), bytes(r.rest))
            for r in sorted(passages.remove_repeated_passages(docs, length=length).collect())]


def prose(start, count):
    """Invented words, different for each start."""
    return " ".join(hashlib.md5(f"{start} {i}".encode()).hexdigest()[:3 + i % 6] for i in range(count))


@pytest.mark.parametrize("length", [30, 200])
def test_same_bytes_go_as_by_counting_substrings(spark, length):
    shared, other = prose("shared", 80), prose("other", 60)
    texts = [None, "", "short", "short", "é" * length, "ab" * length, prose(1, 90), prose(1, 90), prose(1, 90)[:-1] + "é",
             prose(2, 50) + shared + prose(3, 50), shared + prose(4, 20), prose(5, 9) + shared, shared[3:-2],
             other + prose(6, 30) + other, prose(7, 40) + other[:length], other[1:length], prose(8, 200)]
    assert found(spark, texts, length) == list(plain(texts, length))


def test_texts_longer_than_a_stretch(spark, monkeypatch):
    monkeypatch.setattr(passages, "STRETCH", 700)
    finder = passages.SuffixRuns(50)
    assert len(finder.up) == 751
    shared = prose("shared", 700)
    texts = [prose(1, 500) + shared + prose(2, 300), prose(3, 90) + shared, "x y z " * 600, prose(4, 600)]
    assert found(spark, texts, 50) == list(plain(texts, 50))


def test_a_passage_of_exactly_the_length_counts_and_a_shorter_one_does_not(spark):
    shared = prose("shared", 90)
    texts = [f"1{shared[:200]}2", f"3{shared[:200]}4", f"5{shared[210:409]}6", f"7{shared[210:409]}8"]
    assert [r[1] for r in found(spark, texts, 200)] == [200, 200, 0, 0]


def test_empty_table(spark):
    assert found(spark, [], 200) == []
