"""Whole reports and the pipeline against plain Python over random texts.

All texts are made up for the tests; the credentials in them are invented.
"""

import hashlib
import os
import random
import re
from collections import Counter
from itertools import combinations

import pytest

import corpus_pipeline
from kestrel.llm import licenses, near_duplicates, secrets, urls
from kestrel.llm.tables import read_table

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def credentials(text):
    """(start, order, kind, end) of the credentials of known form."""
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    return sorted(found + [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32])


def random_texts(parts, seed, n=300):
    rng = random.Random(seed)
    return [None, ""] + ["".join(rng.choices(parts, k=rng.randrange(1, 40))) for _ in range(n)]


def save(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return str(folder)


DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def save_documents(spark, folder, texts):
    return save(spark, folder, "documents", [(i, t, "en", f"s{i % 5}", None) for i, t in enumerate(texts)], DOCUMENTS)


def test_secret_report(spark, tmp_path):
    texts = random_texts(["password", "PassWd", "\u017fecret", "secret", "toKen", "api_key", "apikey", " ", " ", "=", ":", '"', "'", "\n", "é", "😀",
                          "short", "LongValue_1234", "AKIA", "AKIAAKIA12345678", "0123456789abcdef", "ABC", ".", "/"], 1)
    rows = secrets.secret_report(spark, save_documents(spark, tmp_path, texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        found = credentials(texts[r.doc_id] or "")
        kinds = Counter(kind for _, _, kind, _ in found)
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in found)
        assert (r.n_assign, r.n_access, r.n_hex) == (kinds["assign"], kinds["access"], kinds["hex"]), texts[r.doc_id]
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert set(filter(None, listed.split(","))) <= set(r.spans.split(","))


def test_license_report(spark, tmp_path):
    texts = random_texts(["MIT", "mit", "License", "LICENSE", "apache", "general", "public", " ", " ", " ", "-", "\n", "é", "\u0130", "\u212a", "2", "x"], 2)
    rows = licenses.license_report(spark, save_documents(spark, tmp_path, texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), texts[r.doc_id] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        found = [(i, label) for phrase, label in (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))
                 for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
        places, labels = [i for i, _ in found], {label for _, label in found}
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (
            len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted(labels))), texts[r.doc_id]
        assert labels <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_url_report(spark, tmp_path):
    links = random_texts(["http", "://", "://", "example", "Example", ".", ".", "org", "ORG", "com", "de", "net", "/", "/", "es/", "en/1", "fr/", "?", "#", "é"], 3, 600)
    links += ["http://example.org/en/12", "http://a.Example.org/es/x", "x://com/fr/", "x://comfr/", "x://www.com/de/?a", "x://org", "x://org?/", "://org/"]
    rules = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("allow", "com", "/fr/"), ("block", "com", "/de/")]
    rows = urls.url_report(spark, save(spark, tmp_path, "pages", [(i, u, None) for i, u in enumerate(links)],
                                       "page_id long, url string, html string")).collect()
    assert len(rows) == len(links)
    for r in rows:
        host, path = "", ""
        if "://" in (links[r.page_id] or ""):
            host, path = re.match(r"(?s)([^/?#]*)([^?#]*)", links[r.page_id].split("://", 1)[1]).groups()
            host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fitting = [(len(h + p), h + p, verdict) for verdict, h, p in rules if ("." + host).endswith("." + h) and path.startswith(p)]
        assert (r.host, r.path, r.rule) == (host, path, max(fitting)[1] if fitting else None), links[r.page_id]
        assert r.verdict == max(fitting)[2] if fitting else r.verdict in ("allow", "block")


def runs(text):
    words = (text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))}


def groups_of(texts, least=0.8):
    """The smallest number in the group of each text, by comparing all pairs."""
    sets, group = [runs(t) for t in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if len(sets[a] & sets[b]) >= least * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return group


def test_near_duplicate_groups(spark, tmp_path):
    rng = random.Random(4)
    texts = [None, "", "one two", "one  two"]
    for family in range(12):
        words = [f"w{family}x{i}" for i in range(rng.choice([60, 200]))]
        for _ in range(12):
            # Edits add up, so that neighbours are similar and the ends of a family are not.
            words = [w if rng.random() > 0.012 else f"e{rng.randrange(10**6)}" for w in words]
            texts.append(" ".join(words))
    rng.shuffle(texts)
    rows = near_duplicates.near_duplicate_report(spark, save_documents(spark, tmp_path, texts)).collect()
    assert [r.group_id for r in sorted(rows)] == groups_of(texts)


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR names no folder")
def test_every_pipeline_stage_does_its_work(spark, tmp_path):
    given = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "documents").select("doc_id", "text", "lang", "source", "n_chars")
    words = [w for r in given.where("lang = 'en'").limit(30).collect() for w in r.text.split()]
    long_text = " ".join(random.Random(5).choices(words, k=30_000)) + " token = Zq8Xv2Lm4Rt6Yp0K"
    odd = [(-1, None, None, None, None), (-2, "", "en", None, 0), (-3, long_text, "en", "s", None), (-3, long_text, "en", "s", None)]
    docs = given.unionByName(spark.createDataFrame(odd, DOCUMENTS)).selectExpr("*", "1 AS size", "'x' AS found", "0 AS row", "1 AS kept")
    stages, outputs = dict(corpus_pipeline.STAGES), []
    for i, stage in enumerate(stages.values()):
        path = str(tmp_path / str(i))
        stage(spark, docs, str(tmp_path)).write.parquet(path)
        docs = spark.read.parquet(path)
        outputs.append(docs.collect())
    good, different, masked, mixed, encoded = outputs
    assert all(len(r.text.split()) >= 50 for r in good) and len(good) > 50
    # One text of each group stays, and it is one of the texts given.
    texts = [r.text for r in good]
    assert len(different) == len(set(groups_of(texts))) and {r.text for r in different} <= set(texts)
    assert groups_of([r.text for r in different]) == list(range(len(different)))
    assert long_text in texts and any(credentials(r.text) for r in different) and not any(credentials(r.text) for r in masked)
    assert {r.doc_id for r in masked} == {r.doc_id for r in different}
    assert {r.doc_id for r in mixed} <= {r.doc_id for r in masked} and {r.source for r in mixed} == {r.source for r in masked}
    assert len(encoded) == len(mixed) and all(r.restored for r in encoded)
    assert Counter(r.doc_id for r in encoded) == Counter(r.doc_id for r in mixed)


def test_the_pipeline_takes_an_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], DOCUMENTS)
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"] and docs.count() == 0
