"""Each operator on small invented rows, against a plain computation or a round trip."""

import gzip
import hashlib
import os
import re
import subprocess
import sys
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.llm import (licenses, mixing, near_duplicates, neighbours, pieces, quality, secrets,
                         token_counts, urls, warc)

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no folder")


def test_secrets_are_placed_judged_and_masked(spark, odd_docs):
    # Invented credentials.
    live, example = "Zq8Xv2Lm4Rt6Yp0Kd3Ws", "changeme-EXAMPLE-0001"
    rows = [(1, f"é token = '{live}' end", "a"), (2, f"password: {example}", "a"), (3, f"password: {example}", "b"),
            (4, f"PASSWORD={example} AKIA{'A' * 12}", "c"), (5, None, None), (6, "token: short", "a"), (7, "0" * 40, None)]
    docs = spark.createDataFrame([(*r, "en") for r in rows], "doc_id int, text string, source string, lang string")
    found = {r.doc_id: [(secrets.KINDS[x.kind], x.start, x.end, x.live) for x in r.found] for r in secrets.scan_secrets(docs).collect()}
    assert found[1] == [("assign", 2, 2 + 9 + len(live), True)]
    assert found[2][0][3] is False and [x[0] for x in found[4]] == ["assign", "access"]
    assert found[5] == found[6] == [] and found[7] == [("hex", 0, 40, False)]
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(docs).collect()}
    assert masked[1] == "é <secret>' end" and masked[5] is None and masked[6] == "token: short"
    assert secrets.mask_secrets(odd_docs).count() == odd_docs.count()


def test_quality_measures_match_a_plain_count(spark, odd_docs):
    rows = {(r.doc_id, r.text): r for r in quality.judge_quality(odd_docs).collect()}
    for (_, text), r in rows.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        seen, twice = set(), set()
        for run in runs:
            (twice if run in seen else seen).add(run)
        covered = {i + k for i, run in enumerate(runs) if run in twice for k in range(3)}
        assert (r.n_words, r.n_repeat_words) == (len(words), len(covered))
    assert rows[8, rows[8, next(t for d, t in rows if d == 8)].text].kept and not rows[4, None].kept


def test_rules_run_in_order_of_rejections_per_second():
    cheap, strict, idle = (quality.Rule(n, None) for n in ("cheap", "strict", "idle"))
    measured = [quality.Measured(idle, 0.1, 0.0), quality.Measured(strict, 1.0, 0.5), quality.Measured(cheap, 0.1, 0.2)]
    assert quality.order_rules(measured) == [cheap, strict, idle]


def test_a_slow_rule_only_sees_what_a_fast_one_lets_through(spark):
    digest = F.col("text")
    for _ in range(60):
        digest = F.sha2(digest, 512)
    slow, fast = quality.Rule("slow", digest.startswith("0")), quality.Rule("fast", F.col("n_words") > 60)
    docs = spark.range(300).select("id", F.array_join(F.transform(F.sequence(F.lit(1), 55 + F.col("id") % 10), lambda i: i * F.col("id")), " ").alias("text"))
    measured = quality.measure_rules(quality.with_measures(docs), [slow, fast])
    assert measured[0].seconds > 3 * measured[1].seconds and abs(measured[1].rejected - 0.4) < 0.1
    assert quality.order_rules(measured) == [fast, slow]
    # The second rule fails on any text that the first rejects.
    careful = quality.Rule("careful", F.when(F.col("n_words") > 60, F.raise_error(F.lit("seen")).cast("boolean")).otherwise(False))
    names = {r[0] for r in quality.with_measures(docs).select(quality.first_rejection([fast, careful])).collect()}
    assert names == {"fast", None}


def test_mix_meets_its_targets(odd_docs):
    mixture = mixing.mix_sources(odd_docs, block_words=16)
    taken = mixture.pieces.groupBy("row").agg(F.sum("n_words").alias("taken"))
    rows = mixture.rows.join(taken, "row", "left").fillna(0, ["taken"]).collect()
    assert len(rows) == odd_docs.count() and all(r.taken <= 2 * r["size"] for r in rows)
    for target in {r.target for r in rows}:
        assert abs(sum(r.taken for r in rows if r.target == target) - target) <= 1


def test_mixed_rows_fill_one_block_after_the_other(spark):
    docs = spark.createDataFrame([(i, " ".join(f"{i}-{k}" for k in range(10)), "a") for i in range(80)],
                                 "doc_id int, text string, source string")
    mixed = mixing.mixed_documents(docs, block_words=16, shard_blocks=10, total_share=1)
    for part in mixed.rdd.glom().collect():
        ends = np.cumsum([len(r.text.split()) for r in part])
        assert set(range(16, max(ends, default=0) + 1, 16)) <= set(ends) and (not part or ends[-1] % 16 == 0)
    assert sorted(w for r in mixed.collect() for w in r.text.split()) == sorted(f"{i}-{k}" for i in range(80) for k in range(10))


def test_long_texts_are_mixed_in_pieces_of_themselves(spark, odd_docs):
    mixed = mixing.mixed_documents(odd_docs, block_words=100).collect()
    mixture = mixing.mix_sources(odd_docs, block_words=100)
    assert sum(len((r.text or "").split()) for r in mixed) == mixture.pieces.agg(F.sum("n_words")).first()[0]
    texts = {r.text for r in odd_docs.collect() if r.text}
    assert all(any(r.text.strip() in t for t in texts) for r in mixed)
    assert mixing.mixed_documents(odd_docs.limit(0)).count() == 0


def test_permutation_is_one_to_one(spark):
    for n in (1, 2, 7, 1000):
        numbers = spark.range(n).select(mixing.permuted(F.col("id"), F.lit(n).cast("long"), F.lit("key")))
        assert sorted(r[0] for r in numbers.collect()) == list(range(n))


def test_licenses_need_their_phrases_in_place(spark, odd_docs):
    texts = ["Licensed under the Apache License, Version 2.0.", "The MIT license and the mit LICENSE", "apache version license",
             None, "Licensed under CC BY-NC 4.0."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    assert [x.label for x in found[0].notices] == ["apache-2.0"] and found[0].families[0].place == 3
    assert [x.place for x in found[1].families] == [1, 5] and not found[2].families and not found[2].notices
    assert found[3].n_words == 0 and [x.label for x in found[4].notices] == ["cc-by-nc"]
    assert licenses.scan_licenses(odd_docs).count() == odd_docs.count()


def test_no_notice_hides_another(spark):
    notices = {label: notice for label, notice, _ in licenses.NOTICES}
    pairs = list(combinations(notices, 2))
    stray = "a person met the source of permitted conditions following binary modification forms " * 50
    edited = "Redistribution and use in source and binary forms are free."
    texts = [f"{notices[a]} some words between {notices[b]}" for a, b in pairs] + [stray + edited, stray]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: {x.label for x in r.notices} for r in licenses.scan_licenses(docs).collect()}
    assert [found[i] for i in range(len(texts))] == [*map(set, pairs), {"bsd"}, set()]


def test_words_are_ranked_by_how_few_texts_have_them(spark):
    docs = spark.createDataFrame([(["the", "mit", "the"],), (["the", "license"],), (["the", "license"],), ([],)], "words array<string>")
    frequency = licenses.document_frequency(docs, ["the", "mit", "license", "under"])
    assert frequency == {"the": 3, "license": 2, "mit": 1}
    assert licenses.telling_words("under the mit license", frequency, share=0.6, least=2) == {"mit", "license"}


def test_near_duplicates_group_copies_and_edits(odd_docs):
    groups = near_duplicates.find_near_duplicates(odd_docs).collect()
    by_id = {r.doc_id: r.group_id for r in groups}
    assert by_id[1] == by_id[2] == by_id[3] == 1 and by_id[4] == by_id[5] == 4 and by_id[None] == 6
    assert by_id[7] == 7 and by_id[8] == 8 and sum(r.is_first for r in groups) == 5
    assert near_duplicates.drop_near_duplicates(odd_docs).count() == 5
    assert near_duplicates.drop_near_duplicates(odd_docs.limit(0)).count() == 0


def test_dart_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(3)
    ids, a = np.arange(200, dtype=np.uint64), rng.random(200) * 3
    b = a * (0.5 + rng.random(200))
    s = near_duplicates.dart_signatures(np.tile(ids, 2), np.concatenate([a, b]), np.repeat([0, 1], 200), 2, 4096)
    assert abs((s[0] == s[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.04


def test_archives_give_pages_back(spark, tmp_path):
    html = ["short", "é" * 900, "é" * 900, None, "\r\n\r\nWARC/1.1\r\n" * 900, "é" * 900]
    pages = spark.createDataFrame([(i, f"http://h/{i}\r\n", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    warc.write_archives(warc.warc_records(pages, chunk_bytes=1000), str(tmp_path / "w"), 10_000)
    back = {r.page_id: r for r in warc.whole_records(warc.read_archives(spark, str(tmp_path / "w"))).collect()}
    for i, h in enumerate(html):
        data = (h or "").encode()
        assert (back[i].payload_bytes, back[i].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
    assert [back[i].refers_to for i in range(6)] == [None, 5, 5, None, None, None]


def test_archives_are_read_by_workers_without_the_library(tmp_path):
    # A session of its own, whose workers start elsewhere and know no path to the library.
    root = os.path.dirname(os.path.dirname(warc.__file__)).rsplit("/", 1)[0]
    script = f"""
import sys
sys.path.insert(0, {root!r})
from kestrel import build_session
from kestrel.llm import warc
spark = build_session("local[2]")
spark.range(50).selectExpr("id AS page_id", "'http://h/' || id AS url", "repeat('page ', 300) AS html").write.parquet("pages.parquet")
print("revisits", warc.archive_report(spark, ".").where("record_type = 'revisit' and refers_to = 49").count())
"""
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", script], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=300)
    assert "revisits 49" in done.stdout, done.stderr[-2000:]


def test_archives_follow_the_format(spark, tmp_path):
    pages = spark.createDataFrame([(i, "http://h/", "x" * 2000) for i in range(3)], "page_id long, url string, html string")
    warc.write_archives(warc.warc_records(pages), str(tmp_path / "w"), 1000)
    [name] = [f for f in os.listdir(tmp_path / "w") if f.startswith("part-")]
    records = [dict(x.split(": ", 1) for x in r.split("\r\n")[1:] if ": " in x)
               for r in gzip.open(tmp_path / "w" / name, "rt", newline="").read().split("WARC/1.1")[1:]]
    kept = [r["WARC-Record-ID"] for r in records if r["WARC-Type"] == "response"]
    again = [r for r in records if r["WARC-Type"] == "revisit"]
    assert len(kept) == 1 and len(again) == 2
    assert all(r["WARC-Refers-To"] == kept[0] and r["WARC-Profile"].endswith("identical-payload-digest") for r in again)


def test_rules_beat_links_and_distrust_follows_them_back(spark):
    pages = spark.createDataFrame([
        (1, "HTTP://Good.org/x?y", ""), (2, "http://bad.net/", ""), (3, "http://fan.io/", '<a href="http://bad.net/">x</a>'),
        (4, "http://far.dev/", None), (5, None, None), (6, "no scheme", "")], "page_id int, url string, html string")
    judged = {r.page_id: r for r in urls.judge_urls(pages, rules=[("allow", "org/"), ("block", "bad.net/")]).collect()}
    assert (judged[1].host, judged[1].path, judged[1].rule) == ("good.org", "/x", "org/")
    assert [judged[i].verdict for i in range(1, 7)] == ["allow", "block", "block", "allow", "allow", "allow"]


@needs_tokenizers
def test_piece_ids_restore_texts(odd_docs):
    model = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    rows = pieces.encode_pieces(odd_docs, model).collect()
    assert all(r.restored and r.n_tokens == len(r.ids) for r in rows) and len(rows) == odd_docs.count()
    with open(model, "rb") as f:
        data = f.read()
    texts = ["", "  two  spaces ", "tab\tline\n\nend", "日本語 😀", "<s> literal"]
    bounds, ids = pieces._codec(pieces.definition_of(data)).encode(texts)
    pieces.verify_parity(data, texts, bounds, ids)
    with pytest.raises(ValueError, match="1 of 5 texts"):
        pieces.verify_parity(data, texts, bounds, np.append(ids[:-1], ids[-1] + 1))


@needs_tokenizers
def test_every_task_checks_its_ids(spark, monkeypatch):
    def differ(data, texts, bounds, ids):
        if any("last" in t for t in texts):
            raise ValueError("a text of a late partition differs")

    monkeypatch.setattr(pieces, "verify_parity", differ)
    docs = spark.range(40, numPartitions=8).select(F.col("id").alias("doc_id"), F.when(F.col("id") == 35, "last").otherwise("text").alias("text"))
    model = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    assert pieces.encode_pieces(docs, model, verify_rows=0, threads=2).count() == 40
    with pytest.raises(Exception, match="late partition"):
        pieces.encode_pieces(docs, model).collect()


def test_token_totals_follow_changes_once(spark, tmp_path):
    schema = "change string, source string, lang string, tokenizer string, tokens long, old_tokens long"
    first = spark.createDataFrame([("insert", "a", "en", "v1", 10, None), ("insert", "a", "en", "v1", 5, None),
                                   ("insert", None, "en", "v1", 3, None)], schema)
    second = spark.createDataFrame([("revise", "a", "en", "v1", 7, 10), ("delete", None, "en", "v1", None, 3)], schema)
    folder = str(tmp_path / "totals")
    assert token_counts.commit_changes(first, folder, "1") and token_counts.commit_changes(second, folder, "2")
    assert not token_counts.commit_changes(second, folder, "2")
    assert [tuple(r) for r in token_counts.token_totals(spark, folder).collect()] == [("a", "en", "v1", 2, 12)]


@needs_tokenizers
def test_reported_tokens_cover_every_document(spark, odd_docs, tmp_path):
    odd_docs.write.parquet(str(tmp_path / "documents.parquet"))
    ranks = os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")
    counted = token_counts.count_tokens(odd_docs, ranks).groupBy("source", "lang").agg(F.count("*"), F.sum("tokens"))
    report = token_counts.token_count_report(spark, str(tmp_path), ranks).drop("tokenizer")
    assert {tuple(r) for r in report.collect()} == {tuple(r) for r in counted.collect()}


def test_copy_removal_keeps_one_of_each_text(spark, tmp_path):
    rows = [(3, 0, "b", 5, "x"), (1, 1, "a", 5, "x"), (1, 2, "a", 5, "x"), (4, 3, "b", 2, "y"), (5, 4, "b", 0, None), (6, 5, "b", 0, None)]
    counted = spark.createDataFrame([(*r, "en", "v1") for r in rows],
                                    "doc_id long, row long, source string, tokens long, content string, lang string, tokenizer string")
    folder = str(tmp_path / "totals")
    token_counts.commit_changes(counted.selectExpr("*", "'insert' AS change", "0L AS old_tokens"), folder, "load")
    assert token_counts.commit_copy_removal(counted, folder, "copies") and not token_counts.commit_copy_removal(counted, folder, "copies")
    totals = token_counts.token_totals(spark, folder).select("source", "documents", "tokens").collect()
    assert {tuple(r) for r in totals} == {("a", 1, 5), ("b", 3, 2)}


def test_every_query_gets_a_whole_answer(spark):
    # Most vectors lie in two tight clusters, so few leaves suffice for most queries; the rest lie alone.
    rng = np.random.default_rng(2)
    centres = np.eye(40)
    rows = [(i, (centres[i % 2] + rng.normal(size=40) * 1e-3).tolist()) for i in range(1500)]
    rows += [(1500 + i, centres[2 + i].tolist()) for i in range(38)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, F.col("id") % 3 == 0, leaf_rows=16, recall=0.5).groupBy("query_id").count().collect()
    assert len(found) == len([i for i, _ in rows if i % 3 == 0]) and {r["count"] for r in found} == {5}


def test_neighbours_reach_the_recall(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(600, 8))
    vectors[100:300] = vectors[100]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (None, [1.0] * 8)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    rows = neighbours.nearest_neighbours(table, F.col("id") % 50 == 0, leaf_rows=64).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 600, 50):
        scores = np.round(unit @ unit[q], 12)
        scores[q] = -9
        best = np.lexsort((np.arange(600), -scores))[:5]
        hits += len(set(best) & {r.vec_id for r in rows if r.query_id == q})
    assert hits >= 0.9 * 60 and len(rows) == 60
    assert neighbours.nearest_neighbours(table.limit(0), F.col("id") % 50 == 0).count() == 0


def test_the_sample_of_vectors_reaches_the_driver_packed(spark, monkeypatch):
    collected = []
    collect = type(spark.range(1)).collect
    monkeypatch.setattr(type(spark.range(1)), "collect", lambda df: [collected.append(df.columns), collect(df)][1])
    rng = np.random.default_rng(3)
    table = spark.createDataFrame([(i % 290, v.tolist()) for i, v in enumerate(rng.normal(size=(300, 4)))], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, F.col("id") % 50 == 0)
    assert ["vector"] not in collected and found.count() > 0
