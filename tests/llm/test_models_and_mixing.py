"""Language and quality models on held-out rows, the source mix, and the archive round trip."""

import gzip
import os
import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from corpus_pipeline import keep_known_languages
from quotelake.llm import warc
from quotelake.llm.language import identify_languages, language_predictor
from quotelake.llm.mixing import mix_sources
from quotelake.llm.quality_model import FactorisationMachine, quality_scorer, score_quality


def test_languages_of_held_out_documents(spark, medium_dir):
    truth = spark.read.parquet(os.path.join(medium_dir, "documents.parquet")).select("doc_id", "lang")
    rows = identify_languages(spark, medium_dir).filter("held_out").join(truth, "doc_id").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in rows) > 0.97 * len(rows) > 100


def test_texts_without_letters_and_models_without_labels(spark):
    texts = spark.createDataFrame([(None,), ("",), ("12 — 3",), ("hi",)], "text string")
    one = spark.createDataFrame([(1, "some words", "en"), (2, "mots", None)], "doc_id long, text string, lang string")
    for docs, want in ((one, "en"), (one.limit(0), "und")):
        assert [r["p"]["lang"] for r in texts.select(language_predictor(docs)("text").alias("p")).collect()] == ["und", "und", "und", want]


def test_documents_stay_when_no_language_is_known(spark):
    rows = [(1, "some words", None), (2, "mots", None), (3, "12 — 3", None), (4, None, None), (5, "слово", None)]
    for first, want in ((None, None), ("en", "en")):
        docs = spark.createDataFrame([(*rows[0][:2], first), *rows[1:]], "doc_id long, text string, lang string")
        assert {tuple(r) for r in keep_known_languages(spark, docs, "").select("doc_id", "lang").collect()} == {(1, want), (2, want), (5, want)}


def test_quality_of_held_out_documents(spark, medium_dir):
    labels = spark.read.parquet(os.path.join(medium_dir, "labels.parquet"))
    rows = score_quality(spark, medium_dir).filter("held_out").join(labels, "doc_id").collect()
    assert all(0 <= r["score"] <= 1 for r in rows)
    for quality in (0, 1):
        own = [r["predicted"] == quality for r in rows if r["quality"] == quality]
        assert sum(own) > 0.9 * len(own) > 0


def test_quality_margin_equals_the_sum_over_all_pairs():
    rng = np.random.default_rng(2)
    model = FactorisationMachine(0.3)
    model.words[:, 0], model.structure[:, 0] = rng.normal(size=len(model.words)), rng.normal(size=len(model.structure))
    slots, shares, stats = rng.choice(len(model.words), 12, replace=False), rng.random(12), rng.random(len(model.structure))
    features = [(x, model.words[i]) for i, x in zip(slots, shares)] + list(zip(stats, model.structure))
    want = 0.3 + sum(x * row[0] for x, row in features)
    want += sum(x * y * (a[1:] @ b[1:]) for i, (x, a) in enumerate(features) for y, b in features[:i])
    own = model.words[slots]
    squares = ((own[:, 1:] * shares[:, None]) ** 2).sum()
    got = model.margin((own * shares[:, None]).sum(0)[None], np.array([squares]), stats[None])
    assert np.allclose(got, want)


def test_quality_without_labels(spark):
    docs = spark.createDataFrame([(1, None, None, 1), (2, "", 5, 1)], "doc_id long, text string, n_chars long, quality int")
    for labelled, score in ((docs, 1.0), (docs.limit(0), 0.5)):
        assert [r[0] for r in docs.select(quality_scorer(labelled)("text", "n_chars")).collect()] == [score, score]


def test_mix_meets_targets_and_repeats_small_sources(spark):
    docs = [(i, "w " * (1 + i % 7), "big") for i in range(3000)] + [(5000 + i, "w " * 3, "small") for i in range(100)]
    docs += [(None, "w w", None)] * 400 + [(9000, None, "big"), (9001, "", "empty")]
    table = spark.createDataFrame(docs, "doc_id long, text string, source string")
    rows = mix_sources(table).collect()
    by_source = {s: [r for r in rows if r["source"] == s] for s in ("big", "small", "empty", None)}
    total = sum(r["size"] for r in rows)
    # weights in order of sources: big 1, empty 2, small 3, null 1; small and empty stop at three times their size
    assert by_source["small"][0]["target"] == 900 and by_source["empty"][0]["target"] == 0
    assert by_source["big"][0]["target"] == (total - 900 - 2400) and by_source[None][0]["target"] == 2400
    for own in by_source.values():
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 14
    assert all(r["taken"] in (0, r["size"], 2 * r["size"], 3 * r["size"]) for r in rows) and sum(r["taken"] for r in rows) <= total
    again = mix_sources(table.repartition(5)).groupBy("doc_id").agg(F.sum("taken")).collect()
    first = {}
    for r in rows:
        first[r["doc_id"]] = first.get(r["doc_id"], 0) + r["taken"]
    assert {r[0]: r[1] for r in again} == first


def test_archives_give_back_every_payload(spark, scratch):
    html = {1: "a WARC/1.1\r\nWARC-Type: x\r\n\r\n WARC/1.1", 2: None, 3: "é" * 50_000 + "WARC/1.1\r\n", 4: "", 5: "é" * 50_000 + "WARC/1.1\r\n"}
    pages = spark.createDataFrame([(i, None if i == 2 else f"http://x/{i}\r\nA: b", t) for i, t in html.items()], "page_id long, url string, html string")
    path = os.path.join(scratch, "archive")
    warc.write_archive(pages, path)
    records = warc.read_records(spark, path)
    assert records.filter("record_type = 'continuation'").count() > 2 and records.filter("not complete").count() == 0
    payloads = {r["record_id"].split(":")[2]: bytes(r["payload"]).decode() for r in warc.read_responses(records).collect()}
    assert payloads == {"1": html[1], "2": "", "3": html[3]}
    assert {r["refers_to"].split(":")[2] for r in records.filter("record_type = 'revisit'").collect()} == {"2", "3"}
    lost = records.filter("segment is null or segment <> 2")
    assert {r["record_id"].split(":")[2] for r in warc.reassemble(lost).filter("not complete").collect()} == {"3"}


def test_pages_without_an_id_are_not_gathered(spark, scratch, monkeypatch):
    html = [f"page {i % 40} " * 20 for i in range(60)]
    pages = spark.createDataFrame([(None, f"http://x/{i}", t) for i, t in enumerate(html)], "page_id long, url string, html string")
    path = os.path.join(scratch, "archive")
    with monkeypatch.context() as without:
        without.delattr(F, "collect_list")
        warc.write_archive(pages, path)
    records = warc.read_records(spark, path).collect()
    assert sorted(r["target_uri"] for r in records if r["record_type"] == "response") == sorted(f"http://x/{i}" for i in range(60))


def archived(version, name, payload, **fields):
    head = {"WARC-Type": "response", "WARC-Record-ID": name, **fields, "Content-Length": len(payload)}
    return f"WARC/{version}\r\n".encode() + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + payload + b"\r\n\r\n"


def test_archives_of_both_versions_and_cut_files(spark, scratch):
    message = lambda body: b"HTTP/1.1 200 OK\r\n\r\n" + body
    bodies = {"a": b"plain", "b": b"holds WARC/1.0\r\nWARC-Type: response\r\n\r\n and WARC/1.WARC/1.1\r\n", "c": b"", "d": bytes(range(256)) * 50, "e": b"e"}
    os.makedirs(os.path.join(scratch, "in"))
    for number, version in enumerate(("1.0", "1.1")):
        records = [archived(version, f"{k}{number}", message(v), **({"Software": "x WARC/1.0 y"} if k == "e" else {})) for k, v in bodies.items()]
        with gzip.open(os.path.join(scratch, "in", f"{number}.warc.gz"), "wb") as out:
            out.write(b"".join(records) + archived(version, f"cut{number}", message(b"x" * 500))[:-100])
    records = warc.read_records(spark, os.path.join(scratch, "in"))
    assert {r["record_id"]: bytes(r["payload"]) for r in warc.read_responses(records).collect()} == {
        f"{k}{n}": v for k, v in bodies.items() for n in (0, 1)}
    assert sorted(r["record_id"] for r in records.filter("not complete").collect()) == ["cut0", "cut1"]


def test_sources_come_within_half_a_document_of_their_targets(spark):
    rng = random.Random(8)
    rows = [(i, "w " * rng.choice([1, 5, 40, 2500]), f"s{rng.randrange(6)}") for i in range(300)] + [(1000, "w " * 9000, "s1"), (1001, "w " * 7000, "s2")]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    by_source = {}
    for r in mixed:
        by_source.setdefault(r["source"], []).append(r)
    half = {s: max(r["size"] for r in rs) / 2 for s, rs in by_source.items()}
    # the mix may end early or late by what all sources together are off
    slack = sum(half.values()) / sum(rs[0]["target"] for rs in by_source.values())
    for s, rs in by_source.items():
        assert abs(sum(r["taken"] for r in rs) - rs[0]["target"]) <= half[s] + slack * rs[0]["target"]


def test_other_columns_pass_all_stages(spark, scratch):
    benchmark = spark.createDataFrame([(1, "one two three")], "item_id long, text string")
    benchmark.write.parquet(os.path.join(scratch, "benchmark.parquet"))
    names = ["a.b", "row_hash", "key", "root", "cut", "found", "Predicted", "other_columns", "c0", "fingerprint", "copies", "doc_id", "text", "source", "lang", "n_chars"]
    words = lambda seed: " ".join(random.Random(seed).choices("abcdefghij", k=80))
    rows = [(*(f"{n}{i}" for n in names[:11]), i, words(i), "s", None if i % 2 else "en", 1) for i in range(1, 9)]
    docs = spark.createDataFrame(rows, ", ".join(f"`{n}` {'long' if n in ('doc_id', 'n_chars') else 'string'}" for n in names))
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, scratch)
        last = name == corpus_pipeline.STAGES[-1][0]
        assert out.columns == ([n for n in names if n != "copies"] + ["copies"] if last else names)
        assert {(r["a.b"], r["root"], r["c0"], r["other_columns"]) for r in out.collect()} <= {(r[0], r[3], r[8], r[7]) for r in rows}
        assert out.count() == 8 and stage(spark, docs.limit(0), scratch).count() == 0
