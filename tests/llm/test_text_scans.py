"""Benchmark passages, license notices, quality rules and token counts on texts made up for the tests."""

import hashlib
import os
import random
import re

import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from quotelake.llm import decontaminate
from quotelake.llm.licenses import NOTICES, scan_text
from quotelake.llm.quality_rules import apply_quality_rules, measure_text
from quotelake.llm.token_counts import count_tokens, load_transducer, token_counter

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_benchmark_windows_match_brute_force(spark, monkeypatch):
    rng = random.Random(1)
    word = lambda: rng.choice(["Ab", "c", "é", "d1", "the"])
    items = [(i, " ".join(word() for _ in range(rng.choice([1, 4, 10, 14, 30])))) for i in range(12)] + [(3, None), (None, "zz top"), (77, "...")]
    docs = [(0, None), (1, ""), (2, "zz-TOP zz")]
    for i in range(3, 40):
        inserted = rng.choice(items)[1] or ""
        docs.append((i, ", ".join([*(word() for _ in range(rng.randrange(700))), inserted, word()])))
    owners = {}
    for name, text in items:
        words = decontaminate.item_words(text)
        for k in range(max(1, len(words) - 9) if words else 0):
            owners.setdefault(tuple(words[k : k + 10]), set()).add("" if name is None else str(name))
    want = {}
    for doc_id, text in docs:
        words, hits, names = decontaminate.item_words(text), set(), set()
        for n in {len(p) for p in owners}:
            for k in range(len(words) - n + 1):
                if found := owners.get(tuple(words[k : k + n])):
                    hits |= set(range(k, k + n))
                    names |= found
        want[doc_id] = (len(words), sorted(hits), sorted(names))
    tables = [spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")]
    for block_chars in (decontaminate.BLOCK_CHARS, 300):  # one pass, and several
        monkeypatch.setattr(decontaminate, "BLOCK_CHARS", block_chars)
        assert {r["doc_id"]: tuple(r["found"]) for r in decontaminate.find_benchmark(*tables).collect()} == want


def test_benchmark_hits_stay_with_their_row(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", 30)
    items = [(i, f"item{i} has its own words") for i in range(20)]
    docs = [(None, "clean"), (None, "see item3 has its own words"), (7, "item4 has its own words"), (7, "clean too"), (None, None)]
    tables = [spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")]
    rows = decontaminate.find_benchmark(*tables).collect()
    assert sorted((r["text"] or "", r["found"]["items"]) for r in rows) == [
        ("", []), ("clean", []), ("clean too", []), ("item4 has its own words", ["4"]), ("see item3 has its own words", ["3"])]


def test_license_notices_with_and_without_errors(spark):
    cases = {
        "Released under the MIT License.": (["mit"], 1), "foo relased under the mit licence bar": (["mit"], 0),
        "Licensed under CC BY-NC 4.0": (["cc-by-nc"], 1), "all rights are reserved to none": ([], 0), "": ([], 0),
        "under the\nmit - license; Apache License, Version 2.0": (["apache-2", "mit"], 2), "reserved all rights": ([], 0),
    }
    rows = spark.createDataFrame([(t,) for t in cases] + [(None,)], "text string").select("text", scan_text("text").alias("s")).collect()
    assert {r["text"]: (r["s"]["labels"], r["s"]["n_base"]) for r in rows} == {**cases, None: ([], 0)}
    fuzzy = next(r["s"] for r in rows if r["text"] and r["text"].startswith("foo"))
    assert [tuple(s) for s in fuzzy["spans"]] == [("mit", 1, 5, 2)] and 0 < fuzzy["score"] < 1


def test_license_errors_stay_below_the_difference_between_licenses(spark):
    # sentences made up for the test, some misspelled on purpose
    cases = {
        "distributed under the mit licence": ["mit"], "available under the mit lisense": ["mit"], "under the apache licence version 2 0": ["apache-2"],
        "cc bv nc": ["cc-by-nc"], "licenced under the gnu general public licence version 3": ["gpl-3"],
        "licensed under cc by sa 4 0": ["cc-by-sa"], "cc by nd 4 0": [], "released under the mpl license": [], "apache license version 1 1": [],
        "licensed under the gnu general public license version 2": ["gpl-2"], "licensed under the gnu general public license version 2 (3 files)": ["gpl-2"],
        "redistribution and use in source and binary forms with or without modification are not permitted": [],
    }
    rows = spark.createDataFrame([(t,) for t in cases], "text string").select("text", scan_text("text").labels.alias("labels")).collect()
    assert {r["text"]: r["labels"] for r in rows} == cases


def test_every_license_notice_is_found_with_an_error_and_taken_for_no_other(spark):
    cases = {}
    for marked, label in NOTICES.items():
        parts = re.split("[<>]", marked)
        cases["".join(parts)] = label
        # one letter of the longest stretch outside the telling words is misspelled on purpose
        longest = max(range(0, len(parts), 2), key=lambda i: len(parts[i]))
        middle = len(parts[longest]) // 2
        parts[longest] = parts[longest][:middle] + "q" + parts[longest][middle + 1 :]
        cases["".join(parts)] = label
    cases |= {"GNU Lesser General Public License as published by the Free Software Foundation; either version 2 of the License": "lgpl",
              "licensed under the GNU Affero General Public License version 3": "agpl-3", "CC BY-ND 4.0": "", "CC-BY 4.0": "cc-by",
              "Creative Commons Attribution-NoDerivatives 4.0 International": "", "Creative Commons Attribution-ShareAlike 4.0 International": "cc-by-sa"}
    rows = spark.createDataFrame([(f"x {t} y",) for t in cases], "text string").select("text", scan_text("text").labels.alias("labels")).collect()
    assert {r["text"][2:-2]: ",".join(r["labels"]) for r in rows} == cases


def test_quality_rules_follow_each_group(spark):
    rng = random.Random(2)
    prose = lambda n: " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 9))) for _ in range(n))
    docs = [(i, prose(120), "en", "plain") for i in range(150)] + [(200 + i, prose(120).replace(" ", " # "), None, "code") for i in range(150)]
    odd = [(900, prose(120).replace(" ", " # "), "en", "plain"), (901, None, "en", None), (902, "a b c " * 40, "en", "plain"),
           (903, "same line\nsame line\n\n" + prose(60), "en", "plain")]
    rows = {r["doc_id"]: r for r in apply_quality_rules(spark.createDataFrame(docs + odd, "doc_id long, text string, lang string, source string")).collect()}
    assert all(rows[i]["kept"] for i, *_ in docs)
    assert rows[900]["outside"] and not rows[900]["kept"] and not rows[900]["base_failed"]
    assert rows[901]["base_failed"] and rows[901]["n_words"] == 0 and rows[902]["base_failed"] and rows[902]["n_repeat_words"] == 120
    assert rows[903]["n_dup_lines"] == 1


def test_small_sources_have_their_own_cutoffs(spark):
    rng = random.Random(6)
    prose = lambda n: " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 9))) for _ in range(n))
    sources = {"plain": 1000, "code 99": 99, "code 30": 30, "code 100": 100}
    docs = [(prose(120).replace(" ", " # " if source.startswith("code") else " "), "en", source) for source, n in sources.items() for _ in range(n)]
    odd = [(prose(120).replace(" ", " ### "), "en", "single")]
    rows = apply_quality_rules(spark.createDataFrame([(i, *d) for i, d in enumerate(docs + odd)], "doc_id long, text string, lang string, source string")).collect()
    assert [r["doc_id"] for r in rows if not r["kept"]] == [len(docs)]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from("aeinrst  \n.,Ab\t▁é日🤔\x00<s>"), max_size=80), max_size=4))
def test_token_counts_equal_the_library(texts):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    assert load_transducer(MODEL).count(texts).tolist() == [len(library.encode(t)) for t in texts]


def test_token_counts_of_spaces_long_words_and_nulls(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    rng = random.Random(4)
    texts = [" " * n + end for n in range(40) for end in ("", "a", "\n", "é")] + ["".join(rng.choice("thersing") for _ in range(5000)), None]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", token_counter(spark, MODEL)("text").alias("c")).collect()
    assert [r["c"]["n_tokens"] for r in rows] == [len(library.encode(r["text"] or "")) for r in rows]


def test_token_counts_of_long_runs_and_repeated_stretches():
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    rng = random.Random(9)
    stretch = lambda n: "".join(rng.choice("thersing") for _ in range(n))
    texts = [c * n for c in "a-=" for n in (31, 32, 33, 20_000)] + [stretch(n) * 400 for n in (3, 31, 33, 64)]
    texts.append("a" * 999 + stretch(40) + "a" * 999 + " " + "a" * 999 + "é日" + "  " + "a" * 500)
    assert load_transducer(MODEL).count(texts).tolist() == [len(library.encode(t)) for t in texts]


def test_measures_of_texts_equal_a_plain_count(spark):
    rng = random.Random(12)
    part = lambda: rng.choice(["a", "b", "é#", "<日>", "*", "|x&", "%$", " ", "  ", "\t", "\n", "\n", "\r\n", "\x0b", "\x1f", "\u00a0"])
    texts = ["".join(part() + rng.choice(["", " "]) for _ in range(rng.randrange(120))) for _ in range(150)] + ["", "\n", "a\na\n a\na", "a a a a", None]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", measure_text("text").alias("m")).collect()
    for r in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        repeated = {k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(i, i + 3)}
        lines = [x for x in (r["text"] or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        m = r["m"]
        assert (m["n_words"], m["word_chars"], m["n_symbols"], m["n_dup_lines"], m["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", r["text"] or "")), len(lines) - len(set(lines)), len(repeated)), r["text"]


def test_reports_on_stored_tables(spark, scratch):
    docs = [(1, "see one two three, and four five"), (2, None), (3, "x " * 5000), (4, "one two é")]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame([(10, "One two"), (9, "four five"), (8, "six")], "item_id long, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    digest = lambda items: hashlib.sha256(items.encode()).hexdigest()
    hits = decontaminate.decontamination_report(spark, scratch).select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated").collect()
    assert sorted(map(tuple, hits)) == [(1, 7, 4, 2, digest("10,9"), True), (2, 0, 0, 0, digest(""), False),
                                        (3, 5000, 0, 0, digest(""), False), (4, 3, 2, 1, digest("10"), True)]
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    tokens = {i: len(library.encode(t or "")) for i, t in docs}
    assert {tuple(r) for r in count_tokens(spark, scratch).collect()} == {(i, len((t or "").encode()), tokens[i], tokens[i] > 4096) for i, t in docs}
    assert tokens[3] > 4096
