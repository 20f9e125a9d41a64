"""Dataset manifest, phrase mining and URL rules against brute force, on rows made up for the tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from quotelake.llm import collocations
from quotelake.llm.manifest_tree import manifest_versions, path_root, row_digest
from quotelake.llm.url_rules import ALLOW, BLOCK, UrlRule, judge_urls

DOCS = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def row(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def levels(leaves):
    found = [leaves]
    while len(found[-1]) > 1:
        found.append([digest(*found[-1][i : i + 2]) for i in range(0, len(found[-1]), 2)])
    return found


def proof(place, tree):
    found = []
    for level in tree[:-1]:
        found += level[place ^ 1 : (place ^ 1) + 1]
        place //= 2
    return found


@pytest.mark.parametrize("block_levels", [1, 3, 10])
def test_manifest_equals_a_tree_built_in_memory(spark, block_levels):
    sizes = {None: 2, "": 1, "de": 9, "en": 37, "é": 4}
    docs = [(i, "s" if i % 3 else None, lang, None if i % 5 == 0 else i, "ü" * (i % 4) if i % 7 else None)
            for i, lang in enumerate(x for x, n in sizes.items() for _ in range(n))]
    docs += [(None, None, "en", 1, "no id"), (None, None, "en", 1, "no id"), (3, "other", "de", 2, "same id")]
    random.Random(2).shuffle(docs)
    bad = lambda d: d[3] is not None and d[3] % 4 == 1
    by_lang = defaultdict(list)
    for d in docs:
        by_lang[d[2]].append((d[0] is not None, d[0] or 0, row(*d), row(*d[:3], d[3] + 1, d[4]) if bad(d) else row(*d)))
    trees = {lang: levels([leaf for *_, leaf, _ in sorted(by_lang[lang])]) for lang in sorted(by_lang, key=lambda x: (x is not None, (x or "").encode()))}
    top = levels([tree[-1][0] for tree in trees.values()])
    want = []
    for number, (lang, tree) in enumerate(trees.items()):
        for place, (has_id, doc_id, leaf, found) in enumerate(sorted(by_lang[lang])):
            siblings = proof(place, tree) + proof(number, top)
            steps = [(place, len(tree[0])), (number, len(trees))]
            assert path_root(leaf, siblings, steps) == top[-1][0]
            want.append((str(doc_id if has_id else None), leaf, siblings, tree[-1][0], top[-1][0], path_root(found, siblings, steps)))
    df = spark.createDataFrame(docs, DOCS).withColumn("digest", F.lit("clash")).withColumn("a.b", F.lit(1))
    found = F.when(F.col("n_chars") % 4 == 1, row_digest(n_chars=F.col("n_chars") + 1)).otherwise(row_digest())
    got = [(str(r[0]), *r[1:]) for r in manifest_versions(df, found, block_levels).collect()]
    assert sorted(got) == sorted(want)
    assert {r[4] == r[5] for r in got} == {True, False}


def test_manifest_of_unchanged_and_of_no_rows(spark):
    one = spark.createDataFrame([(1, None, None, None, None)], DOCS)
    (got,) = manifest_versions(one).collect()
    assert (got["leaf"], got["siblings"], got["root"], got["found_root"]) == (row(1, None, None, None, None), [], got["leaf"], got["leaf"])
    assert manifest_versions(one.limit(0)).collect() == []


def best_phrases(docs, best, least):
    """Every phrase counted and scored, without any pruning."""
    lower = {i: i + 32 for i in range(65, 91)}
    counts, found = defaultdict(Counter), []
    for lang, text in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for k in range(1, 6):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        n = sum(a for p, a in f.items() if len(p) == 1)
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if p[i:j] != p and a >= f[p[i:j]]}
        scored = []
        for p, a in frequent.items():
            if p not in inner:
                score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, rank, p.decode(), -a, left, right, n, -s) for rank, (s, a, p, left, right) in enumerate(sorted(scored)[:best], 1)]
    return sorted(found)


@pytest.mark.parametrize("best, widen", [(1000, 16), (12, 2), (3, 2)])
def test_phrases_equal_a_full_count(spark, monkeypatch, best, widen):
    monkeypatch.setattr(collocations, "MIN_COUNT", 4)
    monkeypatch.setattr(collocations, "SPARE", 1)  # so that the frontier has to be widened
    monkeypatch.setattr(collocations, "WIDEN", widen)
    monkeypatch.setattr(collocations, "TALLY_ROWS", 500)
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)] + ["É", "B", "b"]
    fixed = [" ".join(rng.choice(words) for _ in range(n)) for n in (2, 3, 4, 5, 6, 8)]
    text = lambda: "".join(rng.choice([rng.choice(fixed), rng.choice(words[: rng.choice([5, 63])])]) + rng.choice("        \t.,\n") for _ in range(rng.randrange(90)))
    docs = [(rng.choice(["en", "en", "de", None, "und"]), text()) for _ in range(150)] + [("en", None), ("fr", ""), (None, None), ("de", "a a a a a a a a. a a")]
    df = spark.createDataFrame(docs, "lang string, text string").withColumn("seed", F.lit("clash"))
    assert sorted(map(tuple, collocations.collocations(df, best).collect())) == best_phrases(docs, best, 4)


def test_triples_with_a_rare_pair_are_not_counted(spark, monkeypatch):
    tables, tallied = [], collocations.tallied
    monkeypatch.setattr(collocations, "MIN_COUNT", 4)
    monkeypatch.setattr(collocations, "tallied", lambda *args: tables.append((args[1], tallied(*args))) or tables[-1][1])
    df = spark.createDataFrame([("en", "a b c")] + 4 * [("en", "a b. c")], "lang string, text string").coalesce(1)
    assert [r["phrase"] for r in collocations.collocations(df).collect()] == ["a b"]
    pairs, triples, _longer = [table for schema, table in tables if schema.startswith("prefix")]  # one pass over the texts each
    assert (pairs.count(), triples.count()) == (2, 0)  # "b c" stands there once, so "a b c" cannot be frequent


def test_phrases_of_no_text(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
    assert collocations.collocations(spark.createDataFrame([("en", None)], "lang string, text string")).collect() == []


def test_url_rules_with_and_without_wildcards(spark):
    rules = (UrlRule(ALLOW, "org/"), UrlRule(BLOCK, "a.org/x/"), UrlRule(ALLOW, "a.org/x/*/keep"), UrlRule(BLOCK, "*.net/**.pdf"),
             *(UrlRule(BLOCK, f"host{i}.example.com/some/long/path/{i}/") for i in range(40)))
    cases = {
        "http://b.org/": ("org/", ALLOW), "http://b.org": (None, ALLOW), "HTTP://X.A.ORG/x/1?q=/keep": ("a.org/x/", BLOCK),
        "http://a.org/x/1/keep/this": ("a.org/x/*/keep", ALLOW), "http://a.org/x/1/2/keep": ("a.org/x/", BLOCK),
        "http://xa.org/x/": ("org/", ALLOW), "http://c.net/é/b.pdf#p": ("*.net/**.pdf", BLOCK), "http://net/b.pdf": (None, ALLOW),
        "http://q/c.net/b.pdf": (None, ALLOW), "http://www.host39.example.com/some/long/path/39/x": ("host39.example.com/some/long/path/39/", BLOCK),
        "http://host39.example.com/some/long/path/38/": (None, ALLOW), "a.org/x/": (None, ALLOW), "": (None, ALLOW), None: (None, ALLOW),
        "http://my.casino-shop.example/": (None, BLOCK), "http://b.org/" + "x" * 5000: ("org/", ALLOW), "x://a.org\n/x/": (None, ALLOW),
    }
    df = spark.createDataFrame([(u, "kept", 1, 2) for u in [*cases, *cases]], "url string, found string, `a.b` int, Rule int")
    got = judge_urls(df, rules=rules).collect()
    assert [(r["url"], (r["rule"], r["verdict"])) for r in got] == [*cases.items()] * 2
    assert {(r["found"], r["a.b"]) for r in got} == {("kept", 1)}
    assert judge_urls(df.limit(0)).collect() == []
    assert {r["verdict"] for r in judge_urls(df, rules=(), junk=()).collect()} == {ALLOW}
