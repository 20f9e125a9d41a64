"""SimHash groups, repeated passages and components against brute force, on texts made up for the tests."""

import hashlib
import random

import pytest
import xxhash

from quotelake.llm.components import connected_components
from quotelake.llm.simhash import links, near_duplicates, without_near_duplicates
from quotelake.llm.substrings import remove_repeated

SCHEMA = "doc_id long, text string, cut string"


def fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups_match_brute_force(spark):
    rng = random.Random(3)
    base = [rng.choice("abcdefgh") * rng.randrange(1, 4) for _ in range(400)]
    texts = [" ".join(base), " ".join(base[:-1]), " ".join(base).upper(), "é à", "É à", "one", None, "", " \n", "x y z " * 900]
    texts += [" ".join(base[:i] + ["other"] + base[i:]) for i in range(0, 60, 6)]
    rows = [(100 - i, t, "kept") for i, t in enumerate(texts)] + [(None, "one", "x")]
    got = {r["doc_id"]: r for r in near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    prints = {i: fingerprint(t) for i, t, _ in rows}
    group = {i: {i} for i in prints if i is not None}
    for a in group:
        for b in group:
            if (prints[a] ^ prints[b]).bit_count() <= 2 and group[a] is not group[b]:
                group[a] |= group[b]
                for x in group[b]:
                    group[x] = group[a]
    assert {i: (r["fingerprint"], r["component_id"]) for i, r in got.items() if i is not None} == {
        i: (f"{prints[i]:016x}", min(members)) for i, members in group.items()}
    kept = without_near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(r["doc_id"] for r in kept) == sorted({min(m) for m in group.values()})


def test_rows_are_told_apart_by_id_and_text(spark):
    words = lambda seed: " ".join(random.Random(seed).choices("abcdefghij", k=80))
    rows = [(1, words(1)), (1, words(2)), (1, words(1)), (None, words(3)), (None, words(3)), (None, words(4)), (5, words(4)), (6, words(2).upper())]
    kept = without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [(1, words(1)), (1, words(2)), (None, words(3)), (5, words(4))]))


def test_anchors_find_every_pair_within_two_bits(spark):
    rng = random.Random(5)
    centre = rng.getrandbits(64)
    prints = {centre, centre ^ 1 << 63, centre ^ 1 << 31}
    for _ in range(150):
        prints.add(centre ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    got = {frozenset(r) for r in links(spark.createDataFrame([(p,) for p in signed], "fingerprint long")).collect()}
    assert got == {frozenset((a, b)) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2
                   } | {frozenset((a, b)) for a in signed for b in signed if a != b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2}


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(60)] + [(1000 + i, 100) for i in range(50)] + [(7, 7), (3, 2)]
    roots = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert roots == {**dict.fromkeys(range(61), 0), **dict.fromkeys([100, *range(1000, 1050)], 100)}


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_windows_match_brute_force(spark, seed):
    rng = random.Random(seed)
    passage = [f"w{rng.randrange(40)}" for _ in range(400)]
    docs = [(5, None), (6, ""), (7, "a b c"), (8, "x " * 130)]
    for i in range(30):
        at, n = rng.randrange(300), rng.choice([49, 50, 51, 90])
        own = [[f"v{rng.randrange(9)}" for _ in range(rng.randrange(70))] for _ in range(2)]
        docs.append((10 + i, rng.choice([" ", "\n", " \t"]).join(own[0] + passage[at : at + n] + own[1])))
    docs += [(50 + i, " ".join(passage)) for i in range(4)] + [(9, "x " * 60)]
    seen, want = set(), {}
    for doc_id, text in sorted(docs):
        words = (text or "").split()
        windows = [tuple(words[i : i + 50]) for i in range(len(words) - 49)]
        gone = {j for i, window in enumerate(windows) if window in seen for j in range(i, i + 50)}
        kept = " ".join(w for j, w in enumerate(words) if j not in gone)
        want[doc_id] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())
        seen |= set(windows)
    rng.shuffle(docs)
    rows = remove_repeated(spark.createDataFrame([(*d, "own") for d in docs] + [(None, " ".join(passage), "own")], SCHEMA), "found").collect()
    assert {r["doc_id"]: tuple(r["found"])[:3] for r in rows if r["doc_id"] is not None} == want
    assert next(r["found"]["n_removed"] for r in rows if r["doc_id"] is None) == 0 and {r["cut"] for r in rows} == {"own"}
    assert all(" ".join(r["found"]["kept_text"].split()) == "" for r in rows if r["doc_id"] in (51, 52, 53))


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(empty).count() == remove_repeated(empty).count() == 0
