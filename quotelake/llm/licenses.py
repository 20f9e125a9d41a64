"""License notices in documents, exact and with small errors.

A notice that was retyped, scanned or translated back differs from its wording by a few letters. Each
notice allows a number of edits in proportion to its length, but none in the words that tell it from the
notices of other licenses. By the pigeonhole principle, a notice cut
into one piece more than the edits it allows keeps at least one piece intact, so an exact search for
the pieces (seeds) finds every place that can match. Only there does the regex library look for
the whole notice with a bounded number of insertions, deletions and substitutions, and reports the span.

Defined cases: a null text has no words and no labels; equal texts get equal rows; notices are found
anywhere in texts of any length, and never across two documents.
"""

from __future__ import annotations

import re
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.columns import DOUBLE, LONG, TEXT, text_function
from quotelake.llm.staging import prepare_text
from quotelake.llm.words import ALPHANUMERIC, Words
from quotelake.tables import table_path

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
"""Exact phrases and the labels they prove."""

NOTICES = {
    "under the <mit> license": "mit",
    "released under the <mit> license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of <this> software": "mit",
    "apache license version <2>": "apache-2",
    "licensed under the apache license version <2> 0": "apache-2",
    "cc by <nc>": "cc-by-nc",
    "licensed under cc by <nc> 4 0": "cc-by-nc",
    "creative commons attribution <noncommercial>": "cc-by-nc",
    "cc by <sa>": "cc-by-sa",
    "creative commons attribution <sharealike>": "cc-by-sa",
    "cc <by> 4 0": "cc-by",
    "creative commons attribution <4> 0 international": "cc-by",
    "<cc0> 1 0": "cc0",
    "creative commons <zero>": "cc0",
    "licensed under the gnu general public license version <2>": "gpl-2",
    "licensed under the gnu general public license version <3>": "gpl-3",
    "gnu <general> public license as published by the free software foundation either version <2> of the license": "gpl-2",
    "gnu <general> public license as published by the free software foundation either version <3> of the license": "gpl-3",
    "gnu <lesser> general public license": "lgpl",
    "gnu <library> general public license": "lgpl",
    "gnu <affero> general public license": "agpl-3",
    "under the <isc> license": "isc",
    "permission to <use> copy modify and or distribute this software for any purpose": "isc",
    "this is free and <unencumbered> software released into the public domain": "unlicense",
    "redistribution and use in source and binary forms with or without modification <are> permitted": "bsd",
    "this source code form is subject to the terms of the <mozilla> public license": "mpl-2",
    "all rights reserved": "all-rights-reserved",
}
"""Notices to find with errors, and their labels. Words in angle brackets tell a license from others
with nearly the same notice, or a grant from its refusal, and must match exactly."""

LETTERS_PER_EDIT = 12


@cache
def _notice_plans() -> list[tuple[str, int, int, list[tuple[int, bytes]], regex.Pattern]]:
    """Per notice: label, length, allowed edits, seeds with their offsets, and the bounded-error pattern."""
    plans = []
    for marked, label in NOTICES.items():
        notice = re.sub("[<>]", "", marked)
        edits = max(1, len(notice) // LETTERS_PER_EDIT)
        cuts = [len(notice) * i // (edits + 1) for i in range(edits + 2)]
        seeds = [(a, notice[a:b].encode()) for a, b in zip(cuts, cuts[1:])]
        # stretches between exact words allow edits by their own length, and all together no more than the notice;
        # no exact word follows a number, so that "version 2 3" is not version 3
        pattern = ""
        for i, part in enumerate(re.split("[<>]", marked)):
            if i % 2:
                pattern += rf"(?<!\S)(?<!\d ){part}(?!\S)"
            elif part:
                pattern += f"(?:{part}){{e<={min(edits, -(-len(part) // LETTERS_PER_EDIT))}}}"
        plans.append((label, len(notice), edits, seeds, regex.compile(rf"(?b)(?<!\S){pattern}(?!\S)".encode())))
    return plans


def _fuzzy_spans(data: bytes, bounds: np.ndarray) -> list[tuple[int, int, str, int, int]]:
    """(start, end, label, edits, notice length) of all notices in texts joined by ``Words.joined``.

    A notice that begins inside another one with the same label is part of it and not listed again.
    """
    spans = []
    places = cache(lambda seed: [m.start() for m in re.finditer(re.escape(seed), data)])  # notices share some seeds
    for label, length, edits, seeds, pattern in _notice_plans():
        windows = set()
        for offset, seed in seeds:
            for place in places(seed):
                text = int(np.searchsorted(bounds, place, "right")) - 1
                start = place - offset - edits
                windows.add((max(int(bounds[text]), start), min(int(bounds[text + 1]), start + length + 2 * edits + 1)))
        end = -1
        for low, high in sorted(windows):
            found = pattern.search(data, max(low, end), high) if high > end else None
            if found and sum(found.fuzzy_counts) <= edits:
                end = found.end()
                spans.append((found.start(), end, label, sum(found.fuzzy_counts), length))
    own, ends = [], {}
    for span in sorted(spans):
        if span[0] >= ends.get(span[2], 0):
            own.append(span)
            ends[span[2]] = span[1]
    return own


SPAN = pa.struct([("label", TEXT), ("first_word", LONG), ("last_word", LONG), ("edits", LONG)])


def _scan(texts: pa.Array) -> dict[str, object]:
    w = Words(texts, ALPHANUMERIC, lower=True)
    ids = w.hashes()
    n = len(texts)
    base: list[set[str]] = [set() for _ in range(n)]
    places = []
    for phrase, label in PHRASES.items():
        wanted = Words(pa.array([phrase]), ALPHANUMERIC).hashes()
        at = w.windows(len(wanted))
        for k, word in enumerate(wanted):
            at = at[ids[at + k] == word]
        places.append(at)
        for text in np.unique(np.searchsorted(w.first, at, "right") - 1).tolist():
            base[text].add(label)
    at = np.sort(np.concatenate(places))
    cuts = np.searchsorted(at, w.first)
    n_base = np.diff(cuts)
    at = np.append(at, 0)
    first, last = at[np.minimum(cuts[:-1], len(at) - 1)] - w.first[:-1], at[cuts[1:] - 1] - w.first[:-1]

    joined, start = w.joined()
    spans: list[list[dict[str, object]]] = [[] for _ in range(n)]
    score = np.where(n_base > 0, 1.0, 0.0)
    for a, b, label, edits, length in _fuzzy_spans(joined.tobytes(), start[w.first]):
        word = int(np.searchsorted(start, a, "right")) - 1
        text = int(np.searchsorted(w.first, word, "right")) - 1
        spans[text].append({"label": label, "first_word": word - w.first[text],
                            "last_word": int(np.searchsorted(start, b)) - 1 - w.first[text], "edits": edits})
        score[text] = max(score[text], 1 - edits / length)
    none = n_base == 0
    return {"n_words": w.count, "n_base": n_base, "first_word": pa.array(first, LONG, mask=none), "last_word": pa.array(last, LONG, mask=none),
            "base_labels": [sorted(x) for x in base], "labels": [sorted(x | {s["label"] for s in found}) for x, found in zip(base, spans)],
            "score": score, "spans": spans}


scan_text = text_function(_scan, n_words=LONG, n_base=LONG, first_word=LONG, last_word=LONG, base_labels=pa.list_(TEXT),
                          labels=pa.list_(TEXT), score=DOUBLE, spans=pa.list_(SPAN))


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License labels of every document, with the place and edits of each notice found."""
    docs = prepare_text(spark).read.parquet(table_path(tables_dir, "documents"))
    return docs.select("doc_id", scan_text("text").alias("s")).select(
        "doc_id", "s.n_words", "s.n_base", "s.first_word", "s.last_word", F.array_join("s.base_labels", ",").alias("base_labels"),
        F.array_join("s.labels", ",").alias("labels"), "s.score", "s.spans")
