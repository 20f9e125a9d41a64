"""URL filters: allow and block rules with wildcards, all tested at once by a bit-parallel automaton.

A rule names a host and the start of a path, such as ``example.org/news/``, and fits that host and all its
subdomains. Both parts may hold wildcards: ``*`` stands for any run of bytes without a slash, ``**`` for any run.
The longest rule that fits decides. URLs that no rule fits are judged by the patterns of ``JUNK``, which
name kinds of pages that no training corpus wants, and are allowed otherwise.

Every rule becomes a row of states in one long bit mask, over as many machine words as it takes. A URL's host and
path are read byte by byte; for each byte, one shift and two masks move all states of all rules
(Shift-And): a state advances if its next byte fits, and stays if a wildcard there takes the byte. All URLs of a
batch advance together. The work depends on neither the number of rules that fit nor the order they are given in.

Defined cases: a null url, or one without ``://``, has an empty host and path, which no rule fits, so it is allowed;
equal urls get equal verdicts; of rules of equal length, the first given wins; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.columns import LONG, quoted, text_function, unused_name
from quotelake.llm.staging import prepare_text
from quotelake.tables import table_path

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class UrlRule:
    verdict: str
    pattern: str
    """Host and start of the path, such as ``example.org/news/``."""


RULES = (
    UrlRule(ALLOW, "org/"),
    UrlRule(BLOCK, "example.org/es/"),
    UrlRule(BLOCK, "example.org/en/1"),
    UrlRule(ALLOW, "com/fr/"),
    UrlRule(BLOCK, "com/de/"),
)

# Hosts of spam and adult sites, and pages that hold forms, carts or search results instead of text.
JUNK = tuple(UrlRule(BLOCK, pattern) for pattern in (
    "*casino*.**", "*pills*.**", "*adult*.**", "*porn*.**", "*spam*.**",
    "*/**/login", "*/login", "*/**/cart/", "*/cart/", "*/**/search/", "*/search/", "*/wp-admin/",
))

HOST = r"^.*?://([^/?#]*)"
PATH = r"^.*?://[^/?#]*([^?#]*)"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path without query and fragment; both empty if there is no ``://``."""
    part = lambda pattern: F.coalesce(F.regexp_extract(url, f"(?s){pattern}", 1), F.lit(""))
    return F.translate(part(HOST), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(PATH)


class UrlAutomaton:
    """The states of all ``patterns`` in one mask, for texts ``.host/path``.

    State 0 of a pattern means that nothing was read, state n that its first n bytes were found. ``step[b]`` marks
    the states that byte b leads to, ``stay[b]`` those in which a wildcard takes it.
    """

    def __init__(self, patterns: list[str]):
        self.starts, self.ends = [], []
        step, stay = [], []
        for pattern in patterns:
            # a subdomain may precede the host, and anything may follow the start of the path
            self._add(f"*.{pattern}**", step, stay)
        words = len(step) // 64 + 1
        self.step, self.stay = (self._packed(np.array(flags, bool).reshape(-1, 256).T, words) for flags in (step, stay))
        self.start = self._packed(self._marked(self.starts, len(step)), words)

    def _add(self, pattern: str, step: list[np.ndarray], stay: list[np.ndarray]) -> None:
        self.starts.append(len(step))
        step.append(np.zeros(256, bool))
        stay.append(np.zeros(256, bool))
        for part in re.findall(rb"\*\*|\*|[^*]", pattern.encode(), re.DOTALL):
            if part.startswith(b"*"):
                stay[-1] |= (np.arange(256) != 0x2F) | (part == b"**")
            else:
                step.append(np.arange(256) == part[0])
                stay.append(np.zeros(256, bool))
        self.ends.append(len(step) - 1)

    @staticmethod
    def _marked(places: list[int], n: int) -> np.ndarray:
        flags = np.zeros((1, n), bool)
        flags[0, places] = True
        return flags

    @staticmethod
    def _packed(flags: np.ndarray, words: int) -> np.ndarray:
        """Rows of flags as rows of 64-bit words, the first flag in the lowest bit."""
        padded = np.zeros((len(flags), 64 * words), bool)
        padded[:, : flags.shape[1]] = flags
        return np.packbits(padded, axis=1, bitorder="little").view("<u8")

    def fits(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Which patterns fit each of the texts ``data[start:end]``: one row a text, one column a pattern."""
        by_length = np.argsort(start - end, kind="stable")
        start, length = start[by_length], (end - start)[by_length]
        states = np.repeat(self.start, len(start), axis=0)
        longer = np.searchsorted(-length, -np.arange(length[0] if len(length) else 0))
        for at, n in enumerate(longer.tolist()):
            active = states[:n]  # texts are in order of length, so those that go on come first
            read = data[start[: len(active)] + at]
            moved = active << np.uint64(1)
            moved[:, 1:] |= active[:, :-1] >> np.uint64(63)
            active[:] = (moved & self.step[read]) | (active & self.stay[read])
        bits = np.array(self.ends, np.int64)
        found = np.empty((len(start), len(bits)), bool)
        found[by_length] = states[:, bits // 64] >> (bits % 64).astype(np.uint64) & np.uint64(1)
        return found


def rule_finder(rules: tuple[UrlRule, ...], junk: tuple[UrlRule, ...]):
    """A column function of ``.host/path``: the numbers of the rule and of the junk pattern that fit, else null."""
    automaton = UrlAutomaton([r.pattern for r in (*rules, *junk)])
    lengths = np.array([len(r.pattern.encode()) for r in (*rules, *junk)], np.int64)

    def longest(found: np.ndarray, lengths: np.ndarray) -> pa.Array:
        if not len(lengths):
            return pa.nulls(len(found), LONG)
        return pa.array(np.argmax(found * (lengths + 1), axis=1), LONG, mask=~found.any(axis=1))

    def find(urls: pa.Array) -> dict[str, object]:
        texts = [(x or "").encode() for x in urls.to_pylist()]
        ends = np.cumsum([len(x) for x in texts], dtype=np.int64)
        starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
        found = automaton.fits(np.frombuffer(b"".join(texts), np.uint8), starts, ends)
        n = len(rules)
        return {"rule": longest(found[:, :n], lengths[:n]), "junk": longest(found[:, n:], lengths[n:])}

    return text_function(find, rule=LONG, junk=LONG)


def judge_urls(pages: DataFrame, url: str = "url", rules: tuple[UrlRule, ...] = RULES, junk: tuple[UrlRule, ...] = JUNK) -> DataFrame:
    """``pages`` with the columns host, path, rule, verdict and junk (the junk pattern that decided, else null).

    Columns of ``pages`` that have one of these names are replaced.
    """
    prepare_text(pages.sparkSession)
    found = unused_name(pages, "found")
    host, path = host_and_path(F.col(url))
    others = [F.col(quoted(c)) for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict", "junk")]
    chosen = lambda values, n: F.get(F.array(*map(F.lit, values)).cast("array<string>"), F.col(f"{found}.{n}").cast("int"))
    verdict = F.when(F.col("junk").isNotNull(), BLOCK).otherwise(ALLOW)
    return (pages.select(*others, host.alias("host"), path.alias("path"))
            .withColumn(found, rule_finder(rules, junk)(F.concat(F.lit("."), "host", "path")))
            .withColumn("rule", chosen([r.pattern for r in rules], "rule"))
            .withColumn("junk", F.when(F.col("rule").isNull(), chosen([r.pattern for r in junk], "junk")))
            .withColumn("verdict", F.coalesce(chosen([r.verdict for r in rules], "rule"), verdict))
            .drop(found))


def filter_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every page's url."""
    pages = prepare_text(spark).read.parquet(table_path(tables_dir, "pages"))
    return judge_urls(pages.select("page_id", "url")).select("page_id", "host", "path", "rule", "verdict", "junk")
