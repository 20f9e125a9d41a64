"""Token counts by a tokenizer compiled to a finite-state transducer.

Byte-pair merging looks at a whole word before it settles, yet its result has a left-to-right form: the
last token of every prefix is the one token that ends there and is compatible with the last token
before it (two tokens are compatible if merging their joined text gives back these two). What a
prefix can still influence is therefore finite: the beginnings of tokens that are open at its end, each
with the token before it. These are the states. A transition reads one character and carries the
change in the number of tokens, so counting is a table walk and no token is ever built.

States are compiled when a text first needs them, and the table is started anew when it outgrows
``MAX_CELLS``. All words of a block of texts walk at once, long ones in chunks. A chunk is a map from the states it
can be entered in to exit states and counts, and equal chunks share their map. Every chunk is first entered in the start
state, then in all states in which a chunk before it was left, until no new state appears; as the transducer soon
forgets its past, these are few. A parallel prefix scan then composes the maps, so that a word of n chunks takes
log n steps.

Defined cases: null and empty texts have no tokens; characters outside the vocabulary count one token
per UTF-8 byte; special tokens written in a text are ordinary characters.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.columns import LONG, text_function
from quotelake.llm.staging import prepare_text
from quotelake.tables import table_path

SPACE = "▁"
CHUNK = 32
STATE = (1 << 32) - 1
MAX_CELLS = 1 << 25
MAX_TOKENS = 4096


class Transducer:
    """Token counts of a SentencePiece byte-pair model with byte fallback and unchanged text."""

    def __init__(self, scores: dict[str, float]):
        runs = {p for p in scores if len(p) > 1 and not p.strip(SPACE)}
        if any(SPACE in p[1:] for p in scores.keys() - runs):
            raise ValueError("pieces may hold the space mark only at their start, or be runs of it")
        if runs and max(scores[r] for r in runs) >= min(s for p, s in scores.items() if p not in runs and len(p) > 1):
            raise ValueError("runs of the space mark must merge last")
        # runs merge from the left, so a long one is a row of longest pieces and a rest
        self.scores = dict.fromkeys(runs, 0.0)
        self.run_tokens = np.array([len(self.merge(SPACE * n)) for n in range(max(map(len, runs), default=1))])
        self.scores = {p: s for p, s in scores.items() if p not in runs}
        self.openings = {p[:n] for p in self.scores for n in range(1, len(p))}
        self.compatible = lru_cache(1 << 18)(lambda a, b: self.merge(a + b) == [a, b])
        self.known = np.zeros(0x110000, bool)
        self.known[[ord(p) for p in self.scores if len(p) == 1]] = True
        self.reset()

    def reset(self) -> None:
        # State 0 begins a word. States 1 and 2 do so after a run of space marks: if the word's own mark stays
        # alone, it joins the run and adds no token, or even saves one.
        self.states = [(("", SPACE * n, 0),) for n in range(3)]
        self.numbers = {s: i for i, s in enumerate(self.states)}
        self.column = np.full(0x110000, -1, np.int32)
        self.columns: list[str] = []
        self.next = np.full((1024, 64), -1, np.int32)
        self.tokens = np.zeros((1024, 64), np.int8)

    def merge(self, text: str) -> list[str]:
        """Tokens of a short text: join the neighbours with the best score until none can be joined."""
        parts = list(text)
        while True:
            ranked = [(self.scores.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
            score, at = max(ranked, default=(-np.inf, 0))
            if score == -np.inf:
                return parts
            parts[-at : 2 - at] = ["".join(parts[-at : 2 - at])]

    def tokens_of_run(self, length: np.ndarray) -> np.ndarray:
        longest = len(self.run_tokens)
        return length // longest + self.run_tokens[length % longest]

    def compile(self, state: int, column: int) -> None:
        """Add the transition of ``state`` on a character."""
        char, begun = self.columns[column], self.states[state]
        joins_run = state if state < 3 and char == SPACE else 0
        if state < 3:
            begun = self.states[0]
        token, count = next((opening + char, before + 1) for opening, last, before in begun
                            if opening + char in self.scores and (not last or self.compatible(last, opening + char)))
        count -= joins_run
        still = tuple((opening + char, last, before - count) for opening, last, before in begun if opening + char in self.openings)
        following = (*still, ("", token, 0))
        number = self.numbers.setdefault(following, len(self.states))
        if number == len(self.states):
            self.states.append(following)
            if number == len(self.next):
                self.next = np.concatenate([self.next, np.full_like(self.next, -1)])
                self.tokens = np.concatenate([self.tokens, np.zeros_like(self.tokens)])
        self.next[state, column], self.tokens[state, column] = number, count

    def walk(self, state: np.ndarray, columns: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exit state and count of every chunk, entered in ``state``."""
        longest_first = np.argsort(-length, kind="stable")
        inside, start, length = state[longest_first], start[longest_first], length[longest_first]
        count = np.zeros(len(state), np.int64)
        for step in range(int(length[0]) if len(length) else 0):
            n = int(np.searchsorted(-length, -step))
            here, read = inside[:n], columns[start[:n] + step]
            following = self.next[here, read]
            missing = np.flatnonzero(following < 0)
            if len(missing):
                for pair in np.unique(here[missing].astype(np.int64) << 20 | read[missing]).tolist():
                    self.compile(pair >> 20, pair & 0xFFFFF)
                following = self.next[here, read]
            count[:n] += self.tokens[here, read]
            inside[:n] = following
        leave, tokens = np.empty_like(inside), np.empty_like(count)
        leave[longest_first], tokens[longest_first] = inside, count
        return leave, tokens

    def count_in_chunks(self, entry: np.ndarray, columns: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Tokens of long words, each entered in its state ``entry``."""
        pieces = -(-length // CHUNK)
        first = np.cumsum(pieces) - pieces
        nth = np.arange(pieces.sum()) - np.repeat(first, pieces)
        start = np.repeat(start, pieces) + CHUNK * nth
        size = np.minimum(CHUNK, np.repeat(length, pieces) - CHUNK * nth)
        followed = np.ones(len(nth), bool)
        followed[first + pieces - 1] = False
        read = columns[np.minimum(start[:, None] + np.arange(CHUNK), len(columns) - 1)]
        read[np.arange(CHUNK) >= size[:, None]] = -1
        content = np.unique(read.view(f"V{read.itemsize * CHUNK}").ravel(), return_inverse=True)[1]

        alike = np.argsort(content, kind="stable")  # chunks by content
        copies = np.bincount(content)
        begin = np.cumsum(copies) - copies

        # the maps: a key is a chunk and a state it can be entered in, and leads to a key of the next chunk
        state = np.zeros(len(nth), np.int64)
        state[first] = entry
        words = first << 32 | state[first]
        known = fresh = np.unique(content << 32 | state)
        keys, leads, tokens = (np.zeros(0, np.int64) for _ in range(3))
        while len(fresh):
            which, state = fresh >> 32, fresh & STATE
            sample, times = alike[begin[which]], copies[which]
            leave, count = self.walk(state, columns, start[sample], size[sample])
            chunk = alike[np.arange(times.sum()) + np.repeat(begin[which] - np.cumsum(times) + times, times)]
            onward = np.where(followed[chunk], chunk + 1 << 32 | np.repeat(leave, times), -1)
            keys, leads = np.append(keys, chunk << 32 | np.repeat(state, times)), np.append(leads, onward)
            tokens = np.append(tokens, np.repeat(count, times))
            onward = onward[onward >= 0]
            fresh = np.setdiff1d(content[onward >> 32] << 32 | onward & STATE, known)
            known = np.append(known, fresh)

        # the scan: every step composes each map with the one it leads to, which doubles the chunks it spans
        order = np.argsort(keys)
        keys, end = keys[order], len(keys)
        to = np.append(np.where(leads[order] < 0, end, np.searchsorted(keys, leads[order])), end)
        total = np.append(tokens[order], 0)
        while (to < end).any():
            total, to = total + total[to], to[to]
        return total[np.searchsorted(keys, words)]

    def count(self, texts: list[str | None]) -> np.ndarray:
        """Number of tokens of each text."""
        if self.next.size > MAX_CELLS:
            self.reset()
        marked = [SPACE + t.replace(" ", SPACE) if t else "" for t in texts]
        ends = np.cumsum([len(t) for t in marked])
        codes = np.frombuffer("".join(marked).encode("utf-32-le"), np.uint32)
        if not len(codes):
            return np.zeros(len(texts), np.int64)
        for code in np.unique(codes[self.known[codes] & (self.column[codes] < 0)]).tolist():
            self.column[code] = len(self.columns)
            self.columns.append(chr(code))
        while len(self.columns) > self.next.shape[1]:
            self.next = np.concatenate([self.next, np.full_like(self.next, -1)], 1)
            self.tokens = np.concatenate([self.tokens, np.zeros_like(self.tokens)], 1)

        at = np.arange(len(codes))
        begins = np.zeros(len(codes) + 1, bool)
        begins[0] = begins[ends] = True
        known, space = self.known[codes], codes == ord(SPACE)
        after_space = np.append(False, space[:-1]) & ~begins[:-1]
        before_space = np.append(space[1:], False) & ~begins[1:]
        run_start = np.maximum.accumulate(np.where(space & ~after_space, at, 0))
        inner = space & before_space  # all but the last space of a run
        opens = known & ~inner & (begins[:-1] | space | np.append(True, ~known[:-1]))
        breaks = np.append(np.flatnonzero(opens | inner | ~known), len(codes))
        word = np.flatnonzero(opens)
        length = breaks[np.searchsorted(breaks, word, "right")] - word

        cost = np.where(known, 0, 1 + (codes >= 0x80) + (codes >= 0x800) + (codes >= 0x10000)).astype(np.int64)
        earlier = np.where(space[word], word - run_start[word], 0)
        before, after = self.tokens_of_run(earlier), self.tokens_of_run(earlier + 1)
        cost[word] += before
        entry = np.where(earlier > 0, 1 + before - after, 0)

        columns, long = self.column[codes], length > CHUNK
        cost[word[~long]] += self.walk(entry[~long], columns, word[~long], length[~long])[1]
        cost[word[long]] += self.count_in_chunks(entry[long], columns, word[long], length[long])
        total = np.append(0, np.cumsum(cost))
        return np.diff(total[np.append(0, ends)])


@lru_cache(1)
def load_transducer(path: str) -> Transducer:
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    return Transducer({model.id_to_piece(i): model.get_score(i) for i in ids})


def token_counter(spark: SparkSession, model_path: str):
    """Column function of a text: its number of UTF-8 bytes and tokens. The model file travels with the job."""
    prepare_text(spark)
    spark.sparkContext.addFile(model_path)
    name = os.path.basename(model_path)

    def count(texts: pa.Array) -> dict[str, object]:
        strings = texts.to_pylist()
        return {"n_bytes": [len((t or "").encode()) for t in strings],
                "n_tokens": load_transducer(SparkFiles.get(name)).count(strings)}

    return text_function(count, n_bytes=LONG, n_tokens=LONG)


def count_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document under the 32k byte-pair model in the folder TOKENIZER_DIR."""
    count = token_counter(spark, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return docs.select("doc_id", count("text").alias("c")).select(
        "doc_id", "c.n_bytes", "c.n_tokens", (F.col("c.n_tokens") > MAX_TOKENS).alias("over_limit"))
