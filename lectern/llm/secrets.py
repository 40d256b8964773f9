"""Credentials in texts: fixed patterns, and formats learned from the credentials these find.

The patterns find assignments (``password = ...``), access keys and long hexadecimal strings. Their
values are labelled examples for grammar inference: the strings of a kind form a prefix tree whose states
are merged where their continuations don't differ significantly, which leaves a small probabilistic
automaton per kind. Every other long token is then scored by how likely the automata make it, next to an
automaton of ordinary tokens, and those that fit a credential format are reported too.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.llm.common import ship, spread

ship(__name__)

KINDS = ("assign", "access", "hex", "format")
ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
KEYWORDS = ("password", "passwd", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{12,}")
LEAST_ASSIGNED, LEAST_ACCESS = 12, 18

TRAINING_DOCS, TRAINING_STRINGS, LONGEST_EXAMPLE = 20_000, 400, 100
#: Significance of the test that keeps two states apart.
ALPHA = 0.05
#: Chance of a character that a state never saw.
UNSEEN = 1e-4


def patterns(text: str) -> list[tuple[int, int, int, str]]:
    """Matches of the fixed patterns: start, number of the kind, end, credential."""
    found = []
    small = text.lower()
    if any(k in small for k in KEYWORDS):
        found += [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= LEAST_ACCESS]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    return sorted(found)


def others(text: str, taken: list[tuple[int, int, int, str]]) -> list[re.Match]:
    """Long tokens that no pattern touches."""
    return [m for m in CANDIDATE.finditer(text) if not any(a < m.end() and m.start() < b for a, _, b, _ in taken)]


class Automaton:
    """A deterministic probabilistic automaton, learned from strings by merging prefix-tree states."""

    def __init__(self, strings: list[str]):
        self.visits, self.stops, self.moves = [0], [0], [{}]  # moves: character -> [next state, count]
        for string in strings:
            state = 0
            self.visits[0] += 1
            for char in string:
                move = self.moves[state].setdefault(char, [len(self.moves), 0])
                if move[0] == len(self.moves):
                    self.visits.append(0)
                    self.stops.append(0)
                    self.moves.append({})
                move[1] += 1
                state = move[0]
                self.visits[state] += 1
            self.stops[state] += 1
        self._merge()
        scores = sorted(self.score(s) for s in strings)
        #: What all but one in a hundred of the examples reach.
        self.usual = scores[len(scores) // 100] if scores else math.inf

    def _merge(self) -> None:
        """Settle states from the root on: each merges with the first settled state it agrees with, or stays."""
        settled, waiting = [0], [(0, c) for c in sorted(self.moves[0])]
        while waiting:
            state, char = waiting.pop(0)
            new = self.moves[state][char][0]
            if new in settled:
                continue
            match = next((s for s in settled if self._agree(s, new)), None)
            if match is None:
                settled.append(new)
                waiting += [(new, c) for c in sorted(self.moves[new])]
            else:
                self.moves[state][char][0] = match
                self._fold(match, new)
                known = set(waiting)
                waiting += [(s, c) for s in settled for c in sorted(self.moves[s]) if self.moves[s][c][0] not in settled and (s, c) not in known]

    def _agree(self, a: int, b: int) -> bool:
        """Whether the continuations of two states differ by no more than chance (Hoeffding's bound)."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.visits[a], self.visits[b]
            limit = math.sqrt(0.5 * math.log(2 / ALPHA)) * (n**-0.5 + m**-0.5)
            if abs(self.stops[a] / n - self.stops[b] / m) > limit:
                return False
            for char in self.moves[a].keys() | self.moves[b].keys():
                x, y = self.moves[a].get(char), self.moves[b].get(char)
                if abs((x[1] if x else 0) / n - (y[1] if y else 0) / m) > limit:
                    return False
                if x and y and x[0] != y[0]:
                    pairs.append((x[0], y[0]))
        return True

    def _fold(self, into: int, state: int) -> None:
        """Add the counts of a tree state and all below it to another state."""
        pairs = [(into, state)]
        while pairs:
            into, state = pairs.pop()
            self.visits[into] += self.visits[state]
            self.stops[into] += self.stops[state]
            for char, (target, count) in self.moves[state].items():
                if char in self.moves[into]:
                    self.moves[into][char][1] += count
                    pairs.append((self.moves[into][char][0], target))
                else:
                    self.moves[into][char] = [target, count]

    def score(self, string: str) -> float:
        """Mean log-likelihood of the string's characters and its end."""
        state, total = 0, 0.0
        for char in string:
            move = self.moves[state].get(char) if state is not None else None
            total += math.log(max(move[1] / self.visits[state], UNSEEN)) if move else math.log(UNSEEN)
            state = move[0] if move else state
        return (total + math.log(max(self.stops[state] / self.visits[state], UNSEEN))) / (len(string) + 1)


def learn_formats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", most_docs: int = TRAINING_DOCS, most_strings: int = TRAINING_STRINGS, longest: int = LONGEST_EXAMPLE) -> dict[str, Automaton]:
    """An automaton for each kind the patterns find, and ``ordinary`` for other long tokens.

    Learns from about ``most_docs`` documents picked by a hash of their identifier, and from up to
    ``most_strings`` different strings of each kind in them, none over ``longest`` characters. Kinds without
    examples are missing. Strings of any length are scored.
    """
    share = most_docs / max(docs.count(), 1)
    texts = docs.where((spread(id_col) < share) & F.col(text_col).isNotNull()).select(F.col(text_col).alias("text"))

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column("text"):
                text = text.as_py()
                taken = patterns(text)
                found += [(KINDS[kind], value) for _, kind, _, value in taken] + [("ordinary", m[0]) for m in others(text, taken)]
            found = [f for f in found if len(f[1]) <= longest]
            yield pa.record_batch({"kind": pa.array([f[0] for f in found], pa.string()), "value": pa.array([f[1] for f in found], pa.string())})

    strings = texts.mapInArrow(examples, "kind string, value string").distinct().persist()
    automata = {}
    for kind in (*KINDS[:3], "ordinary"):
        rows = strings.where(F.col("kind") == kind).orderBy(F.xxhash64("value"), "value").limit(most_strings).collect()
        if rows:
            automata[kind] = Automaton([r["value"] for r in rows])
    strings.unpersist()
    return automata


def scan_secrets(text: Column, automata: dict[str, Automaton]) -> Column:
    """A struct with the numbers of matches by pattern, ``base_sha256`` and ``spans``.

    ``spans`` lists all findings as kind:start:end (code points, end exclusive), by start and then kind,
    joined by commas; ``base_sha256`` is the hash of this list with the patterns' findings only. Null
    texts count as empty.
    """
    ordinary = automata.get("ordinary")
    formats = [a for k, a in automata.items() if k != "ordinary"]

    def is_credential(token: str) -> bool:
        likely = max((a.score(token) - a.usual for a in formats), default=-1.0)
        return likely >= 0 and (ordinary is None or max(a.score(token) for a in formats) > ordinary.score(token))

    @F.arrow_udf("n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
    def scan(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            text = text.as_py() or ""
            base = patterns(text)
            more = [(m.start(), 3, m.end(), m[0]) for m in others(text, base) if is_credential(m[0])]
            listed = [",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b, _ in s) for s in (base, sorted(base + more))]
            counts = [sum(k == kind for _, k, _, _ in base) for kind in range(3)]
            rows.append((*counts, hashlib.sha256(listed[0].encode()).hexdigest(), listed[1]))
        names = ["n_assign", "n_access", "n_hex", "base_sha256", "spans"]
        kinds = [pa.int64()] * 3 + [pa.string()] * 2
        return pa.StructArray.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(kinds)], names=names)

    return scan(text)
