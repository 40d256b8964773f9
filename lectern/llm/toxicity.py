"""Toxic spans and document scores from a linear-chain conditional random field.

Words are tagged as clean or toxic. Each word speaks for a tag through learned weights of its spelling
(the whole word and its beginnings), and neighbouring tags depend on each other. The forward-backward
algorithm gives each word's probability of being toxic; a document's score is its largest one.

Labels exist for documents, not for words. Word labels for training follow from them: in toxic
documents, a word is toxic if one of its spellings is common there and practically missing in clean ones.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.llm.common import ship, spread

ship(__name__)

TRAINING_DOCS = 3_000
CHAIN = 32
WORD = re.compile(r"[^\W\d_]+")
BEGINNINGS = (3, 4, 5, 6, 7)
#: A toxic spelling is in this share of toxic documents at least, and this much more often than in clean ones.
COMMON, RATIO = 0.01, 30.0
SPELLINGS = 20_000
CLEAN_CHAINS = 8
CACHED_WORDS = 500_000
TOGETHER = 100
STEPS, RATE, DECAY = 150, 0.3, 1e-4


def spellings(word: str) -> list[str]:
    """What stands for a word in the model: the word itself (marked) and its beginnings."""
    return [f"{word}$", *(word[:n] for n in BEGINNINGS if len(word) >= n)]


class Tagger:
    """The trained field: weights by spelling, the weight of any word, and of the tags' transitions."""

    def __init__(self, weights: dict[str, float], bias: float, moves: np.ndarray):
        self.weights, self.bias, self.moves = weights, bias, moves
        self.seen: dict[str, float] = {}

    def evidence(self, words: list[str]) -> np.ndarray:
        """Log-odds that each word gives for being toxic, apart from its neighbours."""
        if len(self.seen) > CACHED_WORDS:
            self.seen.clear()
        for word in {w for w in words if w not in self.seen}:
            self.seen[word] = self.bias + sum(self.weights.get(s, 0.0) for s in spellings(word))
        return np.fromiter(map(self.seen.__getitem__, words), np.float64, len(words))

    def probabilities(self, texts: list[list[str]]) -> list[np.ndarray]:
        """Probability of each word of each text to be toxic, given the whole text.

        Texts are laid out in chains of CHAIN words, which are computed side by side and pass on their messages.
        """
        chains = np.array([-(-len(words) // CHAIN) for words in texts], np.int64)
        starts = (np.cumsum(chains) - chains) * CHAIN
        table = np.full(int(chains.sum()) * CHAIN, np.nan)
        for start, words in zip(starts, texts):
            table[start : start + len(words)] = self.evidence(words)
        table = table.reshape(-1, CHAIN)
        begins = np.zeros(len(table), bool)
        begins[starts[chains > 0] // CHAIN] = True
        found = marginals(table, self.moves, *messages(table, self.moves, begins))[0].reshape(-1)
        return [found[start : start + len(words)] for start, words in zip(starts, texts)]


def messages(evidence: np.ndarray, moves: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the words before and after each row say about its first and last tag, as toxic over clean.

    Rows continue the one before unless ``begins`` says that a text begins there. Only a text's last row may end early.
    """
    odds, ended = np.exp(np.clip(evidence, -30, 30)).T, np.isnan(evidence).T
    go = np.exp(moves)
    # Weights of all taggings of a row, by its first tag (in two lines) and its last (in two arrays).
    clean, toxic = np.zeros((2, len(evidence))), np.zeros((2, len(evidence)))
    clean[0], toxic[1] = 1.0, odds[0]
    for t in range(1, len(odds)):
        to_clean, to_toxic = clean * go[0, 0] + toxic * go[1, 0], (clean * go[0, 1] + toxic * go[1, 1]) * odds[t]
        size = (to_clean + to_toxic).sum(axis=0)
        clean, toxic = np.where(ended[t], clean, to_clean / size), np.where(ended[t], toxic, to_toxic / size)
    (stay, enter), (leave, remain) = go.tolist()
    rows = list(zip(begins.tolist(), *clean.tolist(), *toxic.tolist()))
    before, after = [1.0] * len(rows), [1.0] * len(rows)
    for i in range(1, len(rows)):
        if not rows[i][0]:
            _, cc, tc, ct, tt = rows[i - 1]
            last = (ct + before[i - 1] * tt) / (cc + before[i - 1] * tc)
            before[i] = (enter + last * remain) / (stay + last * leave)
    for i in range(len(rows) - 1, 0, -1):
        begin, cc, tc, ct, tt = rows[i]
        if not begin:
            first = (tc + tt * after[i]) / (cc + ct * after[i])
            after[i - 1] = (leave + remain * first) / (stay + enter * first)
    return np.array(before), np.array(after)


def marginals(evidence: np.ndarray, moves: np.ndarray, before: np.ndarray | float = 1.0, after: np.ndarray | float = 1.0) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over rows of log-odds, NaN after a row's end, with 2 x 2 transition weights.

    ``before`` and ``after`` are messages from outside the rows, toxic over clean.
    Returns the probability of a toxic tag at each place, and the expected number of each transition.
    """
    ended = np.isnan(evidence)
    odds = np.exp(np.clip(np.where(ended, 0.0, evidence), -30, 30))
    go = np.exp(moves)
    rows, size = odds.shape
    ahead, back = np.empty((size, rows)), np.ones((size, rows))  # toxic over clean, from the left and from the right
    ahead[0], back[-1] = odds[:, 0] * before, after
    for t in range(1, size):
        ahead[t] = odds[:, t] * (go[0, 1] + ahead[t - 1] * go[1, 1]) / (go[0, 0] + ahead[t - 1] * go[1, 0])
    for t in range(size - 2, -1, -1):
        right = odds[:, t + 1] * back[t + 1]
        back[t] = np.where(ended[:, t + 1], 1.0, (go[1, 0] + go[1, 1] * right) / (go[0, 0] + go[0, 1] * right))
    both = (ahead * back).T
    toxic = np.where(ended, 0.0, both / (1 + both))
    left, right = ahead[:-1], (odds.T * back)[1:]
    parts = np.stack([np.broadcast_to(go[0, 0], left.shape), go[0, 1] * right, go[1, 0] * left, go[1, 1] * left * right])
    pairs = np.where(ended.T[1:], 0.0, parts / parts.sum(axis=0)).sum(axis=(1, 2)).reshape(2, 2)
    return toxic, pairs


def learn_tagger(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    most: int = TRAINING_DOCS,
    clean_chains: int = CLEAN_CHAINS,
    most_spellings: int = SPELLINGS,
) -> Tagger:
    """Train on about ``most`` toxic and as many clean labelled documents, picked by a hash of their identifier.

    Stretches of CHAIN words without a toxic spelling are alike in what they teach, so one in ``clean_chains`` of them is
    used. The ``most_spellings`` commonest spellings get a weight, and all toxic ones.
    Rows without text or label don't count. Unless there are both toxic and clean documents, the tagger
    finds nothing toxic.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).cast("int").alias("label"))
    share = {r["label"]: most / r["count"] for r in known.groupBy("label").count().collect()}
    if len(share) < 2:
        return Tagger({}, -10.0, np.zeros((2, 2)))
    # About 2 * most labels are picked first, so that only their documents move.
    picked = known.where(spread(id_col) < F.when(F.col("label") == 1, F.lit(share[1])).otherwise(F.lit(share[0])))
    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col), F.lower(text_col).alias("text"))
    sample = texts.join(F.broadcast(picked), id_col).select("label", "text").distinct().orderBy("text").toArrow()
    corpus, toxic, seen = Corpus(), [], set()
    for label, text in zip(sample.column("label"), sample.column("text")):
        words = WORD.findall(text.as_py())
        # One of each group of texts with the same smallest word triple, so that near copies count once.
        triple = min((" ".join(t)[::-1] for t in zip(words, words[1:], words[2:])), default=" ".join(words))
        if (label.as_py(), triple) not in seen:
            seen.add((label.as_py(), triple))
            corpus.add(words)
            toxic.append(label.as_py() == 1)
    return _train(corpus, np.array(toxic, bool), clean_chains, most_spellings)


class Corpus:
    """Texts as arrays of word numbers, and the numbers of each different word's spellings."""

    def __init__(self) -> None:
        self.texts: list[np.ndarray] = []
        self.words: dict[str, int] = {}
        self.spellings: dict[str, int] = {}
        self.of_word: list[np.ndarray] = []

    def add(self, words: list[str]) -> None:
        for word in words:
            if word not in self.words:
                self.words[word] = len(self.words)
                self.of_word.append(np.array([self.spellings.setdefault(s, len(self.spellings)) for s in spellings(word)], np.int32))
        self.texts.append(np.fromiter(map(self.words.__getitem__, words), np.int32, len(words)))

    def texts_with(self, which: np.ndarray) -> np.ndarray:
        """In how many of the chosen texts each spelling occurs."""
        found = np.zeros(len(self.spellings), np.int64)
        for i in np.flatnonzero(which):
            if len(self.texts[i]):
                found[np.unique(np.concatenate([self.of_word[w] for w in np.unique(self.texts[i])]))] += 1
        return found


def _train(corpus: Corpus, toxic: np.ndarray, clean_chains: int, most_spellings: int) -> Tagger:
    in_toxic, in_clean = corpus.texts_with(toxic), corpus.texts_with(~toxic)
    n_toxic, n_clean = max(int(toxic.sum()), 1), max(int((~toxic).sum()), 1)
    # So many toxic documents that no spelling is likely to be in them, and not in clean ones, by chance.
    chance = toxic.mean() if len(toxic) else 0.0
    least = max(2, COMMON * n_toxic, np.log(0.01 / max(np.count_nonzero(in_toxic), 1)) / np.log(min(chance, 0.99)) if chance else 2)
    marks = (in_toxic >= least) & (in_toxic / n_toxic > RATIO * (in_clean + 0.01 * n_clean / RATIO) / n_clean)
    # A word's beginning of three letters alone says too little.
    marks &= np.fromiter((s.endswith("$") or len(s) > 3 for s in corpus.spellings), bool, len(marks))
    marked_word = np.fromiter((marks[s].any() for s in corpus.of_word), bool, len(corpus.of_word))
    chains, tags = [], []
    for words, is_toxic in zip(corpus.texts, toxic):
        marked = marked_word[words]
        for at in range(0, len(words), CHAIN):
            # All chains with a toxic spelling, also those of clean documents, and some of the others.
            if marked[at : at + CHAIN].any() or (at // CHAIN) % clean_chains == 0:
                chains.append(words[at : at + CHAIN])
                tags.append(marked[at : at + CHAIN] & is_toxic)
    if not any(t.any() for t in tags):
        return Tagger({}, -10.0, np.zeros((2, 2)))
    # Each different word's spellings in one row, so that a step works on words instead of all their occurrences.
    owner = np.repeat(np.arange(len(corpus.of_word)), [len(s) for s in corpus.of_word])
    spelled = np.concatenate(corpus.of_word)
    uses = np.bincount(np.concatenate(chains), minlength=len(corpus.of_word))
    common = np.bincount(spelled, uses[owner], len(marks))
    common[marks] = np.inf
    chosen = np.argsort(-common, kind="stable")[: most_spellings + int(marks.sum())]
    place = np.full(len(marks), -1)
    place[chosen] = np.arange(len(chosen))
    kept = place[spelled] >= 0
    weights, bias, moves = _fit(chains, tags, owner[kept], place[spelled[kept]], len(corpus.of_word), len(chosen))
    names = list(corpus.spellings)
    return Tagger({names[s]: float(w) for s, w in zip(chosen, weights) if abs(w) > 1e-3}, bias, moves)


def _fit(chains: list[np.ndarray], tags: list[np.ndarray], owner: np.ndarray, spelled: np.ndarray, words: int, spellings: int) -> tuple[np.ndarray, float, np.ndarray]:
    """Weights of the spellings, of any word and of the moves between tags, by gradient steps scaled per weight.

    Word ``owner[i]`` has the spelling ``spelled[i]``.
    """
    inside = np.arange(CHAIN) < np.array([len(c) for c in chains])[:, None]
    tokens, truth = np.concatenate(chains), np.zeros(inside.shape)
    truth[inside] = np.concatenate(tags)
    both = inside[:, 1:]
    steps = [(truth[:, :-1] == a) & (truth[:, 1:] == b) & both for a in (0, 1) for b in (0, 1)]
    seen_moves = np.array([s.sum() for s in steps], float).reshape(2, 2)
    weights, bias, moves = np.zeros(spellings), -3.0, np.zeros((2, 2))
    total = np.full(spellings + 5, 1e-8)
    for _ in range(STEPS):
        evidence = np.full(inside.shape, np.nan)
        evidence[inside] = (bias + np.bincount(owner, weights[spelled], words))[tokens]
        toxic, pairs = marginals(evidence, moves)
        error = np.bincount(tokens, (truth - toxic)[inside], words)
        slope = np.concatenate([np.bincount(spelled, error[owner], spellings) - DECAY * len(tokens) ** 0.5 * weights, [error.sum()], (seen_moves - pairs).ravel() - DECAY * moves.ravel()])
        total += slope**2
        change = RATE * slope / np.sqrt(total)
        weights += change[:spellings]
        bias += change[spellings]
        moves += change[-4:].reshape(2, 2)
    return weights, float(bias), moves


def tag_toxicity(text: Column, tagger: Tagger) -> Column:
    """A struct of ``score`` (0 to 1) and ``spans``, the [start, end) offsets of toxic runs of words.

    Offsets count code points of the text. A text without words and null have score 0 and no spans.
    """

    @F.arrow_udf("score double, spans array<struct<start: int, end: int>>")
    def tag(texts: pa.Array) -> pa.Array:
        scores, spans = [], []
        for start in range(0, len(texts), TOGETHER):
            some = [t or "" for t in texts[start : start + TOGETHER].to_pylist()]
            for text, toxic in zip(some, tagger.probabilities([[w.lower() for w in WORD.findall(t)] for t in some])):
                scores.append(float(toxic.max(initial=0.0)))
                spans.append(_spans(text, toxic >= 0.5) if scores[-1] >= 0.5 else [])
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(spans, kind)], names=["score", "spans"])

    return tag(text)


def _spans(text: str, toxic: np.ndarray) -> list[dict[str, int]]:
    """Offsets of the runs of toxic words."""
    runs, last = [], -2
    for i, word in enumerate(WORD.finditer(text)):
        if toxic[i]:
            if last == i - 1:
                runs[-1]["end"] = word.end()
            else:
                runs.append({"start": word.start(), "end": word.end()})
            last = i
    return runs
