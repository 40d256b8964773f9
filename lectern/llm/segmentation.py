"""Sampled subword segmentations of whole texts, without replacement.

A SentencePiece vocabulary allows many segmentations of a text. They form a lattice, in which each
segmentation has a probability: the product of its pieces'. Perturbing the log-probability of every
segmentation with Gumbel noise and taking the largest ``k`` samples ``k`` different ones without
replacement. The search finds them without looking at the others: it goes down the lattice and draws the
largest perturbed value below each branch from that branch's total probability, follows the best branch
to its end, and returns to the best branch that was left behind (A* search).

The largest value of a branch passes unchanged to one of its parts, chosen in proportion to their
probabilities; what is left behind forms a branch of its own with a later value. Values are kept as
waiting times ``exp(-value)``, where a branch with probability ``m`` adds an exponential time of mean
``1 / m``. Pieces don't cross spaces, so each distinct word's lattice is built once, and the ways down
of many texts are drawn together.

The vocabularies come from merges and state ranks rather than probabilities; a piece of rank ``r``
counts with ``1 / (r + 10)`` (Zipf's law), raised to ``sharpness``.
"""

from __future__ import annotations

import heapq
import itertools
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.llm.common import kept, ship

ship(__name__)

SPACE = "▁"
#: Lattices of longer units are built in blocks of this many characters, the last one first.
BLOCK = 48
CACHED_OPTIONS = 4_000_000
#: Lattices are built for so many units at once that each table has about this many cells.
BUILT_CELLS = 500_000
#: Branches this much less likely (as a log) than where a way begins are never the next best.
FAINT = 60.0
GROUP_CHARS = 1_000_000
#: What each further copy of a row adds to its seed.
COPY_STEP = 0x632BE59BD9B4E019


class Lattices:
    """The lattices of all units seen so far, as one table of states and their options.

    A state is a position in a unit. Its options are the pieces that may come next, likeliest first, each
    with its probability given all that may follow, and with the state after it (-1 at the unit's end).
    """

    def __init__(self, model: bytes, sharpness: float):
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(vocabulary.get_piece_size())
        self.bytes = {int(vocabulary.id_to_piece(i)[3:5], 16): i for i in ids if vocabulary.is_byte(i)}
        self.byte_ids = np.array([self.bytes[b] for b in range(128)])
        usable = [i for i in ids if not (vocabulary.is_byte(i) or vocabulary.is_control(i) or vocabulary.is_unknown(i) or SPACE in vocabulary.id_to_piece(i)[1:])]
        names = {i: vocabulary.id_to_piece(i).replace(SPACE, " ") for i in usable}
        #: By length: sorted hashes of the pieces, their ids and weights, and which first bits the hashes have.
        self.pieces = {}
        for length, group in itertools.groupby(sorted(usable, key=lambda i: len(names[i])), key=lambda i: len(names[i])):
            numbers = np.array(list(group))
            hashes = _hashes(_codes([names[i] for i in numbers.tolist()]))[0][:, 0]
            order = np.argsort(hashes)
            weights = np.array([(10.0 - vocabulary.get_score(i)) ** -sharpness for i in numbers.tolist()])
            possible = np.zeros(1 << 18, bool)
            possible[hashes >> np.uint64(46)] = True
            self.pieces[length] = hashes[order], numbers[order], weights[order], possible
        self.longest = max(self.pieces, default=1)
        self.block = max(BLOCK, self.longest)
        self.rare = (10.0 + len(ids)) ** -sharpness
        self.forget()

    def forget(self) -> None:
        self.units: dict[str, int] = {}
        self.states = self.options = 0
        self.first, self.next, self.piece = (np.empty(1 << 16, np.int32) for _ in range(3))
        self.up_to, self.log = (np.empty(1 << 16, np.float32) for _ in range(2))

    def learn(self, units: list[str]) -> None:
        """Add the lattices of units not seen before."""
        new = sorted({u for u in units if u not in self.units}, key=len)
        for size, group in itertools.groupby(new, key=len):
            group = list(group)
            if size > self.block:
                self._learn_long(group, size)
                continue
            for some in self._together(group, size):
                self._add(some, _codes(some), size)

    def _together(self, group: list, size: int) -> Iterator[list]:
        count = max(1, BUILT_CELLS // (size * min(size, self.longest)))
        return (group[at : at + count] for at in range(0, len(group), count))

    def _learn_long(self, units: list[str], size: int) -> None:
        """Add equally long units in blocks, the last one first.

        A block needs the weight of all ways from each of the first positions after it to the unit's end. Only their
        ratios matter, so each block scales them anew and no length is too much for them.
        """
        for some in self._together(units, self.block):
            start, end, after = (size - 1) // self.block * self.block, size, None
            while end:
                codes = _codes([u[start : end + self.longest - 1].ljust(end - start + self.longest - 1) if after is not None else u[start:] for u in some])
                behind = None if after is None else np.array([self.units[u] for u in some])
                total = self._add(some, codes, end - start, after, behind, size - end)
                start, end, after = max(start - self.block, 0), start, total / total.max(axis=1, keepdims=True)

    def _add(self, units: list[str], codes: np.ndarray, size: int, after: np.ndarray | None = None, behind: np.ndarray | None = None, left: int = 0) -> np.ndarray:
        total, first, *columns = self._build(codes, size, after, behind, left)
        self.units.update(zip(units, range(self.states, self.states + size * len(units), size)))
        self._append("first", self.states, first)
        for name, column in zip(("up_to", "log", "next", "piece"), columns):
            self._append(name, self.options, column)
        self.states += len(first)
        self.options += len(columns[0])
        return total

    def _append(self, name: str, used: int, values: np.ndarray) -> None:
        table = getattr(self, name)
        if used + len(values) > len(table):
            table = np.concatenate([table[:used], np.empty(max(used // 2, len(values)), table.dtype)])
            setattr(self, name, table)
        table[used : used + len(values)] = values

    def _build(self, codes: np.ndarray, size: int, after: np.ndarray | None, behind: np.ndarray | None, left: int) -> tuple[np.ndarray, ...]:
        """Totals of the first positions, then states and options, of the first ``size`` characters of each row of codes.

        After them, a row's unit ends or has ``left`` more characters, with the totals ``after`` and states from ``behind`` on.
        """
        rows, longest = len(codes), min(codes.shape[1], self.longest)
        weight, piece = np.zeros((rows, size, longest)), np.zeros((rows, size, longest), np.int64)
        for length, hashes in enumerate(_hashes(codes, longest), 1):
            if length in self.pieces:
                names, numbers, weights, possible = self.pieces[length]
                row, i = np.nonzero(possible[hashes[:, :size] >> np.uint64(46)])
                at = np.minimum(np.searchsorted(names, hashes[row, i]), len(names) - 1)
                known = names[at] == hashes[row, i]
                row, i, at = row[known], i[known], at[known]
                weight[row, i, length - 1] = weights[at]
                piece[row, i, length - 1] = numbers[at]
        codes = codes[:, :size]
        bare = weight[:, :, 0] == 0  # characters without a piece stand for their bytes
        weight[:, :, 0][bare] = self.rare
        piece[:, :, 0][bare] = np.where(codes[bare] < 128, self.byte_ids[codes[bare] & 127], -codes[bare].astype(np.int64))
        total = np.zeros((rows, size + self.longest))
        total[:, size:] = np.eye(1, self.longest) if after is None else after
        factors = 4.0 ** np.arange(1, longest + 1)  # a factor for each character keeps totals in range and changes no share
        for i in range(size - 1, -1, -1):
            here = weight[:, i, : size - i if after is None else longest]
            here *= total[:, i + 1 : i + 1 + here.shape[1]] * factors[: here.shape[1]]
            total[:, i] = here.sum(axis=1)
        share = (weight / total[:, :size, None])[:, :, ::-1]  # long pieces are likelier and come first
        row, i, back = np.nonzero(share > 0)
        share, length = share[row, i, back], longest - back
        counts = np.bincount(row * size + i, minlength=rows * size)
        ends = np.cumsum(counts)
        running = np.cumsum(share)
        up_to = running - np.repeat(np.concatenate([[0.0], running[ends[:-1] - 1]]), counts)
        up_to[ends - 1] = 2.0  # the last option takes what is left
        beyond = i + length - size
        after_it = -1 if behind is None else np.where(beyond < left, behind[row] + beyond, -1)
        following = np.where(beyond < 0, self.states + (row + 1) * size + beyond, after_it)
        return total[:, : self.longest], self.options + ends - counts, up_to, np.log(share), following, piece[row, i, length - 1]

    def descend(self, states: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Draw a way from each state to its unit's end: all options taken, in order, and their number per state."""
        at, now, step, taken = np.flatnonzero(states >= 0), states[states >= 0], 0, []
        while len(at):
            draw = uniform(seeds[at] + np.uint64(step))
            option = self.first[now]
            late = np.flatnonzero(draw > self.up_to[option])
            while len(late):
                option[late] += 1
                late = late[draw[late] > self.up_to[option[late]]]
            taken.append((at, option))
            now = self.next[option]
            at, now, step = at[now >= 0], now[now >= 0], step + 1
        sizes = np.zeros(len(states), np.int64)
        for where, _ in taken:
            sizes[where] += 1
        begins = np.cumsum(sizes) - sizes
        way = np.zeros(int(sizes.sum()), np.int64)
        for step, (where, option) in enumerate(taken):
            way[begins[where] + step] = option
        return way, sizes

    def ids(self, way: np.ndarray) -> np.ndarray:
        """Piece ids of a way; characters that have no piece become their UTF-8 bytes."""
        ids = self.piece[way]
        if not (ids < 0).any():
            return ids.astype(np.int32)
        return np.array([b for i in ids.tolist() for b in ([i] if i >= 0 else [self.bytes[x] for x in chr(-i).encode("utf-8", "surrogatepass")])], np.int32)


def units_of(text: str) -> list[str]:
    """The text with a space in front, cut before each space: no piece crosses these cuts."""
    if not text:
        return []
    return (" " + text.replace(" ", "\0 ")).split("\0") if "\0" not in text else [" " + unit for unit in text.split(" ")]


def _codes(units: list[str]) -> np.ndarray:
    """Character codes of units of equal length, a row each."""
    return np.frombuffer("".join(units).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(units), -1)


def _hashes(codes: np.ndarray, longest: int | None = None) -> list[np.ndarray]:
    """For each length from 1 up, hashes of all parts of that length; without ``longest``, only of whole units."""
    size = codes.shape[1]
    found, now = [], np.zeros(codes.shape, np.uint64)
    for length in range(1, (longest or size) + 1):
        now = now[:, : size - length + 1] * np.uint64(0x9E3779B97F4A7C15) + codes[:, length - 1 :] + np.uint64(1)
        found.append(now)
    return found if longest else found[-1:]


def uniform(seeds: np.ndarray) -> np.ndarray:
    """Numbers between 0 and 1 (never 0) that look independent for different seeds."""
    x = seeds * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) * 2.0**-53 + 2.0**-54


class Search:
    """What is known of one text's segmentations: those found, and a heap of the branches left behind."""

    def __init__(self, lattices: Lattices, text: str, units: list[str], seed: int):
        self.roots = np.fromiter(map(lattices.units.__getitem__, units), np.int64, len(units))
        #: The byte at which each unit starts.
        self.starts = np.flatnonzero(np.frombuffer((" " * bool(text) + text).encode("utf-8", "surrogatepass"), np.uint8) == 32).astype(np.uint64)
        self.seed = np.uint64(seed & 0xFFFFFFFFFFFFFFFF)
        self.found: list[tuple[np.ndarray, float, float]] = []  # way, log-probability, waiting time
        self.sizes: list[np.ndarray] = []  # steps in each unit, for each way found
        wait = -np.log(uniform(np.array([self.seed]) ^ np.uint64(0x5851F42D4C957F2D)))[0]
        # waiting time, number of the way it leaves, step where it leaves, options not allowed there, log of its probability before that step
        self.branches = [(float(wait), -1, 0, (), 0.0)]

    def open(self, lattices: Lattices) -> tuple:
        """Take the best branch: the states to go down from and what is already settled."""
        wait, origin, step, barred, before = heapq.heappop(self.branches)
        if origin < 0:
            return wait, np.zeros(0, np.int64), np.zeros(0, np.int64), 0, self.roots, before, None
        way, sizes = self.found[origin][0], self.sizes[origin]
        ends = np.cumsum(sizes)
        unit = int(np.searchsorted(ends, step, side="right"))
        state = _state_of(lattices, way[step])
        options = [o for o in range(lattices.first[state], _end_of(lattices, state)) if o not in barred]
        shares = np.exp(lattices.log[options].astype(np.float64))
        draw = uniform(np.array([self.seed + np.uint64(len(self.found) * 7919 + step)]) ^ np.uint64(0x2545F4914F6CDD1D))[0]
        option = options[min(int(np.searchsorted(np.cumsum(shares) / shares.sum(), draw)), len(options) - 1)]
        left = (barred + (option,), step, before) if len(options) > 1 else None
        states = self.roots[unit:].copy()
        states[0] = lattices.next[option]
        within = step + 1 - int(ends[unit] - sizes[unit])  # steps settled in this unit
        return wait, np.append(way[:step], option), np.append(sizes[:unit], within), unit, states, before + float(lattices.log[option]), left

    def close(self, lattices: Lattices, opened: tuple, way: np.ndarray, logs: np.ndarray, sizes: np.ndarray, wanted: int) -> None:
        """Note the segmentation found and the best ``wanted`` branches left behind on the way."""
        wait, settled, settled_sizes, _, _, before, left = opened
        number = len(self.found)
        upto = before + np.cumsum(logs)
        if len(settled):
            way = np.concatenate([settled, way])
            sizes = np.concatenate([settled_sizes[:-1], [settled_sizes[-1] + sizes[0]], sizes[1:]])
        self.sizes.append(sizes)
        self.found.append((way, float(upto[-1]) if len(upto) else before, wait))
        if left:
            barred, step, prefix = left
            share = 1 - np.exp(lattices.log[list(barred)].astype(np.float64)).sum()
            if share > 1e-6:
                self._leave(wait, prefix + np.log(share), number, step, barred, prefix)
        near = int(np.searchsorted(-upto, FAINT - before)) + 1
        logs, upto = logs[:near], upto[:near]
        share = -np.expm1(logs)
        some = np.flatnonzero(share > 1e-12)
        if len(some):
            noise = -np.log(uniform((self.seed ^ np.uint64(0x14057B7EF767814F)) + np.uint64(number << 32) + some.astype(np.uint64)))
            order = np.log(noise) - np.log(share[some]) - (upto - logs)[some]
            for i in np.argpartition(order, wanted)[:wanted] if len(order) > wanted else range(len(order)):
                at = some[i]
                item = (wait + float(np.exp(min(order[i], 700.0))), number, len(settled) + int(at), (int(way[len(settled) + at]),), float(upto[at] - logs[at]))
                heapq.heappush(self.branches, item)

    def _leave(self, wait: float, log_mass: float, number: int, step: int, barred: tuple, before: float) -> None:
        noise = -np.log(uniform(np.array([self.seed + np.uint64(number * 104_729 + step)]) ^ np.uint64(0x6A09E667F3BCC909)))[0]
        heapq.heappush(self.branches, (wait + float(np.exp(min(np.log(noise) - log_mass, 700.0))), number, step, barred, before))


def _state_of(lattices: Lattices, option: int) -> int:
    return int(np.searchsorted(lattices.first[: lattices.states], np.int32(option), side="right")) - 1


def _end_of(lattices: Lattices, state: int) -> int:
    return int(lattices.first[state + 1]) if state + 1 < lattices.states else lattices.options


def sample_segmentations(lattices: Lattices, texts: list[str], seeds: list[int], k: int) -> list[list[tuple[np.ndarray, float, float]]]:
    """For each text up to ``k`` different segmentations: way, log-probability and log of its inclusion probability."""
    if lattices.options > CACHED_OPTIONS:
        lattices.forget()
    split = [units_of(t) for t in texts]
    lattices.learn([u for units in split for u in units])
    searches = [Search(lattices, t, u, s) for t, u, s in zip(texts, split, seeds)]
    for turn in range(k):
        going = [s for s in searches if s.branches]
        opened = [s.open(lattices) for s in going]
        states = np.concatenate([o[4] for o in opened]) if opened else np.zeros(0, np.int64)
        counts = [len(o[4]) for o in opened]
        # Each text, turn and byte has a number of its own, wherever the text is processed.
        base = np.repeat(np.array([s.seed for s in going], np.uint64) + np.uint64(turn << 44), counts)
        starts = np.concatenate([s.starts[o[3] :] for s, o in zip(going, opened)]) if opened else base
        way, sizes = lattices.descend(states, base + starts)
        ends = np.cumsum(counts)
        steps = np.concatenate([[0], np.cumsum(sizes)])
        logs = lattices.log[way].astype(np.float64)
        for search, found, end, count in zip(going, opened, ends, counts):
            own = slice(steps[end - count], steps[end])
            search.close(lattices, found, way[own], logs[own], sizes[end - count : end], k - turn)
    return [[(way, log, _inclusion(log, s.branches[0][0] if s.branches else np.inf)) for way, log, _ in s.found] for s in searches]


def _inclusion(log: float, limit: float) -> float:
    """Log-probability that a segmentation comes before the waiting time of the first one left out."""
    if limit == np.inf:
        return 0.0
    log_rate = log + np.log(limit)
    return float(np.log(-np.expm1(-np.exp(log_rate)))) if log_rate > -30 else float(log_rate)


def segment_documents(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text", k: int = 2, sharpness: float = 0.5) -> DataFrame:
    """Up to ``k`` different sampled segmentations of each text, in the order drawn.

    Returns a row for each: the identifier, ``sample`` (from 0), its piece ``ids``, its ``log_prob``,
    ``log_inclusion``, the log of the probability that a sample of this size holds it (for weights that
    undo the sampling), and ``restored``, whether the ids decode to exactly the text. The noise depends on the
    identifier and on how many rows right before have the same one, so copies that follow one another get samples
    of their own. Null and empty texts have one segmentation without pieces; texts with fewer than ``k``
    segmentations get all of them. An empty table gives an empty result.
    """
    with open(model_file, "rb") as file:
        model = file.read()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(id_col).alias("seed"))
    names = [id_col, "sample", "ids", "log_prob", "log_inclusion", "restored"]
    schema = f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, sample int, ids array<int>, log_prob double, log_inclusion double, restored boolean"

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattices = kept(f"lattices{zlib.crc32(model)}_{sharpness}", lambda: Lattices(model, sharpness))
        spellings = kept(f"spellings{zlib.crc32(model)}", lambda: piece_spellings(model))
        last, copies = None, 0
        for batch in batches:
            for start, end in _groups(batch.column("text")):
                part = batch.slice(start, end - start)
                seeds = []
                for seed in part.column("seed").to_pylist():
                    last, copies = seed, copies + 1 if seed == last else 0
                    seeds.append(seed + copies * COPY_STEP)
                found = sample_segmentations(lattices, [t or "" for t in part.column("text").to_pylist()], seeds, k)
                drawn = [s for samples in found for s in samples]
                counts = np.array([len(samples) for samples in found])
                ids = [lattices.ids(way) for way, _, _ in drawn]
                offsets = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))
                rows_of = pa.array(np.repeat(np.arange(len(counts)), counts))
                columns = [
                    part.column("id").take(rows_of),
                    pa.array(np.concatenate([np.arange(n) for n in counts]).astype(np.int32)),
                    lists,
                    pa.array([log for _, log, _ in drawn], pa.float64()),
                    pa.array([inclusion for _, _, inclusion in drawn], pa.float64()),
                    pc.equal(spell(lists, spellings), part.column("text").fill_null("").cast(pa.large_binary()).take(rows_of)),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return rows.mapInArrow(draw, schema)


def _groups(texts: pa.Array) -> list[tuple[int, int]]:
    """Bounds of consecutive groups of texts with about GROUP_CHARS characters."""
    bounds, chars = [0], 0
    for i, text in enumerate(texts):
        chars += len(text.as_buffer()) if text.is_valid else 0
        if chars > GROUP_CHARS:
            bounds.append(i + 1)
            chars = 0
    return [(a, b) for a, b in zip(bounds, [*bounds[1:], len(texts)]) if a < b]


def piece_spellings(model: bytes) -> pa.Array:
    """The bytes that each piece of a vocabulary stands for, by its id."""
    vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = [(vocabulary.id_to_piece(i), vocabulary.is_byte(i)) for i in range(vocabulary.get_piece_size())]
    return pa.array([bytes([int(p[3:5], 16)]) if byte else p.replace(SPACE, " ").encode() for p, byte in pieces], pa.large_binary())


def spell(lists: pa.ListArray, spellings: pa.Array) -> pa.Array:
    """The bytes of each list of piece ids, without the space in front; null for null."""
    flat = spellings.take(lists.flatten())
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    # The taken pieces lie one after another, so a list's bytes only need their bounds.
    ends = np.concatenate([[0], np.cumsum(pc.binary_length(flat).fill_null(0).to_numpy(zero_copy_only=False))]).astype(np.int64)
    bounds = ends[np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)]
    filled = bounds[:-1][sizes > 0]
    data = np.delete(np.frombuffer(flat.buffers()[2] or b"", np.uint8)[: ends[-1]], filled)
    bounds -= np.concatenate([[0], np.cumsum(sizes > 0)])
    joined = pa.Array.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
    return pc.if_else(lists.is_valid(), joined, pa.scalar(None, pa.large_binary()))


def decode(ids: Column, model_file: str) -> Column:
    """The text that piece ids stand for: exactly the one they were made from. Null gives null.

    Ids that end within a character, as those of a text cut anywhere may, give a replacement character there.
    """
    with open(model_file, "rb") as file:
        model = file.read()

    @F.arrow_udf("string")
    def join(lists: pa.Array) -> pa.Array:
        found = spell(lists, kept(f"spellings{zlib.crc32(model)}", lambda: piece_spellings(model)))
        try:
            return found.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([t if t is None else t.decode("utf-8", "replace") for t in found.to_pylist()], pa.string())

    return join(ids)
