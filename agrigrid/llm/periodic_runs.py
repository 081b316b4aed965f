"""Periodic runs: stretches of words that repeat with some period.

A run is a stretch of at least 12 words that holds its smallest period at
least twice and cannot be extended. Every run contains a Lyndon root, the
longest Lyndon word at its place in one of two alphabet orders. So these words
are the only candidates, and each is extended to both sides by the longest
common extension of two places. Suffix trees of the words and of their
reversal give an extension in constant time, as the least string depth on a
part of the tree's Euler tour.

Any word of a run lies in six words that the run holds twice. Trees are
therefore built only for stretches covered by such repeated six words; all
other text is passed over without a loss.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrigrid.llm import shared

SHORTEST = 12
#: Half the shortest run: this many words in a row occur twice within any run, around each of its words.
REPEATED = SHORTEST // 2
ROUNDS = 4
_END = -1


class SuffixTree:
    """Suffix tree of a list of numbers from 0, built from left to right by Ukkonen's algorithm."""

    def __init__(self, symbols: list[int]) -> None:
        text = self.text = [*symbols, _END]
        size = len(text)
        start, stop, link, children = [0], [0], [0], [{}]
        node = edge = length = pending = 0
        for i, symbol in enumerate(text):
            pending += 1
            unlinked = 0
            while pending:
                if not length:
                    edge = i
                child = children[node].get(text[edge])
                if child is None:
                    children[node][text[edge]] = len(start)
                    start.append(i), stop.append(size), link.append(0), children.append(None)
                    if unlinked:
                        link[unlinked], unlinked = node, 0
                else:
                    first = start[child]
                    span = min(stop[child], i + 1) - first
                    if length >= span:
                        edge, length, node = edge + span, length - span, child
                        continue
                    if text[first + length] == symbol:
                        length += 1
                        if unlinked:
                            link[unlinked] = node
                        break
                    middle = len(start)
                    children[node][text[edge]] = middle
                    start[child] = first + length
                    start.append(first), stop.append(first + length), link.append(0)
                    children.append({text[first + length]: child, symbol: middle + 1})
                    start.append(i), stop.append(size), link.append(0), children.append(None)
                    if unlinked:
                        link[unlinked] = middle
                    unlinked = middle
                pending -= 1
                if node:
                    node = link[node]
                elif length:
                    length, edge = length - 1, i - pending + 1
        self._start, self._stop, self._children = start, stop, children

    def tour(self, descending: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Suffixes in the order of an Euler tour, and the least string depth that it passes before each.

        Sorted by their words, ascending or descending; the end of the text sorts first both ways.
        """
        start, stop, children = self._start, self._stop, self._children
        size = len(self.text)
        suffixes, turns, least = [], [], 0
        stack = [(0, 0, 0)]
        while stack:
            node, depth, above = stack.pop()
            # Coming from the last leaf, the tour has just passed the parent.
            least = min(least, above)
            below = children[node]
            depth += stop[node] - start[node]
            if below is None:
                suffixes.append(size - depth)
                turns.append(least)
                least = depth
                continue
            order = sorted(below, reverse=not descending)
            if descending and order[0] == _END:
                order.append(order.pop(0))
            stack += [(below[symbol], depth, depth) for symbol in order]
        return np.array(suffixes), np.array(turns)


class Extensions:
    """How far the text goes on alike from any two places."""

    def __init__(self, tree: SuffixTree) -> None:
        suffixes, turns = tree.tour()
        self.rank = np.empty(len(suffixes), np.int64)
        self.rank[suffixes] = np.arange(len(suffixes))
        self._least = [turns.astype(np.int32)]
        width = 1
        while 2 * width <= len(turns):
            last = self._least[-1]
            self._least.append(np.minimum(last[:-width], last[width:]))
            width *= 2

    def common(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Length of the longest common beginning of the suffixes at pairs of different places."""
        a, b = self.rank[one], self.rank[other]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp(high - low)[1] - 1
        found = np.empty(len(low), np.int64)
        for k in np.unique(level):
            at = level == k
            found[at] = np.minimum(self._least[k][low[at]], self._least[k][high[at] - (1 << k)])
        return found


def _next_smaller(rank: np.ndarray) -> np.ndarray:
    """Where the longest Lyndon word from each place ends: at the next smaller suffix."""
    ends, open_places = [0] * len(rank), []
    for i, own in enumerate(rank.tolist()):
        while open_places and open_places[-1][1] > own:
            ends[open_places.pop()[0]] = i
        open_places.append((i, own))
    return np.array(ends)[:-1]


def runs(symbols: list[int]) -> np.ndarray:
    """Start, length and period of all runs, by start and then period."""
    size = len(symbols)
    tree = SuffixTree(symbols)
    ahead, back = Extensions(tree), Extensions(SuffixTree(symbols[::-1]))
    other_order = np.empty(size + 1, np.int64)
    other_order[tree.tour(descending=True)[0]] = np.arange(size + 1)
    begins = np.tile(np.arange(size), 2)
    ends = np.concatenate([_next_smaller(ahead.rank), _next_smaller(other_order)])
    period = ends - begins
    start = begins - back.common(size - begins, size - ends)
    length = ends + ahead.common(begins, ends) - start
    found = np.stack([start, period, length], axis=1)[length >= np.maximum(SHORTEST, 2 * period)]
    return np.unique(found, axis=0)[:, [0, 2, 1]]


def _stretches(words: np.ndarray, texts: np.ndarray) -> list[tuple[int, int]]:
    """Begin and end of the stretches that can hold a run; ``texts`` numbers the text of each word.

    Each round drops words that no repeated six words cover within their
    stretch. Another round can only spare work; none is needed for right runs.
    """
    place, group = np.arange(len(words)), texts
    for _ in range(ROUNDS):
        if len(place) < SHORTEST:
            return []
        grams = np.zeros(len(place) - REPEATED + 1, np.uint64)
        with np.errstate(over="ignore"):
            for k in range(REPEATED):
                grams = grams * np.uint64(0x9E3779B97F4A7C15) + words[place[k : k + len(grams)]].astype(np.uint64) + np.uint64(1)
            grams = grams * np.uint64(0xC2B2AE3D27D4EB4F) + group[: len(grams)].astype(np.uint64)
        within = group[: len(grams)] == group[REPEATED - 1 :]
        _, which, times = np.unique(grams, return_inverse=True, return_counts=True)
        cover = np.zeros(len(place) + 1, np.int64)
        first = np.flatnonzero(within & (times[which] > 1))
        np.add.at(cover, first, 1)
        np.add.at(cover, first + REPEATED, -1)
        keep = np.cumsum(cover[:-1]) > 0
        # A new stretch begins where the place before was dropped or belongs to another one.
        kept = place[keep]
        new = np.ones(len(kept), bool)
        new[1:] = (np.diff(kept) > 1) | (np.diff(group[keep]) != 0)
        number = np.cumsum(new) - 1
        long = np.bincount(number, minlength=1)[number] >= SHORTEST if len(kept) else np.zeros(0, bool)
        dropped = len(place) - np.count_nonzero(long)
        place, group = kept[long], number[long]
        if not dropped:
            break
    if not len(place):
        return []
    edges = np.flatnonzero(np.concatenate([[True], np.diff(group) != 0, [True]]))
    return [(int(place[a]), int(place[b - 1]) + 1) for a, b in zip(edges[:-1], edges[1:], strict=True)]


def runs_of_texts(texts: list[list[bytes]]) -> list[np.ndarray]:
    """The runs of each text, a list of words."""
    bounds = np.concatenate([[0], np.cumsum([len(words) for words in texts])]).astype(np.int64)
    found: list[list[np.ndarray]] = [[] for _ in texts]
    if bounds[-1] >= SHORTEST:
        flat = np.empty(bounds[-1], object)
        flat[:] = [word for words in texts for word in words]
        numbers = pd.factorize(flat)[0]
        for begin, end in _stretches(numbers, np.repeat(np.arange(len(texts)), np.diff(bounds))):
            text = int(np.searchsorted(bounds, begin, "right")) - 1
            local = np.unique(numbers[begin:end], return_inverse=True)[1]
            found[text].append(runs(local.tolist()) + [begin - bounds[text], 0, 0])
    return [np.concatenate(parts) if parts else np.zeros((0, 3), np.int64) for parts in found]


def collapsed(words: list[bytes], found: np.ndarray) -> bytes:
    """The words that stay, joined by one space, if each run is cut back to its first period."""
    if not len(found):
        return b" ".join(words)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, found[:, 0] + found[:, 2], 1)
    np.add.at(edges, found[:, 0] + found[:, 1], -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)])


def find_runs(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, ``runs`` (start, length, period; in words) and the ``collapsed`` text.

    Words are separated by ASCII white space. Runs are sorted by start, then
    period. The collapsed text keeps the first period of each run. Null and
    empty texts have no runs and collapse to empty text; repeated rows stay.
    """
    @F.pandas_udf("start array<long>, length array<long>, period array<long>, collapsed string")
    def search(batch: pd.Series) -> pd.DataFrame:
        rows = []
        for part in shared.chunks(batch):
            texts = [text.encode("utf-8", "surrogatepass").split() for text in part]
            for words, found in zip(texts, runs_of_texts(texts), strict=True):
                rows.append((*found.T, collapsed(words, found).decode("utf-8", "surrogatepass")))
        return pd.DataFrame(rows, columns=["start", "length", "period", "collapsed"])

    searched = docs.select("doc_id", search("text").alias("found"))
    return searched.select(
        "doc_id", F.arrays_zip("found.start", "found.length", "found.period").alias("runs"), F.col("found.collapsed").alias("collapsed")
    )


def summarise_runs(found: DataFrame) -> DataFrame:
    """What ``find_runs`` found as one line per document: count, longest run and digests.

    Returns doc_id, n_runs, the start, length, period and exponent (in
    thousandths) of the longest run (the first one, then that of the smallest
    period, if several are as long; null without a run), and the SHA-256 of
    the list of runs and of the collapsed text.
    """
    longest = F.array_max(F.transform("runs", lambda run: F.struct(run["length"], (-run["start"]).alias("start"), (-run["period"]).alias("period"))))
    line = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    parts = found.select("*", longest.alias("best")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"), F.col("best.length").alias("length"),
        (-F.col("best.period")).alias("period"), F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
    return parts.select(
        "doc_id", "n_runs", "start", "length", "period", F.expr("1000 * length div period").alias("exponent_milli"), "runs_sha256",
        "collapsed_sha256",
    )
