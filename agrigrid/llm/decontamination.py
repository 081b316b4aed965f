"""Find benchmark passages in documents, exact or with a few edits.

Texts are compared as lower-case words with single spaces. By the q-gram lemma
a passage of ``m`` characters with at most ``k`` edits still shares
``m + 1 - q * (k + 1)`` of its q-grams with the benchmark item, all of them on
diagonals no more than ``k`` apart. Shared q-grams are therefore counted in
diagonal bands that overlap by half. Only bands that reach the count are
aligned, and only within the band.

Documents also quote items in part. Besides whole items, overlapping windows of
them are therefore searched in the same way, each with its own edits.
Neighbouring windows that are found make up one passage.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from agrigrid.llm import shared

Q = 8
EDIT_RATE = 0.08
#: Length of the windows of an item, and how far apart they begin at most: any 95 characters in a row hold a whole one.
WINDOW, STEP = 64, 32
#: Shorter items are looked for as a whole only: a part of them is an everyday phrase.
LEAST_WINDOWED = 48
#: Characters of benchmark text that one pass over the documents compares.
BLOCK_CHARS = 2_000_000
#: Characters of documents that are searched together.
CHUNK_CHARS = 2 << 20
#: Bands that are aligned together.
CANDIDATES = 512
_SPACE = 32
_STEP = np.uint64(0x9E3779B97F4A7C15)
_FILTER_BITS = 22


@lru_cache(maxsize=1)
def _folded() -> np.ndarray:
    """Every UTF-16 code unit in lower case; whatever is no letter or digit becomes a space."""
    table = np.full(1 << 16, _SPACE, np.uint16)
    for code in range(1 << 16):
        char = chr(code)
        if char.isalnum():
            low = char.lower()
            table[code] = ord(low) if len(low) == 1 else code
        elif 0xD800 <= code < 0xE000:
            table[code] = code
    return table


def normalised(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Folded characters of all texts without repeated spaces, where each came from, and each text's bounds."""
    units, bounds = shared.code_units(texts)
    folded = _folded()[units]
    space = folded == _SPACE
    keep = ~space
    keep[1:] |= ~space[:-1]
    keep[bounds[:-1][bounds[:-1] < len(keep)]] = True
    source = np.flatnonzero(keep)
    return folded[source], source, np.searchsorted(source, bounds)


def grams(chars: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``Q`` characters that begin at each position."""
    value, width, power = chars.astype(np.uint64), 1, _STEP
    with np.errstate(over="ignore"):
        while width < Q:
            value = value[:-width] * power + value[width:] if len(value) > width else value[:0]
            width, power = 2 * width, power * power
    return value


def windows(size: int) -> list[tuple[int, int]]:
    """Begin and end of the windows of an item of ``size`` characters; nine tenths of it in a row hold a whole one."""
    if size < LEAST_WINDOWED:
        return []
    length = min(WINDOW, size * 17 // 20)
    step = min(STEP, size * 9 // 10 - length + 1)
    return [(at, at + length) for at in [*range(0, size - length, step), size - length]]


@dataclass(frozen=True)
class Index:
    """The items' characters and their q-grams. Windows of items follow the whole items and are items here too.

    ``wholes`` and ``offsets`` tell which item each one belongs to and where it begins there.

    ``values`` are the distinct q-grams in order. Those of rank ``r`` stand at
    ``firsts[r]`` to ``firsts[r + 1]`` of ``owners`` (items) and ``places``.
    """

    items: list[np.ndarray]
    sizes: np.ndarray
    budgets: np.ndarray
    values: np.ndarray
    firsts: np.ndarray
    owners: np.ndarray
    places: np.ndarray
    present: np.ndarray
    wholes: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of(texts: list[str]) -> Index:
        """Short items get a budget that leaves at least one shared q-gram to count."""
        items = []
        for text in texts:
            chars, _, _ = normalised([text])
            solid = np.flatnonzero(chars != _SPACE)
            items.append(chars[solid[0] : solid[-1] + 1] if len(solid) else chars[:0])
        parts = [(number, begin, end) for number, chars in enumerate(items) for begin, end in windows(len(chars))]
        wholes = np.array([*range(len(items)), *(number for number, _, _ in parts)], np.int64)
        offsets = np.array([0] * len(items) + [begin for _, begin, _ in parts], np.int64)
        items += [items[number][begin:end] for number, begin, end in parts]
        sizes = np.array([len(chars) for chars in items], np.int64)
        found = [grams(chars) for chars in items]
        values = np.concatenate(found)
        order = np.argsort(values, kind="stable")
        distinct, firsts = np.unique(values[order], return_index=True)
        present = np.zeros(1 << _FILTER_BITS, bool)
        present[values >> np.uint64(64 - _FILTER_BITS)] = True
        return Index(
            items=items,
            sizes=sizes,
            budgets=np.clip(np.minimum((EDIT_RATE * sizes).astype(np.int64), sizes // Q - 2), 0, None),
            values=distinct,
            firsts=np.append(firsts, len(values)),
            owners=np.repeat(np.arange(len(items)), [len(x) for x in found])[order],
            places=np.concatenate([np.arange(len(x)) for x in found])[order],
            present=present,
            wholes=wholes,
            offsets=offsets,
        )

    def least(self) -> np.ndarray:
        """How many q-grams a passage within the edit budget shares with each item."""
        return np.maximum(self.sizes + 1 - Q * (self.budgets + 1), 1)


def _bands(index: Index, chars: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, item number and first diagonal of each band that reaches the lemma's count."""
    none = np.zeros(0, np.int64)
    if not len(index.values):
        return none, none, none
    found = grams(chars)
    at = np.flatnonzero(index.present[found >> np.uint64(64 - _FILTER_BITS)])
    rank = np.searchsorted(index.values, found[at])
    known = index.values[np.minimum(rank, len(index.values) - 1)] == found[at]
    at, rank = at[known], rank[known]
    if not len(at):
        return none, none, none
    first = index.firsts[rank]
    times = index.firsts[rank + 1] - first
    entry = np.repeat(first - np.concatenate([[0], np.cumsum(times)[:-1]]), times) + np.arange(times.sum())
    at = np.repeat(at, times)
    item, place = index.owners[entry], index.places[entry]
    text = np.searchsorted(bounds, at, "right") - 1
    # Diagonals are counted from a whole item before the text, so none is negative.
    longest = int(index.sizes.max())
    band = (at - bounds[text] - place + longest) // (index.budgets[item] + 1)
    span = int(band.max()) + 2
    key = (text * len(index.items) + item) * span + band
    # Each q-gram of the item counts once in a band, however often the text repeats it.
    once = np.sort(np.concatenate([key * longest + place, np.where(band > 0, key - 1, key) * longest + place]))
    keys = once[np.diff(once, prepend=-1) > 0] // longest
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    keys, counts = keys[starts], np.diff(np.append(starts, len(keys)))
    who, band = keys // span, keys % span
    text, item = who // len(index.items), who % len(index.items)
    enough = counts >= index.least()[item]
    text, item, band = text[enough], item[enough], band[enough]
    return text, item, band * (index.budgets[item] + 1) - longest


def align(
    index: Index, chars: np.ndarray, bounds: np.ndarray, text: np.ndarray, item: np.ndarray, start: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Edits, begin and end of the best alignment of each whole item with a part of its text.

    All candidates advance together, one character of their items at a time,
    and only on the diagonals of their band. Edits beyond the budget mean that
    there is no passage.
    """
    budget, size = index.budgets[item], index.sizes[item]
    width = 2 * budget + 2
    steps = np.arange(int(width.max()) + 1)
    diagonals = start[:, None] + steps
    low, high = bounds[text][:, None], bounds[text + 1][:, None]
    far = int(size.max() + budget.max() + 2)
    outside = lambda row: (steps > width[:, None]) | (row + diagonals < 0) | (row + diagonals > high - low)
    letters = np.zeros((len(index.items), int(size.max())), np.uint16)
    for number in np.unique(item):
        letters[number, : index.sizes[number]] = index.items[number]
    edge = np.full((len(item), 1), far)
    cost, begin = np.where(outside(0), far, 0), diagonals.copy()
    edits, first, last = np.full(len(item), far), np.zeros(len(item), np.int64), np.zeros(len(item), np.int64)
    for row in range(int(size.max())):
        at = low + row + diagonals
        differs = chars[np.clip(at, 0, len(chars) - 1)] != letters[item, row][:, None]
        swap = cost + (differs | (at < low) | (at >= high))
        drop = np.hstack([cost[:, 1:], edge]) + 1
        best = np.where(outside(row + 1), far, np.minimum(swap, drop))
        origin = np.where(drop < swap, np.hstack([begin[:, 1:], edge]), begin)
        # An inserted character moves one diagonal on; the cheapest start of such a run wins.
        reach = best - steps
        least = np.minimum.accumulate(reach, axis=1)
        leader = np.maximum.accumulate(np.where(reach == least, steps, 0), axis=1)
        cost, begin = least + steps, np.take_along_axis(origin, leader, axis=1)
        done = np.flatnonzero(size == row + 1)
        if len(done):
            end = np.argmin(cost[done], axis=1)
            edits[done], first[done] = cost[done, end], begin[done, end]
            last[done] = row + 1 + diagonals[done, end]
    return edits, np.maximum(first, 0), last


def _joined(hits: list[tuple[int, int, int, int, int]]) -> list[tuple[int, int, int, int]]:
    """The passages that windows of one item make up in one text: begin, most edits, and begin and end in the item.

    ``hits`` are begin, end, edits, and begin and end in the item. Windows
    that meet in the text and in the item, in the same order, belong together.
    """
    chains: list[list[int]] = []
    for begin, end, edits, first, last in sorted(hits):
        for chain in reversed(chains):
            in_text, in_item = chain[1] - begin, chain[4] - first
            if in_text >= 0 and in_item >= 0 and abs(in_text - in_item) <= chain[2] + edits:
                if last > chain[4]:
                    chain[1:] = end, chain[2] + edits, chain[3], last
                break
        else:
            chains.append([begin, end, edits, first, last])
    return [(begin, edits, first, last) for begin, _, edits, first, last in chains]


def _partial(
    index: Index, chars: np.ndarray, bounds: np.ndarray, hits: dict[tuple[int, int], list[tuple[int, int, int, int, int]]]
) -> Iterator[tuple[int, int, int, int, int]]:
    """Text, item, begin, end and edits of each passage that the windows in ``hits`` make up."""
    joined = [(t, i, *passage) for (t, i), own in hits.items() for passage in _joined(own)]
    for at in range(0, len(joined), CANDIDATES):
        text, item, begin, most, first, last = np.array(joined[at : at + CANDIDATES], np.int64).T
        quoted = replace(
            index, items=[index.items[i][a:b] for i, a, b in zip(item, first, last, strict=True)], sizes=last - first, budgets=most
        )
        edits, begin, end = align(quoted, chars, bounds, text, np.arange(len(text)), begin - most)
        yield from zip(*(x.tolist() for x in (text, item, begin, end, edits)), strict=True)


def _short_items(index: Index, chars: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """Text, item, begin and end of whole words that are an item without a q-gram; such items allow no edit."""
    as_text = lambda own: own.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")
    short: dict[str, list[int]] = {}
    for item in np.flatnonzero((index.sizes > 0) & (index.sizes < Q) & (index.wholes == np.arange(len(index.items)))).tolist():
        short.setdefault(as_text(index.items[item]), []).append(item)
    if not short:
        return
    # Items may overlap each other, so the match itself takes up no characters.
    longest_first = "|".join(map(re.escape, sorted(short, key=len, reverse=True)))
    pattern = re.compile(rf"(?<![^ ])(?=({longest_first})(?![^ ]))")
    for text, (low, high) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
        for match in pattern.finditer(as_text(chars[low:high])):
            words = match[1].split(" ")
            for count in range(1, len(words) + 1):
                for item in short.get(" ".join(words[:count]), ()):
                    yield text, item, match.start(), match.start() + len(" ".join(words[:count]))


def passages(index: Index, texts: list[str]) -> list[tuple[int, int, int, int, int]]:
    """Text number, item number, begin, end and edits of every benchmark passage, in characters of the text."""
    chars, source, bounds = normalised(texts)
    text, item, start = _bands(index, chars, bounds)
    units = np.cumsum([0, *(len(t.encode("utf-16-le", "surrogatepass")) // 2 for t in texts)])
    found: dict[tuple[int, int], list[tuple[int, int, int]]] = {}
    parts: dict[tuple[int, int], list[tuple[int, int, int, int, int]]] = {}
    is_window = index.wholes[item] != item

    def is_covered(n: int) -> bool:
        """Whether the middle of a window's band lies in a passage of its whole item."""
        middle = start[n] + index.budgets[item[n]] + index.sizes[item[n]] // 2
        return any(begin <= middle < end for begin, end, _ in found.get((int(text[n]), int(index.wholes[item[n]])), ()))

    for kind in (False, True):
        chosen = np.flatnonzero(is_window == kind)
        if kind:
            chosen = np.array([n for n in chosen.tolist() if not is_covered(n)], np.int64)
        for at in range(0, len(chosen), CANDIDATES):
            part = chosen[at : at + CANDIDATES]
            aligned = align(index, chars, bounds, text[part], item[part], start[part])
            for t, i, edits, begin, end in zip(*(x.tolist() for x in (text[part], item[part], *aligned)), strict=True):
                if edits > index.budgets[i]:
                    continue
                whole, offset = int(index.wholes[i]), int(index.offsets[i])
                spans = found.setdefault((t, whole), [])
                # Neighbouring bands see the same passage.
                if any(begin < b and a < end for a, b, _ in spans):
                    continue
                if whole == i:
                    spans.append((begin, end, edits))
                else:
                    parts.setdefault((t, whole), []).append((begin, end, edits, offset, offset + int(index.sizes[i])))
    for t, i, begin, end, edits in _partial(index, chars, bounds, parts):
        found[t, i].append((begin, end, edits))
    for t, i, begin, end in _short_items(index, chars, bounds):
        found.setdefault((t, i), []).append((begin, end, 0))
    out = []
    for (t, i), spans in found.items():
        raw = texts[t].encode("utf-16-le", "surrogatepass") if spans else b""
        for begin, end, edits in spans:
            points = [
                len(raw[: 2 * int(source[bounds[t] + place] - units[t] + more)].decode("utf-16-le", "surrogatepass"))
                for place, more in ((begin, 0), (end - 1, 1))
            ]
            out.append((t, i, *points, edits))
    return sorted(out)


def _blocks(benchmark: DataFrame) -> Iterator[tuple[list, list[str]]]:
    """The benchmark items in blocks of bounded size, each of which is compared with all documents."""
    ids, texts, size = [], [], 0
    rows = benchmark.select("item_id", "text").where("length(trim(text)) > 0").distinct()
    for row in rows.toLocalIterator():
        if texts and size + len(row.text) > BLOCK_CHARS:
            yield ids, texts
            ids, texts, size = [], [], 0
        ids.append(row.item_id)
        texts.append(row.text)
        size += len(row.text)
    if texts:
        yield ids, texts


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each benchmark passage in a document: doc_id, item_id, start, end and edits.

    ``start`` and ``end`` are character positions in the document's text; up
    to 8 % of an item may be edited. An item may also be quoted in part: nine
    tenths of a short one or 95 characters of a long one are enough. Edits are
    then those of the quoted part. Null and empty texts hold no passage.
    An item of fewer than eight characters is found where it stands as whole
    words, without edits.
    Repeated rows report their passages one by one.
    """
    kind = benchmark.schema["item_id"].dataType.simpleString()
    name = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {name}, item_id {kind}, start long, end long, edits int"

    def search(ids: list, texts: list[str]) -> DataFrame:
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            index = Index.of(texts)
            for batch in batches:
                at = 0
                for chunk in shared.chunks(batch["text"], CHUNK_CHARS):
                    found = [
                        (batch["doc_id"].iloc[at + text], ids[item], begin, end, edits)
                        for text, item, begin, end, edits in passages(index, chunk)
                    ]
                    at += len(chunk)
                    yield pd.DataFrame(found, columns=["doc_id", "item_id", "start", "end", "edits"])

        return docs.select("doc_id", "text").mapInPandas(run, schema)

    parts = [search(*block) for block in _blocks(benchmark)]
    return reduce(DataFrame.unionAll, parts) if parts else docs.sparkSession.createDataFrame([], schema)


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with all their columns, that hold no benchmark passage."""

    def clean(ids: list, texts: list[str]):
        @F.pandas_udf(BooleanType())
        def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            index = Index.of(texts)
            for batch in batches:
                held = []
                for chunk in shared.chunks(batch, CHUNK_CHARS):
                    leaking = {text for text, *_ in passages(index, chunk)}
                    held += [number not in leaking for number in range(len(chunk))]
                yield pd.Series(held, dtype=bool)

        return run

    return reduce(lambda kept, block: kept.where(clean(*block)(kept["text"])), _blocks(benchmark), docs)


def run_find_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return find_passages(shared.table(spark, tables_dir, "documents"), shared.table(spark, tables_dir, "benchmark"))
