"""Near-duplicate groups from 64-bit SimHash fingerprints.

Pairs within a few bits of each other are found by a self-join of binary
tries. The 64 bits are cut into blocks, two more than bits may differ. Any
close pair then agrees on at least two whole blocks. For each choice of two blocks the
fingerprints that agree there form a trie of their own, which one task can
traverse by itself. The traversal walks pairs of nodes downwards together,
adds up the bits in which they differ and leaves a pair of subtrees as soon as
that exceeds the budget.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from agrigrid.llm import shared
from agrigrid.llm.components import components

#: Node pairs that one step of the traversal holds; the others wait.
FRONTIER = 1 << 18
SEED = 42


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """SimHash of one text as a signed 64-bit number.

    Only A-Z are lower-cased and only ASCII white space separates words. A
    text with fewer words than a shingle counts as one shingle; one without
    words has the fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        hashes = [xxhash.xxh64_intdigest(b" ".join(words), SEED)]
    else:
        joined = b" ".join(words)
        ends = np.cumsum([len(word) + 1 for word in words])
        starts = [0, *ends[:-1].tolist()]
        view, digest = memoryview(joined), xxhash.xxh64_intdigest
        hashes = [digest(view[a:b], SEED) for a, b in zip(starts, (ends[shingle - 1 :] - 1).tolist(), strict=False)]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = np.array(hashes[at : at + (1 << 16)], "<u8")
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint_of(text: str, shingle: int = 4) -> Column:
    """Fingerprint of a text column, as a long."""

    @F.pandas_udf(LongType())
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(value, shingle) for value in texts], dtype="int64")

    return of(text)


def as_hex(value: Column) -> Column:
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def _split(lo: np.ndarray, hi: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Where the second child of each node begins: its members are sorted, those with a set bit last."""
    return hi - (ones[hi] - ones[lo])


def _close_pairs(prints: np.ndarray, bounds: np.ndarray, budget: int, group: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Traverse one trie for each range of ``bounds``, all of them level by level.

    A node is a range of the sorted fingerprints. Two nodes whose members all
    belong to one group already have nothing to add and are left.
    """
    changes = np.concatenate([[0], np.cumsum(group[1:] != group[:-1])])
    lo, hi = bounds[:-1], bounds[1:]
    stack = [(63, lo, hi, lo, hi, np.zeros(len(lo), np.int8))]
    while stack:
        bit, *front = stack.pop()
        if len(front[0]) > FRONTIER:
            half = len(front[0]) // 2
            stack += [(bit, *(x[half:] for x in front)), (bit, *(x[:half] for x in front))]
            continue
        a_lo, a_hi, b_lo, b_hi, spent = front
        if bit < 0:
            yield a_lo, b_lo
            continue
        ones = np.concatenate([[0], np.cumsum((prints >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)])
        a_mid, b_mid = _split(a_lo, a_hi, ones), _split(b_lo, b_hi, ones)
        same = a_lo == b_lo
        children = [
            (a_lo, a_mid, b_lo, b_mid, spent),
            (a_mid, a_hi, b_mid, b_hi, spent),
            (a_lo, a_mid, b_mid, b_hi, spent + 1),
            # The two halves of one node meet once, not twice.
            tuple(x[~same] for x in (a_mid, a_hi, b_lo, b_mid, spent + 1)),
        ]
        a_lo, a_hi, b_lo, b_hi, spent = (np.concatenate(x) for x in zip(*children, strict=True))
        keep = (a_lo < a_hi) & (b_lo < b_hi) & (spent <= budget) & ~((a_lo == b_lo) & (a_hi - a_lo == 1))
        a_lo, a_hi, b_lo, b_hi, spent = (x[keep] for x in (a_lo, a_hi, b_lo, b_hi, spent))
        one_group = (
            (changes[a_hi - 1] == changes[a_lo]) & (changes[b_hi - 1] == changes[b_lo]) & (group[a_lo] == group[b_lo])
        )
        if len(a_lo):
            stack.append((bit - 1, *(x[~one_group] for x in (a_lo, a_hi, b_lo, b_hi, spent))))


def _merge(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The groups after ``a`` and ``b`` are linked; a group is named by its first member."""
    while True:
        low = np.minimum(group[a], group[b])
        merged = group.copy()
        np.minimum.at(merged, group[a], low)
        np.minimum.at(merged, group[b], low)
        merged = merged[merged]
        if (merged == group).all():
            return group
        group = merged[merged]


def trie_links(prints: np.ndarray, bounds: np.ndarray, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join whatever is within ``budget`` bits, inside each range of ``bounds``.

    ``prints`` is sorted and free of repeats within each range. One link for
    each member but the first of its group is enough to keep every connection.
    The budget grows bit by bit, so a dense cluster joins early and later
    traversals leave it at its topmost node.
    """
    group = np.arange(len(prints))
    for allowed in range(1, budget + 1):
        for a, b in _close_pairs(prints, bounds, allowed, group):
            group = _merge(group, a, b)
    member = np.flatnonzero(group != np.arange(len(prints)))
    return prints[member], prints[group[member]]


def _blocks(budget: int) -> list[tuple[int, int]]:
    """First bit and width of ``budget + 2`` blocks that make up the 64 bits."""
    edges = np.linspace(0, 64, budget + 3).round().astype(int)
    return [(int(a), int(b - a)) for a, b in zip(edges, edges[1:], strict=False)]


def close_links(prints: DataFrame, budget: int = 4) -> DataFrame:
    """Links (u, v) that connect all distinct ``fp`` which differ in ``budget`` bits or fewer, directly or through others."""
    cut = lambda at, width: F.shiftrightunsigned("fp", at).bitwiseAND(F.lit((1 << width) - 1))
    keys = [
        F.lit(number << 48) + cut(*one) * (1 << 24) + cut(*two)
        for number, (one, two) in enumerate(combinations(_blocks(budget), 2))
    ]

    def traverse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held_keys, held_prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in (*batches, None):
            last = batch is None
            if not last:
                held_keys = np.concatenate([held_keys, batch["key"].to_numpy(np.int64)])
                held_prints = np.concatenate([held_prints, batch["fp"].to_numpy(np.int64).view(np.uint64)])
            if not len(held_keys):
                continue
            # The trie of the last key may go on in the next batch.
            ready = len(held_keys) if last else int(np.searchsorted(held_keys, held_keys[-1]))
            if ready:
                order = np.lexsort((held_prints[:ready], held_keys[:ready]))
                keys, found = held_keys[:ready][order], held_prints[:ready][order]
                starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
                sizes = np.diff(np.append(starts, ready))
                shared_key = np.repeat(sizes > 1, sizes)
                if shared_key.any():
                    bounds = np.concatenate([[0], np.cumsum(sizes[sizes > 1])])
                    u, v = trie_links(found[shared_key], bounds, budget)
                    yield pd.DataFrame({"u": u.view(np.int64), "v": v.view(np.int64)})
            held_keys, held_prints = held_keys[ready:], held_prints[ready:]

    spread = prints.select("fp", F.explode(F.array(*keys)).alias("key"))
    return spread.repartition("key").sortWithinPartitions("key").mapInPandas(traverse, "u long, v long").distinct()


def near_duplicates(prints: DataFrame, budget: int = 4) -> DataFrame:
    """``fp``, ``root`` and ``component_id`` for each distinct fingerprint of ``prints`` (doc_id, fp).

    Fingerprints are connected if a chain of links of at most ``budget`` bits
    joins them. ``component_id`` is the smallest doc_id of all connected
    documents; it is null only if none of them has one.
    """
    distinct = shared.checkpointed(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    roots = components(close_links(distinct, budget)).select(F.col("node").alias("fp"), "root")
    rooted = distinct.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rooted.join(least, "root").select("fp", "root", "component_id")


def group_near_duplicates(docs: DataFrame, shingle: int = 4, budget: int = 4) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hexadecimal digits) and component_id.

    Null and empty texts have the fingerprint zero and form a group like any
    other. Repeated rows each keep their row. An empty table gives none.
    """
    prints = shared.checkpointed(docs.select("doc_id", fingerprint_of("text", shingle).alias("fp")))
    groups = near_duplicates(prints, budget).select("fp", "component_id")
    return prints.join(groups, "fp").select("doc_id", as_hex(F.col("fp")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, shingle: int = 4, budget: int = 4) -> DataFrame:
    """One document, with all its columns, of each group of near duplicates: the one with the smallest doc_id.

    Documents that share it are told apart by a digest of the whole row; of
    wholly equal rows one stays. A null doc_id comes last.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64(*(docs[c] for c in docs.columns)).alias("digest"))
    keyed = docs.select(row.alias("id"), fingerprint_of("text", shingle).alias("fp"))
    prints = shared.checkpointed(keyed.groupBy("fp").agg(F.min("id").alias("id")))
    groups = near_duplicates(prints.select("fp", F.col("id.doc_id").alias("doc_id")), budget)
    kept = prints.join(groups, "fp").groupBy("root").agg(F.min("id").alias("id")).select("id")
    whole = docs.select(F.struct("*").alias("row"), row.alias("id"))
    return whole.join(kept, "id", "left_semi").dropDuplicates(["id"]).select("row.*")


def run_group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word shingles, up to four differing bits."""
    return group_near_duplicates(shared.table(spark, tables_dir, "documents"))
