"""Document fingerprints as Merkle trees.

A text is a tree of sections, paragraphs and sentences. Each node's digest
covers its children, so equal roots mean equal texts. Two differing trees are
compared by going down only where digests differ, which also tells where the
texts were edited.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrigrid.llm import shared

#: Documents that follow one another are dealt out in ranges of about this many, up to a number of ranges.
RANGE_ROWS, MOST_RANGES = 500, 10_000
_SENTENCE = re.compile(r"[^.!?]*[.!?]*\s*")
_DIGEST = 16
#: Longer sentences are cut after words, and longer words after characters, that their own content chooses: about every 16th.
LONG_SENTENCE, LONG_WORD = 200, 64
_WORD = re.compile(r"\S*\s*")


@dataclass(frozen=True, slots=True)
class Node:
    digest: bytes
    size: int
    children: tuple[Node, ...] = ()


def _leaf(text: str) -> Node:
    return Node(hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=_DIGEST).digest(), len(text))


def _parent(children: list[Node]) -> Node:
    joined = b"".join(child.digest for child in children)
    return Node(
        hashlib.blake2b(joined, digest_size=_DIGEST, person=b"node").digest(), sum(child.size for child in children), tuple(children)
    )


def _cut(sentence: str) -> list[str]:
    """A sentence in parts. An edit changes only the parts around it, also where nothing ends a sentence for long."""
    if len(sentence) <= LONG_SENTENCE:
        return [sentence]
    parts, held = [], []
    for word in _WORD.findall(sentence):
        for piece in [word] if len(word) <= LONG_WORD else word:
            held.append(piece)
            if zlib.crc32(piece.encode("utf-8", "surrogatepass")) % 16 == 0:
                parts.append("".join(held))
                held = []
    return [part for part in (*parts, "".join(held)) if part]


def tree(text: str) -> Node:
    """Root over sections over paragraphs over sentences; all characters are in exactly one leaf.

    A blank line or a heading ends a section. So does about every eighth
    paragraph, chosen by its digest: long texts without headings get sections
    too, and an edit leaves the limits of the others in place.
    """
    sections, open_section = [], []
    for line in text.splitlines(keepends=True):
        paragraph = _parent([_leaf(part) for sentence in _SENTENCE.findall(line) for part in _cut(sentence)])
        if line.startswith("#") and open_section:
            sections.append(_parent(open_section))
            open_section = []
        open_section.append(paragraph)
        if not line.strip() or paragraph.digest[0] < 32:
            sections.append(_parent(open_section))
            open_section = []
    return _parent([*sections, _parent(open_section)] if open_section else sections)


def likeness(one: Node, other: Node) -> float:
    """Share of characters in equal branches, from 0 to 1; wherever they stand."""
    if one.digest == other.digest:
        return 1.0
    equal, left, right = 0, [one], [other]
    while left and right:
        here, there = Counter(node.digest for node in left), Counter(node.digest for node in right)
        both = here & there
        spare = [both.copy(), both.copy()]
        below: list[list[Node]] = [[], []]
        for side, nodes in enumerate((left, right)):
            for node in nodes:
                if spare[side][node.digest] > 0:
                    spare[side][node.digest] -= 1
                    equal += node.size * (side == 0)
                else:
                    below[side] += node.children
        left, right = below
    return 2 * equal / (one.size + other.size)


def first_edit(one: Node, other: Node) -> int | None:
    """Where in the first text the first differing leaf begins; None if the texts are equal."""
    if one.digest == other.digest:
        return None
    at = 0
    while one.children and other.children:
        for a, b in zip(one.children, other.children, strict=False):
            if a.digest != b.digest:
                one, other = a, b
                break
            at += a.size
        else:
            return at
    return at


def _ranges(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) with ``range`` and ``closing``: every range in the order of doc_id, closed by the row that follows it.

    The first document also closes the last range.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("tie"))
    rows = docs.count()
    parts = min(MOST_RANGES, rows // RANGE_ROWS + 1)
    cuts = docs.agg(F.percentile_approx(F.col("doc_id").cast("double"), [i / parts for i in range(1, parts)] or [0.5], 100 * parts)).first()[0]
    splits = [float("-inf"), *sorted(set(cuts or [0.0])), float("inf")]
    bucketizer = Bucketizer(splits=splits, inputCol="place", outputCol="bucket", handleInvalid="keep")
    # Rows without a doc_id come last.
    place = F.coalesce(F.col("doc_id").cast("double"), F.lit(float("nan")))
    placed = bucketizer.transform(keyed.withColumn("place", place)).drop("place")
    placed = placed.withColumn("range", F.col("bucket").cast("int")).drop("bucket")
    heads = placed.groupBy("range").agg(F.min(F.struct("doc_id", "tie")).alias("head")).orderBy("range").collect()
    order = [row["range"] for row in heads]
    closes = docs.sparkSession.createDataFrame(
        [(row["range"], row["head"]["doc_id"], row["head"]["tie"], before) for row, before in zip(heads, order[-1:] + order[:-1], strict=True)],
        f"range int, head_id {docs.schema['doc_id'].dataType.simpleString()}, head_tie long, before int",
    )
    # One row for each range, of which there are at most MOST_RANGES.
    joined = placed.join(F.broadcast(closes), "range")
    is_head = F.col("doc_id").eqNullSafe(F.col("head_id")) & (F.col("tie") == F.col("head_tie"))
    seats = F.array(F.struct("range", F.lit(False).alias("closing")))
    both = F.concat(seats, F.array(F.struct(F.col("before").alias("range"), F.lit(True).alias("closing"))))
    return joined.select("doc_id", "text", "tie", F.explode(F.when(is_head, both).otherwise(seats)).alias("seat")).select(
        "doc_id", "text", "tie", "seat.*"
    )


def _followed(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[object, str, str]]:
    """Each document with the text of the next, from rows sorted by range and place."""
    held = None
    for batch in batches:
        for doc_id, text, at, closing in zip(batch["doc_id"], batch["text"], batch["range"], batch["closing"], strict=True):
            if held is not None and held[2] == at:
                yield held[0], held[1], text or ""
            held = None if closing else (doc_id, text or "", at)


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and its edited text, and compare them.

    The edited text has the last half of the characters replaced by the first
    ones of the next document. Returns doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited, near_next and first_edit (the
    character at which the first differing branch begins; null if none does).

    Documents are in order of doc_id, then of a hash of the text; those
    without a doc_id come last, and the first follows the last. Null texts
    count as empty. A single document is its own next one.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double, first_edit long"
    )
    columns = [part.split()[0] for part in schema.split(", ")]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, next_text, next_tree = [], None, None
        for doc_id, text, following in _followed(batches):
            own = next_tree if text is next_text else tree(text)
            next_text, next_tree = following, tree(following)
            half = len(text) // 2
            edited = text[: len(text) - half] + following[:half]
            other = tree(edited)
            edit = first_edit(own, other)
            rows.append((
                doc_id, len(text), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(), own.digest.hex(),
                other.digest.hex(), likeness(own, other), likeness(own, next_tree), edit,
            ))
            if len(rows) == 1000:
                yield pd.DataFrame(rows, columns=columns).astype({"first_edit": "Int64"})
                rows = []
        yield pd.DataFrame(rows, columns=columns).astype({"first_edit": "Int64"})

    if docs.isEmpty():
        return docs.sparkSession.createDataFrame([], schema)
    order = ["range", "closing", F.col("doc_id").asc_nulls_last(), "tie"]
    return _ranges(docs.select("doc_id", "text")).repartition("range").sortWithinPartitions(*order).mapInPandas(compare, schema)


def run_fingerprint_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return fingerprint_edits(shared.table(spark, tables_dir, "documents"))
