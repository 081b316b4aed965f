"""Alignment of two tokenizers: which of their tokens end at the same byte.

One tokenizer is a byte-level BPE, the other a sentencepiece model with byte
fallback. Their own spans are the coarse cuts: character offsets of the one,
byte offsets of the other. Where several tokens share a character, their
decoded bytes say where each one ends. The places where tokens of both end cut
a text into groups, the smallest stretches that both cover with whole tokens.

No token of either kind spans the gap between two words or that between a word
and the signs that close it. So a worker encodes each distinct word once, many
at a time, and the few ways to close one, and puts texts together from them.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agrigrid.llm import shared

#: A worker that knows this many distinct words forgets those that it has met just once.
REMEMBERED_WORDS = 200_000
#: Words that are encoded in one go, and how many of them as one text, which is faster than each alone or all together.
AT_ONCE, PER_TEXT = 4096, 16
#: Before a space that follows a letter, number or sign, if more than spaces follows.
_WORD_LIMIT = r"(?<=\S)(?= +[^ ])"
#: Signs that may close a word, and the place before them, up to the next word or the end of the text.
_SIGNS = r"!-/:-@\[-`{-~"
_CLOSING = rf"(?<=[^\W_])(?=[{_SIGNS}]+(?: +[^ ]|\Z))"
_BYTE = re.compile("<0x([0-9A-F]{2})>")


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, the other bytes, in
    order, for the characters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(0x100 + n): byte for n, byte in enumerate(others)}


def _flat(lists: Iterable[Iterable[int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(lists), np.int64)


def _ragged(begins: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The places ``begins[i]`` to ``begins[i] + counts[i]`` of all i, one after another."""
    done = np.cumsum(counts) - counts
    return np.repeat(begins - done, counts) + np.arange(counts.sum())


@dataclass
class Words:
    """What both tokenizers made of some words, one after another.

    Per word: the tokens of each tokenizer, the groups, as text and as a
    number, which is -1 if the word does not come back. Per group: its bytes
    and the two tokens that end it.
    """

    tokens: np.ndarray
    groups: np.ndarray
    text: list[str]
    cuts: np.ndarray

    @classmethod
    def joined(cls, parts: list[Words]) -> Words:
        return cls(
            np.concatenate([part.tokens for part in parts]), np.concatenate([part.groups for part in parts]),
            list(chain.from_iterable(part.text for part in parts)), np.concatenate([part.cuts for part in parts]),
        )

    def pick(self, which: np.ndarray) -> Words:
        counts = np.maximum(self.groups, 0)
        begins = np.cumsum(counts) - counts
        return Words(
            self.tokens[which], self.groups[which], [self.text[i] for i in which.tolist()], self.cuts[_ragged(begins[which], counts[which])]
        )


NO_WORDS = Words(np.zeros((0, 2), np.int64), np.zeros(0, np.int64), [], np.zeros((0, 3), np.int64))
LOST_WORD = Words(np.zeros((1, 2), np.int64), np.full(1, -1), [""], np.zeros((0, 3), np.int64))


class Aligner:
    """Both tokenizers, and what they made of the words met lately."""

    def __init__(self, byte_definition: str, piece_model: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core already
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._a = Tokenizer.from_str(byte_definition)
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_proto=piece_model)
        alphabet = byte_alphabet()
        names = [self._a.id_to_token(i) or "" for i in range(max(self._a.get_vocab().values()) + 1)]
        self._bytes_a = [bytes(alphabet[c] for c in name) if alphabet.keys() >= set(name) else name.encode() for name in names]
        pieces = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        self._bytes_b = [
            bytes([int(_BYTE.fullmatch(piece)[1], 16)]) if self._b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(pieces)
        ]
        self._sizes_a, self._sizes_b = (np.array([len(part) for part in own]) for own in (self._bytes_a, self._bytes_b))
        # How an id is written within a group and at its end: A's first, then B's.
        most = max(len(names), len(pieces))
        self._written = np.array([f"{i}{mark}" for mark in ",|,;" for i in range(most)], object).reshape(4, most)
        # A piece with a space after other characters could span two words, one with a sign after a letter a word and its end.
        self._limit = None if any("▁" in piece.lstrip("▁") for piece in pieces) else re.compile(self._limits(pieces))
        self._number: dict[str, int] = {}
        self._known, self._met = NO_WORDS, np.zeros(0, np.int64)

    @staticmethod
    def _limits(pieces: list[str]) -> str:
        """Where texts may be cut: nowhere that a piece holds together."""
        kept = {pair[0] for piece in pieces if not _BYTE.fullmatch(piece) for pair in re.findall(rf"[^\W_](?=[{_SIGNS}])", piece)}
        unless = f"(?<![{re.escape(''.join(sorted(kept)))}])" if kept else ""
        # A look at the next character passes over most places quickly.
        return f"(?=[ {_SIGNS}])(?:{_WORD_LIMIT}|{_CLOSING}{unless})"

    def _encode_closing(self, signs: str) -> Words:
        """Align signs that close a word, by what they add to one."""
        word, both = self._encode([" a"]), self._encode([" a" + signs])
        if both.groups[0] < 0:
            return both
        groups = word.groups[0]
        return Words(both.tokens - word.tokens, both.groups - groups, [both.text[0][len(word.text[0]) :]], both.cuts[groups:])

    def _encode(self, words: list[str]) -> Words:
        """Align words that each begin with a space."""
        texts = ["".join(words[i : i + PER_TEXT]) for i in range(0, len(words), PER_TEXT)]
        done_a = self._a.encode_batch(texts, add_special_tokens=False)
        # The model adds the first space itself.
        done_b = self._b.encode([text[1:] for text in texts], return_type="offset_mapping", return_bytes=True, num_threads=1)
        ids_a, ids_b = _flat([done.ids for done in done_a]), _flat([done["ids"] for done in done_b])
        plain = "".join(texts).encode()
        if not all(b"".join(map(own.__getitem__, ids.tolist())) == plain for own, ids in ((self._bytes_a, ids_a), (self._bytes_b, ids_b))):
            half = len(words) // 2
            return Words.joined([self._encode(words[:half]), self._encode(words[half:])]) if half else LOST_WORD
        # Bytes at which characters begin, then those at which words end.
        edges = np.append(np.flatnonzero(np.frombuffer(plain, np.uint8) & 0xC0 != 0x80), len(plain))
        limits = edges[np.cumsum([*map(len, words)])]
        # Where tokens share a character, only their bytes tell where each ends.
        starts = np.cumsum([0, *map(len, texts[:-1])])
        spans = _flat(chain.from_iterable(done.offsets for done in done_a)).reshape(-1, 2) + np.repeat(starts, [len(done.ids) for done in done_a])[:, None]
        alone = np.append(spans[1:, 0] >= spans[:-1, 1], True)
        ends_a = np.where(alone, edges[spans[:, 1]], np.cumsum(self._sizes_a[ids_a]))
        # All but the last of the bytes that make up a character have an empty span.
        spans = _flat(chain.from_iterable(done["offsets"] for done in done_b)).reshape(-1, 2)
        behind = np.repeat(edges[starts] + 1, [len(done["ids"]) for done in done_b])
        ends_b = np.where(spans[:, 1] > spans[:, 0], spans[:, 1] + behind, np.cumsum(self._sizes_b[ids_b]))
        cuts, last_a, last_b = np.intersect1d(ends_a, ends_b, assume_unique=True, return_indices=True)
        # Each group has its tokens of A, then those of B; the last of each is written with another mark.
        marks_a, marks_b = np.zeros(len(ids_a), np.int64), np.full(len(ids_b), 2)
        marks_a[last_a], marks_b[last_b] = 1, 3
        order = np.empty(len(ids_a) + len(ids_b), np.int64)
        order[np.arange(len(ids_a)) + np.repeat(np.append(0, last_b[:-1] + 1), np.diff(last_a, prepend=-1))] = np.arange(len(ids_a))
        order[np.arange(len(ids_b)) + np.repeat(last_a + 1, np.diff(last_b, prepend=-1))] = np.arange(len(ids_a), len(order))
        written = self._written[np.append(marks_a, marks_b)[order], np.append(ids_a, ids_b)[order]].tolist()
        upto_a, upto_b, upto = (np.searchsorted(own, limits, "right") for own in (ends_a, ends_b, cuts))
        bounds = [0, *(upto_a + upto_b).tolist()]
        return Words(
            np.stack([np.diff(upto_a, prepend=0), np.diff(upto_b, prepend=0)], axis=1), np.diff(upto, prepend=0),
            ["".join(written[a:b]) for a, b in pairwise(bounds)],
            np.stack([np.diff(cuts, prepend=0), ids_a[last_a], ids_b[last_b]], axis=1),
        )

    def align(self, texts: list[str]) -> tuple[Words, np.ndarray]:
        """All words of a space and each text, and how many there are for each text: none if it is empty or does not come back."""
        split = [(self._limit.split(" " + text) if self._limit else [" " + text]) if text else [] for text in texts]
        if len(self._number) > REMEMBERED_WORDS:
            keep = np.flatnonzero(self._met > 1)
            words = list(self._number)
            self._number = {words[i]: n for n, i in enumerate(keep.tolist())}
            self._known, self._met = self._known.pick(keep), np.zeros(len(keep), np.int64)
        number = self._number
        new = set(chain.from_iterable(split)).difference(number)
        if new:
            # White space at the end of a text would run into the next word.
            signs, last = [word for word in new if word[0] != " "], [word for word in new if word[0] == " " and word[-1].isspace()]
            new = [word for word in new if word[0] == " " and not word[-1].isspace()]
            parts = [*(new[i : i + AT_ONCE] for i in range(0, len(new), AT_ONCE)), *([word] for word in last)]
            new += last + signs
            number.update(zip(new, range(len(number), len(number) + len(new)), strict=True))
            self._known = Words.joined([self._known, *map(self._encode, parts), *map(self._encode_closing, signs)])
        which = np.fromiter(map(number.__getitem__, chain.from_iterable(split)), np.int64)
        self._met = np.bincount(which, minlength=len(number)) + np.append(self._met, np.zeros(len(new), np.int64))
        counts = np.array([len(words) for words in split])
        owner = np.repeat(np.arange(len(texts)), counts)
        lost = np.zeros(len(texts), bool)
        lost[owner[self._known.groups[which] < 0]] = True
        counts[lost] = 0
        return self._known.pick(which[~lost[owner]]), counts


@cache
def _aligner(byte_definition: str, piece_model: bytes) -> Aligner:
    """One aligner for each Python worker."""
    return Aligner(byte_definition, piece_model)


def align_texts(docs: DataFrame, byte_tokenizer: str, piece_model: str) -> DataFrame:
    """One row per document: doc_id, n_a, n_b, groups, ends and links.

    ``byte_tokenizer`` and ``piece_model`` are the files of the tokenizers A
    and B. ``groups`` holds the token ids as ``a1,a2|b1;a3|b2,b3``, ``ends``
    the byte at which each group ends, counted in a space and the text, and
    ``links`` the two tokens that end there, as A's id * 2^32 + B's. Special tokens in a text are
    plain text. A text that is null, empty or not given back byte for byte by
    both tokenizers has no tokens. Repeated rows stay.
    """
    definition, model = Path(byte_tokenizer).read_text(encoding="utf-8"), Path(piece_model).read_bytes()
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_a long, n_b long, groups string, ends array<long>, links array<long>"

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(definition, model)
        for batch in batches:
            done = 0
            for part in shared.chunks(batch.column("text").to_pylist()):
                words, counts = aligner.align(part)
                bounds = np.append(0, np.cumsum(counts))
                tokens, groups = (np.append(np.zeros_like(own[:1]), np.cumsum(own, axis=0), axis=0)[bounds] for own in (words.tokens, words.groups))
                total = np.append(0, np.cumsum(words.cuts[:, 0]))
                ends = total[1:] - np.repeat(total[groups[:-1]], np.diff(groups))
                offsets = pa.array(groups.astype(np.int32))
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(done, len(part)),
                    *(pa.array(own) for own in np.diff(tokens, axis=0).T),
                    pa.array(["".join(words.text[a:b])[:-1] for a, b in pairwise(bounds.tolist())], pa.string()),
                    pa.ListArray.from_arrays(offsets, pa.array(ends)),
                    pa.ListArray.from_arrays(offsets, pa.array((words.cuts[:, 1] << 32) + words.cuts[:, 2])),
                ], names=["doc_id", "n_a", "n_b", "groups", "ends", "links"])
                done += len(part)

    return docs.select("doc_id", "text").mapInArrow(align, schema)


def count_links(aligned: DataFrame) -> DataFrame:
    """How often each two tokens end together in the corpus: link, links, and whether it is the most for its B token.

    Of two such tokens, one is the end of the other. A token has no more ends
    than bytes, so there are fewer pairs than bytes in both vocabularies, at
    any size of the corpus.
    """
    counts = shared.checkpointed(aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("links")))
    most = F.max("links").over(Window.partitionBy(F.col("link") % 2**32))
    return counts.select("link", "links", (F.col("links") == most).alias("best"))


def summarise_alignment(aligned: DataFrame) -> DataFrame:
    """Per document, how usual its links are in the corpus.

    Returns doc_id, n_a, n_b, n_groups, n_links, n_best (links that are the
    most frequent one of their B token), count_sum (the sum of the links'
    counts in the corpus) and the SHA-256 of ``groups``, empty without tokens.
    """
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    own = ["row", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256"]
    # Written once, as encoding is what costs time.
    rows = shared.written(aligned.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", F.size("ends").cast("long").alias("n_groups"), digest, "links"
    ))
    # The counts are few enough to be broadcast, as count_links says.
    counts = F.broadcast(count_links(rows))
    each = rows.select(*own, F.explode_outer("links").alias("link"))
    return each.join(counts, "link", "left").groupBy(*own).agg(
        F.count("links").alias("n_links"), F.count_if("best").alias("n_best"), F.coalesce(F.sum("links"), F.lit(0)).alias("count_sum")
    ).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def run_align_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both tokenizers aligned on all documents; their files lie in the folder that ``TOKENIZER_DIR`` names."""
    folder = os.environ["TOKENIZER_DIR"]
    docs = shared.table(spark, tables_dir, "documents")
    return summarise_alignment(align_texts(docs, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"))
