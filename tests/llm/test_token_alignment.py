"""Tokenizer alignment against encoding whole texts and comparing decoded bytes."""

from __future__ import annotations

import hashlib
import os
from collections import Counter
from itertools import accumulate

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from agrigrid.llm import token_alignment

#: Made up to hold what tokenizers treat specially.
TEXTS = [
    "Plain words, and 1234 numbers.", "  two  spaces   and a tail  ", " ", "   ", "tail ", "\nline\n\n  indented\tcode\r\n x", "a\n b\n  c \n",
    "漢字とかな 混じり文", "smile \U0001f600\U0001f680 x\U00010400", "é́ naïve ﬁ", "<|endoftext|> and <s> </s> <unk> <0x0A>", "it's we'll DON'T",
    "nul \x00 and \x1c sep \x85 next line  hard space", "a" * 3000, "word " * 500, "​﻿ zero", "؟ عربي", "Ⅷ ½ ²",
    "has ▁ mark", "▁", None, "",
    "end. stop, \"quoted\"; (so)! x². ½? é́, dogs' it's' a_ b__ c.d. e.  ", "漢字. word?!... 12% f(x)) <s> a</s> b<s>", "www.a-b.org/c_d/. <0x41>. z.\nNext. q.\n",
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain_alignment(texts, files):
    """Ids by group, from whole texts and the lengths of the tokens' bytes."""
    a = Tokenizer.from_file(files[0])
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=files[1])
    alphabet = token_alignment.byte_alphabet()
    groups = []
    for text in texts:
        ids_a = a.encode(" " + (text or ""), add_special_tokens=False).ids
        ids_b = b.encode(text or "")
        bytes_a = [bytes(alphabet[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if not text or not (b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode()):
            groups.append([])
            continue
        ends_a, ends_b = (list(accumulate(map(len, part))) for part in (bytes_a, bytes_b))
        cuts = sorted(set(ends_a) & set(ends_b))
        own = {cut: ([], []) for cut in cuts}
        for side, (ids, ends) in enumerate(((ids_a, ends_a), (ids_b, ends_b))):
            for token, end in zip(ids, ends, strict=True):
                own[min(cut for cut in cuts if cut >= end)][side].append(token)
        groups.append([(cut, *own[cut]) for cut in cuts])
    return groups


def as_text(groups):
    return ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for _, a, b in groups)


def test_alignment_equals_whole_texts(spark, files):
    docs = spark.createDataFrame([(n, text, "own") for n, text in enumerate(TEXTS)], "doc_id long, text string, links string")
    got = {r.doc_id: r for r in token_alignment.align_texts(docs, *files).collect()}
    expected = plain_alignment(TEXTS, files)
    assert sum(1 for groups in expected if not groups) == 4
    for n, groups in enumerate(expected):
        assert got[n].groups == as_text(groups), TEXTS[n]
        assert got[n].ends == [cut for cut, _, _ in groups]
        assert (got[n].n_a, got[n].n_b) == (sum(len(a) for _, a, _ in groups), sum(len(b) for _, _, b in groups))


def test_counts_of_links_cover_the_corpus(spark, files):
    texts = [*TEXTS, *TEXTS[:4], "word word", "Word sword"]
    docs = spark.createDataFrame([(None if n == 3 else n % 24, text) for n, text in enumerate(texts)], "doc_id long, text string")
    expected = plain_alignment(texts, files)
    counts = Counter((a[-1], b[-1]) for groups in expected for _, a, b in groups)
    most = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    rows = []
    for n, groups in enumerate(expected):
        links = [(a[-1], b[-1]) for _, a, b in groups]
        digest = hashlib.sha256(as_text(groups).encode()).hexdigest() if groups else ""
        best = sum(counts[link] == most[link[1]] for link in links)
        rows.append((str(None if n == 3 else n % 24), len(groups), len(links), best, sum(counts[link] for link in links), digest))
    got = token_alignment.summarise_alignment(token_alignment.align_texts(docs, *files)).collect()
    assert sorted((str(r.doc_id), r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in got) == sorted(rows)
    assert token_alignment.summarise_alignment(token_alignment.align_texts(docs.limit(0), *files)).count() == 0
