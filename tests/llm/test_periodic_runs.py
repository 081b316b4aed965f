"""Periodic runs against trying every period at every place."""

from __future__ import annotations

import random

import numpy as np
import pytest

from agrigrid.llm import periodic_runs


def plain_runs(words):
    """All stretches of 12 words or more that hold their smallest period twice."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(12, 2 * period):
                found.setdefault((start, end - start), period)
            start = max(start + 1, end - period + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def repetitive(seed, size):
    """Made-up words of which some stretches repeat, some of these with a fault."""
    pick = random.Random(seed)
    words = []
    while len(words) < size:
        part = [pick.choice("abcd"[: pick.randint(1, 4)]) for _ in range(pick.randint(1, 9))]
        words += part * pick.randint(1, 6) + part[: pick.randint(0, len(part))]
    return words[:size]


def test_runs_equal_brute_force():
    for seed in range(150):
        words = repetitive(seed, 20 + seed)
        numbers = np.unique(words, return_inverse=True)[1].tolist()
        assert [tuple(run) for run in periodic_runs.runs(numbers).tolist()] == plain_runs(words), words


def test_passing_over_text_loses_no_run():
    """Texts share words, and prose lies around and between the repeated parts."""
    pick = random.Random(8)
    texts = []
    for seed in range(120):
        prose = [f"w{pick.randint(0, 60)}" for _ in range(90)]
        texts.append(prose[:30] + repetitive(seed, pick.randint(0, 60)) + prose[30:60] * pick.randint(1, 3) + prose[60:])
    texts += [[], ["a"], ["a"] * 12, ["a"] * 11, ["a", "b"] * 6, list("abcdef") * 2, list("abcdefg") * 2]
    found = periodic_runs.runs_of_texts([[word.encode() for word in words] for words in texts])
    for words, own in zip(texts, found, strict=True):
        assert [tuple(run) for run in own.tolist()] == plain_runs(words)


@pytest.mark.parametrize("symbols", [[], [0], [0] * 9, [0, 1, 0, 1, 0, 2, 0, 1, 0]])
def test_tree_sorts_suffixes_and_knows_what_neighbours_share(symbols):
    suffixes, shared = periodic_runs.SuffixTree(symbols).tour()
    text = [*symbols, -1]
    assert suffixes.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    for before, here, common in zip(suffixes, suffixes[1:], shared[1:]):
        same = 0
        while text[before + same] == text[here + same]:
            same += 1
        assert same == common


def test_odd_rows(spark):
    long = " ".join(repetitive(1, 30_000))
    rows = [(1, None), (2, ""), (2, ""), (None, "b " * 12), (4, " x \x0b" * 20), (5, long), (6, "\U0001f600\ta b " * 4)]
    docs = spark.createDataFrame([(*row, 1, "own") for row in rows], "doc_id long, text string, start int, runs string")
    got = periodic_runs.find_runs(docs).collect()
    assert [(r.doc_id, len(r.runs), r.collapsed) for r in got if r.doc_id != 5] == [
        (1, 0, ""), (2, 0, ""), (2, 0, ""), (None, 1, "b"), (4, 1, " x"), (6, 1, "\U0001f600 a b"),
    ]
    (of_long,) = [r.runs for r in got if r.doc_id == 5]
    assert len(of_long) > 100
    summary = {r.doc_id: r for r in periodic_runs.summarise_runs(periodic_runs.find_runs(docs)).collect()}
    assert (summary[None].start, summary[None].length, summary[None].period, summary[None].exponent_milli) == (0, 12, 1, 12_000)
    assert summary[1].start is None and summary[1].runs_sha256 is not None
    assert periodic_runs.find_runs(docs.limit(0)).count() == 0
