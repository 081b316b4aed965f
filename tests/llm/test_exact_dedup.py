"""Exact deduplication against grouping by the whole text."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from agrigrid.llm import exact_dedup

DOCS = "doc_id long, text string, size long, row string"


def table(spark, rows):
    """Documents with further columns whose names the operator uses itself."""
    return spark.createDataFrame([(*row, 0, "own") for row in rows], DOCS)


def plain(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def expected(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(plain(text), []).append((-len(text or ""), doc_id is None, doc_id or 0, doc_id))
    return sorted(
        (str(doc_id), str(min(groups[plain(text)])[3]), len(groups[plain(text)]), hashlib.sha256(plain(text).encode()).hexdigest())
        for doc_id, text in rows
    )


def result(df):
    return sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in df.collect())


def odd_rows():
    pick = random.Random(3)
    long = "".join(pick.choice("abc .\n") for _ in range(30_000))
    other = long[:20_000] + "x" + long[20_001:]
    unstopped = "字" * 5000
    texts = [long, long.replace(" ", "\t "), other, unstopped, unstopped + "字", None, "", " \n", "a b", "ab", "a b", "\U0001f600.", "\U0001f600 ."]
    rows = list(enumerate(texts))
    return [*rows, (2, other), (2, other), (None, "ab"), (None, "only here"), (40, "a  b"), (39, "a  b")]


def test_groups_equal_those_of_whole_texts(spark):
    rows = odd_rows()
    got = exact_dedup.group_equal_texts(table(spark, rows))
    assert result(got) == expected(rows)
    # One row of each group stays, also where rows are repeated as a whole.
    assert got.where("kept").count() == len({plain(text) for _, text in rows})


def test_chunks_that_share_an_identifier_do_not_join_texts(spark):
    attempts = []

    def weak_at_first(chunk, attempt):
        attempts.append(attempt)
        return F.lit(b"same") if attempt < 2 else exact_dedup.digest(chunk, attempt)

    rows = odd_rows()
    assert result(exact_dedup.group_equal_texts(table(spark, rows), weak_at_first)) == expected(rows)
    assert max(attempts) == 2


def test_a_frequent_text_keeps_all_its_rows(spark):
    rows = [(n, "the same text" if n % 3 else f"text {n}") for n in range(9000)]
    got = exact_dedup.group_equal_texts(table(spark, rows))
    assert result(got) == expected(rows)


def test_empty_table(spark):
    assert exact_dedup.group_equal_texts(table(spark, [])).count() == 0
