"""Token counts with a cache by content digest.

Counts are stored under the digest of the normalised text and that of the
tokenizer's file. Documents are joined to the stored counts, only distinct
texts without one are encoded, and their counts are appended to the cache.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import cache as memoised
from pathlib import Path

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agrigrid.llm import shared

CACHE_SCHEMA = "tokenizer string, digest string, n_tokens long"
LONG_DOCUMENT = 2048
#: Distinct words whose counts one worker remembers before it starts afresh.
REMEMBERED_WORDS = 200_000
_SPACE = re.compile("[ \t\r\n]+")


@memoised
def _tokenizer(definition: str):
    """One tokenizer for each Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core already
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


@memoised
def _known_words(definition: str) -> dict[str, int]:
    """Counts of words that this Python worker has seen, kept from one task to the next."""
    return {}


def whole_text_counts(definition: str, texts: list[str]) -> list[int]:
    """The tokenizer's own count of each text, without added special tokens."""
    return [len(done.ids) for done in _tokenizer(definition).encode_batch_fast(texts, add_special_tokens=False)]


def word_by_word_counts(definition: str, texts: list[str], known: dict[str, int]) -> list[int]:
    """The same counts for a tokenizer that drops white space: no token spans two words, so words add up."""
    words = [_SPACE.split(text) for text in texts]
    if len(known) > REMEMBERED_WORDS:
        known.clear()
    new = list({word for text in words for word in text if word not in known})
    known.update(zip(new, whole_text_counts(definition, new), strict=True))
    return [sum(map(known.__getitem__, text)) for text in words]


def _content(drops_space: bool) -> Column:
    """What the digest covers: no text counts as empty, and space that makes no difference is evened out."""
    text = F.coalesce("text", F.lit(""))
    return F.regexp_replace(text, "[ \t\r\n]+", " ") if drops_space else text


def count_tokens(docs: DataFrame, tokenizer_file: str, cache_dir: str, drops_space: bool = False) -> DataFrame:
    """One row per document: doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than 2,048 tokens).

    ``drops_space`` says that the tokenizer splits at white space and drops
    it. ``cache_dir`` is a folder that all executors reach; it is made if
    missing and only ever added to. Null texts count as empty. Repeated rows
    and texts are encoded once and keep their rows.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    version = hashlib.sha256(definition.encode()).hexdigest()
    keyed = docs.select(
        "doc_id", "text", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        F.sha2(_content(drops_space), 256).alias("digest"),
    )

    def stored() -> DataFrame:
        return spark.read.schema(CACHE_SCHEMA).parquet(cache_dir).where(F.col("tokenizer") == version)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = _known_words(definition)
        for batch in batches:
            counts = []
            for texts in shared.chunks(batch["text"]):
                counts += word_by_word_counts(definition, texts, known) if drops_space else whole_text_counts(definition, texts)
            yield pd.DataFrame({"tokenizer": version, "digest": batch["digest"], "n_tokens": counts})

    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache_dir)
    # Copies of a text meet within each task first, so a frequent one is sent on a few times only.
    misses = keyed.select("digest", "text").dropDuplicates(["digest"]).join(stored(), "digest", "left_anti")
    misses.mapInPandas(encode, CACHE_SCHEMA).write.mode("append").parquet(cache_dir)
    # Two runs at a time may have stored the same text.
    counts = stored().groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    return keyed.join(counts, "digest").select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > LONG_DOCUMENT).alias("over_limit"))


def run_count_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents; each folder of tables has a cache of its own in the shared checkpoint folder."""
    own = hashlib.sha256(tables_dir.encode()).hexdigest()[:16]
    return count_tokens(
        shared.table(spark, tables_dir, "documents"),
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
        f"{shared.checkpoint_folder(spark)}/token-counts-{own}",
        drops_space=True,
    )
