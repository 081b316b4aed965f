"""Exact deduplication by recipes of content-defined chunks.

A text, without its white space, is cut at places that its own content sets.
Each chunk gets an identifier, and the corpus is searched for two different
chunks with the same one. Where there are none, the ordered list of a text's
identifiers, its recipe, stands for the text: equal recipes mean equal texts.
Only distinct chunks travel between tasks, once; whole texts never do.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agrigrid.llm import shared

WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: A chunk ends at the first of these characters from the 256th character on, or after 2,048 without one.
CHUNK = r"(?s).{255,2047}?[.!?,;:。！？]|.{1,2048}"


def digest(chunk: Column, attempt: int) -> Column:
    """A chunk's identifier; each attempt gives all chunks new ones."""
    return F.unhex(F.md5(F.concat(F.lit(f"{attempt}:"), chunk)))


def _verified(chunks: DataFrame) -> bool:
    """Whether no two different chunks (id, chunk) share an id."""
    return chunks.distinct().groupBy("id").count().where("count > 1").isEmpty()


def group_equal_texts(docs: DataFrame, identify: Callable[[Column, int], Column] = digest) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and text_sha256.

    Texts are equal if they differ in white space only. The row with the most
    characters stays, then the one with the smallest doc_id (rows without an
    id last); of fully repeated rows just one stays. Null texts count as empty
    and are equal to each other. ``text_sha256`` is of the text without white
    space.
    """
    whole = F.coalesce("text", F.lit(""))
    bare = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.char_length(whole).alias("size"),
        F.regexp_replace(whole, WHITE_SPACE, "").alias("bare"),
    )
    chunks = F.regexp_extract_all("bare", F.lit(CHUNK), F.lit(0))
    for attempt in count():
        each = bare.select(F.explode(chunks).alias("chunk")).select(identify(F.col("chunk"), attempt).alias("id"), "chunk")
        if _verified(each):
            break
    recipes = shared.checkpointed(bare.select(
        "row", "doc_id", "size", F.sha2("bare", 256).alias("text_sha256"),
        F.transform(chunks, lambda chunk: identify(chunk, attempt)).alias("recipe"),
    ))
    order = F.struct(-F.col("size"), F.col("doc_id").isNull(), "doc_id", "row")
    groups = recipes.groupBy("recipe").agg(F.count("*").alias("group_size"), F.min(order).alias("first"))
    return shared.join_groups(recipes, groups, "recipe", "group_size").select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256"
    )


def run_group_equal_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat another one's text, and which of each group stays."""
    return group_equal_texts(shared.table(spark, tables_dir, "documents"))
