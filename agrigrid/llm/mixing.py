"""Mix sources to target weights by capped water-filling.

Each source is to fill its share of the mix, but may be repeated only so many
times. What a capped source cannot take is shared among the others by weight,
until no source is above its cap. Documents are then repeated whole; the rest
of a source's target comes from documents in a seeded random order, and only
the last one of these is cut.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agrigrid.llm import shared

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
EPOCHS = 2.0
SEED = 11
#: The random order is cut into 2**12 ranges, so running sums never cover a whole source at once.
_RANGE_SHIFT = 52


def fill(sizes: Sequence[float], weights: Sequence[float], total: float, cap: float) -> list[float]:
    """Targets in proportion to ``weights`` that add up to ``total``, none above ``cap`` times its size.

    If all sources together cannot reach ``total``, each gets its cap.
    """
    targets = [cap * size for size in sizes]
    free = {i for i, size in enumerate(sizes) if size > 0 and weights[i] > 0}
    left = total
    while free:
        level = left / sum(weights[i] for i in free)
        full = {i for i in free if level * weights[i] > targets[i]}
        if not full:
            for i in free:
                targets[i] = level * weights[i]
            break
        left -= sum(targets[i] for i in full)
        free -= full
    return [0.0 if weight <= 0 else target for target, weight in zip(targets, weights, strict=True)]


def _sized(docs: DataFrame, seed: int) -> DataFrame:
    """Each document's number of words, and its place in the random order."""
    return docs.withColumns({
        "size": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"),
        "draw": F.xxhash64(F.lit(seed), "doc_id", "text"),
    })


def plan(sized: DataFrame, weights: Sequence[float], share: float, epochs: float) -> DataFrame:
    """One row per source: source_size, target, whole repetitions, and how far the random order is taken once more.

    Documents before ``limit`` are taken once more, and ``part`` of the one at
    ``limit``. Sources are in code point order, null last, and the weights repeat.
    """
    spark = sized.sparkSession
    ranges = shared.checkpointed(
        sized.groupBy("source", F.shiftright("draw", _RANGE_SHIFT).alias("range")).agg(F.sum("size").alias("size"))
    )
    totals = {row.source: row.size_sum for row in ranges.groupBy("source").agg(F.sum("size").alias("size_sum")).collect()}
    sources = sorted(totals, key=lambda source: (source is None, source or ""))
    sizes = [totals[source] for source in sources]
    targets = fill(sizes, [weights[i % len(weights)] for i in range(len(sources))], share * sum(sizes), epochs)
    whole = [int(target // size) if size else 0 for target, size in zip(targets, sizes, strict=True)]
    extra = [round(target - n * size) for target, n, size in zip(targets, whole, sizes, strict=True)]
    # A rest that rounds up to the whole source is one more repetition.
    again = [bool(size) and rest == size for rest, size in zip(extra, sizes, strict=True)]
    whole = [n + more for n, more in zip(whole, again, strict=True)]
    extra = [0 if more else rest for rest, more in zip(extra, again, strict=True)]
    wanted = spark.createDataFrame(
        list(zip(sources, map(int, sizes), targets, whole, extra, strict=True)),
        "source string, source_size long, target double, whole int, extra long",
    )

    def crossing(rows: DataFrame, order: str) -> DataFrame:
        """The row of each source within which the running sum of ``size`` passes ``extra``, and what is then still missing."""
        running = Window.partitionBy("source").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        missing = F.col("extra") - F.coalesce(F.sum("size").over(running), F.lit(0))
        return rows.withColumn("missing", missing).where("missing >= 0 and missing < size")

    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    at_range = crossing(ranges.join(wanted, same(ranges, wanted)).select(ranges["*"], "extra"), "range")
    at_range = at_range.select(F.col("source").alias("of"), F.col("range").alias("at"), F.col("missing").alias("extra"))
    inside = sized.join(
        at_range, sized["source"].eqNullSafe(F.col("of")) & (F.shiftright("draw", _RANGE_SHIFT) == F.col("at"))
    )
    # Equal rows have equal places; they are taken in equal parts.
    limits = crossing(inside.groupBy("source", "draw", "extra").agg(F.sum("size").alias("size")), "draw")
    limits = limits.select(F.col("source").alias("of"), F.col("draw").alias("limit"), (F.col("missing") / F.col("size")).alias("part"))
    planned = wanted.join(limits, F.col("source").eqNullSafe(F.col("of")), "left").drop("of", "extra")
    return spark.createDataFrame(planned.collect(), planned.schema)


def _taken(sized: DataFrame, planned: DataFrame) -> DataFrame:
    """``sized`` with its source's plan and ``once_more``: how many words are taken beyond the whole repetitions."""
    planned = planned.withColumnRenamed("source", "of")
    once_more = (
        F.when(F.col("draw") < F.col("limit"), F.col("size"))
        .when(F.col("draw") == F.col("limit"), F.floor(F.col("size") * F.col("part")))
        .otherwise(0)
    )
    return sized.join(planned, F.col("source").eqNullSafe(F.col("of"))).withColumn("once_more", once_more)


def mix_counts(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, epochs: float = EPOCHS, seed: int = SEED
) -> DataFrame:
    """How much the mix takes of each document: doc_id, size, source_size, target and taken, in words.

    Null and empty texts have size 0 and nothing is taken of them. A null
    source is a source of its own. The result depends on the rows and the
    seed only, not on their order.
    """
    sized = shared.checkpointed(_sized(docs.select("doc_id", "source", "text"), seed).drop("text"))
    taken = F.col("whole") * F.col("size") + F.col("once_more")
    return _taken(sized, plan(sized, weights, share, epochs)).select(
        "doc_id", "size", "source_size", "target", taken.cast("long").alias("taken")
    )


def mix(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, epochs: float = EPOCHS, seed: int = SEED
) -> DataFrame:
    """The mixed corpus: every document, with all its columns, as often as the mix takes it.

    The one document of each source that is taken in part keeps its first words.
    """
    sized = shared.checkpointed(_sized(docs.select("doc_id", "source", "text"), seed).drop("text"))
    planned = plan(sized, weights, share, epochs)
    whole = _sized(docs.select(F.struct("*").alias("row"), "doc_id", "source", "text"), seed).drop("text")
    copies = F.concat(F.array_repeat(F.col("size"), F.col("whole")), F.array("once_more"))
    first_words = F.array_join(F.slice(F.regexp_extract_all("row.text", F.lit(WORD), F.lit(0)), F.lit(1), F.col("words").cast("int")), " ")
    row = F.when(F.col("words") == F.col("size"), F.col("row")).otherwise(F.col("row").withField("text", first_words))
    return (
        _taken(whole, planned)
        .select("row", "size", F.explode(copies).alias("words"))
        .where("words > 0")
        .select(row.alias("row"))
        .select("row.*")
    )


def run_mix_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of all documents: weights 3, 1, 2, half as large again as the corpus, at most two epochs."""
    return mix_counts(shared.table(spark, tables_dir, "documents"))
