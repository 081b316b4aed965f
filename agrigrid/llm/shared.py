"""What the corpus operators share: checkpoints, table access and batches of text."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters that one vectorised step works on; bounds the memory of a Python worker.
CHUNK_CHARS = 1 << 20


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def checkpoint_folder(spark: SparkSession) -> str:
    """The shared folder of ``spark.checkpoint.dir``.

    Only a local session may go without the setting; it gets a temporary
    folder. On a cluster such a folder would be invisible to the executors.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder is None:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError("spark.checkpoint.dir must name a folder that the driver and all executors share")
        folder = tempfile.mkdtemp(prefix="checkpoints-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def checkpointed(df: DataFrame) -> DataFrame:
    """``df``, computed once and kept in the shared checkpoint folder."""
    spark = df.sparkSession
    folder = checkpoint_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """``df``, computed once and kept as a new table in the shared checkpoint folder; smaller than a checkpoint."""
    folder = f"{checkpoint_folder(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, most_hot: int = 1000) -> DataFrame:
    """Give each of ``rows`` the columns of its group; ``groups`` has one row per ``key`` and counts its rows in ``size``.

    A group with over 1 / ``most_hot`` of all rows would burden one task of a
    shuffle. There are fewer than ``most_hot`` of them at any input size, so
    they are broadcast, and only the rows of the other groups are shuffled.
    Keys are never null.
    """
    limit = groups.agg(F.sum(size).alias("rows")).select(F.col("rows") / most_hot).scalar()
    hot = F.col(size) > limit
    own = groups.withColumnRenamed(key, "__key")
    marked = rows.join(F.broadcast(own.where(hot)), F.col(key) == F.col("__key"), "left")
    found = F.col("__key").isNotNull()
    rest = marked.where(~found).select(*rows.columns).join(groups.where(~hot), key)
    return marked.where(found).drop("__key").unionByName(rest)


def fold(key: Column, folds: int) -> Column:
    """A stable fold number from 0 to ``folds - 1``; rows without a key are in fold -1."""
    return F.coalesce(F.crc32(key.cast("string")) % folds, F.lit(-1))


def chunks(texts: Iterable[str | None], limit: int = CHUNK_CHARS) -> Iterator[list[str]]:
    """Consecutive texts in lists of about ``limit`` characters; null counts as empty.

    A text longer than the limit gets a list of its own and is never cut.
    """
    held: list[str] = []
    size = 0
    for text in texts:
        text = text or ""
        if held and size + len(text) > limit:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


def code_units(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """UTF-16 code units of all texts one after another, and where each text begins and the last one ends."""
    parts = [text.encode("utf-16-le", "surrogatepass") for text in texts]
    bounds = np.zeros(len(parts) + 1, np.int64)
    np.cumsum([len(part) // 2 for part in parts], out=bounds[1:])
    return np.frombuffer(b"".join(parts), np.uint16), bounds


def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set within each text."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]
