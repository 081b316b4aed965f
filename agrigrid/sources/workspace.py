"""Where jobs keep the tables they write.

Jobs write only below a shared root that the cluster names: the session
setting ``agrigrid.output.dir`` if present, else an ``agrigrid`` folder inside
``spark.checkpoint.dir`` (or the context's checkpoint folder).  These are
shared, durable locations on a cluster, so written tables survive lost
executors and cut long lineages.  Only a local session may name neither; it
uses its ``spark.sql.warehouse.dir``.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "agrigrid.output.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared folder for job tables."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError(f"{OUTPUT_DIR_KEY} or spark.checkpoint.dir must name a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_DIR_KEY, None)
    if root:
        return root.rstrip("/")
    return f"{checkpoint_root(spark)}/agrigrid"


def dataset_tag(source: str) -> str:
    """A short, stable folder name for the input a job ran on."""
    stem = re.sub(r"[^A-Za-z0-9._-]+", "_", source.rstrip("/").split("/")[-1])[:40]
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:10]
    return f"{stem}-{digest}"


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """Folder for the tables of ``job`` run on input ``source``."""
    return f"{output_root(spark)}/{job}/{dataset_tag(source)}"
