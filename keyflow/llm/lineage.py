"""Keep intermediate results in shared storage, so that a lost executor repeats little work."""

from __future__ import annotations

import gc
import os
import tempfile
import uuid
from urllib.parse import urlparse

import numpy as np
from pyspark.sql import DataFrame


def shared_root(df: DataFrame) -> str:
    """The folder all executors share, as ``spark.checkpoint.dir`` names it.

    A local session without that setting gets a folder of its own.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        folder = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if folder is None and not context.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="keyflow-checkpoints-"))
    return context.getCheckpointDir()


def cut(df: DataFrame) -> DataFrame:
    """Write to a new compressed table in the shared folder and go on from there.

    The table stays for as long as results may be read that come from it; clean
    the folder when a job is over, as with Spark's own checkpoints.
    """
    path = f"{shared_root(df)}/table-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    spark, schema = df.sparkSession, df.schema
    del df
    # Spark frees the shuffle files of finished steps when their plans are collected as garbage
    gc.collect()
    spark.sparkContext._jvm.System.gc()
    return spark.read.schema(schema).parquet(path)


def shared_folder(df: DataFrame, name: str) -> str:
    """A new folder below the session's checkpoint folder, as a path of the executors' file system."""
    root = urlparse(shared_root(df))
    if root.scheme not in ("", "file"):
        raise ValueError(f"arrays need a mounted shared folder, not {root.scheme}:")
    folder = os.path.join(root.path, f"{name}-{uuid.uuid4().hex}")
    os.makedirs(folder)
    return folder


def save(folder: str, name: str, **columns: np.ndarray) -> None:
    """Write arrays so that a task that runs twice leaves whole files."""
    for column, values in columns.items():
        path = os.path.join(folder, f"{name}.{column}.npy")
        part = f"{path}.{uuid.uuid4().hex}"
        with open(part, "wb") as f:
            np.save(f, values)
        os.replace(part, path)
