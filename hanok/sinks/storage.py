"""Where jobs keep the tables they store.

Jobs write under the shared folder that the cluster names in
``spark.checkpoint.dir``, so every executor can reach the files and a lost
executor never takes stored output with it.  Each run takes a fresh
sub-folder, so one run never touches the output of another.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared folder for checkpoints and stored tables.

    It is read from ``spark.checkpoint.dir``.  Only a local-mode session with
    no such setting gets a fresh private folder (as in tests); on a cluster a
    missing setting is an error, because a machine-local folder would not
    survive the loss of that machine.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if path:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(str(path))
        return str(path).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder that every executor can reach")
    path = tempfile.mkdtemp(prefix="hanok-")
    sc.setCheckpointDir(path)
    return str(sc.getCheckpointDir()).rstrip("/")


_made: set[str] = set()


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``, under the shared folder."""
    path = f"{shared_dir(spark)}/hanok/{job}/{uuid.uuid4().hex}"
    _made.add(path)
    return path


def remove_run_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``run_dir`` named in this process, once nothing reads it any more."""
    _made.remove(path)
    folder, store = _folder(spark, path)
    store.delete(folder, True)


def _folder(spark: SparkSession, path: str):
    """A path on whatever storage it names, with that storage's file system."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark._jsc.hadoopConfiguration())


def claim(spark: SparkSession, path: str) -> None:
    """Remember a folder as made by this process, unless it is there already."""
    folder, store = _folder(spark, path)
    if not store.exists(folder):
        _made.add(path)


def remove_if_made(spark: SparkSession, path: str) -> None:
    """Delete a folder that this process made; leave any other alone."""
    if path in _made:
        remove_run_dir(spark, path)


def finished_folders(spark: SparkSession, prefix: str) -> list[int]:
    """The numbers that follow ``prefix`` in the names of folders whose write has finished."""
    pattern, store = _folder(spark, f"{prefix}*/_SUCCESS")
    names = [found.getPath().getParent().getName() for found in store.globStatus(pattern) or []]
    return sorted(int(name.rpartition("=")[2]) for name in names)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    A reliable checkpoint survives the loss of an executor, unlike a local one.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
