"""Tables and fitted models that jobs keep between runs, below the shared checkpoint root.

Both belong to a dataset, named by the folder that its tables land in.  Standing tables stay whatever lands there.
Models are kept for each state of the tables they learn from: training jobs use the state at hand, and fit again only
after one of these tables has changed; scoring jobs load the newest model there is.
"""

from __future__ import annotations

import hashlib
import os
import time

from pyspark.sql import DataFrame, SparkSession

from terrasol.session import checkpoint_root, folder_size, path_exists


def _key(text: str) -> str:
    return hashlib.sha1(text.encode()).hexdigest()[:16]


def dataset_root(spark: SparkSession, base: str) -> str:
    """The folder for everything that is kept for one dataset."""
    named = base if "://" in base else os.path.abspath(base)
    return f"{checkpoint_root(spark)}/terrasol/datasets/{_key(named.rstrip('/'))}"


def standing_table(spark: SparkSession, base: str, name: str) -> str:
    """Where a table of a dataset stands that jobs add to."""
    return f"{dataset_root(spark, base)}/tables/{name}"


def _finished(spark: SparkSession, path: str, marker: str) -> list[tuple[int, str]]:
    """Folders in ``path`` that hold ``marker``, each after the time it was written, oldest first."""
    if not path_exists(spark, path):
        return []
    hadoop = spark._jvm.org.apache.hadoop.fs.Path
    files = hadoop(path).getFileSystem(spark._jsc.hadoopConfiguration())
    found = []
    for entry in files.listStatus(hadoop(path)):
        folder = f"{path}/{entry.getPath().getName()}"
        if files.exists(hadoop(f"{folder}/{marker}")):
            found.append((files.getFileStatus(hadoop(f"{folder}/{marker}")).getModificationTime(), folder))
    return sorted(found)


def current_version(spark: SparkSession, table: str) -> DataFrame | None:
    """The last version of a table that was written whole; None before the first.

    A version that a stopped job has left unfinished doesn't count.
    """
    versions = sorted(folder for _, folder in _finished(spark, table, "_SUCCESS"))
    return spark.read.parquet(versions[-1]) if versions else None


def write_version(rows: DataFrame, table: str) -> DataFrame:
    """Write a new version of a table, which readers see once it is whole.  It may depend on the current one."""
    path = f"{table}/version-{time.time_ns():020d}"
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def model_store(spark: SparkSession, base: str, family: str, *tables: str) -> str:
    """Where the models of a family are kept for the present state of the tables they learn from."""
    state = [folder_size(spark, f"{base.rstrip('/')}/{table}.parquet") for table in sorted(tables)]
    return f"{dataset_root(spark, base)}/models/{family}/{_key(repr(state))}"


def newest_store(spark: SparkSession, base: str, family: str, marker: str) -> str | None:
    """The store of a family whose ``marker`` was written last; None if no model is finished."""
    stores = _finished(spark, f"{dataset_root(spark, base)}/models/{family}", marker)
    return stores[-1][1] if stores else None
