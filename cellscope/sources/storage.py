"""Shared storage locations for intermediate tables and streaming checkpoints.

Jobs cut long lineage and keep streaming state in the shared folder that the
cluster names in ``spark.checkpoint.dir``. On a cluster, a session without
one is an error, so no job silently writes to a machine-local temporary
directory; only a ``local[...]`` session gets a fresh folder of its own.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


JOBS_TOGETHER = 4  # few, since the driver holds what each of them writes


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared storage to name; its own
        # temporary folder is the shared folder.
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cellscope-checkpoints-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; cellscope needs a shared folder "
            "for intermediate tables and streaming checkpoints"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder name below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/cellscope-{name}-{uuid.uuid4().hex[:12]}"


def read_if_there(spark: SparkSession, path: str, schema: str | StructType | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if there is nothing yet. Any other
    read error is raised: taking it for a missing table would repeat its rows."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def write_once(df: DataFrame, path: str) -> None:
    """Write ``df`` to ``path`` unless a table is there. An attempt that failed left no
    visible files, so its folder is used again."""
    there = read_if_there(df.sparkSession, path, df.schema)
    if there is None or there.isEmpty():
        df.write.mode("append").parquet(path)


def run_together(spark: SparkSession, job: Callable[[str], None], names: Iterable[str]) -> None:
    """Call ``job``, which runs Spark jobs, with each name, some at a time. All are run, and then
    the first error is raised."""
    with ThreadPoolExecutor(JOBS_TOGETHER) as pool:
        # Each thread needs a copy of its own of this thread's job properties.
        calls = [pool.submit(inheritable_thread_target(spark)(job), name) for name in names]
    for call in calls:
        call.result()


def finished_stage(spark: SparkSession, output: str, stage: str, build: Callable[[str], DataFrame]) -> DataFrame:
    """The table of one stage of a job, built only if no earlier call finished it.

    ``build`` gets a folder below ``output`` that is the same in every attempt, for what it
    wants to continue from. Its result is written to a fresh folder, and then a record
    of that folder is committed, so a stage counts as finished only when its table is whole."""
    record = f"{output}/finished/{stage}"
    done = read_if_there(spark, record, "path string")
    row = done.first() if done is not None else None
    if row is None:
        path = f"{output}/{stage}/table-{uuid.uuid4().hex[:12]}"
        build(f"{output}/{stage}/work").write.parquet(path)
        spark.createDataFrame([(path,)], "path string").coalesce(1).write.mode("append").parquet(record)
    else:
        path = row["path"]
    return spark.read.parquet(path)


def pin(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a plan holds a nondeterministic column (partition ids, row
    positions) that two branches must see identically, and where a lost
    executor must not recompute a different layout.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make ``cellscope`` importable in Python workers (once per SparkContext).

    Jobs that run NumPy code inside ``mapInArrow`` need the package on every
    executor. The package is zipped and added with ``addPyFile``; the archive
    goes to the shared checkpoint folder when that is a local or ``file:``
    path, else to a driver-side file that Spark serves to executors."""
    import importlib.util
    import io
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    if importlib.util.find_spec("cellscope") is None:
        return
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, names in os.walk(pkg_dir):
            for name in names:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    root = checkpoint_root(spark)
    local_root = root[len("file:"):] if root.startswith("file:") else root
    if "://" in local_root or not os.path.isdir(local_root):
        local_root = tempfile.mkdtemp(prefix="cellscope-lib-")
    target = os.path.join(local_root, f"cellscope-lib-{uuid.uuid4().hex[:12]}.zip")
    with open(target, "wb") as fh:
        fh.write(buf.getvalue())
    sc.addPyFile(target)
    _SHIPPED.add(key)
