"""Where jobs that write tables put them.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir`` (the
same folder reliable checkpoints use), never under a machine-local path. Only a local
session without that setting gets a fresh temporary folder, which is then registered as
its checkpoint directory.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


# Temporary roots made for local sessions without a configured folder, per application.
_LOCAL_ROOTS: dict[str, str] = {}


def _context(spark: SparkSession):
    try:
        return spark.sparkContext
    except Exception:
        return None


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job output, also made the context's checkpoint folder.

    Taken from ``spark.checkpoint.dir``; without it, from the checkpoint folder already
    set on the context. A local session with neither gets a fresh temporary folder.
    Reliable ``DataFrame.checkpoint()`` calls then write under the same root.
    """
    sc = _context(spark)
    app = sc.applicationId if sc is not None else ""
    root = spark.conf.get("spark.checkpoint.dir", None) or _LOCAL_ROOTS.get(app)
    current = sc.getCheckpointDir() if sc is not None else None
    if not root and current:
        root = current
    if not root:
        master = sc.master if sc is not None else ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="starkpi-")
        _LOCAL_ROOTS[app] = root
    root = root.rstrip("/")
    if sc is not None and not current:
        sc.setCheckpointDir(f"{root}/checkpoints")
    return root


def slug(text: str) -> str:
    """A folder-safe name for an input path or label."""
    return re.sub(r"[^A-Za-z0-9_.-]+", "_", text).strip("_") or "root"


# Version of the on-disk layout of job folders (tables, commit logs, streaming state).
# A change of layout takes a new number, so state written in an older layout is never
# read back as if it were current.
LAYOUT = "layout=3"


def job_dir(spark: SparkSession, job: str, source: str | None = None) -> str:
    """A stable folder for a job's output, one per job and input location."""
    parts = [shared_root(spark), "starkpi", LAYOUT, slug(job)]
    if source is not None:
        parts.append(slug(source))
    return "/".join(parts)


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job."""
    return "/".join([shared_root(spark), "starkpi", LAYOUT, slug(job), uuid.uuid4().hex])


def read_if_written(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` returns, or None if nothing was written there yet; other errors are raised."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None
