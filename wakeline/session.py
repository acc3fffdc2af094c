"""Session settings the jobs rely on.

All event times are handled as UTC wall clock, so every job pins the session
time zone to UTC before it builds a plan.  Jobs that cut lineage use the
shared folder named by ``spark.checkpoint.dir``; a private folder is only set
up when the session has none (local runs and tests).
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the settings every job needs (UTC session clock, adaptive execution)."""
    for key, value in _SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Give a session setting another value for the jobs that run inside the ``with`` block."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    The cluster names it in ``spark.checkpoint.dir``.  A local session without
    one gets a fresh private folder; on a cluster that is an error.
    """
    sc = _context(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None) or (sc.getCheckpointDir() if sc else None)
    if not configured:
        if sc is None or not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        configured = tempfile.mkdtemp(prefix="wakeline-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if sc is not None and not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return configured


def _context(spark: SparkSession):
    """The SparkContext of a classic session, or None for a remote (Connect) session."""
    try:
        return spark.sparkContext
    except Exception:  # remote sessions have no local context
        return None


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and continue from the stored copy.

    Used where a result feeds several later steps, so it is computed once;
    the stored copy also survives the loss of the executors that computed it.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new folder below the shared checkpoint folder for one job's own files."""
    base = checkpoint_dir(spark)
    # Unique per call so concurrent or repeated runs never share files.
    return os.path.join(base.rstrip("/"), f"{name}-{os.getpid()}-{next(_counter)}-{os.urandom(4).hex()}")


def _count():
    n = 0
    while True:
        n += 1
        yield n


_counter = _count()


_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable on executors for Python UDF work.

    A cluster normally installs the package on every node; when the executors
    cannot import it yet, the package is zipped once per application and
    shipped with ``addPyFile``.
    """
    sc = _context(spark)
    app = sc.applicationId if sc is not None else spark.conf.get("spark.app.id", "remote")
    if app in _SHIPPED:
        return
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(package_dir)
    out = os.path.join(tempfile.mkdtemp(prefix="wakeline-lib-"), f"wakeline-{os.urandom(4).hex()}.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    if sc is not None:
        sc.addPyFile(out)
    else:
        spark.addArtifacts(out, pyfile=True)
    _SHIPPED.add(app)
