"""Session settings the jobs rely on, and lineage cuts into shared storage."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Settings for the geocoding jobs; the cluster's own values win where set.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Uses the folder already set on the SparkContext, else the cluster's
    ``spark.checkpoint.dir`` setting. When neither is set, a local session
    falls back to a folder inside the SQL warehouse; on a cluster that folder
    may be the driver's own disk, so there a missing setting is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = posixpath.join(spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


class Workspace:
    """One folder of intermediate tables under the shared checkpoint folder.

    The folder's name is new for each workspace, so concurrent jobs never
    share one, and only folders made here are ever deleted.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = posixpath.join(checkpoint_dir(spark), "geoframe-{}".format(uuid.uuid4().hex))
        self.active = False
        self._count = 0
        _OPEN.append(self)

    def write(self, df: DataFrame, name: str = "table") -> DataFrame:
        """Write ``df`` as Parquet and read it back.

        Cuts the lineage: a lost executor re-reads the written copy instead of
        replaying the upstream plan, and later plans stay small.
        """
        self._count += 1
        path = posixpath.join(self.root, "{}-{}".format(name, self._count))
        df.write.parquet(path)
        back = self.spark.read.schema(df.schema).parquet(path)
        back.workspace_path = path
        return back

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables of this workspace that nothing will read again."""
        for table in tables:
            self._delete(table.workspace_path)

    def release(self) -> None:
        """Delete the whole folder; DataFrames that read it stop working."""
        self._delete(self.root)
        if self in _OPEN:
            _OPEN.remove(self)

    def _delete(self, path: str) -> None:
        target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)


_OPEN: list[Workspace] = []
_ACTIVE: ContextVar[Workspace | None] = ContextVar("active workspace", default=None)  # each thread has its own


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Intermediate tables made inside the block go to one folder, deleted at its end.

    Holds for the calling thread alone, so jobs in several threads of a session
    don't touch each other's tables.
    """
    own = Workspace(spark)
    own.active = True
    outer = _ACTIVE.set(own)
    try:
        yield own
    finally:
        _ACTIVE.reset(outer)
        own.release()


def release_intermediate(spark: SparkSession) -> None:
    """Delete the intermediate tables this process has made for ``spark``, except those of running jobs.

    Lazy queries read their intermediate tables when their result is used;
    call this once the results are written.
    """
    for own in [w for w in _OPEN if w.spark is spark and not w.active]:
        own.release()


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` to the active workspace, or a new one, and read it back."""
    return (_ACTIVE.get() or Workspace(df.sparkSession)).write(df, name)


def shuffled(table: DataFrame) -> DataFrame:
    """``table`` for a join in which neither side is sent to the driver and copied to every task.

    Spark judges a table by the size of its compressed files and broadcasts it
    when they are small. Address and street tables compress well and grow when
    they are exploded, so what is then held in memory can be a hundred times as
    large. Use it for tables that grow with the addresses or the streets.
    """
    return table.hint("merge")


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the recommended options that the session does not set yet."""
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
