"""Scratch directories on shared storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from dustline.session import is_local
from dustline.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_opened_workspaces: ContextVar[list["Workspace"] | None] = ContextVar(
    "opened_workspaces", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """The folder that the session names in ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="dustline-"))
    return sc.getCheckpointDir()


class Workspace:
    """A uniquely named scratch directory under ``below`` (by default, the shared directory).

    A workspace cannot point at existing data, so it only contains files from the current run.
    For that reason, it is the only place where the library deletes files. When used as a context
    manager, it is deleted on exit.
    """

    def __init__(self, spark: SparkSession, purpose: str, below: str | None = None):
        self.spark = spark
        self.name = f"dustline-{purpose}-{uuid.uuid4().hex}"
        self._root = files.join(below or shared_folder(spark), self.name)
        if below is None and (workspaces := _opened_workspaces.get()) is not None:
            workspaces.append(self)

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.discard()

    def path(self, *parts: str) -> str:
        """Return a path inside the workspace."""
        if any(".." in part.split("/") for part in parts):
            raise ValueError(f"{parts} would lie outside the workspace")
        return files.join(self._root, *parts)

    def discard(self, *parts: str) -> None:
        """Delete a subdirectory, or the entire workspace if no path is given."""
        filesystem, path = files.hadoop_path(self.spark, self.path(*parts))
        filesystem.delete(path, True)

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to the workspace as Parquet and return a DataFrame backed by those files."""
        location = self.path(uuid.uuid4().hex)
        df.write.parquet(location)
        return self.spark.read.schema(df.schema).parquet(location)


@contextmanager
def released_afterwards() -> Iterator[None]:
    """Track workspaces created in the shared directory within the block and delete them on exit.

    An operator's result may read lazily from its workspaces, so write or collect the result
    inside the block.
    """
    workspaces: list[Workspace] = []
    token = _opened_workspaces.set(workspaces)
    try:
        yield
    finally:
        _opened_workspaces.reset(token)
        for workspace in workspaces:
            workspace.discard()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and persist it as a table on shared storage.

    This truncates the lineage and gives the planner the actual size: a join broadcasts the result
    if it is under ``spark.sql.autoBroadcastJoinThreshold`` and shuffles it otherwise. The table is
    retained until an enclosing ``released_afterwards`` block exits.
    """
    return Workspace(df.sparkSession, "step").store(df)
