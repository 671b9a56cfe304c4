"""Landing directories used as streaming file sources."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dustline.sources import files
from dustline.sources.workspace import Workspace


def read_landing(
    spark: SparkSession, landing_dir: str, schema: StructType, **options: str
) -> DataFrame:
    """Stream Parquet files from ``landing_dir`` and its subdirectories."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup="true", **options
    )
    return reader.parquet(str(landing_dir))


class LandingZone:
    """A landing directory populated by the current run to backfill a stream from a table."""

    def __init__(self, workspace: Workspace, schema: StructType):
        self._spark = workspace.spark
        self._schema = schema
        root = workspace.path(f"landing-{uuid.uuid4().hex}")
        self._drafts, self.location, self.consumed = (
            files.join(root, name) for name in ("drafts", "delivered", "consumed")
        )
        filesystem, path = files.hadoop_path(self._spark, self.location)
        filesystem.mkdirs(path)

    def deliver(self, df: DataFrame) -> None:
        """Publish ``df`` atomically so that no micro-batch sees a partial write."""
        name = uuid.uuid4().hex
        staging_path = files.join(self._drafts, name)
        df.select(*self._schema.names).write.parquet(staging_path)
        filesystem, source = files.hadoop_path(self._spark, staging_path)
        _, target = files.hadoop_path(self._spark, files.join(self.location, name))
        if not filesystem.rename(source, target):
            raise OSError(f"could not deliver {staging_path}")

    def stream(self, retire: bool = False) -> DataFrame:
        """Return a streaming DataFrame over the landing directory.

        With ``retire``, Spark archives processed files under ``consumed``, which speeds up the
        file listing before each micro-batch.
        """
        options = (
            {"cleanSource": "archive", "sourceArchiveDir": self.consumed}
            if retire
            else {}
        )
        return read_landing(self._spark, self.location, self._schema, **options)
