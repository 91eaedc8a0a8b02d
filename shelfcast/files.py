"""File utilities built on the Hadoop FileSystem API, so they support any path Spark does."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Spark's default size estimate for a source without statistics.
_UNKNOWN_SIZE = 2**63 - 1


def count_input_files(df: DataFrame) -> int:
    """Count a DataFrame's input files. Avoids `DataFrame.inputFiles`, which fetches every path from the JVM."""
    return len(df._jdf.inputFiles())


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the `path` of each input file, including empty files, without fetching the paths from the JVM."""
    spark = df.sparkSession
    paths = spark._jvm.scala.Predef.genericWrapArray(df._jdf.inputFiles()).toSeq()
    paths_ds = spark._jsparkSession.createDataset(
        paths, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(paths_ds.toDF(), spark).toDF("path")


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of a DataFrame's sources from plan statistics, skipping sources of unknown size."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = [
        int(str(leaves.apply(i).computeStats().sizeInBytes()))
        for i in range(leaves.size())
    ]
    return sum(size for size in sizes if size < _UNKNOWN_SIZE)


class Folder:
    """A folder on the local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._spark = spark
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        return self._files.exists(self._entry(name))

    def names(self, pattern: str) -> list[str]:
        return [status.getPath().getName() for status in self._glob(pattern)]

    def paths(self, pattern: str) -> list[str]:
        """Return the URIs of matching files, excluding directories."""
        return [
            status.getPath().toUri().toString()
            for status in self._glob(pattern)
            if status.isFile()
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching name in sort order, without fetching the others from the JVM."""
        matches = self._glob(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def size_of(self, name: str) -> int:
        return self._files.getContentSummary(self._entry(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a text file, failing if it already exists."""
        temp_path = self._draft(text)
        if self.has(name) or not self._files.rename(temp_path, self._entry(name)):
            raise FileExistsError(self / name)

    def update_text(self, name: str, text: str) -> None:
        """Atomically create or overwrite a text file, so readers never see a partial write."""
        temp_path = self._draft(text)
        if not self._files.rename(temp_path, self._entry(name)):
            hadoop = self._spark._jvm.org.apache.hadoop.fs
            context = hadoop.FileContext.getFileContext(
                self._files.getUri(), self._files.getConf()
            )
            options = self._spark.sparkContext._gateway.new_array(
                hadoop.Options.Rename, 1
            )
            options[0] = hadoop.Options.Rename.OVERWRITE
            context.rename(temp_path, self._entry(name), options)

    def _draft(self, text: str):
        temp_path = self._entry(f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        return temp_path

    def _entry(self, name: str):
        return self._hadoop_path(self / name)

    def _glob(self, pattern: str):
        return self._files.globStatus(self._entry(pattern)) or []


class TemporaryFolder(Folder):
    """A new, uniquely named subfolder of `parent`, deleted when the Spark application exits if not removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")
        self._made = self._hadoop_path(self.path)
        self._files.mkdirs(self._made)
        self._files.deleteOnExit(self._made)

    def remove(self) -> None:
        self._files.cancelDeleteOnExit(self._made)
        self._files.delete(self._made, True)

    def keep(self) -> None:
        """Prevent the folder from being deleted when the application exits."""
        self._files.cancelDeleteOnExit(self._made)
