"""File utilities for any file system that Spark supports."""

from collections.abc import Callable
from contextlib import AbstractContextManager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ringledger.session import default_settings

# Writer option that controls whether an empty _SUCCESS file is added to a completed output directory.
SUCCESS_MARKER = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

# Output directories registered by this application, tracked so that cleanup never deletes unrelated paths.
_created_paths: set[str] = set()


class FileSystem:
    """Wrapper around the Hadoop FileSystem API using the session's configuration. Paths may use any URI scheme."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._gateway = spark.sparkContext._gateway
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def _locate(self, path: str):
        hadoop_path = self._hadoop.Path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def mounted_path(self, path: str) -> str | None:
        """Return the local file system path, or None if the path is on HDFS or an object store."""
        fs, hadoop_path = self._locate(path)
        uri = fs.makeQualified(hadoop_path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def names(self, directory: str) -> list[str]:
        """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
        fs, hadoop_path = self._locate(directory)
        if not fs.exists(hadoop_path):
            return []
        paths = self._hadoop.FileUtil.stat2Paths(fs.listStatus(hadoop_path))
        # Concatenate the paths in the JVM to fetch them in one Py4J call instead of two per entry.
        joined_paths = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        names = (path.rpartition("/")[2] for path in joined_paths.splitlines())
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self, path: str) -> str:
        """Read a small text file into memory."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a small text file atomically by renaming a hidden temporary file. Fail if ``path`` exists."""
        fs, hadoop_path = self._locate(path)
        temp_path = self._hadoop.Path(hadoop_path.getParent(), f".draft-{uuid4().hex}")
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
            fs.delete(temp_path, False)
            raise FileExistsError(path)

    def copy(self, source: str, target: str) -> None:
        """Copy a small file from ``source`` to ``target``."""
        source_fs, source_path = self._locate(source)
        target_fs, target_path = self._locate(target)
        self._hadoop.FileUtil.copy(
            source_fs, source_path, target_fs, target_path, False, self._settings
        )

    def put_in_place(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, overwriting any existing file. No data is copied."""
        fs, target_path = self._locate(target)
        rename_options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
        rename_options[0] = self._hadoop.Options.Rename.OVERWRITE
        file_context = self._hadoop.FileContext.getFileContext(
            fs.getUri(), self._settings
        )
        file_context.rename(self._hadoop.Path(source), target_path, rename_options)

    def new_folder_path(self, parent: str, prefix: str) -> str:
        """Return a unique directory path, registered so that ``remove_if_made_here`` can delete it."""
        path = f"{parent}/{prefix}{uuid4().hex[:12]}"
        _created_paths.add(path)
        return path

    def remove_if_made_here(self, path: str) -> bool:
        """Delete ``path`` if ``new_folder_path`` registered it or its parent. Return whether it was deleted."""
        if path not in _created_paths and path.rpartition("/")[0] not in _created_paths:
            return False
        fs, hadoop_path = self._locate(path)
        _created_paths.discard(path)
        return fs.delete(hadoop_path, True)

    def make_temporary_folder(self, parent: str) -> tuple[str, Callable[[], None]]:
        """Create a unique directory that is deleted on exit. Return its path and a callback to delete it early."""
        temp_dir = f"{parent}/ringledger-{uuid4().hex}"
        fs, hadoop_path = self._locate(temp_dir)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)

        def cleanup() -> None:
            fs.cancelDeleteOnExit(hadoop_path)
            fs.delete(hadoop_path, True)

        return temp_dir, cleanup


def listed_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file that Spark listed for ``df``. The paths stay in the JVM."""
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    input_files = jvm.scala.Predef.genericWrapArray(df._jdf.inputFiles())
    uri_rdd = spark.sparkContext._jsc.parallelize(
        jvm.scala.jdk.CollectionConverters.SeqHasAsJava(input_files).asJava()
    )
    uri_dataset = spark._jsparkSession.createDataset(
        uri_rdd.rdd(), jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(uri_dataset.toDF(), spark).toDF("uri")


def batched_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit partition discovery to one task per core instead of Spark's default of one per directory."""
    parallelism = spark.sparkContext.defaultParallelism
    return default_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    )
