"""File utilities for any Hadoop-compatible file system."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_replace, replace, url_decode

# Opening a file takes about as long as parsing this many bytes of it.
_OPEN_COST_BYTES = 32 << 10


class Folder:
    """A directory on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _at(self, name: str):
        return self._hadoop_path(self / name)

    def has(self, pattern: str) -> bool:
        """Return whether any file or directory matches a name or glob pattern."""
        return bool(self._fs.globStatus(self._at(pattern)))

    def all_matches(self, pattern: str) -> list[str]:
        """Return the full paths that match a glob pattern."""
        statuses = self._fs.globStatus(self._at(pattern)) or ()
        return [status.getPath().toString() for status in statuses]

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str, *, via: str) -> None:
        """Create a file atomically by writing to the temporary name ``via`` and renaming it."""
        stream = self._fs.create(self._at(via), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(self._at(name)) or not self._fs.rename(
            self._at(via), self._at(name)
        ):
            raise FileExistsError(self / name)

    def claim(self, name: str) -> "OwnFolder":
        """Create a new subdirectory. Only directories created this way can be removed."""
        if self._fs.exists(self._at(name)):
            raise FileExistsError(self / name)
        self._fs.mkdirs(self._at(name))
        return OwnFolder(self / name, self._fs, self._at(name))


class OwnFolder:
    """A directory that this run created and can therefore safely delete."""

    def __init__(self, path: str, file_system, hadoop_path):
        self.path = path
        self._fs = file_system
        self._location = hadoop_path

    def remove(self) -> None:
        self._fs.delete(self._location, True)
        self._fs.cancelDeleteOnExit(self._location)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._location)


def matches_any_file(spark: SparkSession, path: str) -> bool:
    """Return whether a path or glob pattern matches at least one file or directory."""
    return Folder(spark, path).has("")


def read_file_contents(spark: SparkSession, patterns: Sequence[str]) -> DataFrame:
    """Read the ``path`` and ``content`` of every non-empty file, balancing partitions by size.

    By default Spark adds a 4 MB open cost to each file, so small files are effectively packed by
    count, with the largest in the same partition. This scan uses a separate session with a lower
    open cost, which leaves the caller's configuration and other scans unaffected.
    """
    scan_session = spark.newSession()
    for conf_key, conf_value in (
        spark.conf.getAll.items() - scan_session.conf.getAll.items()
    ):
        scan_session.conf.set(conf_key, conf_value)
    scan_session.conf.set("spark.sql.files.openCostInBytes", _OPEN_COST_BYTES)
    files_df = scan_session.read.load(list(patterns), "binaryFile").select(
        "path", "content"
    )
    # A union inherits its left input's session, so this binds the result to the caller's session.
    return spark.sql("SELECT '' AS path, binary('') AS content LIMIT 0").union(files_df)


def list_file_paths(spark: SparkSession, patterns: Sequence[str]) -> DataFrame:
    """Recursively list the ``path`` of every file under the paths or globs, including empty files.

    The paths come from Spark's own file listing and never pass through Python. No file is opened.
    """
    jvm = spark._jvm
    files_df = spark.read.load(list(patterns), "binaryFile", recursiveFileLookup=True)
    string_encoder = getattr(jvm, "org.apache.spark.sql.Encoders").STRING()
    input_files = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        files_df._jdf.inputFiles()
    )
    sc = spark._jsc.sc()
    uris_rdd = sc.parallelize(
        input_files, sc.defaultParallelism(), string_encoder.clsTag()
    )
    uris_df = DataFrame(
        spark._jsparkSession.createDataset(uris_rdd, string_encoder).toDF(), spark
    )
    # Match the paths a scan reports: no percent-encoding and no slashes for an empty URI authority.
    decoded_uri = url_decode(replace("value", lit("+"), lit("%2B")))
    return uris_df.select(
        regexp_replace(decoded_uri, r"\A([^:/]+):///", "$1:/").alias("path")
    )
