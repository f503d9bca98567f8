"""File operations built on the Hadoop FileSystem API, so they work with any path Spark can read."""

from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. It may not exist yet; names are relative to its root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def qualified(self, name: str) -> str:
        """Return the fully qualified URI, since the catalog resolves relative paths against its warehouse directory."""
        return self._fs.makeQualified(self._at(name)).toString()

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def is_file(self, name: str) -> bool:
        return self._fs.isFile(self._at(name))

    def names(self, name: str = "") -> list[str]:
        """List the direct children of the root or subdirectory ``name``, sorted, excluding Spark's hidden files."""
        if not self.exists(name):
            return []
        entries = (
            status.getPath().getName() for status in self._fs.listStatus(self._at(name))
        )
        return sorted(entry for entry in entries if not entry.startswith(("_", ".")))

    def size_and_time(self, name: str) -> tuple[int, int]:
        """Return the total size in bytes and the modification time of a file or directory."""
        path = self._at(name)
        return (
            self._fs.getContentSummary(path).getLength(),
            self._fs.getFileStatus(path).getModificationTime(),
        )

    def opened(self, name: str) -> closing:
        """Open a file and return a context manager for its Hadoop input stream."""
        return closing(self._fs.open(self._at(name)))

    def created(self, name: str) -> closing:
        """Create or overwrite a file and return a context manager for its Hadoop output stream."""
        return closing(self._fs.create(self._at(name)))

    def read_text(self, name: str) -> str:
        with self.opened(name) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        with self.created(name) as stream:
            stream.write(text.encode())

    def make_folder(self, name: str) -> None:
        self._fs.mkdirs(self._at(name))

    def rename(self, src: str, dst: str) -> None:
        """Rename a file or directory. Raise ``FileExistsError`` instead of overwriting an existing destination."""
        if self.exists(dst):
            raise FileExistsError(self.path(dst))
        if not self._fs.rename(self._at(src), self._at(dst)):
            raise OSError(f"Could not rename {self.path(src)} to {self.path(dst)}.")

    def _at(self, name: str):
        return self._hadoop_path(self.path(name))
