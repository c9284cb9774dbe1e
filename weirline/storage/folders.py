"""Basic folder operations for any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API, using Spark's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, for use by other clients. The folder must exist."""
        return self._files.resolvePath(self._location).toString()

    def child(self, name: str) -> "Folder":
        """Return the named subfolder, which need not exist."""
        return Folder(self.spark, f"{self.path}/{name}")

    def staging(self) -> "Folder":
        """Return a unique staging subfolder with a name that Spark's readers ignore."""
        return self.child(f"_staging-{uuid4().hex}")

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._files.isFile(self._location)

    def names(self) -> list[str]:
        """List the entry names visible to Spark's readers. Empty if the folder does not exist."""
        if not self.exists():
            return []
        # Transfer the listing as a single string to avoid several Py4J calls per entry.
        jvm = self.spark._jvm
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._location)
        )
        listing = getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        names = (path.rpartition("/")[2] for path in listing.split("\0"))
        return sorted(
            name for name in names if name and not name.startswith(("_", "."))
        )

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._files.mkdirs(self._location)

    def move_to(self, target: "Folder") -> None:
        """Move this folder with a single rename. Raises if the target exists."""
        if target.exists():
            raise FileExistsError(f"{target.path} already exists")
        if not self._files.rename(self._location, target._location):
            raise OSError(f"{self.path} could not be renamed to {target.path}")
        # If a concurrent writer created the target first, Hadoop has moved this folder inside it.
        if target.child(self._location.getName()).exists():
            raise FileExistsError(f"{target.path} already exists")


class TemporaryFolder(Folder):
    """A uniquely named temporary folder. The library never deletes any other kind of folder."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}")
        self.create()
        self._files.deleteOnExit(self._location)

    def discard(self) -> None:
        """Delete the folder immediately instead of at process exit."""
        self._files.delete(self._location, True)
        self._files.cancelDeleteOnExit(self._location)
