"""Utilities for folders and job scratch space on the cluster's shared file system."""

import posixpath
import tempfile
import uuid
from dataclasses import dataclass
from functools import cache
from itertools import accumulate
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

# Folders created by this process. Only these are ever deleted.
_created_in_this_run: set[str] = set()


@cache
def _java_class(jvm, name: str):
    return getattr(jvm, name)


@dataclass(frozen=True)
class Folder:
    """A path on any file system that Spark can access."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def parent(self) -> "Folder":
        return Folder(self.spark, posixpath.dirname(self.path.rstrip("/")))

    def _locate(self):
        path = _java_class(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    @property
    def uri(self) -> str:
        """The fully qualified URI, for libraries that don't know Spark's default file system."""
        fs, path = self._locate()
        return fs.makeQualified(path).toUri().toASCIIString()

    def exists(self) -> bool:
        fs, path = self._locate()
        return fs.exists(path)

    def is_file(self) -> bool:
        fs, path = self._locate()
        return fs.isFile(path)

    def create(self) -> None:
        fs, path = self._locate()
        fs.mkdirs(path)

    def children(self, prefix: str) -> list[str]:
        """Return the sorted child names that start with ``prefix``, or an empty list if the folder is missing."""
        fs, path = self._locate()
        if not fs.exists(path):
            return []
        # Fetch all paths in one Py4J call as "{<folder>/a,<folder>/b}" to avoid several calls per FileStatus.
        paths = _java_class(
            self.spark._jvm, "org.apache.hadoop.fs.FileUtil"
        ).stat2Paths(fs.listStatus(path))
        listing = _java_class(
            self.spark._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)
        names = (
            f",{listing[1:-1]}".split(
                f",{paths[0].getParent().toString().rstrip('/')}/"
            )[1:]
            if paths
            else []
        )
        return sorted(name for name in names if name.startswith(prefix))

    def file_sizes(self) -> list[int]:
        """Return the size in bytes of each data file in this folder."""
        fs, path = self._locate()
        return [
            status.getLen()
            for status in fs.listStatus(path)
            if status.getPath().getName()[0] not in "._"
        ]

    def modified_at(self) -> float:
        """Return this folder's modification time in seconds since the Unix epoch."""
        fs, path = self._locate()
        return fs.getFileStatus(path).getModificationTime() / 1000

    def staging(self) -> "Folder":
        """Return a new hidden staging path in this folder. This run owns the data written there, even after a move."""
        staging_dir = self / f"_staging/{uuid.uuid4().hex}"
        _created_in_this_run.add(staging_dir.path)
        return staging_dir

    def move_to(self, target: "Folder") -> None:
        """Rename this folder to ``target``, which must not exist."""
        fs, path = self._locate()
        _, destination = target._locate()
        fs.mkdirs(destination.getParent())
        if fs.exists(destination) or not fs.rename(path, destination):
            raise OSError(f"could not move {self.path} to {target.path}")
        if any(
            ancestor in _created_in_this_run
            for ancestor in accumulate(self.path.split("/"), "{}/{}".format)
        ):
            _created_in_this_run.add(target.path)
            _created_in_this_run.discard(self.path)

    def remove_if_own(self) -> bool:
        """Delete this folder and return True if this run created it through ``staging``; otherwise return False."""
        if self.path not in _created_in_this_run:
            return False
        fs, path = self._locate()
        fs.delete(path, True)
        _created_in_this_run.discard(self.path)
        return True


@dataclass(frozen=True)
class Marker:
    """A short string persisted as the name of an empty folder, so that a rename updates it atomically."""

    folder: Folder

    def get(self) -> str | None:
        names = self.folder.children("is=")
        return unquote(names[0].removeprefix("is=")) if names else None

    def set(self, value: str) -> None:
        existing_names = self.folder.children("is=")
        new_name = f"is={quote(value, safe='')}"
        if not existing_names:
            (self.folder / new_name).create()
        elif existing_names[0] != new_name:
            (self.folder / existing_names[0]).move_to(self.folder / new_name)


def get_shared_folder(spark: SparkSession) -> Folder:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without that setting."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="millrace-"))
    return Folder(spark, configured_dir or sc.getCheckpointDir())


def get_workspace(spark: SparkSession, out_dir: str | None) -> Folder:
    """Return the folder for a job's tables and checkpoints: ``out_dir``, or a new subfolder of the shared folder."""
    return (
        Folder(spark, out_dir)
        if out_dir
        else get_shared_folder(spark) / f"millrace-{uuid.uuid4().hex}"
    )
