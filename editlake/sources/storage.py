"""Directory operations using the Hadoop FileSystem API, which supports any URI that Spark can read."""

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SUCCESS = "_SUCCESS"


def join_path(folder: str, *names: str) -> str:
    """Append the path components ``names`` to ``folder``."""
    return "/".join([folder.rstrip("/"), *names])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists. Permission and connection errors are raised, not treated as a missing path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def has_success_marker(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has a ``_SUCCESS`` marker, which Spark creates as the last step of a write."""
    return exists(spark, join_path(folder, _SUCCESS))


def create_dir(spark: SparkSession, path: str) -> None:
    """Create the directory ``path`` and its parents, unless the path already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path) and not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create the folder {path}")


def create_unique_dir(
    spark: SparkSession, parent: str, label: str, *, temporary: bool
) -> str:
    """Create a uniquely named directory in ``parent``. If ``temporary``, it is deleted when the application exits."""
    path = join_path(parent, f"{label}-{uuid.uuid4().hex}")
    create_dir(spark, path)
    if temporary:
        fs, hadoop_path = _get_fs_and_path(spark, path)
        fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def working_folder(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Yield a temporary directory in ``parent`` and delete it when the context exits."""
    path = create_unique_dir(spark, parent, label, temporary=False)
    try:
        yield path
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, path)
        fs.delete(hadoop_path, True)


def names(spark: SparkSession, folder: str) -> list[str]:
    """List the file and directory names directly under ``folder``. Return an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Fetch the listing as a single string. One JVM call per entry would take seconds for a day of batches.
    entries = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    if not entries:
        return []
    listing = _get_jvm_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(
        entries
    )[1:-1]
    return f",{listing}".split(f",{join_path(entries[0].getParent().toString(), '')}")[
        1:
    ]


def is_data(name: str) -> bool:
    """Return whether ``name`` is visible to Spark readers. Markers, checksums and staging directories are hidden."""
    return not name.startswith(("_", "."))


def numbers(entries: Iterable[str], name: str) -> list[int]:
    """Parse the integer partition values from ``entries`` matching ``<name>=<number>``, in ascending order."""
    pattern = re.compile(rf"{name}=(-?\d+)")
    return sorted(int(match[1]) for match in map(pattern.fullmatch, entries) if match)


def list_partition_values(spark: SparkSession, parent: str, name: str) -> list[int]:
    """Return the sorted values of the ``parent/<name>=<number>`` partitions, or ``[]`` if ``parent`` is missing."""
    return numbers(names(spark, parent), name)


def publish_files(spark: SparkSession, finished: str, target: str) -> None:
    """Move the files of a committed write into ``target``, with the success marker last. Safe to retry."""
    create_dir(spark, target)
    for name in [*filter(is_data, names(spark, finished)), _SUCCESS]:
        fs, source = _get_fs_and_path(spark, join_path(finished, name))
        _, destination = _get_fs_and_path(spark, join_path(target, name))
        if not fs.exists(destination) and not fs.rename(source, destination):
            raise OSError(f"cannot move {name} from {finished} to {target}")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)
