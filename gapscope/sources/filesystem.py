"""Path utilities backed by the Hadoop FileSystem that Spark resolves for each path."""

from pyspark.sql import SparkSession

# Write options for appends that resume by checking existing output. Without them, a killed job
# leaves its finished tasks' files uncommitted, and the next append commits them alongside its own.
TASK_COMMIT_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}

SUCCESS_MARKER = "_SUCCESS"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def join_path(folder: str, *segments: str) -> str:
    """Join path segments onto a folder path or URI."""
    return "/".join([str(folder).rstrip("/"), *segments])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def validate_overwrite_path(
    spark: SparkSession, path: str, own: tuple[str, ...] = ()
) -> str:
    """Return ``path`` if it holds only Spark output and entries with an ``own`` prefix, else raise."""
    if not exists(spark, join_path(path, SUCCESS_MARKER)):
        if any(
            not name.startswith(("part-", "_", ".", *own))
            for name in list_folder(spark, path)
        ):
            raise FileExistsError(
                f"{path} exists and is not the output of an earlier run"
            )
    return path


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the files at or under ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file to signal completion."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path).close()


def remove_owned_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder created by the current run. Never pass any other path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.delete(hadoop_path, True)
