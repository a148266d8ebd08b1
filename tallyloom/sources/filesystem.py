"""Path and small-file helpers for Hadoop-compatible file systems. Existing files are never modified or deleted."""

import re
import uuid
from contextlib import closing

from pyspark.sql import SparkSession

# Entries in a Spark output directory: part files, markers, checksums and ``column=value`` partitions.
_OUTPUT_NAME = re.compile(r"\.?(part-|_)|\.spark-staging|\w+=")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def file_sizes(spark: SparkSession, directory: str) -> list[int]:
    """Return the size in bytes of each part file in a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    part_file_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter("part-*")
    return [status.getLen() for status in fs.listStatus(hadoop_path, part_file_filter)]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_new_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"Cannot create {path}")


def path_parts(spark: SparkSession, path: str) -> list[str]:
    """Fully qualify a path and split it into ``scheme://authority`` followed by its segments."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return [
        f"{uri.getScheme()}://{uri.getAuthority() or ''}",
        *filter(None, uri.getPath().split("/")),
    ]


def validate_output_path(
    spark: SparkSession, output_path: str, *input_paths: str
) -> None:
    """Raise if the output path overlaps an input or contains anything other than previous job output."""
    for input_path in input_paths:
        if _overlaps(spark, output_path, input_path):
            raise ValueError(
                f"The output {output_path} overlaps the input {input_path}"
            )
    unexpected_names = [
        name
        for name in list_child_names(spark, output_path)
        if not _OUTPUT_NAME.match(name)
    ]
    if unexpected_names:
        raise FileExistsError(
            f"{output_path} holds {unexpected_names[0]}, which is no earlier output"
        )


def _overlaps(spark: SparkSession, path: str, glob: str) -> bool:
    """Return whether a path matches a glob, or is an ancestor or descendant of a possible match."""
    fs_uri, *segments = path_parts(spark, path)
    glob_fs_uri, *patterns = path_parts(spark, glob)
    compile_pattern = spark._jvm.org.apache.hadoop.fs.GlobPattern
    segment_pairs = zip(map(compile_pattern, patterns), segments, strict=False)
    return fs_uri == glob_fs_uri and all(
        pattern.matches(segment) for pattern, segment in segment_pairs
    )


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
