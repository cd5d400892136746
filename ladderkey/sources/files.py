"""Path and Parquet table utilities for any file system that Spark can read."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import combinations, product
from urllib.parse import unquote

from pyarrow import fs
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from ladderkey.errors import OverlappingPathsError


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Resolve a path string to its Hadoop ``FileSystem`` and ``Path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def open_in_task(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI from ``input_files`` to a PyArrow file system and path so a task can read it directly."""
    scheme, _, location = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), unquote(location)
    return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{location}")


def input_files(df: DataFrame) -> list[str]:
    """Return the DataFrame's input file URIs in the same format as ``_metadata.file_path``."""
    # Join the URIs in the JVM so that even a very large listing transfers in one Py4J call.
    join_strings = getattr(
        df.sparkSession._jvm, "org.apache.hadoop.util.StringUtils"
    ).join
    return [
        uri.replace(":///", ":/", 1)
        for uri in join_strings("\n", df._jdf.inputFiles()).splitlines()
    ]


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a Hadoop glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def check_paths_disjoint(
    spark: SparkSession, input_paths: Sequence[str], output_paths: Sequence[str]
) -> None:
    """Raise if an output equals, contains or is inside an input or another output, since writes replace directories."""

    def qualify_paths(paths: Sequence[str]) -> list[str]:
        resolved = (resolve_hadoop_path(spark, path) for path in paths)
        return [
            file_system.makeQualified(path).toString().rstrip("/") + "/"
            for file_system, path in resolved
        ]

    qualified_inputs = qualify_paths(input_paths)
    qualified_outputs = qualify_paths(output_paths)
    for other_path, output_path in [
        *product(qualified_inputs, qualified_outputs),
        *combinations(qualified_outputs, 2),
    ]:
        if other_path.startswith(output_path) or output_path.startswith(other_path):
            raise OverlappingPathsError(
                f"writing to {output_path} would damage {other_path}"
            )


def check_outputs_disjoint_from_tables(
    input_dfs: Iterable[DataFrame], *output_paths: str
) -> None:
    """Run ``check_paths_disjoint`` against every source file or directory of ``input_dfs``."""
    for df in input_dfs:
        check_paths_disjoint(df.sparkSession, _input_roots(df), output_paths)


def overwrite_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that overwrites the whole directory and writes ``_SUCCESS``, regardless of cluster defaults."""
    options = {
        "partitionOverwriteMode": "static",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    }
    return df.write.mode("overwrite").options(**options)


def write_table(df: DataFrame, path: str, by: str | None = None) -> DataFrame:
    """Overwrite the Parquet table at ``path``, optionally partitioned on the column ``by``, and read it back."""
    overwrite_writer(df).parquet(path, partitionBy=by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_output_folder(spark: SparkSession, output_dir: str) -> None:
    """Recursively delete a directory. Use only for output written by the current run."""
    file_system, hadoop_path = resolve_hadoop_path(spark, output_dir)
    file_system.delete(hadoop_path, True)


def write_concurrently(spark: SparkSession, *write_fns: Callable[[], object]) -> list:
    """Run independent writes concurrently so small writes can use the cores that large ones leave idle."""
    with ThreadPoolExecutor(len(write_fns)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write_fn))
            for write_fn in write_fns
        ]
    return [future.result() for future in futures]


def _input_roots(df: DataFrame) -> list[str]:
    """Return the root paths of the DataFrame's file sources, even if cached, plus any input files outside them."""
    leaves, roots = df._jdf.queryExecution().analyzed().collectLeaves(), []
    for leaf in map(leaves.apply, range(leaves.size())):
        if (
            leaf.nodeName() == "LogicalRelation"
            and leaf.relation().getClass().getSimpleName() == "HadoopFsRelation"
        ):
            roots += leaf.relation().location().rootPaths().mkString("\n").splitlines()
    root_prefixes = tuple(f"{root}/" for root in roots)
    return [
        *roots,
        *(
            path
            for path in map(unquote, input_files(df))
            if not path.startswith(root_prefixes)
        ),
    ]
