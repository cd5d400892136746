"""Read directories of text files, either in full or only the first line of each file."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, when

from ladderkey.sources.files import input_files, open_in_task
from ladderkey.workspace import (
    SizedFrame,
    materialize_with_metrics,
    materialize_with_count,
)

PEEK_BYTES = 4096
FILES_PER_TASK = 1000
# These codecs use Hadoop-specific framing, so only Spark's reader can open the files.
_HADOOP_CODECS = ".deflate", ".lz4", ".lzo", ".snappy", ".gzip", ".zstd"
_LINE_END = re.compile(b"[\r\n]")


def read_text_lines(files: DataFrame) -> DataFrame:
    """Select ``source_file``, ``in_first_split``, ``line_text`` and any partition columns from a text source.

    Supports both batch and streaming sources.
    """
    metadata_exprs = (
        "_metadata.file_path AS source_file",
        "_metadata.file_block_start = 0 AS in_first_split",
    )
    return files.selectExpr(*metadata_exprs, "*").withColumnRenamed(
        "value", "line_text"
    )


def read_first_lines(files: DataFrame) -> SizedFrame:
    """Return the ``source_file`` and first ``line_text`` of each file in a text source.

    Spark's reader cannot stop after one line, so tasks open the files directly and read up to the first line break.
    Falls back to a full scan only if PyArrow does not support the file system or codec.
    """
    file_paths = pa.table({"source_file": pa.array(input_files(files), pa.string())})
    paths_df = files.sparkSession.createDataFrame(file_paths).coalesce(
        file_paths.num_rows // FILES_PER_TASK + 1
    )
    first_lines_df = paths_df.withColumn(
        "line_text", arrow_udf(_peek_first_lines, "string")("source_file")
    )
    first_lines_df, metrics = materialize_with_metrics(
        first_lines_df, unopened="count_if(line_text IS NULL)"
    )
    if not metrics["unopened"]:
        return SizedFrame(first_lines_df, metrics["row_count"])
    fallback_df = read_text_lines(files).filter(is_first_in_file(col("in_first_split")))
    return materialize_with_count(fallback_df.select("source_file", "line_text"))


def is_first_in_file(condition: Column) -> Column:
    """Flag the first line in each input split that satisfies ``condition``, in ``read_text_lines`` scan order.

    A single task reads each split in order, so this needs neither a shuffle nor a second read. Line text stays in
    the JVM; only the file paths of matching lines are sent to the Python worker.
    """
    return arrow_udf(_changes, "boolean").asNondeterministic()(
        when(condition, col("source_file"))
    )


def _changes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    previous_name = pa.array([""])
    for names in batches:
        non_null_names = pa.concat_arrays(
            [previous_name, names.drop_null().cast(pa.string())]
        )
        is_new_file = np.zeros(len(names), bool)
        is_new_file[np.asarray(names.is_valid())] = pc.not_equal(
            non_null_names[1:], non_null_names[:-1]
        )
        previous_name = non_null_names[-1:]
        yield pa.array(is_new_file)


def _peek_first_lines(names: pa.Array) -> pa.Array:
    return pa.array(map(_peek_first_line, names.to_pylist()), pa.string())


def _peek_first_line(name: str) -> str | None:
    """Return the first line of a file without its byte order mark, or None if PyArrow cannot read the file."""
    if name.endswith(_HADOOP_CODECS):
        return None
    line = bytearray()
    try:
        file_system, path = open_in_task(name)
        with file_system.open_input_stream(path) as stream:
            while block := stream.read(PEEK_BYTES):
                head, *rest = _LINE_END.split(block, maxsplit=1)
                line += head
                if rest:
                    break
    except (OSError, pa.ArrowException):
        return None
    return line.decode("utf-8-sig", errors="replace")
