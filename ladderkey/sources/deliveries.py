"""CSV delivery ingestion: validate headers and rows, and restore archived files.

Only the first line of a file is a header. If it does not match the expected header, ignoring ASCII
case, the entire file is rejected. Blank lines are skipped. Fields may be double-quoted, with embedded
quotes escaped by a backslash. Missing and empty fields are null, and extra fields are ignored. A line is
accepted if its value field is a finite number. Other lines are rejected without failing the job.
"""

from __future__ import annotations

import logging
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    desc,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    split,
    when,
)

from ladderkey.errors import UnusableInput
from ladderkey.functions.numbers import quoted, with_number
from ladderkey.operators.joins import broadcast_if_small, join_sized, union_by_name
from ladderkey.sources.files import overwrite_writer
from ladderkey.sources.text_files import (
    read_first_lines,
    is_first_in_file,
    read_text_lines,
)
from ladderkey.workspace import (
    SizedFrame,
    materialize_with_metrics,
    materialize_with_count,
)

logger = logging.getLogger(__name__)

# Matches one CSV field. Possessive quantifiers prevent backtracking, so matching takes linear time and constant stack.
_FIELD = r'(?:"(?:[^"\\]++|\\.)*+")?+[^,]*+'
# By default the writer trims text fields.
WRITE_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Lines per restored part: the total line count divided by the number of shuffle partitions, clamped to this range.
PART_LINES = 5_000, 2_000_000


@dataclass(frozen=True)
class CsvLayout:
    """The expected header, the value column, and the schema of any ``name=value`` partition directories."""

    columns: tuple[str, ...]
    value_column: str = "value"
    subfolders: tuple[str, ...] = ()

    @classmethod
    def of(cls, headers_df: DataFrame, value_column: str = "value") -> CsvLayout:
        """Infer the layout from the most common header containing ``value_column`` in ``read_first_lines`` output."""
        has_value_column = col("line_text").rlike(
            f'(?i)(^|,)"?{re.escape(value_column)}"?(,|$)'
        )
        most_common_header = (
            headers_df.filter(has_value_column)
            .groupBy("line_text")
            .count()
            .orderBy(desc("count"), "line_text")
            .first()
        )
        if most_common_header is None:
            raise UnusableInput(f"no file has a column named {value_column}")
        return cls(
            tuple(
                re.findall(
                    r'(?:^|,)("(?:\\.|[^"])*"|[^,]*)', most_common_header.line_text
                )
            ),
            value_column,
        )

    @property
    def names(self) -> list[str]:
        """The field names, with empty or duplicate names replaced by ``_c<position>``."""
        names: list[str] = []
        for column in self.columns:
            name = column.strip('"')
            names.append(
                name
                if name and name.lower() not in map(str.lower, names)
                else f"_c{len(names)}"
            )
        return names

    def as_fields(self, lines: DataFrame, *passthrough_columns: str) -> DataFrame:
        """Parse ``line_text`` into the layout's columns, followed by ``passthrough_columns``."""
        field_exprs = [
            f"{_field_expr(position)} AS {quoted(name)}"
            for position, name in enumerate(self.names)
        ]
        return self._cut(lines).selectExpr(
            *field_exprs, *map(quoted, passthrough_columns)
        )

    def is_header(self, line_column: str) -> Column:
        """Check whether ``line_column`` matches the expected header, ignoring ASCII case only."""
        header = ",".join(self.columns)
        length_matches = expr(f"octet_length({line_column}) = {len(header.encode())}")
        return length_matches & expr(line_column).rlike(f"(?i){re.escape(header)}")

    def with_value(self, lines: DataFrame, *, infinite: bool = False) -> DataFrame:
        """Add a numeric ``value`` column by parsing the value field of ``line_text`` using ``with_number``."""
        value_expr = _field_expr(
            [name.lower() for name in self.names].index(self.value_column.lower())
        )
        return with_number(
            self._cut(lines).withColumn("value", expr(value_expr)).drop("_written"),
            infinite=infinite,
        )

    def _cut(self, lines: DataFrame) -> DataFrame:
        """Add ``_written``, the array of raw fields, so each line is tokenized only once."""
        num_columns = len(self.columns)
        text = col("line_text")
        leading_fields = regexp_extract(
            text, f"(?s)^{_FIELD}(?:,{_FIELD}){{0,{num_columns - 1}}}+", 0
        )
        quote_aware_fields = regexp_extract_all(
            concat(leading_fields, lit(",")), lit(f"(?s)({_FIELD}),")
        )
        raw_fields = when(text.contains('"'), quote_aware_fields).otherwise(
            split(text, ",", num_columns + 1)
        )
        return lines.withColumn("_written", raw_fields)


def _field_expr(position: int) -> str:
    """Build SQL that unquotes and unescapes one ``_written`` field, yielding null if it is missing or empty."""
    raw_field = f"get(_written, {position})"
    unquoted = rf"""regexp_replace(regexp_replace({raw_field}, r'(?s)^"(.*)"\z', '$1'), r'\\(["\\])', '$1')"""
    return f"""nullif(IF(startswith({raw_field}, '"'), {unquoted}, {raw_field}), '')"""


BRANCH_FILES = CsvLayout(
    ("ref", "branch", "value", "remark"), subfolders=("file_id long",)
)


def refused_files(lines: DataFrame, layout: CsvLayout) -> SizedFrame:
    """Return ``source_file`` and ``reason`` for files with an invalid header in a ``read_text_lines`` micro-batch."""
    indexed_df = lines.filter("in_first_split").withColumn(
        "place", monotonically_increasing_id()
    )
    header_checks_df = indexed_df.groupBy("source_file").agg(
        min_by(layout.is_header("line_text"), "place").alias("is_right")
    )
    return materialize_with_count(
        _header_rejections(header_checks_df.filter("NOT is_right"))
    )


def _header_rejections(files: DataFrame) -> DataFrame:
    return files.selectExpr("source_file", "'wrong_header' AS reason")


def exclude_files(rows: DataFrame, files: SizedFrame) -> DataFrame:
    """Return the rows whose ``source_file`` is not in ``files``."""
    if not files.rows:
        return rows
    return join_sized(
        rows,
        SizedFrame(files.frame.select("source_file"), files.rows),
        ["source_file"],
        "left_anti",
    )


class CsvDelivery:
    """A directory of CSV files. Headers are validated once from each file's first line; each output then takes one scan.

    Large files are read in parallel without shuffling lines. Empty files have no header and are rejected. If no
    ``layout`` is given, it is inferred from the most common header containing ``value_column``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: CsvLayout | None = None,
        value_column: str = "value",
    ):
        raw_df = spark.read.text(path)
        headers_df = read_first_lines(raw_df).frame
        self.path = path
        self.layout = layout or CsvLayout.of(headers_df, value_column)
        rejected_files_df = _header_rejections(
            headers_df.filter(~self.layout.is_header("line_text"))
        )
        self.refused = SizedFrame(rejected_files_df, rejected_files_df.count())
        if self.refused.rows:
            logger.warning(
                "refused %d files at %s for their header", self.refused.rows, path
            )

        lines = read_text_lines(raw_df)
        for name, data_type in map(str.split, self.layout.subfolders):
            lines = lines.withColumn(
                name,
                (col(name) if name in lines.columns else lit(None)).cast(data_type),
            )
        self._lines = lines

    def text(self) -> DataFrame:
        """Return the data lines of files with valid headers as string fields, along with ``source_file``."""
        is_header = is_first_in_file(
            col("in_first_split") & self.layout.is_header("line_text")
        )
        return self._fields(self._lines.filter(~is_header))

    def judged(self) -> DataFrame:
        """Return ``text`` with a numeric ``value``. Rejected lines have ``value_text`` and a ``reason`` instead."""
        value_field = quoted(self.layout.value_column)
        reason = f"""CASE WHEN _number IS NOT NULL THEN NULL
                          WHEN {value_field} IS NULL THEN 'no_value'
                          WHEN abs(try_cast({value_field} AS double)) = double('inf') THEN 'infinite'
                          ELSE 'not_a_number' END"""
        return self._numbered(
            self.text(),
            f"IF(_number IS NULL, {value_field}, NULL) AS value_text",
            f"{reason} AS reason",
        )

    def accepted(self) -> DataFrame:
        """Return the accepted lines, with the raw value field replaced by a numeric ``value``."""
        # If the value column's name has no digit, the header parses to null and is dropped like any non-numeric line.
        lines = (
            self.text()
            if re.search(r"\d", self.layout.value_column)
            else self._fields(self._lines)
        )
        return self._numbered(lines).filter("value IS NOT NULL").drop("source_file")

    def rejected(self) -> DataFrame:
        """Return the rejected lines of files with valid headers, with their ``value_text`` and ``reason``."""
        return self.judged().filter("value IS NULL").drop("value")

    def _fields(self, lines: DataFrame) -> DataFrame:
        filtered_df = exclude_files(lines.filter("trim(line_text) != ''"), self.refused)
        return self.layout.as_fields(filtered_df, *lines.columns[3:], "source_file")

    def _numbered(self, text: DataFrame, *extra_exprs: str) -> DataFrame:
        parsed_df = with_number(text, self.layout.value_column, "_number").selectExpr(
            "*", *extra_exprs
        )
        return parsed_df.drop(self.layout.value_column).withColumnRenamed(
            "_number", "value"
        )


def restore_files(archive_df: DataFrame, path: str) -> None:
    """Write a table of ``file_id``, ``line_no`` and ``line_text`` as one file per ``file_id=...`` partition.

    Each file has one writer, so its lines are shuffled to one task. The sort spills, so they need not fit in memory.
    """
    _write_lines(archive_df, path, "file_id")


def restore_files_in_parts(archive_df: DataFrame, path: str) -> None:
    """Like ``restore_files``, but split files too large for one writer into ``part=...`` partitions.

    Each part holds consecutive lines under the original header, so a ``CsvDelivery`` of the parts reads the same
    data lines and rejects either all parts of a file or none.
    """
    min_lines, max_lines = PART_LINES
    num_partitions = int(
        archive_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    part_size = min(max(archive_df.count() // num_partitions, min_lines), max_lines)
    later_parts_df = archive_df.filter(f"line_no % {part_size} = 0").selectExpr(
        "file_id", f"line_no div {part_size} AS part"
    )
    headers_df = archive_df.filter("line_no = 1").join(later_parts_df, "file_id")
    _write_lines(
        union_by_name(
            archive_df.withColumn("part", expr(f"line_no div {part_size}")), headers_df
        ),
        path,
        "file_id",
        "part",
    )


def _write_lines(lines: DataFrame, path: str, *subfolders: str) -> None:
    # Readers treat a leading U+FEFF as a byte order mark (BOM), so a header that starts with one needs a real BOM too.
    text = expr(
        r"IF(line_no = 1 AND startswith(line_text, '\uFEFF'), '\uFEFF' || line_text, line_text) AS line_text"
    )
    sorted_df = lines.repartition(*subfolders).sortWithinPartitions(
        *subfolders, "line_no"
    )
    overwrite_writer(sorted_df.select(*subfolders, text)).option(
        "maxRecordsPerFile", 0
    ).partitionBy(*subfolders).text(path)


def archived_data_lines(archive_df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Return the archived lines that a ``CsvDelivery`` would read, without restoring the files."""
    rejected_files = materialize_with_count(
        archive_df.filter("line_no = 1")
        .filter(~layout.is_header("line_text"))
        .select("file_id")
    )
    return join_sized(
        archive_df.filter("line_no > 1 AND trim(line_text) != ''"),
        rejected_files,
        ["file_id"],
        "left_anti",
    )


def audit_archived_files(archive_df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Count blank, accepted and rejected lines per archived file, and find the earliest file it duplicates.

    Candidate duplicates are found by hashing numbered lines and combining the hashes in any order, then
    verified line by line. No file is ever collected in one place.
    """
    lines = layout.with_value(archive_df).withColumn(
        "is_header", expr("line_no = 1") & layout.is_header("line_text")
    )
    file_stats_df = lines.groupBy("file_id").agg(
        expr("any(is_header) AS header_ok"),
        expr("count_if(line_no > 1 AND trim(line_text) = '') AS blank_lines"),
        expr("count_if(line_no > 1 AND value IS NOT NULL) AS number_lines"),
        expr("count(*) AS lines"),
        expr("bit_xor(xxhash64(line_no, line_text)) AS hash"),
    )
    file_stats_df, num_files = materialize_with_count(file_stats_df)
    return join_sized(
        file_stats_df,
        SizedFrame(
            _find_duplicate_files(archive_df, SizedFrame(file_stats_df, num_files)),
            num_files,
        ),
        ["file_id"],
        "left",
    ).selectExpr(
        "file_id",
        "header_ok",
        "blank_lines",
        "IF(header_ok, number_lines, 0) AS accepted_lines",
        "lines - 1 - blank_lines - accepted_lines AS rejected_lines",
        "copy_of",
    )


def _find_duplicate_files(archive_df: DataFrame, files: SizedFrame) -> DataFrame:
    """Return each ``file_id`` that exactly duplicates an earlier file, with the lowest matching ID as ``copy_of``.

    Each file is compared only with the lowest-ID file in its hash group. Hash collisions are regrouped recursively.
    """
    fingerprint_columns = ["lines", "hash"]
    originals = SizedFrame(
        files.frame.groupBy(*fingerprint_columns).agg(expr("min(file_id) AS copy_of")),
        files.rows,
    )
    candidates_df = join_sized(
        files.frame.select("file_id", *fingerprint_columns),
        originals,
        fingerprint_columns,
        where="copy_of < file_id",
    )
    candidate_lookup_df = broadcast_if_small(SizedFrame(candidates_df, files.rows))
    original_lines_df = archive_df.selectExpr(
        "file_id AS copy_of", "line_no", "line_text AS their_text"
    )
    original_lines_df = original_lines_df.join(
        candidate_lookup_df, "copy_of", "left_semi"
    )
    line_pairs_df = archive_df.join(candidate_lookup_df, "file_id").join(
        original_lines_df, ["copy_of", "line_no"]
    )
    comparison_df = line_pairs_df.groupBy(
        "file_id", "copy_of", *fingerprint_columns
    ).agg(expr("every(line_text <=> their_text) AS is_same"))
    comparison_df, metrics = materialize_with_metrics(
        comparison_df, differing="count_if(NOT is_same)"
    )
    duplicates_df = comparison_df.filter("is_same").select("file_id", "copy_of")
    if metrics["differing"] < 2:
        return duplicates_df
    return duplicates_df.union(
        _find_duplicate_files(
            archive_df,
            SizedFrame(comparison_df.filter("NOT is_same"), metrics["differing"]),
        )
    )
