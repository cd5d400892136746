"""Convert logged tool calls and their results into ordered, validated, canonical JSON records for chat training.

Linking and ordering use ids and digests rather than payloads. Arguments and results are shuffled once, at the very
end, and hash-joined to the record metadata. Only joins, aggregates and built-in functions are used, and no
conversation has to fit in one partition, so conversation sizes may be arbitrarily skewed.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    lit,
    md5,
    octet_length,
    size,
    sort_array,
    struct,
    substr,
    to_json,
    unhex,
    when,
)

from ladderkey.llm.call_order import resolve_call_order
from ladderkey.llm.canonical_json import (
    canonicalize_json,
    has_infinite_number,
    parse_strict_json,
)
from ladderkey.llm.frames import StagedTable, staged
from ladderkey.llm.json_schemas import schema_violations
from ladderkey.operators.joins import union_by_name
from ladderkey.operators.scans import ROW_COUNT, scan

# An id with more rows than this is a hot key, and is salted across several buckets (``lanes``) for the join.
LANE_ROWS = 256
# The partition count is chosen so that each partition's hash tables hold at most about this much text.
HASHED_BYTES_PER_TASK = 32 << 20
ROW_BYTES = 100

_BEFORE_ALL_TURNS = -(1 << 63)
_CALL = "conv_id", "call_id", "turn", "tool", "depends_on", "arguments"
_RESULT = "conv_id", "call_id", "turn", "content"


def link_tool_calls(
    calls: DataFrame, results: DataFrame, schemas: Mapping[str, Mapping[str, Any]]
) -> DataFrame:
    """Join each call to its result, validate its arguments, and number the calls within each conversation.

    ``calls`` has ``conv_id``, ``call_id``, ``turn``, ``tool``, ``arguments`` (JSON text) and ``depends_on`` (ids of
    calls in the same conversation). ``results`` has ``conv_id``, ``call_id``, ``turn`` and ``content``. Rows are
    deduplicated on these columns, and other columns are ignored. ``schemas`` maps each tool to its JSON Schema.

    Returns one row per call and one per unmatched result: ``conv_id``, ``step``, ``call_id``, ``turn``, ``tool``,
    ``depth``, ``problems``, ``valid`` (true if there are no problems) and ``json``, in the ``canonical_json`` format.
    Empty input gives empty output. Very long texts are not truncated, but arguments over Spark's 128 MB variant limit
    are treated as invalid JSON.

    ``step`` starts at 0 and follows ``call_order``, with ties broken by turn and id. Null turns sort first, and a null
    ``conv_id`` is treated as one ordinary conversation.

    ``problems`` may contain ``no_id``, ``repeated_id`` (such calls share their result), ``no_result``,
    ``unknown_tool``, ``not_json`` (including null arguments), ``infinite_number`` (outside the range of a double),
    anything ``schema_violations`` reports, ``missing_dependency``, ``cycle`` (the call is in a cycle or depends on one
    in its turn; it has a null depth and sorts last in that turn) and ``stray_result`` (no call has its id, or an
    earlier result has the same id).
    """
    calls = calls.select(*_CALL)
    results = results.select(*_RESULT)
    metadata = staged(
        union_by_name(
            _extract_row_metadata(calls, is_call=True),
            _extract_row_metadata(results, is_call=False),
        )
    )
    links = staged(_aggregate_by_link(metadata.frame))
    records = staged(_build_record_metadata(metadata.frame, links))
    hot_keys = staged(links.frame.filter("lanes > 1"))
    num_partitions = int(calls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(
        num_partitions,
        (links.frame.agg(F.sum("bytes")).first()[0] or 0) // HASHED_BYTES_PER_TASK + 1,
    )
    metadata.discard()
    links.discard()

    linked = records.frame.repartition(num_partitions, "cell")
    for side, rows, payload_cols in (
        ("call", calls, ["tool", "arguments"]),
        ("result", results, ["content"]),
    ):
        payloads = (
            _assign_cells(rows, hot_keys).repartition(num_partitions, "cell").distinct()
        )
        payloads = payloads.select(
            col("cell").alias("text_cell"),
            _row_digest(rows).alias("digest"),
            *payload_cols,
        )
        # A range predicate keeps the digest out of the join key, so both joins reuse the same partitioning.
        join_condition = expr(f"cell = text_cell AND {side} BETWEEN digest AND digest")
        linked = linked.join(
            payloads.hint("shuffle_hash"), join_condition, "left"
        ).drop("text_cell", "digest")
    return _records(linked, schemas)


def _row_digest(rows: DataFrame) -> Column:
    """Return a 128-bit digest that identifies each distinct row. The last column must be the payload."""
    *metadata_cols, text_col = rows.columns
    return unhex(
        md5(
            to_json(
                struct(*metadata_cols, coalesce(md5(text_col), lit("")).alias(text_col))
            )
        )
    )


def _link_key(id_col: str) -> Column:
    """Build a join key that is unique across conversations, or null if the id is null."""
    return when(
        col(id_col).isNotNull(), to_json(struct("conv_id", col(id_col).alias("id")))
    )


def _link_key_with_fallback(rows: DataFrame) -> Column:
    """Build the join key, falling back to the row digest so that a row without an id matches no other."""
    return coalesce(_link_key("call_id"), F.hex(_row_digest(rows)))


def _cell(digest: str) -> str:
    return f"xxhash64(link, pmod(xxhash64({digest}), lanes))"


def _extract_row_metadata(rows: DataFrame, is_call: bool) -> DataFrame:
    """Deduplicate rows, replace the payload with ``link`` and ``digest``, and add total ``copies`` and ``bytes``."""
    *metadata_cols, text_col = rows.columns
    groups = rows.groupBy(
        *metadata_cols,
        _link_key_with_fallback(rows).alias("link"),
        _row_digest(rows).alias("digest"),
    )
    total_bytes = F.sum(coalesce(octet_length(text_col), lit(0)) + ROW_BYTES)
    return groups.agg(
        count("*").alias("copies"), total_bytes.alias("bytes")
    ).withColumn("is_call", lit(is_call))


def _aggregate_by_link(metadata: DataFrame) -> DataFrame:
    aggregates = (
        f"max(coalesce(turn, {_BEFORE_ALL_TURNS}L)) FILTER (WHERE is_call) AS logged",
        "count_if(is_call) AS namesakes",
        "(min(struct(turn, digest)) FILTER (WHERE NOT is_call)).digest AS earliest",
        f"sum(copies) div {LANE_ROWS} + 1 AS lanes",
        "sum(bytes) AS bytes",
    )
    return metadata.groupBy("link").agg(*map(expr, aggregates))


def _build_record_metadata(metadata: DataFrame, links: StagedTable) -> DataFrame:
    """Build the record fields that need no payload, the ``cell`` join key, and the ``call`` and ``result`` digests."""
    dependencies = metadata.select(
        "conv_id", "link", explode("depends_on").alias("parent_id")
    )
    nodes = links.frame.filter("namesakes > 0").select("link", "logged")
    link_info = resolve_call_order(
        nodes, dependencies.select("link", _link_key("parent_id").alias("parent"))
    )
    link_info = links._replace(frame=links.frame.join(link_info, "link", "left"))
    conditions = {
        "no_id": "call_id IS NULL",
        "repeated_id": "namesakes > 1",
        "no_result": "earliest IS NULL",
        "missing_dependency": "lacks_parent",
        "cycle": "cyclic",
    }
    problems = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in conditions.items()
    )
    records = link_info.joined_to(metadata, ["link"]).filter(
        "is_call OR namesakes = 0 OR digest != earliest"
    )
    records = records.selectExpr(
        "conv_id",
        "call_id",
        "turn",
        f"{_cell('digest')} AS cell",
        "IF(is_call, digest, NULL) AS call",
        "IF(is_call, earliest, digest) AS result",
        f"IF(is_call, array({problems}), array('stray_result')) AS problems",
        "IF(is_call, coalesce(delayed, logged), turn) AS ready",
        "is_call AND cyclic IS TRUE AS is_last",
        "IF(is_call AND NOT is_last, coalesce(depth, 0), NULL) AS depth",
    )
    max_rows = metadata.groupBy("conv_id").count().agg(F.max("count")).first()[0]
    order = ["ready", "is_last", "depth", "turn", "call_id", "call", "result"]
    return scan(
        records, order, {"step": ROW_COUNT}, by=["conv_id"], group_rows=max_rows or 0
    ).drop("ready", "is_last")


def _assign_cells(rows: DataFrame, hot_keys: StagedTable) -> DataFrame:
    """Add the salted join key ``cell``. The result shared by a hot key's calls is replicated to every salt bucket."""
    keyed = rows.withColumn("link", _link_key_with_fallback(rows))
    unsalted_key = expr("xxhash64(link, 0L) AS cell")
    if not hot_keys.rows:
        return keyed.select(*rows.columns, unsalted_key)
    hot_rows = (
        hot_keys.joined_to(keyed, ["link"])
        .distinct()
        .withColumn("digest", _row_digest(rows))
    )
    all_salted_keys = "transform(sequence(0L, lanes - 1), lane -> xxhash64(link, lane))"
    salted_key = expr(
        f"explode(IF(digest = earliest, {all_salted_keys}, array({_cell('digest')}))) AS cell"
    )
    regular_rows = hot_keys.joined_to(keyed, ["link"], "left_anti")
    return union_by_name(
        regular_rows.select(*rows.columns, unsalted_key),
        hot_rows.select(*rows.columns, salted_key),
    )


def _records(linked: DataFrame, schemas: Mapping[str, Mapping[str, Any]]) -> DataFrame:
    arguments = col("arguments")
    parsed = col("parsed")
    parse_error = when(parsed.isNull(), "not_json").when(
        has_infinite_number(arguments), "infinite_number"
    )
    violations = [
        when(col("tool") == tool, schema_violations(parsed, schema))
        for tool, schema in schemas.items()
    ]
    argument_problems = concat(
        array(parse_error), coalesce(*violations, lit(["unknown_tool"]))
    )
    problems = when(col("call").isNull(), col("problems")).otherwise(
        concat("problems", argument_problems)
    )
    other_fields = to_json(
        expr("struct(call_id AS id, content AS result, tool)"),
        {"ignoreNullFields": "false"},
    )
    prefix = concat(
        lit('{"arguments":'),
        coalesce(canonicalize_json(arguments, parsed), lit("null")),
        lit(","),
    )
    # The optimizer does not push the checks below a generator, so they all share one parse of the arguments.
    validated = linked.withColumn(
        "parsed", explode(array(parse_strict_json(arguments)))
    ).withColumns(
        {
            "problems": sort_array(array_compact(problems)),
            "json": concat(prefix, substr(other_fields, lit(2))),
        }
    )
    is_valid = (size("problems") == 0).alias("valid")
    return validated.select(
        "conv_id",
        "step",
        "call_id",
        "turn",
        "tool",
        "depth",
        "problems",
        is_valid,
        "json",
    )
