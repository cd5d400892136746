"""Tests for tool call linking. All calls and results are synthetic."""

from __future__ import annotations

import json
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, explode, lit, parse_json, to_json

from ladderkey.errors import UnusableInput
from ladderkey.llm import call_order, tool_calls
from ladderkey.llm.canonical_json import (
    canonicalize_json,
    has_infinite_number,
    parse_strict_json,
)
from ladderkey.llm.frames import staged
from ladderkey.llm.json_schemas import schema_violations
from ladderkey.llm.tool_calls import link_tool_calls
from tests.metering import metered

TOOL_SCHEMAS = {
    "echo": {"type": "object"},
    "add": {"required": ["x"], "properties": {"x": {"type": "number"}}},
}
CALL_SCHEMA = "conv_id long, call_id string, turn long, tool string, arguments string, depends_on array<string>"
RESULT_SCHEMA = "conv_id long, call_id string, turn long, content string"


def link(spark, calls, results):
    def create_df(rows, schema):
        conflicting_columns = dict.fromkeys(
            ["link", "step", "json", "answer"], lit("mine")
        )
        return (
            spark.createDataFrame(rows, schema)
            .coalesce(2)
            .withColumns(conflicting_columns)
        )

    linked_df = link_tool_calls(
        create_df(calls, CALL_SCHEMA), create_df(results, RESULT_SCHEMA), TOOL_SCHEMAS
    )
    return sorted(linked_df.collect(), key=lambda row: (row.conv_id or 0, row.step))


def test_reports_each_problem_type(spark):
    calls = [
        (None, "a", None, "echo", "{}", None),
        (1, "a", 1, "add", '{ "y": {"b": 1.50, "a": [true, null]},\n "x": 2 }', ["b"]),
        *[(1, "b", 2, "echo", "{}", [])] * 2,
        (1, "c", 3, "add", '{"x": "2"}', ["gone", None]),
        (1, "d", 4, None, None, None),
        (1, "e", 5, "echo", "{oops", None),
        (1, "e", 6, "echo", "{}", None),
        (1, None, 7, "echo", "{}", None),
        *[
            (1, call_id, 9, "echo", "{}", [parent])
            for call_id, parent in ("xy", "yz", "zx", "wx")
        ],
    ]
    long_text = "é" * 200_000
    results = [
        (None, "a", None, None),
        (1, "a", 9, "late"),
        *[(1, "a", 2, 'say "4"')] * 2,
        (1, "b", 2, long_text),
    ]
    results += [
        (1, "e", 6, ""),
        (2, "a", 1, "other conversation"),
        (2, None, 2, "no id"),
    ]
    rows = link(spark, calls, results)
    assert [
        (row.conv_id, row.step, row.call_id, row.depth, row.problems) for row in rows
    ] == [
        (None, 0, "a", 0, []),
        (1, 0, "b", 0, []),
        (1, 1, "a", 1, []),
        (1, 2, "c", 0, ["$.x: type", "missing_dependency", "no_result"]),
        (1, 3, "d", 0, ["no_result", "not_json", "unknown_tool"]),
        (1, 4, "e", 0, ["not_json", "repeated_id"]),
        (1, 5, "e", 0, ["repeated_id"]),
        (1, 6, None, 0, ["no_id", "no_result"]),
        (1, 7, "a", None, ["stray_result"]),
        *[
            (1, step, call_id, None, ["cycle", "no_result"])
            for step, call_id in enumerate("wxyz", 8)
        ],
        (2, 0, "a", None, ["stray_result"]),
        (2, 1, None, None, ["stray_result"]),
    ]
    assert [row.valid for row in rows] == [not row.problems for row in rows]
    assert rows[0].json == '{"arguments":{},"id":"a","result":null,"tool":"echo"}'
    assert json.loads(rows[1].json)["result"] == long_text
    arguments = '{"x":2,"y":{"a":[true,null],"b":1.5}}'
    assert (
        rows[2].json
        == '{"arguments":' + arguments + r',"id":"a","result":"say \"4\"","tool":"add"}'
    )


def test_depth_and_topological_order_for_single_turn_ladder_and_random_dag(
    spark, large_data_plans
):
    rng = random.Random(0)
    parents = {
        (1, node): [node - 2, node - 1] if node and node % 2 == 0 else []
        for node in range(120)
    }
    parents |= {
        (2, node): rng.sample(range(node), min(node, rng.randrange(3)))
        for node in range(40)
    }
    turns = {call: rng.randrange(9) * (call[0] == 2) for call in parents}
    sort_keys = {}
    for (conv_id, node), parent_ids in parents.items():
        lower_bounds = [
            (turn, depth + 1)
            for turn, depth in (sort_keys[conv_id, parent] for parent in parent_ids)
        ]
        sort_keys[conv_id, node] = max([(turns[conv_id, node], 0), *lower_bounds])

    calls = [
        (
            call[0],
            str(call[1]),
            turns[call],
            "echo",
            "{}",
            list(map(str, parents[call])),
        )
        for call in parents
    ]
    rows = {(row.conv_id, int(row.call_id)): row for row in link(spark, calls, [])}
    assert list(rows) == sorted(
        parents, key=lambda call: (call[0], sort_keys[call], turns[call], str(call[1]))
    )
    assert all(row.depth == sort_keys[call][1] for call, row in rows.items())
    assert [row.step for row in rows.values()] == [*range(120), *range(40)]
    for (conv_id, node), parent_ids in parents.items():
        assert all(
            rows[conv_id, parent].step < rows[conv_id, node].step
            for parent in parent_ids
        )


@pytest.fixture
def tables(monkeypatch):
    """Capture the staged intermediate DataFrames, including one per iteration."""
    staged_dfs = []
    for module in (tool_calls, call_order):
        monkeypatch.setattr(
            module, "staged", lambda df: staged_dfs.append(df) or staged(df)
        )
    return staged_dfs


def test_long_conversation_with_cycle_converges_in_few_iterations(spark, tables):
    calls = [
        (1, str(turn), turn, "echo", "{}", [str(turn - (turn not in (0, 500)))])
        for turn in range(1000)
    ]
    rows = link(spark, calls, [])
    assert [row.turn for row in rows] == list(range(1000))
    assert [row.turn for row in rows if "cycle" in row.problems] == [0, 500]
    assert len(tables) < 10


def test_forward_dependency_at_chain_head_converges_in_logarithmic_iterations(
    spark, tables
):
    calls = [
        (1, str(turn), turn, "echo", "{}", [str(turn - 1 if turn else 1000)])
        for turn in range(1000)
    ]
    rows = link(spark, [*calls, (1, "1000", 1000, "echo", "{}", [])], [])
    assert [(row.turn, row.depth) for row in rows] == list(
        zip([1000, *range(1000)], range(1001))
    )
    assert sum("is_new" in df.columns for df in tables) <= 11
    assert sum("settled" in df.columns for df in tables) <= 11


def plain_json(value):
    """Serialize a value to canonical JSON. Numbers must be Decimal instances."""
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{plain_json(key)}:{plain_json(value[key])}" for key in sorted(value)
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(plain_json, value)) + "]"
    if not isinstance(value, Decimal):
        return json.dumps(value, ensure_ascii=False)
    mantissa, separator, exponent = format(
        value, "f" if -7 < value.adjusted() < 21 else "e"
    ).partition("e")
    return (
        (mantissa.rstrip("0").rstrip(".") if "." in mantissa else mantissa)
        + separator
        + exponent
        if value
        else "0"
    )


def parse_json_exact(text):
    return json.loads(text, parse_int=Decimal, parse_float=Decimal)


def random_json(rng, depth=2):
    def digits():
        return "".join(rng.choices("00019", k=rng.choice([1, 2, 8, 25])))

    kind = rng.randrange(5 if depth else 3)
    if kind < 2:
        exponent = f"{rng.choice(['e', 'E+', 'e-', 'E-0'])}{rng.choice([0, 2, 6, 7, 20, 21, 999])}"
        return (
            rng.choice(["", "-"])
            + str(int(digits()))
            + rng.choice(["", f".{digits()}"])
            + rng.choice(["", exponent])
        )
    if kind == 2:
        return json.dumps(
            rng.choice([True, None, "1e2", 'é "1.0" \\', "😀\n"]),
            ensure_ascii=rng.random() < 0.5,
        )
    children = {
        key: random_json(rng, depth - 1)
        for key in rng.sample(["x", "b", "1.0", "é"], rng.randrange(4))
    }
    members = " ,".join(f'"{key}": {value}' for key, value in children.items())
    return f"[{', '.join(children.values())}]" if kind == 3 else f"{{{members}}}"


def test_canonical_json_normalizes_equivalent_forms_and_preserves_values(spark):
    rng = random.Random(0)
    equivalent_forms = {
        "100": ["1e2", "100.0", "0.1E+3"],
        "1e-7": ["0.0000001", "10e-8"],
        "0": ["-0", "0.0e5"],
    }
    texts = [text for forms in equivalent_forms.values() for text in forms] + [
        random_json(rng) for _ in range(3000)
    ]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    actual = dict(
        df.select(
            "text", canonicalize_json(col("text"), parse_strict_json(col("text")))
        ).collect()
    )
    assert all(
        actual[text] == canonical
        for canonical, forms in equivalent_forms.items()
        for text in forms
    )
    assert actual == {text: plain_json(parse_json_exact(text)) for text in texts}
    assert all(
        parse_json_exact(actual[text]) == parse_json_exact(text) for text in texts
    )


def reference_validation_errors(tool, arguments):
    numbers = []
    try:
        json.loads(arguments, parse_int=numbers.append, parse_float=numbers.append)
    except ValueError:
        return ["not_json"]
    value = parse_json_exact(arguments)
    conditions = {
        "infinite_number": any(
            abs(float(number)) == float("inf") for number in numbers
        ),
        "$: type": tool == "echo" and not isinstance(value, dict),
        "$.x: required": tool == "add" and isinstance(value, dict) and "x" not in value,
        "$.x: type": tool == "add"
        and isinstance(value, dict)
        and not isinstance(value.get("x", Decimal()), Decimal),
    }
    return [name for name, failed in conditions.items() if failed]


def reference_records(calls, results):
    """Yield the expected records by linking, validating and serializing one row at a time."""
    matched_results = set()
    for conv_id, call_id, turn, tool, arguments in calls:
        candidates = [
            result for result in results if call_id and result[:2] == (conv_id, call_id)
        ]
        earliest_result = min(candidates, key=lambda result: result[2], default=None)
        matched_results.add(earliest_result)
        conditions = {
            "no_id": not call_id,
            "repeated_id": call_id
            and sum(call[:2] == (conv_id, call_id) for call in calls) > 1,
            "no_result": not earliest_result,
            "unknown_tool": tool not in TOOL_SCHEMAS,
        }
        problems = reference_validation_errors(tool, arguments) + [
            name for name, failed in conditions.items() if failed
        ]
        value = None if "not_json" in problems else parse_json_exact(arguments)
        record = {
            "arguments": value,
            "id": call_id,
            "result": earliest_result and earliest_result[3],
            "tool": tool,
        }
        yield conv_id, turn, tuple(sorted(problems)), plain_json(record)
    for conv_id, call_id, turn, content in results - matched_results:
        record = {"arguments": None, "id": call_id, "result": content, "tool": None}
        yield conv_id, turn, ("stray_result",), plain_json(record)


def test_records_match_reference_with_hot_key_and_duplicate_rows(spark, monkeypatch):
    monkeypatch.setattr(tool_calls, "LANE_ROWS", 20)
    rng = random.Random(1)
    ids = [
        (conv_id, call_id)
        for conv_id in (None, 1)
        for call_id in [None, *map(str, range(150))]
    ] + [(1, "7")] * 150
    calls = [
        (*rng.choice(ids), turn, rng.choice(["echo", "add", None]), random_json(rng))
        for turn in range(400)
    ]
    calls += [(1, None, 5, "add", "{oops")] * 200
    results = [
        (*rng.choice(ids), turn, rng.choice([None, "", f'"{turn}"']))
        for turn in range(400)
    ]
    rows = link(spark, [(*call, None) for call in calls], results + results[:1] * 200)
    actual = Counter(
        (row.conv_id, row.turn, tuple(row.problems), row.json) for row in rows
    )
    assert actual == Counter(reference_records(set(calls), set(results)))


def test_texts_are_shuffled_once(spark):
    texts = [random.Random(seed).randbytes(20_000).hex() for seed in range(100)]
    calls = [
        (1, str(i), i, "echo", json.dumps({"text": text}), [str(i - 1)])
        for i, text in enumerate(texts)
    ]
    with metered(spark) as metrics:
        link(spark, calls, [(1, str(i), i, text) for i, text in enumerate(texts)])
    assert metrics.bytes_shuffled < 1.1 * 2 * sum(map(len, texts))


def test_empty_tables(spark):
    assert link(spark, [], []) == []


def test_strict_parsing_requires_single_complete_json_value(spark):
    cases = {' {"b": 1, "a": 2} ': '{"a":2,"b":1}', "null": "null"}
    cases |= dict.fromkeys(
        ["", "{},", "{} {}", "{}] x", "1, 2", '{"a": 1, "a": 2}', "{'a': 1}", '"open']
    )
    df = spark.range(1).select(explode(lit(list(cases))).alias("text"))
    assert (
        dict(df.select("text", to_json(parse_strict_json(col("text")))).collect())
        == cases
    )


def test_digits_inside_strings_are_not_treated_as_numbers(spark):
    large_array = "[" + ",".join(['"1e999\\""', "-7"] * 100_000) + "]"
    cases = {
        r'["1.50", "-0", "1e999"]': (r'["1.50","-0","1e999"]', False),
        r'["\"", 1.50, "\\", -0]': (r'["\"",1.5,"\\",0]', False),
        r'{"\\": 1e999, "true": true}': (r'{"\\":1e+999,"true":true}', True),
        f"[{'9' * 18}, -{'9' * 19}, 1{'0' * 21}]": (
            f"[{'9' * 18},-{'9' * 19},1e+21]",
            False,
        ),
        large_array: (large_array, False),
    }
    text_col = col("text")
    df = spark.createDataFrame([(case,) for case in cases], "text string")
    actual = df.select(
        canonicalize_json(text_col, parse_strict_json(text_col)),
        has_infinite_number(text_col),
    ).collect()
    assert list(map(tuple, actual)) == list(cases.values())


@pytest.mark.parametrize("options", [[], ["1"], [1], ["a", None, [1], {"a": 1.5}]])
def test_enum_accepts_only_listed_values(spark, options):
    values = ["1", 1, "a", "A", "null", None, [1], "[1]", {"a": 1.5}, {}]
    df = spark.range(1).select(
        explode(lit(list(map(json.dumps, values)))).alias("text")
    )
    actual = df.select(
        schema_violations(parse_json("text"), {"enum": options})
    ).collect()
    assert [not violations for (violations,) in actual] == [
        value in options for value in values
    ]


def test_schema_keywords(spark):
    schema = {
        "type": "object",
        "required": ["n"],
        "additionalProperties": False,
        "properties": {
            "n": {"type": ["integer", "null"], "minimum": 1, "maximum": 5},
            "name": {"type": "string", "minLength": 2, "maxLength": 3, "pattern": "^a"},
            "tags": {"type": "array", "items": {"enum": ["é", 1]}},
            "flags": {"additionalProperties": {"type": "boolean"}},
        },
    }
    cases = {
        '{"n": 2.0, "name": "ab", "tags": ["\\u00e9", 1], "flags": {"on": true}}': [],
        '{"n": null}': [],
        '{"n": 1e0, "tags": [1.0, 10e-1, 0.1E1]}': [],
        "[]": ["$: type"],
        '{"other": 1}': ["$.n: required", "$.other: additionalProperties"],
        '{"n": 5.5, "name": "b"}': [
            "$.n: type",
            "$.n: maximum",
            "$.name: minLength",
            "$.name: pattern",
        ],
        '{"n": 0, "name": "abcd", "flags": {"on": 1}}': [
            "$.n: minimum",
            "$.name: maxLength",
            "$.flags.on: type",
        ],
        '{"n": "9", "name": 7}': ["$.n: type", "$.name: type"],
        '{"n": 1, "tags": [1, "1", null]}': ["$.tags[1]: enum", "$.tags[2]: enum"],
        '{"n": 1, "name": null, "tags": "é"}': ["$.name: type", "$.tags: type"],
    }
    df = spark.range(1).select(explode(lit(list(cases))).alias("text"))
    assert (
        dict(df.select("text", schema_violations(parse_json("text"), schema)).collect())
        == cases
    )
    with pytest.raises(UnusableInput, match="oneOf"):
        schema_violations(col("value"), {"oneOf": []})
