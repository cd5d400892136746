"""Test the output, input validation and rerun behavior of the CSV jobs. Corrupt files are synthetic."""

import csv
import gzip
import random
import re
import zlib

import pytest

from ladderkey.cli import main
from ladderkey.errors import InvalidKeyError, UnusableInput
from ladderkey.jobs.csv_keys import (
    build_key_file,
    encode_csv,
    ingest_csv,
    reload_buckets,
    resume_key_file,
)
from ladderkey.operators.curve import build_curve
from ladderkey.operators.splitting import split
from ladderkey.plans.catalog import all_queries
from ladderkey.sources import deliveries
from ladderkey.sources.deliveries import (
    BRANCH_FILES,
    CsvLayout,
    CsvDelivery,
    audit_archived_files,
    restore_files,
)
from ladderkey.sources.key_files import load_key
from ladderkey.sources.member_files import read_members, write_members
from tests.comparing import collect_sorted_tuples
from tests.metering import metered
from tests.odd_tables import HEADER, write_tables

# Expected key for the values 0, 1 and 3 at threshold 2. The arithmetic is exact, so it can be compared as text.
_PACKED = '"0,1,0.0,1.0,1.0,0.0,4.0,2.0,2.0,2,1,1,2,1.0,3.0,2.0,-1.0,-1.0,2.0,2.0,2,2"'
KEY_LINES = [
    "bucketId,listWidth,minId,maxId,minValue,maxValue,width,quadraticCoefficient,ScaleFactor,listBucketValue,"
    "listQuadraticCoefficient,listScaleFactor,minRemainListValue,maxRemainListValue,minEncryptedValue,"
    "maxEncryptedValue,minPredict,maxPredict,minPlaintext,flatMinValue",
    f'1,1.0,0,1,0.0,1.0,1.0,0.0,4.0,{_PACKED},0.0,4.0,"0.0,0.0,4.0","0.0,0.0,4.0",0.0,4.0,0.0,4.0,0.0,0.0',
    f'2,"1.0,2.0",1,2,1.0,3.0,2.0,-1.0,-1.0,{_PACKED},"0.0,-1.0","4.0,-1.0","0.0,0.0,4.0","0.0,0.0,4.0",'
    "4.0,6.0,-0.0,6.0,0.0,0.0",
]
MEMBER_LINES = [
    "id,value,gradient,intercept,minId,maxId,minValue,maxValue,width",
    "0,0.0,1.0,0.0,0,1,0.0,1.0,1.0",
    "1,1.0,1.0,0.0,0,1,0.0,1.0,1.0",
    "1,1.0,2.0,-1.0,1,2,1.0,3.0,2.0",
    "2,3.0,2.0,-1.0,1,2,1.0,3.0,2.0",
]


def write_files(folder, **files):
    folder.mkdir()
    for name, lines in files.items():
        (folder / f"{name}.csv").write_text("".join(f"{line}\n" for line in lines))
    return str(folder)


def read_part_files(folder):
    return [path.read_text().splitlines() for path in sorted(folder.glob("part-*"))]


@pytest.fixture
def delivery(tmp_path):
    first = ["name,Value", " a ,3", '"b, c",0', "d,N/A"]
    second = ["NAME,VALUE", "", "e,1e0", "f,inf", "g"]
    return write_files(
        tmp_path / "in",
        first=first,
        again=first[:1],
        second=second,
        other=["name;value", "h,99"],
    )


def test_build_writes_single_key_file_with_exact_contents(
    spark, delivery, tmp_path, either_plan
):
    build_key_file(spark, delivery, f"{tmp_path}/key", 3, f"{tmp_path}/members")
    assert (
        main(
            [
                "build-key-file",
                delivery,
                f"{tmp_path}/key",
                "2",
                "--members-path",
                f"{tmp_path}/members",
            ]
        )
        == 0
    )
    assert read_part_files(tmp_path / "key") == [KEY_LINES]
    member_files = read_part_files(tmp_path / "members")
    assert {lines[0] for lines in member_files} == {MEMBER_LINES[0]}
    assert (
        sorted(line for lines in member_files for line in lines[1:]) == MEMBER_LINES[1:]
    )


def test_failed_build_preserves_existing_key(spark, tmp_path, capsys):
    key_dir = write_files(tmp_path / "key", **{"part-0": KEY_LINES})
    narrow_range_dir = write_files(
        tmp_path / "in", values=["value", "100", "101", "103", "108"]
    )
    assert main(["build-key-file", narrow_range_dir, key_dir, "4"]) == 1
    assert "failed lookup in bucket 1" in capsys.readouterr().err
    assert read_part_files(tmp_path / "key") == [KEY_LINES]


@pytest.mark.parametrize(
    ("lines", "threshold"),
    [(["value", "1", "2"], 0), (["value", "5", "5.0"], 3), (["price", "1", "2"], 3)],
)
def test_invalid_input_writes_no_output(spark, tmp_path, lines, threshold):
    with pytest.raises(UnusableInput):
        build_key_file(
            spark,
            write_files(tmp_path / "in", values=lines),
            str(tmp_path / "key"),
            threshold,
        )
    assert [path.name for path in tmp_path.iterdir()] == ["in"]


def test_resume_deduplicates_member_rows(spark, delivery, tmp_path):
    members_dir = write_files(
        tmp_path / "members", once=MEMBER_LINES, twice=MEMBER_LINES[:4]
    )
    resume_key_file(spark, delivery, str(tmp_path / "key"), members_dir)
    assert read_part_files(tmp_path / "key") == [KEY_LINES]


@pytest.mark.parametrize(
    ("kept", "fault"),
    [
        ([1, 2, 4], "bucket 2 .* lacks members"),
        ([3, 4], "gap"),
        ([1, 2], "1 input rows lie out"),
        ([], "no buckets"),
    ],
)
def test_reload_rejects_incomplete_member_files(numbers, tmp_path, kept, fault):
    members_dir = write_files(
        tmp_path / "members", some=[MEMBER_LINES[i] for i in [0, *kept]]
    )
    with pytest.raises(InvalidKeyError, match=fault):
        reload_buckets(numbers([0, 1, 3]), members_dir)


def test_doubles_round_trip_through_member_files(spark, numbers, tmp_path):
    values = [-1e300, 5e-324, 0.1, 0.30000000000000004, 2e23, 4.000000000000001e18]
    write_members(split(build_curve(numbers(values)), 3), str(tmp_path / "members"))
    assert {
        row.value for row in read_members(spark, str(tmp_path / "members")).collect()
    } == set(values)


def test_encoded_files_contain_codes_and_omit_plaintext(spark, delivery, tmp_path):
    key_dir = write_files(tmp_path / "key", key=KEY_LINES)
    for _ in range(2):
        encode_csv(spark, delivery, key_dir, str(tmp_path / "out"))
    files = [list(csv.reader(lines)) for lines in read_part_files(tmp_path / "out")]
    assert all(rows[0] == ["name", "bucket_id", "code"] for rows in files)
    output_rows = sorted(row for rows in files for row in rows[1:])
    assert output_rows == [[" a ", "2", "6.0"], ["b, c", "1", "0.0"], ["e", "1", "4.0"]]


@pytest.mark.parametrize(
    "lines",
    [
        [line.rpartition(",")[0] for line in KEY_LINES],
        [*KEY_LINES[:2], KEY_LINES[2].replace(",1,2,1.0,3.0,", ",1,2,1.5,3.0,", 1)],
        [*KEY_LINES[:2], KEY_LINES[2].replace(",4.0,6.0,", ",,6.0,")],
        [KEY_LINES[0], KEY_LINES[2]],
        KEY_LINES[:1],
    ],
    ids=["missing column", "gap", "missing bound", "missing bucket", "no buckets"],
)
def test_load_key_rejects_corrupt_file(spark, tmp_path, lines):
    with pytest.raises(InvalidKeyError):
        load_key(spark, write_files(tmp_path / "key", key=lines))


def test_ingest_quarantines_with_reasons(spark, delivery, tmp_path):
    accepted_df = ingest_csv(spark, delivery, str(tmp_path / "out"))
    assert collect_sorted_tuples(accepted_df) == [
        (" a ", 3.0),
        ("b, c", 0.0),
        ("e", 1.0),
    ]
    rejected_files_df = spark.read.parquet(f"{tmp_path}/out/refused_files")
    quarantined_df = spark.read.parquet(f"{tmp_path}/out/lines/outcome=quarantined")
    assert collect_sorted_tuples(rejected_files_df) == [
        (f"file:{delivery}/other.csv", "wrong_header")
    ]
    expected = [
        ("d", "N/A", "not_a_number"),
        ("f", "inf", "infinite"),
        ("g", None, "no_value"),
    ]
    assert (
        collect_sorted_tuples(quarantined_df, "name", "value_text", "reason")
        == expected
    )


def test_accepts_any_header_with_value_column(spark, tmp_path):
    folder = write_files(
        tmp_path / "in put", odd=[',"a,b",x.y,X.Y,"value"', "0,1,2,3,4"]
    )
    (row,) = CsvDelivery(spark, folder).accepted().collect()
    assert row.asDict() == {"_c0": "0", "a,b": "1", "x.y": "2", "_c3": "3", "value": 4}


def test_only_first_line_is_header_in_multi_split_file(spark, tmp_path):
    body = [line for i in range(500) for line in (f"x,{i}", "a,value")]
    folder = write_files(
        tmp_path / "in", good=["a,value", *body], bad=["b,value", *body]
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        delivery = CsvDelivery(spark, folder, CsvLayout(("a", "value")))
        assert (
            delivery.refused.rows,
            delivery.accepted().count(),
            delivery.rejected().count(),
        ) == (1, 500, 500)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize(
    "layout", [CsvLayout(("a", "value")), None], ids=["given layout", "found layout"]
)
@pytest.mark.parametrize(
    "table", [CsvDelivery.text, CsvDelivery.judged, CsvDelivery.accepted]
)
def test_data_lines_are_read_once_and_never_shuffled(spark, tmp_path, layout, table):
    body = [*(f"x,{i}" for i in range(5000)), "a,value"]
    folder = write_files(
        tmp_path / "in",
        one=["a,value", *body],
        two=["a,value", *body],
        bad=["b;value", *body],
    )
    with metered(spark) as header_metrics:
        delivery = CsvDelivery(spark, folder, layout)
    with metered(spark) as scan_metrics:
        row_count = table(delivery).toArrow().num_rows
    assert row_count == (10_000 if table is CsvDelivery.accepted else 10_002)
    assert header_metrics.rows_read <= 3 * 3
    assert 3 * 5002 <= scan_metrics.rows_read <= 3 * 5003
    assert scan_metrics.rows_shuffled == 0


@pytest.mark.parametrize(
    "suffix, compress",
    [("csv", bytes), ("csv.gz", gzip.compress), ("deflate", zlib.compress)],
)
def test_header_detection_handles_codecs_line_endings_and_special_file_names(
    spark, tmp_path, suffix, compress
):
    long_name = "a" * 10_000
    files = {
        "é 100%": f"\N{BOM}{long_name},value\r\nx,1\r\n",
        "cr": f"{long_name},value\rx,2",
        "b+d #1": "b,value\nx,3",
    }
    for name, text in files.items():
        (tmp_path / f"{name}.{suffix}").write_bytes(compress(text.encode()))
    delivery = CsvDelivery(spark, str(tmp_path))
    assert (delivery.refused.rows, collect_sorted_tuples(delivery.text(), "value")) == (
        1,
        [("1",), ("2",)],
    )


def test_numeric_header_is_skipped_but_repeated_header_is_data(spark, tmp_path):
    folder = write_files(
        tmp_path / "in", years=["name,2024", "a,5", "name,2024"], empty=[]
    )
    delivery = CsvDelivery(spark, folder, CsvLayout(("name", "2024"), "2024"))
    assert (delivery.refused.rows, collect_sorted_tuples(delivery.accepted())) == (
        1,
        [("a", 5), ("name", 2024)],
    )


def test_large_archived_file_is_restored_by_multiple_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(deliveries, "PART_LINES", (100, 100))
    files = {
        1: [HEADER, *(f"r,b,{i}" for i in range(950)), HEADER],
        2: ["wrong", *[HEADER] * 299],
        3: [HEADER],
    }
    rows = [
        (file_id, line_no, line)
        for file_id, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    scanned_df = all_queries()["csv_scan"](
        spark, write_tables(tmp_path, {"csv_lines": rows})
    )
    assert collect_sorted_tuples(scanned_df, "file_id", "value") == sorted(
        (1, str(value)) for value in [*range(950), "value"]
    )
    assert sum("file_id=1/" in name for name in scanned_df.inputFiles()) == 10


def test_archived_lines_are_restored_in_order(spark, tmp_path):
    archive_df = spark.range(3000).selectExpr(
        "id % 3 AS file_id", "id div 3 + 1 AS line_no", "string(id) AS line_text"
    )
    restore_files(
        archive_df.orderBy("line_text").repartition(5), str(tmp_path / "files")
    )
    for file_id in range(3):
        assert read_part_files(tmp_path / "files" / f"file_id={file_id}") == [
            [str(i) for i in range(file_id, 3000, 3)]
        ]


def test_parser_unquotes_fields_and_tolerates_malformed_lines(spark):
    expected_by_line = {
        r'"a,\"b\"","",7,"x\\"': ('a,"b"', None, "7", "x\\"),
        '"one"': ("one", None, None, None),
        ", ,,d,e": (None, " ", None, "d"),
        '"open,b,3': ('"open', "b", "3", None),
        '"a"b,"c\N{LINE SEPARATOR}",3,': ('"a"b', "c\N{LINE SEPARATOR}", "3", None),
        '"' + r"\"," * 100_000 + '",b': ('",' * 100_000, "b", None, None),
    }
    parsed_df = BRANCH_FILES.as_fields(
        spark.createDataFrame(
            [(line,) for line in expected_by_line], "line_text string"
        )
    )
    assert list(map(tuple, parsed_df.collect())) == list(expected_by_line.values())


def test_quoted_and_unquoted_fields_round_trip(spark):
    rng = random.Random(0)

    def serialize_field(field):
        omit_quotes = not re.search(r'[,"\\]', field) and rng.random() < 0.7
        return field if omit_quotes else '"' + re.sub(r'["\\]', r"\\\g<0>", field) + '"'

    def make_random_field():
        return "".join(rng.choices('ab é7,"\\', k=rng.randrange(4)))

    records = [
        [make_random_field() for _ in range(rng.randrange(1, 7))] for _ in range(2000)
    ]
    lines_df = spark.createDataFrame(
        [(",".join(map(serialize_field, record)),) for record in records],
        "line_text string",
    )
    expected = [
        tuple(field or None for field in [*record, "", "", ""][:4])
        for record in records
    ]
    assert list(map(tuple, BRANCH_FILES.as_fields(lines_df).collect())) == expected


@pytest.mark.parametrize(
    "table", [CsvDelivery.text, CsvDelivery.judged, CsvDelivery.accepted]
)
def test_line_is_tokenized_once_for_all_fields(spark, tmp_path, table):
    folder = write_files(tmp_path / "in", one=[HEADER, 'a,"b",3,d'])
    plan = (
        table(CsvDelivery(spark, folder))
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert (plan.count("regexp_extract_all("), plan.count(" split(")) == (1, 1)


@pytest.mark.parametrize(
    ("query", "column", "expected"),
    [
        ("ingest_csv_values", "value", [0, 1, 3]),
        ("build_key_file", "max_value", [1, 3]),
        ("encode_csv_with_key_file", "bucket_id", [1, 1, 2]),
        ("audit_csv_files", "accepted_lines", [3]),
        ("stream_csv_value_counts", "value", [0, 1, 3]),
        ("csv_scan", "value", ["0", "1", "3"]),
        ("cast_values", "value", [0, 1, 3]),
    ],
)
def test_handles_lines_with_a_million_extra_fields(
    spark, tmp_path, monkeypatch, query, column, expected
):
    monkeypatch.setattr("ladderkey.jobs.csv_keys.compat_threshold", lambda _: 2)
    lines = [
        HEADER,
        "a,b,0",
        "a,b,1" + ",x" * 1_000_000,
        '"a,",b,3' + ',"x"' * 1_000_000,
    ]
    folder = write_tables(
        tmp_path,
        {"csv_lines": [(1, line_no, line) for line_no, line in enumerate(lines, 1)]},
    )
    assert collect_sorted_tuples(all_queries()[query](spark, folder), column) == [
        (value,) for value in expected
    ]


def test_hash_collision_does_not_mark_files_as_duplicates(spark, either_plan):
    # These two lines were constructed to have the same xxhash64.
    line_a = "a,b,7,rr!!!A}LT#xxxxxxxxxxxxxxxxxxxxxxxx!!!!g!a8xxxxxxxxxxxxxxxx"
    line_b = "a,b,7,rr5#j!!!!$xxxxxxxxxxxxxxxxxxxxxxxx!!!!!1!!xxxxxxxxxxxxxxxx"
    files = enumerate([line_a, line_b, line_a, line_b, line_b, line_a], 1)
    rows = [
        (file_id, line_no, text)
        for file_id, line in files
        for line_no, text in enumerate([HEADER, line], 1)
    ]
    archive_df = spark.createDataFrame(
        rows, "file_id long, line_no long, line_text string"
    )
    assert archive_df.selectExpr("xxhash64(line_no, line_text)").distinct().count() == 2
    duplicates = collect_sorted_tuples(
        audit_archived_files(archive_df, BRANCH_FILES), "file_id", "copy_of"
    )
    assert duplicates == [(1, None), (2, None), (3, 1), (4, 2), (5, 2), (6, 1)]
