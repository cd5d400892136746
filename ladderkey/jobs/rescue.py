"""Repair jobs for an encoded store: migrate compat codes, recover missing key ids, and rebuild the key for new data.

Each distinct code is resolved once and the result is joined back to its rows. These jobs never write decoded values
to their outputs or modify their sources, so an interrupted job is safe to rerun.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, collect_set, expr, lit, sort_array

from ladderkey.errors import LadderKeyError
from ladderkey.functions.numbers import round_to_decimals, with_number
from ladderkey.jobs.protect import check_row_count, read_key
from ladderkey.jobs.store import next_key_id
from ladderkey.operators.curve import build_curve_from_counts
from ladderkey.operators.joins import join_unsized, union_by_name
from ladderkey.operators.key_ring import (
    COMPAT,
    KeyRing,
    cross_join_keys,
    key_filter_sql,
)
from ladderkey.operators.ranking import count_by
from ladderkey.operators.scaling import build_validated_monotone_key
from ladderkey.operators.splitting import check_threshold, split
from ladderkey.sources.files import (
    check_outputs_disjoint_from_tables,
    glob_paths,
    resolve_hadoop_path,
    write_table,
)
from ladderkey.workspace import materialize_with_metrics


def migrate_compat_codes(
    store: DataFrame, ring: KeyRing, output_path: str, unresolved_path: str
) -> DataFrame:
    """Write a copy of the store with every unambiguous compat code re-encoded with the current key.

    Rows with a compat key get ``candidates``, the number of distinct values their code decodes to across that key's
    buckets, and a ``status``: ``moved``, ``ambiguous``, ``unreadable``, or ``out_of_range`` for the current key.
    Unmigrated rows are left unchanged and also written to ``unresolved_path`` with their candidate ``buckets``.
    """
    check_outputs_disjoint_from_tables(
        [store, *ring.tables], output_path, unresolved_path
    )
    current_key_id = ring.current.key_id
    compat_keys = [key for key in ring.keys if key.mode == COMPAT]
    store = store.drop("old_key_id", "candidates", "status", "buckets")
    candidates = ring.open(compat_keys).with_every_reading(
        store.filter(key_filter_sql(compat_keys)).select("key_id", "code").distinct()
    )
    decoded = candidates.groupBy(
        col("key_id").alias("old_key_id"), col("code").alias("_old_code")
    ).agg(
        expr("count(DISTINCT value) AS candidates"),
        expr("sort_array(collect_set(bucket_no)) AS buckets"),
        expr("IF(min(value) = max(value), min(value), NULL) AS value"),
    )
    key, decoded = ring.under_current(decoded)
    code_mapping = key.encode(decoded, code="_new_code").drop(
        "value", "key_id", "bucket_no"
    )

    rows = store.withColumns({"old_key_id": col("key_id"), "_old_code": col("code")})
    status = f"""CASE WHEN NOT {key_filter_sql(compat_keys)} THEN NULL WHEN candidates IS NULL THEN 'unreadable'
                      WHEN candidates > 1 THEN 'ambiguous'
                      WHEN _new_code IS NULL THEN 'out_of_range' ELSE 'moved' END"""
    result_columns = {
        "status": expr(status),
        "candidates": expr(
            f"IF({key_filter_sql(compat_keys)}, coalesce(candidates, 0), NULL)"
        ),
        "key_id": expr(f"nvl2(_new_code, {current_key_id}L, key_id)"),
        "code": coalesce("_new_code", "code"),
    }
    rows = join_unsized(
        rows, code_mapping, ["old_key_id", "_old_code"], "left"
    ).withColumns(result_columns)
    written = write_table(rows.drop("_old_code", "_new_code"), output_path)
    check_row_count(written, store.count())
    write_table(written.filter("status != 'moved'"), unresolved_path)
    return written


def recover_key_ids(
    store: DataFrame,
    ring: KeyRing,
    decimals: int,
    output_path: str,
    unresolved_path: str,
) -> DataFrame:
    """Write a copy of the store, backfilling a null or unknown ``key_id`` where exactly one key matches the code.

    A key matches if the code round-trips: one of its decoded values, rounded to ``decimals``, encodes to exactly the
    same double. This is very unlikely with the wrong key. Affected rows get the match count in ``fitting_keys`` and a
    ``status``: ``recovered``, ``ambiguous`` or ``lost``. Ambiguous and lost rows are also written to
    ``unresolved_path`` with their ``fitting_key_ids``.
    """
    check_outputs_disjoint_from_tables(
        [store, *ring.tables], output_path, unresolved_path
    )
    keys = ring.open(ring.keys)
    is_known = key_filter_sql(ring.keys)
    store = store.drop("old_key_id", "fitting_keys", "fitting_key_ids", "status")
    candidates = keys.with_every_reading(
        cross_join_keys(
            store.filter(f"NOT {is_known}").select("code").distinct(), ring.keys
        )
    )
    reencoded = keys.encode(
        candidates.withColumn("value", expr(round_to_decimals("value", decimals))),
        code="_lost_code",
    )
    matching_key_ids = sort_array(collect_set("key_id")).alias("fitting_key_ids")
    key_matches = (
        reencoded.filter("_lost_code = code")
        .groupBy("_lost_code")
        .agg(matching_key_ids)
    )

    rows = store.withColumns(
        {"old_key_id": col("key_id"), "_lost_code": expr(f"IF({is_known}, NULL, code)")}
    )
    rows = join_unsized(rows, key_matches, ["_lost_code"], "left").drop("_lost_code")
    rows = rows.withColumn(
        "fitting_keys",
        expr(f"IF({is_known}, NULL, coalesce(array_size(fitting_key_ids), 0L))"),
    )
    status = "CASE sign(fitting_keys - 1) WHEN -1 THEN 'lost' WHEN 0 THEN 'recovered' WHEN 1 THEN 'ambiguous' END"
    result_columns = {
        "status": expr(status),
        "key_id": expr("IF(fitting_keys = 1, fitting_key_ids[0], key_id)"),
    }
    written = write_table(rows.withColumns(result_columns), output_path)
    check_row_count(written, store.count())
    write_table(written.filter("status != 'recovered'"), unresolved_path)
    return written


def renew_store_key(
    store: DataFrame,
    records: DataFrame,
    ring: KeyRing,
    threshold: int,
    decimals: int,
    versions_path: str,
    path: str,
) -> DataFrame:
    """Build a key from the store and new ``records``, encode both with it, and return the rows written to ``path``.

    Decoded values are rounded to ``decimals`` so that equal values from different keys compare equal again. ``store``
    under ``path`` contains each row's ``origin``, ``row_id``, ``account_id``, ``key_id``, ``bucket_id`` and ``code``.
    Records that share an id are assumed to be duplicates. ``without_number`` lists the rows with no numeric value,
    along with the ``reason`` and any previous key and code. The key is saved as a new version at ``versions_path``,
    unless an interrupted run already saved the same key.
    """
    check_threshold(threshold)
    check_outputs_disjoint_from_tables(
        [store, records, *ring.tables], versions_path, path
    )
    decoded_exprs = (
        "key_id AS old_key_id",
        "code AS old_code",
        "status AS reason",
        f"{round_to_decimals('value', decimals)} AS value",
    )
    stored_rows = ring.decode(store).selectExpr(
        "'stored' AS origin", "coded_id AS row_id", "account_id", *decoded_exprs
    )
    new_rows = (
        with_number(records)
        .selectExpr("'new' AS origin", "record_id AS row_id", "account_id", "value")
        .distinct()
    )
    rows = union_by_name(stored_rows, new_rows.withColumn("reason", lit("no_number")))

    key_id = _get_or_create_key_version(
        count_by(rows.filter("value IS NOT NULL"), "value"),
        threshold,
        ring,
        versions_path,
    )
    encoded = read_key(store.sparkSession, f"{versions_path}/key_id={key_id}").encode(
        rows
    )
    encoded_exprs = f"nvl2(code, {key_id}L, NULL) AS key_id", "bucket_id", "code"
    written = write_table(
        encoded.selectExpr("origin", "row_id", "account_id", *encoded_exprs),
        f"{path}/store",
    )
    check_row_count(
        written, store.count() + records.select("record_id").distinct().count()
    )
    write_table(rows.filter("value IS NULL").drop("value"), f"{path}/without_number")
    return written


def _get_or_create_key_version(
    counts: DataFrame, threshold: int, ring: KeyRing, versions_path: str
) -> int:
    """Return the id of the key version for these value counts, building and saving the key if needed.

    A version is committed by renaming its staging directory, so readers never see a partial write.
    """
    spark = counts.sparkSession
    counts, metrics = materialize_with_metrics(
        counts, digest=f"hex(bit_xor(xxhash64(value, cnt, {threshold})))"
    )
    marker_name = f"_built_from_{metrics['digest']}"
    if marker_paths := glob_paths(spark, f"{versions_path}/key_id=*/{marker_name}"):
        return int(marker_paths[0].removesuffix(f"/{marker_name}").rpartition("=")[2])
    staging_path = f"{versions_path}/_unfinished/{uuid.uuid4().hex}"
    write_table(
        build_validated_monotone_key(
            split(build_curve_from_counts(counts), threshold).leaves()
        ).frame,
        staging_path,
    )
    key_id, (file_system, staging_dir) = next_key_id(
        ring, versions_path
    ), resolve_hadoop_path(spark, staging_path)
    file_system.createNewFile(
        resolve_hadoop_path(spark, f"{staging_path}/{marker_name}")[1]
    )
    if not file_system.rename(
        staging_dir, resolve_hadoop_path(spark, f"{versions_path}/key_id={key_id}")[1]
    ):
        raise LadderKeyError(f"the key could not be stored as version {key_id}")
    return key_id
