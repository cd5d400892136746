"""Near-duplicate detection using banded MinHash LSH, with star-shaped instead of all-pairs comparisons.

Identical shingle sets are deduplicated first. Each bucket is assigned a centre, the member that shares the most
buckets with other sets, and each set is compared with its most frequent centre. This resolves a group of any size
with one comparison per member.

Star comparisons can miss two members that are similar to each other but not to the centre. In buckets that still
contain multiple components, the outliers (members outside the largest component, ``strays`` in column names) are
therefore grouped into blocks with an inverted index. Each member that passes a size filter probes the block once to
get its exact overlaps. This finds every link within a bucket without materializing candidate pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    least,
    lit,
    mode,
    pmod,
)

from ladderkey.errors import UnusableInput
from ladderkey.llm import arrays, minhash
from ladderkey.llm.components import connected_components, local_components
from ladderkey.llm.frames import (
    StagedTable,
    with_row_key,
    staged,
    unwrap_docs,
    utf8_bytes,
)
from ladderkey.llm.overlaps import iter_overlap_counts
from ladderkey.operators.joins import join_salted, union_by_name
from ladderkey.workspace import SizedFrame

CHUNK_BYTES = 1 << 20
# Approximate shingle counts for the two sides of a tile: a block of outliers and a subset of the sets that probe it.
# The cost of a tile (outliers times probes) is also bounded, because each set counts as at least ``LEAST_SHINGLES``.
BLOCK_SHINGLES = 250_000
VISITOR_SHINGLES = 500_000
LEAST_SHINGLES = 1000

# Two sums over a set's shingle hashes, forming a 128-bit digest that identifies the set.
_DIGEST = ["plain_sum", "mixed_sum"]


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Transitively group documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split into words on ASCII whitespace, and A to Z are lowercased. Text shorter than ``shingle_words`` forms
    a single shingle. Every match is verified on the full sets. Adds ``n_shingles``, ``component_id`` (the group's
    minimum ID) and ``kept`` (whether the row has that ID). Null or blank text never matches.
    Rows are matched on text only, so IDs need not be unique; ``component_id`` is null only if all IDs in the group are.
    Existing columns with the output names are overwritten, and empty input produces empty output. Long texts are
    shingled without splitting, which needs task memory of about 30 times the text size.
    """
    rows = with_row_key(docs)
    grouped = rows.join(
        _build_duplicate_groups(rows, shingle_words, threshold).frame, "row"
    )
    grouped = grouped.withColumn("kept", expr("doc.doc_id <=> component_id"))
    return unwrap_docs(grouped, "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return one unchanged row with the minimum ID per ``group_near_duplicates`` group, even if it has exact copies."""
    rows = with_row_key(docs)
    representatives = _build_duplicate_groups(
        rows, shingle_words, threshold
    ).frame.filter("row = keeper")
    return (
        rows.dropDuplicates(["row"])
        .join(representatives, "row", "left_semi")
        .select("doc.*")
    )


def _build_duplicate_groups(
    rows: DataFrame, shingle_words: int, threshold: float
) -> StagedTable:
    """Return each distinct ``row`` with ``n_shingles``, ``component_id`` and its group's representative, ``keeper``."""
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise UnusableInput(
            "needs shingles of at least one word and a threshold above 0 and at most 1"
        )
    texts = rows.select(
        "row",
        col("doc.doc_id").cast("long").alias("doc_id"),
        utf8_bytes("doc.text").alias("text"),
    )
    sketches = staged(_compute_sketches(texts, shingle_words, threshold))
    labels = _cluster_sets(
        sketches.frame,
        texts,
        shingle_words,
        Fraction(threshold).limit_denominator(10_000),
    )

    # An unmatched set forms its own group, keyed by its digest.
    digests = sketches.frame.select(col("row").alias("set"), *_DIGEST).distinct()
    digest_labels = staged(digests.join(labels.lookup, "set").drop("set"))
    labelled = digest_labels.joined_to(sketches.frame.drop("buckets"), _DIGEST, "left")
    group_keys = {
        "component": coalesce("component", "plain_sum"),
        "apart": expr("nvl2(component, 0, mixed_sum)"),
    }
    labelled = staged(labelled.withColumns(group_keys).drop(*_DIGEST)).frame
    sketches.discard()
    first_rows = staged(
        labelled.groupBy(*group_keys).agg(
            expr("min(struct(doc_id IS NULL, doc_id, row)) AS first")
        )
    )
    columns = (
        "row",
        "size AS n_shingles",
        "first.doc_id AS component_id",
        "first.row AS keeper",
    )
    return staged(
        first_rows.joined_to(labelled, list(group_keys)).selectExpr(*columns).distinct()
    )


def _compute_sketches(
    texts: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.iter_text_chunks(batches, CHUNK_BYTES):
            sets = minhash.shingle_sets(chunk["text"], shingle_words)
            hashes = sets.values, arrays.mix64(sets.values)
            plain_sum, mixed_sum = (
                np.diff(arrays.lengths_to_offsets(h.view(np.int64))[sets.offsets])
                for h in hashes
            )
            yield pa.record_batch(
                {
                    "row": chunk["row"],
                    "doc_id": chunk["doc_id"],
                    "plain_sum": plain_sum,
                    "mixed_sum": np.where(
                        sets.lengths > 0, mixed_sum, chunk["row"].to_numpy()
                    ),
                    "size": sets.lengths,
                    "buckets": minhash.band_buckets(
                        sets, *minhash.choose_band_params(threshold)
                    ).to_arrow(),
                }
            )

    schema = "row long, doc_id long, plain_sum long, mixed_sum long, size long, buckets array<long>"
    return texts.mapInArrow(sketch_batches, schema)


def _cluster_sets(
    sketches: DataFrame, texts: DataFrame, shingle_words: int, threshold: Fraction
) -> StagedTable:
    """Return the ``component`` of each ``set`` that matches another. A set is identified by one of its row keys."""
    distinct_sets = staged(
        sketches.dropDuplicates(_DIGEST).selectExpr("row AS set", "size", "buckets")
    )
    entries = distinct_sets.frame.selectExpr(
        "set", "size", "explode(buckets) AS bucket"
    )
    bucket_sizes = staged(
        entries.groupBy("bucket").agg(count("*").alias("crowd")).filter("crowd > 1")
    )
    entries = staged(join_salted(entries, bucket_sizes.frame, ["bucket"])).frame
    distinct_sets.discard()
    scores = staged(entries.groupBy("set").agg(F.sum("crowd").alias("pull")))
    shingles = staged(
        _compute_shingle_sets(
            texts.withColumnRenamed("row", "set").join(scores.lookup, "set"),
            shingle_words,
        )
    )

    members = staged(
        entries.join(scores.lookup, "set").select("bucket", "set", "size", "pull")
    ).frame
    links = staged(
        _verify_pairs(
            staged(_star_candidate_pairs(members)).frame, shingles.frame, threshold
        )
    )
    labels = _label_components(links)
    members = _multi_component_bucket_members(members.drop("pull"), labels)
    members = _multi_component_bucket_members(
        _drop_unmatchable_sets(members.frame, shingles.frame, threshold), labels
    )
    if members.rows:
        labels = _label_components(
            links, staged(_find_missed_links(members.frame, shingles.frame, threshold))
        )
    shingles.discard()
    return labels


def _compute_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.iter_text_chunks(batches, CHUNK_BYTES):
            sets = minhash.shingle_sets(chunk["text"], shingle_words)
            signed_sets = sets._replace(values=sets.values.view(np.int64))
            yield pa.record_batch(
                {"set": chunk["set"], "shingles": signed_sets.to_arrow()}
            )

    return (
        texts.select("set", "text")
        .dropDuplicates(["set"])
        .mapInArrow(shingle_batches, "set long, shingles array<long>")
    )


def _meets_jaccard_threshold[Number](
    threshold: Fraction, overlap: Number, size: Number, other_size: Number
) -> Number:
    """Check whether the overlap and set sizes meet the Jaccard ``threshold``. Accepts columns or arrays of longs."""
    return threshold.denominator * overlap >= threshold.numerator * (
        size + other_size - overlap
    )


def _star_candidate_pairs(members: DataFrame) -> DataFrame:
    """Pair each set (``a``) with the most frequent centre (``b``) across its buckets."""
    centres = staged(
        members.groupBy("bucket").agg(expr("max(struct(pull, set)).set AS centre"))
    )
    candidates = join_salted(members, centres.frame, ["bucket"]).filter("set != centre")
    return candidates.groupBy(col("set").alias("a")).agg(
        mode("centre", deterministic=True).alias("b")
    )


def _verify_pairs(
    pairs: DataFrame, shingles: DataFrame, threshold: Fraction
) -> DataFrame:
    joined = join_salted(pairs, shingles.toDF("b", "theirs"), ["b"]).join(
        shingles.toDF("a", "ours"), "a"
    )
    sizes = (
        F.size(elements).cast("long")
        for elements in (array_intersect("ours", "theirs"), "ours", "theirs")
    )
    return joined.filter(_meets_jaccard_threshold(threshold, *sizes)).select("a", "b")


def _label_components(*links: StagedTable) -> StagedTable:
    edges = SizedFrame(
        union_by_name(*(table.frame for table in links)),
        sum(table.rows for table in links),
    )
    return staged(connected_components(edges).withColumnRenamed("node", "set"))


def _multi_component_bucket_members(
    members: DataFrame, labels: StagedTable
) -> StagedTable:
    """Return the members of buckets that contain multiple components.

    Adds each member's ``component``, the bucket's ``largest`` component and the member count outside it (``strays``).
    """
    labelled = members.drop("component", "largest", "strays").join(
        labels.lookup, "set", "left"
    )
    labelled = labelled.withColumn("component", coalesce("component", "set"))
    counts_by_bucket = labelled.groupBy("bucket", "component").count().groupBy("bucket")
    largest = expr("max(struct(count, component)).component AS largest")
    buckets = counts_by_bucket.agg(largest, expr("sum(count) - max(count) AS strays"))
    return staged(staged(buckets.filter("strays > 0")).joined_to(labelled, ["bucket"]))


def _drop_unmatchable_sets(
    members: DataFrame, shingles: DataFrame, threshold: Fraction
) -> DataFrame:
    """Drop sets that have too many unique shingles to reach ``threshold`` with any other member.

    This avoids comparing the many documents that share a long passage and little else. The remaining sets get a
    ``shared`` shingle count, which is an upper bound on their overlap with any other member.
    """
    postings = shingles.join(members, "set", "left_semi").selectExpr(
        "set", "explode(shingles) AS shingle"
    )
    frequencies = postings.groupBy("shingle").agg(
        count("*").alias("users"), F.min("set").alias("set")
    )
    unique_counts = staged(
        frequencies.filter("users = 1").groupBy("set").agg(count("*").alias("own"))
    )
    members = members.join(unique_counts.lookup, "set", "left").withColumn(
        "shared", expr("size - coalesce(own, 0)")
    )
    return members.filter(
        _meets_jaccard_threshold(threshold, *map(col, ("shared", "size", "shared")))
    ).drop("own")


def _find_missed_links(
    members: DataFrame, shingles: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return links between components that cover all matches missed by the star comparisons."""

    def find_tile_links(tile: pa.Table) -> pa.Table:
        outliers = tile.filter(tile["is_stray"])
        probes = tile.filter(pc.invert(tile["is_stray"]))
        indexed = arrays.RaggedArray.of(outliers["shingles"])
        probe_sets = arrays.RaggedArray.of(probes["shingles"])
        probe_labels = probes["component"].to_numpy()
        outlier_labels = outliers["component"].to_numpy()
        sizes = probe_sets.lengths
        forest = np.zeros((2, 0), np.int64)
        for batch, overlap in iter_overlap_counts(indexed, probe_sets):
            rows, cols = _meets_jaccard_threshold(
                threshold, overlap, sizes[batch, None], indexed.lengths
            ).nonzero()
            forest = np.stack(
                local_components(
                    np.hstack(
                        [forest, [probe_labels[batch][rows], outlier_labels[cols]]]
                    )
                )
            )
        return pa.table(dict(zip("ab", forest[:, forest[0] != forest[1]])))

    tiles = _assign_comparison_blocks(members, threshold).join(shingles, "set")
    return tiles.groupBy("block", "lane").applyInArrow(
        find_tile_links, "a long, b long"
    )


def _assign_comparison_blocks(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign each outlier to one ``block`` and route each member to the blocks of the outliers in its buckets.

    Outliers anchored to the same component are co-located up to the block size, so each member probes few blocks.
    Small groups share a block, and a block with many probes is replicated across several ``lane`` values to keep
    tile sizes balanced.
    """
    outliers = members.filter("component != largest")
    weight = f"sum(greatest(size, {LEAST_SHINGLES}))"
    anchors = outliers.groupBy("set", "component", "size").agg(
        expr("max(struct(strays, largest)).largest AS home")
    )
    anchors = staged(anchors).frame
    (n_blocks,) = anchors.selectExpr(f"{weight} div {BLOCK_SHINGLES} + 1").first()
    assigned = _split_groups(anchors, "home", f"{weight} div {BLOCK_SHINGLES}")
    assigned = staged(
        assigned.selectExpr(
            "set", "component", f"(pmod(home, {n_blocks}) + part) % {n_blocks} AS block"
        )
    ).frame

    agg_exprs = (
        "collect_set(block) AS blocks",
        "min(size) AS least_size",
        "max(shared) AS most_shared",
    )
    bucket_stats = staged(
        outliers.join(assigned, "set").groupBy("bucket").agg(*map(expr, agg_exprs))
    )
    can_match = _meets_jaccard_threshold(
        threshold, least("shared", "most_shared"), col("size"), col("least_size")
    )
    probes = (
        join_salted(members, bucket_stats.frame, ["bucket"])
        .filter(can_match)
        .groupBy("set", "component", "size")
    )
    probes = staged(
        probes.agg(
            explode(array_distinct(flatten(collect_list("blocks")))).alias("block")
        )
    ).frame
    probes = _split_groups(probes, "block", f"{weight} div {VISITOR_SHINGLES}")
    probes = probes.selectExpr("set", "component", "block", "part AS lane")
    replicas = assigned.join(probes.select("block", "lane").distinct(), "block")
    return union_by_name(
        replicas.withColumn("is_stray", lit(True)),
        probes.withColumn("is_stray", lit(False)),
    )


def _split_groups(sets: DataFrame, group_col: str, extra_parts_expr: str) -> DataFrame:
    """Assign each set a ``part`` within its group. The aggregate ``extra_parts_expr`` is the part count minus one."""
    part_counts = staged(
        sets.groupBy(group_col).agg(expr(f"{extra_parts_expr} + 1 AS parts"))
    )
    return part_counts.joined_to(sets, [group_col]).withColumn(
        "part", pmod("set", "parts")
    )
