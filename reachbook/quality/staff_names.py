"""Find misspelled staff names, which the agent report drops because it matches names exactly.

Names are normalized to lowercase without whitespace. Candidate pairs come from blocking on
signatures that any two similar names must share, so no match is missed. Oversized blocks are
split again on the text their signature omits, which avoids an all-pairs comparison.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    levenshtein,
    monotonically_increasing_id,
    sha2,
    unhex,
)

from reachbook.functions.labels import STAFF
from reachbook.functions.text import normalize_name
from reachbook.operators.components import connected_components
from reachbook.operators.pseudonyms import count_identifiers
from reachbook.operators.queue import filter_rows_with_account
from reachbook.operators.skew import lookup_join
from reachbook.sources.tables import read_tables
from reachbook.storage.folders import materialize

_MAX_EDITS = 2

# A name has about length^2 / 2 deletion signatures, so longer names use segment signatures.
_SHORT_NAME_LENGTH = 40
_NUM_SEGMENTS = 12
# A segment signature's block is split again if it has more owners than this.
_BLOCK_SIZE_THRESHOLD = 2


def _extract_staff_names(queue: DataFrame, calls: DataFrame) -> DataFrame:
    names = count_identifiers(queue, calls, [STAFF]).withColumnRenamed(
        "real_value", "staff_name"
    )
    return materialize(names.withColumn("form", normalize_name("staff_name")), "names")


def _build_deletion_signatures(names: DataFrame) -> DataFrame:
    """Hash every variant of ``part`` with up to two characters deleted.

    Strings within two edits share a variant. Deleting at the position past the end is a no-op.
    """
    return (
        names.withColumn("one", expr("explode(sequence(1, length(part) + 1))"))
        .withColumn("rest", expr("overlay(part, '', one, 1)"))
        .withColumn("two", expr("explode(sequence(one, length(rest) + 1))"))
        .selectExpr(
            "form", "xxhash64(signature, overlay(rest, '', two, 1)) AS signature"
        )
    )


def _build_segment_signatures(names: DataFrame, edited: bool) -> DataFrame:
    """Hash ``part`` with each pair of segments omitted. Two edits affect at most two segments.

    For an ``edited`` string, the original length and the offset of the text between the two
    segments are unknown, so all combinations are tried. The omitted pair becomes the new ``part``.
    """
    max_length_diff, max_shift = (_MAX_EDITS, 1) if edited else (0, 0)

    def segment_start(segment: str) -> str:
        return f"int(({segment}) * full_length div {_NUM_SEGMENTS})"

    bounds = [
        segment_start("one"),
        f"{segment_start('one + 1')} + shift",
        f"{segment_start('two')} + shift",
    ]
    bounds = [
        "0",
        *bounds,
        f"{segment_start('two + 1')} + length(part) - full_length",
        "length(part)",
    ]
    prefix, first_segment, middle, second_segment, suffix = (
        f"substr(part, {start} + 1, {end} - ({start}))"
        for start, end in zip(bounds, bounds[1:])
    )
    lengths = (
        f"sequence(length(part) - {max_length_diff}, length(part) + {max_length_diff})"
    )
    signature = (
        f"xxhash64(signature, full_length, one, two, {prefix}, {middle}, {suffix})"
    )
    return (
        names.withColumn("full_length", expr(f"explode({lengths})"))
        .withColumn("shift", expr(f"explode(sequence(-{max_shift}, {max_shift}))"))
        .withColumn("two", expr(f"explode(sequence(1, {_NUM_SEGMENTS - 1}))"))
        .withColumn("one", expr("explode(sequence(0, two - 1))"))
        .selectExpr(
            "form",
            f"{signature} AS signature",
            f"{first_segment} || {second_segment} AS part",
        )
    )


def generate_candidate_pairs(queries: DataFrame, owners: DataFrame) -> DataFrame:
    """Return distinct (``form``, ``owner_form``) candidates, including all pairs within two edits.

    Two names that share a segment signature are within two edits if their omitted parts are. An
    oversized block therefore reduces to the same problem on strings one sixth as long.
    """
    queries, owners = (
        df.selectExpr("form", "0L signature", "form part") for df in (queries, owners)
    )
    length = F.length("part")
    probe_dfs = []
    index_dfs = []
    while True:
        probe_dfs.append(
            _build_deletion_signatures(
                queries.filter(length <= _SHORT_NAME_LENGTH + _MAX_EDITS)
            )
        )
        index_dfs.append(
            _build_deletion_signatures(owners.filter(length <= _SHORT_NAME_LENGTH))
        )
        queries = _build_segment_signatures(
            queries.filter(length > _SHORT_NAME_LENGTH - _MAX_EDITS), edited=True
        )
        owners = _build_segment_signatures(
            owners.filter(length > _SHORT_NAME_LENGTH), edited=False
        )
        oversized_blocks = (
            owners.groupBy("signature")
            .count()
            .filter(col("count") > _BLOCK_SIZE_THRESHOLD)
        )
        oversized_blocks = materialize(oversized_blocks.select("signature"), "crowded")
        probe_dfs.append(
            lookup_join(
                queries, oversized_blocks, ["signature"], "form", "left_anti"
            ).drop("part")
        )
        index_dfs.append(
            lookup_join(
                owners, oversized_blocks, ["signature"], "form", "left_anti"
            ).drop("part")
        )
        if oversized_blocks.isEmpty():
            break
        remaining_dfs = [
            lookup_join(df, oversized_blocks, ["signature"], "form", "inner")
            for df in (queries, owners)
        ]
        queries, owners = (materialize(df.distinct(), "crowd") for df in remaining_dfs)
    probe_df, index_df = (
        reduce(lambda a, b: a.unionByName(b), dfs) for dfs in (probe_dfs, index_dfs)
    )
    # Size estimates miss the row explosion from signatures, so prevent a broadcast join.
    candidates = probe_df.join(
        index_df.withColumnRenamed("form", "owner_form").hint("merge"), "signature"
    )
    return candidates.select("form", "owner_form").distinct()


def fuzzy_match_staff_names(queue: DataFrame, calls: DataFrame) -> DataFrame:
    """Match each caller who is not a queue owner to the closest owner name within two edits."""
    names = _extract_staff_names(filter_rows_with_account(queue), calls)
    unmatched_callers = names.filter("queue_rows = 0")
    first_spelling = F.min("staff_name").alias("associate")
    owners = names.filter("queue_rows > 0").groupBy("form").agg(first_spelling)
    best_matches = (
        generate_candidate_pairs(unmatched_callers.select("form").distinct(), owners)
        .withColumn("distance", levenshtein("form", "owner_form", _MAX_EDITS))
        .filter("distance >= 0")
        .join(owners.withColumnRenamed("form", "owner_form"), "owner_form")
        .groupBy("form")
        .agg(expr("min(struct(distance, associate)) AS best"))
    )
    return unmatched_callers.join(best_matches, "form").selectExpr(
        "staff_name AS agent", "best.associate", "best.distance", "call_rows AS calls"
    )


def _digest(text: Column) -> Column:
    return unhex(sha2(text, 256))


def _build_single_edit_edges(nodes: DataFrame) -> DataFrame:
    """Build edges connecting all names one edit apart, with at most one per name and character.

    Normalized names are grouped by their single-deletion variants. If a variant is itself a name,
    the whole group links to it. Otherwise, names with the same deleted position link to their
    lowest node ID. Group size is bounded by the name length and the alphabet size.
    """
    deletion_variants = nodes.withColumn(
        "place", expr("explode(sequence(1, length(form) + 1))")
    ).select(
        "node",
        expr("nullif(place, length(form) + 1) AS deleted"),
        _digest(expr("overlay(form, '', place, 1)")).alias("rest"),
    )
    deletion_neighbor = F.max(expr("if(deleted IS NULL, node, NULL)")).over(
        Window.partitionBy("rest")
    )
    substitution_neighbor = F.min("node").over(Window.partitionBy("rest", "deleted"))
    return (
        deletion_variants.withColumn("remainder", deletion_neighbor)
        .withColumn("other", coalesce("remainder", substitution_neighbor))
        .select("node", "other")
    )


def cluster_staff_names(queue: DataFrame, calls: DataFrame) -> DataFrame:
    """Cluster spellings linked by chains of single edits, using the most frequent as canonical."""
    names = _extract_staff_names(queue, calls).withColumn(
        "uses", expr("queue_rows + call_rows")
    )
    nodes = (
        names.select("form")
        .distinct()
        .withColumn("node", monotonically_increasing_id())
    )
    nodes = materialize(nodes, "forms")
    clusters = nodes.join(
        connected_components(_build_single_edit_edges(nodes)), "node", "left"
    )
    members = names.join(
        clusters.selectExpr("form", "coalesce(root, node) AS cluster"), "form"
    )
    members = materialize(members.select("staff_name", "uses", "cluster"), "members")
    cluster_summaries = members.groupBy("cluster").agg(
        expr("min(struct(-uses, staff_name)).staff_name AS usual_name"),
        expr("count(*) AS spellings"),
    )
    resolved_names = lookup_join(
        members, cluster_summaries, ["cluster"], "staff_name", "inner"
    )
    return resolved_names.select("staff_name", "usual_name", "uses", "spellings")


def run_staff_name_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each unmatched agent name to the most likely queue owner."""
    return fuzzy_match_staff_names(
        *read_tables(spark, data_dir, "queue_entries", "call_log")
    )


def run_staff_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all spellings of each staff name to help reconcile rosters with call logs."""
    return cluster_staff_names(
        *read_tables(spark, data_dir, "queue_entries", "call_log")
    )
