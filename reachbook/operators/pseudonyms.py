"""Pseudonymize account numbers and staff names consistently, preserving joins between tables.

A pseudonym dictionary has the columns ``kind``, ``real_value``, ``alias_no`` and ``pseudonym``. It
is a regular distributed table because it grows with the number of accounts.

This is not anonymization. Pseudonyms retain two characters of each name and reveal the order in
which values first appeared, and all other columns pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    first,
    format_string,
    isnull,
    lag,
    lit,
    raise_error,
    when,
)

from reachbook.functions.calls import DEFAULT_CALL_RULES, CallRules
from reachbook.functions.labels import ACCOUNT, STAFF, preserved_prefix, pseudonym
from reachbook.operators.numbering import (
    position_chunk_id,
    has_unique_positions,
    number_subset_by_position,
    number_sorted,
    build_position_bitmaps,
)
from reachbook.operators.queue import filter_rows_with_account
from reachbook.operators.skew import (
    lookup_join,
    split_hot_keys,
    estimate_num_partitions,
)
from reachbook.sources.tables import read_tables
from reachbook.storage.folders import materialize

IDENTIFIER_KINDS = (ACCOUNT, STAFF)

# The column that holds each kind of identifier.
QUEUE_IDENTIFIERS = {ACCOUNT: "acct_num", STAFF: "associate"}
CALL_IDENTIFIERS = {ACCOUNT: "acct_id", STAFF: "agent"}

# Sort key for row numbering: side is 0 for the queue and 1 for the call log.
_POSITION_COLUMNS = ("side", "src_pos")
# Override kind that carries the row number of a chunk's first row.
_START = "start"


def _identifier_columns(kinds: Sequence[str]) -> list[dict[str, str]]:
    """Return the kind-to-column mappings for the queue and the call log, limited to ``kinds``."""
    return [
        {kind: mapping[kind] for kind in kinds}
        for mapping in (QUEUE_IDENTIFIERS, CALL_IDENTIFIERS)
    ]


def _add_pseudonyms(aliases: DataFrame) -> DataFrame:
    return aliases.withColumn("pseudonym", pseudonym("kind", "real_value", "alias_no"))


def extract_identifiers(
    df: DataFrame, columns: Mapping[str, str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot non-empty identifiers into ``kind`` and ``real_value``, retaining ``keep`` columns."""
    renamed_df = df.select(
        *keep, *[col(column).alias(kind) for kind, column in columns.items()]
    )
    return renamed_df.unpivot(list(keep), list(columns), "kind", "real_value").filter(
        "real_value != ''"
    )


def count_identifiers(
    queue: DataFrame, calls: DataFrame, kinds: Sequence[str] = IDENTIFIER_KINDS
) -> DataFrame:
    """Count each identifier's occurrences in both tables as ``queue_rows`` and ``call_rows``."""
    queue_columns, call_columns = _identifier_columns(kinds)
    queue_identifiers = extract_identifiers(queue, queue_columns).withColumn(
        "queued", lit(True)
    )
    call_identifiers = extract_identifiers(calls, call_columns).withColumn(
        "queued", lit(False)
    )
    return (
        queue_identifiers.unionByName(call_identifiers)
        .groupBy("kind", "real_value")
        .agg(
            expr("count_if(queued) AS queue_rows"),
            expr("count_if(NOT queued) AS call_rows"),
        )
    )


def assign_first_seen_pseudonyms(
    numbered_df: DataFrame, columns: Mapping[str, str], scope: Sequence[str] = ()
) -> DataFrame:
    """Build a dictionary that uses each identifier's minimum ``position`` as its alias number."""
    return _add_pseudonyms(
        extract_identifiers(numbered_df, columns, keep=[*scope, "position"])
        .groupBy(*scope, "kind", "real_value")
        .agg(F.min("position").alias("alias_no"))
    )


def _union_queue_and_calls(
    queue: DataFrame, calls: DataFrame, kinds: Sequence[str], scope: Sequence[str]
) -> DataFrame:
    """Union the rows to be numbered, selecting scope, position and one column per kind."""
    queue_columns, call_columns = _identifier_columns(kinds)
    return (
        filter_rows_with_account(queue)
        .select(*scope, lit(0), "src_pos", *queue_columns.values())
        .union(calls.select(*scope, lit(1), "src_pos", *call_columns.values()))
        .toDF(*scope, *_POSITION_COLUMNS, *kinds)
    )


def _get_first_positions(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the position of each key's first occurrence."""
    return df.groupBy(*key_columns).agg(
        expr("min(side) AS side"),
        expr("coalesce(min(if(side = 0, src_pos, NULL)), min(src_pos)) AS src_pos"),
    )


def build_first_seen_dictionary(
    queue: DataFrame,
    calls: DataFrame,
    kinds: Sequence[str] = IDENTIFIER_KINDS,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Build one dictionary for both tables, numbering each identifier by its first occurrence.

    Rows are numbered from 0 within each scope: queue rows with an account first, then calls, both
    in source order. Duplicates and blanks consume row numbers, so aliases are not dense ranks.
    """
    combined_df = _union_queue_and_calls(queue, calls, kinds, scope)
    identifiers = extract_identifiers(
        combined_df, {kind: kind for kind in kinds}, keep=[*scope, *_POSITION_COLUMNS]
    )
    first_positions = _get_first_positions(identifiers, [*scope, "kind", "real_value"])
    return _add_pseudonyms(
        number_subset_by_position(
            first_positions, combined_df, _POSITION_COLUMNS, "alias_no", scope
        ).drop(*_POSITION_COLUMNS)
    )


def apply_dictionary(
    df: DataFrame,
    dictionary: DataFrame,
    columns: Mapping[str, str],
    scope: Sequence[str] = (),
    row_id: str = "src_pos",
) -> DataFrame:
    """Replace identifiers with pseudonyms. Unmapped values become null and never pass through.

    Dictionary values must be unique within each scope and kind.
    """
    result_df = df
    for kind, column in columns.items():
        lookup_df = dictionary.filter((col("kind") == kind) & (col("real_value") != ""))
        lookup_df = lookup_df.select(
            *scope, col("real_value").alias(column), "pseudonym"
        )
        result_df = lookup_join(
            result_df, lookup_df, [column, *scope], row_id, keys_from=df
        )
        result_df = result_df.drop(column).withColumnRenamed("pseudonym", column)
    return result_df.select(*df.columns)


def _build_alias_overrides(
    df: DataFrame, bitmaps: DataFrame, row_count: int, scope: Sequence[str]
) -> DataFrame:
    """Compute the alias numbers that cannot be derived within a chunk of adjacent rows.

    An override assigns an ``alias_no`` to the row at ``at_side`` and ``at_pos``. There is one for
    each chunk's first row, each ``name`` in a chunk, and each repeat occurrence of an account.
    """
    target_position = [col("side").alias("at_side"), col("src_pos").alias("at_pos")]

    def map_to_first_occurrence(occurrences: DataFrame, kind: str) -> DataFrame:
        identifier_window = Window.partitionBy(kind, *scope).orderBy(*_POSITION_COLUMNS)
        running_window = identifier_window.rowsBetween(Window.unboundedPreceding, 0)
        first_position = [
            first(column).over(running_window).alias(column)
            for column in _POSITION_COLUMNS
        ]
        return occurrences.select(kind, *scope, *target_position, *first_position)

    account_key = [ACCOUNT, *scope]
    account_rows = df.filter(col(ACCOUNT) != "").select(
        *account_key, *_POSITION_COLUMNS
    )
    hot_rows, regular_rows = split_hot_keys(
        account_rows, account_key, row_count, keep_nulls=False
    )
    hot_first_positions = broadcast(_get_first_positions(hot_rows, account_key))
    duplicates = (
        map_to_first_occurrence(regular_rows, ACCOUNT)
        .unionByName(
            hot_rows.select(*account_key, *target_position).join(
                hot_first_positions, account_key
            )
        )
        .filter("side != at_side OR src_pos != at_pos")
    )
    chunk_key = [*scope, "side", position_chunk_id("src_pos").alias("_chunk")]
    min_position = F.min("src_pos").alias("src_pos")
    chunk_starts = (
        bitmaps.groupBy(*chunk_key)
        .agg(min_position)
        .select(*scope, *target_position, *_POSITION_COLUMNS)
    )
    overrides = duplicates.drop(ACCOUNT).withColumn("kind", lit(ACCOUNT))
    overrides = overrides.unionByName(chunk_starts.withColumn("kind", lit(_START)))
    if STAFF in df.columns:
        staff_names = (
            df.filter(col(STAFF) != "").groupBy(STAFF, *chunk_key).agg(min_position)
        )
        staff_names = map_to_first_occurrence(staff_names, STAFF).withColumnRenamed(
            STAFF, "name"
        )
        overrides = overrides.unionByName(
            staff_names.withColumn("kind", lit(STAFF)), allowMissingColumns=True
        )
    return number_subset_by_position(
        overrides, df, _POSITION_COLUMNS, "alias_no", scope, bitmaps
    ).drop(*_POSITION_COLUMNS)


def _apply_alias_overrides(
    df: DataFrame,
    row_count: int,
    overrides: DataFrame,
    columns: Mapping[str, str],
    scope: Sequence[str],
) -> DataFrame:
    """Pseudonymize one table. An account without an override uses its row number as its alias.

    Rows are shuffled once, partitioned by chunk. Account values are removed first so that the
    shuffle data compresses well.
    """
    account_col = columns[ACCOUNT]
    staff_col = columns.get(STAFF)
    renames = {"at_pos": "src_pos", "kind": "_kind", "alias_no": "_alias_no"}
    overrides = overrides.drop("at_side").withColumnsRenamed(
        renames | ({"name": staff_col} if staff_col else {})
    )
    chunk_key = ["_chunk", *scope]
    combined_df = (
        df.withColumn(account_col, col(account_col) != "")
        .unionByName(overrides, allowMissingColumns=True)
        .withColumn("_chunk", position_chunk_id("src_pos"))
        .repartition(estimate_num_partitions(df, row_count), *chunk_key)
    )
    override_by_kind = {
        kind: when(col("_kind") == kind, col("_alias_no"))
        for kind in (*IDENTIFIER_KINDS, _START)
    }

    def with_pseudonym(
        input_df: DataFrame, kind: str, is_present: Column, alias_no: Column
    ) -> DataFrame:
        input_df = input_df.withColumns(
            {"_labelled": lit(kind), "_number": when(is_present, alias_no)}
        )
        return input_df.withColumn(
            columns[kind], pseudonym("_labelled", columns[kind], "_number")
        )

    if staff_col:
        alias_no = F.min(override_by_kind[STAFF]).over(
            Window.partitionBy(staff_col, *chunk_key)
        )
        combined_df = with_pseudonym(combined_df, STAFF, col(staff_col) != "", alias_no)
    # Sort each data row directly after its overrides, with the account override last among them.
    sort_columns = ["src_pos", (col("_kind") == ACCOUNT).asc_nulls_last()]
    chunk_window = Window.partitionBy(*chunk_key).orderBy(*sort_columns)
    running_window = chunk_window.rowsBetween(Window.unboundedPreceding, 0)
    row_number = (
        F.min(override_by_kind[_START]).over(running_window)
        + count_if(isnull("_kind")).over(running_window)
        - 1
    )
    alias_no = coalesce(lag(override_by_kind[ACCOUNT]).over(chunk_window), row_number)
    combined_df = with_pseudonym(combined_df, ACCOUNT, col(account_col), alias_no)
    return combined_df.filter(isnull("_kind")).select(*df.columns)


def pseudonymize(
    queue: DataFrame,
    calls: DataFrame,
    kinds: Sequence[str] = IDENTIFIER_KINDS,
    scope: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Apply first-seen pseudonyms for ``kinds`` to both tables. Drop queue rows with no account.

    Across the full history, accounts repeat and the dictionary is small. Within a run, most occur
    once, so the dictionary would be as large as the tables. In that case, if positions are unique,
    aliases come from row numbers and only duplicates are looked up. Both strategies produce the
    same pseudonyms, and the mapping to real values never leaves temporary storage.
    """
    queue_columns, call_columns = _identifier_columns(kinds)
    queue, combined_df = queue.filter("acct_num != ''"), _union_queue_and_calls(
        queue, calls, kinds, scope
    )
    if scope and ACCOUNT in kinds:
        bitmaps = materialize(
            build_position_bitmaps(combined_df, _POSITION_COLUMNS, scope), "words"
        )
        if has_unique_positions(combined_df, _POSITION_COLUMNS, scope, bitmaps):
            row_counts = dict(bitmaps.groupBy("side").sum("_rows").collect())
            queue_count = row_counts.get(0, 0)
            call_count = row_counts.get(1, 0)
            overrides = materialize(
                _build_alias_overrides(
                    combined_df, bitmaps, queue_count + call_count, scope
                ),
                "notes",
            )
            return (
                _apply_alias_overrides(
                    queue,
                    queue_count,
                    overrides.filter("at_side = 0"),
                    queue_columns,
                    scope,
                ),
                _apply_alias_overrides(
                    calls,
                    call_count,
                    overrides.filter("at_side = 1"),
                    call_columns,
                    scope,
                ),
            )
    aliases = build_first_seen_dictionary(queue, calls, kinds, scope).drop("pseudonym")
    dictionary = _add_pseudonyms(materialize(aliases, "dictionary"))
    return (
        apply_dictionary(queue, dictionary, queue_columns, scope),
        apply_dictionary(calls, dictionary, call_columns, scope),
    )


def pseudonymize_calls_with_registry(
    calls: DataFrame, registry: DataFrame, strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Pseudonymize calls with an existing dictionary; return the pseudonymized and rejected calls.

    Unknown agents become null. Calls with an unknown account are rejected and returned unchanged,
    since they would silently stop joining to their queue rows. With ``strict``, evaluating the
    pseudonymized DataFrame raises an error on such a call instead.
    """
    registry = registry.select("kind", "real_value", "pseudonym").distinct()
    flagged_calls = calls.withColumn(
        "has_account", expr("coalesce(acct_id != '', false)")
    )
    pseudonymized_calls = apply_dictionary(flagged_calls, registry, CALL_IDENTIFIERS)
    is_valid = expr("acct_id IS NOT NULL OR NOT has_account")
    if strict:
        error_message = format_string(
            "The account of the call at src_pos %d has no label", "src_pos"
        )
        is_valid = when(is_valid, True).otherwise(
            raise_error(error_message).cast("boolean")
        )
    known_accounts = registry.filter(col("kind") == ACCOUNT).selectExpr(
        "real_value AS acct_id"
    )
    calls_with_account = calls.filter("acct_id != ''")
    rejected_calls = lookup_join(
        calls_with_account, known_accounts, ["acct_id"], "src_pos", "left_anti"
    )
    return pseudonymized_calls.filter(is_valid).drop(
        "has_account"
    ), rejected_calls.select(*calls.columns)


def assign_new_aliases(identifiers: DataFrame, registry: DataFrame) -> DataFrame:
    """Create dictionary entries for identifiers missing from the registry.

    For each kind, alias numbers continue from the registry's maximum, in code point order.
    """
    join_key = ["kind", "real_value"]
    new_identifiers = (
        identifiers.select(*join_key)
        .distinct()
        .join(registry.select(*join_key).distinct(), join_key, "left_anti")
    )
    offsets = (
        registry.filter(col("kind").isin(*IDENTIFIER_KINDS))
        .groupBy("kind")
        .agg(expr("max(alias_no) + 1 AS first_free"))
    )
    return _add_pseudonyms(
        number_sorted(new_identifiers, ["real_value"], "place", scope=["kind"])
        .join(broadcast(offsets), "kind", "left")
        .selectExpr(*join_key, "coalesce(first_free, 0) + place AS alias_no")
    )


def audit_pseudonyms(
    queue: DataFrame, calls: DataFrame, rules: CallRules = DEFAULT_CALL_RULES
) -> DataFrame:
    """Audit staff pseudonyms for re-identification risk and changes in team assignment.

    A name with a unique prefix can be re-identified from its pseudonym. A padded name loses its
    team because the padding occupies the preserved prefix.
    """
    staff_names = count_identifiers(queue, calls, [STAFF]).withColumnRenamed(
        "real_value", "staff_name"
    )
    staff_names = materialize(
        staff_names.withColumn("prefix", preserved_prefix("staff_name")), "names"
    )
    prefix_counts = staff_names.groupBy("prefix").agg(count("*").alias("names_sharing"))
    return lookup_join(
        staff_names, prefix_counts, ["prefix"], "staff_name", "inner"
    ).select(
        "staff_name",
        "prefix",
        "names_sharing",
        rules.team("staff_name").alias("team_before"),
        rules.team("prefix").alias("team_after"),
        "queue_rows",
        col("call_rows").alias("calls"),
    )


def run_identifier_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every account number and staff name to pseudonymize, with counts per table."""
    queue, calls = read_tables(spark, data_dir, "queue_entries", "call_log")
    counts = count_identifiers(filter_rows_with_account(queue), calls)
    return counts.withColumnRenamed("real_value", "identifier")


def run_first_seen_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full-history dictionary, which the data custodian keeps for re-identification."""
    return build_first_seen_dictionary(
        *read_tables(spark, data_dir, "queue_entries", "call_log")
    )


def run_scrub_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which staff would remain identifiable or change team after pseudonymization."""
    return audit_pseudonyms(*read_tables(spark, data_dir, "queue_entries", "call_log"))
