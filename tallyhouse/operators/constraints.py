"""Not-null, length and primary key constraints. Parquet does not enforce them, so they are validated by query."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    inline,
    length,
    lit,
    struct,
    when,
)

from tallyhouse.functions.columns import union_by_name
from tallyhouse.functions.reactions import NEW_POST, is_reaction
from tallyhouse.operators.messages import (
    POSITION_COLUMNS,
    REQUIRED_FIELDS,
    decode_payloads,
)
from tallyhouse.schemas import DM_POSTS, MAX_ID_LENGTH, MAX_TYPE_LENGTH, RAW_EVENTS
from tallyhouse.session import materialize


@dataclass(frozen=True)
class TableRules:
    """Constraints for a single warehouse table."""

    table: str
    key: str
    not_null: Sequence[str]
    max_length: Mapping[str, int]


EVENT_RULES = TableRules(
    table="raw_events",
    key="event_id",
    not_null=RAW_EVENTS.names,
    max_length={
        "event_type": MAX_TYPE_LENGTH,
        "user_id": MAX_ID_LENGTH,
        "post_id": MAX_ID_LENGTH,
    },
)
POST_RULES = TableRules(
    table="dm_posts",
    key="post_id",
    not_null=DM_POSTS.names,
    max_length={"post_id": MAX_ID_LENGTH, "author_id": MAX_ID_LENGTH},
)


def _violation_columns(column: str, rule: str) -> list[Column]:
    return [lit(column).alias("column_name"), lit(rule).alias("violation")]


def check_constraints(
    df: DataFrame,
    rules: TableRules,
    id_cols: Sequence[str],
    existing_df: DataFrame | None = None,
) -> DataFrame:
    """Return one row per constraint violation, with the ``id_cols`` of the offending row.

    Rules for columns missing from ``df`` are skipped because the loader populates those. Every row whose key is
    duplicated across ``df`` and ``existing_df`` combined is reported.
    """
    input_cols = df.columns
    context_cols = [*id_cols, lit(rules.table).alias("table_name")]
    checks = [(col(name).isNull(), name, "not_null") for name in rules.not_null]
    checks += [
        (length(name) > limit, name, "max_length")
        for name, limit in rules.max_length.items()
    ]
    violation_exprs = [
        when(failed, struct(*_violation_columns(name, rule)))
        for failed, name, rule in checks
        if name in input_cols
    ]
    violations = df.select(
        *context_cols, inline(array_compact(array(*violation_exprs)))
    )
    if rules.key not in input_cols:
        return violations

    keys = union_by_name(
        table.select(rules.key) for table in (df, existing_df) if table is not None
    )
    # Materialising the duplicate keys lets Spark split a skewed key across several tasks in the join.
    duplicate_keys = materialize(keys.groupBy(rules.key).count().filter("count > 1"))
    key_violations = df.join(duplicate_keys, rules.key, "left_semi").select(
        *context_cols, *_violation_columns(rules.key, "primary_key")
    )
    return violations.unionByName(key_violations)


def check_pending_messages(messages: DataFrame, posts: DataFrame) -> DataFrame:
    """Return the constraint violations that the ids of pending likes, reposts and posts would cause."""
    pending = materialize(
        decode_payloads(messages)
        .filter("is_object")
        .select(*POSITION_COLUMNS, *REQUIRED_FIELDS)
    )
    pending_posts = pending.filter(col("event_type") == NEW_POST).withColumnRenamed(
        "user_id", "author_id"
    )
    return check_constraints(
        pending.filter(is_reaction()), EVENT_RULES, POSITION_COLUMNS
    ).unionByName(check_constraints(pending_posts, POST_RULES, POSITION_COLUMNS, posts))
