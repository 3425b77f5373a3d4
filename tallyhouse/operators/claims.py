"""Conflict resolution for post ids.

A claim is a new-post message for an id. Imported posts always take precedence. Otherwise the earliest claim by broker
time, partition and offset wins regardless of load order, so the result does not depend on batch boundaries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from tallyhouse.operators.joins import bloom_prefilter
from tallyhouse.operators.messages import ARRIVAL_ORDER, POSITION_COLUMNS


def _claim_struct() -> Column:
    """Build a post struct that sorts by arrival order. Imported posts have null arrival fields, so they sort first."""
    return struct(*ARRIVAL_ORDER, "author_id", "created_at")


def _get_earliest_claims(claims: DataFrame) -> DataFrame:
    return claims.groupBy("post_id").agg(F.min(_claim_struct()).alias("claim"))


def prefilter_posts(posts: DataFrame, batch: DataFrame) -> DataFrame:
    """Bloom-filter ``posts`` to the post ids in ``batch`` without shuffling them. False positives may remain."""
    return bloom_prefilter(posts, batch, "post_id")


def resolve_post_claims(claims: DataFrame, posts: DataFrame) -> DataFrame:
    """Return one row per claimed id, with its earliest ``claim`` and the existing post, if any, as ``holder``."""
    return _get_earliest_claims(claims).join(
        posts.select("post_id", _claim_struct().alias("holder")), "post_id", "left"
    )


def get_new_posts(claims: DataFrame, imported_posts: DataFrame) -> DataFrame:
    """Return the earliest claim for each post id that is not in ``imported_posts``."""
    return (
        _get_earliest_claims(claims)
        .join(imported_posts, "post_id", "left_anti")
        .select("post_id", "claim.*")
    )


def _select_claim_positions(resolved: DataFrame) -> DataFrame:
    return resolved.select(*[f"claim.{name}" for name in POSITION_COLUMNS])


def get_accepted_claims(claims: DataFrame, resolved: DataFrame) -> DataFrame:
    """Return the winning claims, to be stored as posts."""
    return claims.join(
        _select_claim_positions(resolved.filter("holder IS NULL OR claim < holder")),
        list(POSITION_COLUMNS),
        "left_semi",
    )


def refused_claims(claims: DataFrame, resolved: DataFrame) -> DataFrame:
    """Return the rejected claims. A replay of an existing post's source message is neither accepted nor rejected."""
    return claims.join(
        _select_claim_positions(resolved.filter("holder IS NULL OR claim <= holder")),
        list(POSITION_COLUMNS),
        "left_anti",
    )


def displaced_posts(resolved: DataFrame) -> DataFrame:
    """Return the existing posts that are superseded by a claim earlier in arrival order."""
    return resolved.filter("claim < holder").select("post_id", "holder.*")
