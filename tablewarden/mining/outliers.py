"""Detect entitlements that are rare among an identity's peers and rank them for access review.

Each identity has a few candidate peer groups: the direct members of its roles and groups, and the
identities that share one of its MinHash buckets and so tend to have access to the same tables. The
group that best predicts its access is selected as its peer group. Counts are aggregated per group
to avoid pairwise comparison of identities.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    isnull,
    lit,
    xxhash64,
)

from tablewarden.functions.levels import LEVEL_RIGHTS, rights_to_level
from tablewarden.functions.statements import render
from tablewarden.keys import IDENTITY_KEY, SCHEMA_KEY, TABLE_KEY
from tablewarden.operators.identities import filter_existing_identities
from tablewarden.operators.memberships import get_direct_memberships
from tablewarden.operators.ordering import get_last_row_per_key, with_row_number
from tablewarden.operators.skew import skew_join
from tablewarden.storage.scratch import checkpoint

SIMILARITY_GROUPS = 4


def find_unusual_grants(
    rights: DataFrame,
    identities: DataFrame,
    max_share: float = 0.15,
    min_usual_share: float = 0.3,
    min_peers: int = 3,
) -> DataFrame:
    """Return outlier entitlements, with `rank` 1 for the most anomalous, then outlier identities.

    `peers_with_access` counts the peers with at least the same access level on the table.
    `usual_share` is their fraction of all peers, averaged over the identity's entitlements.
    `expected_share` is that fraction for one entitlement, smoothed by peer access to the same schema
    and database. An entitlement is flagged if `expected_share <= max_share` and
    `usual_share >= min_usual_share`. Its `reason` is 'rare_among_peers', and its `score` is the
    surprisal in bits, increased slightly for higher access levels.

    Identities that do not reach `min_usual_share` have no baseline, so all their entitlements
    (`entitlement_count`) need review. Each gets one row with no table and a score of 0, ordered by
    descending entitlement count. Its `reason` is 'unlike_its_peers', or 'too_few_peers' if no
    candidate group has at least `min_peers` peers.
    """
    entitlements = filter_existing_identities(rights, identities)
    # Entitlements are replicated per candidate group, so shuffle hashed keys instead of names.
    entitlements = checkpoint(
        entitlements.withColumns(
            {"who": xxhash64(*IDENTITY_KEY), "item": xxhash64(*TABLE_KEY)}
        )
    )
    groups = checkpoint(
        _build_peer_groups(entitlements, identities).where(
            col("peer_count") >= min_peers
        )
    )
    group_entitlements = skew_join(entitlements, groups, ["who"]).select(
        "who", "group", "item", "rights"
    )
    holder_counts = checkpoint(_count_holders_by_level(group_entitlements))

    group_scores = (
        _with_peers_with_access(group_entitlements, holder_counts)
        .groupBy("who", "group")
        .agg(expr("sum(peers_with_access) / count(*) AS usual_peers"))
        .join(groups, ["who", "group"])
        .withColumn("usual_share", expr("(usual_peers + 0.5) / (peer_count + 1)"))
    )
    best_groups = checkpoint(
        get_last_row_per_key(group_scores, ["who"], ["usual_share", "peer_group"])
    )
    with_peers = skew_join(
        entitlements, best_groups.where(col("usual_share") >= min_usual_share), ["who"]
    )
    # Smoothing can only increase a share, so prefilter on the unsmoothed share to save work.
    rare_entitlements = _with_peers_with_access(with_peers, holder_counts).where(
        expr("peers_with_access / (peer_count + 1)") <= max_share
    )
    outliers = (
        _with_expected_share(rare_entitlements, entitlements, groups)
        .where(col("expected_share") <= max_share)
        .select(
            *IDENTITY_KEY,
            *TABLE_KEY,
            rights_to_level("rights").alias("access_level"),
            expr("log2(bit_count(rights) / expected_share) AS score"),
            *(
                "expected_share",
                "usual_share",
                "peer_group",
                "peer_count",
                "peers_with_access",
            ),
            lit("rare_among_peers").alias("reason"),
            lit(1).alias("entitlement_count"),
        )
    )
    findings = outliers.unionByName(
        _find_outlier_identities(entitlements, best_groups, min_usual_share),
        allowMissingColumns=True,
    )
    sort_keys = [desc("score"), desc("entitlement_count"), *IDENTITY_KEY, *TABLE_KEY]
    return with_row_number(findings, [], sort_keys, "rank").select(
        "rank", *findings.columns
    )


def _find_outlier_identities(
    entitlements: DataFrame, best_groups: DataFrame, min_usual_share: float
) -> DataFrame:
    """Return identities with no peer group or with a `usual_share` below `min_usual_share`."""
    entitlement_counts = entitlements.groupBy("who", *IDENTITY_KEY).agg(
        count("*").alias("entitlement_count")
    )
    return (
        entitlement_counts.join(best_groups, "who", "left")
        .where(isnull("usual_share") | (col("usual_share") < min_usual_share))
        .selectExpr(
            *IDENTITY_KEY,
            *(
                "0D AS score",
                "usual_share",
                "peer_group",
                "peer_count",
                "entitlement_count",
            ),
            "if(usual_share IS NULL, 'too_few_peers', 'unlike_its_peers') AS reason",
        )
    )


def _build_peer_groups(entitlements: DataFrame, identities: DataFrame) -> DataFrame:
    """Build candidate peer groups and their `peer_count` for each identity with entitlements."""
    buckets = (
        concat(lit("lookalikes "), F.hex(F.min(xxhash64(lit(seed), *TABLE_KEY))))
        for seed in range(SIMILARITY_GROUPS)
    )
    identity_buckets = entitlements.groupBy(*IDENTITY_KEY).agg(
        array(*buckets).alias("buckets")
    )
    by_access = identity_buckets.select(
        *IDENTITY_KEY, explode("buckets").alias("peer_group")
    )
    by_membership = (
        get_direct_memberships(identities)
        .join(identity_buckets, list(IDENTITY_KEY), "left_semi")
        .select(
            *IDENTITY_KEY,
            render("members of {held_type}:{held_name}").alias("peer_group"),
        )
    )
    groups = by_access.unionByName(by_membership).select(
        xxhash64(*IDENTITY_KEY).alias("who"),
        xxhash64("peer_group").alias("group"),
        "peer_group",
    )
    peer_counts = groups.groupBy("group").agg((count("*") - 1).alias("peer_count"))
    return skew_join(groups, peer_counts, ["group"])


def _count_holders_by_level(group_entitlements: DataFrame) -> DataFrame:
    """Count the members with each access level per group and table, keyed by rights bitmask."""
    map_entries = (
        f"{mask}, count_if((rights & {mask}) = {mask})"
        for mask in LEVEL_RIGHTS.values()
    )
    return group_entitlements.groupBy("group", "item").agg(
        expr(f"map({', '.join(map_entries)}) AS holders")
    )


def _with_peers_with_access(
    entitlements: DataFrame, holder_counts: DataFrame
) -> DataFrame:
    with_counts = skew_join(entitlements, holder_counts, ["group", "item"])
    return with_counts.withColumn(
        "peers_with_access", expr("holders[rights] - 1")
    ).drop("holders")


def _with_expected_share(
    candidates: DataFrame, entitlements: DataFrame, groups: DataFrame
) -> DataFrame:
    """Add `expected_share` to candidate entitlements that have a group and `peers_with_access`.

    Smoothing is hierarchical: the share of peers with access to the database is the prior for the
    schema, which is the prior for the table. A grant in a database or schema that no peer can
    access therefore scores as rarer than one in a schema they share.
    """
    schema_access = skew_join(
        entitlements.select("who", *SCHEMA_KEY).distinct(), groups, ["who"]
    )
    result = candidates.withColumn("expected_share", lit(0.5))

    def smooth_share(count_expr: str) -> Column:
        return expr(f"({count_expr} + expected_share) / (peer_count + 1)")

    for join_key in (["group", "database_name"], ["group", *SCHEMA_KEY]):
        holder_counts = schema_access.groupBy(*join_key).agg(
            count_distinct("who").alias("holders")
        )
        result = skew_join(result, holder_counts, join_key)
        result = result.withColumn("expected_share", smooth_share("holders - 1")).drop(
            "holders"
        )
    return result.withColumn("expected_share", smooth_share("peers_with_access"))
