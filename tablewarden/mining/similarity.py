"""Find pairs of identities with similar entitlements, as candidates for a shared role.

Identities with identical entitlements are first deduplicated into one *profile*. Two profiles can
only be similar if they share one of their rarest entitlements (prefix filtering: Bayardo, Ma and
Srikant, "Scaling Up All Pairs Similarity Search", 2007), so only those generate candidate pairs,
and tables readable by everyone generate none. Candidates are then verified with a join, so an
identity with broad access never has all its entitlements collected in a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, struct, xxhash64

from tablewarden.functions.hashing import set_fingerprint
from tablewarden.keys import IDENTITY_KEY, TABLE_KEY
from tablewarden.operators.ordering import with_row_number
from tablewarden.operators.skew import skew_join, tiled_join
from tablewarden.storage.scratch import checkpoint

ENTITLEMENT_KEY = (*TABLE_KEY, "access_level")


def find_similar_identities(
    privileges: DataFrame, threshold: float = 0.8, min_entitlements: int = 5
) -> DataFrame:
    """Return all pairs whose entitlements have a Jaccard `similarity` of at least `threshold`."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    entitlements = checkpoint(
        privileges.select(*IDENTITY_KEY, *ENTITLEMENT_KEY).distinct()
    )
    members = checkpoint(
        entitlements.groupBy(*IDENTITY_KEY)
        .agg(
            set_fingerprint(*ENTITLEMENT_KEY).alias("profile"), count("*").alias("size")
        )
        .where(col("size") >= min_entitlements)
    )
    profiles = members.groupBy("profile", "size").agg(
        count("*").alias("member_count"), F.min(struct(*IDENTITY_KEY)).alias("first")
    )
    representatives = profiles.select("profile", "size", "first.*")
    # Verification replicates entitlements per candidate, so shuffle 128-bit hashes instead of names.
    item_hashes = (
        xxhash64(lit(name), *ENTITLEMENT_KEY).alias(name)
        for name in ("item", "item_check")
    )
    profile_entitlements = skew_join(entitlements, representatives, IDENTITY_KEY)
    items = checkpoint(profile_entitlements.select("profile", "size", *item_hashes))
    identical_pairs = profiles.where("member_count > 1").selectExpr(
        "profile", "profile AS other", "size AS shared_count", "1D AS similarity"
    )
    similar_pairs = _verify_candidate_pairs(
        _generate_candidate_pairs(items, threshold), items, threshold
    )
    return _expand_to_member_pairs(
        checkpoint(identical_pairs.unionByName(similar_pairs)), members
    )


def _jaccard_similarity(overlap: str, other_size: str = "other_size") -> Column:
    return expr(f"{overlap} / (size + {other_size} - {overlap})")


def _generate_candidate_pairs(items: DataFrame, threshold: float) -> DataFrame:
    """Return profile pairs that could meet `threshold`, based on their rarest shared item.

    With a profile's items sorted rarest first, `rest` counts an item and those after it. The
    overlap of two profiles is bounded by the smaller `rest` of their first shared item.
    """
    hashed_items = items.drop("item_check")
    item_frequencies = hashed_items.groupBy("item").agg(count("*").alias("holders"))
    frequency_order = [desc("holders"), "item"]
    ranked = with_row_number(
        skew_join(hashed_items, item_frequencies, ["item"]),
        ["profile"],
        frequency_order,
        "rest",
    )
    prefix_items = checkpoint(
        ranked.where((col("holders") > 1) & (expr("rest / size") >= threshold)).select(
            "item", "profile", "size", "rest"
        )
    )
    # Generate each pair from its smaller profile, for which a shorter prefix is sufficient.
    short_prefix_items = prefix_items.where(
        _jaccard_similarity("rest", other_size="size") >= threshold
    )
    return (
        tiled_join(
            short_prefix_items,
            prefix_items.toDF("item", "other", "other_size", "other_rest"),
            ["item"],
        )
        .where("size < other_size OR size = other_size AND profile < other")
        .where(_jaccard_similarity("least(rest, other_rest)") >= threshold)
        .select("profile", "size", "other", "other_size")
        .distinct()
    )


def _verify_candidate_pairs(
    candidates: DataFrame, items: DataFrame, threshold: float
) -> DataFrame:
    left_items = items.drop("size")
    right_items = left_items.withColumnRenamed("profile", "other")
    return (
        skew_join(
            tiled_join(candidates, left_items, ["profile"]),
            right_items,
            right_items.columns,
            "left_semi",
        )
        .groupBy("profile", "other", "size", "other_size")
        .agg(count("*").alias("shared_count"))
        .withColumn("similarity", _jaccard_similarity("shared_count"))
        .where(col("similarity") >= threshold)
        .drop("size", "other_size")
    )


def _expand_to_member_pairs(profile_pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand profile pairs into member pairs, with the identity that sorts first on the left."""
    profile_members = members.select("profile", struct(*IDENTITY_KEY).alias("one"))
    with_first_member = tiled_join(profile_pairs, profile_members, ["profile"])
    return (
        tiled_join(with_first_member, profile_members.toDF("other", "two"), ["other"])
        .where("profile != other OR one < two")
        .selectExpr(
            "least(one, two).identity_type AS left_type",
            "least(one, two).identity_name AS left_name",
            "greatest(one, two).identity_type AS right_type",
            "greatest(one, two).identity_name AS right_name",
            "shared_count",
            "similarity",
        )
    )
