"""Resolve nested role and group memberships, and the privileges users inherit through them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, bit_or, col, count, expr, inline, lit

from tablewarden.functions.levels import rights_to_level
from tablewarden.keys import IDENTITY_KEY, TABLE_KEY
from tablewarden.operators.skew import skew_join, tiled_join
from tablewarden.storage.scratch import checkpoint

HELD_IDENTITY_KEY = ("held_type", "held_name")
_VIA_IDENTITY_KEY = ("via_type", "via_name")


def get_direct_memberships(identities: DataFrame) -> DataFrame:
    """Pair each identity with every existing identity in its `member_of`."""
    memberships = identities.select(
        *IDENTITY_KEY, inline(array_distinct("member_of")).alias(*HELD_IDENTITY_KEY)
    )
    existing = identities.select(*IDENTITY_KEY).toDF(*HELD_IDENTITY_KEY)
    return skew_join(memberships, existing, HELD_IDENTITY_KEY, "left_semi").select(
        *IDENTITY_KEY, *HELD_IDENTITY_KEY
    )


def compute_role_closure(
    identities: DataFrame, among: DataFrame | None = None
) -> DataFrame:
    """Compute the transitive closure of memberships, with the shortest `distance` for each pair.

    Only identities that have members can be intermediate nodes. There are far fewer of these than
    users, so the iteration runs on them alone and the remaining identities are added in one final
    join. If `among` is given, that join returns only memberships in those identities.
    """
    direct = checkpoint(
        get_direct_memberships(identities).withColumn("distance", lit(1))
    )
    parents = direct.select(*HELD_IDENTITY_KEY).distinct().toDF(*IDENTITY_KEY)
    nested = _compute_shortest_paths(
        skew_join(direct, parents, IDENTITY_KEY, "left_semi")
    )

    def filter_by_target(paths: DataFrame) -> DataFrame:
        if among is None:
            return paths
        return skew_join(
            paths,
            among.select(*IDENTITY_KEY).toDF(*HELD_IDENTITY_KEY),
            HELD_IDENTITY_KEY,
            "left_semi",
        )

    return _keep_shortest_paths(
        filter_by_target(direct).unionByName(
            _extend_paths(direct, filter_by_target(nested))
        )
    )


def _compute_shortest_paths(memberships: DataFrame) -> DataFrame:
    """Compute all shortest paths. Each pass extends the longest ones, doubling the maximum length."""
    paths, max_distance = checkpoint(memberships), 1
    while not (frontier := paths.where(col("distance") == max_distance)).isEmpty():
        paths = checkpoint(
            _keep_shortest_paths(paths.unionByName(_extend_paths(frontier, paths)))
        )
        max_distance *= 2
    return paths


def _extend_paths(paths: DataFrame, extensions: DataFrame) -> DataFrame:
    path_cols = [*IDENTITY_KEY, *HELD_IDENTITY_KEY, "distance"]
    left = paths.select(*path_cols).toDF(
        *IDENTITY_KEY, *_VIA_IDENTITY_KEY, "first_steps"
    )
    right = extensions.select(*path_cols).toDF(
        *_VIA_IDENTITY_KEY, *HELD_IDENTITY_KEY, "further_steps"
    )
    return tiled_join(left, right, _VIA_IDENTITY_KEY).selectExpr(
        *IDENTITY_KEY, *HELD_IDENTITY_KEY, "first_steps + further_steps AS distance"
    )


def _keep_shortest_paths(paths: DataFrame) -> DataFrame:
    return (
        paths.where("identity_type != held_type OR identity_name != held_name")
        .groupBy(*IDENTITY_KEY, *HELD_IDENTITY_KEY)
        .agg(F.min("distance").alias("distance"))
    )


def get_user_privilege_sources(
    identities: DataFrame, among: DataFrame | None = None
) -> DataFrame:
    """Pair each `user_name` with its privilege sources: itself and every identity it inherits from.

    `among` filters the inherited identities, as in `compute_role_closure`.
    """
    is_user = "identity_type = 'user'"
    direct = identities.where(is_user).select("identity_name", *IDENTITY_KEY)
    inherited = (
        compute_role_closure(identities, among)
        .where(is_user)
        .select("identity_name", *HELD_IDENTITY_KEY)
    )
    columns = ("user_name", *IDENTITY_KEY)
    return checkpoint(direct.toDF(*columns).unionByName(inherited.toDF(*columns)))


def user_privileges(sources: DataFrame, rights: DataFrame) -> DataFrame:
    """Compute each user's access level per table by combining the `rights` of all their sources."""
    return (
        tiled_join(sources, rights, IDENTITY_KEY)
        .groupBy("user_name", *TABLE_KEY)
        .agg(
            bit_or("rights").alias("rights"),
            count("*").alias("source_count"),
            expr(
                "bool_or(identity_type = 'user' AND identity_name = user_name) AS is_direct"
            ),
        )
        .withColumn("access_level", rights_to_level("rights"))
        .select("user_name", *TABLE_KEY, "access_level", "source_count", "is_direct")
    )
