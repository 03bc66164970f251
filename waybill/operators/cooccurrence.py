"""Co-occurrence of members within groups, such as products in baskets or sellers in orders.

The input is distinct (group, member) rows. A full self-join is quadratic in the largest group's
size, so each member's largest group, its *primary group* (the ``home`` column), is excluded from
pair generation and checked with a lookup afterwards. Only the largest group that two members share
can be a primary group, so every pair that co-occurs at least twice is still found. A single huge
group generates no pairs, and neither does a member that occurs only once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from waybill.operators.joins import lookup_join, semi_join, anti_join
from waybill.scratch import materialize

# Target number of group members per salted join key (group, tile).
TILE_SIZE = 256


def _with_group_size(memberships: DataFrame) -> DataFrame:
    """Add the group size to each membership and drop single-member groups."""
    sizes = memberships.groupBy("group").agg(count("*").alias("size"))
    return lookup_join(memberships, sizes.filter("size > 1"), "group", "inner")


def _with_primary_group(with_size: DataFrame) -> DataFrame:
    """Add each member's largest group as ``home`` and that group's size as ``home_size``."""
    largest = F.max(struct(col("size").alias("home_size"), col("group").alias("home")))
    primary_groups = (
        with_size.groupBy("member")
        .agg(largest.alias("largest"))
        .select("member", "largest.*")
    )
    return materialize(lookup_join(with_size, primary_groups, "member"))


def _pair_within_groups(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pair all left and right members of each group, salting the join to split large groups."""
    num_tiles = ceil(col("size") / TILE_SIZE)
    replicated_left = left.withColumn("tile", explode(sequence(lit(0), num_tiles - 1)))
    salted_right = right.select(
        "group",
        pmod(xxhash64("member"), num_tiles).alias("tile"),
        col("member").alias("other"),
        col("home").alias("other_home"),
    )
    return replicated_left.join(salted_right, ["group", "tile"])


def find_repeated_pairs(memberships: DataFrame) -> DataFrame:
    """Return pairs (member < other) sharing at least two groups, with the count in ``together``."""
    with_primary = _with_primary_group(_with_group_size(memberships))
    non_primary = with_primary.filter("group != home")
    pairs = _pair_within_groups(non_primary, non_primary).filter("member < other")
    pairs = pairs.groupBy("member", "other", "home", "other_home").count()
    for group_col, member_col in (("home", "other"), ("other_home", "member")):
        flags = with_primary.select("group", "member", lit(1)).toDF(
            group_col, member_col, f"at_{group_col}"
        )
        pairs = lookup_join(pairs, flags, [group_col, member_col])
    shared_count = col("count") + coalesce("at_home", "at_other_home", lit(0))
    return pairs.select("member", "other", shared_count.alias("together")).filter(
        "together > 1"
    )


def _assign_equivalence_classes(memberships: DataFrame) -> DataFrame:
    """Classify members by group set, adding the class's minimum (``first``) and size (``weight``)."""
    hashes = (xxhash64(lit(seed), "group").cast("decimal(28, 0)") for seed in (0, 1))
    signatures = memberships.groupBy("member").agg(
        array(*map(F.sum, hashes)).alias("groups")
    )
    classes = signatures.groupBy("groups").agg(
        expr("min(member) first"), expr("count(*) weight")
    )
    return materialize(lookup_join(signatures, classes, "groups").drop("groups"))


def count_distinct_partners(memberships: DataFrame) -> DataFrame:
    """Count each member's distinct co-occurring members (partners), omitting members with none.

    Members of the same large groups have the same partners there, so only one representative per
    equivalence class is paired. Small groups then add any partners not already counted.
    """
    with_size = materialize(_with_group_size(memberships))
    is_large = col("size") > TILE_SIZE
    classes = _assign_equivalence_classes(with_size.filter(is_large))
    representatives = classes.filter("member = first")
    with_primary = _with_primary_group(
        semi_join(with_size.filter(is_large), representatives, ["member"])
    )
    group_members = with_primary.selectExpr("group AS home", "member AS other")
    non_primary_pairs = _pair_within_groups(
        with_primary.filter("group != home"), with_primary
    )
    non_primary_pairs = non_primary_pairs.selectExpr(
        "member AS first", "home", "other"
    ).distinct()
    extra_pairs = materialize(
        anti_join(non_primary_pairs, group_members, ["home", "other"])
    )
    primary_counts = with_primary.filter("group = home").selectExpr(
        "member AS first", "home", "size - 1 AS weight"
    )
    extra_counts = lookup_join(
        extra_pairs, representatives.selectExpr("member AS other", "weight"), "other"
    ).drop("other")
    class_counts = (
        primary_counts.unionByName(extra_counts)
        .groupBy("first", "home")
        .agg(F.sum("weight").alias("partners"))
    )
    large_group_counts = materialize(
        lookup_join(classes.drop("weight"), class_counts, "first")
    )

    small_group_members = lookup_join(
        with_size.filter(~is_large), large_group_counts, "member"
    )
    partners = small_group_members.selectExpr(
        "group", "member AS partner", "first AS other"
    )
    pairs = small_group_members.join(partners, "group").filter("member != partner")
    pairs = pairs.select("member", "first", "home", "partner", "other").distinct()
    for already_counted, join_keys in (
        (group_members, ["home", "other"]),
        (extra_pairs, ["first", "other"]),
    ):
        pairs = anti_join(pairs, already_counted, join_keys)
    partial_counts = large_group_counts.select("member", "partners").union(
        pairs.selectExpr("member", "1")
    )
    return partial_counts.groupBy("member").agg(F.sum("partners").alias("partners"))
