"""Count item pairs that co-occur in at least `n` baskets.

Enumerating all pairs in a basket is quadratic in its size. These exact optimizations avoid that,
following Deng, Tao and Li, "Overlap set similarity joins with theoretical guarantees" (2018):

- Items in fewer than `n` baskets are pruned.
- Rare (long-tail) items are joined on each size-`n` subset of their baskets. Only pairs that share
  at least `n` baskets are generated, regardless of basket size.
- A common item is paired with the other items in all but its `n - 1` largest baskets. The largest
  baskets are only probed for the candidate pairs generated from the smaller ones.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.operators.dedup import top_n_per_key
from turnout.operators.joins import join_null_safe
from turnout.sources.scratch import stage

# Maximum basket count for a rare item, which limits each one to 252 basket combinations.
MAX_RARE_ITEM_BASKETS = 10
# Approximate limit on how many of a group's items one task pairs with the rest of the group.
ITEMS_PER_SALT_BUCKET = 500


def find_frequent_pairs(basket_items: DataFrame, min_support: int) -> DataFrame:
    """Return pairs `item_a < item_b` whose `shared` basket count is at least `min_support`.

    `basket_items` must have distinct, non-null (`basket`, `item`) rows. It is read multiple times.
    """
    return count_candidate_pairs(basket_items, min_support).where(
        F.col("shared") >= min_support
    )


def count_candidate_pairs(basket_items: DataFrame, min_support: int) -> DataFrame:
    """Return the candidate pairs for `find_frequent_pairs` with their co-occurrence counts."""
    item_counts = basket_items.groupBy("item").agg(F.count("*").alias("baskets"))
    eligible_items = item_counts.where(F.col("baskets") >= min_support).select(
        "item", (F.col("baskets") <= MAX_RARE_ITEM_BASKETS).alias("rare")
    )
    basket_items = join_null_safe(basket_items, eligible_items, ["item"])
    basket_sizes = basket_items.groupBy("basket").count().where("count > 1")
    basket_items = stage(join_null_safe(basket_items, basket_sizes, ["basket"]))
    pairs = _count_rare_pairs(basket_items.where("rare"), min_support).union(
        _count_common_pairs(basket_items, min_support)
    )
    return pairs.selectExpr(
        "least(item, other) AS item_a", "greatest(item, other) AS item_b", "shared"
    )


def _count_rare_pairs(basket_items: DataFrame, min_support: int) -> DataFrame:
    signatures = basket_items.groupBy("item").agg(
        F.sort_array(F.collect_list("basket")).alias("baskets")
    )
    signatures = signatures.withColumns(
        {"group": F.lit(0).cast("bigint"), "rest": F.col("baskets")}
    )
    for _ in range(min(min_support, MAX_RARE_ITEM_BASKETS)):
        signatures = signatures.selectExpr(
            "*", "posexplode(rest) AS (at, chosen)"
        ).selectExpr(
            "item",
            "baskets",
            "xxhash64(group, chosen) AS group",
            "slice(rest, at + 2, size(rest)) AS rest",
        )
    signatures = signatures.drop("rest")
    group_sizes = signatures.groupBy("group").count().where("count > 1")
    signatures = stage(join_null_safe(signatures, group_sizes, ["group"]))
    other_signatures = signatures.selectExpr(
        "group", "count", "item AS other", "baskets AS other_baskets"
    )
    overlap_expr = "bigint(size(array_intersect(baskets, other_baskets))) AS shared"
    pairs = _salted_pair_join(signatures, other_signatures, "group").where(
        "item < other"
    )
    return pairs.selectExpr("item", "other", overlap_expr).distinct()


def _count_common_pairs(basket_items: DataFrame, min_support: int) -> DataFrame:
    common_items = basket_items.where("NOT rare").drop("rare")
    other_items = basket_items.withColumnRenamed("item", "other")
    largest_baskets = top_n_per_key(
        common_items, ["item"], [F.desc("count"), "basket"], min_support - 1, "place"
    )
    candidates = stage(
        _salted_pair_join(
            common_items.join(largest_baskets, ["basket", "item"], "left_anti"),
            other_items,
            "basket",
        )
        .where("rare OR item < other")
        .groupBy("item", "other")
        .agg(F.count("*").alias("shared"))
    )
    largest_basket_matches = (
        join_null_safe(candidates, largest_baskets, ["item"])
        .join(other_items, ["basket", "other"], "left_semi")
        .selectExpr("item", "other", "1L AS shared")
    )
    pairs = candidates.unionByName(largest_basket_matches).groupBy("item", "other")
    return pairs.agg(F.sum("shared").alias("shared"))


def _salted_pair_join(left: DataFrame, right: DataFrame, group_col: str) -> DataFrame:
    """Join on `group_col`, salting by group size (`count`) to spread large groups across tasks.

    Spark would not split them: it sizes tasks by input, and this join's output is far larger.
    """
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salt_buckets = F.ceil(F.col("count") / ITEMS_PER_SALT_BUCKET)
    join_keys = [group_col, "lane"]
    salted = left.withColumn("lane", F.pmod(F.xxhash64("item"), num_salt_buckets))
    replicated = right.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), num_salt_buckets - 1))
    )
    return salted.repartition(num_partitions, *join_keys).join(
        replicated.drop("count"), join_keys
    )
