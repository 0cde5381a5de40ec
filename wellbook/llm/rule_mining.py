"""Mine all minimal token sets that predict a label, using Spark's FP-growth.

FP-growth enumerates every frequent itemset, so one frequent basket of n tokens yields 2 ** n sets.
Three reductions limit this growth without losing any minimal rule:

* Tokens that always co-occur are merged into one *item*.
* An item that forms a rule on its own is pruned from longer rules. So is an item present in every
  allowed row, since it cannot increase confidence.
* Baskets that are still too large are replaced by their conditional databases, one per item, as in
  FP-growth itself. The second reduction then applies again and prunes the remaining items of a
  shared template.

A single FP-growth run then mines all the databases. Each item is tagged with its database's prefix
(the ``stem`` column), which is the itemset that the database is conditioned on.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_remove,
    array_sort,
    bit_xor,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    flatten,
    format_string,
    lit,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from wellbook.storage.workspace import materialize

# A database is mined without further splitting if no basket has more items than this.
_MAX_BASKET_SIZE = 10

# Sentinel item for the label in a transaction. Real items start with a digit, so none can collide.
_LABEL = "blocked"


def mine_minimal_rules(
    examples_df: DataFrame,
    baskets_df: DataFrame,
    min_support_count: int,
    min_confidence: float,
) -> DataFrame:
    """Return each minimal rule's ``tokens`` and its total (``rows``) and blocked (``blocks``) matches.

    ``tokens`` holds a list of interchangeable tokens per item, with the rarest item first.

    Args:
        examples_df: One row per example, with its basket ``key`` and a ``blocked`` flag.
        baskets_df: One row per ``key``, with its ``tokens`` and its total (``rows``) and blocked
            (``blocks``) example counts.
        min_support_count: Minimum number of blocked matches.
        min_confidence: Minimum fraction of matches that must be blocked.
    """
    is_frequent = col("blocks") >= min_support_count
    is_confident = col("blocks") / col("rows") >= min_confidence
    items_df = materialize(_group_tokens_into_items(baskets_df).filter(is_frequent))
    first_tokens_df = items_df.select(col("tokens")[0].alias("token"), "item")
    basket_items_df = baskets_df.withColumn("token", explode("tokens")).join(
        first_tokens_df, "token"
    )
    empty_prefix = array().cast("array<string>").alias("stem")
    basket_items_df = basket_items_df.select(
        empty_prefix, "key", "rows", "blocks", "item"
    )
    prefixes_df = baskets_df.agg(*_count_aggregates()).select(
        empty_prefix, _allowed_count()
    )

    rule_dfs, small_database_dfs = [], []
    while not prefixes_df.isEmpty():
        counts_df = materialize(
            basket_items_df.groupBy("stem", "item")
            .agg(*_count_aggregates())
            .filter(is_frequent)
        )
        rule_dfs.append(
            counts_df.filter(is_confident).select(
                _extended_prefix().alias("items"), "rows", "blocks"
            )
        )
        candidates_df = (
            counts_df.filter(~is_confident)
            .join(prefixes_df, "stem")
            .filter(_allowed_count() < col("allowed"))
        )
        databases_df = materialize(
            basket_items_df.join(candidates_df, ["stem", "item"], "semi")
            .groupBy("stem", "key", "rows", "blocks")
            .agg(sort_array(collect_list("item")).alias("items"))
            .filter(size("items") > 1)
        )
        prefixes_to_split_df = (
            databases_df.filter(size("items") > _MAX_BASKET_SIZE)
            .select("stem")
            .distinct()
        )
        prefixes_to_split_df = materialize(prefixes_to_split_df)
        small_database_dfs.append(
            databases_df.join(prefixes_to_split_df, "stem", "anti")
        )
        basket_items_df = _build_conditional_databases(
            databases_df.join(prefixes_to_split_df, "stem", "semi")
        )
        prefixes_df = candidates_df.join(prefixes_to_split_df, "stem", "semi").select(
            _extended_prefix().alias("stem"), _allowed_count()
        )

    transactions_df = materialize(
        examples_df.join(reduce(DataFrame.union, small_database_dfs), "key")
    )
    if (num_transactions := transactions_df.count()) >= min_support_count:
        rule_dfs.append(
            _grow_itemsets(transactions_df, min_support_count, num_transactions).filter(
                is_confident
            )
        )
    return _with_tokens(
        _filter_minimal_rules(materialize(reduce(DataFrame.union, rule_dfs))), items_df
    )


def _count_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("rows", "blocks")]


def _allowed_count() -> Column:
    return (col("rows") - col("blocks")).alias("allowed")


def _extended_prefix() -> Column:
    return concat("stem", array("item"))


def _group_tokens_into_items(baskets_df: DataFrame) -> DataFrame:
    """Group co-occurring tokens by a 128-bit digest of their basket keys. Rarer items sort first."""
    exploded_df = baskets_df.select(
        "key", "rows", "blocks", explode("tokens").alias("token")
    )
    digest = array(*[bit_xor(xxhash64(lit(seed), "key")) for seed in (0, 1)])
    token_counts_df = exploded_df.groupBy("token").agg(
        *_count_aggregates(), digest.alias("occurrences")
    )
    return token_counts_df.groupBy("occurrences", "rows", "blocks").agg(
        format_string("%019d %s", "rows", F.min("token")).alias("item"),
        sort_array(collect_list("token")).alias("tokens"),
    )


def _build_conditional_databases(databases_df: DataFrame) -> DataFrame:
    """Extend the prefix with each item in a basket and emit one row per subsequent item."""
    exploded_df = databases_df.select("*", posexplode("items").alias("place", "item"))
    suffix = F.slice("items", col("place") + 2, size("items")).alias("later")
    suffixes_df = exploded_df.select(
        _extended_prefix().alias("stem"), "key", "rows", "blocks", suffix
    )
    return suffixes_df.withColumn("item", explode("later")).drop("later")


def _grow_itemsets(
    transactions_df: DataFrame, min_support_count: int, num_transactions: int
) -> DataFrame:
    """Return ``items``, ``rows`` and ``blocks`` for frequent sets with two or more non-prefix items."""
    label = array_compact(array(when(col("blocked"), _LABEL)))
    tagged_items = transform(
        concat("items", label), lambda item: concat_ws("/", "stem", item)
    )
    num_partitions = int(
        transactions_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    # Subtract 0.5 so that floating-point rounding in minSupport cannot raise the required count.
    fp_growth = FPGrowth(
        minSupport=(min_support_count - 0.5) / num_transactions,
        numPartitions=num_partitions,
    )
    frequent_df = materialize(
        fp_growth.fit(transactions_df.select(tagged_items.alias("items"))).freqItemsets
    )

    untagged_items = array_distinct(
        flatten(transform("items", lambda item: split(item, "/")))
    )
    is_labelled = array_contains("unmarked", _LABEL)
    suffix_size = size("items") - is_labelled.cast("int")
    itemsets_df = frequent_df.withColumn("unmarked", untagged_items).filter(
        suffix_size > 1
    )
    return itemsets_df.groupBy(
        array_sort(array_remove("unmarked", _LABEL)).alias("items")
    ).agg(
        F.max("freq").alias("rows"),
        F.max(when(is_labelled, col("freq"))).alias("blocks"),
    )


def _filter_minimal_rules(rules_df: DataFrame) -> DataFrame:
    """Drop rules that are proper supersets of another rule.

    Most redundant rules contain a rule exactly one item shorter, so those are removed first.
    """
    superset = col("items").alias("longer")
    immediate_subsets = explode(
        transform("items", lambda item: array_remove("items", item))
    )
    redundant_df = rules_df.select(superset, immediate_subsets.alias("items")).join(
        rules_df, "items", "semi"
    )
    rules_df = materialize(
        rules_df.join(redundant_df.select("longer").toDF("items"), "items", "anti")
    )

    postings_df = rules_df.select(col("items")[0].alias("rarest"), "items")
    pairs_df = rules_df.select(superset, explode("items").alias("rarest")).join(
        postings_df, "rarest"
    )
    redundant_df = pairs_df.filter(
        "size(items) < size(longer) AND size(array_except(items, longer)) = 0"
    )
    return rules_df.join(redundant_df.select("longer").toDF("items"), "items", "anti")


def _with_tokens(rules_df: DataFrame, items_df: DataFrame) -> DataFrame:
    rule_items_df = rules_df.withColumn("item", explode("items")).join(
        items_df["item", "tokens"], "item"
    )
    sorted_tokens = sort_array(collect_list(struct("item", "tokens")))["tokens"]
    return (
        rule_items_df.groupBy("items", "rows", "blocks")
        .agg(sorted_tokens.alias("tokens"))
        .drop("items")
    )
