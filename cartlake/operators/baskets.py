"""Co-purchase counts for product pairs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.functions.counts import fill_default
from cartlake.operators.frames import group_count, top_per_key
from cartlake.operators.skew import SaltedRows
from cartlake.session import materialize

# Accounts with more distinct products than this are "wide". Their baskets are split into blocks
# of about this size for pair generation.
BLOCK_SIZE = 256

_BITS_IN_MASK = 63
_PAIR_COLUMNS = ("product_a", "product_b", "buyers_a", "buyers_b", "buyers_both")


def distinct_purchases(orders: DataFrame) -> DataFrame:
    """Return the distinct (user, product) pairs, materialized for reuse."""
    return materialize(orders.select("user_id", "product_id").distinct())


def count_common_buyers(
    purchases: DataFrame, at_least: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return exact buyer counts for every product pair with ``at_least`` common buyers.

    Generating all pairs per user is quadratic in the catalogue size for a shared account that has
    bought nearly everything, so the widest accounts are counted with a per-product bitmask. They
    only need to generate candidate pairs that no regular user buys, and prefix filtering
    (Chaudhuri, Ganti and Kaushik, ICDE 2006) prunes most of those: a pair's narrowest buyer must
    have ``at_least - 1`` wider buyers on both products. The very widest accounts therefore generate
    no pairs. The remaining items of a wide basket are paired block by block in separate tasks.

    Args:
        purchases: The result of :func:`distinct_purchases`.

    Returns:
        ``product_a < product_b`` with ``buyers_a``, ``buyers_b`` and ``buyers_both``.
    """
    pairs = _MaskedPurchases(purchases, at_least, block_size).pairs()
    return pairs.select(*_PAIR_COLUMNS)


def find_top_pair_candidates(
    purchases: DataFrame, at_least: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return candidate pairs that include the most similar product for each ``product_a``.

    The schema matches :func:`count_common_buyers`. The guarantee holds for any similarity metric
    that increases with ``buyers_both`` and decreases with ``buyers_b``.

    With respect to the widest accounts, products with the same mask differ only in buyer count.
    Those accounts therefore pair only the two products per mask with the fewest buyers and lowest
    ids, and each product gets two candidates per number of shared wide accounts. These candidates
    count only the masked accounts; a pair that also has other buyers appears again with its full
    count.
    """
    masked = _MaskedPurchases(purchases, at_least, block_size)
    if not masked.has_wide_accounts:
        return _symmetrize_pairs(masked.pairs()).select(*_PAIR_COLUMNS)
    representatives = top_per_key(
        masked.products, ["mask"], ["buyers", "product_id"], 2
    )
    pairs = _symmetrize_pairs(
        materialize(masked.pairs(wide_accounts_pair=representatives))
    )
    matches = pairs.where(F.col("masked") >= at_least).select(
        F.col("mask_a").alias("mask"),
        "product_b",
        "buyers_b",
        F.col("masked").alias("buyers_both"),
    )
    top_matches = top_per_key(
        matches.distinct(), ["mask", "buyers_both"], ["buyers_b", "product_b"], 2
    )
    mask_candidates = (
        SaltedRows(masked.products, ["mask"], spread_by="product_id")
        .join(top_matches)
        .withColumnsRenamed({"product_id": "product_a", "buyers": "buyers_a"})
        .where(F.col("product_a") != F.col("product_b"))
    )
    return pairs.select(*_PAIR_COLUMNS).unionByName(
        mask_candidates.select(*_PAIR_COLUMNS)
    )


class _MaskedPurchases:
    """Purchases with a ``bit`` for each of the widest accounts and a buyer ``mask`` per product."""

    def __init__(self, purchases: DataFrame, at_least: int, block_size: int):
        wide_accounts = group_count(purchases, "user_id").where(F.col("n") > block_size)
        wide_accounts = wide_accounts.orderBy(F.desc("n"), "user_id").take(
            _BITS_IN_MASK
        )
        bit_by_user = F.map_from_arrays(
            F.lit([row.user_id for row in wide_accounts]),
            F.lit([1 << index for index in range(len(wide_accounts))]),
        )
        bit = fill_default(bit_by_user.cast("map<string, bigint>")[F.col("user_id")])
        self.at_least = at_least
        self.block_size = block_size
        self.has_wide_accounts = bool(wide_accounts)
        self.purchases = purchases.withColumn("bit", bit)
        self.products = (
            self.purchases.groupBy("product_id")
            .agg(F.count("*").alias("buyers"), F.bit_or("bit").alias("mask"))
            .where(F.col("buyers") >= at_least)
        )

    def pairs(self, wide_accounts_pair: DataFrame | None = None) -> DataFrame:
        """Return the product pairs that meet the common buyer threshold, with their counts.

        Args:
            wide_accounts_pair: If given, the widest accounts generate candidate pairs only from
                these products.
        """
        is_regular = F.col("bit") == 0
        candidates = self.purchases
        if wide_accounts_pair is not None:
            wide = candidates.where(~is_regular).join(
                wide_accounts_pair, "product_id", "left_semi"
            )
            candidates = candidates.where(is_regular).unionByName(materialize(wide))
        wider_buyer_count = F.bit_count(F.col("mask").bitwiseAND(F.col("bit") - 1))
        items = (
            SaltedRows(candidates, ["product_id"], spread_by="user_id")
            .join(self.products)
            .where(is_regular | (wider_buyer_count >= self.at_least - 1))
            .select(
                "user_id", "bit", F.struct("product_id", "buyers", "mask").alias("item")
            )
        )
        if self.has_wide_accounts:
            pairs = _pairs_by_block(items, self.block_size)
        else:
            pairs = _pairs_by_basket(items)

        aliases = {"product_id": "product", "buyers": "buyers", "mask": "mask"}
        keys = [
            F.col(side)[field].alias(f"{name}_{side}")
            for field, name in aliases.items()
            for side in "ab"
        ]
        return (
            pairs.groupBy(*keys)
            .agg(F.count_if(is_regular).alias("unmasked"))
            .withColumn(
                "masked", F.bit_count(F.col("mask_a").bitwiseAND(F.col("mask_b")))
            )
            .withColumn("buyers_both", F.col("masked") + F.col("unmasked"))
            .where(F.col("buyers_both") >= self.at_least)
        )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return each pair in both directions: (a, b) and (b, a)."""

    def build_pair(left: str, right: str) -> Column:
        prefixes = ("product", "buyers", "mask")
        return F.struct(
            *[F.col(f"{prefix}_{left}").alias(f"{prefix}_a") for prefix in prefixes],
            *[F.col(f"{prefix}_{right}").alias(f"{prefix}_b") for prefix in prefixes],
        )

    both_directions = F.inline(F.array(build_pair("a", "b"), build_pair("b", "a")))
    return pairs.select(both_directions, "masked", "buyers_both")


def _pairs_by_basket(items: DataFrame) -> DataFrame:
    """Generate candidate pairs when every basket is known to fit in one block."""
    baskets = items.groupBy("user_id", "bit").agg(F.collect_list("item").alias("items"))
    return _explode_block_pairs(baskets, "items", "items")


def _pairs_by_block(items: DataFrame, block_size: int) -> DataFrame:
    """Generate candidate pairs with a blocked self-join that spreads a basket across tasks."""
    items = materialize(items)
    block_counts = items.groupBy("user_id").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    blocks = (
        SaltedRows(items, ["user_id"], spread_by="item")
        .join(block_counts)
        .groupBy(
            "user_id",
            "bit",
            "blocks",
            F.pmod(F.xxhash64("item"), "blocks").alias("own"),
        )
        .agg(F.collect_list("item").alias("items"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    )
    right_blocks = blocks.select(
        "user_id",
        F.col("own").alias("other"),
        F.col("other").alias("own"),
        F.col("items").alias("partners"),
    )
    # Force a sort-merge join: a broadcast join would keep all of a block's pairs in one task.
    block_pairs = blocks.join(right_blocks.hint("merge"), ["user_id", "own", "other"])
    return _explode_block_pairs(block_pairs, "items", "partners")


def _explode_block_pairs(
    block_pairs: DataFrame, left_col: str, right_col: str
) -> DataFrame:
    pairs = block_pairs.select("bit", right_col, F.explode(left_col).alias("a"))
    pairs = pairs.select("bit", "a", F.explode(right_col).alias("b"))
    return pairs.where(F.col("a.product_id") < F.col("b.product_id"))
