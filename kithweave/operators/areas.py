"""Find the addresses that contain any of many given texts, through an index of short pieces.

A text can only be in an address that has all of the text's three-letter pieces. Each text is
therefore looked up by the one of its pieces that the fewest addresses have, and only the
addresses found there are searched for the whole text. No address meets texts it shares
nothing with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithweave.operators.relational import semi_join_small

PIECE = 3


def _pieces(text: str, size: int | Column) -> Column:
    """All distinct stretches of ``size`` characters of a text that has at least that many."""
    size = F.lit(size) if isinstance(size, int) else size
    starts = F.sequence(F.lit(1), F.length(text) - size + 1)
    return F.array_distinct(F.transform(starts, lambda at: F.col(text).substr(at, size)))


def containing(texts: DataFrame, areas: DataFrame) -> DataFrame:
    """Pairs (full_address, area) of distinct texts in which the address contains the area.

    The test is literal and case-sensitive. Nulls match nothing, and an empty area matches
    every address. Areas shorter than three letters are looked up by their whole text.
    """
    areas = areas.where("area IS NOT NULL").select("area").distinct()
    addresses = texts.where("full_address IS NOT NULL").select("full_address").distinct()
    keys = areas.select("area", F.explode(_pieces("area", F.least(F.length("area"), F.lit(PIECE)))).alias("piece"))
    index = None
    for size in sorted(r[0] for r in areas.select(F.least(F.length("area"), F.lit(PIECE))).distinct().collect()):
        part = (addresses.where(F.length("full_address") >= size)
                .select("full_address", F.explode(_pieces("full_address", size)).alias("piece")))
        index = part if index is None else index.unionByName(part)
    if index is None:
        return addresses.select("full_address", F.lit("").alias("area")).limit(0)
    index = semi_join_small(index, keys, "piece")
    # Pieces that no address has drop out here, and with them the areas that need them.
    common = index.groupBy("piece").agg(F.count(F.lit(1)).alias("n"))
    rarest = (keys.join(common, "piece", "left").groupBy("area")
              .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "piece")).alias("key")).where("key.n > 0"))
    return (rarest.select("area", "key.piece").join(index, "piece")
            .where(F.contains("full_address", "area")).select("full_address", "area"))


def address_endings(businesses: DataFrame, size: int = 5) -> DataFrame:
    """The distinct last ``size`` characters of all addresses that have so many: mostly postcodes."""
    return (businesses.where(F.length("full_address") >= size)
            .select(F.substring("full_address", -size, size).alias("area")).distinct())


def ratings_by_area(reviews: DataFrame, businesses: DataFrame, areas: DataFrame) -> DataFrame:
    """Businesses, review rows and mean stars of every distinct area, also of those without any.

    A business is in all areas that one of its addresses contains. Reviews are added up by
    business first, so a business with many reviews counts as one row in each area.
    """
    inside = (containing(businesses, areas).join(businesses.select("business_id", "full_address"), "full_address")
              .select("area", "business_id").distinct())
    rated = reviews.groupBy("business_id").agg(F.count(F.lit(1)).alias("rows"), F.count("stars").alias("rated"),
                                               F.sum("stars").alias("stars"))
    totals = inside.join(rated, "business_id", "left").groupBy("area").agg(
        F.count(F.lit(1)).alias("businesses"), F.sum("rows").alias("rows"), (F.sum("stars") / F.sum("rated")).alias("avg_stars"))
    return areas.select("area").distinct().join(totals, "area", "left").select(
        "area", *(F.coalesce(c, F.lit(0)).cast("long").alias(name) for c, name in (
            ("businesses", "businesses"), ("rows", "review_rows"))), "avg_stars")
