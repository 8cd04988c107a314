"""Pay ranges read from page text, for listings whose board states no salary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.operators.latest import latest_per_key

_AMOUNT = r"((?:\d{1,3}(?:,\d{3})+|\d+)(?:\.\d+)?)(k?)"
_JOINT = r"[\s\p{Z}]*(?:[-–—]|to)[\s\p{Z}]*"
_RANGE = rf"\${_AMOUNT}{_JOINT}\$?{_AMOUNT}"

#: Annual amounts outside these bounds are hourly rates, bonuses or company figures.
LOWEST_SALARY, HIGHEST_SALARY = 20_000, 1_000_000


def _range(match: Column) -> Column:
    """(low, high) of one matched range; a k on the second amount alone also counts for a first one below 1000."""
    first, first_k, second, second_k = (F.regexp_extract(match, f"(?i){_RANGE}", i) for i in range(1, 5))
    a, b = (F.regexp_replace(x, ",", "").cast("double") for x in (first, second))
    a = F.when((first_k != "") | ((second_k != "") & (a < 1000)), a * 1000).otherwise(a)
    b = F.when(second_k != "", b * 1000).otherwise(b)
    return F.struct(F.least(a, b).alias("low"), F.greatest(a, b).alias("high"))


def stated_pay_range(text: Column | str) -> Column:
    """(low, high) of the first usable pay range in a text, NULL without one.

    Ranges may overlap, as in '$500 - $90,000 - $120,000', so each '$' is tried.
    """
    matches = F.regexp_extract_all(text, F.lit(f"(?i)(?=({_RANGE}))"), F.lit(1))
    usable = F.filter(F.transform(matches, _range), lambda r: (r["low"] >= LOWEST_SALARY) & (r["high"] <= HIGHEST_SALARY))
    return F.get(usable, F.lit(0))


def fill_text_salaries(snapshots: DataFrame, pages: DataFrame) -> DataFrame:
    """(listing_id, posting_key, salary_min, salary_max, salary_source) of each listing's newest snapshot.

    A salary that the board states, even one bound, is kept as stored ('board').
    Otherwise the first usable pay range of the listing's page counts ('text'); a
    listing without either has three NULLs. Texts are read before the join, which
    then moves only the amounts found.
    """
    listed = latest_per_key(snapshots.select("listing_id", "posting_key", "salary_min", "salary_max", "ingested_at", "snapshot_id"),
                            "listing_id", [F.col("ingested_at").desc(), F.col("snapshot_id").asc()])
    stated = pages.select("listing_id", stated_pay_range("page_text").alias("pay")).where("pay IS NOT NULL")
    on_board = F.col("salary_min").isNotNull() | F.col("salary_max").isNotNull()
    return listed.join(stated, "listing_id", "left").select(
        "listing_id", "posting_key",
        F.when(on_board, F.col("salary_min")).otherwise(F.col("pay.low")).alias("salary_min"),
        F.when(on_board, F.col("salary_max")).otherwise(F.col("pay.high")).alias("salary_max"),
        F.when(on_board, "board").when(F.col("pay").isNotNull(), "text").alias("salary_source"))
