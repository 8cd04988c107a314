"""Mixing of sources to target weights, repeating small sources and cutting each at its exact budget."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
ROWS_PER_RANGE = 2_000


def source_targets(sized: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """(source, source_size, target, rows) from rows of (source, size).

    Sources stand in code-point order, null last, and take ``weights`` in turn.
    They share ``share`` times the total size by weight; a source gets at most
    ``most`` times its own size, and what it leaves goes to the others by weight.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.get(F.array(*map(F.lit, map(float, weights))), turn % len(weights))
    sources = sources.withColumn("weight", weight).withColumn("limit", F.col("source_size") * most)
    # In this order a prefix of the sources ends at its limit; what remains for the
    # others, by weight, is highest at the first source that stays below.
    by_need = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    whole = Window.partitionBy()
    taken = F.sum("limit").over(by_need) - F.col("limit")
    open_weight = F.sum("weight").over(whole) - F.sum("weight").over(by_need) + F.col("weight")
    sources = sources.withColumn("rate", (F.sum("source_size").over(whole) * share - taken) / open_weight)
    target = F.least("limit", F.max("rate").over(whole) * F.col("weight"))
    return sources.select("source", "source_size", target.alias("target"), "rows")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 7) -> DataFrame:
    """Every row of ``docs`` (doc_id, text, source) with size, source_size, target and taken.

    size is the number of words, 0 for null. Each source's documents are put in
    the order of a hash-random key; the mix goes through that order as often as
    the target asks for and stops after exactly ``target`` words, rounded down.
    taken counts the words that it takes from a document, repeats included. Null is
    a source of its own. The same rows and seed give the same mix. All columns
    are kept; the four new ones replace any of the same name.

    Prefix sums come in two steps: over ranges of the random key, then within each
    range, so a source of any size is sorted by many tasks.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    docs, own = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "source", size.alias("size")), docs.columns  # no column can clash inside the struct
    targets = source_targets(docs.select("source", "size"), weights, share, most)
    key = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) / F.lit(2.0**53)
    ranges = F.ceil(F.col("rows") / ROWS_PER_RANGE)

    def placed(rows: DataFrame) -> DataFrame:
        same = rows["source"].eqNullSafe(targets["source"])
        return rows.join(targets, same).drop(targets["source"]) \
            .withColumn("mix_key", key).withColumn("mix_range", F.floor(F.col("mix_key") * ranges))

    sums = placed(docs.select("doc_id", "source", "size")).groupBy("source", "mix_range").agg(F.sum("size").alias("range_size"))
    earlier = Window.partitionBy("source").orderBy("mix_range")
    sums = sums.select(F.col("source").alias("range_source"), F.col("mix_range").alias("range_at"),
                       (F.sum("range_size").over(earlier) - F.col("range_size")).alias("range_start"))
    rows = placed(docs)
    rows = rows.join(sums, rows["source"].eqNullSafe(sums["range_source"]) & (rows["mix_range"] == sums["range_at"]))
    inside = Window.partitionBy("source", "mix_range").orderBy("mix_key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    start = F.col("range_start") + F.sum("size").over(inside) - F.col("size")
    budget = F.floor("target")
    rounds = F.coalesce(F.floor(budget / F.nullif("source_size", F.lit(0))), F.lit(0))
    last = F.greatest(F.lit(0), F.least("size", budget - rounds * F.col("source_size") - start))
    new = ["size", "source_size", "target", "taken"]
    kept = [F.col("row")[c].alias(c) for c in own if c not in new]
    return rows.withColumn("taken", (rounds * F.col("size") + last).cast("long")).select(*kept, *new)


def first_words(text: Column, n: Column) -> Column:
    """The text up to the end of its n-th word, white space included."""
    return F.array_join(F.slice(F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"), F.lit(1), n), "")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself, in the columns of ``docs``: each document as often as it is taken, the last copy cut where the budget ends.

    Documents of which nothing is taken are not in the mix.
    """
    whole = docs.select("doc_id", "text", "source", F.struct(*(c for c in docs.columns if c != "text")).alias("document"))
    mix = mix_sources(whole, **options).where("taken > 0")
    copies = mix.withColumn("words", F.explode(F.concat(
        F.array_repeat("size", F.floor(F.col("taken") / F.col("size")).cast("int")),
        F.when(F.col("taken") % F.col("size") > 0, F.array(F.col("taken") % F.col("size"))).otherwise(F.array().cast("array<bigint>")))))
    text = F.when(F.col("words") < F.col("size"), first_words(F.col("text"), F.col("words").cast("int"))).otherwise(F.col("text"))
    made = {"text": text}
    if "n_chars" in docs.columns:
        made["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType)
    return copies.select(*(made.get(c, F.col("document")[c]).alias(c) for c in docs.columns))
