"""How listings and their payloads change over time."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The columns whose edits are recorded, in alphabetical order.
TRACKED = ["company", "description", "location", "remote", "salary_max", "salary_min", "title", "url"]
#: What boards that give no id have in its place; their adverts cannot be told apart.
NO_ID = "None"


def listing_changes(snapshots: DataFrame) -> DataFrame:
    """One row per listing and version: what it showed, from when to when, and what differs from the version before.

    A version ends where the next snapshot differs in a tracked column; NULL
    equals only NULL. The last version has no end. Listings without an id are
    left out. Versions follow from one sort of each listing's snapshots.
    """
    order = Window.partitionBy("listing_id").orderBy("ingested_at", "snapshot_id")
    before = F.lag(F.struct(*TRACKED)).over(order)
    rows = snapshots.where(F.col("source_posting_id").isNull() | (F.col("source_posting_id") != NO_ID)).withColumns(
        {"before": before, "place": F.row_number().over(order), "places": F.count("*").over(Window.partitionBy("listing_id"))})
    differing = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in TRACKED]))
    changed = F.when(F.col("place") == 1, F.array().cast("array<string>")).otherwise(differing)
    starts = rows.withColumn("changed", changed).where((F.col("place") == 1) | (F.size("changed") > 0))
    return starts.select(
        "listing_id", F.row_number().over(order).alias("version"), F.col("ingested_at").alias("valid_from"),
        F.lead("ingested_at").over(order).alias("valid_to"),
        (F.coalesce(F.lead("place").over(order).cast("long"), F.col("places") + 1) - F.col("place")).alias("n_snapshots"),
        "changed", "posting_key", "company", "title", "location", "url", "description", "remote", "salary_min", "salary_max")


def payload_fields(payload: Column | str) -> Column:
    """The distinct fields of a JSON text with their types; ``$`` is the whole, ``.name`` a member and ``[]`` any element.

    JSON null counts as absent. Text that is no JSON, or nested too deeply to be
    read, has the one field ``$`` of type ``unreadable``.
    """
    kinds = {str: "string", bool: "boolean", float: "number"}

    def refuse(constant: str) -> None:
        raise ValueError(constant)

    def fields(text: str | None) -> list[tuple[str, str]]:
        try:
            whole = json.loads(text or "", parse_int=float, parse_constant=refuse)
        except (ValueError, RecursionError):
            return [("$", "unreadable")]
        found, waiting = set(), [("$", whole)]
        while waiting:
            field, value = waiting.pop()
            if isinstance(value, dict):
                found.add((field, "object"))
                waiting += [(f"{field}.{name}", member) for name, member in value.items()]
            elif isinstance(value, list):
                found.add((field, "array"))
                waiting += [(f"{field}[]", element) for element in value]
            elif value is not None:
                found.add((field, kinds[type(value)]))
        # A name may hold half of a surrogate pair, which is no text outside JSON.
        return [(field.encode("utf-8", "replace").decode(), kind) for field, kind in found]

    return F.udf(fields, "array<struct<field: string, value_type: string>>", useArrow=True)(payload)


def payload_drift(landed: DataFrame, days: int = 7) -> DataFrame:
    """Per source, payload field and value type: how many rows have it in the last ``days`` and before, and an alert.

    ``new`` marks fields that no earlier row has, ``gone`` those that no recent row
    has. Recent counts back from the source's newest row. Rows are counted per
    batch stamp first, so a source of any size leaves few rows to shuffle.
    """
    batches = landed.groupBy("source", "ingested_at").agg(F.count("*").alias("n"))
    newest = F.max("ingested_at").over(Window.partitionBy("source"))
    batches = batches.withColumn("recent", F.col("ingested_at") > newest - dt.timedelta(days=days))
    counts = landed.select("source", "ingested_at", F.inline(payload_fields("raw_payload"))) \
        .groupBy("source", "ingested_at", "field", "value_type").agg(F.count("*").alias("having"))

    def rows(column: str, recent: bool):
        return F.sum(F.when(F.col("recent") == recent, F.col(column)))

    totals = batches.groupBy("source").agg(rows("n", True).alias("recent_rows"), rows("n", False).alias("earlier_rows"))
    seen = counts.join(batches.drop("n"), ["source", "ingested_at"]).groupBy("source", "field", "value_type").agg(
        F.min("ingested_at").alias("first_seen"), F.max("ingested_at").alias("last_seen"),
        F.coalesce(rows("having", False), F.lit(0)).alias("earlier"), F.coalesce(rows("having", True), F.lit(0)).alias("recent"))
    shares = seen.join(totals, "source").withColumns(
        {"earlier_share": F.col("earlier") / F.col("earlier_rows"), "recent_share": F.col("recent") / F.col("recent_rows")})
    alert = F.when(F.col("earlier_share") == 0, "new").when(F.col("recent_share") == 0, "gone")
    return shares.select("source", "field", "value_type", "first_seen", "last_seen", "earlier_share", "recent_share", alert.alias("alert"))
