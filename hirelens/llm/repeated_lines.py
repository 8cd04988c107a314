"""Removal of line runs that occurred before, found by winnowing hashes of neighbouring lines."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often and in whatever loop it is used."""
    return F.transform(F.array(value), use)[0]


def _from(values: Column, place: Column, n: int) -> list[Column]:
    """``n`` neighbouring elements; unlike slice(), this does not walk through the whole array each time."""
    return [F.get(values, place + k) for k in range(n)]


def _hash_runs(hashes: Column, length: int) -> Column:
    """A hash for every run of ``length`` neighbouring lines, by its first line."""
    n = F.size(hashes) - length + 1
    return F.when(n > 0, F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.xxhash64(*_from(hashes, i, length)))) \
        .otherwise(F.array().cast("array<bigint>"))


def _minima(grams: Column, runs: Column, least: int, gram: int) -> Column:
    """The fingerprints of a document: the grams that are the smallest of some window, each with what extends it.

    A window holds the grams of one run of ``least`` lines, so equal runs always have
    an equal fingerprint. ``matches`` are the runs that a fingerprint stands for: its
    gram extended by the lines before and after it.
    """
    window = least - gram + 1

    def smallest(i: Column) -> Column:
        return _once(F.array(*_from(grams, i, window)), lambda near: (i + F.array_position(near, F.array_min(near)) - 1).cast("int"))

    def fingerprint(picked: Column, at: Column) -> Column:
        matches = F.transform(F.filter(F.array(*_from(picked, at - (window - 1), window)), lambda p: p["at"] == at), lambda p: F.struct(p["place"].alias("place"), p["run"].alias("run")))
        return F.struct(F.get(grams, at).alias("fingerprint"), F.lit(least).alias("length"), matches.alias("matches"))

    picked = F.transform(runs, lambda run, i: F.struct(smallest(i).alias("at"), i.alias("place"), run.alias("run")))
    return _once(picked, lambda known: F.transform(F.array_distinct(F.transform(known, lambda p: p["at"])), lambda at: fingerprint(known, at)))


def _wordy_runs(hashes: Column, words: Column, length: int, least_words: int) -> Column:
    """Every run of ``length`` lines that holds ``least_words`` words, as its own fingerprint."""
    runs = F.transform(_hash_runs(hashes, length), lambda run, i: F.struct(
        run.alias("fingerprint"), F.lit(length).alias("length"), F.array(F.struct(i.alias("place"), run.alias("run"))).alias("matches")))
    return F.filter(runs, lambda r: sum(_from(words, r["matches"][0]["place"], length)) >= least_words)


def _without(lines: Column, gone: Column) -> Column:
    """The lines but for those at the places ``gone``."""
    return _once(lines, lambda known: F.transform(F.array_except(F.sequence(F.lit(0), F.size(known) - 1), gone), lambda i: F.get(known, i)))


def drop_repeated_lines(docs: DataFrame, least: int = 3, gram: int = 2, words: int = 50) -> DataFrame:
    """``docs`` (doc_id, text) without the lines of later repeated runs, plus n_lines and n_removed.

    A run is ``least`` or more neighbouring lines, or fewer that hold ``words`` or
    more words together, blank lines aside, compared without outer white space. The first occurrence, by doc_id and line, stays
    whole; every line covered by a later one goes. Blank lines stay. Documents stay
    too, even if no line does: their text is then empty or blank. Null texts
    stay null with no lines; rows with a null doc_id pass unchanged. doc_id should
    be unique: rows that share one are judged as one document's versions, each of
    whose lines goes if the run at its place goes. All columns are kept, n_chars is
    brought up to date, and n_lines and n_removed replace columns of those names.

    Only fingerprints are listed: of the grams of ``gram`` lines in each run of
    ``least``, the one with the smallest hash. Those that occur once are left out. The
    places of the others are joined, and each is extended by its neighbouring lines on
    both sides to the runs it stands for; all but a run's first place are later
    repeats. Longer repeats go by the runs they consist of. A shorter run with enough
    words is its own fingerprint.
    """
    lines = F.split("text", "\n")
    numbered = F.filter(F.transform(lines, lambda x, i: F.struct(i.alias("line"), F.btrim(x, F.lit(" \t\r\f\v")).alias("x"))), lambda s: s["x"] != "")

    def fingerprints(read: Column) -> Column:
        hashes, counts = read["hashes"], read["words"]
        grams = F.struct(_hash_runs(hashes, gram).alias("grams"), _hash_runs(hashes, least).alias("runs"))
        return F.concat(_once(grams, lambda g: _minima(g["grams"], g["runs"], least, gram)), *[_wordy_runs(hashes, counts, n, words) for n in range(1, least)])

    read = _once(numbered, lambda known: F.struct(F.transform(known, lambda s: F.xxhash64(s["x"])).alias("hashes"),
                                                  F.transform(known, lambda s: F.size(F.split(s["x"], r"\s+"))).alias("words")))
    worded = docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
    placed = worded.select("doc_id", F.explode(_once(read, fingerprints)).alias("f")).select("doc_id", "f.*")

    at = F.struct("doc_id", F.col("matches")[0]["place"].alias("place"))
    shared = placed.groupBy("fingerprint").agg(F.min(at).alias("low"), F.max(at).alias("high")).where("low <> high").select("fingerprint")
    extended = placed.join(shared, "fingerprint").select("doc_id", "length", F.explode("matches").alias("m")).select("doc_id", "length", "m.*")
    first = extended.groupBy("run").agg(F.min(F.struct("doc_id", "place")).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = extended.join(first, "run").where(
        (F.col("doc_id") > F.col("first.doc_id")) | ((F.col("doc_id") == F.col("first.doc_id")) & (F.col("place") >= F.col("first.place") + F.col("length"))))
    repeats = later.groupBy("doc_id").agg(F.collect_set(F.struct("place", "length")).alias("repeats"))

    own = [c for c in docs.columns if c not in ("text", "n_lines", "n_removed")]
    rows = docs.select("doc_id", "text", F.struct(*own).alias("row")).join(repeats, "doc_id", "left")  # no column can clash inside the struct
    covered = F.array_distinct(F.flatten(F.transform("repeats", lambda r: F.sequence(r["place"], r["place"] + r["length"] - 1))))
    gone = _once(numbered, lambda known: F.filter(F.transform(covered, lambda i: F.get(known, i)["line"]), lambda line: line.isNotNull()))
    cut = rows.select("row", "text", F.coalesce(F.size(numbered), F.lit(0)).alias("n_lines"), F.when(F.col("repeats").isNotNull() & F.col("text").isNotNull(), gone).alias("gone"))
    text = F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(_without(lines, F.col("gone")), "\n"))
    cut = cut.select("row", "n_lines", F.coalesce(F.size("gone"), F.lit(0)).alias("n_removed"), text.alias("text"))
    made = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        made["n_chars"] = F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), F.col("row.n_chars"))
    return cut.select(*(made.get(c, F.col("row")[c]).alias(c) for c in docs.columns if c not in ("n_lines", "n_removed")), "n_lines", "n_removed")
