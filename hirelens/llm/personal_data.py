"""Personal data in texts: patterns propose spans, checksums confirm them, and words near a span adjust its score."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A match that starts inside a run of its own first characters is only possible
# right after the last match, so the patterns try each run once. Repeats never
# give characters back, which keeps long texts linear and the stack flat.
_RUN_START = r"(?:(?<![{0}])|\G)[{0}]++"
BASE_PATTERNS = {
    "email": _RUN_START.format("A-Za-z0-9._%+-") + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": _RUN_START.format("0-9") + r"\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Further kinds: country code, two check digits and an account number; and a number that needs a telling word near it.
MORE_PATTERNS = {
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])",
    "national_id": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}
KINDS = [*BASE_PATTERNS, *MORE_PATTERNS]
#: A text without a match of this has none of the kind either.
_HINTS = {"email": "@", "phone": "+"}
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9, "national_id": 0.4}
CONTEXT_WORDS = {
    "email": "e-?mail|contact|write", "ip": "ip|address|host|server", "card": "card|credit|visa|payment",
    "phone": "phone|call|tel|mobile|fax", "iban": "iban|account|bank", "national_id": "ssn|social security|national id|tax id",
}
CONTEXT_CHARS, CONTEXT_GAIN, LEAST_SCORE = 40, 0.2, 0.5

_SPAN = "array<struct<start:int,kind_order:int,end:int,kind:string,found:string,score:double>>"


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _account_is_valid(found: Column) -> Column:
    """Mod-97: country code and check digits go to the end, letters count from A = 10, and the remainder must be 1."""
    plain = F.replace(found, F.lit(" "), F.lit(""))
    turned = F.concat(F.substr(plain, F.lit(5)), F.left(plain, F.lit(4)))

    def add(rest: Column, letter: Column) -> Column:
        value = F.ascii(letter)
        return F.when(value >= 65, (rest * 100 + value - 55) % 97).otherwise((rest * 10 + value - 48) % 97)

    return F.length(plain).between(15, 34) & (F.aggregate(F.split(turned, ""), F.lit(0), add) == 1)


def _confirmed(kind: str, found: Column) -> Column:
    if kind == "ip":
        part = "0*([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
        return found.rlike(rf"^{part}(\.{part}){{3}}$")
    if kind == "card":
        return F.length(_digits(found)).between(12, 19) & F.call_function("luhn_check", _digits(found))
    if kind == "phone":
        return F.length(_digits(found)).between(9, 15)
    return _account_is_valid(found) if kind == "iban" else F.lit(True)


def _placed(pieces: Column, kind: str) -> Column:
    """Spans of some neighbouring pieces, counted from the first one's start, and where the last one ends."""
    def place(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["before"])
        end = start + F.length(piece["found"])
        words = F.concat(F.right(F.concat(state["tail"], piece["before"]), F.lit(CONTEXT_CHARS)), F.lit(" | "), F.left(piece["after"], F.lit(CONTEXT_CHARS)))
        score = F.lit(SCORES[kind]) + F.when(words.rlike(rf"(?i)\b({CONTEXT_WORDS[kind]})\b"), CONTEXT_GAIN).otherwise(0.0)
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind_order"), end.alias("end"), F.lit(kind).alias("kind"),
                        piece["found"].alias("found"), F.least(score, F.lit(1.0)).alias("score"))
        tail = F.right(F.concat(state["tail"], F.right(piece["before"], F.lit(CONTEXT_CHARS)), F.lit(" "), piece["found"]), F.lit(CONTEXT_CHARS))
        return F.struct(end.alias("at"), tail.alias("tail"), F.array_append(state["spans"], span).alias("spans"))

    return F.aggregate(pieces, F.struct(F.lit(0).alias("at"), F.lit("").alias("tail"), F.array().cast(_SPAN).alias("spans")), place)


def _spans(text: Column, kind: str) -> Column:
    """Confirmed spans of one kind; positions add up from the pieces between the matches.

    Spans are appended to blocks of about as many as there are blocks, and each block
    then moves by where the one before it ends. Appending all to one array would copy
    it for every span.
    """
    pattern = BASE_PATTERNS.get(kind) or MORE_PATTERNS[kind]
    between = F.split(text, pattern, -1)
    pieces = F.transform(F.array(F.struct(between.alias("between"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))), lambda s: F.zip_with(
        F.arrays_zip(s["between"].alias("before"), F.slice(s["between"], F.lit(2), F.size(s["between"])).alias("after")), s["found"],
        lambda around, found: F.struct(around["before"].alias("before"), found.alias("found"), around["after"].alias("after"))))
    none = F.array().cast(_SPAN)

    def joined(pieces: Column) -> Column:
        size = F.ceil(F.sqrt(F.size(pieces))).cast("int")
        blocks = F.transform(F.sequence(F.lit(0), F.ceil(F.size(pieces) / size).cast("int") - 1), lambda b: _placed(F.slice(pieces, b * size + 1, size), kind))
        return F.aggregate(blocks, F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("spans")), lambda state, block: F.struct(
            (state["at"] + F.coalesce(block["at"], F.lit(0))).alias("at"),
            F.array_append(state["spans"], F.transform(block["spans"], lambda s: s.withField("start", s["start"] + state["at"]).withField("end", s["end"] + state["at"]))).alias("spans")),
            lambda state: F.flatten(state["spans"]))

    placed = F.transform(pieces, joined)[0]
    # The piece after the last match has no match of its own, and null is never confirmed.
    sure = F.filter(placed, lambda s: s["found"].isNotNull() & _confirmed(kind, s["found"]) & (F.lit(kind in BASE_PATTERNS) | (s["score"] >= LEAST_SCORE)))
    likely = F.contains(text, F.lit(_HINTS[kind])) if kind in _HINTS else F.lit(True)
    return F.when(likely & text.rlike(pattern), sure).otherwise(none)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with ``personal_data``: an array of spans by start, then kind.

    A span has start and end (code points, end exclusive), kind, the found text
    and a score from 0 to 1. Emails, IP addresses, card and phone numbers are
    reported whenever their pattern and checks hold, whatever their score;
    bank accounts must pass mod-97, and national ids need a telling word near
    them. Matches of one kind do not overlap, those of two kinds may. Null and
    empty texts have no spans. All columns are kept, and one named personal_data
    is replaced.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.withColumn("personal_data", F.array_sort(F.concat(*(_spans(text, kind) for kind in KINDS))))


def personal_data_summary(docs: DataFrame) -> DataFrame:
    """Counts by base kind and digests of the spans, one row for each document."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("personal_data", lambda s: s["kind_order"] < len(BASE_PATTERNS))
    found = find_personal_data(docs.select("doc_id", "text")).select("doc_id", "personal_data")
    counts = [F.size(F.array_remove(F.transform("personal_data", lambda s: s["kind"] == kind), False)).cast("long").alias(f"n_{kind}")
              for kind in BASE_PATTERNS]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("personal_data")).alias("spans"))
