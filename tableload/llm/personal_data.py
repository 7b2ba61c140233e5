"""Personal data in documents, found with built-in SQL functions only.

Patterns propose spans, checksums confirm them (Luhn for cards, mod 97 for
bank accounts), and words near a span raise its score. Four kinds always
count once their pattern and checks hold: e-mail addresses, IP addresses,
payment cards and international phone numbers. Bank accounts, phone numbers
without a country code and social security numbers count only when their
score reaches ``MIN_SCORE``.

The patterns are written so that a failed attempt is never repeated within the
same run of characters, which keeps the search linear on long texts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableload.llm.storage import read_table, unused_name

MIN_SCORE = 0.6
#: Characters on either side of a span in which context words count.
NEARBY = 40
#: Spans are located in blocks of this many, so that long results are built
#: from few array copies.
BLOCK = 256

SPAN = "array<struct<kind:string,start:int,end:int,text:string,score:double>>"


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn(text: Column) -> Column:
    """Whether the digits pass the Luhn check: every second digit from the
    right counts double, less 9 if over 9; the sum is a multiple of 10."""
    numbers = F.split(F.reverse(digits(text)), "").cast("array<int>")
    doubled = F.transform(numbers, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, d * 2 - 9).otherwise(d * 2))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def mod97(text: Column) -> Column:
    """Whether a bank account number leaves 1 when divided by 97, with its
    first four characters moved to the end and A to Z read as 10 to 35."""
    plain = F.regexp_replace(text, " ", "")
    turned = F.concat(F.substring(plain, 5, 99), F.substring(plain, 1, 4))
    values = F.transform(F.split(turned, ""), lambda c: F.when(c.between("A", "Z"), F.ascii(c) - 55).otherwise(c.cast("int")))
    rest = F.aggregate(
        values, F.lit(0), lambda r, v: (r * F.when(v > 9, 100).otherwise(10) + F.coalesce(v, F.lit(0))) % 97
    )
    return rest == 1


@dataclass(frozen=True)
class Kind:
    """One kind of personal data: its pattern, the text that any match must
    contain, the check, and how the score is made up."""

    name: str
    pattern: str
    hint: str
    valid: Callable[[Column], Column]
    score: float
    words: str


OCTET = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
BASE_KINDS = [
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@", lambda t: F.lit(True), 0.8, "mail|contact|write",
    ),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        r"[0-9]\.[0-9]", lambda t: t.rlike(rf"^{OCTET}\.{OCTET}\.{OCTET}\.{OCTET}$"), 0.7, "ip|address|host|server",
    ),
    Kind(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        "[0-9]", lambda t: F.length(digits(t)).between(16, 19) & luhn(t), 0.7, "card|visa|credit|payment",
    ),
    Kind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        r"\+[0-9]", lambda t: F.length(digits(t)).between(8, 15), 0.7, "phone|tel|call|mobile",
    ),
]
#: Characters of a bank account number in each country that issues them.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH CR HR LI LV", 22: "BG BH DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
IBAN = "|".join(
    rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}" for length, countries in IBAN_COUNTRIES.items()
)
SCORED_KINDS = [
    Kind(
        "iban",
        rf"(?<![A-Za-z0-9])(?:{IBAN})(?![A-Za-z0-9])",
        "[A-Z][A-Z][0-9][0-9]", mod97, 0.7, "iban|account|bank|konto|cuenta|compte",
    ),
    Kind(
        "local_phone",
        r"(?<![0-9+().-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9.-])",
        "[0-9][.-][0-9][0-9][0-9][0-9]", lambda t: F.lit(True), 0.4, "phone|tel|call|mobile|fax",
    ),
    Kind(
        "ssn",
        r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
        "[0-9]-[0-9][0-9]-[0-9]", lambda t: F.lit(True), 0.4, "ssn|social security",
    ),
]


def pieces_of(text: Column, kind: Kind) -> Column:
    """The text cut at a pattern's matches: what lies before each match, the
    match, and what lies after it. The last piece has no match."""
    gaps, found = F.split(text, kind.pattern, -1), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    pieces = F.arrays_zip(
        gaps.alias("before"), found.alias("match"), F.slice(gaps, F.lit(2), F.size(gaps)).alias("after")
    )
    return F.when(text.rlike(kind.hint), pieces)


def located(pieces: Column, kind: Kind) -> Column:
    """The valid matches as spans, in code points, end exclusive: the lengths
    of all earlier pieces add up to a match's place."""
    none = F.array().cast(SPAN)

    def step(state: Column, piece: Column) -> Column:
        match = piece["match"]
        start = state["at"] + F.length(piece["before"])
        end = start + F.coalesce(F.length(match), F.lit(0))
        near = F.concat_ws(" ", F.substring(piece["before"], -NEARBY, NEARBY), F.substring(piece["after"], 1, NEARBY))
        score = F.lit(kind.score) + F.when(near.rlike(rf"(?i)\b(?:{kind.words})"), 0.3).otherwise(0.0)
        span = F.struct(
            F.lit(kind.name).alias("kind"), start.alias("start"), end.alias("end"), match.alias("text"), score.alias("score")
        )
        kept = F.when(match.isNotNull() & kind.valid(match), F.array(span)).otherwise(none)
        return F.struct(end.alias("at"), F.concat(state["spans"], kept).alias("spans"))

    def block(state: Column, first: Column) -> Column:
        inner = F.aggregate(F.slice(pieces, first, F.lit(BLOCK)), F.struct(state["at"].alias("at"), none.alias("spans")), step)
        return F.struct(inner["at"].alias("at"), F.concat(state["spans"], inner["spans"]).alias("spans"))

    blocks = F.sequence(F.lit(1), F.size(pieces), F.lit(BLOCK))
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(pieces.isNull(), none).otherwise(F.aggregate(blocks, start, block, lambda state: state["spans"]))


def with_personal_data(documents: DataFrame, column: str = "personal_data") -> DataFrame:
    """Add an array of spans (kind, start, end, text, score) for each whole text.

    Spans are ordered by kind as listed above, then by start. Spans of one kind
    never overlap; those of different kinds may. A null text has none.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    names = {kind.name: unused_name(documents, f"pieces_{kind.name}") for kind in BASE_KINDS + SCORED_KINDS}
    cut = documents.withColumns({names[kind.name]: pieces_of(text, kind) for kind in BASE_KINDS + SCORED_KINDS})
    base = [located(F.col(names[kind.name]), kind) for kind in BASE_KINDS]
    scored = [F.filter(located(F.col(names[kind.name]), kind), lambda s: s["score"] >= MIN_SCORE) for kind in SCORED_KINDS]
    return cut.withColumn(column, F.concat(*base, *scored)).drop(*names.values())


def of_kinds(*kinds: str) -> Callable[[Column], Column]:
    """A test of whether a span is of one of the kinds."""
    return lambda span: span["kind"].isin(*kinds)


def joined(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: counts of the four certain kinds, a
    digest of their places, and the places of all kinds."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    name = unused_name(documents, "found")
    found = with_personal_data(documents, name)
    kinds = [kind.name for kind in BASE_KINDS]
    counts = [F.size(F.filter(name, of_kinds(kind))).cast("long").alias(f"n_{kind}") for kind in kinds]
    base = F.filter(name, of_kinds(*kinds))
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col(name)).alias("spans"))
