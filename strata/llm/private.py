"""Personal data in texts: regular expressions propose, checksums confirm, context scores.

Everything runs as SQL expressions inside the JVM. Possessive quantifiers keep the
patterns linear on long runs of digits or letters.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters in a bank account number, blanks aside, by the countries that issue them.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
_IBAN = "|".join(rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?:\x20?+[A-Z0-9]){{{length - 4}}}" for length, codes in IBAN_LENGTHS.items())

#: Kind, pattern and what any text with a match contains.
PATTERNS = {
    "email": (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    "ip": (r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]"),
    "card": (r"[0-9](?:[\x20-]?+[0-9])++", r"[0-9][\x20-]?[0-9]"),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]"),
    "iban": (rf"(?<![A-Za-z0-9])(?:{_IBAN})(?![A-Za-z0-9])", r"[A-Z]{2}[0-9]{2}"),
}
#: Words that make a kind likelier when they stand just before a span.
CONTEXT = {
    "email": "(?i)mail|contact|write", "ip": r"(?i)\bip\b|address|host|server", "card": "(?i)card|visa|credit|pay",
    "phone": "(?i)phone|tel|call|mobile|fax", "iban": "(?i)iban|account|bank",
}
CONTEXT_CHARS = 40
#: Characters in the pages in which context is looked up, and numbers that are added up in one go.
PAGE_CHARS, BLOCK = 1000, 64
#: Score without context words: how much the pattern and its checksum prove by themselves.
CERTAINTY = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9}

_BYTE = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])?"
SPAN = "struct<kind:string,first:int,last:int,score:double>"


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    doubled = F.array(*(F.lit(n) for n in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)))
    each = F.transform(F.split(F.reverse(number), "(?!^)(?!$)"), lambda d, i: F.when(
        i % 2 == 1, F.get(doubled, d.cast("int"))).otherwise(d.cast("int")))
    return F.aggregate(each, F.lit(0), lambda a, d: a + d) % 10 == 0


def mod97(number: Column) -> Column:
    """Whether an account number without blanks passes ISO 7064 mod 97."""
    turned = F.concat(F.substring(number, 5, 64), F.substring(number, 1, 4))
    value = F.transform(F.split(turned, "(?!^)(?!$)"), lambda c: F.when(
        c.rlike("[0-9]"), c.cast("int")).otherwise(F.ascii(c) - 55))
    return F.aggregate(value, F.lit(0), lambda a, v: (a * F.when(v > 9, 100).otherwise(10) + v) % 97) == 1


def confirmed(kind: str, found: Column) -> Column:
    if kind == "ip":
        return found.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        number = digits(found)
        return F.when(F.length(number).between(13, 19), luhn(number)).otherwise(False)
    if kind == "phone":
        return F.length(digits(found)).between(9, 15)
    if kind == "iban":
        number = F.replace(found, F.lit(" "), F.lit(""))
        return F.when(F.length(number).between(15, 34), mod97(number)).otherwise(False)
    return F.lit(True)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """An expression that uses a value often but computes it once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def sums_before(numbers: Column) -> Column:
    """For each number, the sum of all before it.

    Sums are built block by block, since adding to an array copies it.
    """
    running = lambda own: F.slice(F.aggregate(own, F.array(F.lit(0)), lambda a, n: F.concat(
        a, F.array(F.element_at(a, -1) + n))), F.lit(1), F.size(own))
    total = lambda own: F.aggregate(own, F.lit(0), lambda a, n: a + n)
    blocks = lambda all_: F.transform(F.sequence(F.lit(0), F.floor(F.size(all_) / BLOCK).cast("int")),
                                      lambda b: F.slice(all_, b * BLOCK + 1, F.lit(BLOCK)))
    return bound(numbers, lambda all_: bound(blocks(all_), lambda parts: F.flatten(F.zip_with(
        parts, running(F.transform(parts, total)), lambda part, start: F.transform(running(part), lambda n: n + start)))))


def spans_of(kind: str, text: Column) -> Column:
    """Confirmed spans of one kind, in order: code points, `last` exclusive."""
    pattern, hint = PATTERNS[kind]
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.zip_with(found, F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)), lambda m, gap: F.struct(
        m.alias("match"), F.length(gap).alias("gap"), F.length(m).alias("length")))
    placed = bound(steps, lambda all_: F.zip_with(
        all_, sums_before(F.transform(all_, lambda m: m["gap"] + m["length"])), lambda m, start: F.struct(
            m["match"].alias("match"), (start + m["gap"]).alias("first"), (start + m["gap"] + m["length"]).alias("last"))))
    good = F.filter(placed, lambda m: confirmed(kind, m["match"]))

    def before(pages: Column, first: Column) -> Column:
        start = F.greatest(first - CONTEXT_CHARS, F.lit(0))
        page = F.floor(start / PAGE_CHARS).cast("int")
        two = F.concat(F.get(pages, page), F.coalesce(F.get(pages, page + 1), F.lit("")))
        return F.substring(two, start % PAGE_CHARS + 1, first - start)

    pages = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PAGE_CHARS}}}"), F.lit(0))
    scored = bound(pages, lambda all_: F.transform(good, lambda m: F.struct(
        F.lit(kind).alias("kind"), m["first"].alias("first"), m["last"].alias("last"),
        F.when(before(all_, m["first"]).rlike(CONTEXT[kind]), (1 + CERTAINTY[kind]) / 2).otherwise(CERTAINTY[kind]).alias("score"))))
    return F.when(text.rlike(hint), scored).otherwise(F.array().cast(f"array<{SPAN}>"))


def find_private(documents: DataFrame, text: str = "text", kinds: tuple[str, ...] = tuple(PATTERNS)) -> DataFrame:
    """Documents with `private_data`: spans with kind, place and score, by kind and then place.

    Emails, IP addresses, payment cards (Luhn), phone numbers and bank accounts
    (mod 97). Spans of one kind don't overlap. NULL and empty texts have none. A column
    named private_data is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    return documents.withColumn("private_data", F.concat(*(spans_of(kind, whole) for kind in kinds)))


def written(spans: Column) -> Column:
    """Spans as comma-joined kind:first:last."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["first"], s["last"])))


def private_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and where the spans are."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_private(documents).select("doc_id", "private_data")
    spans = F.col("private_data")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *(count(k) for k in PATTERNS),
        F.sha2(written(F.filter(spans, lambda s: s["kind"] != "iban")), 256).alias("base_sha256"),
        written(spans).alias("spans"), spans.alias("scored_spans"))
