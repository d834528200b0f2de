"""Find personal data in text: patterns propose spans, checksums confirm them, context words adjust their score.

Everything runs as built-in string and array functions. A pattern's matches and
the text between them give the place of each match, in characters. Patterns
are written so that their time grows with the length of the text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "struct<start:bigint,rank:int,end:bigint,kind:string,score:double>"
# Matches whose places are totalled at once.
BLOCK = 256
# Characters before a span that are searched for context words.
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3
LEAST_SCORE = 0.5


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a string of digits passes the Luhn check: every second digit from the right counts double."""
    parts = F.filter(F.split(F.reverse(number), ""), lambda d: d != "")
    doubled = lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), d.cast("int") + 1))
    return F.aggregate(F.transform(parts, doubled), F.lit(0), lambda a, d: a + d) % 10 == 0


def mod_97(account: Column) -> Column:
    """Whether an IBAN passes its check: the first four characters moved to the end, letters as 10 to 35, rest 1 by 97."""
    plain = F.regexp_replace(account, " ", "")
    parts = F.filter(F.split(F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4))), ""), lambda c: c != "")
    step = lambda a, c: F.when(c.between("0", "9"), a * 10 + F.ascii(c) - 48).otherwise(a * 100 + F.ascii(c) - 55) % 97
    return F.aggregate(parts, F.lit(0), step) == 1


def _address_parts(match: Column) -> Column:
    return F.forall(F.split(match, "[.]"), lambda p: p.rlike("^0*+(?:[0-9]{0,2}|1[0-9][0-9]|2[0-4][0-9]|25[0-5])$"))


def _counts(least: int, most: int) -> Callable[[Column], Column]:
    return lambda match: F.length(digits(match)).between(least, most)


# Characters of an IBAN after its country and two check digits, by country.
IBAN_REST = {
    11: "NO",
    12: "BE",
    14: "DK FI FK FO GL NL SD",
    15: "MK SI",
    16: "AT BA EE KZ LT LU MN XK",
    17: "CH HR LI LV",
    18: "BG BH CR DE GB GE IE ME RS VA",
    19: "AE GI IL IQ OM SO TL",
    20: "AD CZ ES MD PK RO SA SE SK TN VG",
    21: "AO CV GW LY MZ PT ST",
    22: "DZ IR IS TR",
    23: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    24: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    25: "BR EG PS QA UA",
    26: "JO KW MU YE",
    27: "MT SC",
    28: "LC",
    29: "RU",
}
_IBAN = "|".join(f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{n}}}" for n, countries in IBAN_REST.items())


@dataclass(frozen=True)
class Kind:
    """One kind of personal data: what a text must hold, the pattern, its check, a first score and context words.

    Where matches may overlap, the pattern takes one character and looks ahead for the match, its first group.
    """

    name: str
    needs: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float = LEAST_SCORE
    context: str = ""
    overlap: bool = False


# The kinds that are always reported when their check passes, in the order of equal starts.
KINDS = (
    Kind("email", "@", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda m: F.lit(True), 0.7, "mail|contact|write"),
    Kind("ip", ".", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _address_parts, 0.6, "address|host|server|login"),
    Kind("card", "", r"[0-9](?:[ -]?[0-9]){13,}+", lambda m: _counts(14, 19)(m) & luhn(digits(m)), 0.7, "card|visa|credit|pay"),
    Kind("phone", "+", r"\+[0-9][ ().0-9-]+[0-9]", _counts(10, 15), 0.6, "call|phone|tel|mobile|fax"),
)
# Found besides: numbers that stand right next to others, so that the patterns above take both as one, and
# identity numbers that need context words to count.
MORE_KINDS = (
    Kind("card_number", "", r"(?<![0-9])(?:[0-9]{14,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9])", lambda m: luhn(digits(m)), 0.6, "card|visa|credit|pay"),
    Kind("phone_number", "+", r"\+[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?![0-9])", _counts(10, 15), 0.6, "call|phone|tel|mobile|fax"),
    Kind("iban", "", rf"(?<![A-Z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?=({_IBAN})(?![A-Z0-9]))[A-Z]", mod_97, 0.8, "iban|account|bank", overlap=True),
    Kind("social_security", "-", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", lambda m: ~m.rlike("^(?:000|666|9)|-00-|-0000$"), 0.3, "ssn|social|security|identity"),
)


def _starts(between: Column, taken: Column) -> Column:
    """Where each match starts: ``between`` has the text before each, ``taken`` the length of each.

    A running total that appends to an array copies it every time. So totals
    run within blocks, and then over the blocks.
    """
    steps = F.zip_with(between, taken, lambda b, n: F.struct(F.length(b).cast("long").alias("gap"), n.cast("long").alias("n")))
    none = F.array().cast("array<bigint>")

    def run(steps: Column) -> Column:  # the starts, counted from the block's own, and its length
        add = lambda acc, s: F.struct((acc["at"] + s["gap"] + s["n"]).alias("at"), F.concat(acc["starts"], F.array(acc["at"] + s["gap"])).alias("starts"))
        return F.aggregate(steps, F.struct(F.lit(0).cast("long").alias("at"), none.alias("starts")), add)

    def blocks(steps: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor(F.size(steps) / BLOCK).cast("int")), lambda i: run(F.slice(steps, i * BLOCK + 1, BLOCK)))

    def join(parts: Column) -> Column:
        add = lambda acc, p: F.struct((acc["at"] + p["at"]).alias("at"), F.concat(acc["offsets"], F.array(acc["at"])).alias("offsets"))
        offsets = F.aggregate(parts, F.struct(F.lit(0).cast("long").alias("at"), none.alias("offsets")), add)["offsets"]
        return F.flatten(F.zip_with(parts, offsets, lambda p, offset: F.transform(p["starts"], lambda start: start + offset)))

    once = lambda value, function: F.transform(F.array(value), function)[0]  # a lambda's variable is computed once
    return once(once(steps, blocks), join)


def _spans(text: Column, kind: Kind, rank: int) -> Column:
    """All valid matches of one kind as an array of spans, in the order of the text."""
    found, between = F.regexp_extract_all(text, F.lit(kind.pattern), int(kind.overlap)), F.split(text, kind.pattern, -1)
    taken = lambda m: F.lit(1) if kind.overlap else F.length(m)
    starts = _starts(F.slice(between, 1, F.size(found)), F.transform(found, taken))

    def span(match: Column, start: Column) -> Column:
        score = F.lit(kind.score)
        if kind.context:
            first = F.greatest(start - CONTEXT_CHARS, F.lit(0).cast("long"))
            near = F.lower(F.substr(text, (first + 1).cast("int"), (start - first).cast("int")))
            score = F.when(near.rlike(kind.context), kind.score + CONTEXT_BONUS).otherwise(kind.score)
        ok = F.when(kind.valid(match), score).otherwise(0.0)
        return F.struct(start.alias("start"), F.lit(rank).alias("rank"), (start + F.length(match)).alias("end"), F.lit(kind.name).alias("kind"), ok.alias("score"))

    spans = F.filter(F.zip_with(found, starts, span), lambda s: s["score"] >= LEAST_SCORE).cast(f"array<{SPAN}>")
    able = text.contains(kind.needs) if kind.needs else F.lit(True)
    if kind.name != "email":
        able = F.col("has_digit") & able
    return F.when(able, spans).otherwise(F.array().cast(f"array<{SPAN}>"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``base_spans`` and ``spans`` to ``docs``: arrays of start, rank, end, kind and score.

    Places count characters from 0, the end excluded; spans are sorted by start,
    then by kind. ``base_spans`` holds emails, IP addresses, payment cards and
    phone numbers; ``spans`` holds these and further kinds, where no span of a
    base kind covers them. The score, from 0 to 1, is higher after context words.

    A NULL or empty text has no spans. Rows are handled one by one, so repeated
    rows, NULL ids and other columns do not matter; columns of ``docs`` named
    base_spans or spans are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs.select(F.struct("*").alias("row"), text.alias("text"), text.rlike("[0-9]").alias("has_digit"))
    base = F.concat(*(_spans(F.col("text"), k, i) for i, k in enumerate(KINDS)))
    more = F.concat(*(_spans(F.col("text"), k, i + len(KINDS)) for i, k in enumerate(MORE_KINDS)))
    found = found.withColumn("base_spans", F.sort_array(base)).withColumn("spans", more)
    new = F.filter("spans", lambda s: ~F.exists("base_spans", lambda b: (b["start"] <= s["start"]) & (b["end"] >= s["end"])))
    others = [F.col("row").getField(c).alias(c) for c in docs.columns if c not in ("base_spans", "spans")]
    return found.select(*others, "base_spans", F.sort_array(F.concat("base_spans", new)).alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-separated."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind, such as ``<EMAIL>``.

    Spans that overlap are covered together, under the name of the first. Texts
    without personal data, NULL and empty ones included, stay as they are.
    """

    def cover(acc: Column, s: Column) -> Column:
        kept = F.substr("text", (acc["at"] + 1).cast("int"), (s["start"] - acc["at"]).cast("int"))
        part = F.when(s["start"] >= acc["at"], F.array(kept, F.concat(F.lit("<"), F.upper(s["kind"]), F.lit(">")))).otherwise(F.array().cast("array<string>"))
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), F.concat(acc["parts"], part).alias("parts"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))
    masked = F.aggregate("spans", start, cover, lambda acc: F.concat(F.array_join(acc["parts"], ""), F.substr("text", (acc["at"] + 1).cast("int"))))
    found = find_personal_data(docs.select(F.struct("*").alias("row"), "text"))
    hidden = F.when(F.size("spans") > 0, masked).otherwise(F.col("text"))
    return found.select(*[(hidden if c == "text" else F.col("row").getField(c)).alias(c) for c in docs.columns])
