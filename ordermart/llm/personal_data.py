"""Find and mask personal data in texts with built-in Spark functions only.

A pattern proposes spans of each kind, a validator such as the Luhn or mod-97
checksum confirms them, and words nearby raise their score.  Spans below
``MIN_SCORE`` are dropped, so a weak pattern counts only in a telling context.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points before a span that are searched for context words, and what such a word adds.
CONTEXT = 40
CONTEXT_BONUS = 0.3
MIN_SCORE = 0.5


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _digit_count(value: Column, least: int, most: int) -> Column:
    return F.length(_digits(value)).between(least, most)


def luhn(value: Column) -> Column:
    """Whether the digits of a card number pass the Luhn check."""
    digits = F.reverse(_digits(value))

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, place, F.lit(1)).cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(place % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def mod_97(value: Column) -> Column:
    """Whether an international bank account number passes its mod-97 check."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.left(plain, F.lit(4)))

    def add(rest: Column, place: Column) -> Column:
        number = F.instr(F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
                         F.substring(turned, place, F.lit(1))) - 1
        return (rest * F.when(number < 10, 10).otherwise(100) + number) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), add) == 1


@dataclass(frozen=True)
class Kind:
    """A pattern whose matches are personal data if ``valid`` and likely enough."""

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str
    # Text without this can't match; it saves a search.
    needs: str = ""


_LOCAL = r"[A-Za-z0-9._%+-]"
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
_KEY = r"[A-Za-z0-9_/+-]"
# Characters of an account number, by the countries that use that many.
_IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}
_IBAN = "|".join(rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}"
                 for length, countries in _IBAN_LENGTHS.items())
# The patterns never give back what they took and start only where a run starts or the last match
# ended, so a long run of digits or letters costs no more than its length.
KINDS = (
    Kind("email", rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda v: F.lit(True), 0.9, "mail|contact|write", "@"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda v: v.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"), 0.6, "ip|host|server|address"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++",
         lambda v: _digit_count(v, 13, 19) & luhn(v), 0.7, "card|visa|credit|pay"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]",
         lambda v: _digit_count(v, 9, 15), 0.6, "phone|call|tel|mobile|fax", "+"),
    Kind("iban", rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?:{_IBAN})\b",
         mod_97, 0.8, "iban|account|bank|konto"),
    Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
         lambda v: F.lit(True), 0.3, "ssn|social security|national id|tax id"),
    # Keys and tokens: long runs that hold a digit and look random, after a word that says so.
    Kind("secret", rf"(?<!{_KEY})(?=[A-Za-z_/+-]*+[0-9]){_KEY}{{20,}}+",
         lambda v: F.size(F.array_distinct(F.split(v, ""))) >= 10, 0.3,
         "token|secret|password|passwd|api.?key|access.?key|private.?key|credential|bearer"),
)


def spans_of(text: Column, kind: Kind) -> Column:
    """Array of (kind, start, end, score) of one kind, in text order; code points, end exclusive."""
    pattern = F.lit(kind.pattern)
    between = F.split(text, kind.pattern, -1)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    none = F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>")

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["between"])
        end = start + F.coalesce(F.length(piece["found"]), F.lit(0))
        before = F.right(F.concat(state["before"], piece["between"]), F.lit(CONTEXT))
        # In a list, the context of one entry holds for the next.
        listed = state["told"] & (F.length(piece["between"]) <= CONTEXT)
        told = listed | F.lower(before).rlike(rf"\b(?:{kind.context})")
        score = kind.score + F.when(told, CONTEXT_BONUS).otherwise(0.0)
        span = F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), end.alias("end"),
                        F.least(score, F.lit(1.0)).alias("score"))
        kept = piece["found"].isNotNull() & kind.valid(piece["found"]) & (score >= MIN_SCORE)
        passed = F.right(F.concat(before, F.coalesce(piece["found"], F.lit(""))), F.lit(CONTEXT))
        return F.struct(end.alias("at"), passed.alias("before"), told.alias("told"),
                        F.when(kept, F.array_append(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    walked = F.aggregate(F.arrays_zip(between.alias("between"), found.alias("found")),
                         F.struct(F.lit(0).alias("at"), F.lit("").alias("before"),
                                  F.lit(False).alias("told"), none.alias("spans")), step,
                         lambda state: state["spans"])
    maybe = F.contains(text, F.lit(kind.needs)) & text.rlike(kind.pattern) if kind.needs else \
        text.rlike(kind.pattern)
    return F.when(maybe, walked).otherwise(none)


def personal_data(text: Column, kinds: tuple[Kind, ...] = KINDS) -> Column:
    """All spans of personal data in a text, by kind as listed, then start.

    A missing or empty text has none.  Spans of different kinds may overlap.
    """
    return F.concat(*(spans_of(F.coalesce(text, F.lit("")), kind) for kind in kinds))


def masked(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind, as in ``<email>``.

    Overlapping spans are masked as one, named for the first.  A missing text stays missing.
    """
    def step(state: Column, span: Column) -> Column:
        new = span["start"] >= state["at"]
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(new, F.concat(state["out"], gap, F.lit("<"), span["kind"], F.lit(">")))
                        .otherwise(state["out"]).alias("out"))

    ordered = F.array_sort(spans, lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"])
                           .otherwise(b["end"] - a["end"]))
    walked = F.aggregate(ordered, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                         lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, walked).otherwise(text)
