"""Personal data in texts, found with built-in Spark functions only.

Patterns propose spans, checksums and digit counts confirm them, and words
shortly before or after a span raise its score."""

from __future__ import annotations

from dataclasses import dataclass
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIGIT_START = r"(?:(?<![0-9])|\G)"
OCTET = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
CONTEXT_CHARS = 48
#: Numbers of a list stand this close together, with a name and address between.
LIST_GAP_CHARS = 200
#: Length of account numbers by country code.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FK FO FI GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def _iban_pattern() -> str:
    """Account numbers in groups of four: as long as their country's are, so
    that words or numbers behind them stay out, or else as long as possible."""

    def groups(length: int) -> str:
        fours, rest = divmod(length - 4, 4)
        return rf"(?:\x20?[A-Z0-9]{{4}}){{{fours}}}" + (rf"\x20?[A-Z0-9]{{{rest}}}" if rest else "")

    end = r"(?![A-Za-z0-9])"
    known = [rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}{groups(length)}{end}" for length, codes in IBAN_LENGTHS.items()]
    other = rf"[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{2,7}}(?:\x20?[A-Z0-9]{{1,3}})?{end}"
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join([*known, other])})"


def _digits(match: Column) -> Column:
    return F.translate(match, "+ ().-", "")


def _is_card(match: Column) -> Column:
    digits = _digits(match)
    return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)


def _is_iban(match: Column) -> Column:
    """The remainder by 97 of the number that an account number spells, with
    its first four characters moved to the end and letters as 10 to 35."""
    compact = F.translate(match, " ", "")
    moved = F.concat(F.substr(compact, F.lit(5)), F.substr(compact, F.lit(1), F.lit(4)))

    def step(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code >= 65, rest * 100 + code - 55).otherwise(rest * 10 + code - 48) % 97

    return F.length(compact).between(15, 34) & (F.aggregate(F.split(moved, "(?!^|$)"), F.lit(0), step) == 1)


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``pattern`` finds the leftmost matches that do not overlap.  A start that
    follows another possible start is tried only right after a match; it finds
    the same matches and keeps the search linear on long runs of characters.
    """

    name: str
    pattern: str
    confirm: Callable[[Column], Column] | None
    score: float
    context: str
    needs: str | None = None


BASE_KINDS = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         None, 0.9, "mail|write|contact", "@"),
    Kind("ip", DIGIT_START + r"[0-9]++(?:\.[0-9]++){3}", lambda m: m.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"),
         0.6, "ip|host|server|address", "."),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card, 0.8, "card|visa|karte|carte|tarjeta"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: F.length(_digits(m)).between(9, 15),
         0.6, "phone|call|tel|mobile|fax", "+"),
)
MORE_KINDS = (
    Kind("iban", _iban_pattern(), _is_iban, 0.8, "iban|account|konto|compte|cuenta"),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", None, 0.3, "ssn|social security|tax id", "-"),
)


def _spans(text: Column, kind: Kind, rank: int) -> Column:
    """Confirmed matches of one kind, with code-point offsets.  The gaps
    between matches and the matches themselves add up to the offsets."""
    gaps = F.split(text, kind.pattern, -1)
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    confirm = kind.confirm or (lambda match: F.lit(True))
    pieces = F.zip_with(gaps, matches, lambda gap, match: F.struct(
        F.length(gap).alias("gap"), F.length(match).alias("length"),
        F.coalesce(match.isNotNull() & confirm(match), F.lit(False)).alias("ok")))
    none = F.array().cast("array<struct<start:int,rank:int,end:int>>")

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + piece["gap"]
        end = start + F.coalesce(piece["length"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"))
        found = F.when(piece["ok"], F.concat(state["found"], F.array(span))).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    start = F.struct(F.lit(0).alias("at"), none.alias("found"))
    spans = F.aggregate(pieces, start, step, lambda state: state["found"])
    possible = F.size(matches) > 0
    if kind.needs:
        possible = F.contains(text, F.lit(kind.needs)) & possible
    return F.when(possible, spans).otherwise(none)


def _with_context(text: Column, spans: Column, kind: Kind) -> Column:
    """Add ``context`` to the spans of one kind: whether its words are near."""

    def told(span: Column) -> Column:
        begin = F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0))
        before = F.substr(text, begin + 1, span["start"] - begin)
        after = F.substr(text, span["end"] + 1, F.lit(CONTEXT_CHARS))
        near = F.regexp_like(F.lower(F.concat(before, F.lit("\n"), after)), F.lit(rf"\b(?:{kind.context})"))
        return F.struct(span["start"].alias("start"), span["rank"].alias("rank"), span["end"].alias("end"), near.alias("context"))

    return F.transform(spans, told)


def _passed_on(spans: Column) -> Column:
    """Spans with context pass it on to the next ones of a list, from the first
    to the last and back."""
    none = F.array().cast("array<struct<start:int,rank:int,end:int,context:boolean>>")

    def step(state: Column, span: Column) -> Column:
        gap = F.greatest(span["start"] - state["end"], state["start"] - span["end"])
        context = span["context"] | (state["context"] & (gap <= LIST_GAP_CHARS))
        span = F.struct(span["start"].alias("start"), span["rank"].alias("rank"), span["end"].alias("end"), context.alias("context"))
        return F.struct(span["start"].alias("start"), span["end"].alias("end"), context.alias("context"),
                        F.concat(state["done"], F.array(span)).alias("done"))

    start = F.struct(F.lit(0).alias("start"), F.lit(0).alias("end"), F.lit(False).alias("context"), none.alias("done"))
    for _ in range(2):
        spans = F.reverse(F.aggregate(spans, start, step, lambda state: state["done"]))
    return spans


def find_personal_data(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add ``personal_data``: array of (kind, start, end, score), by start,
    then in the order of the kinds.  Offsets count code points, ``end`` is
    exclusive.

    E-mail and IP addresses, card and phone numbers are always kept once
    confirmed; other kinds need a score of at least ``threshold``.  For a kind
    that reaches it by context only, one number with context confirms the whole
    list it stands in.  A null or empty text has no spans.  Spans of different
    kinds may overlap."""
    kinds = BASE_KINDS + MORE_KINDS
    text = F.coalesce(F.col("text"), F.lit(""))
    columns = {f"_{kind.name}": _spans(text, kind, rank) for rank, kind in enumerate(kinds)}
    told = [_with_context(text, F.col(f"_{kind.name}"), kind) for kind in kinds]
    told = [_passed_on(spans) if kind.score < threshold else spans for kind, spans in zip(kinds, told)]

    def scored(span: Column) -> Column:
        score = F.element_at(F.array(*[F.lit(kind.score) for kind in kinds]), span["rank"] + 1)
        name = F.element_at(F.array(*[F.lit(kind.name) for kind in kinds]), span["rank"] + 1)
        return F.struct(name.alias("kind"), span["start"].alias("start"), span["end"].alias("end"),
                        F.least(score + F.when(span["context"], 0.3).otherwise(0.0), F.lit(1.0)).alias("score"))

    base = [kind.name for kind in BASE_KINDS]
    found = F.transform(F.array_sort(F.concat(*told)), scored)
    kept = F.filter(found, lambda span: span["kind"].isin(base) | (span["score"] >= threshold))
    return docs.withColumns(columns).withColumn("personal_data", kept).drop(*columns)


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; overlapping
    spans become one placeholder, that of the first."""

    def step(state: Column, span: Column) -> Column:
        apart = span["start"] >= state["at"]
        gap = F.substr(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        out = F.when(apart, F.concat(state["out"], gap, F.lit("["), F.upper(span["kind"]), F.lit("]")))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), out.otherwise(state["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    clean = F.aggregate(spans, start, step, lambda state: F.concat(state["out"], F.substr(text, state["at"] + 1)))
    return F.when(F.size(spans) > 0, clean).otherwise(text)
