"""Personal data: anchors found in one pass, expanded to whole spans by small parsers.

An Aho-Corasick automaton finds all anchors of a text at once: at-signs, plus signs before a
digit, neighbouring digits, address schemes and words that announce an identifier. A parser of
the anchor's kind looks at the characters around it, sets the boundaries and validates the span.
"""

from __future__ import annotations

import hashlib
import re

import ahocorasick
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import map_batches, read_table, text_or_empty

#: Kinds in the order in which spans at one place are listed. The last two need a cue in the text.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "url", "account")
SCHEMES = ("http://", "https://", "ftp://")
CUES = ("iban", "account", "acct", "passport", "ssn", "tax id", "customer id", "user id")

DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
DIGIT_RUN = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
URL_REST = re.compile(r"[^\s<>\"'`{}|\\^]+")
ACCOUNT_LEAD = re.compile(r"(?:\s?(?:number|no|nr)\b)?[ .:#=-]{0,4}", re.IGNORECASE)
ACCOUNT = re.compile(r"(?=[A-Za-z0-9-]*[0-9]{4})[A-Za-z0-9-]{6,34}(?![A-Za-z0-9-])")
ACCOUNT_GROUPS = re.compile(r"(?=(?:[A-Za-z -]*[0-9]){6})[A-Za-z]{0,4}[0-9]{2,6}(?:[ -][0-9]{2,9})+(?![A-Za-z0-9-])")
IBAN = re.compile(r"[A-Za-z]{2}[0-9]{2}(?:[ -]?[A-Za-z0-9]){11,30}")
#: Characters of an IBAN by country.
IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}


def anchors() -> ahocorasick.Automaton:
    """The automaton: each anchor leads to the kind of its parser and its own length."""
    found = ahocorasick.Automaton()
    digits = "0123456789"
    for word, kind in [("@", "email"), *((f"+{d}", "phone") for d in digits), *((s, "url") for s in SCHEMES), *((c, "account") for c in CUES),
                       *((f"{a}.{b}", "ip") for a in digits for b in digits),
                       *((f"{a}{gap}{b}", "card") for a in digits for b in digits for gap in ("", " ", "-"))]:
        found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _leftmost(text: str, at: int, floor: int, allowed: str) -> int:
    """Start of the run of ``allowed`` characters that ends before ``at``, not before ``floor``."""
    while at > floor and text[at - 1] in allowed:
        at -= 1
    return at


LOCAL_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"


def _email(text: str, at: int, floor: int) -> tuple[int, int, bool] | None:
    start = _leftmost(text, at, floor, LOCAL_CHARS)
    domain = DOMAIN.match(text, at + 1) if start < at else None
    return (start, domain.end(), True) if domain else None


def _ip(text: str, at: int, floor: int) -> tuple[int, int, bool] | None:
    match = DOTTED.match(text, _leftmost(text, at, floor, "0123456789"))
    return (*match.span(), all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in match[0].split("."))) if match else None


def _card(text: str, at: int, floor: int) -> tuple[int, int, bool] | None:
    # The first anchor of a run is at its first two digits, so nothing lies to the left.
    match = DIGIT_RUN.match(text, at)
    digits = match[0].replace(" ", "").replace("-", "")
    return (*match.span(), 14 <= len(digits) <= 19 and luhn(digits))


def _phone(text: str, at: int, floor: int) -> tuple[int, int, bool] | None:
    match = PHONE.match(text, at)
    return (*match.span(), 10 <= sum(c in "0123456789" for c in match[0]) <= 15) if match else None


def _url(text: str, at: int, floor: int) -> tuple[int, int, bool] | None:
    rest = URL_REST.match(text, text.index("://", at) + 3)
    end = at + len(text[at:rest.end()].rstrip(".,;:!?)]")) if rest else at
    return (at, end, True) if rest and end > rest.start() else None


def _iban_end(text: str, at: int) -> int | None:
    """End of the IBAN at ``at``, by its country's length, if its check digits are right."""
    match, length = IBAN.match(text, at), IBAN_LENGTHS.get(text[at:at + 2].upper())
    places = [i for i in range(*match.span()) if text[i] not in " -"][:length] if match and length else []
    if not places or len(places) < length or text[places[-1] + 1:places[-1] + 2].isalnum():
        return None
    code = [str(int(text[i], 36)) for i in places]
    return places[-1] + 1 if int("".join(code[4:] + code[:4])) % 97 == 1 else None


def _account(text: str, at: int, floor: int) -> tuple[int, int, bool] | None:
    cue = next((c for c in sorted(CUES, key=len, reverse=True) if text[at:at + len(c)].lower() == c), None)
    if cue is None or at and text[at - 1].isalnum():
        return None
    start = ACCOUNT_LEAD.match(text, at + len(cue)).end()
    end = _iban_end(text, start) or max((m.end() for p in (ACCOUNT, ACCOUNT_GROUPS) if (m := p.match(text, start))), default=None)
    return (start, end, True) if end else None


PARSERS = {"email": _email, "ip": _ip, "card": _card, "phone": _phone, "url": _url, "account": _account}


_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def _lower(text: str) -> str:
    """Lower case with every character at its place."""
    lower = text.lower()
    return lower if len(lower) == len(text) else text.translate(_LOWER)


def find_spans(text: str, automaton: ahocorasick.Automaton) -> list[tuple[int, int, str]]:
    """All spans (start, end, kind) in order of start, then kind; those of one kind don't overlap.

    A run that fails its validation is passed over as a whole.
    """
    ends, spans = dict.fromkeys(KINDS, 0), []
    for last, (kind, length) in automaton.iter(_lower(text)):
        at = last - length + 1
        if at < ends[kind]:
            continue
        span = PARSERS[kind](text, at, ends[kind])
        if span:
            ends[kind] = span[1]
            if span[2]:
                spans.append((span[0], span[1], kind))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of personal data in every whole text: ``id_col`` and ``spans``, an array of (start, end, kind).

    Offsets count code points, the end is exclusive. Null and empty texts have no spans.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def prepare():
        automaton = anchors()
        return lambda batch: {id_col: batch.column(0), "spans": [
            [{"start": s, "end": e, "kind": k} for s, e, k in find_spans(t, automaton)] for t in batch.column(1).to_pylist()]}

    return map_batches(docs.select(id_col, text_or_empty(text_col)), f"`{id_col}` {kind}, spans array<struct<start:int,end:int,kind:string>>", prepare)


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace each span of personal data in ``text_col`` by its kind in brackets; all other columns stay.

    Overlapping spans are replaced together, under the kind of the first. A null text stays null.
    """
    fields = docs.schema.fields
    place = docs.columns.index(text_col)

    def mask(text: str | None, automaton) -> str | None:
        parts, done = [], 0
        for start, end, kind in find_spans(text or "", automaton):
            if start >= done:
                parts += [text[done:start], f"[{kind}]"]
            done = max(done, end)
        return "".join([*parts, text[done:]]) if parts else text

    def prepare():
        automaton = anchors()

        def step(batch):
            columns = {f.name: batch.column(i) for i, f in enumerate(fields)}
            return columns | {text_col: [mask(t, automaton) for t in batch.column(place).to_pylist()]}
        return step

    return map_batches(docs, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields), prepare)


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in all documents: counts by kind and the spans as text."""
    found = find_personal_data(read_table(spark, root, "documents"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
