"""Finding and masking personal data in whole texts.

Regular expressions propose spans.  A proposal starts with the confidence its
form deserves; a passed checksum and telling words close by raise it, words that
suggest another kind of number lower it, and enough confidence confirms it.
"""

from __future__ import annotations

import bisect
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.llm import textbytes as tb
from switchyard.llm.tables import read

#: In the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone", "iban", "secret")
CONFIRMED = 0.7
#: Characters on either side in which context words count.
NEARBY = 40

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits is tried from its start only: what fails there fails from its middle too.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Card numbers as they are printed, or unbroken; other groupings need telling words close by.
_PRINTED = re.compile(r"[3-6][0-9]{3}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?:\1[0-9]{3})?|3[0-9]{3}([ -])[0-9]{6}\2[0-9]{5}|[0-9]{13,19}")
_GROUP = re.compile(r"[0-9]+")
_LOCAL_PHONE = re.compile(r"(?<![0-9+(-])(?:\([0-9]{3}\)[ -]?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9-])")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,4})?(?![A-Za-z0-9])")
_SECRET = re.compile(r"(?i)(?<![a-z])(?:token|secret|password|passwd|api[_-]?key)\s{0,3}[=:]\s{0,3}[\"']?([A-Za-z0-9_+/=-]{12,})")
_CONTEXT = {
    "card": (re.compile(r"(?i)card|visa|credit|payment|tarjeta|karte|carte"), re.compile(r"(?i)order|serial|isbn|invoice")),
    "phone": (re.compile(r"(?i)phone|tel|call|fax|mobile|móvil|handy|anruf|appel"), re.compile(r"(?i)version|order|serial|isbn")),
    "iban": (re.compile(r"(?i)iban|account|bank|cuenta|konto|compte"), re.compile(r"(?i)serial|model|part no")),
    "secret": (re.compile(r"(?i)login|auth|bearer|credential|=|:"), re.compile(r"(?i)example|placeholder")),
}


def luhn(digits: str) -> bool:
    total = 0
    for i, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def mod97(code: str) -> bool:
    """The check of international bank account numbers."""
    code = code.replace(" ", "")
    return 15 <= len(code) <= 34 and int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def _digits(text: str) -> str:
    return "".join(_GROUP.findall(text))


def _emails(text: str):
    at, free = text.find("@"), 0
    while at >= 0:
        local = text[free:at]
        start = free + len(local.rstrip(_LOCAL))
        free = at + 1
        if start < at and (domain := _DOMAIN.match(text, at)):
            yield "email", start, domain.end(), 0.9
            free = domain.end()
        at = text.find("@", free)


def _certain(text: str, digits: bool):
    """Spans whose form, and checksum if there is one, settle the matter; and number runs that failed."""
    rest = []
    spans = list(_emails(text))
    if digits:
        spans += [("ip", m.start(), m.end(), 0.9) for m in _IP.finditer(text) if all(len(p := part.lstrip("0")) < 4 and int(p or 0) <= 255 for part in m[0].split("."))]
        for m in _CARD.finditer(text):
            number = _digits(m[0]) if len(m[0]) > 12 else ""
            if 13 <= len(number) <= 19 and luhn(number):
                spans.append(("card", m.start(), m.end(), 0.9))
            elif len(number) >= 13:
                rest.append(m)
        if "+" in text:
            spans += [("phone", m.start(), m.end(), 0.8) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return spans, rest


def _cards_within(text: str, run: re.Match):
    """Card numbers among other numbers: whole groups of digits that pass the checksum together, printed forms first."""
    groups = [m.span() for m in _GROUP.finditer(text, run.start(), run.end())]
    others = []
    for i, (start, _) in enumerate(groups):
        number = ""
        for a, end in groups[i:]:
            if len(number) + end - a > 19:
                break
            number += text[a:end]
            if len(number) >= 13 and luhn(number):
                if _PRINTED.fullmatch(text, start, end):
                    yield "card", start, end, 0.4, True
                else:
                    others.append(("card", start, end, 0.2, True))
    yield from others


def _weighed_numbers(text: str, runs):
    for run in runs:
        yield from _cards_within(text, run)
    for m in _IBAN.finditer(text):
        yield "iban", m.start(), m.end(), 0.4, mod97(m[0])
    for m in _LOCAL_PHONE.finditer(text):
        yield "phone", m.start(), m.end(), 0.5, False


def _weighed(text: str, runs, digits: bool):
    """Proposals that need a checksum or context: ``(kind, start, end, form, passed checksum)``."""
    if digits:
        yield from _weighed_numbers(text, runs)
    for m in _SECRET.finditer(text):
        yield "secret", m.start(1), m.end(1), 0.6, any(c.isdigit() for c in m[1])


class _Taken:
    """The parts of a text that spans cover, as separate stretches in order."""

    def __init__(self, spans):
        self.starts, self.ends = [], []
        for start, end in sorted(spans):
            if self.ends and start < self.ends[-1]:
                self.ends[-1] = max(end, self.ends[-1])
            else:
                self.starts.append(start)
                self.ends.append(end)

    def free(self, start: int, end: int) -> bool:
        at = bisect.bisect_right(self.ends, start)
        return at == len(self.starts) or end <= self.starts[at]

    def add(self, start: int, end: int) -> None:
        """Add a free span."""
        at = bisect.bisect_left(self.starts, start)
        self.starts.insert(at, start)
        self.ends.insert(at, end)


def find_spans(text: str) -> list[tuple[str, int, int, float, bool]]:
    """``(kind, start, end, confidence, certain)`` in code points, by kind and start; an added span never overlaps a certain one."""
    digits = _GROUP.search(text) is not None
    certain, runs = _certain(text, digits)
    found = [(*s, True) for s in certain]
    taken = _Taken((s[1], s[2]) for s in certain)
    for kind, start, end, score, passed in _weighed(text, runs, digits):
        near = text[max(0, start - NEARBY) : start] + " " + text[end : end + NEARBY]
        for_it, against = _CONTEXT[kind]
        score += 0.4 * passed + 0.2 * bool(for_it.search(near)) - 0.2 * bool(against.search(near))
        if score >= CONFIRMED - 1e-9 and taken.free(start, end):
            found.append((kind, start, end, min(score, 1.0), False))
            taken.add(start, end)
    return sorted(found, key=lambda s: (KINDS.index(s[0]), s[1]))


_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64()), ("certain", pa.bool_())])


def personal_spans(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key, spans``: personal data in each whole text; a null text has none.

    Only the two named columns are read, and repeated rows give repeated results.
    """

    def run(batches):
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end", "score", "certain"), s)) for s in find_spans(t.as_py() or "")] for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(spans, pa.list_(_SPAN))], ["key", "spans"])

    kind = docs.schema[key].dataType.simpleString()
    schema = f"key {kind}, spans array<struct<kind:string,start:int,end:int,score:double,certain:boolean>>"
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(run, schema).withColumnRenamed("key", key)


def mask(text: str) -> str:
    """The text with each span replaced by its kind in brackets."""
    out, at = [], 0
    for kind, start, end, *_ in sorted(find_spans(text), key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join(out) + text[at:]


def mask_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with personal data masked in ``text``; nulls and all other columns but the length ``n_chars`` stay as they are."""

    def run(batches):
        for batch in batches:
            at = batch.schema.get_field_index(text)
            masked = [None if t is None else mask(t) for t in batch.column(at).to_pylist()]
            yield batch.set_column(at, batch.schema.field(at), pa.array(masked, batch.schema.field(at).type))
        tb.release()

    masked = docs.mapInArrow(run, docs.schema)
    return masked.withColumn("n_chars", F.coalesce(F.length(text).cast("long"), "n_chars")) if "n_chars" in docs.columns else masked


def personal_data(spark: SparkSession, path: str) -> DataFrame:
    """Personal data of every document: counts and a digest of the certain spans, and all spans."""
    found = personal_spans(read(spark, path, "documents"))
    certain = F.filter("spans", lambda s: s["certain"])
    count = lambda kind: F.size(F.filter("spans", lambda s: s["certain"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *[count(k) for k in KINDS[:4]], F.sha2(listed(certain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )
