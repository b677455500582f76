"""Personal data in texts: emails, IP addresses, card and phone numbers, web
addresses and account secrets.

One Aho-Corasick pass finds anchors: at-signs, plus signs, digits, the "://"
of an address and cue words such as "token". From each anchor a small parser
expands to the boundaries of the item and validates it, so text without
anchors is read once and never parsed.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from vitrine.llm import tables

# In the order in which spans of equal start are listed.
KINDS = ("email", "ip", "card", "phone", "url", "account")
BASE_KINDS = KINDS[:4]
CUES = {
    "token": "secret", "secret": "secret", "api key": "secret", "access key": "secret", "secret key": "secret",
    "private key": "secret", "bearer": "bearer", "password": "password", "passwd": "password", "pwd": "password",
    "account": "account", "iban": "iban",
}

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_SCHEME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+.-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_SPACED = re.compile(r"[0-9](?:[ -]?[0-9])*")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ADDRESS = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+(?::[0-9]+)?(?:[/?#][^\s\"'<>]*)?")
# What may stand between a cue and its value: "account no. 123", "IBAN is DE...".
_LINK = r"(?:[ _-]?(?:number|no|nr|id)\b\.?)?[\"']?(?:\s{0,3}[:=]\s{0,3}|\s{1,3}(?:is\s{1,3})?)[\"']?"
_ACCOUNT = re.compile(_LINK + r"([0-9](?:[ -]?[0-9]){5,17})(?!-?\w)", re.IGNORECASE)
_IBAN = re.compile(_LINK + r"([A-Z]{2}[0-9]{2}(?:[ -]?[A-Z0-9]){11,30})", re.IGNORECASE | re.ASCII)
# A plain word is a password only where nothing else follows: "password: required field"
# holds none.
_MIXED = r"(?=[A-Za-z]*(?:[^A-Za-z\s\"'.,;:!?)]|[.,;:!?)]+[^\s\"'.,;:!?)]))[^\s\"']+"
_PASSWORD = re.compile(r"[\"']?[ \t]{0,3}[:=][ \t]{0,3}(?:\"([^\"\n]{1,1024})\"|'([^'\n]{1,1024})'|[\"']?(" + _MIXED + r"|[A-Za-z]+(?=[\"',;.!?)]*[ \t]*(?:[\r\n]|$))))")
# Without a colon the next word is mostly prose, so it must hold a digit.
_NEXT_PASSWORD = re.compile(r"[ \t]{1,3}(?:is[ \t]{1,3})?[\"']?(?=[^\s\"'0-9]*[0-9])([^\s\"']{6,})")
_SECRET = re.compile(r"[\"']?\s{0,3}[:=]\s{0,3}[\"']?((?=[_+/-]*[A-Za-z0-9])[A-Za-z0-9_+/-]{16,}|(?=[A-Za-z_+/-]*[0-9])[A-Za-z0-9_+/-]{6,})")
_NEXT_SECRET = re.compile(r"\s{1,3}(?:is\s{1,3})?[\"']?(?=[A-Za-z_+/-]*[0-9])(?=[0-9_+/-]*[A-Za-z])([A-Za-z0-9_+/-]{16,})")
_BEARER = re.compile(r"[ \t]{1,3}(?=[A-Za-z._~+/-]*[0-9])([A-Za-z0-9._~+/-]{11,}[A-Za-z0-9_~+/-]=*)")
_OWN_FORMS = {"bearer": (_BEARER,), "account": (_ACCOUNT,), "password": (_PASSWORD, _NEXT_PASSWORD)}

# Characters of an IBAN by country.
IBAN_SIZES = {
    entry[:2]: int(entry[2:])
    for entry in (
        "AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BI27 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DJ27 DK18 DO28 EE20 EG29 "
        "ES24 FI18 FK18 FO18 FR27 GB22 GE22 GI23 GL18 GR27 GT28 HN28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 KW30 KZ20 "
        "LB28 LC32 LI21 LT20 LU20 LV21 LY25 MC27 MD24 ME22 MK19 MN20 MR27 MT31 MU30 NI28 NL18 NO15 OM23 PK24 PL28 PS29 "
        "PT25 QA29 RO24 RS22 RU33 SA24 SC31 SD18 SE24 SI19 SK24 SM27 SO23 ST25 SV28 TL23 TN24 TR26 UA29 VA22 VG24 XK20 YE30"
    ).split()
}

Span = tuple[int, int, int]  # start, place of the kind in KINDS, end


def spellings(cue: str) -> set[str]:
    """A cue as it stands in prose, settings and code: "api key", "API_KEY",
    "Api-Key", "apiKey" and the like."""
    words = cue.split()
    shapes = (words, [w.capitalize() for w in words], [w.upper() for w in words], [words[0], *(w.capitalize() for w in words[1:])],
              [words[0].capitalize(), *words[1:]], [words[0].upper(), *words[1:]], [words[0].upper(), *(w.capitalize() for w in words[1:])])
    return {mark.join(shape) for shape in shapes for mark in ("", " ", "_", "-")}


@lru_cache(maxsize=1)
def anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for word, kind in [("@", "at"), ("+", "plus"), ("://", "scheme"), *((d, "digit") for d in "0123456789")]:
        found.add_word(word, (kind, len(word)))
    for cue in CUES:
        for form in spellings(cue):
            found.add_word(form, (CUES[cue], len(form)))
    found.make_automaton()
    return found


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def iban_end(text: str, start: int, limit: int) -> int:
    """Where the IBAN that starts at ``start`` ends, or 0 if there is no valid
    one before ``limit``. Its length follows from the country, so words after
    a spaced IBAN are not taken for its groups."""
    places = [i for i in range(start, limit) if text[i].isalnum()][: IBAN_SIZES.get(text[start : start + 2].upper(), 99)]
    code = "".join(text[i] for i in places)
    if len(code) != IBAN_SIZES.get(code[:2].upper()):
        return 0
    return places[-1] + 1 if int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1 else 0


def announced(text: str, cue: str, at: int) -> tuple[int, int] | None:
    """Start and end of the value that a cue ending at ``at`` announces: in the
    form proper to the cue, or else any token that looks like a key."""
    if cue == "iban" and (value := _IBAN.match(text, at)) and (end := iban_end(text, value.start(1), value.end(1))):
        return value.start(1), end
    for form in (*_OWN_FORMS.get(cue, ()), _SECRET, _NEXT_SECRET):
        if value := form.match(text, at):
            return value.span(value.lastindex)
    return None


def find_spans(text: str) -> list[Span]:
    """All spans, by start and then kind. Within a kind they never overlap, and
    the leftmost match comes first; across kinds they may overlap."""
    spans: list[Span] = []
    email_end = dotted_end = spaced_end = url_end = account_end = 0
    for last, (kind, size) in anchors().iter(text):
        at = last - size + 1
        if kind == "digit":
            if at >= dotted_end:
                dotted = _DOTTED.match(text, at)
                dotted_end = dotted.end()
                parts = dotted.group().split(".")
                start = at
                for i in range(0, len(parts) - 3, 4):
                    four = parts[i : i + 4]
                    end = start + sum(map(len, four)) + 3
                    if all(len(p := x.lstrip("0")) < 3 or len(p) == 3 and p <= "255" for x in four):
                        spans.append((start, 1, end))
                    start = end + 1
            if at >= spaced_end:
                spaced = _SPACED.match(text, at)
                spaced_end = spaced.end()
                if spaced_end - at >= 14:
                    digits = spaced.group().replace(" ", "").replace("-", "")
                    if 14 <= len(digits) <= 19 and passes_luhn(digits):
                        spans.append((at, 2, spaced_end))
        elif kind == "at":
            start = at
            while start > email_end and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (domain := _DOMAIN.match(text, at + 1)):
                email_end = domain.end()
                spans.append((start, 0, email_end))
        elif kind == "plus":
            phone = _PHONE.match(text, at)
            if phone and 10 <= sum(map(str.isdigit, phone.group())) <= 15:
                spans.append((at, 3, phone.end()))
        elif kind == "scheme":
            start = at
            while start > url_end and text[start - 1] in _SCHEME:
                start -= 1
            if start < at and (address := _ADDRESS.match(text, at + 3)):
                url_end = at + 3 + len(address.group().rstrip(".,;:!?)"))
                spans.append((start, 4, url_end))
        elif last + 1 > account_end and (value := announced(text, kind, last + 1)):
            account_end = value[1]
            spans.append((value[0], 5, account_end))
    return sorted(spans)


def redact(text: str, spans: list[Span]) -> str:
    """Replace each span by its kind in angle brackets; overlapping spans
    become one, named after the first."""
    out, done = [], 0
    for start, kind, end in spans:
        if start >= done:
            out += [text[done:start], f"<{KINDS[kind]}>"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def span_report(docs: DataFrame) -> DataFrame:
    """Per document the number of items of each base kind, a digest of their
    spans, and all spans as kind:start:end in code points. A null text counts
    as empty and has no spans; the digest is then that of the empty string."""

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: list[list[int]] = [[] for _ in BASE_KINDS]
            digests, listed = [], []
            for text in batch.column("text"):
                spans = find_spans(text.as_py() or "")
                base = [s for s in spans if s[1] < len(BASE_KINDS)]
                for kind, column in enumerate(counts):
                    column.append(sum(s[1] == kind for s in base))
                digests.append(hashlib.sha256(_join(base).encode()).hexdigest())
                listed.append(_join(spans))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in counts), pa.array(digests, pa.string()), pa.array(listed, pa.string())],
                names=["doc_id", *(f"n_{k}" for k in BASE_KINDS), "base_sha256", "spans"],
            )

    schema = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
    return docs.select("doc_id", "text").mapInArrow(report, schema)


def _join(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def redact_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; a null text stays null
    and all other columns, their order and the rows are kept."""

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (t.as_py() for t in batch.column("text"))
            clean = pa.array([None if t is None else redact(t, find_spans(t)) for t in texts], pa.string())
            yield batch.set_column(batch.schema.get_field_index("text"), "text", clean)

    return docs.mapInArrow(rewrite, docs.schema)


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    return span_report(tables.read(spark, tables_dir, "documents"))
