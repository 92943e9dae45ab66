"""Personal data: patterns propose spans, checksums confirm them, context scores them.

Email and IP addresses, payment cards and phone numbers are reported whenever
their pattern and check hold. Bank accounts (IBAN, modulo 97) and Dutch citizen
numbers (nine digits, weighted sum divisible by 11) are reported when checksum
and nearby words together give them a high enough score.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoefslag.llm.batches import attach, documents

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "citizen")

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Starting only where a number starts keeps the search linear in long runs of digits.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN_START = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}")
# Characters of an account, spaces left out, by country.
IBAN_LENGTHS = {entry[:2]: int(entry[2:]) for entry in """
    AD24 AE23 AL28 AO25 AT20 AZ28 BA20 BE16 BF28 BG22 BH22 BI27 BJ28 BR29 BY28 CF27 CG27 CH21 CI28 CM27 CR22 CV25 CY28 CZ24
    DE22 DJ27 DK18 DO28 DZ26 EE20 EG29 ES24 FI18 FK18 FO18 FR27 GA27 GB22 GE22 GI23 GL18 GQ27 GR27 GT28 GW25 HN28 HR21 HU28
    IE22 IL23 IQ23 IR26 IS26 IT27 JO30 KM27 KW30 KZ20 LB28 LC32 LI21 LT20 LU20 LV21 LY25 MA28 MC27 MD24 ME22 MG27 MK19 ML28
    MN20 MR27 MT31 MU30 MZ25 NE28 NI28 NL18 NO15 OM23 PK24 PL28 PS29 PT25 QA29 RO24 RS22 RU33 SA24 SC31 SD18 SE24 SI19 SK24
    SM27 SN28 SO23 ST25 SV28 TD27 TG28 TL23 TN24 TR26 UA29 VA22 VG24 XK20 YE30
""".split()}
IBAN_RESTS = {n: re.compile(rf"(?: ?[A-Z0-9]){{{n - 4}}}(?![A-Za-z0-9])") for n in set(IBAN_LENGTHS.values())}
NINE_DIGITS = re.compile(r"(?<![A-Za-z0-9])[0-9]{9}(?![A-Za-z0-9])")

# Score of a confirmed span, and the words near it that raise or lower the score.
START_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.7, "citizen": 0.3}
RAISING = {
    "email": ("mail", "contact"), "ip": ("ip", "address", "server", "host"),
    "card": ("card", "visa", "credit", "kaart"), "phone": ("phone", "tel", "call", "mobile", "fax"),
    "iban": ("iban", "account", "bank", "konto", "rekening"), "citizen": ("bsn", "sofi", "burgerservicenummer"),
}
LOWERING = {"ip": ("version", "release"), "card": ("isbn", "order", "serial"), "citizen": ("order", "serial")}
CONTEXT_CHARS = 40
CONTEXT_STEP = 0.3
LEAST_SCORE = 0.5

SCHEMA = "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, scores array<double>"


def luhn(digits: str) -> bool:
    """Whether a number passes the Luhn check."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an IBAN's check digits are right."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def eleven(digits: str) -> bool:
    """Whether nine digits pass the weighted check of Dutch citizen numbers."""
    weights = (9, 8, 7, 6, 5, 4, 3, 2, -1)
    return int(digits) > 0 and sum(w * int(d) for w, d in zip(weights, digits, strict=True)) % 11 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost email addresses. Going from one @ to the next takes linear time
    where a pattern would retry every start of a long word."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield start, free
        at = text.find("@", free)


def accounts(text: str) -> Iterator[tuple[int, int]]:
    """Bank accounts whose length and check digits are right. The country tells where
    an account ends, so capitals and digits may follow it."""
    start = IBAN_START.search(text)
    while start:
        length = IBAN_LENGTHS.get(start[0][:2])
        rest = IBAN_RESTS[length].match(text, start.end()) if length else None
        found = rest and mod97((start[0] + rest[0]).replace(" ", ""))
        if found:
            yield start.start(), rest.end()
        start = IBAN_START.search(text, rest.end() if found else start.end())


def proposed(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans whose pattern and check hold, as (kind, start, end), by kind and start."""
    yield from (("email", *span) for span in emails(text))
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split(".")):
            yield "ip", *m.span()
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            yield "card", *m.span()
    for m in PHONE.finditer(text):
        if 8 <= sum(map(str.isdigit, m[0])) <= 15:
            yield "phone", *m.span()
    yield from (("iban", *span) for span in accounts(text))
    for m in NINE_DIGITS.finditer(text):
        if eleven(m[0]):
            yield "citizen", *m.span()


def score(text: str, kind: str, start: int, end: int) -> float:
    """Score of a confirmed span, raised and lowered by the words around it."""
    near = text[max(0, start - CONTEXT_CHARS):start] + " " + text[end:end + CONTEXT_CHARS]
    words = set(re.findall(r"[a-z]+", near.lower()))
    up = any(w in words for w in RAISING[kind])
    down = any(w in words for w in LOWERING.get(kind, ()))
    return round(min(1.0, max(0.0, START_SCORE[kind] + CONTEXT_STEP * (up - down))), 2)


def find(text: str) -> list[tuple[str, int, int, float]]:
    """Personal data in a text: (kind, start, end, score), offsets in characters."""
    scored = [(*span, score(text, *span)) for span in proposed(text)]
    return [s for s in scored if s[0] in BASE_KINDS or s[3] >= LEAST_SCORE]


def report(text: str) -> tuple:
    """The values of ``SCHEMA`` for one text."""
    found = find(text)
    base = [f for f in found if f[0] in BASE_KINDS]
    line = lambda spans: ",".join(f"{kind}:{start}:{end}" for kind, start, end, _ in spans)
    counts = (sum(f[0] == kind for f in base) for kind in BASE_KINDS)
    return (*counts, hashlib.sha256(line(base).encode()).hexdigest(), line(found), [f[3] for f in found])


def redact(text: str) -> str:
    """The text with every span replaced by its kind in angle brackets; where
    spans overlap, the first one names the whole stretch."""
    out, done = [], 0
    for kind, start, end, _ in sorted(find(text), key=lambda f: (f[1], -f[2])):
        if start >= done:
            out += text[done:start], f"<{kind}>"
        done = max(done, end)
    return "".join(out) + text[done:] if out else text


def redacted(docs: DataFrame, text_col: str = "text", length_col: str = "n_chars") -> DataFrame:
    """``docs`` with personal data in the text replaced and, if there is a column
    of text lengths, that column kept true. A null text stays null."""
    clean = attach(docs, text_col, lambda text: (redact(text),), "text string", "_clean")
    text = F.when(F.col(text_col).isNotNull(), F.col("_clean.text"))
    fresh = {text_col: text.alias(text_col)}
    if length_col in docs.columns:
        fresh[length_col] = F.when(text.isNotNull(), F.length(text)).otherwise(F.col(length_col)) \
            .cast(docs.schema[length_col].dataType).alias(length_col)
    return clean.select(*(fresh.get(c, F.col(f"`{c}`")) for c in docs.columns))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and spans of personal data in every document; a null text has none."""
    found = attach(documents(spark, data_dir).select("doc_id", "text"), "text", report, SCHEMA)
    return found.select("doc_id", "_found.*")
