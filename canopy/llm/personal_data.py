"""Personal data in texts: known formats, and look-alikes chosen by boosted trees.

Generators propose many overlapping candidate spans. Boosted trees rate each
one from its format and its surroundings; a threshold calibrated for precision
selects what to redact besides the known formats. The trees learn looser forms
of confirmed numbers, each written where the confirmed one stood, and account
numbers with a valid checksum. Against them stand only candidates that something
speaks against, such as dates, amounts and wrong check digits: a number in an
unknown format counts as neither.
"""

from __future__ import annotations

import random
import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.llm import boosting
from canopy.llm.batches import map_texts
from canopy.llm.common import fixed_sample

KINDS = ("email", "ip", "card", "phone")
LOCAL = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Each starts at the first digit of a run: a start further on finds nothing more.
ADDRESS = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")

Span = tuple[int, int, str]


def digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(number: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in number[-2::-2])
    return (sum(map(int, number[-1::-2])) + sum(doubled)) % 10 == 0


def emails(text: str) -> list[Span]:
    """Addresses around each @ sign, each starting after the one before."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL))
        match = DOMAIN.match(text, at + 1) if start < at else None
        if match:
            found.append((start, match.end(), "email"))
            free = match.end()
        at = text.find("@", max(at + 1, free))
    return found


def known_formats(text: str) -> list[Span]:
    """Spans of the four strict formats, by start, then in the order of ``KINDS``."""
    found = emails(text)
    if DIGIT.search(text):
        found += [(*m.span(), "ip") for m in ADDRESS.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
        found += [(*m.span(), "card") for m in CARD.finditer(text) if 12 <= len(d := digits(m[0])) <= 19 and luhn(d)]
        if "+" in text:
            found += [(*m.span(), "phone") for m in PHONE.finditer(text) if 9 <= len(digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


GENERATORS = (
    re.compile(r"(?<![0-9])\+?\(?[0-9][0-9 ()./-]{6,30}[0-9](?![0-9])"),  # numbers in groups
    re.compile(r"(?<![0-9])\+?\(?[0-9]{1,4}\)?(?:[ ./-]{1,2}\(?[0-9]{2,4}\)?){2,4}(?![0-9])"),  # short groups, without a long number beside them
    re.compile(r"(?<![0-9])[0-9]{7,24}(?![0-9])"),  # plain numbers
    re.compile(r"(?<![0-9.])[0-9]{1,3}(?:[.,][0-9]{1,3}){2,4}(?![0-9])"),  # dotted numbers
)
ACCOUNT = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
HINTS = re.compile(r"(?i)\b(?:phone|tel|call|mobile|card|visa|account|iban|ip|host|server|mail|contact|ssn)\b")
UNLIKE = re.compile(
    r"(?<![0-9])(?:19|20)[0-9]{2}([-./ ])[01]?[0-9]\1[0-3]?[0-9](?![0-9])"  # dates
    r"|(?<![0-9])[0-3]?[0-9]([-./ ])[0-3]?[0-9]\2(?:19|20)[0-9]{2}(?![0-9])"
    r"|^[1-9][0-9]{0,2}(?:,[0-9]{3})+(?:\.[0-9]+)?$|^[1-9][0-9]{0,2}(?:\.[0-9]{3})+(?:,[0-9]+)?$|^[0-9]+[.][0-9]+$"  # amounts
    r"|^1[0-9]{9}(?:[0-9]{3})?$"  # seconds or milliseconds since 1970
    r"|^97[89][- ]?(?:[0-9][- ]?){9}[0-9]$"  # book numbers
)


def iban(span: str) -> bool:
    """Whether an international account number's check digits are right."""
    plain = span.replace(" ", "")
    return 15 <= len(plain) <= 34 and plain[:2].isalpha() and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def accounts(text: str) -> list[tuple[int, int]]:
    """Account numbers: each up to the last word with which its check digits are right, or whole if there is none."""
    found, match = [], ACCOUNT.search(text)
    while match:
        start, whole = match.span()
        ends = [whole, *(i for i in range(whole - 1, start, -1) if text[i] == " ")]
        end = next((e for e in ends if iban(text[start:e])), whole)
        found.append((start, end))
        match = ACCOUNT.search(text, end)
    return found


def candidates(text: str) -> list[tuple[int, int]]:
    """Spans that might be personal data; they may overlap."""
    if not DIGIT.search(text):
        return []
    return sorted({*accounts(text), *(m.span() for g in GENERATORS for m in g.finditer(text) if "." in m[0] or len(digits(m[0])) >= 9)})


def refuted(text: str, start: int, end: int) -> bool:
    """Whether something speaks against a candidate: it is part of a name, has a price's sign, a wrong length or checksum, or is a date, amount or the like."""
    span, plain = text[start:end], digits(text[start:end])
    if text[max(0, start - 1) : start].isalnum() or text[end : end + 1].isalnum():
        return True
    if span[0].isalpha():
        return not iban(span)
    priced = text[max(0, start - 2) : start].strip()[-1:] in {*"$€£#"} or text[end : end + 2].strip()[:1] in {*"$€£%"}
    return priced or len(plain) < 9 or len(plain) > 15 and not (len(plain) <= 19 and luhn(plain)) or bool(UNLIKE.search(span))


def looser(span: str) -> list[str]:
    """Other ways to write a confirmed phone or card number, and an account number made of its digits."""
    plain, groups = digits(span), re.findall("[0-9]+", span)
    body = f"{plain:0<18}"[:18]
    made = [f"DE{98 - int(body + '131400') % 97:02}{body}"]
    made.append(" ".join(made[0][i : i + 4] for i in range(0, 22, 4)))
    if span[0] != "+":
        return [*made, *(c.join(plain[i : i + 4] for i in range(0, len(plain), 4)) for c in "./")]
    area, rest = (groups[1], "".join(groups[2:])) if len(groups) > 2 else (plain[2:5], plain[5:])
    area, half = area if area[0] == "0" or int(plain) % 2 else f"0{area}", len(rest) // 2
    made += [span[1:], f"00{span[1:]}", f"({area}) {rest[:half]}-{rest[half:]}", f"{area}/{rest}", f"{area} {rest}", f"0{area.lstrip('0')}{rest}"]
    made += [f"{area}{c}{rest[:half]}{d}{rest[half:]}" for c, d in (" -", "--", "  ", "..", "/-", "/ ")]
    pairs = f"0{plain[-9:]}"
    return [m for m in [*made, " ".join(pairs[i : i + 2] for i in range(0, 10, 2))] if len(digits(m)) >= 9]


def unlike(span: str) -> list[str]:
    """Dates, amounts and other numbers that are no personal data, made of a confirmed number's digits."""
    plain = f"{digits(span)[::-1]:0<15}"
    a, b, c = int(plain[:4]), int(plain[4:8]), int(plain[8:12])
    year, month, day, hour = 1950 + a % 100, f"{1 + b % 12:02}", f"{1 + c % 28:02}", f"{a % 24:02}"
    wrong = plain[:15] + next(d for d in "01" if not luhn(plain[:15] + d))
    account = f"DE{2 + a % 97:02}{plain[:15]}{a % 1000:03}"
    made = [f"{year}{s}{month}{s}{day} {hour}" for s in "-./"] + [f"{day}{s}{month}{s}{year} {hour}" for s in "-./"] + [f"{day}.{month}.{year}", f"{year}-{month}-{day} {year + 1}-{month}-{day}"]
    made += [f"{a % 20}.{b % 30}.{c % 100}", f"{1 + a % 900}.{b % 1000:03}.{c % 1000:03}.{a % 1000:03}", f"{1 + a % 900},{b % 1000:03},{c % 1000:03},{a % 1000:03}"]
    made += [f"{a % 10}.{plain[:10]}", f"{a}.{plain[:7]}", f"1{plain[:9]}", f"1{plain[:12]}", f"978-{a % 10}-{b % 90 + 10}-{plain[:6]}-{c % 10}", wrong, " ".join(wrong[i : i + 4] for i in range(0, 16, 4))]
    return [*made, *([] if iban(account) else [account])]


def features(text: str, start: int, end: int) -> list[float]:
    """Format and surroundings of a candidate."""
    span, plain = text[start:end], digits(text[start:end])
    groups = re.findall("[0-9]+", span)
    before, after = text[max(0, start - 40) : start], text[end : end + 1]
    return [len(span), len(plain), len(groups), max(map(len, groups), default=0), max((int(g) for g in groups if len(g) < 6), default=-1),
            span[0] == "+", span.lstrip("(")[0] == "0", len(groups[0]) if groups else 0, len(groups[1]) if len(groups) > 1 else 0, len(groups[-1]) if groups else 0,
            span[0].isalpha() and iban(span), span.count("/"), span.count(","), "(" in span, span.count("."), span.count("-"), span.count(" "), luhn(plain) if plain else False, sum(c.isalpha() for c in span),
            before[-1:].isalnum(), after.isalnum(), bool(HINTS.search(before)), before[-1:] in "$€£#"]


class Covered:
    """Characters of a text that spans cover."""

    def __init__(self, text: str, spans: list[Span]):
        self.marks = bytearray(len(text))
        for start, end, _ in spans:
            self.add(start, end)

    def add(self, start: int, end: int) -> None:
        self.marks[start:end] = b"\1" * (end - start)

    def touches(self, start: int, end: int) -> bool:
        return self.marks.find(1, start, end) >= 0


@dataclass
class Detector:
    """Trees and the probability from which a candidate is redacted."""

    trees: boosting.BoostedTrees
    threshold: float

    def more(self, text: str, known: list[Span]) -> list[Span]:
        """Further spans, the longest where they overlap, none touching a known one."""
        found = candidates(text)
        covered = Covered(text, known if found else [])
        free = [c for c in found if not covered.touches(*c)]
        if not free:
            return []
        rated = self.trees.probability(np.array([features(text, *c) for c in free], np.float64))
        chosen: list[Span] = []
        for p, (start, end) in sorted(zip(rated.tolist(), free, strict=True), key=lambda x: (x[1][0] - x[1][1], x[1])):
            if p >= self.threshold and not covered.touches(start, end):
                chosen.append((start, end, "other"))
                covered.add(start, end)
        return sorted(chosen)


def examples(text: str) -> list[list[float]]:
    """Features of candidates and, last, whether they are personal data; each confirmed number also stands for looser forms and for numbers unlike it."""
    known, rows = known_formats(text), []
    confirmed, covered = {s[:2] for s in known if s[2] in ("phone", "card")}, Covered(text, known)
    for start, end in candidates(text):
        if (start, end) in confirmed or text[start].isalpha() and iban(text[start:end]):
            rows.append([*features(text, start, end), 1.0])
        elif not covered.touches(start, end) and refuted(text, start, end):
            rows.append([*features(text, start, end), 0.0])
    for start, end in sorted(confirmed):
        before, after = text[max(0, start - 40) : start], text[end : end + 1]
        for forms, label in ((looser, 1.0), (unlike, 0.0)):
            rows += [[*features(f"{before}{form}{after}", len(before), len(before) + len(form)), label] for form in forms(text[start:end])]
    return rows


def invented_examples() -> list[list[float]]:
    """Examples for a corpus in which hardly any number is confirmed."""
    draw = random.Random(1)
    numbers = [f"+{draw.randint(1, 99)} ({draw.randint(10, 999):03}) {draw.randint(100, 999)}-{draw.randint(0, 9999):04}" for _ in range(100)]
    for _ in range(50):
        plain = f"4{draw.randrange(10**14):014}"
        numbers.append(next(f"{plain}{d}" for d in range(10) if luhn(f"{plain}{d}")))
    return [row for i, number in enumerate(numbers) for row in examples(f"{('call', 'and', 'so', 'at')[i % 4]} {number} now")]


def train_detector(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", sample_rows: int = 5000, most: int = 20_000, precision: float = 0.99) -> Detector:
    """Fit the trees on examples from ``sample_rows`` documents, at most ``most`` of them, and on a few invented ones.

    A fifth of the examples calibrates the threshold: the lowest probability
    from which at least ``precision`` of them are personal data.
    """

    def start() -> Callable[[list[str]], list[pa.Array]]:
        return lambda texts: [pa.array([examples(t) for t in texts], pa.list_(pa.list_(pa.float64())))]

    found = map_texts(fixed_sample(docs.select(doc_id, text), doc_id, sample_rows), [doc_id], text, "rows array<array<double>>", start)
    rows = found.select(F.explode("rows").alias("row")).orderBy(F.xxhash64("row"), "row").limit(most).toPandas().row
    table = np.array([*rows.tolist(), *invented_examples()], np.float64)
    fold = np.arange(len(table)) % 5 == 4
    trees = boosting.train(table[~fold, :-1], table[~fold, -1])
    rated, truth = trees.probability(table[fold, :-1]), table[fold, -1]
    order = np.argsort(-rated)
    good = np.cumsum(truth[order]) >= precision * np.arange(1, len(order) + 1)
    return Detector(trees, max(0.5, float(rated[order][np.flatnonzero(good)[-1]])) if good.any() else 2.0)


def find_personal_data(docs: DataFrame, detector: Detector, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``base`` (strict formats) and ``more`` (chosen by the trees), arrays of (start, end, kind).

    Positions are code points, ends exclusive. NULL counts as an empty text,
    which has no spans; repeated rows stay; other columns are dropped.
    """
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))

    def start() -> Callable[[list[str]], list[pa.Array]]:
        named = lambda spans: [dict(zip(("start", "end", "kind"), s, strict=True)) for s in spans]

        def work(texts: list[str]) -> list[pa.Array]:
            known = [known_formats(t) for t in texts]
            return [pa.array(map(named, known), span), pa.array([named(detector.more(t, k)) for t, k in zip(texts, known, strict=True)], span)]

        return work

    kind = "array<struct<start:int,end:int,kind:string>>"
    return map_texts(docs, [doc_id], text, f"base {kind}, more {kind}", start)


def redact(docs: DataFrame, detector: Detector, text: str = "text") -> DataFrame:
    """``docs`` with every span replaced by its kind in brackets, as in ``[EMAIL]``; overlapping spans become one.

    NULL texts stay NULL, and all other columns stay as they are.
    """

    @F.pandas_udf("string")
    def cleaned(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: t if t is None else replaced(t, detector))

    return docs.withColumn(text, cleaned(F.col(text)))


def replaced(text: str, detector: Detector) -> str:
    known = known_formats(text)
    out, at = [], 0
    for start, end, kind in sorted([*known, *detector.more(text, known)]):
        if start >= at:
            out += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*out, text[at:]]) if out else text
