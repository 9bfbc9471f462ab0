"""Personal data in whole texts: e-mail and IP addresses, card and phone numbers, also when disguised.

Plain identifiers are found in the text as it stands.  Disguised ones are found in a normalised copy:
look-alike characters become ASCII, spelled digits become digits, and "(at)" or "dot" become the signs
they stand for.  The copy remembers where each piece came from, so every finding is given as a span of
the source text, in characters, end exclusive.
"""

from __future__ import annotations

import re
import string
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from driftway.llm.texts import per_value

KINDS = ["email", "ip", "card", "phone"]
SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("plain", pa.bool_())]))

LOCAL_PART = frozenset(string.ascii_letters + string.digits + "._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
CARD = re.compile(r"[0-9]([ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Characters of other scripts that look like ASCII letters and signs.
LOOK_ALIKES = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s", "һ": "h",
    "А": "A", "В": "B", "Е": "E", "К": "K", "М": "M", "Н": "H", "О": "O", "Р": "P", "С": "C", "Т": "T", "Х": "X",
    "α": "a", "ι": "i", "ν": "v", "ο": "o", "ρ": "p", "Α": "A", "Β": "B", "Ε": "E", "Ι": "I", "Ο": "O", "Τ": "T",
    "ɑ": "a", "ɡ": "g", "․": ".", "。": ".", "‐": "-", "–": "-", "−": "-",
    "\u2011": "-", "\u00a0": " ", "\u00ad": "", "\u200b": "", "\u200c": "", "\u200d": "", "\u2060": "", "\ufeff": "",
}
#: Digits as words in English, German, French and Spanish.
SPELLED_DIGITS = {
    "zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7",
    "eight": "8", "nine": "9",
    "null": "0", "eins": "1", "zwei": "2", "drei": "3", "vier": "4", "fünf": "5", "sechs": "6", "sieben": "7",
    "acht": "8", "neun": "9",
    "zéro": "0", "deux": "2", "trois": "3", "quatre": "4", "cinq": "5", "sept": "7", "huit": "8", "neuf": "9",
    "cero": "0", "uno": "1", "dos": "2", "tres": "3", "cuatro": "4", "cinco": "5", "seis": "6", "siete": "7",
    "ocho": "8", "nueve": "9",
}
DIGIT_WORD = rf"\b(?:{'|'.join(SPELLED_DIGITS)})\b"
OPEN, CLOSE, GAP = r"[\[({<]\s?", r"\s?[\])}>]", r"(?<!\s)\s*+"
DOT_WORD = rf"(?:{OPEN}(?:dot|punkt|point|punto){CLOSE}|(?<=\s)(?:dot|punkt|point|punto)(?=\s))"
LOOK_ALIKE = rf"(?-i:[{''.join(LOOK_ALIKES)}！-～]|(?![0-9])\d)"
#: Where a disguise can start: white space, an opening bracket, a word, or any character that is not ASCII.
START = r"(?=[\s\[({<\x80-\U0010ffff]|\b[a-z])"
#: The disguises, each with the name of what it stands for.
DISGUISE = re.compile(
    rf"{START}(?:(?P<sign>{LOOK_ALIKE})"
    rf"|(?P<at>{GAP}(?:{OPEN}(?:at|@|ät){CLOSE}|(?<=\s)at(?=\s[\w-]++(?:\s*{DOT_WORD}\s*[\w-]++)))\s*)"
    rf"|(?P<dot>{GAP}{DOT_WORD}\s*)"
    rf"|(?P<digit>{DIGIT_WORD})(?:[\s-]+(?=(?:{DIGIT_WORD}|[0-9])))?"
    rf"|(?P<plus>\bplus\s+(?=(?:{DIGIT_WORD}|[0-9]))))",
    re.IGNORECASE)
#: Letters that the pattern takes for "s" and "i" when it ignores case, but lower() keeps apart.
SAME_LETTERS = str.maketrans("ſıİ", "sii")


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, found from their @ so that long runs of letters cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", max(at + 1, free))


def identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    """(kind, start, end) of the identifiers that the text holds in plain form."""
    for start, end in emails(text):
        yield "email", start, end
    for match in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in match[0].split(".")):
            yield "ip", *match.span()
    for match in CARD.finditer(text):
        if match.end() - match.start() >= 12:
            digits = match[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                yield "card", *match.span()
    for match in PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, match[0])) <= 15:
            yield "phone", *match.span()


def undisguised(text: str) -> tuple[str, list[tuple[int, int, bool]]]:
    """The normalised text and its pieces: where each starts in it and in the source, and if it is verbatim."""
    parts, pieces, length, copied = [], [], 0, 0

    def add(part: str, source: int, verbatim: bool) -> None:
        nonlocal length
        pieces.append((length, source, verbatim))
        parts.append(part)
        length += len(part)

    for match in DISGUISE.finditer(text):
        add(text[copied:match.start()], copied, True)
        kind, found = match.lastgroup, match[match.lastgroup]
        if kind == "sign":
            plain = LOOK_ALIKES.get(found) if found in LOOK_ALIKES else unicodedata.normalize("NFKC", found)
            plain = str(unicodedata.decimal(plain)) if len(plain) == 1 and plain.isdecimal() else plain
        else:
            plain = {"at": "@", "dot": ".", "plus": "+"}.get(kind) or SPELLED_DIGITS[found.translate(SAME_LETTERS).lower()]
        add(plain, match.start(), False)
        copied = match.end()
    add(text[copied:], copied, True)
    return "".join(parts), pieces


def personal_spans(text: str | None) -> list[dict]:
    """Every identifier in order of start, then kind; ``plain`` tells those found without normalising.

    A disguised identifier within a plain one adds nothing and is left out; one that goes further, as where
    only the end of an address is spelled out, stands beside the plain one.
    """
    if not text:
        return []
    plain = sorted(identifiers(text), key=lambda span: span[1])
    spans = [(start, KINDS.index(kind), end, True) for kind, start, end in plain]
    normal, pieces = undisguised(text)
    if len(pieces) > 1:
        starts = [piece[0] for piece in pieces]
        taken = sorted((start, end) for _, start, end in plain)
        reach = [0]
        for _, end in taken:
            reach.append(max(reach[-1], end))

        def source(at: int) -> int:
            begin, origin, verbatim = pieces[bisect_right(starts, at) - 1]
            return origin + (at - begin if verbatim else 0)

        for kind, start, end in identifiers(normal):
            last = bisect_right(starts, end - 1) - 1
            first, after = source(start), source(end - 1) + 1 if pieces[last][2] else pieces[last + 1][1]
            if reach[bisect_right(taken, (first, len(text)))] < after:
                spans.append((first, KINDS.index(kind), after, False))
    return [{"kind": KINDS[kind], "start": start, "end": end, "plain": plain} for start, kind, end, plain in sorted(spans)]


def redact(text: str | None, spans: list[dict] | None) -> str | None:
    """The text with every span replaced by its kind in angle brackets; overlapping spans become one."""
    if not spans:
        return text
    parts, done = [], 0
    for span in spans:
        if span["start"] >= done:
            parts += [text[done:span["start"]], f"<{span['kind'].upper()}>"]
        done = max(done, span["end"])
    return "".join([*parts, text[done:]])


def find_personal_data(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """``documents`` with a column ``personal``: an array of (kind, start, end, plain); empty for null texts.

    A column of that name is replaced.
    """
    return documents.withColumn("personal", per_value(personal_spans, SPANS)(text_column))


def redact_personal_data(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """``documents`` with each identifier in the text replaced by its kind, all other characters unchanged."""
    clean = per_value(lambda text: redact(text, personal_spans(text)), pa.string())
    return documents.withColumn(text_column, clean(text_column))
