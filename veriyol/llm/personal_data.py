"""Personal data in texts, also where it is disguised.

E-mail addresses, IP addresses, card numbers and phone numbers are found in the text as it stands. Then a
chain of transducers undoes disguises: letters and digits of other scripts that look like ASCII ones, digits
written as words, and "at" and "dot" in words or brackets. Each keeps, for every character that it
writes, the source characters that it read, so what is found in the result has its place in the source.
"""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column

from veriyol.llm.text import text_function

KINDS = ["email", "ip", "card", "phone"]

# A name starts where a run of its characters does, so long runs are read once.
EMAIL = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
EMAIL_NEXT, EMAIL_LATER = re.compile(EMAIL), re.compile(r"(?<![A-Za-z0-9._%+-])" + EMAIL)
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")

# Letters of other scripts, in order, and the ASCII letters that they look like.
LOOKALIKES = dict(zip("АВЕЅІЈКМНОРСТУХаеѕіјорсухԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧονɡɑıℓ∙•·․‧。‐‑‒–—−",
                      "ABESIJKMHOPCTYXaesijopcyxdqwABEZHIKMNOPTYXovgail......------", strict=True))
# Digits as words in English, French, German and Spanish.
NUMBER_WORDS = [
    "zero oh zéro null cero", "one un eins uno", "two deux zwei dos", "three trois drei tres",
    "four quatre vier cuatro", "five cinq fünf cinco", "six sechs seis", "seven sept sieben siete",
    "eight huit acht ocho", "nine neuf neun nueve"]
DIGITS = {word: str(digit) for digit, words in enumerate(NUMBER_WORDS) for word in words.split()}
AT, DOT = "(?:at|ät|arobase|arroba)", "(?:dot|point|punkt|punto)"
# Endings of host names that are believed after a "dot" in plain words; in brackets, any ending is.
ENDINGS = """com net org edu gov mil info biz io dev app co uk de fr es eu ch nl se dk fi pt pl cz ru tr gr ro hu
    ie ca us mx br ar cl jp cn kr au nz za test example invalid""".split()


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    found = EMAIL_LATER.search(text)
    while found:
        yield found.span()
        # Right after an address, the next one may start inside a run of characters.
        found = EMAIL_NEXT.match(text, found.end()) or EMAIL_LATER.search(text, found.end())


def find_plain(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (exclusive) of what stands undisguised in ``text``, by kind, then start."""
    spans = [("email", *span) for span in _emails(text)] if "@" in text else []
    if DIGIT.search(text):
        spans += [("ip", *m.span()) for m in IP.finditer(text)
                  if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
        for m in CARD.finditer(text):
            if m.end() - m.start() >= 13:
                digits = m[0].replace(" ", "").replace("-", "")
                if 13 <= len(digits) <= 19 and _luhn(digits):
                    spans.append(("card", *m.span()))
    if "+" in text:
        spans += [("phone", *m.span()) for m in PHONE.finditer(text)
                  if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return spans


@dataclass
class Tape:
    """A text, the source span of each of its characters, and which of them were rewritten."""

    text: str
    starts: list[int]
    ends: list[int]
    changed: list[bool]

    def rewrite(self, pattern: re.Pattern, write: Callable[[re.Match], str]) -> Tape:
        """The tape with ``write(match)`` for each match; matches that it leaves alone keep their places."""
        text, starts, ends, changed, done = [], [], [], [], 0
        for m in pattern.finditer(self.text):
            new, (a, b) = write(m), m.span()
            if new == m[0]:
                continue
            text += self.text[done:a], new
            starts += self.starts[done:a] + [self.starts[a]] * len(new)
            ends += self.ends[done:a] + [self.ends[b - 1]] * len(new)
            changed += self.changed[done:a] + [True] * len(new)
            done = b
        if not done:
            return self
        return Tape("".join([*text, self.text[done:]]), starts + self.starts[done:],
                    ends + self.ends[done:], changed + self.changed[done:])


@lru_cache(maxsize=100_000)
def plain_sign(sign: str) -> str:
    """The ASCII sign that ``sign`` looks like; nothing for invisible ones, itself if there is none."""
    if sign <= "\x7f":
        return sign
    kind, digit = unicodedata.category(sign), unicodedata.digit(sign, None)
    wide = unicodedata.normalize("NFKC", sign)
    if sign in LOOKALIKES or digit is not None:
        return LOOKALIKES.get(sign) or str(digit)
    if kind in ("Cf", "Zs"):
        return " " if kind == "Zs" else ""
    return wide if len(wide) == 1 and wide <= "\x7f" else LOOKALIKES.get(wide, sign)


def _any(words: Iterable[str]) -> str:
    """A pattern of ``words``, longer ones first, parted by their first letters to be quick."""
    rest = defaultdict(list)
    for word in sorted(words, key=len, reverse=True):
        rest[word[0]].append(word[1:])
    return "(?:" + "|".join(f"{first}(?:{'|'.join(ends)})" for first, ends in rest.items()) + ")"


_BETWEEN = rf"(?:\s{{0,3}}\b{DOT}\b\s{{0,3}}|[\s,.()-]{{1,4}})"
_WORD_RUN = re.compile(rf"\b{_any(DIGITS)}(?:{_BETWEEN}{_any(DIGITS)}\b){{2,}}", re.I)
_NUMBER_PART = re.compile(rf"({_any(DIGITS)})|(\.|{DOT})|[^\w.]+", re.I)
_NAME = r"[A-Za-z0-9._%+-]++"
_HOST = r"[A-Za-z0-9-]++"
_PLAIN_DOT = rf"(?:\s+{DOT}\s+)"
# Dots that an address in plain words can have on either side of its "at".
_MOST_DOTS = 9


def _digits(match: re.Match) -> str:
    return _NUMBER_PART.sub(lambda m: DIGITS[m[1].lower()] if m[1] else "." if m[2] else "", match[0])


def _dots(match: re.Match) -> str:
    return re.sub(_PLAIN_DOT, ".", match[0], flags=re.I)


# What each transducer reads, and what it writes instead.
TRANSDUCERS: list[tuple[re.Pattern, Callable[[re.Match], str]]] = [
    (re.compile(r"[^\x00-\x7F]"), lambda m: plain_sign(m[0])),
    (re.compile(r"&(?:#0*64|#x0*40|commat);", re.I), lambda m: "@"),
    (re.compile(r"&(?:#0*46|#x0*2e|period);", re.I), lambda m: "."),
    # "name [at] host (dot) com", also with the signs themselves in brackets.
    (re.compile(rf"(?<!\s)\s*+[\[({{<]\s*+(?:{AT}|@)\s*+[\])}}>]\s*+", re.I), lambda m: "@"),
    (re.compile(rf"(?<!\s)\s*+[\[({{<]\s*+(?:{DOT}|\.)\s*+[\])}}>]\s*+", re.I), lambda m: "."),
    (_WORD_RUN, _digits),
    (re.compile(rf"(?<=[0-9])\s*\b{DOT}\b\s*(?=[0-9])|(?<=[0-9])\s+{DOT}\s+(?=[0-9])", re.I), lambda m: "."),
    (re.compile(r"\bplus\s*(?=\(?[0-9])", re.I), lambda m: "+"),
    # Letters that look like digits, in words that are digits otherwise.
    (re.compile(r"(?<![A-Za-z0-9])(?=[OoIl]*[0-9])[0-9OoIl]{2,}(?![A-Za-z0-9])"),
     lambda m: m[0].translate(str.maketrans("OoIl", "0011"))),
    # "name at host dot com" needs a known ending, as plain words mean themselves more often.
    (re.compile(rf"(?<=[A-Za-z0-9])\s+{AT}\s+(?={_HOST}(?:(?:\.|{_PLAIN_DOT}){_HOST}){{0,{_MOST_DOTS}}}?{_PLAIN_DOT}"
                rf"{_any(ENDINGS)}\b)", re.I), lambda m: "@"),
    (re.compile(rf"(?<![A-Za-z0-9._%+-]){_NAME}(?:{_PLAIN_DOT}{_NAME}){{0,{_MOST_DOTS}}}@{_HOST}(?:\.{_HOST})*"
                rf"(?:{_PLAIN_DOT}{_HOST}(?:\.{_HOST})*)*", re.I), _dots),
]


def undisguise(text: str) -> Tape | None:
    """``text`` after all transducers; None if they change nothing."""
    places = list(range(len(text) + 1))
    first = tape = Tape(text, places[:-1], places[1:], [False] * len(text))
    for pattern, write in TRANSDUCERS:
        if write is not _dots or "@" in tape.text:
            tape = tape.rewrite(pattern, write)
    return None if tape is first else tape


def find_personal_data(text: str | None) -> list[dict]:
    """``kind``, ``start``, ``end`` (in code points of ``text``), ``value`` and ``disguised`` of every span, by
    kind as in ``KINDS``, then start. Null counts as empty.

    ``value`` is the identifier without its disguise. Disguised spans are those that hold a rewritten
    or removed character; they come on top of the plain ones, which always stay.
    """
    text = text or ""
    found = [(k, a, b, text[a:b], False) for k, a, b in find_plain(text)]
    tape = undisguise(text)
    if tape:
        known = {span[:3] for span in found}
        for kind, a, b in find_plain(tape.text):
            span = kind, tape.starts[a], tape.ends[b - 1]
            if any(tape.changed[a:b]) or span[2] - span[1] > b - a:
                if span not in known:
                    found.append((*span, tape.text[a:b], True))
    found.sort(key=lambda s: (KINDS.index(s[0]), s[1], s[2]))
    return [dict(zip(("kind", "start", "end", "value", "disguised"), s, strict=True)) for s in found]


def personal_data(text: Column) -> Column:
    """The spans of ``find_personal_data`` in every whole text."""
    return text_function(
        lambda: find_personal_data,
        "array<struct<kind: string, start: long, end: long, value: string, disguised: boolean>>",
        pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                            ("value", pa.string()), ("disguised", pa.bool_())])))(text)


def mask(text: str | None) -> str | None:
    """``text`` with the kind in angle brackets in place of each span; of overlapping ones, the first counts."""
    if text is None:
        return None
    out, done = [], 0
    for span in sorted(find_personal_data(text), key=lambda s: (s["start"], -s["end"])):
        if span["start"] >= done:
            out += text[done:span["start"]], f"<{span['kind']}>"
        done = max(done, span["end"])
    return "".join([*out, text[done:]])


def mask_personal_data(text: Column) -> Column:
    """Every text with its personal data masked; null stays null."""
    return text_function(lambda: mask, "string", pa.string())(text)
