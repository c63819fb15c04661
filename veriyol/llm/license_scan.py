"""License detection by hand-written signatures.

A signature is only tried in a text that has all its words. One that is found inside a longer one is
suppressed, so "GNU Lesser General Public License" is not also reported as the shorter name inside
it. How sure a detection is depends on the signature and on how the text around it states a license.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column

from veriyol.llm.license_signatures import NAMES, SENTENCES, SHORT_NAMES
from veriyol.llm.text import WORD_PATTERN, text_function

# Phrases that always count, word by word, and their labels.
BASE_PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by",
                "mit license": "mit"}

# What may stand between two words of a signature, such as the start of a comment line.
GAP = r"[\s,\"'“”*#/()-]+"
# Statements that end where the name of a license begins, and the confidence each gives. Those of at
# least SURE_STATEMENT also make a license of a short name.
STATEMENTS = [(re.compile(rf"(?<!\w)(?:{words})\Z".replace(" ", GAP)), sure) for words, sure in [
    (r"spdx-license-identifier:[\s(]*(?:[\w.+-]+\)?\s+(?:and|or|with)\s+\(?)*", 0.99),
    (r"(?:re|dual |dual-)?licen[sc]ed under (?:the |an? )?(?:terms of (?:the )?)?"
     r"(?:[\w.+-]+ (?:and|or) (?:the )?)?", 0.97),
    (r"(?:re)?(?:released|distributed|published|available|provided|shared) under (?:the |an? )?"
     r"(?:terms of (?:the )?)?", 0.95),
    (r"licen[sc]es?[\"']?\s*[:=][\s\"'(\[]*", 0.95),
    (r"under the terms of (?:the )?", 0.93),
    (r"subject to (?:the )?(?:terms of (?:the )?)?", 0.9),
    (r"(?:see|read|accept|governed by) the ", 0.8)]]
SURE_STATEMENT = 0.95
STATEMENT_LENGTH = 200
VERSION = re.compile((r"(?: )?(?:v|version |v\.)?\d\d?(?:\.\d+)*(?:\+| or (?:any )?later(?: version)?| only)?"
                      r"(?!\w)").replace(" ", GAP))
SURE_NAME, SURE_VERSION, SURE_SENTENCE = 0.6, 0.85, 0.95
# Sentences that others also use, so they say less.
UNSURE = {"public-domain": 0.7, "all-rights-reserved": 0.6, "proprietary": 0.6}
PLAIN_WORD = re.compile("[a-z0-9]+")
WORD = re.compile(WORD_PATTERN)


@dataclass(frozen=True)
class Rule:
    label: str
    signature: str
    words: frozenset[str]
    pattern: re.Pattern
    kind: str


def make_rule(label: str, signature: str, kind: str) -> Rule:
    """The rule that finds ``signature`` as whole words, whatever separates them."""
    first, *rest = [re.escape(part).replace("license", "licen[sc]e")
                    for part in re.split(GAP, signature)]
    # The check for a word before it comes after the first word, so that the search can skip to that.
    pattern = GAP.join([rf"{first}(?<!\w{first})", *rest]) + r"(?!\w)"
    return Rule(label, signature, frozenset(PLAIN_WORD.findall(signature)), re.compile(pattern), kind)


RULES = tuple(make_rule(label, signature, kind)
              for kind, listed in (("sentence", SENTENCES), ("name", NAMES), ("short", SHORT_NAMES))
              for label, signatures in listed.items() for signature in signatures)
VOCABULARY = {w: w for r in RULES for w in r.words}
VOCABULARY |= {w.replace("license", "licence"): w for w in VOCABULARY}


def stated(lowered: str, start: int) -> float:
    """Confidence from the statement that leads up to ``start``; 0 without one."""
    before = lowered[max(0, start - STATEMENT_LENGTH):start]
    return next((sure for pattern, sure in STATEMENTS if pattern.search(before)), 0.0)


def judge(rule: Rule, lowered: str, start: int, end: int) -> tuple[int, float]:
    """End, with the version, and confidence of a match; 0 if it names no license here."""
    if rule.kind == "sentence":
        return end, UNSURE.get(rule.label, SURE_SENTENCE)
    statement = stated(lowered, start)
    if rule.kind == "short" and statement < SURE_STATEMENT:
        return end, 0.0
    version = VERSION.match(lowered, end)
    return (version.end(), max(statement, SURE_VERSION)) if version else (end, max(statement, SURE_NAME))


def detect(lowered: str) -> list[tuple[int, int, str, float]]:
    """Detections (start, end, label, confidence) in a lower-cased text, none inside another."""
    present = {VOCABULARY[w] for w in VOCABULARY.keys() & set(PLAIN_WORD.findall(lowered))}
    found = []
    for order, rule in enumerate(RULES):
        if rule.words <= present:
            for match in rule.pattern.finditer(lowered):
                end, sure = judge(rule, lowered, *match.span())
                if sure:
                    found.append((match.start(), -end, order, rule.label, sure))
    accepted, reached = [], 0
    for start, end, _, label, sure in sorted(found):
        if -end > reached:
            accepted.append((start, -end, label, sure))
            reached = -end
    return accepted


def phrase_places(words: list[str]) -> list[tuple[int, str]]:
    """(word position, label) of every base phrase whose words stand consecutively."""
    places = []
    for phrase, label in BASE_PHRASES.items():
        parts = phrase.split()
        at = -1
        for _ in range(words.count(parts[0])):
            at = words.index(parts[0], at + 1)
            if words[at:at + len(parts)] == parts:
                places.append((at, label))
    return places


def scan_text(text: str | None) -> dict:
    """Word count, base phrases and detections of one text."""
    # Lower-casing bytes changes A-Z alone.
    lowered = (text or "").encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
    words = WORD.findall(lowered)
    places = phrase_places(words)
    found = detect(lowered)
    base = sorted({label for _, label in places})
    doubt = 1.0
    for sure in [0.6] * len(places) + [sure for *_, sure in found]:
        doubt *= 1 - sure
    return {"n_words": len(words), "n_base": len(places),
            "first_word": min((at for at, _ in places), default=None),
            "last_word": max((at for at, _ in places), default=None),
            "base_labels": ",".join(base),
            "labels": ",".join(sorted({*base, *(label for _, _, label, _ in found)})),
            "score": 1 - doubt,
            "detections": [{"start": a, "end": b, "label": label} for a, b, label, _ in found]}


RESULT = pa.struct([
    ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
    ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()),
    ("score", pa.float64()), ("detections", pa.list_(pa.struct(
        [("start", pa.int64()), ("end", pa.int64()), ("label", pa.string())])))])


def scan_licenses(text: Column) -> Column:
    """Licenses named in each whole text, as a struct.

    Its fields are ``n_words``; ``n_base``, ``first_word`` and ``last_word`` of the base phrases
    (count, smallest and largest word position, null without any); ``base_labels`` and ``labels``
    (with those of the rules), distinct, sorted and comma-joined; ``score``, from 0 without a
    detection towards 1; and the ``detections`` as character spans. Null counts as empty.
    """
    return text_function(lambda: scan_text, """n_words long, n_base long, first_word long,
        last_word long, base_labels string, labels string, score double,
        detections array<struct<start: long, end: long, label: string>>""", RESULT)(text)
