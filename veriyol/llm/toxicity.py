"""Toxicity scores from a weighted finite-state pattern grammar.

A clause that holds an insult or a threat is read as a tape of symbols, which passes through a
cascade of small transducers: threats (a will, then a harming verb), negation, reported speech and
targets (a person addressed before or after). Each rewrites the symbols it concerns, so the last
tape says how every insult was meant. Matched clauses are scored by these readings; a single word
outside the grammar has no effect.

The insults are a short list per language plus the words and word stems that labelled documents
single out. The weight of each reading is fitted to the same documents.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veriyol.llm.text import WORD_PATTERN, text_function, words
from veriyol.session import materialize

# English, French, German and Spanish words for each symbol.
INSULTS = """idiot moron stupid loser scum trash pathetic worthless disgusting clown imbecile
    connard imbécile crétin ordure salaud abruti trottel dummkopf abschaum arschloch versager
    imbécil estúpido basura escoria gilipollas""".split()
HARM = "kill hurt destroy beat tuer détruire frapper töten umbringen schlagen matar destruir".split()
WILL = "will gonna should must vais va werde wird soll voy vas debe".split()
PERSON = """you your he she they him her them tu toi vous votre il elle ils du dich dir sie ihr
    usted tú te él ella ellos""".split()
NEGATION = "not never no isn aren don pas jamais nicht kein keine nie nunca".split()
REPORT = "said says wrote called claims quoted dit disait écrit sagte schrieb nannte dijo escribió".split()

SYMBOLS = {w: s for s, listed in [("person", PERSON), ("will", WILL), ("harm", HARM),
                                  ("not", NEGATION), ("said", REPORT)] for w in listed}
READINGS = ["plain", "aimed", "denied", "quoted", "threat"]
# Of a constant, the readings, and the share of matched words in the text. Insults aimed at nobody
# do not reach one half, however many there are.
PRIOR_WEIGHTS = np.array([-4.0, 2.0, 8.0, 2.0, 2.0, 8.0, 1.0])
WORD = re.compile(WORD_PATTERN)
CLAUSE_END = re.compile(r"[.!?;:\n]+")
STEM_LENGTHS = range(4, 9)
# Log-likelihood ratio from which a word or stem counts as an insult, and how much commoner it must
# be in toxic documents.
LEAST_EVIDENCE, LEAST_RATIO = 22.0, 30.0


@dataclass(frozen=True)
class Transducer:
    """Reads a tape once. ``opens`` starts a span of ``span`` symbols, in which each symbol of
    ``rewrites`` is replaced; ``span`` 0 reaches to the end of the clause."""

    opens: str
    rewrites: dict[str, str]
    span: int = 0

    def read(self, tape: list[str]) -> list[str]:
        left, out = 0, []
        for symbol in tape:
            out.append(self.rewrites.get(symbol, symbol) if left else symbol)
            left = (self.span or len(tape)) if symbol == self.opens else max(0, left - 1)
        return out


THREAT = Transducer("will", {"harm": "threat"}, 3)
DENIED = Transducer("not", {"plain": "denied", "threat": "denied"}, 3)
QUOTED = Transducer("said", {"plain": "quoted", "threat": "quoted"})
AIMED = Transducer("person", {"plain": "aimed"}, 5)


def read_clause(tape: list[str]) -> list[str]:
    """The tape after the cascade; targets are looked for on both sides of an insult."""
    tape = QUOTED.read(DENIED.read(THREAT.read(tape)))
    return AIMED.read(AIMED.read(tape)[::-1])


@dataclass
class Grammar:
    """Insults (whole words, and stems that must be continued) and the weight of each reading."""

    insults: set[str] = field(default_factory=lambda: set(INSULTS))
    stems: set[str] = field(default_factory=set)
    weights: np.ndarray = field(default_factory=lambda: PRIOR_WEIGHTS)

    def is_insult(self, word: str) -> bool:
        return word in self.insults or any(
            word[:n] in self.stems for n in STEM_LENGTHS if n < len(word))

    def readings(self, text: str | None) -> np.ndarray:
        """1, how strongly the matched clauses show every reading (0 to 1), and how dense they are."""
        counts = dict.fromkeys(READINGS, 0)
        lowered = (text or "").lower()
        tokens = WORD.findall(lowered)
        found = set(tokens)
        symbols = {w: "plain" for w in found if self.is_insult(w)}
        if symbols or not found.isdisjoint(HARM):
            symbols = {w: SYMBOLS[w] for w in found if w in SYMBOLS} | symbols
            for clause in CLAUSE_END.split(lowered):
                tape = [symbols.get(w, "") for w in WORD.findall(clause)]
                if "plain" in tape or "harm" in tape:
                    for symbol in read_clause(tape):
                        if symbol in counts:
                            counts[symbol] += 1
        dense = 1 - np.exp(-50 * sum(counts.values()) / max(1, len(tokens)))
        return np.array([1.0, *[1 - 0.25 ** counts[r] for r in READINGS], dense])

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-self.readings(text) @ self.weights)))


def labelled_sample(documents: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """Up to ``rows`` documents of each label, chosen by a hash of the id: ``text``, ``label``.

    ``labels`` has ``doc_id`` and ``label``. Only ids are read to choose them.
    """
    known = documents.select("doc_id").join(
        labels.where("label is not null").groupBy("doc_id").agg(F.max("label").alias("label")),
        "doc_id").distinct()
    chosen = None
    for value in (0, 1):
        part = known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
        chosen = part if chosen is None else chosen.unionByName(part)
    return documents.select("doc_id", "text").join(chosen, "doc_id")


def learned_insults(sample: DataFrame) -> tuple[set[str], set[str]]:
    """Words and stems that toxic documents single out; ``sample`` is bounded, and so are they.

    A word counts once per word before it, not once per occurrence, so a phrase that was copied
    into many documents is one piece of evidence. A stem must be continued in three or more ways, none
    of which accounts for half of the evidence.
    """
    tokens = words(F.col("text"))
    pairs = F.arrays_zip(tokens.alias("word"), F.concat(F.array(F.lit("")), tokens).alias("before"))
    seen = materialize(
        sample.select("label", F.explode(pairs).alias("p"))
        .select("label", F.col("p").getField("word").alias("word"),
                F.col("p").getField("before").alias("before"))
        .where("word is not null").distinct()
        .groupBy("word").agg(F.expr("count_if(label = 1)").alias("toxic"),
                             F.expr("count_if(label = 0)").alias("clean")))
    stems = seen.select(
        F.explode(F.expr(f"transform(sequence({STEM_LENGTHS[0]}, {STEM_LENGTHS[-1]}), "
                         "n -> if(n < length(word), left(word, n), null))")).alias("word"),
        "toxic", "clean").where("word is not null").groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"),
        F.expr("count_if(toxic > 0)").alias("ways"), F.max("toxic").alias("most")).where(
        "ways >= 3 and 2 * most < toxic").drop("ways", "most")
    totals = seen.agg(F.sum("toxic"), F.sum("clean")).first()
    toxic, clean = float(totals[0] or 0), float(totals[1] or 0)
    if not toxic or not clean:
        return set(), set()
    share = toxic / (toxic + clean)
    both = F.col("toxic") + F.col("clean")
    evidence = 2 * (F.col("toxic") * F.log(F.col("toxic") / (both * share))
                    + F.when(F.col("clean") > 0,
                             F.col("clean") * F.log(F.col("clean") / (both * (1 - share)))).otherwise(0))
    ratio = (F.col("toxic") / toxic) / ((F.col("clean") + 0.1) / clean)
    table = (seen.select("word", "toxic", "clean", F.lit(False).alias("stem"))
             .unionByName(stems.select("word", "toxic", "clean", F.lit(True).alias("stem")))
             .where("toxic > 0").withColumn("evidence", evidence)
             .where((F.col("evidence") >= LEAST_EVIDENCE) & (ratio >= LEAST_RATIO)))
    rows = table.select("word", "stem").collect()
    return {r.word for r in rows if not r.stem}, {r.word for r in rows if r.stem}


def fit_weights(readings: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Logistic weights of the readings, drawn towards ``PRIOR_WEIGHTS`` where labels say little."""
    weights = PRIOR_WEIGHTS.copy()
    for _ in range(25):
        guess = 1 / (1 + np.exp(-readings @ weights))
        slope = readings.T @ (label - guess) - 0.05 * (weights - PRIOR_WEIGHTS)
        curve = (readings * (guess * (1 - guess))[:, None]).T @ readings + 0.05 * np.eye(len(weights))
        weights = weights + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return weights


def fit_grammar(documents: DataFrame, labels: DataFrame, sample_rows: int = 6_000) -> Grammar:
    """Learn from up to ``sample_rows`` documents of each label (``labels``: doc_id, label 0/1).

    Without toxic or without clean rows, the listed words and prior weights are used.
    """
    sample = labelled_sample(documents, labels, sample_rows).select("text", "label").persist()
    try:
        insults, stems = learned_insults(sample)
        grammar = Grammar(set(INSULTS) | insults, stems)
        read = text_function(lambda: lambda text: grammar.readings(text).tolist(), "array<double>",
                             pa.list_(pa.float64()))
        rows = sample.select("label", read("text").alias("readings")).collect()
    finally:
        sample.unpersist()
    label = np.array([r.label for r in rows])
    if len(set(label.tolist())) == 2:
        grammar.weights = fit_weights(np.array([r.readings for r in rows]), label)
    return grammar


def toxicity(text: Column, grammar: Grammar) -> Column:
    """Score (0 to 1) of each whole text; null counts as empty."""
    return text_function(lambda: grammar.score, "double", pa.float64())(text)
