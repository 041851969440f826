"""Score texts for toxicity with a weighted finite-state grammar of clauses.

A clause is what stands between punctuation marks or line ends. Each of its words is read as a
class: insult, threat, target, negation, report or other. Three transducers rewrite the classes
one after the other: negation marks insults and threats a few words on as denied, reported speech
marks those up to the clause's end as reported, and the third marks the rest as aimed if the
clause names a target anywhere, before or after. A fourth gives each pattern that comes out its
weight. They are composed into one transducer; the weight of its path through a clause is the
clause's score, and a text is scored by its clauses, not by single words.

Learned from labelled documents, in any language they use: insults, as words and word stems;
further words that deny or report, as those that stand before insults in harmless documents only;
and the weights, as log-odds. All are fitted on a bounded sample (``FIT_DOCUMENTS``); all texts
are scored.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tidemark.llm.scratch import Scratch
from tidemark.llm.transducers import Transducer, compose, transducer
from tidemark.llm.words import text_slices

#: Labelled documents used for fitting; at most so many, chosen by a hash of their id.
FIT_DOCUMENTS = 20_000
#: Entries of the learned lexicon, and what each needs: toxic documents and log-odds.
LEXICON_SIZE, LEAST_DOCUMENTS, LEAST_ODDS = 3_000, 6, 2.5
STEMS = range(4, 10)
NEGATION_REACH = 3

NEGATIONS = frozenset("not no never nobody isn't aren't wasn't don't nicht kein keine nie pas jamais aucun nunca ningún".split())
REPORTS = frozenset("said says called calls wrote quoted claimed sagte nannte schrieb dit appelé écrit dijo llamó escribió".split())
TARGETS = frozenset("you your you're they them he she him her du dich ihr sie tu toi vous ils tú usted ustedes ellos".split())
THREATS = frozenset("kill hurt destroy shoot stab töten umbringen verletzen tuer frapper blesser matar herir golpear".split())

_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 or c == 39 else 32 for c in range(256))
_CLAUSE_END = re.compile(r"[.,;:!?\n]")


def plain(text: str) -> str:
    """Lower-case letters with everything else as spaces; a character per UTF-8 byte."""
    return text.lower().encode().translate(_PLAIN).decode("latin-1")


def _as_bytes(words: Iterable[str]) -> frozenset[str]:
    return frozenset(w.encode().decode("latin-1") for w in words)


_NEGATIONS, _REPORTS, _TARGETS, _THREATS = map(_as_bytes, (NEGATIONS, REPORTS, TARGETS, THREATS))


#: What a clause can be found to hold; a threat counts only if it has a target.
PATTERNS = ("insult", "insult aimed", "insult denied", "insult reported", "threat aimed", "threat denied", "threat reported")
_CLASSES = ("other", "negation", "report", "target", "insult", "threat")
_DENIED = (*_CLASSES, "insult denied", "threat denied")
_REPORTED = (*_DENIED, "insult reported", "threat reported")


def _deny(reach: int, symbol: str) -> list[tuple]:
    """The state counts the words that the last negation still reaches."""
    if symbol == "negation":
        return [("other", NEGATION_REACH)]
    return [(f"{symbol} denied" if reach and symbol in ("insult", "threat") else symbol, max(0, reach - 1))]


def _report(reported: int, symbol: str) -> list[tuple]:
    """State 1: a word of reported speech came before."""
    if symbol == "report":
        return [("other", 1)]
    kind = symbol.split()[0]
    return [(f"{kind} reported" if reported and kind in ("insult", "threat") else symbol, reported)]


def _aim(state: int, symbol: str) -> list[tuple]:
    """A target may follow what is aimed at it, so both cases are tried from the first word on:
    state 1 holds if the clause names no target, 2 if one is still to come, 3 once it came."""
    if symbol == "target":
        return [("other", 3)] if state != 1 else []
    kind = symbol.split()[0]
    aimed = f"{kind} aimed" if symbol in ("insult", "threat") else symbol
    alone = "other" if kind == "threat" else symbol
    return [(alone, 1)] * (state < 2) + [(aimed, max(state, 2))] * (state != 1)


def clause_grammar(weights: dict[str, float]) -> Transducer:
    """The composed transducer from word classes to patterns with their weights."""
    weigh = lambda _, pattern: [(pattern, 0, weights.get(pattern, 0.0))]
    return compose(
        transducer(_CLASSES, NEGATION_REACH + 1, range(NEGATION_REACH + 1), _deny),
        transducer(_DENIED, 2, (0, 1), _report),
        transducer(_REPORTED, 4, (0, 1, 3), _aim),
        transducer(("other", *PATTERNS), 1, (0,), weigh),
    )


@dataclass
class ToxicityModel:
    """``lexicon``: insults as ``word`` (whole) or ``stem*``; ``weights``: log-odds by pattern;
    ``denials`` and ``reports``: words learned besides those given."""

    lexicon: list[str]
    weights: dict[str, float]
    prior: float
    denials: frozenset[str] = frozenset()
    reports: frozenset[str] = frozenset()

    def __post_init__(self) -> None:
        self._whole = {w for w in self.lexicon if w[-1] != "*"}
        self._stems = {w[:-1] for w in self.lexicon if w[-1] == "*"}
        named = {"threat": _THREATS, "target": _TARGETS, "report": _REPORTS | self.reports, "negation": _NEGATIONS | self.denials}
        self._classes = {word: name for name, words in named.items() for word in words}
        self._grammar = clause_grammar(self.weights)
        self._finder = ahocorasick.Automaton()
        for w in [*self.lexicon, *_THREATS]:
            self._finder.add_word(" " + w.rstrip("*"), w)
        self._finder.make_automaton()

    def __getstate__(self):
        return self.lexicon, self.weights, self.prior, self.denials, self.reports

    def __setstate__(self, state) -> None:
        self.lexicon, self.weights, self.prior, self.denials, self.reports = state
        self.__post_init__()

    def word_class(self, word: str) -> str:
        if word in self._whole or any(word[:n] in self._stems for n in STEMS if n < len(word)):
            return "insult"
        return self._classes.get(word, "other")

    def suspect_clauses(self, text: str | None) -> Iterator[list[str]]:
        """The words of each clause that may hold an insult or a threat."""
        if text and next(self._finder.iter(" " + plain(text)), None):
            for clause in _CLAUSE_END.split(text):
                flat = " " + plain(clause)
                if next(self._finder.iter(flat), None):
                    yield flat.split()

    def clauses(self, text: str | None) -> Counter:
        """How often each kind of matched clause occurs: its patterns in order, and its weight."""
        found: Counter = Counter()
        for words in self.suspect_clauses(text):
            weight, written = self._grammar.run(map(self.word_class, words))
            patterns = tuple(p for p in written if p != "other")
            if patterns:
                found[patterns, weight] += 1
        return found

    def score(self, text: str | None) -> float:
        """Probability that a text is toxic. Repeats of a kind of clause count less and less."""
        odds = self.prior + sum(weight * (1 + math.log(n)) for (_, weight), n in self.clauses(text).items())
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per task: in how many toxic and other documents each word and stem occurs."""
    counts: tuple[Counter, Counter] = Counter(), Counter()
    for batch in batches:
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
            words = set(plain(text or "").split())
            counts[toxic].update(words | {w[:n] + "*" for w in words for n in STEMS if n < len(w)})
    rows = list(counts[1] | counts[0])
    for at in range(0, len(rows), 50_000):
        some = rows[at : at + 50_000]
        yield pa.RecordBatch.from_pydict({"entry": some, "toxic": [counts[1][w] for w in some], "other": [counts[0][w] for w in some]})


def _odds(toxic: float, other: float, n_toxic: float, n_other: float) -> float:
    return math.log((toxic + 0.5) / (n_toxic + 1)) - math.log((other + 0.5) / (n_other + 1))


def fit_toxicity(docs: DataFrame, labels: DataFrame, scratch: Scratch) -> ToxicityModel:
    """Learn the grammar's lexicon and weights from ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Labels that are null, or whose document is missing, are ignored. Without any toxic or any
    clean document the model knows no insults and gives every text the same score."""
    sample = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sample = scratch.keep(sample.orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_DOCUMENTS), "sample")
    texts = scratch.keep(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"), "texts")
    size = {r.toxic: r["count"] for r in texts.groupBy("toxic").count().collect()}
    n_toxic, n_other = size.get(1, 0), size.get(0, 0)
    if not n_toxic or not n_other:
        return ToxicityModel([], {}, 0.0 if n_toxic == n_other else 2.0 if n_toxic else -2.0)

    counts = texts.mapInArrow(_word_counts, "entry string, toxic long, other long").groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    odds = F.log((F.col("toxic") + 0.5) / (n_toxic + 1.0)) - F.log((F.col("other") + 0.5) / (n_other + 1.0))
    strong = counts.withColumn("odds", odds).where(f"toxic >= {LEAST_DOCUMENTS} and odds >= {LEAST_ODDS} and toxic > 8 * other")
    ranked = strong.orderBy(F.desc(F.col("toxic") * F.col("odds")), F.desc(F.length("entry")), "entry").limit(4 * LEXICON_SIZE)
    rows = {r.entry: r.toxic for r in ranked.collect()}
    # of stems and words that stand for the same documents, the longest says most
    longer = Counter()
    for entry, n in rows.items():
        for k in STEMS:
            if k < len(entry.rstrip("*")) + (entry[-1] != "*"):
                longer[entry[:k] + "*"] = max(longer[entry[:k] + "*"], n)
    lexicon = [e for e, n in rows.items() if longer[e] < 0.98 * n][:LEXICON_SIZE]

    denials, reports = _softening_words(texts, ToxicityModel(lexicon, {}, 0.0))
    model = ToxicityModel(lexicon, {}, 0.0, denials, reports)

    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = []
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                patterns = {p for kinds, _ in model.clauses(text) for p in kinds}
                pairs += [(p, toxic) for p in patterns or ["none"]]
            yield pa.RecordBatch.from_pydict({"pattern": pa.array([p for p, _ in pairs], pa.string()), "toxic": pa.array([t for _, t in pairs], pa.int32())})

    by_pattern: dict[str, list[int]] = {}
    for r in texts.mapInArrow(seen, "pattern string, toxic int").groupBy("pattern", "toxic").count().collect():
        by_pattern.setdefault(r.pattern, [0, 0])[r.toxic] = r["count"]
    none = by_pattern.pop("none", [0, 0])
    prior = math.log((none[1] + 0.5) / (none[0] + 0.5))
    base = math.log((n_toxic + 1) / (n_other + 1)) - prior
    weights = {p: _odds(n[1], n[0], n_toxic, n_other) + base for p, n in by_pattern.items()}
    return ToxicityModel(lexicon, weights, prior, denials, reports)


def _softening_words(texts: DataFrame, model: ToxicityModel) -> tuple[frozenset[str], frozenset[str]]:
    """Words that stand before insults in harmless documents but hardly ever in toxic ones:
    those mostly within the reach of a negation deny, the others report."""

    def before(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = set()
            for i, (text, toxic) in enumerate(zip(batch["text"].to_pylist(), batch["toxic"].to_pylist())):
                for words in model.suspect_clauses(text):
                    classes = [model.word_class(w) for w in words]
                    last = max((k for k, c in enumerate(classes) if c == "insult"), default=0)
                    following = len(words)
                    for k in range(last, -1, -1):
                        if classes[k] == "insult":
                            following = k
                        elif classes[k] == "other":
                            rows.add((i, words[k], following - k < NEGATION_REACH, toxic))
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(columns[1], pa.string()), pa.array(columns[2], pa.bool_()), pa.array(columns[3], pa.int32())], ["word", "near", "toxic"])

    counts = texts.mapInArrow(before, "word string, near boolean, toxic int").groupBy("word").agg(
        F.expr("count_if(toxic = 1) toxic"), F.expr("count_if(toxic = 0) other"), F.expr("count_if(toxic = 0 and near) near")
    )
    soft = counts.where(f"other >= {LEAST_DOCUMENTS} and other > 8 * toxic").orderBy(F.desc("other"), "word").limit(LEXICON_SIZE).collect()
    return frozenset(r.word for r in soft if 2 * r.near > r.other), frozenset(r.word for r in soft if 2 * r.near <= r.other)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs``, all columns, with ``toxicity`` from 0 to 1. Null and empty texts get the score
    of a text without any pattern."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                scores = pa.array([model.score(t) for t in part["text"].to_pylist()], pa.float64())
                yield pa.RecordBatch.from_arrays([*part.columns, scores], [*part.schema.names, "toxicity"])

    docs = docs.drop("toxicity")
    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField("toxicity", DoubleType())]))
