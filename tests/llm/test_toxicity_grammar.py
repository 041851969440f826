"""The clause grammar against a plain statement of its rules, and what is learned from labels.
All words, texts and labels are made up for the tests."""

from __future__ import annotations

import itertools
import random

from tidemark.llm import toxicity
from tidemark.llm.scratch import Scratch

WEIGHTS = {pattern: 2.0**i for i, pattern in enumerate(toxicity.PATTERNS)}


def _patterns(classes: tuple[str, ...]) -> list[str]:
    """What a clause holds, stated without states or arcs."""
    found = []
    for i, kind in enumerate(classes):
        if kind in ("insult", "threat") and (kind == "insult" or "target" in classes):
            how = "reported" if "report" in classes[:i] else "denied" if "negation" in classes[max(0, i - toxicity.NEGATION_REACH) : i] else ""
            found.append(f"{kind} {how or 'aimed' * ('target' in classes)}".strip())
    return found


def test_composed_grammar_equals_its_rules_on_every_short_clause():
    grammar = toxicity.clause_grammar(WEIGHTS)
    names = ("other", "negation", "report", "target", "insult", "threat")
    for n in range(6):
        for classes in itertools.product(names, repeat=n):
            weight, written = grammar.run(classes)
            expected = _patterns(classes)
            # a threat that names no target is no threat, denied or not
            assert [p for p in written if p != "other"] == expected, classes
            assert weight == sum(WEIGHTS[p] for p in expected)


def test_words_that_deny_are_learned_and_lower_the_score(spark):
    rng = random.Random(3)
    fill = lambda n: " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))
    rows = [(i, f"{fill(20)}, snorkwit {fill(9)}.", 1) for i in range(150)]
    rows += [(200 + i, f"{fill(20)}, vexnul snorkwit {fill(9)}.", 0) for i in range(12)]
    rows += [(300 + i, f"{fill(30)}.", 0) for i in range(150)] + [(900, None, 1), (901, "", 0), (None, "x", 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"), Scratch(spark, "t"))
    assert model.denials == {"vexnul"} and not model.reports
    assert model.score("a snorkwit here") > 0.7 > 0.3 > model.score("a vexnul snorkwit here")
    scored = toxicity.score_toxicity(table.limit(0), model)
    assert scored.columns == ["doc_id", "text", "toxic", "toxicity"] and scored.count() == 0
