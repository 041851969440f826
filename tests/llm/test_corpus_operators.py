"""The corpus operators on small tables built here, against plain Python statements of their
results. All texts, labels and pages are made up for the tests."""

from __future__ import annotations

import hashlib
import io
import random

import pyarrow as pa
import pytest

from tidemark.llm import decontaminate, line_frequency, mixing, near_copies, page_text, repeated_bytes, sentence_spans, token_totals, toxicity, warc
from tidemark.llm.scratch import Scratch

DOCS = "doc_id long, text string, lang string, source string, n_chars long, n long, size long, hash long"


def _words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n)]


def _texts() -> list[str | None]:
    """Odd texts, copies, near-copies in a chain, and passages that texts share."""
    rng = random.Random(5)
    base = _words(rng, 120)
    out: list[str | None] = [None, "", " \n\t ", "one", "one", "One two", "é" * 60, "a" * 300, "word " * 400]
    out += [" ".join(base)] * 3
    for _ in range(8):
        base = list(base)
        for _ in range(3):
            base[rng.randrange(len(base))] = _words(rng, 1)[0]
        out.append(" ".join(base))
    passage = ". ".join(" ".join(_words(rng, 9)) for _ in range(8)) + "."
    out += [" ".join(_words(rng, 60)) + ". " + passage + " " + " ".join(_words(rng, 60)) for _ in range(4)]
    return out + [" ".join(_words(rng, 30_000))]


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None, None if i % 5 == 0 else f"s{i % 3}", 0, 1, 2, 3) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


def test_repeated_bytes_equal_brute_force(spark, docs, texts):
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for at in range(len(raw) - 99):
            piece = raw[at : at + 100]
            if piece in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(piece)
        kept = bytes(c for c, g in zip(raw, gone) if not g)
        spans = sum(g and not (at and gone[at - 1]) for at, g in enumerate(gone))
        expected[i] = (len(raw), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    got = repeated_bytes.remove_repeated_bytes(docs, Scratch(spark, "t")).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == expected


def test_near_copies_equal_brute_force(spark, docs, texts):
    sets = [frozenset(zip(w, w[1:])) or frozenset(w) for w in ((t or "").lower().split() for t in texts)]
    least = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    least[a] = min(least[a], least[b])
    got = near_copies.near_copy_groups(docs, Scratch(spark, "t"), width=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), least[i]) for i in range(len(texts))}


def test_later_passages_are_cut(spark, docs, texts):
    got = {r.doc_id: r for r in sentence_spans.remove_repeated_passages(docs, Scratch(spark, "t")).collect()}
    assert len(got) == len(texts) and all(got[i].text == texts[i] for i in (0, 1, 2, 3, 4, 5, len(texts) - 1, len(texts) - 5))
    for i in range(len(texts) - 4, len(texts) - 1):  # 72 words are shared; up to a sentence at each edge may stay
        assert 50 <= got[i].n_removed_words <= 72


def test_passages_are_cut_to_their_ends_as_by_brute_force(spark, texts):
    rng = random.Random(11)
    passages = [_words(rng, 51) for _ in range(12)]  # no sentence ends in them
    texts = texts[:-1] + [" ".join(_words(rng, rng.randint(0, 40)) + p + _words(rng, rng.randint(0, 40))) for p in passages for _ in range(3)]
    n, seen, expected = sentence_spans.LENGTH, set(), {}
    for i, text in enumerate(texts):
        words, gone = (text or "").split(), set()
        for at in range(len(words) - n + 1):
            run = tuple(words[at : at + n])
            if run in seen:
                gone.update(range(at, at + n))
            seen.add(run)
        expected[i] = [w for at, w in enumerate(words) if at not in gone]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r.doc_id: r for r in sentence_spans.remove_repeated_passages(docs, Scratch(spark, "t")).collect()}
    assert {i: (r.text or "").split() for i, r in got.items()} == expected
    assert sum(r.n_removed_words for r in got.values()) == sum(len((t or "").split()) for t in texts) - sum(map(len, expected.values()))


def test_quality_measures(spark, docs):
    got = {r.doc_id: r for r in line_frequency.judge_documents(docs, Scratch(spark, "t")).collect()}
    assert (got[0].n_words, got[0].kept, got[5].word_chars, got[8].n_repeat_words, got[8].base_failed) == (0, False, 6, 400, True)
    assert got[9].kept


def test_template_lines_count_for_no_document_but_copies_do(spark):
    rng = random.Random(9)
    line = lambda n: " ".join(_words(rng, n))
    banner, copied = line(60), line(60)
    rows = [(i, "a", f"{banner}\n{line(9)}") for i in range(10)] + [(i, "a", copied) for i in range(10, 30)]
    rows += [(40, "a", line(70)), (40, "a", f"{line(55)}\n{banner}"), (None, "a", f"{banner}\n{line(9)}")]
    got = line_frequency.judge_documents(spark.createDataFrame(rows, "doc_id long, source string, text string"), Scratch(spark, "t")).collect()
    assert all(r.kept == (r.doc_id >= 10) for r in got if r.doc_id is not None) and len(got) == len(rows)
    assert sorted(r.n_template_words for r in got if r.doc_id == 40) == [0, 60]
    assert [(r.n_template_words, r.kept) for r in got if r.doc_id is None] == [(60, False)]


def test_mix_meets_targets_and_repeats(spark, docs, texts):
    runs = [{r.doc_id: r for r in mixing.words_taken(docs, Scratch(spark, "t")).collect()} for _ in range(2)]
    assert runs[0] == runs[1] and len(runs[0]) == len(texts)
    assert all(r.taken <= 3 * r.size and r.size == len((texts[i] or "").split()) for i, r in runs[0].items())
    for source in (None, "s0", "s1", "s2"):
        own = [r for r in runs[0].values() if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(5 * mixing.BLOCK_WORDS, 0.02 * own[0].target)


def test_mixed_text_holds_the_words_taken(spark, docs, texts):
    rows = mixing.mixed_text(docs, Scratch(spark, "t")).collect()
    taken = {r.doc_id: r.taken for r in mixing.words_taken(docs, Scratch(spark, "t")).collect()}
    assert [r.slot for r in rows] == sorted({r.slot for r in rows})
    for r in rows:
        assert r.text.split() == [w for p in r.pieces for w in texts[p.doc_id].split()[p.first_word : p.first_word + p.words]]
        for p in r.pieces:
            taken[p.doc_id] -= p.words
    assert not any(taken.values())


def test_benchmark_items_are_found(spark):
    rng = random.Random(3)
    item, edited = _words(rng, 40), _words(rng, 40)
    rows = [(1, " ".join(_words(rng, 50) + item + _words(rng, 9))), (2, " ".join(_words(rng, 90))), (3, None), (4, " ".join(["x" + edited[0], *edited[1:]])), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(7, " ".join(item).upper()), (8, " ".join(edited)), (9, None), (10, "")], "item_id long, text string")
    got = decontaminate.find_benchmark_passages(docs, bench).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(1, 7), (4, 8)} and {r.first_word for r in got if r.doc_id == 1} == {50}
    assert {r.doc_id for r in decontaminate.without_benchmark(docs, bench).collect()} == {2, 3, 5}


def test_edited_benchmark_items_are_found_wherever_the_edits_are():
    rng = random.Random(4)
    items = [_words(rng, n) for n in (3, 5, 9, 16, 33, 49, 58, 120)]
    index = decontaminate.ItemIndex([(i, " ".join(words)) for i, words in enumerate(items)])
    copies = [(i, words[:at] + ["x"] + words[at + 1 :]) for i, words in enumerate(items) for at in range(len(words))]
    for i, words in enumerate(items):
        for _ in range(25):  # several edits: words changed, put in and left out
            copy = list(words)
            for _ in range(rng.randint(1, 1 + len(words) // 40)):
                at = rng.randrange(len(copy))
                copy[at : at + rng.randint(0, 3)] = ["y"] * rng.randint(0, 3)
            copies.append((i, copy))
    texts, expected = [], set()
    for text, (i, copy) in enumerate(copies):
        before = rng.randint(0, 9)
        words = _words(rng, before) + copy + _words(rng, rng.randint(0, 9))
        texts.append(" ".join(words))
        table = decontaminate.word_table(pa.array([texts[-1]]), lower=True).hash
        n = len(items[i])
        if max(decontaminate.weighted_similarity(table[at : at + n], index.words[i]) for at in range(before + 9)) >= 0.8:
            expected.add((text, i))
    found = {(text, item) for text, item, _, _ in decontaminate.passages(pa.array(texts), index)}
    assert expected - found == set() and {x for x in found if x[1] == copies[x[0]][0]} == expected and len(expected) > 200


def test_toxicity_is_learned_and_denial_is_told_apart(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(_words(rng, 30) + (["you", "grumblefex"] if i % 4 == 0 else []) + _words(rng, 20)), int(i % 4 == 0)) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"), Scratch(spark, "t"))
    assert model.score("Well, you GRUMBLEFEX!") > 0.7 > model.score("a plain text") and model.score(None) == model.score("")
    assert [kinds for kinds, _ in model.clauses("not a grumblefex")] == [("insult denied",)]
    assert toxicity.fit_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic").limit(0), Scratch(spark, "t")).score("x") == 0.5


def test_page_text(spark):
    article = "<article><h1>A &amp; B</h1><p>One<br>two  <b>th</b>ree</p><div class='comments'>no</div></article>"
    rows = [(1, "http://a.example/1", f"<html><nav><a>menu</a></nav>{article}<script>var t='</p>'</script><footer>f</footer>"), (2, None, None), (3, "x", "")]
    rows += [(10 + i, f"http://b.example/{i}", f"<body><div><p>Always here</p></div><p>Text {i}</p></body>") for i in range(12)]
    got = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"), Scratch(spark, "t")).collect()}
    assert got == {1: "A & B One two three", 2: "", 3: ""} | {10 + i: f"Text {i}" for i in range(12)}


def test_wrappers_and_headings_of_articles_are_kept():
    read = lambda page: " ".join(b.text for b in page_text.page_blocks(page))
    assert read("<div class='content has-sidebar'><p>Text</p><div class='sidebar'>no</div></div>") == "Text"
    assert read("<form id='page'><div class='article-header'><h1>Title</h1></div><p>Text</p></form>") == "Title Text"
    assert read("<div class='search'>no<article><div class='header'>Title</div>Text</article></div>") == "Title Text"
    assert read("<article>Text</article><div class='comments'><article>no</article></div><div hidden><main>no</main></div>") == "Text"


def test_template_in_articles_goes_and_teasers_hide_no_text(spark):
    body = "<main><div>Always here</div><p>Text {0}</p></main>", "<div>Long text of page {0}, told in full</div><article>Teaser {0}</article>"
    rows = [(100 * k + i, f"http://{k}.example/{i}", page.format(i)) for k, page in enumerate(body) for i in range(12)]
    got = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"), Scratch(spark, "t")).collect()}
    assert got == {i: f"Text {i}" for i in range(12)} | {100 + i: f"Long text of page {i}, told in full Teaser {i}" for i in range(12)}


def test_archives_round_trip(spark, tmp_path):
    rows = [(1, "http://a/ä b", "same"), (2, None, "same"), (3, "u", None), (4, "u", ""), (5, "u", "é\r\n\r\n" * 50_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = f"file://{tmp_path}/w"
    archives = warc.write_archives(pages, folder, Scratch(spark, "t"), "2026-03-01T00:00:00Z")
    got = {r.page_id: r for r in warc.read_archives(archives, folder).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None)}
    assert all(r.payload_bytes == len((h or "").encode()) and r.payload_digest == warc.digest((h or "").encode()) for i, _, h in rows for r in [got[i]])
    assert bytes(got[5].payload).decode() == rows[4][2]
    member = warc.page_record(1, "u", b"x" * 99, None, "d")
    with pytest.raises(ValueError):
        list(warc.read_records(io.BytesIO(member[:-9]).read))


def test_token_totals_follow_changes(spark, tmp_path):
    class Letters:  # stands in for a tokenizer file
        version = "letters"

        def counts(self, texts):
            return [len(t) for t in texts]

    store = token_totals.TokenTotals(spark, str(tmp_path))
    kind = "doc_id long, source string, lang string, text string, deleted boolean"
    first = spark.createDataFrame([(1, "a", "en", "xxx", False), (2, "a", "en", "xx", None), (3, None, None, None, False)], kind)
    second = spark.createDataFrame([(1, "b", "en", "xxxxx", False), (2, "a", "en", None, True)], kind)
    assert [store.apply("1", first, Letters()), store.apply("1", first, Letters()), store.apply("2", second, Letters())] == [True, False, True]
    assert {(r.source, r.tokens, r.documents) for r in store.totals().collect()} == {("b", 5, 1), (None, 0, 1)}


def test_empty_tables(spark, docs):
    none = docs.where("false")
    for job in (repeated_bytes.remove_repeated_bytes, near_copies.near_copy_groups, sentence_spans.remove_repeated_passages, line_frequency.judge_documents, mixing.words_taken):
        assert job(none, Scratch(spark, "t")).count() == 0
