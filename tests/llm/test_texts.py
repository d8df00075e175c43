"""Text operators against brute force, exact round trips and hand-made rows."""

from __future__ import annotations

import os
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from geomarts.llm import bpe, chats, mixing, near_text, pages, queries, templates, toxicity, urls
from geomarts.session import shared_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def _words(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdeghilmnorstu", k=pick.randint(2, 8))) for _ in range(n)]


def test_encoding_equals_the_tokenizers_library(spark):
    texts = [None, "", " ", "It's 12 o'clock, Ça va?", "<|endoftext|> in<|startoftext|>side", "x" * 3000, "漢字 🙂 ΑΣ", " ".join(_words(1, 400))]
    rows = [(i, text, "x") for i, text in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[3]], "doc_id long, text string, ids string")
    path = bpe.tokenizer_file()
    library = Tokenizer.from_file(path)
    got = bpe.decode(bpe.encode(docs, path), path).collect()
    assert len(got) == len(texts) + 1
    for row in got:
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    bare = spark.createDataFrame([(1, None), (2, []), (3, [320, 321])], "doc_id long, ids array<int>")
    decoded = {r.doc_id: r.decoded for r in bpe.decode(bare, path).collect()}
    assert decoded == {1: "", 2: "", 3: library.decode([320, 321], skip_special_tokens=False)}
    assert bpe.token_digests(docs.limit(0), path).count() == 0


def _similar(a: str, b: str, width: int, percent: int) -> bool:
    def grams(text: str) -> set:
        words = text.lower().split()
        return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()

    left, right = grams(a), grams(b)
    return bool(left and right) and 100 * len(left & right) >= percent * len(left | right)


def test_near_duplicates_equal_all_pairs(spark):
    pick, texts = random.Random(4), [None, "", " \n", "One", "one", "a b", "a b c"]
    for seed in range(12):
        base = _words(seed, pick.choice([6, 13, 40, 200]))
        for edits in (0, 1, 1, 2, 3, 5):
            copy = list(base)
            for _ in range(edits):
                copy[pick.randrange(len(copy))] = "edited" + str(pick.random())
            texts.append(" ".join(copy))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, root string")
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(texts):
            for j in range(i):
                if root[i] != root[j] and _similar(a or "", texts[j] or "", 3, 85):
                    root[i] = root[j] = min(root[i], root[j])
    got = {r.doc_id: (r.component_id, r.kept) for r in near_text.near_duplicates(docs, width=3, percent=85).collect()}
    assert got == {i: (r, r == i) for i, r in enumerate(root)}
    assert near_text.near_duplicates(docs.limit(0)).count() == 0


def test_url_rules(spark):
    cases = {
        None: ("", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        "https://WWW.Example.com/en/1?q#f": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
        "http://m.example.com/en": ("m.example.com", "/en", "com/", "allow"),
        "http://notexample.com/en/2": ("notexample.com", "/en/2", "com/", "allow"),
        "http://a.b.net/es/x/y": ("a.b.net", "/es/x/y", "net/es/", "block"),
        "http://net?/fr/": ("net", "", None, "allow"),
    }
    rows = [(i, url, "x") for i, url in enumerate(cases)]
    rules = spark.createDataFrame(queries.URL_RULES, "host string, path string, verdict string")
    got = urls.judge_urls(spark.createDataFrame([*rows, rows[2]], "page_id long, url string, host string"), rules).collect()
    assert len(got) == len(rows) + 1
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got} == dict(enumerate(cases.values()))


def test_lines_shared_by_unlike_documents_go(spark):
    # Made-up pages: a footer with a changing number under texts of their own, and edited copies of one text.
    footer = "Page {} of the daily harbour report, all rights reserved"
    rows = [(i, " ".join(_words(i, 20 + 9 * i)) + "\n" + footer.format(i), None) for i in range(20)]
    copied = "\n".join(" ".join(_words(99 + k, 30)) for k in range(3))
    rows += [(100 + i, copied, None) for i in range(15)] + [(200, None, "x"), (201, "", "x"), (202, footer, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lines string")
    got = {r.doc_id: r for r in templates.drop_recurring_lines(docs).collect()}
    assert all(got[i].text == rows[i][1].split("\n")[0] and got[i].n_dropped == 1 for i in range(20))
    assert all(got[100 + i].text == copied for i in range(15))
    assert (got[200].text, got[201].text) == (None, "")
    assert templates.drop_recurring_lines(docs.limit(0)).count() == 0


def test_lines_shared_by_texts_of_one_length_go(spark):
    # Made-up pages, all about equally long, and edited copies of one long text.
    footer = "Subscribe to the daily harbour report for free"
    rows = [(i, " ".join(_words(i, 40)) + "\n" + footer) for i in range(12)]
    copied = [" ".join(_words(70 + k, 12)) for k in range(20)]
    rows += [(100 + i, "\n".join([*copied[:i], "edited here", *copied[i + 1 :]])) for i in range(15)]
    got = {r.doc_id: r for r in templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(got[i].text == text.split("\n")[0] for i, text in rows[:12])
    assert all(got[i].text == text for i, text in rows[12:])


def test_parsed_lines_are_gone_before_copies_are_compared(spark, monkeypatch):
    seen = []

    def compare(*args):
        seen.extend(name.rsplit("-", 1)[0] for name in os.listdir(folder.removeprefix("file:")) if name not in before)
        return near_text.near_duplicates(*args)

    folder = shared_dir(spark)
    before = set(os.listdir(folder.removeprefix("file:")))
    monkeypatch.setattr(templates, "near_duplicates", compare)
    docs = spark.createDataFrame([(i, f"a line that all documents share\nand one of its own {i}") for i in range(12)], "doc_id long, text string")
    templates.recurring_lines(docs).count()
    assert "template-copies" in seen and "template-held" in seen and "template-lines" not in seen


def test_short_lines_go_if_many_documents_hold_them(spark):
    # Made-up pages: a two-word link on all of them, another on a few.
    rows = [(i, " ".join(_words(i, 30)) + "\nRead more" + "\nSign in" * (i < 20)) for i in range(60)]
    got = {r.doc_id: r for r in templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(got[i].text == text.replace("\nRead more", "") for i, text in rows)


def test_a_leaf_holds_several_templates():
    # Word numbers of made-up lines: one very frequent line, two templates with variable places, a line of its own.
    lines = [[1, 2, 3, 4, 5, 6, 7]] + [[1, 2, 3, 8, 100 + i, 200 + i, 9] for i in range(30)]
    lines += [[1, 2, 3, 10, 11, 300 + i, 400 + i] for i in range(30)] + [[1, 2, 3, 500, 501, 502, 503]]
    found = templates.leaf_templates(np.array(lines), np.array([5000] + [1] * 61))
    assert len(set(found[1:31])) == 1 and len(set(found[31:61])) == 1
    assert found[1] >= 0 and found[31] >= 0 and found[1] != found[31]
    assert found[0] == found[61] == -1


def test_passages_inside_longer_lines_go(spark):
    # Made-up texts of one line each; three hold the same passage in the middle of a sentence.
    passage, own = " ".join(_words(500, 59)), [" ".join(_words(600 + i, 45)) for i in range(8)]
    rows = [(i, f"{own[2 * i]} {passage} {own[2 * i + 1]}") for i in range(3)] + [(3, own[6]), (4, None)]
    got = {r.doc_id: r for r in templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all((got[i].text, got[i].n_dropped) == (f"{own[2 * i]} {own[2 * i + 1]}", 1) for i in range(3))
    assert (got[3].text, got[4].text) == (own[6], None)


def test_mixing_meets_weights_and_hands_shortages_to_siblings(spark):
    # Ten words a document: source a has 400 documents, b 20, c 400; b's shortage goes to a, its sibling.
    rows = [(1000 * k + i, "w " * 10, lang, source, 0) for k, (lang, source, n) in enumerate([("en", "a", 400), ("en", "b", 20), ("de", "c", 400)]) for i in range(n)]
    rows += [(9000, None, None, None, None), (9001, "", "en", "a", 0)]
    docs = spark.createDataFrame(rows, DOCS)
    one = {level: queries.F.lit(1.0) for level in mixing.LEVELS}
    chosen = mixing.mix_sources(docs, queries.F.lit("all"), one, fraction=0.5)
    tokens = {r.source: r.t for r in chosen.groupBy("source").agg(queries.F.sum("n_tokens").alias("t")).collect()}
    assert tokens["b"] == 200
    assert abs(tokens["c"] - 2050) <= 10 and abs(tokens["a"] - 1850) <= 10
    again = mixing.mix_sources(docs, queries.F.lit("all"), one, fraction=2.0, epochs=2)
    assert again.where("epoch = 2 and n_tokens > 0").count() == 820
    assert mixing.mix_sources(docs.limit(0), queries.F.lit("all"), one, fraction=0.5).count() == 0


def test_main_text_of_awkward_pages(spark):
    # Made-up pages.
    cases = {
        None: "",
        "": "",
        "<nav><a href=/>Home</a></nav><script>x<b>": "",
        "<html><div id=menu><a href=x>Home</a></div><div class='post-content'><h2>Fish &amp; chips</h2><p>Fried \n fish, "
        "with chips.<p>Eat <b>warm</b>.<div class=comments><p>Loved it, thank you all.</div></div><footer>&copy; us</footer>":
        "Fish & chips Fried fish, with chips. Eat warm.",
        "<div class='content has-sidebar'><p>The harbour opens at nine today.</p></div>": "The harbour opens at nine today.",
        "<form id=page><input><p>The harbour opens at nine today, as it did all summer.</p></form>":
        "The harbour opens at nine today, as it did all summer.",
        "<div class=widget><article><p>The harbour opens at nine today.</p></article></div>": "The harbour opens at nine today.",
        "<main><p>The harbour opens at nine today, as it did all summer.</p><form><p>Get our letter every day.</p></form></main>":
        "The harbour opens at nine today, as it did all summer.",
        "<p>Harbour opening times 2024</p>": "Harbour opening times 2024",
        "<p title='a > b'>Yes</p><a href=\"x>No</a><p>Still here</p>": "Yes Still here",
        "<nav><a href=/>Home</a><article><h1>Fish</h1><p>An unclosed menu goes round this article.</p></article>":
        "Fish An unclosed menu goes round this article.",
    }
    rows = [(i, "u", page, "x") for i, page in enumerate(cases)]
    table = spark.createDataFrame([*rows, rows[5]], "page_id long, url string, html string, text string")
    got = pages.extract_text(table).collect()
    texts = [*cases.values()]
    texts.insert(5, texts[5])
    assert [(r.text, r.n_chars) for r in sorted(got)] == [(text, len(text)) for text in texts]
    assert pages.extract_text(table.limit(0)).count() == 0


@pytest.mark.parametrize(
    "around",
    [
        "<article class='post hentry category-social tag-cookies'>{}</article>",
        "<article>{}</article><div class=commentList><p>Loved it, thank you all.</p></div>",
        "<article>{}</article><div><h3>2 Comments</h3><p>Loved it, thank you all so very much.</p><p>Me too!</p></div>",
        "<div>We use cookies to improve your experience. <button>Accept</button></div><div>{}</div>",
        "<div>{}</div><div hidden><p>Nobody sees this sentence.</p></div><p style='display: none'>Nor this one.</p>",
        "<div id=comments><article><p>Loved it, thank you all.</p></article></div><div class=post>{}</div>",
        "<div class=related><article><a href=x>Ten fish to try</a></article></div><main>{}</main><p>&copy; 2024 Harbour</p>",
    ],
)
def test_main_text_without_telling_names(around):
    # Made-up pages around one paragraph.
    text = "The harbour opens at nine today, as it did all summer."
    assert pages.main_text(around.format(f"<p>{text}</p>")) == text


def test_minimum_cut_equals_trying_all_labels():
    pick = random.Random(12)
    for _ in range(150):
        n = pick.randint(1, 8)
        weights = [pick.uniform(-3, 3) for _ in range(n)]
        edges = [(*pick.sample(range(n), 2), pick.uniform(0, 2)) for _ in range(pick.randint(0, 12)) if n > 1]

        def cost(labels: list[bool], weights=weights, edges=edges) -> float:
            against = sum(abs(w) for w, kept in zip(weights, labels, strict=True) if (w > 0) != kept)
            return against + sum(c for a, b, c in edges if labels[a] != labels[b])

        least = min(cost([bool(bits >> i & 1) for i in range(n)]) for bits in range(1 << n))
        assert abs(cost(pages.minimum_cut(weights, edges)) - least) < 1e-6


@pytest.mark.parametrize("broken", ['<a "', "<a x='", "<! ", "<script ", "</script ", "<svg ", "<div>", "</b>", "= "])
def test_broken_pages_are_read_once(broken):
    # A tag that is never closed, over and over: reading on from each of them would take hours.
    start = time.process_time()
    pages.main_text("<p>Text</p>" + broken * ((1 << 20) // len(broken)))
    assert time.process_time() - start < 10


@pytest.mark.parametrize(
    ("roles", "expected"),
    [
        ("ua", [("user", "0"), ("assistant", "1")]),
        ("uua", [("user", "0\n\n1"), ("assistant", "2")]),
        ("su", [("system", "0"), ("user", "1"), ("assistant", "")]),
        ("u?ua", [("user", "0"), ("assistant", "1"), ("user", "2"), ("assistant", "3")]),
    ],
)
def test_chat_repairs(spark, roles, expected):
    names = {"u": "user", "a": "assistant", "s": "system", "?": None}
    # Made-up turns, numbered so far apart that each is repaired in a stretch of its own.
    for gap in (1, chats.STRETCH_TURNS):
        rows = [(7, i * gap, names[r], str(i), 0) for i, r in enumerate(roles)]
        turns = spark.createDataFrame([*rows, rows[0], (None, 0, "user", "x", 0)], "conv_id long, turn long, role string, text string, part int")
        got = sorted(chats.repair_chats(turns).collect(), key=lambda r: r.part)
        assert "".join(r.rendered for r in got) == "".join(f"<|{role}|>\n{text}<|end|>\n" for role, text in expected)


def test_toxicity_on_held_out_texts():
    # Made-up texts in which one invented stem marks toxicity.
    pick, texts, labels = random.Random(8), [], []
    for i in range(900):
        words = _words(i, 30)
        labels.append(i % 3 == 0)
        if labels[-1]:
            words[pick.randrange(30)] = "zorgu" + "".join(pick.choices("aeiou", k=3))
        texts.append(" ".join(words))
    model = toxicity.train(texts[:600], labels[:600], ["xx"] * 600)
    found = toxicity.Scorer(model).score([*texts[600:], None, ""]) >= toxicity.THRESHOLD
    assert sum(a == b for a, b in zip(found, labels[600:], strict=False)) >= 290
    assert not found[-2:].any()


def test_new_words_do_not_copy_the_answers_to_known_ones():
    scorer = toxicity.Scorer(toxicity._new_model())
    scorer.raw(["one two"])
    answers, word = scorer.answers, "abcdefghijklmnopqrst"
    scorer.raw([" ".join(a + b + c + d for a in word for b in word for c in word for d in "xy")])
    assert len(scorer.known) > 10_000 and scorer.answers is answers


@pytest.mark.parametrize("task_texts", [2000, 40])
def test_toxicity_learns_from_every_labelled_text(spark, monkeypatch, task_texts):
    # Made-up texts in which one invented stem marks toxicity; it comes after 20,000 other characters.
    monkeypatch.setattr(toxicity, "TASK_TEXTS", task_texts)
    filler, pick = f"{'otherwiseunremarkable' * 8} " * 150, random.Random(8)
    rows = []
    for i in range(600):
        stem = "zorgu" if i % 3 == 0 else "mintar"
        rows.append((i, f"{filler} {stem}{''.join(pick.choices('aeiou', k=3))}", "xx", int(i % 3 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    assert min(len(row[1]) for row in rows) > 20_000
    model = toxicity.fit(docs.drop("toxic"), docs.select("doc_id", "toxic"), F.col("doc_id") < 400)
    scored = toxicity.score_texts(docs.where("doc_id >= 400"), model).collect()
    assert sum((row.score >= toxicity.THRESHOLD) == bool(row.toxic) for row in scored) >= 195
