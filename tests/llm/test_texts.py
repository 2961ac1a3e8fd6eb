"""Classifiers, language model, decontamination, page text and tokens on made-up texts."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from matricula.llm import bpe, decontamination, language_model, pages, quality, toxicity
from matricula.llm.samples import labelled_texts


def sentence(r, n=40):
    return " ".join("".join(r.choice(["ka", "lo", "mi", "ter", "su"]) for _ in range(r.randint(1, 4))) for _ in range(n))


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")


ODD = [None, "", " \n", "x", "\U0001f600 é \x00", "long " * 30000]


def test_quality_on_texts_left_out(spark):
    r = random.Random(1)
    good = [sentence(r) for _ in range(200)]
    bad = [" ".join(f"{w}%%%" for w in sentence(r).split()) for _ in range(200)]
    model = quality.fit_quality(pa.array(good[:150] + bad[:150]), [1] * 150 + [0] * 150)
    scores = [s.score for s in quality.score_quality(docs(spark, good[150:] + bad[150:] + ODD), model).orderBy("doc_id").collect()]
    assert np.mean([s > 0.5 for s in scores[:50]] + [s < 0.5 for s in scores[50:100]]) > 0.95
    assert len(scores) == 100 + len(ODD) and all(0 <= s <= 1 for s in scores)
    kept = quality.keep_good(docs(spark, good[150:] + bad[150:]), model)
    assert kept.columns == ["doc_id", "text", "score"] and 45 <= kept.count() <= 55


def test_toxicity_of_unseen_spellings(spark):
    r = random.Random(2)
    clean = [sentence(r, 80) for _ in range(240)]

    def insult(text, words):  # the insults are made up
        w = text.split()
        w[r.randrange(len(w))] = r.choice(words)
        return " ".join(w)

    toxic = [insult(sentence(r, 80), ["grumbold", "grumboldy", "zwackhead", "zwackheads"]) for _ in range(200)]
    unseen = [insult(sentence(r, 80), ["grumboldish", "grumbolds!", "zwackheaded"]) for _ in range(40)]
    model = toxicity.fit_toxicity(pa.array(clean[:200] + toxic), [0] * 200 + [1] * 200)
    scores = [s.score for s in toxicity.score_toxicity(docs(spark, clean[200:] + unseen + ODD), model).orderBy("doc_id").collect()]
    assert np.mean([s < 0.5 for s in scores[:40]] + [s >= 0.5 for s in scores[40:80]]) > 0.9
    assert scores[80:83] == [0, 0, 0] and all(0 <= s <= 1 for s in scores)


def test_labelled_sample_is_bounded(spark):
    labels = spark.createDataFrame([(i, i % 2 if i else None) for i in range(40)] + [(None, 1)], "doc_id long, quality int")
    texts, y = labelled_texts(docs(spark, ["ab"] * 20 + ["much longer"] * 10 + [None] * 10), labels, "quality", 30, 5)
    assert texts.to_pylist() == ["ab"] * 19 and y == [i % 2 for i in range(1, 20)]
    assert len(labelled_texts(docs(spark, ["ab"] * 40), labels, "quality", 4, 5)[1]) == 8


def test_language_model_is_a_distribution_that_beats_single_words(spark):
    r = random.Random(3)
    texts = [" ".join(r.choice("aeiou") + str(k) if i % 2 else r.choice("xyz") + str(k) for i, k in enumerate(r.choices(range(5), k=30)))
             for _ in range(60)]
    scored = language_model.score_texts(docs(spark, texts + ODD), docs(spark, texts[:40] + [None])).orderBy("doc_id").collect()
    new = scored[40:60]
    assert sum(s.score for s in new) > sum(s.base_score for s in new)
    assert scored[60].n_tokens == scored[61].n_tokens == 1 and scored[60].n_known == 1 and scored[60].train_tokens == 40 * 31 + 1
    assert all(s.score < 0 for s in scored)
    # The chances of every known word and of one unknown word of each class, after the border, add up to 1.
    model, known = language_model.fit_classes(docs(spark, texts[:40]))
    number, of = np.array([(w.n, w.kind) for w in known.collect()]).T
    step = 10 ** model.steps[language_model.CLASSES - 1]
    inner = range(language_model.CLASSES - 1)
    total = (step[of] * (number + 0.5) / 10 ** model.sizes[of]).sum() + sum(step[c] * 0.5 / 10 ** model.sizes[c] for c in inner)
    assert abs(total + step[-1] - 1) < 1e-9
    assert language_model.score_texts(docs(spark, ["a b"]), docs(spark, ["a"]).limit(0)).head().train_tokens == 0


def test_rare_words_join_the_class_of_words_used_alike(monkeypatch):
    monkeypatch.setattr(language_model, "CLASSES", 3)

    def keys(text):
        data = np.frombuffer(text.encode(), np.uint8)
        return language_model._keys(language_model.split_words(data, np.array([0, len(data)]), fold_case=True))

    # Class 0 has things, class 1 has acts, class 2 is the border; every unknown ending starts in class 0.
    own, kinds = keys("thing1 act1 thing2 act2"), np.array([0, 1, 0, 1])
    order = np.argsort(own)
    own, kinds, endings = own[order], kinds[order], np.zeros(language_model.ENDINGS, np.int64)
    steps = language_model._log_steps(np.array([[1, 90, 9], [90, 1, 9], [9, 9, 0]]))
    text = pa.record_batch({"text": ["thing1 rareish thing2 rareish thing1", "act1 oddish act2", None]})
    found = {}
    for batch in language_model._contexts([text], own, kinds, endings):
        for row in batch.to_pylist():
            found.setdefault(row["word"], []).append({"context": row["context"], "n": row["n"]})
    lists = pa.record_batch({"word": list(found), "contexts": list(found.values())})
    rows = [r for b in language_model._likeliest([lists], own, kinds, steps, np.log10([100, 100, 18])) for r in b.to_pylist()]
    got = {r["word"]: (r["n"], r["kind"]) for r in rows}
    want = {"thing1": (2, 0), "thing2": (1, 0), "act1": (1, 1), "act2": (1, 1), "rareish": (2, 1), "oddish": (1, 0)}
    assert got == {int(keys(w).view(np.int64)[0]): v for w, v in want.items()}


def test_scores_do_not_depend_on_how_many_words_are_broadcast(spark, monkeypatch):
    r = random.Random(6)
    texts = [sentence(r) for _ in range(30)] + ODD
    want = language_model.score_texts(docs(spark, texts), docs(spark, texts[:20])).orderBy("doc_id").collect()
    steps = language_model.fit_classes(docs(spark, texts[:20]))[0].steps
    monkeypatch.setattr(language_model, "FREQUENT", 5)
    monkeypatch.setattr(language_model, "_log_steps", lambda table: steps)
    got = language_model.score_texts(docs(spark, texts), docs(spark, texts[:20])).orderBy("doc_id").collect()
    for a, b in zip(want, got, strict=True):
        assert a[:4] == b[:4] and abs(a.base_score - b.base_score) < 1e-6 * abs(a.base_score)


def test_benchmark_items_with_changed_slots(spark):
    item = "Yesterday Anna bought 12 apples and 5 pears, then Anna gave 12 apples to her neighbour Marco for 3 euros."
    texts = [
        f"Intro words here. {item.lower().replace(',', '')} More words follow",
        "x y z " + item.replace("12", "47").replace("Anna", "Julia").replace("Marco", "Peter").replace("5", "8"),
        item.replace("gave 12", "gave 99").replace("then Anna", "then Olga").replace("for 3", "for 12").replace("and 5", "and 99"),
        "Yesterday he bought apples and pears and gave some to his neighbour", "1 2 3 4 5 6 7 8 9 10", *ODD]
    bench = spark.createDataFrame([(7, item), (7, item), (8, "tiny item"), (9, ""), (10, None), (None, item)], "item_id long, text string")
    found = decontamination.benchmark_matches(docs(spark, [*texts, "a tiny item!"]), bench)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(0, 7), (1, 7), (len(texts), 8)]
    assert decontamination.benchmark_matches(docs(spark, texts), bench.limit(0)).count() == 0


def test_benchmark_items_that_occur_several_times(spark):
    item = "A farmer sold 12 baskets of ripe plums at the old market and kept the rest for winter."
    rows = "Anna has 5 red apples. Then Olga has 6 red apples. Then Marco has 7 red apples. Then Peter has 8 red apples."
    long = " ".join(f"part{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(40))
    again = [item.replace("12", n) for n in ("30", "41", "52")]
    filler = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(200))
    texts = [
        f"{item} {filler} {again[0]}", " ".join([item, *again]), f"{item} {filler} the farmer sold 77 baskets of ripe plums at the old barn",
        f"Intro. {rows}", f"{long[:len(long) // 2]} {filler} {long[len(long) // 2:]}", filler]
    bench = spark.createDataFrame([(1, item), (2, rows), (3, long)], "item_id long, text string")
    found = decontamination.benchmark_matches(docs(spark, texts), bench).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 1), (1, 1), (2, 1), (3, 2), (4, 3)]


def test_benchmark_items_made_of_numbers(spark):
    figures, mixed = "3 9 27 81 243 729 2187 6561 19683 59049", "Add 5 kg 7 kg 9 kg 4 kg 8 kg, then tell how heavy the whole load on the cart is."
    texts = ["We know that 12 + 35 = 47 holds.", f"Powers: {figures}.", "12 + 36 = 48 and 4 10 28 82 244 730 2188 6562 19684 59050",
             f"Task: {mixed}", mixed.replace("5", "6").replace("7", "3").replace("9", "2").replace("4", "1")]
    bench = spark.createDataFrame([(1, "12 + 35 = 47"), (2, figures), (3, mixed)], "item_id long, text string")
    found = decontamination.benchmark_matches(docs(spark, texts), bench).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 1), (1, 2), (3, 3), (4, 3)]


def test_main_text(spark):
    html = """<html><head><title>No</title><script>var a="<p>no</p>";</script></head><body><header>Site name</header>
      <nav><ul><li><a href=1>Home</a><li><a href=2>News</a></ul></nav><div class="cookie-notice">We use cookies, lots of them.</div>
      <article><header><h1>A title &amp; more</h1></header><p>First  paragraph with <b>bold</b>&nbsp;text that is long enough.<p>Of.</p>
      <p>A second paragraph that is long enough to count as dense text, too.</p><section id="comments"><p>Great article, I liked
      reading all of it very much indeed!</p></section></article><aside>See also</aside><form>Name <input></form><footer>(c)</footer>"""
    made = spark.createDataFrame([(1, "u", html), (2, None, None), (None, "v", ""), (3, "w", "<nav>x</nav>"), (4, "z", "<p")],
                                 "page_id long, url string, html string")
    found = {r.page_id: r for r in pages.extract_main_text(made).collect()}
    assert found[1].text == ("A title & more First paragraph with bold text that is long enough. Of. A second paragraph that is "
                             "long enough to count as dense text, too.")
    assert found[1].n_chars == len(found[1].text) and found[2].text == found[None].text == found[3].text == ""


def test_main_text_in_separate_containers():
    long = "A long paragraph of the body, with enough words to outweigh all the other parts of this page by far. " * 8
    html = f"""<body><div><a href=1>Home</a> <a href=2>News</a> <a href=3>Contact and imprint</a></div><div><div><h1>Title</h1></div>
      <div>A short lead.</div><div><p>{long}<p>{long}</div><div><a href=4>More news of today</a></div><section><h2>Then</h2><p>Short section.
      </section><table><tr><td>Height<td>12 m</table><div>The end.</div></div></body>"""
    body = " ".join([long.strip()] * 2)
    assert pages.main_text(html) == f"Title A short lead. {body} Then Short section. Height 12 m The end."


@pytest.mark.parametrize(("html", "text"), [
    ("<html><head><title>No</title><body><p>Text of a page whose head has no end.</p></body>", "Text of a page whose head has no end."),
    ("<title>No</title><p>Text of a page without a head.</p>", "Text of a page without a head."),
    ("<body><form action=x><header>Site</header><div><p>A page that lies in one form.</p><p>As a whole.</p></div></form></body>",
     "A page that lies in one form. As a whole."),
    ("<body><form><nav>Menu</nav>Name <input><article><p>An article in a form.</p></article></form></body>", "An article in a form."),
    ("<body><div class='no-sidebar content'><p>Text in a part without a sidebar.</p></div><div class='left-sidebar'>See also</div></body>",
     "Text in a part without a sidebar."),
    ("<article><h2 id='search-algorithms'>Search</h2><p class='share-price'>The price fell by two.</p><p class='advert'>Buy!</p></article>",
     "Search The price fell by two."),
    ("<article><ul><li><a href=1>First link</a><li><a href=2>Second link</a></ul></article>", "First link Second link"),
    (f"<article><p>{'A long first article. ' * 99}</article><article><p>A short one.</article>", "A long first article. " * 99 + "A short one."),
    (f"<main><p>{'word ' * 200000}</p></main>", ("word " * 200000).strip()),
])
def test_main_text_of_unusual_pages(html, text):
    assert pages.main_text(html) == text


def test_tokens_equal_the_public_library(spark):
    definition = bpe.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ours, theirs = bpe.ByteBpe(definition), Tokenizer.from_str(definition)
    r = random.Random(4)
    texts = ["".join(r.choices(" \n\t　a1é'st.<|\x1f漢\U0001f600", k=r.randint(1, 40))) for _ in range(2000)]
    texts += ["<|endoftext|>I'll <|endoftext|>", "a  b\t \tc", *(t or "" for t in ODD)]
    for text in texts:
        ids = ours.encode(text)
        assert list(ids) == theirs.encode(text, add_special_tokens=False).ids and ours.decode(ids) == text
    both = bpe.decode_documents(bpe.encode_documents(docs(spark, ODD), definition), definition).orderBy("doc_id").collect()
    assert [b.decoded for b in both] == [t or "" for t in ODD] and both[0].score == "x"
    assert bpe.encoding_digests(docs(spark, ODD), definition).count() == len(ODD)
