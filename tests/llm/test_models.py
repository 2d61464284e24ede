"""Toxicity, importance resampling and language identification by accuracy on rows the models haven't seen."""

from __future__ import annotations

import html
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import documents, odd_rows, prose
from tollgate.llm import importance, language_id, toxicity

RUDE = ["zonk", "grubble", "fnord"]  # invented stand-ins for insults


def labelled_prose(count):
    rng = random.Random(11)
    common = [prose(rng, 1) for _ in range(300)]
    rows = []
    for i in range(count):
        words = rng.choices(common, k=rng.randint(20, 120))
        if i % 5 == 0:
            for at in rng.sample(range(len(words)), 3):
                words[at] = rng.choice(RUDE)
        rows.append((1000 + i, " ".join(words), "s", int(i % 5 == 0)))
    return rows


def test_toxicity_of_unseen_documents(spark):
    rows = labelled_prose(900)
    docs = documents(spark, [r[:3] for r in rows] + odd_rows(random.Random(2)))
    labels = spark.createDataFrame([(r[0], r[3]) for r in rows if r[0] % 3], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    found = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).collect()}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in found.values())
    unseen = [r for r in rows if not r[0] % 3]
    right = sum(found[r[0]].predicted == r[3] for r in unseen)
    assert right / len(unseen) > 0.97
    assert found[1].predicted == found[2].predicted == found[3].predicted == 0


def test_toxicity_without_labels_or_rows(spark):
    docs = documents(spark, [(1, "some words", "s")])
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.train(docs, none) is None
    assert [r.score for r in toxicity.score_toxicity(docs, None).collect()] == [0.0]
    assert toxicity.score_toxicity(docs.limit(0), None).count() == 0


def test_resampling_prefers_text_like_the_target(spark):
    rng = random.Random(6)
    common = [prose(rng, 1) for _ in range(200)]
    rows = []
    for i in range(600):
        words = rng.choices(common, k=60)
        rows.append((1000 + i, " ".join(w + ("!!" if i % 4 == 0 else "") for w in words), "s"))
    docs = documents(spark, rows)
    labels = spark.createDataFrame([(r[0], int(r[0] % 4 != 0)) for r in rows[:300]], "doc_id long, good int")
    drawn = {r.doc_id for r in importance.resample(docs, labels).collect()}
    assert len(drawn) == 450 and sum(i % 4 != 0 for i in drawn) > 440
    assert drawn == {r.doc_id for r in importance.resample(docs, labels).collect()}
    half = importance.resample(documents(spark, odd_rows(rng)), labels, share=0.5).count()
    assert 13 <= half <= 15
    assert importance.resample(docs.limit(0), labels.limit(0)).count() == 0


def test_languages_of_pages(spark):
    rng = random.Random(8)
    letters = {"xx": "abcdefgh", "yy": "klmnopqr"}
    docs = spark.createDataFrame([(i, prose(rng, 50, letters[lang]), lang) for i in range(40) for lang in letters]
                                 + [(99, None, "xx"), (98, "text", None)], "doc_id long, text string, lang string")
    pages = []
    for i in range(60):
        lang = ("xx", "yy")[i % 2]
        declared = lang if i % 5 else "yy"
        text = "" if i >= 50 else prose(rng, 40, letters[lang])
        pages.append((i, f"http://www.{lang}{i % 3}.example/{i}",
                      f"<html lang='{declared}'><script>klmnopqr</script><nav>abc</nav><p>{text}</p></html>"))
    pages += [(100, None, None), (101, "no address", "")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r.page_id: r for r in language_id.identify_languages(table, docs).collect()}
    assert len(found) == 62 and found[100].language in letters
    assert all(found[i].language == ("xx", "yy")[i % 2] for i in range(60))  # also those without text, by their host
    assert all(found[i].text_language is None for i in range(50, 60))
    assert language_id.identify_languages(table, docs.limit(0)).where(F.col("language").isNull()).count() == 62
    assert language_id.identify_languages(table.limit(0), docs).count() == 0


def test_clear_text_prevails_over_a_large_host_in_another_language(spark):
    texts = {"en": "the weather was fine and they went with their friends to the house",
             "fr": "nous avons mangé une pomme dans le jardin avec les enfants aujourd'hui"}
    docs = spark.createDataFrame([(text, lang) for lang, text in texts.items()], "text string, lang string")
    rows = [(i, f"http://{host}/{i}", f'<html lang="{lang}"><p>{texts[lang]}</p>')
            for i, (host, lang) in enumerate([("big.com", "en"), ("site.fr", "fr")] * 5000)]
    rows.append((-1, "http://big.com/fr", f'<html lang="en"><p>{texts["fr"]}</p>'))
    found = language_id.identify_languages(spark.createDataFrame(rows, "page_id long, url string, html string"), docs)
    assert found.where("page_id = -1").first().language == "fr"
    assert found.where("page_id >= 0").groupBy("language").count().orderBy("language").collect() == [("en", 5000), ("fr", 5000)]


def test_visible_text_of_made_up_markup():
    """Against the same rules as one regular expression, which is slow where tags are never closed."""
    hidden = re.compile(r"<!--.*?-->|<(script|style|nav)\b.*?</\1\s*>|<[^>]*>", re.S | re.I)
    rng = random.Random(9)
    pieces = ["<nav>", "</nav >", "<NAV x>", "</Nav>", "<script", "</script>", "<style>", "</style>", "<!--", "-->", "<", ">", "a", "b ",
              "<p>", "<navy>", "&lt;", "<!-->", "\n", "-", "</nav", "<b <i>"]
    for _ in range(20_000):
        page = "".join(rng.choices(pieces, k=rng.randint(0, 12)))
        assert language_id.page_text(page) == html.unescape(hidden.sub(" ", page)), page


@pytest.mark.parametrize("tag", ["<nav>", "<!--", "<", "<script", "<html lang", "</nav"])
def test_a_megabyte_of_unclosed_tags_is_read_in_a_moment(tag):
    page = tag * (1_000_000 // len(tag))
    started = time.process_time()
    language_id.trigrams(language_id.page_text(page))
    assert time.process_time() - started < 2   # a search from every tag would take many minutes


def test_hostile_and_repeated_pages_are_judged_whole(spark):
    docs = spark.createDataFrame([("the cat and the dog " * 9, "en"), ("le chat et la souris " * 9, "fr")], "text string, lang string")
    pages = [(1, None, "<html <html lang " * 60_000 + ">the dog and the cat"), (2, "http://a.fr/", None), (2, "http://a.fr/", None),
             (3, "http://b.fr/", "<p>et la souris et le chat</p>"), (3, "http://b.fr/", "<p>et la souris et le chat</p>")]
    found = language_id.identify_languages(spark.createDataFrame(pages, "page_id long, url string, html string"), docs).collect()
    assert sorted((r.page_id, r.language) for r in found) == [(1, "en"), (2, "fr"), (2, "fr"), (3, "fr"), (3, "fr")]
