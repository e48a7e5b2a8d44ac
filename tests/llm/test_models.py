"""Models, extraction, packing, surrogates and licences, on small rows made up for these tests."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from verdant.llm.language import fit_language_model
from verdant.llm.licenses import TEMPLATES, scan_licenses
from verdant.llm.packing import best_lengths, pack
from verdant.llm.page_text import ContentWeights, extract_main_text
from verdant.llm.surrogates import find_clashes, replace_personal_data
from verdant.llm.toxicity import fit_examples


def test_languages_of_unseen_texts(spark):
    seen = [("the house and the garden with three trees", "en"), ("a thing that they have never seen there", "en")]
    seen += [("das haus und der garten mit drei bäumen", "de"), ("ich habe es noch nie dort gesehen", "de"), (None, "de"), ("x", None)]
    model = fit_language_model(spark.createDataFrame(seen, "text string, lang string"), F.col("lang"))
    new = [(1, "they have three things in the garden"), (2, "der garten und das haus"), (3, None), (4, ""), (5, "12 !?"), (6, "the " * 50_000)]
    found = {r.doc_id: r for r in model.predict(spark.createDataFrame(new, "doc_id long, text string")).collect()}
    assert [found[k].lang_pred for k in range(1, 7)] == ["en", "de", "und", "und", "und", "en"]
    assert all(0 <= r.score <= 1 for r in found.values())


def test_long_texts_are_judged_as_surely_as_short_ones(spark):
    pick = np.random.default_rng(3)
    letters = {"en": list("abcdefghijklmnop"), "de": list("fghijklmnopqrstuvwxyzäöü")}

    def text(lang, n):
        return " ".join("".join(word) for word in pick.choice(letters[lang], (n, 6)))

    seen = [(text(lang, 40), lang) for lang in letters for _ in range(60)]
    model = fit_language_model(spark.createDataFrame(seen, "text string, lang string"), F.col("lang"))
    new = [(k, text(lang, n)) for k, (lang, n) in enumerate((lang, n) for n in (1_000, 100_000) for lang in letters)]
    found = {r.doc_id: r for r in model.predict(spark.createDataFrame(new, "doc_id long, text string")).collect()}
    assert [found[k].lang_pred for k in range(4)] == ["en", "de"] * 2
    assert all(abs(found[k].score - found[k + 2].score) < 0.05 for k in (0, 1))


def test_toxicity_of_unseen_texts(spark):
    seen = [(f"word{k} you awful fool {k}", 1) for k in range(40)] + [(f"word{k} a nice day {k}", 0) for k in range(80)] + [("awful", None), (None, 1)]
    seen = [(100 + k, *row) for k, row in enumerate(seen)]
    index = fit_examples(spark.createDataFrame(seen, "doc_id long, text string, toxic int"), F.col("toxic"))
    new = [(1, "such an awful fool"), (2, "such a nice day"), (3, None), (4, "")]
    found = {r.doc_id: r for r in index.predict(spark.createDataFrame(new, "doc_id long, text string")).collect()}
    assert found[1].score > 0.5 > max(found[k].score for k in (2, 3, 4))
    assert found[1].evidence and set(found[1].evidence) <= set(range(100, 140)) and not found[3].evidence
    # Skipping blocks changes nothing: the nearest examples are those of a full comparison.
    term, weight = np.arange(len(index.vocabulary))[:2], np.array([0.8, 0.6])
    full = index.cosines(term, weight, np.arange(index.largest.shape[1]))
    assert np.allclose(index.nearest(term, weight)[1], np.sort(full)[::-1][:15])


def test_main_text_of_pages(spark):
    html = (
        "<html><head><title>No</title><script>if (a < b) x('</p>')</script></head><body><nav><a href=x>Home</a> <a href=y>News</a></nav>"
        "<div class='cookie-notice'>We use cookies</div>{0}<h1>A  headline &amp; more</h1><p>First<br>line with <b>bold</b> words.<p>Second &lt;one&gt;.</p>"
        "<div class='ad banner'>Buy this now, buy it today</div><p>The third and last one of them.</p>{1}"
        "<aside>Read this too</aside><div id='comments'><p>I do not agree at all with this</p></div><footer>&copy; us</footer></body></html>"
    )
    pages = [(1, "u", html.format("<article>", "</article>")), (2, "u", html.format("<div>", "</div>")), (3, None, None), (4, "u", ""), (5, "u", "<p>"), (6, "u", "plain words")]
    found = {r.page_id: r for r in extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    text = "A headline & more\nFirst line with bold words.\nSecond <one>.\nThe third and last one of them."
    assert [found[k].text for k in range(1, 7)] == [text, text, "", "", "", "plain words"]
    assert found[1].n_chars == len(text)


@pytest.mark.parametrize(
    "layout",
    [
        '<div class="layout has-sidebar"><p>{}</p></div>',
        '<div class="with-sidebar"><main><p>{}</p></main><div class="sidebar">Other posts</div></div>',
        '<div class="sidebar-layout"><main><p>{}</p></main></div>',
        '<article class="post related-posts-enabled"><p>{}</p></article>',
        "<nav><a href=x>Home</a><article><p>{}</p></article>",
        "<nav><a href=x>Home</a><p>{}</p>",
        "<form action=x><main><p>{}</p></main></form>",
        "<article><p>{}</p></article><div id=comments><article class=comment><p>I do not agree</p></article></div>",
        '<article><p>{}</p></article><div class="related-posts"><p>Read this too</p></div>',
    ],
)
def test_articles_survive_their_layout(layout):
    weights = ContentWeights({"text": 1.0, "nav": -2.0, "sidebar": -2.0, "comments": -2.0, "related": -2.0}, {})
    article = " ".join(f"word{k}" for k in range(60))
    assert weights.extract(f"<body>{layout.format(article)}</body>") == article


def test_boilerplate_inside_an_article_costs_nothing():
    weights = ContentWeights({"text": 1.0, "ad": -2.0, "aside": -2.0}, {"aside": 2.0, "a": 2.0})
    advert = "<div class='ad'>" + "buy " * 40 + "</div><aside>" + "<a href=x>more</a>" * 30 + "</aside>"
    html = f"<article><p>A short opening.</p>{advert}<p>{'word ' * 20}</p>{advert}<p>The end.</p></article>"
    assert weights.extract(html) == "A short opening.\n" + " ".join(["word"] * 20) + "\nThe end."


def test_packing_fills_batches_without_loss(spark):
    docs = spark.createDataFrame([(k, "a " * (k % 37)) for k in range(500)] + [(500, None), (501, "b " * 3000), (1, "a")], "doc_id long, text string")
    found = pack(docs, buckets=4, tokens_per_batch=200).collect()
    assert sorted(r.doc_id for r in found) == sorted([*range(502), 1])
    batches = {}
    for r in found:
        assert r.n_tokens <= r.bucket_length
        batches.setdefault((r.bucket_length, r.batch), []).append(r.place)
    assert all(sorted(places) == list(range(len(places))) and (len(places) == 1 or len(places) * length <= 200) for (length, _), places in batches.items())
    assert len({length for length, _ in batches}) <= 4
    assert pack(docs.limit(0)).count() == 0


def test_bucket_lengths_are_the_best():
    from itertools import combinations

    lengths, counts = np.array([1, 3, 4, 9, 20, 21]), np.array([50, 4, 9, 30, 2, 7])

    def cost(ends):
        return sum(c * min(e for e in ends if e >= n) for n, c in zip(lengths, counts, strict=True))

    assert cost(best_lengths(lengths, counts, 3)) == min(cost((*ends, 21)) for ends in combinations(lengths[:-1].tolist(), 2))


def test_empty_tables_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "Mr. Smith has an MIT License")], "doc_id long, text string")
    extra = docs.withColumns({c: F.lit(1) for c in ("row", "parts", "label", "lang", "score", "n", "n_tokens", "segment", "place")})
    labelled = spark.createDataFrame([("some text here", "en", 1), ("ein text hier", "de", 0)], "text string, lang string, toxic int")
    operators = [
        lambda d: replace_personal_data(d, "key"), scan_licenses, pack,
        fit_language_model(labelled, F.col("lang")).predict, fit_examples(labelled, F.col("toxic")).predict,
    ]
    for operator in operators:
        assert operator(docs.limit(0)).count() == 0 and operator(extra).count() == 1
    pages = spark.createDataFrame([(1, "u", "<p>word")], "page_id long, url string, html string")
    assert extract_main_text(pages.limit(0)).count() == 0 and extract_main_text(pages.withColumn("text", F.lit(2))).count() == 1


def test_surrogates_keep_format_and_identity(spark):
    # Personal data below is made up for this test.
    texts = [
        "Call +1 (212) 555-0123 or mail jo.doe@mail.example.com.", "Again: +1 212 555 0123, JO.DOE@mail.example.com", "Card 4111 1111 1111 1111, host 10.20.30.40, password=hunter2x",
        "Mrs. Smith met Mr. John Smith.", "Version 1.2, year 2024 \x01\x02\x03", None, "", "commit 8df8733590872249b650",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("parts", F.lit(1))
    found = {r.doc_id: r for r in replace_personal_data(docs, "key").collect()}
    assert [found[k].n_replaced for k in range(8)] == [2, 2, 3, 3, 0, 0, 0, 0]
    assert [found[k].text for k in (4, 5, 6, 7)] == texts[4:]
    phone = re.fullmatch(r"Call \+1 (\(\d{3}\) \d{3}-\d{4}) or mail (\w+\.\w+@\w+\.\w+\.com)\.", found[0].text)
    assert phone and found[0].text != texts[0]
    assert re.sub(r"\D", "", phone[1]) in re.sub(r"\D", "", found[1].text) and phone[2] in found[1].text
    assert re.fullmatch(r"Card \d{4} \d{4} \d{4} \d{4}, host (\d+\.){3}\d+, password=[a-z]{6}\d[a-z]", found[2].text)
    assert re.fullmatch(r"Mrs\. [A-Z][a-z]+na met Mr\. [A-Z][a-z]+n [A-Z][a-z]+\.", found[3].text)


def test_secrets_are_replaced_to_their_end(spark):
    # The credentials below are made up for this test.
    secrets = ["04dbebab91ab85687d33eeaaf9ac699e1188f962", "9233A8ECF7C5B09FE5949719B6B82BC439E9329B", "eyJhb." * 900 + "end", "two words, 123-45-6789 and more", "my123-45-6789tail", "x7"]
    forms = ['a token = "{}" b', '!! TOKEN = "{}"!!', "Api_Key: {} b", "{{'password': '{}'}}", "secret={}&b=1", 'Passwd:"{}"']
    texts = [form.format(secret) for form, secret in zip(forms, secrets, strict=True)]
    found = {r.doc_id: r for r in replace_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key").collect()}
    for k, (form, secret) in enumerate(zip(forms, secrets, strict=True)):
        before, after = form.format("\n").split("\n")
        made = found[k].text[len(before) : len(found[k].text) - len(after)]
        assert found[k].n_replaced == 1 and found[k].text == before + made + after
        assert made != secret and not any(part in made for part in re.findall(r"\w{4,}", secret))


def test_names_are_replaced_wherever_they_stand(spark):
    # The people below are made up for this test.
    texts = ["Mr. Smith came. Smith said: SMITH, not Smithson.", "Then Mr. John Smith left, and John slept.", "Mrs. Smith and Mr. Smith: the Smith home", 'Mr. Smith has password="Mr. Smith 1"']
    found = {r.doc_id: r.text for r in replace_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key").collect()}
    smith = re.match(r"Mr\. (\w+n) came", found[0])[1]
    assert found[0] == f"Mr. {smith} came. {smith} said: {smith.upper()}, not Smithson."
    john = re.match(r"Then Mr\. (\w+n) ", found[1])[1]
    assert found[1] == f"Then Mr. {john} {smith} left, and {john} slept." and john not in ("John", smith)
    assert found[2] == f"Mrs. {smith}a and Mr. {smith}: the {smith[:-1]} home"
    assert found[3].startswith(f'Mr. {smith} has password="') and found[3].count("Smith") == 0


def test_names_of_all_forms_and_ordinary_words(spark):
    # The people and credentials below are made up for this test.
    replaced = ["Dr. Miller", "Mr. O'Brien", "Mr.  Brown", "Prof. Smith-Jones", "Mrs. Anna-Maria D’Arcy", "x" * 90 + "@mail.example"]
    kept = ["token: see the manual", "The secret: nobody knows it", "password: Nobody. Knows", "Dr. said Mr. and", "will it rain?"]
    mixed = "Mr. Will came. Will it rain? Yes, said Will."
    texts = [*replaced, *kept, mixed]
    found = {r.doc_id: r for r in replace_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key").collect()}
    for k, text in enumerate(replaced):
        assert found[k].n_replaced > 0 and not any(part in found[k].text for part in re.findall(r"\w{3,}", text.split(" ", 1)[-1]) if part not in ("mail", "example"))
    assert [found[len(replaced) + k].text for k in range(len(kept))] == kept
    will = re.match(r"Mr\. (\w+) came", found[len(texts) - 1].text)[1]
    assert will != "Will" and found[len(texts) - 1].text == f"Mr. {will} came. Will it rain? Yes, said {will}."


def test_rows_without_id_get_distinct_replacements(spark):
    # Made-up numbers, so many that some first replacements clash.
    texts = [f"{k:03d}-12-3456" for k in range(900)]
    found = replace_personal_data(spark.createDataFrame([(None, t) for t in texts], "doc_id long, text string"), "key").collect()
    assert len({r.text for r in found} - set(texts)) == 900


def test_clashing_surrogates_are_drawn_again(spark):
    # Card numbers of this form have few possible replacements, so that some must clash.
    entities = spark.createDataFrame([("person", f"{k:03d}") for k in range(0, 400, 3)], "kind string, canonical string")
    again = find_clashes(entities, "key")
    assert again.count() > 0 and again.select("canonical").distinct().count() == again.count()


def test_replacements_never_run_out(spark):
    # More names than the shortest invented ones can serve, and made-up secrets of signs and other letters.
    names = spark.range(70_000).select(F.lit("name").alias("kind"), F.concat(F.lit("nx"), F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")).alias("canonical"))
    secrets = spark.createDataFrame([("secret", x) for x in ("****", "пароль", "密码", "a", "-", "🙂")], "kind string, canonical string")
    assert find_clashes(names.unionAll(secrets), "key").where("kind = 'name'").count() > 0
    texts = ["password=****", "password=пароль", "password=密码密码", "password=-----"]
    found = replace_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key").collect()
    assert all(r.text.startswith("password=") and len(r.text) >= len(texts[r.doc_id]) and r.text != texts[r.doc_id] for r in found)


def test_licence_templates(spark):
    texts = ["Released under the terms of the MIT License.", "Released under an MIT License", "Licensed under the Apache\nLicense, Version 2.0!", "GNU General Public License", None, "", "MIT. License MIT license"]
    found = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [found[k].labels for k in range(7)] == [["mit", "mit-notice"], ["mit"], ["apache", "apache-2.0"], ["gpl"], [], [], ["mit"]]
    assert (found[6].n_base, found[6].first_word, found[6].last_word, found[4].first_word) == (2, 0, 2, None)


def test_licences_need_their_whole_wording(spark):
    whole = {k: re.sub(r"<<beginOptional>>|<<endOptional>>", " ", TEMPLATES[k]).replace("<<var>>", "the authors") for k in ("mit-text", "isc", "bsd")}
    other = [
        whole["mit-text"].replace("of the software the software is provided", "of the software the software shall be used for good not evil the software is provided"),
        whole["isc"].replace("provided that the above copyright notice and this permission notice appear in all copies", ""),
        whole["bsd"].replace("must retain", "may retain"),
        whole["mit-text"][:300],
    ]
    texts = [*whole.values(), *other]
    found = {r.doc_id: r.labels for r in scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [found[k] for k in range(7)] == [["mit-text"], ["isc"], ["bsd"], [], [], [], []]
