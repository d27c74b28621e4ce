"""Trained filters on small made-up corpora: learning, odd rows, and empty tables."""

from __future__ import annotations

import itertools
import random
import textwrap

import numpy as np
import pytest
from pyspark.sql import functions as F

from wayfare.llm import language, licenses, main_text, quality, toxicity
from wayfare.llm.sampling import hash_limit

DOCUMENT = "doc_id long, text string, lang string"
#: Texts every operator must accept: null, empty, blank, without letters, very long.
ODD_TEXTS = [None, "", " \n\t ", "12 + 34 = 46", "word " * 200_000]


def sentences(words: str, count: int, seed: int) -> list[str]:
    random_words = random.Random(seed)
    return [" ".join(random_words.choices(words.split(), k=30)) for _ in range(count)]


def test_toxicity_learns_from_confirmed_and_unlabelled_text(spark):
    plain = sentences("river stone cloud table window garden paper music bread light", 400, 1)
    rude = [text + " blockhead nitwit" for text in plain[:100]]  # made-up insults
    rows = [(at, text, "en") for at, text in enumerate(plain[100:] + rude)]
    documents = spark.createDataFrame(rows, DOCUMENT)
    confirmed = documents.where("doc_id >= 300 and doc_id % 2 = 0")
    model = toxicity.fit_toxicity(documents, confirmed, class_prior=0.25)
    assert model.score("that blockhead by the river, a nitwit") > 0.5 > model.score("a quiet river")
    odd = spark.createDataFrame([(text,) for text in ODD_TEXTS], "text string")
    scores = [row[0] for row in odd.select(toxicity.toxicity_score(model, F.col("text"))).collect()]
    assert len(scores) == len(ODD_TEXTS) and all(0 <= score < 0.5 for score in scores)


def test_toxicity_without_confirmed_documents_scores_the_prior(spark):
    empty = spark.createDataFrame([], DOCUMENT)
    assert toxicity.fit_toxicity(empty, empty, 0.2).score("any text") == pytest.approx(0.2)


@pytest.fixture(scope="module")
def languages(spark):
    french = sentences("bonjour le monde avec une fenêtre ouverte sur la rivière et les étoiles", 40, 2)
    german = sentences("guten morgen die welt mit einem fenster über dem fluss und den sternen", 40, 3)
    rows = [(at, text, "fr") for at, text in enumerate(french)]
    rows += [(100 + at, text, "de") for at, text in enumerate(german)] + [(900, None, "fr"), (None, "x", None)]
    return language.fit_languages(spark.createDataFrame(rows, DOCUMENT))


def test_language_mixtures_find_all_languages_of_a_text(languages):
    french, german = "la fenêtre ouverte sur la rivière " * 20, "guten morgen über dem fluss " * 5
    assert languages.predict(french) == ("fr", 1.0)
    mixture = languages.mixture(french + german)
    assert set(mixture) == {"fr", "de"} and mixture["fr"] > mixture["de"] > 0.1


def test_language_of_odd_texts(spark, languages):
    odd = spark.createDataFrame([(text,) for text in ODD_TEXTS], "text string")
    found = [row[0] for row in odd.select(language.language_of(languages, F.col("text"))).collect()]
    assert [row.lang for row in found[:4]] == ["und"] * 4 and found[4].lang in ("fr", "de")
    assert language.fit_languages(spark.createDataFrame([], DOCUMENT)).predict("text") == ("und", 0.0)


def test_expectation_maximisation_recovers_the_proportions():
    given = np.array([[0.7, 0.2, 0.1], [0.1, 0.2, 0.7]])
    shares, _ = language.maximise(given, 1_000 * (0.8 * given[0] + 0.2 * given[1]))
    assert shares == pytest.approx([0.8, 0.2], abs=1e-3)


def test_line_marginals_match_enumeration():
    model = quality.QualityModel(np.linspace(-1, 1, 3 * quality.LINE_FEATURES + 1), 0.7, 0.5)
    text = "One good line.\nBUY!! NOW!!\na a a a a\nAnother line here."
    lines, _ = quality.line_features(text)
    odds = quality.with_neighbours(lines) @ model.weights
    weight = {}
    for labels in np.ndindex(*[2] * len(odds)):
        same = sum(a == b for a, b in zip(labels, labels[1:]))
        weight[labels] = np.exp(np.dot(labels, odds) + 0.7 * same)
    total = sum(weight.values())
    expected = [sum(w for labels, w in weight.items() if labels[at]) / total for at in range(len(odds))]
    assert model.line_marginals(text)[0] == pytest.approx(expected)


def test_quality_separates_prose_from_junk(spark):
    prose = [text.capitalize() + "." for text in sentences("river stone cloud table window garden", 60, 4)]
    junk = [" ".join(f"{word}$$$" for word in text.split()) for text in prose]
    rows = [(at, text, None) for at, text in enumerate(prose + junk)]
    documents = spark.createDataFrame(rows, DOCUMENT)
    labels = documents.select("doc_id", (F.col("doc_id") < 60).cast("int").alias("quality"))
    model = quality.fit_quality(documents, labels)
    assert model.score("A stone in the river.\nA cloud.") > 0.7 > model.score("stone$$$ river$$$ cloud$$$")
    odd = spark.createDataFrame([(text,) for text in ODD_TEXTS], "text string")
    scores = [row[0] for row in odd.select(quality.quality_score(model, F.col("text"))).collect()]
    assert all(0 <= score <= 1 for score in scores) and scores[0] == scores[1] == scores[2] == 0.5


def test_licence_notices_are_found_and_ordinary_text_is_not(spark):
    rows = [
        (1, "Some text.\nReleased under the MIT License.", None),
        (2, "Licensed under the Apache License, Version 2.0.\nmore\nLicensed under CC BY-NC 3.0.", None),
        (3, "The pub lost its licence last year.", None),
        (4, None, None), (5, "", None), (None, "Distributed under the terms of the GNU GPL.", None),
    ]
    rows += [(100 + at, text, None) for at, text in enumerate(sentences("river stone cloud table", 40, 5))]
    documents = spark.createDataFrame(rows, DOCUMENT)
    found = licenses.licence_notices(documents, licenses.fit_licences(documents)).collect()
    assert {(row.doc_id, row.paragraph, row.family) for row in found} == {
        (1, 1, "MIT"), (2, 0, "Apache"), (2, 2, "CC BY-NC"), (None, 0, "GPL"),
    }


@pytest.fixture(scope="module")
def licence_model(spark):
    rows = [(at, text, None) for at, text in enumerate(sentences("river stone cloud table", 40, 5))]
    return licenses.fit_licences(spark.createDataFrame(rows, DOCUMENT))


def test_licence_model_learns_from_every_document(spark):
    ids = spark.range(1_100).select(F.col("id").alias("doc_id"), F.xxhash64("id", F.lit(0)).alias("hash"))
    # Made-up sentences. The documents with the last hashes would be the first that a sample leaves out.
    last = ids.orderBy(F.desc("hash")).limit(50).select("doc_id", F.lit(True).alias("last"))
    rows = ids.join(last, "doc_id", "left")
    plain = F.concat(F.lit("river stone table "), F.col("doc_id").cast("string"))
    legal = F.concat(F.lit("the public terms of this work are free of charge "), F.col("doc_id").cast("string"))
    one = licenses.fit_licences(rows.select("doc_id", plain.alias("text")))
    other = licenses.fit_licences(rows.select("doc_id", F.when(F.col("last"), legal).otherwise(plain).alias("text")))
    assert one.classifier.coefficientMatrix != other.classifier.coefficientMatrix


def test_wrapped_licence_notices_are_found_once(spark, licence_model):
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
        and associated documentation files (the "Software"), to deal in the Software without restriction,
        including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense"""
    bsd = """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met:"""
    lesser = "This library is free software; you can redistribute it under the terms of the GNU Lesser General Public License"
    texts = {"MIT": mit, "BSD": bsd, "LGPL": lesser}
    rows, expected = [], set()
    for family, text in texts.items():
        for mark, width in itertools.product(["", "# ", " * "], [14, 24, 40, 72, 80]):
            lines = ["import os", mark, *(mark + line for line in textwrap.wrap(" ".join(text.split()), width)), mark]
            expected.add((len(rows), family))
            rows.append((len(rows), "\n".join(lines), None))
    found = licenses.licence_notices(spark.createDataFrame(rows, DOCUMENT), licence_model).collect()
    assert sorted((row.doc_id, row.family) for row in found) == sorted(expected)


def test_licence_names_are_found_in_every_spelling(spark, licence_model):
    given = {
        "Released under Apache 2.0.": "Apache", "Distributed under MPL 2.0": "MPL", "Released under the MPL.": "MPL",
        "You may use it under the 3-Clause BSD terms.": "BSD", "Available under BSD 3-Clause.": "BSD",
        "Distributed under the terms of the MIT.": "MIT", "Released under Apache\n# 2.0.": "Apache",
        "The Apache helicopter flew over the common.": None, "A simple example of 20 apples.": None,
    }
    for family, names in licenses.NAMES.items():
        for name in names:
            given |= {f"Released under the {spelt}.": family for spelt in (name, name.replace("-", " "), name.replace(" ", "-"))}
    documents = spark.createDataFrame([(at, text, None) for at, text in enumerate(given)], DOCUMENT)
    found = {row.doc_id: row.family for row in licenses.licence_notices(documents, licence_model).collect()}
    assert {text: found.get(at) for at, text in enumerate(given)} == given


def test_notices_of_other_licences_are_unknown(spark, licence_model):
    names = [
        "Eclipse Public License", "ISC License", "Boost Software License", "European Union Public Licence",
        "zlib License", "Artistic License", "Academic Free License", "Unlicense", "Zope Public License",
    ]
    rows = [(at, f"Some words.\nReleased under the {name}.", None) for at, name in enumerate(names)]
    rows += [(100, "Her driving licence was taken under the new law.", None)]
    rows += [(101, "Licensed under the Mozilla Public License.\nLicensed under the Eclipse Public License.", None)]
    found = licenses.licence_notices(spark.createDataFrame(rows, DOCUMENT), licence_model).collect()
    assert {(row.doc_id, row.family) for row in found} == {(at, "unknown") for at in range(len(names))} | {
        (101, "MPL"), (101, "unknown"),
    }
    none = licenses.licence_notices(spark.createDataFrame([], DOCUMENT), licence_model)
    assert none.count() == 0


def test_samples_of_huge_tables_are_not_empty():
    for share in (1e-9, 0.25, 0.999):
        below = (hash_limit(share) + 2**63) / 2**64  # part of all hashes under the limit
        assert abs(below - share) < 1e-12


def test_main_text_leaves_page_furniture_out():
    model = main_text.fit_content(main_text.labelled_pages())
    page = """<html><body class="no-sidebar"><nav><a href="/">Home</a></nav><!-- <p>old</p> -->
        <script>if (a < b) { x = "</p>"; }</script><div class="cookie-banner">We use cookies</div>
        <article><h1>Title</h1><p>Fish &amp; <b>ch</b>ips,
        twice<p>Unclosed.<div class="comments"><p>First! What a very long comment it is.</p></div>
        <p>Last.</p></article><footer>2020</footer>"""
    assert model.extract(page) == "Title Fish & chips, twice Unclosed. Last."
    assert [model.extract(text) for text in (None, "", "<nav>menu</nav>", "only text")] == ["", "", "", "only text"]
    assert all(model.extract(page) == text for page, text in main_text.labelled_pages())


def test_long_furniture_does_not_cut_an_article_in_two():
    model = main_text.fit_content(main_text.labelled_pages())
    contents = "".join(f'<li><a href="#{at}">Part {at}</a></li>' for at in range(200))
    thread = "".join(f"<div><p>Comment {at}</p></div>" for at in range(200))  # made-up comments
    page = f"""<body><nav><a href="/">Home</a></nav><article><h1>Title</h1><nav><ul>{contents}</ul></nav>
        <p>The first part.</p><div class="comments">{thread}</div><p>Last.</p></article><footer>2020</footer></body>"""
    assert model.extract(page) == "Title The first part. Last."


@pytest.mark.parametrize("wrapper", [
    '<div class="has-sidebar">{}</div>', '<div class="content with-sidebar">{}</div>',
    '<div class="page-wrapper no-sidebar">{}</div>', '<div class="post has-comments">{}</div>',
    '<div class="search-page">{}</div>', '<div class="story-body related">{}</div>', '<form action="/x">{}</form>',
    '<div class="hasSidebar">{}</div>', '<form><div class="search-page"><article>{}</article></div></form>',
])
def test_main_text_in_elements_named_like_furniture(wrapper):
    model = main_text.fit_content(main_text.labelled_pages())
    article = "<h1>The title</h1>" + "<p>Some sentences of the article stand here.</p>" * 5
    menu = "<nav><ul><li>Home</li><li>News</li></ul></nav>"
    page = f"<html><body>{menu}{wrapper.format(article)}<footer>All rights reserved</footer></body></html>"
    assert model.extract(page) == "The title" + " Some sentences of the article stand here." * 5
    assert model.extract(f"<body>{menu * 9}<footer>All rights reserved</footer></body>") == ""


def test_main_text_run_equals_trying_every_run():
    choose = random.Random(3)
    model = main_text.ContentModel(0.5, {"good": 0.7, "bad": -2.0}, {"td": -0.3})
    for _ in range(200):
        blocks = [
            main_text.Block("w " * choose.randrange(1, 4), frozenset([choose.choice(["good", "bad", "bad"])]), ("td",) * choose.randrange(4))
            for _ in range(choose.randrange(9))
        ]
        content = [at for at, block in enumerate(blocks) if model.word_score(block) > 0]

        def score(run: list[int]) -> float:
            total = sum(model.word_score(blocks[at]) * (blocks[at].text.count(" ") + 1) for at in run)
            for one, other in zip(run, run[1:]):
                between = 0.3 * sum(len(blocks[at].tags) for at in range(one + 1, other + 1)) + (other - one - 1)
                total -= min(between, main_text.MOST_GAP)
            return total

        runs = [content[start:end] for end in range(len(content) + 1) for start in range(end)]
        found = model.best_run(blocks)
        best = max(map(score, runs), default=0.0)
        places = [at for at in content if any(blocks[at] is block for block in found)]
        assert abs(score(places) - best) < 1e-9
