"""Licence notices in documents: a trained paragraph classifier confirmed by templates.

The words of notices and their pairs feed a multinomial logistic regression over licence
families, an `unknown` class of notices of other licences, and a class of ordinary text. Every
line of the documents counts as ordinary text unless it may hold a notice: half of them for the
training, the others for calibrating the probability that a notice must reach. A
prediction stands only if the text also names the licence and holds most words of one of the
family's notices. Notices are often wrapped over several lines, so runs of adjacent lines are
classified as well as single ones.

Everything runs as DataFrame operations and Spark ML transformers.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.functions.steps import kept
from wayfare.llm.sampling import hash_share

UNKNOWN = "unknown"  # a licence notice of no family below
NO_NOTICE = "none"

#: How notices name each family.
NAMES = {
    "AGPL": ["GNU Affero General Public License", "AGPL", "AGPL-3.0"],
    "Apache": ["Apache License", "Apache License, Version 2.0", "Apache 2.0 License", "Apache-2.0"],
    "BSD": ["BSD License", "3-Clause BSD License", "2-Clause BSD License", "BSD-3-Clause"],
    "CC BY": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC BY-NC": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 License"],
    "CC BY-ND": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 License"],
    "CC BY-SA": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 License"],
    "CC0": ["CC0 1.0", "CC0 1.0 Universal Public Domain Dedication"],
    "GPL": ["GNU General Public License", "GNU General Public License, version 3", "GNU GPL", "GPL-3.0"],
    "LGPL": ["GNU Lesser General Public License", "GNU LGPL", "LGPL-2.1"],
    "MIT": ["MIT License", "MIT licence", "Expat MIT License"],
    "MPL": ["Mozilla Public License", "Mozilla Public License, v. 2.0", "MPL-2.0"],
}
#: Some other licences. They teach what a notice of an unlisted licence looks like.
OTHER_NAMES = [
    "Eclipse Public License", "ISC License", "Boost Software License", "European Union Public Licence", "zlib License",
    "Artistic License", "Academic Free License", "Unlicense", "PostgreSQL License", "Open Font License",
    "Common Development and Distribution License", "Microsoft Public License", "Open Software License", "License",
]
#: How notices refer to a licence; {} stands for its name.
PHRASES = [
    "{}",
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under the {}.",
    "This work is licensed under a {}.",
    "Distributed under the terms of the {}.",
    "This software is available under the {}, see the LICENSE file.",
    "SPDX-License-Identifier: {}",
]
#: Standard wording that does not name its licence.
WORDING = {
    "Apache": ["you may not use this file except in compliance with the License"],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met"
    ],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction"
    ],
}
#: Made-up sentences that use the vocabulary of licences without being a notice.
ORDINARY = [
    "Her driving licence was valid for ten years.",
    "The pub lost its licence to sell beer after the public hearing.",
    "He studied at MIT and worked in general management.",
    "The Apache helicopter flew over the common.",
    "Permission to enter the building is granted by the office.",
    "A licence fee pays for public television.",
    "The version of the story released under his name was creative.",
    "They published the work in the general interest of the public.",
    "Copyright law was debated in parliament for years.",
]
#: Every notice has one of these, so a text without them cannot be confirmed. Names that are also
#: ordinary words need a version or "terms of"; anything but letters may stand between the parts.
CUE = (
    r"(?i)licen[cs]|redistribution|permission|creative\W+commons|\bCC0|\bCC\W+BY|\b[AL]?GPL|(?-i:\bMPL\b)"
    r"|\b(?:Apache|BSD|MPL)\W+(?:v|version)?\W*\d|\bclause\W+BSD|\bterms\W+of\W+(?:the\W+)?(?:Apache|BSD|MIT)\b"
)

#: Every cue contains one of these, in lower case or in capitals as written here; looking for them
#: first skips most documents cheaply.
CUE_PARTS = ["licen", "redistribution", "permission", "creative", "cc0", "cc by", "cc-by", "gpl", "apache", "bsd", "mpl ", "mpl-"]
CUE_CAPITALS = ["CC", "MIT", "MPL"]

#: Least share of a notice's words that a passage must hold.
LEAST_SHARE = 0.75

#: Ordinary lines weigh at most this many times as much as all notices together. Otherwise those of
#: a large corpus would drown the notices.
ORDINARY_WEIGHT = 10
#: Lines that one task of the training holds, as words of notices.
LINES_PER_TASK = 200_000


class LicenceModel(NamedTuple):
    features: CountVectorizerModel
    classifier: LogisticRegressionModel
    families: list[str]
    least_probability: float


def split_words(text: Column) -> Column:
    """Lower-case words and numbers, in one spelling of licence."""
    return F.split(F.replace(F.lower(text), F.lit("licence"), F.lit("license")), r"[^\p{L}0-9]+")


def words(text: Column) -> Column:
    """Lower-case words without version numbers, so that one template serves all versions."""
    return F.filter(split_words(text), lambda word: word.rlike(r"\p{L}"))


def template_words(notice: str) -> frozenset[str]:
    """The distinct `words` of a notice above, which are all in ASCII."""
    notice = notice.lower().replace("licence", "license")
    return frozenset(word for word in re.split("[^a-z0-9]+", notice) if re.search("[a-z]", word))


def grams(text: Column) -> Column:
    """Words that the notices and ordinary sentences above use, and pairs of those that follow each other."""
    used = frozenset().union(*map(template_words, [notice for _, _, notice in notices()] + ORDINARY))

    def with_pairs(single: Column) -> Column:
        following = F.slice(single, F.lit(2), F.greatest(F.size(single), F.lit(1)))
        return F.concat(single, F.zip_with(single, following, lambda a, b: F.concat_ws(" ", a, b)))

    # An array of one, so that the words are looked up once and not at each mention.
    single = F.array(F.filter(split_words(text), lambda word: word.isin(*sorted(used))))
    return F.flatten(F.transform(single, with_pairs))


def notices() -> list[tuple[str, str, str]]:
    """All (family, name, notice) that the phrases and names make; standard wording has no name."""
    known = NAMES | {UNKNOWN: OTHER_NAMES}
    named = [(family, name, phrase.format(name)) for family, names in known.items() for name in names for phrase in PHRASES]
    return named + [(family, "", text) for family, texts in WORDING.items() for text in texts]


#: Most words on the lines between the first and the last of a notice: all of the longest one, and
#: a quarter more for words inserted.
MOST_WORDS = max(len(re.findall("[A-Za-z0-9]+", notice)) for _, _, notice in notices()) * 5 // 4


def literal_rows(spark: SparkSession, rows: list[tuple[str, str]]) -> DataFrame:
    pairs = [F.struct(F.lit(family).alias("family"), F.lit(text).alias("text")) for family, text in rows]
    return spark.range(1).select(F.explode(F.array(*pairs)).alias("row")).select("row.*")


def paragraphs(documents: DataFrame) -> DataFrame:
    """doc_id, paragraph (from 0) and text of every line of documents(doc_id, text)."""
    return documents.select("doc_id", F.posexplode(F.split("text", "\n")).alias("paragraph", "text"))


def lines_ahead(lines: Column, at: Column) -> Column:
    """The lines from position `at` (from 0) on that a notice beginning there can run over.

    `lines` holds structs of a line's text and number of words. A notice ends before a line
    without words, and when the lines after its first have more than `MOST_WORDS`.
    """
    start = F.struct(F.lit(0).alias("words"), F.lit(2).alias("lines"))

    def extend(run: Column, line: Column) -> Column:
        total = run["words"] + F.when(line["words"] > 0, line["words"]).otherwise(MOST_WORDS + 1)
        return F.struct(total.alias("words"), (run["lines"] + (total <= MOST_WORDS).cast("int")).alias("lines"))

    # Every line that extends a notice has a word at least.
    longest = F.aggregate(F.slice(lines, at + 2, MOST_WORDS), start, extend)["lines"]
    return F.slice(lines, at + 1, longest)


def has_cue(text: Column) -> Column:
    """Whether a text may hold a notice. Most texts are told by the cheap search for parts of a cue."""
    lower, possible = F.lower(text), F.lit(False)
    for part in CUE_PARTS:
        possible |= lower.contains(part)
    for part in CUE_CAPITALS:
        possible |= text.contains(part)
    return possible & text.rlike(CUE)


def passages(documents: DataFrame) -> DataFrame:
    """Lines of documents(doc_id, text), and runs of lines without a blank one, that hold a cue.

    Columns: doc_id, document (a number for each row), paragraph (first line, from 0), lines
    (how many) and text. A line of comment marks only counts as blank.
    """
    def counted(line: Column) -> Column:
        return F.struct(line.alias("text"), F.regexp_count(line, F.lit(r"[\p{L}\p{N}]+")).alias("words"))

    split = documents.where(has_cue(F.col("text"))).select(
        "doc_id", F.monotonically_increasing_id().alias("document"), F.transform(F.split("text", "\n"), counted).alias("all")
    )
    ahead = F.transform("all", lambda _, at: lines_ahead(F.col("all"), at))
    starts = split.select("doc_id", "document", F.posexplode(ahead).alias("paragraph", "ahead"))
    runs = starts.where(F.array_join("ahead.text", " ").rlike(CUE)).select(
        "doc_id", "document", "paragraph", "ahead", F.explode(F.sequence(F.lit(1), F.size("ahead"))).alias("lines")
    )
    run = F.slice("ahead", 1, F.col("lines"))
    unbroken = (F.col("lines") == 1) | F.forall(run, lambda line: line["words"] > 0)
    texts = runs.where(unbroken).select("doc_id", "document", "paragraph", "lines", F.array_join(run["text"], " ").alias("text"))
    return texts.where(F.col("text").rlike(CUE))


def without_overlaps(found: DataFrame) -> DataFrame:
    """Keep the best of overlapping passages: a known family, most of a template, fewest lines, first."""
    order = F.struct(
        (F.col("family") == UNKNOWN).alias("last"), (-F.col("template_share")).alias("rank"), "lines", "paragraph", "doc_id", "family", "probability",
        "template_share", "text",
    )
    ranked = found.groupBy("document").agg(F.sort_array(F.collect_list(order)).alias("ranked"))

    def apart(one: Column, other: Column) -> Column:
        return (one["paragraph"] + one["lines"] <= other["paragraph"]) | (
            other["paragraph"] + other["lines"] <= one["paragraph"]
        )

    kept = F.aggregate(
        "ranked",
        F.slice("ranked", 1, 0),
        lambda kept, one: F.when(F.forall(kept, lambda other: apart(one, other)), F.concat(kept, F.array(one))).otherwise(kept),
    )
    return ranked.select(F.explode(kept).alias("notice")).select("notice.*")


def fit_licences(documents: DataFrame) -> LicenceModel:
    """Train on the notices above and on the ordinary lines of all documents(doc_id, text).

    Lines with the same words of notices are one weighted example, so the training reads each
    line once and then works on little data.
    """
    families = [NO_NOTICE, UNKNOWN, *sorted(NAMES)]
    examples = [(family, text) for family, _, text in notices() if text != "License"]
    examples = literal_rows(documents.sparkSession, examples + [(NO_NOTICE, text) for text in ORDINARY])
    examples = examples.select("family", grams(F.col("text")).alias("grams"))
    vocabulary = examples.agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("grams"))))).first()[0]
    features = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="grams", outputCol="features").setBinary(True)

    # Most documents have no cue at all, so their lines need not be searched one by one.
    marked = documents.where("text is not null").select("text", has_cue(F.col("text")).alias("cue"))
    lines = marked.select("cue", F.explode(F.split("text", "\n")).alias("text")).where(F.length("text") > 0)
    ordinary = lines.where(~F.when(F.col("cue"), has_cue(F.col("text"))).otherwise(False)).select(
        hash_share("text", 0.5).alias("for_training"), grams(F.col("text")).alias("grams")
    )
    ordinary = kept(features.transform(ordinary).groupBy("for_training", "features").agg(F.count(F.lit(1)).alias("lines")))
    training = ordinary.where("for_training")
    rows, total = training.agg(F.count(F.lit(1)), F.sum("lines")).first()
    weight = min(1.0, ORDINARY_WEIGHT * examples.count() / (total or 1))
    label = F.array_position(F.array(*map(F.lit, families)), F.col("family")) - 1
    weighted = features.transform(examples).select(label.cast("double").alias("label"), "features", F.lit(1.0).alias("weight")).union(
        training.select(F.lit(0.0), "features", F.col("lines") * weight)
    )
    # Few partitions, as each sends all weights in every iteration.
    weighted = weighted.repartition(max(8, -(-rows // LINES_PER_TASK)))
    regression = LogisticRegression(regParam=1e-4, maxIter=60, family="multinomial", weightCol="weight")
    model = LicenceModel(features, regression.fit(weighted), families, 0.0)

    # Held-out lines, and lines with a cue that are no notice as they match no template.
    cued = kept(with_family(model, lines.where("cue").where(has_cue(F.col("text"))).select("text")))
    cued = cued.where(F.coalesce(template_share(F.col("text"), F.col("family")), F.lit(0.0)) < LEAST_SHARE)
    unseen = classified(model, ordinary.where("not for_training")).select("probability", "lines").union(
        cued.select("probability", F.lit(1).cast("long"))
    )
    # Rounded, so that the percentile counts few different values.
    highest = unseen.agg(F.percentile(F.round("probability", 4), 0.999, F.col("lines"))).first()[0] or 0.0
    return model._replace(least_probability=max(0.5, highest))


def classified(model: LicenceModel, rows: DataFrame) -> DataFrame:
    """Add the likeliest licence family of each row's `features` and its probability."""
    shares = F.slice(vector_to_array("probability"), 2, len(model.families) - 1)
    names = F.array(*map(F.lit, model.families[1:]))
    return model.classifier.transform(rows).select(
        *rows.columns,
        F.array_max(shares).alias("probability"),
        F.element_at(names, F.array_position(shares, F.array_max(shares)).cast("int")).alias("family"),
    )


def with_family(model: LicenceModel, texts: DataFrame) -> DataFrame:
    """Add the likeliest licence family of each text and its probability."""
    rows = model.features.transform(texts.withColumn("grams", grams(F.col("text"))))
    return classified(model, rows).select(*texts.columns, "probability", "family")


def template_share(text: Column, family: Column) -> Column:
    """Largest share of a notice's words, over the family's notices whose name the text holds."""
    # Split here, as Spark would split the same templates again for every row.
    distinct = dict.fromkeys((family, template_words(name) - {"license"}, template_words(notice)) for family, name, notice in notices())
    templates = F.array(*[
        F.struct(
            F.lit(family).alias("family"),
            F.array(*map(F.lit, sorted(name))).cast("array<string>").alias("name"),
            F.array(*map(F.lit, sorted(notice))).alias("words"),
        )
        for family, name, notice in distinct
    ])
    found = F.array_distinct(words(text))
    shares = F.transform(
        F.filter(templates, lambda template: (template["family"] == family) & (F.size(F.array_except(template["name"], found)) == 0)),
        lambda template: F.size(F.array_intersect(template["words"], found)) / F.size(template["words"]),
    )
    return F.array_max(shares)


def licence_notices(documents: DataFrame, model: LicenceModel, least_share: float = LEAST_SHARE) -> DataFrame:
    """One row per licence notice in documents(doc_id, text).

    Columns: doc_id, paragraph (number of its first line, from 0), family, probability,
    template_share and text, with wrapped lines joined. Notices of licences outside the known
    families have the family `unknown`. Null and empty texts have none; a document with several
    notices has several rows.
    """
    # Stored first: Spark would otherwise classify each passage again for every template.
    likely = kept(with_family(model, passages(documents)).where(F.col("probability") >= model.least_probability))
    found = (
        likely.withColumn("template_share", template_share(F.col("text"), F.col("family")))
        .where(F.col("template_share") >= least_share)
    )
    return without_overlaps(found).select("doc_id", "paragraph", "family", "probability", "template_share", "text")
