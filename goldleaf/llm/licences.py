"""Licence notices in texts: a trained paragraph classifier, confirmed against templates.

Paragraphs become sparse vectors of the templates' word n-grams, and a logistic
regression tells the licence family or that there is none. That class is learned
from all paragraphs of the corpus that no template fits and from template words
in a wrong order, and a paragraph counts only if its family is likelier than for
nearly all such paragraphs held back. The words of a template of the family must
be there too. Very many paragraphs have the same few of these n-grams, so the
corpus is counted by them once and the learner reads the counts.
Everything runs as Spark expressions and Spark's own learner.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.llm.tables import read_table

NONE = "none"

# Family and how notices of it commonly read; numbers count as 0.
TEMPLATES = (
    ("Apache", "licensed under the apache license version 0"),
    ("Apache", "apache license version 0"),
    ("MIT", "released under the mit license"),
    ("MIT", "licensed under the mit license"),
    ("BSD", "released under the bsd license"),
    ("BSD", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("GPL", "this work is licensed under the gnu general public license version 0"),
    ("GPL", "under the terms of the gnu general public license"),
    ("LGPL", "licensed under the gnu lesser general public license version 0"),
    ("AGPL", "licensed under the gnu affero general public license version 0"),
    ("MPL", "subject to the terms of the mozilla public license version 0"),
    ("CC BY", "licensed under cc by 0"),
    ("CC BY", "licensed under a creative commons attribution 0 international license"),
    ("CC BY-SA", "licensed under cc by-sa 0"),
    ("CC BY-SA", "licensed under a creative commons attribution-sharealike 0 international license"),
    ("CC BY-NC", "licensed under cc by-nc 0"),
    ("CC BY-NC", "licensed under a creative commons attribution-noncommercial 0 international license"),
    ("CC0", "released under cc0 0 universal public domain dedication"),
)

# Share of a template's words that a paragraph must have.
SHARED_PERCENT = 80
FEATURES = 1 << 14

# What a template and what all paragraphs without a licence together weigh in learning, however large the corpus.
NOTICE_WEIGHT = 50.0
PLAIN_WEIGHT = 2500.0
# Share of the paragraphs held back that may look more like a licence than what is accepted.
FALSE_SHARE = 0.001


def words(text: Column) -> Column:
    """Lower-case words of letters, digits and hyphens; every number, with its points, is 0."""
    plain = F.regexp_replace(F.lower(text), r"\b[0-9]+(\.[0-9]+)*\b", "0")
    return F.filter(F.split(plain, r"[^\p{L}0-9-]+"), lambda w: w != "")


def ngrams(word: Column) -> Column:
    """Single words, pairs and triples in order."""
    parts = [word]
    for n in (2, 3):
        last = F.greatest(F.size(word) - (n - 1), F.lit(0))
        shifted = [F.slice(word, i + 1, last) for i in range(n)]
        parts.append(F.transform(F.arrays_zip(*(s.alias(f"w{i}") for i, s in enumerate(shifted))), lambda z: F.concat_ws(" ", *(z[f"w{i}"] for i in range(n)))))
    return F.concat(*parts)


def needed_words(template: str) -> list[str]:
    """The template's longest words, so many that a paragraph with SHARED_PERCENT of all has one of them."""
    own = sorted(set(template.split()), key=lambda w: (-len(w), w))
    return own[: len(own) - -(-SHARED_PERCENT * len(own) // 100) + 1]


def may_have_notice(text: Column) -> Column:
    """False only for texts that no template fits."""
    needed = sorted({w for _, t in TEMPLATES for w in needed_words(t)})
    return F.lower(text).rlike(r"(?<![a-z])(?:" + "|".join(w.replace("-", r"\-") for w in needed) + ")")


def paragraphs(documents: DataFrame, id_column: str) -> DataFrame:
    """(id, paragraph, text) of every line."""
    return documents.select(F.col(id_column).alias("id"), F.posexplode(F.split("text", r"\n")).alias("paragraph", "text"))


def template_ngrams() -> list[str]:
    """All n-grams of the templates, and of their words in reverse order."""
    texts = [t.split() for _, t in TEMPLATES]
    texts += [t[::-1] for t in texts]
    return sorted({" ".join(t[i : i + n]) for t in texts for n in (1, 2, 3) for i in range(len(t) - n + 1)})


def template_runs(text: Column) -> Column:
    """The lower-case text with a hyphen in place of each run of words that no template has."""
    known = sorted({w for _, t in TEMPLATES for w in t.split()} - {"0"})
    known = r"(?:" + "|".join(w.replace("-", r"\-") for w in known) + r"|[0-9][0-9.]*+)(?![\p{L}0-9-])"
    marked = F.regexp_replace(F.lower(text), rf"(?<![\p{{L}}0-9-])(?!{known})[\p{{L}}0-9-]++", "-")
    return F.regexp_replace(marked, r"(?<![\p{L}0-9])-[^\p{L}0-9]*+", " - ")


def with_ngrams(rows: DataFrame) -> DataFrame:
    """Adds those of the paragraph's n-grams that a template has, in order of name."""
    rows = rows.withColumn("known", words(template_runs(F.col("text"))))
    return rows.withColumn("ngrams", F.array_sort(F.array_intersect(ngrams(F.col("known")), F.lit(template_ngrams())))).drop("known")


def with_features(rows: DataFrame) -> DataFrame:
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="ngrams", outputCol="features").transform(rows)


def family_chance(model: LogisticRegressionModel, rows: DataFrame, families: list[str]) -> DataFrame:
    """The rows with the likeliest family and its probability; class 0 is no licence."""
    chance = F.slice(vector_to_array("probability"), 2, len(families))
    best = F.array_max(F.transform(chance, lambda p, i: F.struct(p.alias("p"), (-i).alias("i"))))
    found = model.transform(rows).withColumn("best", best)
    return found.withColumn("licence", F.element_at(F.array(*map(F.lit, families)), 1 - F.col("best.i"))).withColumn("probability", F.col("best.p")).drop("best", "rawPrediction", "prediction")


def plain_paragraphs(documents: DataFrame, id_column: str) -> DataFrame:
    """(ngrams, learned, held): how many paragraphs that no template fits have just these n-grams; half are held back."""
    plain = with_ngrams(paragraphs(documents, id_column).where(~may_have_notice(F.col("text"))))
    learned = F.pmod(F.xxhash64("id", "paragraph"), F.lit(2)) == 0
    return plain.groupBy("ngrams").agg(F.count_if(learned).alias("learned"), F.count_if(~learned).alias("held"))


def fit_licences(documents: DataFrame, id_column: str = "doc_id") -> tuple[LogisticRegressionModel, float]:
    """(classifier, probability that a family must exceed), from the templates and all paragraphs without a notice."""
    spark = documents.sparkSession
    families = sorted({f for f, _ in TEMPLATES})
    notices = spark.createDataFrame([(float(1 + families.index(f)), t) for f, t in TEMPLATES], "label double, text string").coalesce(1)
    backwards = notices.select(F.lit(0.0).alias("label"), F.concat_ws(" ", F.reverse(F.split("text", " "))).alias("text"))
    plain = plain_paragraphs(documents, id_column).persist()
    total = plain.agg(F.sum("learned")).first()[0] or 1
    templates = with_ngrams(notices.union(backwards)).select("label", "ngrams", F.when(F.col("label") > 0, NOTICE_WEIGHT).otherwise(1.0).alias("weight"))
    learned = templates.union(plain.where("learned > 0").select(F.lit(0.0), "ngrams", F.col("learned") * F.lit(PLAIN_WEIGHT / total)))
    model = LogisticRegression(maxIter=40, regParam=1e-3, weightCol="weight", family="multinomial").fit(with_features(learned))
    held = family_chance(model, with_features(plain.where("held > 0")), families)
    # Rounded, so that there are at most a million different ones, however large the corpus.
    limits = [
        held.agg(F.percentile(F.round("probability", 6), F.lit(1 - FALSE_SHARE), F.col("held"))).first()[0],
        family_chance(model, with_features(with_ngrams(backwards)), families).agg(F.max("probability")).first()[0],
    ]
    plain.unpersist()
    return model, min(0.5, max(limit or 0.0 for limit in limits))


def find_licences(documents: DataFrame, model: LogisticRegressionModel, least: float, id_column: str = "doc_id") -> DataFrame:
    """(id, licence, probability, paragraph, licences) of every document.

    licence is the family of the likeliest notice and paragraph the number of
    its line, from 0; licences are all families found, in order of name.
    Documents without a notice, null and empty texts have null and an empty
    list. Ids are expected to be unique: rows of one id share their notices.
    Other columns are left out.
    """
    families = sorted({f for f, _ in TEMPLATES})
    likely = documents.where(may_have_notice(F.col("text")))
    asked = paragraphs(likely, id_column).where(may_have_notice(F.col("text")))
    found = family_chance(model, with_features(with_ngrams(asked)), families).where(F.col("probability") > least)
    fits = [
        (F.col("licence") == family) & (F.size(F.array_intersect("words", F.lit(sorted(set(t.split()))))) * 100 >= SHARED_PERCENT * len(set(t.split())))
        for family, t in TEMPLATES
    ]
    confirmed = found.withColumn("words", words(F.col("text"))).where(reduce(Column.__or__, fits))
    best = F.max(F.struct("probability", (-F.col("paragraph")).alias("p"), "licence"))
    notices = confirmed.groupBy("id").agg(best.alias("best"), F.sort_array(F.collect_set("licence")).alias("licences"))
    return documents.select(F.col(id_column)).join(notices, F.col(id_column) == F.col("id"), "left").select(
        id_column, F.col("best.licence").alias("licence"), F.col("best.probability").alias("probability"), (-F.col("best.p")).alias("paragraph"),
        F.coalesce("licences", F.array().cast("array<string>")).alias("licences"),
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of all documents."""
    documents = read_table(spark, folder, "documents")
    return find_licences(documents, *fit_licences(documents))
