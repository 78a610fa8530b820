"""Learned label suggestions for postings the rules leave in a catch-all.

Hand-checked labels are few, so the model also learns from rule labels that
a title term decided (the most precise stage); reviewed labels weigh more.
Text features are the posting's matching text: tokenized, stop words
removed (English and German), hashed term frequencies, IDF; the classifier
is multinomial logistic regression.  Every step is a distributed Spark ML
stage: training aggregates gradients across partitions, scoring is a map.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StopWordsRemover, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsignal.functions.text import matching_text
from jobsignal.operators.feeds import KEY_COLUMNS
from jobsignal.operators.reviews import review_consensus
from jobsignal.sources.tables import snapshot
from jobsignal.vocabulary import DEFAULT_VOCABULARY, Cascade, Vocabulary

REVIEW_WEIGHT = 5.0


def _text(postings: DataFrame, vocab: Vocabulary) -> F.Column:
    return matching_text(F.col("title"), F.col("description_clean"), F.col("tags"), vocab.invisible_chars)


def training_rows(labelled: DataFrame, reviews: DataFrame, kind: str, cascade: Cascade,
                  vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """(source, job_id, text, label, weight): reviewed consensus labels,
    plus rule labels decided by a title term for postings without review."""
    canonical = F.create_map(*[x for lab in (*cascade.labels, cascade.default) for x in (F.lit(lab.lower()), F.lit(lab))])
    agreed = review_consensus(reviews).where(F.col(kind).isNotNull()).select(
        *KEY_COLUMNS, F.try_element_at(canonical, F.col(kind)).alias("reviewed"))
    base = labelled.select(*KEY_COLUMNS, _text(labelled, vocab).alias("text"), F.col(kind).alias("rule"),
                           F.col(f"{kind}_stage").alias("stage"))
    joined = base.join(agreed.where(F.col("reviewed").isNotNull()), list(KEY_COLUMNS), "left")
    return joined.select(
        *KEY_COLUMNS, "text",
        F.coalesce(F.col("reviewed"), F.when(F.col("stage") == "title", F.col("rule"))).alias("label"),
        F.when(F.col("reviewed").isNotNull(), F.lit(REVIEW_WEIGHT)).otherwise(F.lit(1.0)).alias("weight"),
    ).where(F.col("label").isNotNull())


def term_stages(num_features: int = 1 << 16) -> list[Transformer]:
    """From ``text`` to hashed term frequencies ``tf``; nothing is learned here."""
    return [
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
        StopWordsRemover(inputCol="tokens", outputCol="words",
                         stopWords=StopWordsRemover.loadDefaultStopWords("english")
                         + StopWordsRemover.loadDefaultStopWords("german")),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=num_features),
    ]


def label_stages(max_iter: int = 20, reg: float = 0.01) -> list[Estimator]:
    """What is learned from ``tf``, ``label`` and ``weight``."""
    return [
        StringIndexer(inputCol="label", outputCol="y", handleInvalid="skip"),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        LogisticRegression(featuresCol="features", labelCol="y", weightCol="weight", maxIter=max_iter,
                           regParam=reg, family="multinomial", tol=1e-4),
    ]


def train_on_terms(terms: DataFrame, **params) -> PipelineModel:
    """Fit on labelled term frequencies; the returned model scores ``tf`` alone (the
    label indexer is dropped, its labels decode the prediction)."""
    indexer, *model = Pipeline(stages=label_stages(**params)).fit(terms).stages
    return PipelineModel(stages=[*model, IndexToString(inputCol="prediction", outputCol="suggested", labels=indexer.labels)])


def train(rows: DataFrame, num_features: int = 1 << 16, **params) -> PipelineModel:
    """Fit on labelled rows; the returned model scores text alone."""
    terms = PipelineModel(stages=term_stages(num_features))
    return PipelineModel(stages=[terms, train_on_terms(terms.transform(rows), **params)])


def suggest(model: PipelineModel, labelled: DataFrame, kind: str, cascade: Cascade,
            vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Suggested label and its probability for postings in the catch-all."""
    pending = labelled.where(F.col(kind) == F.lit(cascade.default)).select(
        *KEY_COLUMNS, _text(labelled, vocab).alias("text"))
    scored = model.transform(pending)
    return scored.select(
        *KEY_COLUMNS, F.col("suggested").alias(f"suggested_{kind}"),
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )


def held_out_accuracy(rows: DataFrame, kind: str, folds: int = 3, num_features: int = 1 << 16, **params) -> DataFrame:
    """Per label, precision and recall of suggestions on postings held out
    of training: rows are split into ``folds`` by a hash of the posting key,
    one model is trained per fold on the others and scores its fold.  Only
    hand-checked labels count; labels that rules gave serve training alone.

    Texts are split into words once; every fold reads the written term frequencies."""
    spark = rows.sparkSession
    terms = PipelineModel(stages=term_stages(num_features)).transform(rows).select(
        "tf", "label", "weight", F.pmod(F.xxhash64(*KEY_COLUMNS), F.lit(folds)).alias("_fold"))
    keyed = spark.read.schema(terms.schema).parquet(snapshot(terms, spark, f"terms-{kind}"))
    scored = None
    for k in range(folds):
        train_rows = keyed.where(F.col("_fold") != k)
        if train_rows.select("label").distinct().limit(2).count() < 2:
            continue
        part = train_on_terms(train_rows, **params).transform(
            keyed.where((F.col("_fold") == k) & (F.col("weight") == REVIEW_WEIGHT))).select(
            "label", "suggested")
        scored = part if scored is None else scored.unionByName(part)
    if scored is None:
        return spark.createDataFrame(
            [], "label_kind string, label string, reviewed bigint, predicted bigint, agreed bigint, "
                "precision double, recall double")
    truth = scored.groupBy("label").agg(F.count("*").alias("reviewed"),
                                        F.count_if(F.col("label") == F.col("suggested")).alias("agreed"))
    guessed = scored.groupBy(F.col("suggested").alias("label")).agg(F.count("*").alias("predicted"))
    both = truth.join(guessed, "label", "full_outer")
    reviewed = F.coalesce("reviewed", F.lit(0).cast("long"))
    predicted = F.coalesce("predicted", F.lit(0).cast("long"))
    agreed = F.coalesce("agreed", F.lit(0).cast("long"))
    return both.select(
        F.lit(kind).alias("label_kind"), "label", reviewed.alias("reviewed"), predicted.alias("predicted"),
        agreed.alias("agreed"),
        F.when(predicted > 0, agreed / predicted).alias("precision"),
        F.when(reviewed > 0, agreed / reviewed).alias("recall"),
    )
