"""Quality classifier: text evidence combined with what the site and its sections are like.

A logistic regression judges each document by the make-up of its text. Its probabilities are
then summed by site and by section of a site, and each site's rate is drawn towards the rate of
the whole corpus, each section's towards its site's: the fewer documents, the closer (empirical
Bayes with beta priors, whose strength is fitted to how much sites differ). The odds of a
document are its own, corrected by how its section differs from the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cirrus.llm.common import free_name, read_corpus_table, written

FEATURES = ("marks", "capitals", "digits", "words", "different_words", "short")
# Labelled documents the regression is fitted on, at most; more would not change ten weights.
MAX_TRAINING_ROWS = 20_000
# Most that a site or section may be believed to differ: weights of the priors, in documents.
LEAST_STRENGTH, MOST_STRENGTH = 10.0, 1000.0


def with_features(docs: DataFrame, text: str, into: str) -> DataFrame:
    """``docs`` with the array ``into`` of FEATURES: ratios over the whole text, all 0 for an empty one.

    Shares of symbols, capitals and digits among the characters, words per character, the share
    of words that are different, and one over the square root of the length.
    """
    body, words = free_name(docs, "_body"), free_name(docs, "_words")
    length = F.length(body)
    share = lambda pattern: (length - F.length(F.regexp_replace(body, pattern, ""))) / length
    values = (share(r"[#*$%&|<>!]"), share(r"\p{Lu}"), share("[0-9]"), F.size(words) / length,
              F.size(F.array_distinct(words)) / F.size(words), 1 / F.sqrt(length))
    return (docs.withColumn(body, F.coalesce(F.col(text), F.lit(""))).withColumn(words, F.split(body, r"[ \t-\r]+"))
            .withColumn(into, F.when(length > 0, F.array(*[v.cast("double") for v in values]))
                        .otherwise(F.array(*[F.lit(0.0) for _ in values])))
            .drop(body, words))


@dataclass(frozen=True)
class TextModel:
    """Weights of a logistic regression over FEATURES."""

    weights: tuple[float, ...]
    intercept: float

    def with_log_odds(self, docs: DataFrame, text: str, into: str) -> DataFrame:
        """``docs`` with the log odds ``into`` that a document is good, by its text alone."""
        features = free_name(docs, "_features")
        odds = F.aggregate(F.zip_with(features, F.array(*map(F.lit, self.weights)), lambda x, w: x * w),
                           F.lit(self.intercept), lambda total, x: total + x)
        return with_features(docs, text, features).withColumn(into, odds).drop(features)


def fit_text_model(labelled: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> TextModel:
    """Fit on rows with ``id``, ``text`` and ``label`` (0 or 1; others are left out), at most ``max_rows`` of them.

    The sample is drawn by a hash of the id, so it is the same in every run.
    """
    rows = with_features(labelled.where("label IN (0, 1)"), "text", "values").select("id", F.col("label").cast("double").alias("label"), "values")
    sample = written(rows.orderBy(F.xxhash64("id"), "id", "values").limit(max_rows), "training-rows")
    kinds = [row.label for row in sample.select("label").distinct().collect()]
    if len(kinds) < 2:  # nothing to tell apart: every document gets the only label there is
        return TextModel((0.0,) * len(FEATURES), -10.0 if kinds == [0.0] else 10.0)
    vectors = sample.select("label", array_to_vector("values").alias("features"))
    model = LogisticRegression(regParam=1e-4, maxIter=50).fit(vectors)
    return TextModel(tuple(map(float, model.coefficients)), float(model.intercept))


def _strength(groups: DataFrame, rate: str | float) -> float:
    """Weight of the prior, in documents, from how much group rates spread around ``rate`` (method of moments)."""
    p = F.greatest(F.least(F.col("s") / F.col("n"), F.lit(1 - 1e-6)), F.lit(1e-6))
    prior = F.lit(rate) if isinstance(rate, float) else F.col(rate)
    row = groups.agg(F.sum(F.col("n") * (p - prior) ** 2).alias("spread"), F.sum(F.col("n") * prior * (1 - prior)).alias("noise"),
                     F.sum("n").alias("n"), F.count("*").alias("groups")).first()
    if not row.n or not row.noise:
        return MOST_STRENGTH
    # Chance alone makes the spread noise * groups / n; the rest is real difference.
    real = (row.spread - row.noise * row.groups / row.n) / row.noise
    return min(MOST_STRENGTH, max(LEAST_STRENGTH, 1 / real - 1 if real > 0 else MOST_STRENGTH))


def section_odds(scored: DataFrame) -> DataFrame:
    """Per ``site`` and ``section``: the log odds by which its documents differ from the corpus.

    ``scored`` has ``site``, ``section`` (NULL is a value of its own) and ``p``, the probability
    that a document is good. Everything is summed by group, over all documents.
    """
    sections = written(scored.groupBy("site", "section").agg(F.count("*").alias("n"), F.sum("p").alias("s")), "sections")
    sites = sections.groupBy("site").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    overall = sections.agg(F.sum("s") / F.sum("n")).first()[0]
    rate = min(1 - 1e-6, max(1e-6, 0.5 if overall is None else float(overall)))
    weight = _strength(sites, rate)
    sites = sites.select(F.col("site").alias("of"), ((F.col("s") + weight * rate) / (F.col("n") + weight)).alias("site_rate"))
    joined = written(sections.join(sites, F.col("site").eqNullSafe(F.col("of"))).drop("of"), "sections")
    weight = _strength(joined, "site_rate")
    posterior = (F.col("s") + weight * F.col("site_rate")) / (F.col("n") + weight)
    logit = lambda p: F.log(p / (1 - p))
    return joined.select("site", "section", (logit(posterior) - logit(F.lit(rate))).alias("shift"))


def chance(log_odds: Column) -> Column:
    """The probability that belongs to ``log_odds``."""
    return 1 / (1 + F.exp(-F.greatest(F.least(log_odds, F.lit(30.0)), F.lit(-30.0))))


def with_quality(docs: DataFrame, odds: str, site: str, section: str, into: str) -> DataFrame:
    """``docs`` with the probability ``into`` that a document is good, by its text's ``odds``, site and section."""
    scored = docs.select(F.col(site).alias("site"), F.col(section).alias("section"), chance(F.col(odds)).alias("p"))
    own = [free_name(docs, n) for n in ("_site", "_section", "_shift")]
    shifts = written(section_odds(scored), "site-odds").toDF(*own)
    return (docs.join(shifts, docs[site].eqNullSafe(F.col(own[0])) & docs[section].eqNullSafe(F.col(own[1])), "left")
            .withColumn(into, chance(F.col(odds) + F.coalesce(own[2], F.lit(0.0)))).drop(*own))


def labelled_documents(spark: SparkSession, root: str) -> DataFrame:
    """``id``, ``text`` and quality ``label`` of the stored documents that have one."""
    labels = read_corpus_table(spark, root, "labels").select("doc_id", F.col("quality").alias("label"))
    # The sample is drawn before texts are joined, so that few texts move.
    labels = labels.where("label IN (0, 1)").orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TRAINING_ROWS)
    docs = read_corpus_table(spark, root, "documents").select("doc_id", "text")
    return docs.join(F.broadcast(written(labels, "labels")), "doc_id").select(F.col("doc_id").alias("id"), "text", "label")


def keep_good(docs: DataFrame, model: TextModel, site: str = "source", section: str = "lang", text: str = "text",
              least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that are good with a probability of ``least`` or more, with their columns unchanged."""
    odds, quality = free_name(docs, "_odds"), free_name(docs, "_quality")
    judged = with_quality(model.with_log_odds(docs, text, odds), odds, site, section, quality)
    return judged.where(F.col(quality) >= least).drop(odds, quality)


def classify_documents(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each stored document is good, and whether it is kept."""
    model = fit_text_model(labelled_documents(spark, root))
    docs = read_corpus_table(spark, root, "documents").select("doc_id", "text", "source", "lang")
    scored = written(model.with_log_odds(docs, "text", "text_odds").drop("text"), "text-odds")
    judged = with_quality(scored, "text_odds", "source", "lang", "quality")
    return judged.select("doc_id", "source", "lang", "text_odds", "quality", (F.col("quality") >= 0.5).alias("kept"))
