"""Quality rules: a table of thresholds on text ratios, compiled into one Spark projection.

Every measure is a built-in column expression, so documents are judged where they are read:
no shuffle, no Python and no model. A document is judged on its whole text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cirrus.llm.common import free_name, read_corpus_table

# A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
# carriage return.
SPACES = r"[\x20\x09-\x0D]+"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in a is that for it on with as was be by are this from at "
    "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als "
    "de la le et les des en un du une que est pour qui dans par pas au sur ne "
    "el y los se del las por con no su para es al lo como más o pero sus"
).split()


@dataclass(frozen=True)
class Threshold:
    """A document passes when ``low <= count / per <= high``; without ``per`` the count itself is compared."""

    name: str
    count: str
    per: str | None
    low: float
    high: float


# Ratios of ordinary prose lie well inside these bounds in all four languages.
THRESHOLDS = (
    Threshold("mean_word_length", "word_chars", "n_words", 2.0, 20.0),
    Threshold("symbols_per_word", "n_symbols", "n_words", 0.0, 0.3),
    Threshold("exclamations_per_word", "n_exclamations", "n_words", 0.0, 0.5),
    Threshold("distinct_stop_words", "n_stop_words", None, 2.0, float("inf")),
    Threshold("duplicate_lines", "n_dup_lines", "n_lines", 0.0, 0.5),
)


MEASURES = ("n_words", "word_chars", "n_symbols", "n_exclamations", "n_lines", "n_dup_lines", "n_repeat_words", "n_stop_words")


def _repeated_words(windows: str) -> Column:
    """Words covered by windows that occur at least twice, from the sorted (hash, start) pairs.

    Equal windows are neighbours there, so comparing each with the next one finds them all.
    """
    return F.expr(f"""
        size(array_distinct(flatten(transform(
            flatten(array_compact(transform({windows}, (w, i) ->
                if(w.h = get({windows}, i + 1).h, array(w.p, get({windows}, i + 1).p), NULL)))),
            p -> array(p, p + 1, p + 2)))))""")


def measure(docs: DataFrame, text: str = "text", prefix: str = "") -> DataFrame:
    """``docs`` with counts over the whole text, each named ``prefix`` plus a name of MEASURES.

    n_words, word_chars (code points in words), n_symbols, n_exclamations, n_lines (lines with a
    word), n_dup_lines (those equal to an earlier one), n_repeat_words (words inside three-word
    windows found twice or more) and n_stop_words (different stop words). A NULL text counts as
    empty; a column of ``docs`` with the name of a count is replaced. Windows are compared by a
    64-bit hash of their words.
    """
    body, words, hashes, windows, lines = (free_name(docs, n) for n in ("_body", "_words", "_hashes", "_windows", "_lines"))
    stop_words = F.array(*[F.lit(w) for w in dict.fromkeys(STOP_WORDS)])
    removed = lambda characters: F.length(body) - F.length(F.regexp_replace(body, f"[{characters}]", ""))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": removed(SYMBOLS),
        "n_exclamations": F.length(body) - F.length(F.replace(body, F.lit("!"), F.lit(""))),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.when(F.col(windows).isNull(), 0).otherwise(_repeated_words(windows)),
        "n_stop_words": F.size(F.array_intersect(words, stop_words)),
    }
    return (
        docs.withColumn(body, F.coalesce(F.col(text), F.lit("")))
        .withColumns({words: F.array_remove(F.split(body, SPACES), ""),
                      lines: F.filter(F.split(body, "\n"), lambda line: line.rlike(WORD_CHARACTER))})
        # The hashes and the sorted windows are used several times, so each is a column of its
        # own: Spark then computes it once for a row.
        .withColumn(hashes, F.expr(f"""
            transform(slice({words}, 1, greatest(size({words}) - 2, 0)),
                      (w, i) -> xxhash64(w, {words}[i + 1], {words}[i + 2]))"""))
        .withColumn(windows, F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), F.expr(
            f"sort_array(transform({hashes}, (h, i) -> struct(h AS h, i AS p)))")))
        .withColumns({prefix + name: count.cast("long") for name, count in counts.items()})
        .drop(body, words, hashes, windows, lines)
    )


def base_failed(prefix: str = "") -> Column:
    """Too short to judge, or mostly repetition: fewer than 50 words, or over half of them repeated."""
    n_words, repeated = F.col(f"{prefix}n_words"), F.col(f"{prefix}n_repeat_words")
    return (n_words < 50) | (100 * repeated > 50 * n_words)


def broken_rules(prefix: str = "", thresholds: tuple[Threshold, ...] = THRESHOLDS) -> Column:
    """Names of the thresholds that a document misses: the table compiled into one expression.

    A ratio with nothing to divide by breaks no rule.
    """
    def missed(rule: Threshold) -> Column:
        value = F.col(prefix + rule.count).cast("double")
        if rule.per:
            value = value / F.nullif(F.col(prefix + rule.per), F.lit(0))
        return F.when(~value.between(rule.low, rule.high), F.lit(rule.name))

    return F.array_compact(F.array(*[missed(rule) for rule in thresholds]))


def passes(prefix: str = "", thresholds: tuple[Threshold, ...] = THRESHOLDS) -> Column:
    """True for a document that is long enough, not mostly repetition, and misses no threshold."""
    return ~base_failed(prefix) & (F.size(broken_rules(prefix, thresholds)) == 0)


def keep_well_formed(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass every rule, with their columns unchanged."""
    prefix = "_quality_"
    while any(c.lower().startswith(prefix) for c in docs.columns):
        prefix = "_" + prefix
    # A row number is never computed twice, so Spark filters above it and measures each text once.
    # Otherwise it would repeat the measures inside the filter, and theirs inside each other.
    measured = measure(docs, text, prefix).withColumn(prefix + "row", F.monotonically_increasing_id())
    return measured.where(passes(prefix) & (F.col(prefix + "row") >= 0)).select(*docs.columns)


def judge_documents(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every stored document: which ones fail, and on which rules."""
    docs = read_corpus_table(spark, root, "documents").select("doc_id", "text")
    return measure(docs).select("doc_id", *MEASURES, base_failed().alias("base_failed"), passes().alias("kept"),
                                broken_rules().alias("broken_rules"))
