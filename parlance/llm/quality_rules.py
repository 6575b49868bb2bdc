"""Quality rules that vote, instead of a list of rules that all must pass.

Counts of each text feed rules that vote for or against it or abstain; a label
model weighs the votes.  Everything runs in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlance.llm.label_model import fit_label_model
from parlance.llm.storage import written

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED = 0.5

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# Per rule: what it measures, up to where it votes for a text and from where against it.
RULES: dict[str, tuple[str, float, float]] = {
    "few_symbols": ("n_symbols / nullif(word_chars, 0)", 0.03, 0.10),
    "few_words_with_symbols": ("n_symbol_words / nullif(n_words, 0)", 0.10, 0.30),
    "mostly_letters": ("1 - n_letters / nullif(word_chars, 0)", 0.12, 0.22),
    "few_capitals": ("n_capitals / nullif(word_chars, 0)", 0.20, 0.50),
    "few_exclamations": ("n_marks / nullif(n_words, 0)", 0.10, 0.40),
    "little_repetition": ("n_repeat_words / nullif(n_words, 0)", 0.15, 0.40),
    "few_repeated_lines": ("n_dup_lines / nullif(n_lines, 0)", 0.10, 0.30),
    "usual_word_length": ("abs(ln(word_chars / nullif(n_words, 0) / 5.5))", 0.50, 0.90),
}


def quality_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts over each whole text; a null text counts as empty.

    Words are runs of other than ASCII white space.  ``word_chars``: code points in
    words.  ``n_symbols``: characters of ``#*$%&|<>``.  ``n_dup_lines``: lines with a
    word that equal an earlier line.  ``n_repeat_words``: words inside a window of
    three words that occurs more than once in the text.  Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"),
                        F.filter(F.split(text, SPACE), lambda w: w != "").alias("words"),
                        F.regexp_replace(text, f"[^!{SYMBOLS}A-Z]++", "").alias("marks"),
                        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    n_words = F.size("words")
    hashes = F.when(n_words >= 3, F.transform(
        F.sequence(F.lit(0), n_words - 3),
        lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2))))
    return (_with_repeated_words(split.withColumn("windows", hashes))
            .select("doc_id", n_words.cast("long").alias("n_words"),
                    F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                    F.length(F.regexp_replace("text", r"[^\p{L}\p{M}]++", "")).cast("long").alias("n_letters"),
                    F.size(F.filter("words", lambda w: w.rlike(f"[{SYMBOLS}]"))).cast("long").alias("n_symbol_words"),
                    _only(f"[^{SYMBOLS}]++").alias("n_symbols"),
                    (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                    "n_repeat_words",
                    F.size("lines").cast("long").alias("n_lines"),
                    _only("[^A-Z]++").alias("n_capitals"),
                    _only("[^!]++").alias("n_marks")))


def quality_verdicts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The counts of each text, ``base_failed``, ``quality`` and ``kept``.

    ``base_failed``: under 50 words, or over half of the words in repeated windows.
    ``quality`` is the probability that the text is good by the label model, fitted
    to all texts with words; ``kept`` needs a probability of one half.
    """
    counts = written(quality_counts(docs, id_col, text_col), "quality_counts")
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    votes = counts.withColumn("base_failed", failed).withColumns(
        {rule: _vote(F.expr(measure), good, bad) for rule, (measure, good, bad) in RULES.items()})
    model = fit_label_model(votes.where("n_words > 0"), list(RULES))
    return (votes.withColumn("quality", model.probability())
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))
            .select("doc_id", *COUNTS, "base_failed", "kept", "quality", *RULES))


def _vote(measure: Column, good: float, bad: float) -> Column:
    """1 up to ``good``, -1 from ``bad``, else 0; a measure that is undefined abstains."""
    return F.when(measure <= good, 1).when(measure >= bad, -1).otherwise(0)


def _only(others: str) -> Column:
    """How many of the text's symbols, capitals and exclamation marks are left without ``others``."""
    return F.length(F.regexp_replace("marks", others, "")).cast("long")


def _with_repeated_words(texts: DataFrame) -> DataFrame:
    """Add ``n_repeat_words`` from ``windows``, the hash of each three-word window in order.

    Sorted by hash, equal windows stand next to each other.  Their places, in order
    again, each add the words that the window before did not cover.
    """
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    by_hash = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))

    def beside(i: Column) -> Column:
        own = F.get("by_hash", i)["hash"]
        return (own == F.get("by_hash", i - 1)["hash"]) | (own == F.get("by_hash", i + 1)["hash"])

    again = F.filter(F.sequence(F.lit(0), F.size("by_hash") - 1), beside)
    places = F.sort_array(F.transform(again, lambda i: F.get("by_hash", i)["place"]))
    covered = F.aggregate(
        places, F.struct(F.lit(-3).alias("last"), F.lit(0).alias("words")),
        lambda done, at: F.struct(at.alias("last"), (done["words"] + F.least(F.lit(3), at - done["last"])).alias("words")),
        lambda done: done["words"])
    return (texts.withColumn("by_hash", F.when(repeats, by_hash))
            .withColumn("n_repeat_words", F.when(F.col("by_hash").isNull(), 0).otherwise(covered).cast("long")))
