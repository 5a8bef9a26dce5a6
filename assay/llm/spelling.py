"""Grouping spelling variants: words one edit apart, each led to the far more frequent form.

The letters of a word form a multiset, seen as a vector with a place for every letter and
occurrence. One inserted or deleted letter changes one place of it, one replaced letter two. The
letters are partitioned into groups; dropping all choices of as many groups as places may differ
leaves, for at least one choice, equal letters. Joins on what is left find all near words, and an
edit distance confirms them.
"""

from __future__ import annotations

import string
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assay.llm.storage import materialize
from assay.sources import read_raw

# More groups make shorter candidate lists and more rows to join.
GROUPS = 8


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and all other letters as they are."""
    return F.when(text.rlike("[^\\x00-\\x7F]"), F.translate(text, string.ascii_uppercase, string.ascii_lowercase)).otherwise(F.lower(text))


def latin_words(docs: DataFrame, shortest: int) -> DataFrame:
    """``doc_id`` and ``word`` for every word of ``docs`` (``doc_id``, ``text``) with ``shortest`` letters or more.

    Words are maximal runs of Latin letters, A-Z in lower case. A null text has none.
    """
    runs = F.regexp_extract_all(F.col("text").cast("string"), F.lit(f"[A-Za-z\\u00C0-\\u00FF]{{{shortest},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).select("doc_id", lower_ascii(F.col("word")).alias("word"))


def count_words(words: DataFrame, shortest: int, least: int) -> DataFrame:
    """``word`` and ``n`` for the words of at least ``shortest`` letters that occur ``least`` times."""
    return words.where(F.char_length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)


def letter_groups(words: DataFrame, groups: int = GROUPS) -> list[str]:
    """The letters of ``words`` in groups of about equal use. There are few letters in any number of words."""
    use = words.select(F.explode(F.split("word", "")).alias("letter")).groupBy("letter").count().collect()
    out, load = [""] * groups, [0] * groups
    for letter, n in sorted(use, key=lambda r: (-r["count"], r["letter"])):
        i = load.index(min(load))
        out[i] += letter
        load[i] += n
    return out


def one_edit_pairs(words: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` (with their ``a_n`` and ``b_n``) of ``words`` that are exactly one edit apart, each pair once."""
    groups = letter_groups(words)
    letters = words.select("word", "n", F.char_length("word").alias("length"), F.array_join(F.array_sort(F.split("word", "")), "").alias("letters"))

    def signed(rows: DataFrame, dropped: int, length: Column) -> DataFrame:
        """A row per word and choice of ``dropped`` groups, with a signature of length and letters left."""
        choices = [F.struct(F.lit(i).alias("choice"), F.translate("letters", "".join(choice), "").alias("left"))
                   for i, choice in enumerate(combinations(groups, dropped))]
        return rows.select("word", "n", length.alias("size"), F.explode(F.array(*choices)).alias("c")).select(
            "word", "n", F.xxhash64("size", "c.choice", "c.left").alias("signature"))

    def met(left: DataFrame, right: DataFrame, condition: Column) -> DataFrame:
        # Spark sizes both sides as if no row had been multiplied, and would send millions of rows to every task through the driver.
        return (left.alias("l").join(right.hint("merge").alias("r"), (F.col("l.signature") == F.col("r.signature")) & condition)
                .select(F.col("l.word").alias("a"), F.col("l.n").alias("a_n"), F.col("r.word").alias("b"), F.col("r.n").alias("b_n")))

    one_edit = F.levenshtein(F.col("l.word"), F.col("r.word"), 1) == 1
    same = signed(letters, 2, F.col("length"))
    replaced = met(same, same, (F.col("l.word") < F.col("r.word")) & one_edit)
    inserted = met(signed(letters, 1, F.col("length") + 1), signed(letters, 1, F.col("length")), one_edit)
    return replaced.unionByName(inserted).distinct()


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``word``, ``other`` (both ways, with the other's ``other_n``) that are exactly one edit apart.

    ``words`` has distinct ``word`` and ``n``. An edit inserts, deletes or replaces one letter.
    """
    pairs = materialize(one_edit_pairs(words), "near-words")
    return (pairs.select(F.col("a").alias("word"), F.col("b").alias("other"), F.col("b_n").alias("other_n"))
            .unionAll(pairs.select("b", "a", "a_n")))


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of the chain of forms that starts at each word.

    ``forms`` has ``word`` and its ``form``, which must not lead back to it. Each round doubles
    the steps taken, so the rounds grow with the logarithm of the longest chain.
    """
    roots = materialize(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialize(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        roots = moved.drop("moved")
        if not moved.where("moved").limit(1).count():
            return roots


def group_spellings(words: DataFrame, ratio: int = 5) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of distinct ``words`` (``word``, ``n``).

    A word's form is its most frequent near word, ties going to the first in code point order, if
    that is at least ``ratio`` times as frequent (above 1, so chains end). ``root`` is where the forms lead: the word itself if it has none.
    """
    words = materialize(words, "counted-words")
    best = F.min(F.struct((-F.col("other_n")).alias("n"), F.col("other").alias("form"))).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    held = -F.col("best.n") >= ratio * F.col("n")
    found = materialize(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(held, F.col("best.form")).alias("form"), F.when(held, -F.col("best.n")).alias("form_n")), "spelling-forms")
    roots = follow_forms(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def run_group_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants among the words of six letters or more that occur five times in all documents."""
    return group_spellings(count_words(latin_words(read_raw(spark, data_dir, "documents"), 6), 6, 5))
