"""How far each source's vocabulary lies from that of the other sources in its language.

Documents become exact sparse count vectors over the terms that enough documents of their language
hold, vectors are summed per source, and sources are compared through their smoothed term shares.
All arithmetic is on whole numbers, so results don't depend on how Spark splits the work.
"""

from __future__ import annotations

import string

import pyarrow as pa
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: What separates terms: ASCII characters that are no letters.
BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Shares are counted in parts of this number.
UNIT = 1_000_000_000
MAX_TERMS = 2**31 - 1


def ascii_lower(text: Column) -> Column:
    """The text with A-Z in lower case and all other characters as they are."""
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def share(count: str, total: str, n_terms: str) -> Column:
    """A term's share of a group's ``total`` occurrences in parts of UNIT, smoothed by two occurrences per term."""
    return F.expr(f"1 + ({UNIT}BD * ({count} + 2)) div ({total} + 2 * {n_terms})")


def distance(p: str, q: str) -> str:
    """SQL for how much one term adds to the divergence of two groups with shares p and q."""
    return f"(({p} - {q}) * ({p} - {q}) div ({p} + {q}))"


def term_counts(documents: DataFrame, min_documents: int) -> tuple[DataFrame, DataFrame]:
    """(lang, source, index, n) with n > 0, and (index, lang, term) for the terms kept.

    ``documents`` has columns lang, source and text.  Terms carry their language, so one vocabulary
    serves all languages and each language keeps its own terms.  The vocabulary is held by the driver and
    every executor; it grows with the number of frequent words, not with the documents.
    """
    terms = documents.select("lang", "source", F.transform(
        F.array_remove(F.split(ascii_lower(F.col("text")), BETWEEN_TERMS), ""),
        lambda term: F.concat("lang", F.lit(" "), term)).alias("terms"))
    model = CountVectorizer(inputCol="terms", outputCol="vector", minDF=float(min_documents),
                            vocabSize=MAX_TERMS).fit(terms)
    vector = F.unwrap_udt("vector")
    counts = (model.transform(terms)
              .select("lang", "source", F.explode(F.arrays_zip(vector["indices"].alias("index"), vector["values"].alias("n"))).alias("entry"))
              .groupBy("lang", "source", "entry.index").agg(F.sum("entry.n").cast("long").alias("n")))
    kept = [word.rpartition(" ") for word in model.vocabulary]
    vocabulary = documents.sparkSession.createDataFrame(pa.table({
        "index": pa.array(range(len(kept)), pa.int32()), "lang": pa.array([lang for lang, _, _ in kept], pa.string()),
        "term": pa.array([term for _, _, term in kept], pa.string())}))
    return counts, vocabulary


def source_divergence(documents: DataFrame, lang_column: str = "lang", source_column: str = "source",
                      text_column: str = "text", min_documents: int = 10, top_terms: int = 10) -> DataFrame:
    """(lang, source, part, item, value, rank) per pair of sources and per telling term of a source.

    Part ``pair`` holds each other source of the language, the most divergent first.  Part ``term``
    holds the ``top_terms`` terms that a source uses more than its language does.  Ties go by item in
    byte order.  Nulls in the three columns count as empty texts; sources without any kept term are
    compared like others, a language without kept terms has distance 0 between its sources, and an
    empty table gives no rows.
    """
    rows = documents.select(*(F.coalesce(F.col(column).cast("string"), F.lit("")).alias(name) for column, name in
                              ((lang_column, "lang"), (source_column, "source"), (text_column, "text"))))
    counts, vocabulary = term_counts(rows, min_documents)
    counts = counts.checkpoint()
    n_terms = vocabulary.groupBy("lang").agg(F.count("*").alias("n_terms"))
    groups = (rows.select("lang", "source").distinct()
              .join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
              .join(n_terms, "lang", "left").na.fill(0, ["total", "n_terms"]).checkpoint())
    shares = (counts.join(groups, ["lang", "source"])
              .select("lang", "source", "index", "n", share("n", "total", "n_terms").alias("p")))
    return pair_distances(groups, shares).unionByName(telling_terms(groups, shares, vocabulary, top_terms))


def pair_distances(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """The distance of every two sources of a language, over all its terms.

    Most terms are absent from most sources and then have the same share there.  So a pair starts
    as if all terms were absent from both; each source's own terms and then the shared ones correct that.
    """
    side = groups.filter("n_terms > 0").withColumn("absent", share("0", "total", "n_terms"))
    one, other = (side.select("lang", "n_terms", F.col("source").alias(f"source_{k}"), F.col("absent").alias(f"absent_{k}"))
                  for k in "ab")
    pairs = one.join(other.drop("n_terms"), "lang").filter("source_a <> source_b").withColumn(
        "none", F.expr(distance("absent_a", "absent_b")))
    # How often each share occurs in a source is enough for the terms of one side.
    own = (shares.groupBy("lang", F.col("source").alias("source_a"), "p").agg(F.count("*").alias("n_terms_p"))
           .join(pairs, ["lang", "source_a"])
           .select("lang", "source_a", "source_b", F.expr(f"n_terms_p * ({distance('p', 'absent_b')} - none)").alias("value")))
    a, b = (shares.select("lang", "index", F.col("source").alias(f"source_{k}"), F.col("p").alias(f"p_{k}")) for k in "ab")
    shared = (a.join(b, ["lang", "index"]).filter("source_a < source_b").join(pairs, ["lang", "source_a", "source_b"])
              .select("lang", "source_a", "source_b", F.expr(
                  f"{distance('p_a', 'p_b')} - {distance('p_a', 'absent_b')} - {distance('absent_a', 'p_b')} + none").alias("value")))
    start = pairs.filter("source_a < source_b").select("lang", "source_a", "source_b", F.expr("n_terms * none").alias("value"))
    without_terms = groups.filter("n_terms = 0").select("lang", "source")
    nothing = (without_terms.toDF("lang", "source_a").join(without_terms.toDF("lang", "source_b"), "lang")
               .filter("source_a < source_b").select("lang", "source_a", "source_b", F.lit(0).cast("long").alias("value")))
    total = (start.union(own.select("lang", F.least("source_a", "source_b"), F.greatest("source_a", "source_b"), "value"))
             .union(shared).union(nothing).groupBy("lang", "source_a", "source_b").agg(F.sum("value").alias("value")))
    return (total.selectExpr("lang", "value", "inline(array(named_struct('source', source_a, 'item', source_b), "
                             "named_struct('source', source_b, 'item', source_a)))")
            .select("lang", "source", F.lit("pair").alias("part"), "item", "value").withColumn("rank", place()))


def telling_terms(groups: DataFrame, shares: DataFrame, vocabulary: DataFrame, top_terms: int) -> DataFrame:
    """The terms that stand out most in each source against its whole language."""
    language = groups.groupBy("lang").agg(F.sum("total").alias("total"), F.first("n_terms").alias("n_terms"))
    usual = (shares.groupBy("lang", "index").agg(F.sum("n").alias("n")).join(language, "lang")
             .select("lang", "index", share("n", "total", "n_terms").alias("q")))
    return (shares.join(usual, ["lang", "index"]).filter("p > q").join(vocabulary.drop("lang"), "index")
            .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                    F.expr(distance("p", "q")).alias("value"))
            .withColumn("rank", place()).filter(F.col("rank") <= top_terms))


def place() -> Column:
    return F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
