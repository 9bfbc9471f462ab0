"""Line-first cleaning: lines that read like navigation, boilerplate or noise go, and a document goes with
them when too little is left.

Everything is built from SQL functions on the row's own text, so there is no shuffle and no Python.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftway.llm.texts import beside

#: Tab, line feed, vertical tab, form feed and carriage return separate words like spaces.
WORD_GAPS = "\t\n\x0b\f\r"
SYMBOLS = "[#*$%&|<>]"
#: Signs that separate the entries of menus, breadcrumbs and link lists.
MENU_SIGNS = "[|»›•·]"
SHOUTS = "[!?]"
#: Phrases of notices and page furniture, in lower case.
BOILERPLATE = [
    "all rights reserved", "terms of use", "terms of service", "privacy policy", "cookie policy", "uses cookies",
    "accept cookies", "sign in to", "log in to", "subscribe to", "newsletter", "click here", "read more", "follow us",
    "skip to content", "enable javascript", "back to top", "powered by", "page not found", "lorem ipsum",
]


def split_words(text: Column) -> Column:
    """The words of a text, in order; none if it is null."""
    spaced = F.coalesce(text, F.lit(""))
    for gap in WORD_GAPS:
        spaced = F.replace(spaced, F.lit(gap), F.lit(" "))
    return F.array_remove(F.split(spaced, " "), "")


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` for a use that refers to the value within a lambda, where it would be computed per element."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_window_words(words: Column, window: int = 3) -> Column:
    """Number of words that lie in a window of ``window`` words found twice or more in the list.

    Windows are compared by 64-bit hashes.  Sorted by hash, equal windows are neighbours; the words they
    cover are then counted in order of position, each once.
    """
    def repeated(hashes: Column) -> Column:
        """Positions of the windows that occur twice or more.

        Sorted by hash, with the position in place of the highest bits, equal windows are neighbours.
        """
        def positions(size: Column) -> Column:
            def same(a: Column, b: Column) -> Column:
                return F.get(hashes, (a % size).cast("int")) == F.get(hashes, (b % size).cast("int"))

            keys = F.sort_array(F.transform(hashes, lambda one, at: F.abs(one % F.floor(F.lit(1 << 62) / size)) * size + at))
            found = computed_once(keys, lambda keys: F.filter(
                keys, lambda key, i: same(key, F.get(keys, i + 1)) | same(key, F.get(keys, i - 1))))
            return F.sort_array(F.transform(found, lambda key: (key % size).cast("int")))

        return computed_once(F.size(hashes).cast("long"), positions)

    single = F.transform(words, lambda word: F.xxhash64(word))
    hashes = computed_once(single, lambda single: F.transform(
        F.slice(single, 1, F.greatest(F.size(single) - window + 1, F.lit(0))),
        lambda first, at: F.xxhash64(first, *(F.get(single, at + i) for i in range(1, window)))))
    starts = computed_once(hashes, lambda hashes: F.when(
        F.size(F.array_distinct(hashes)) < F.size(hashes), repeated(hashes)).otherwise(F.array().cast("array<int>")))
    return F.aggregate(
        starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda done, at: F.struct((done["n"] + at + window - F.greatest(done["end"], at)).alias("n"),
                                  (at + window).alias("end")),
        lambda done: done["n"])


def line_passes(line: Column, max_symbol_share: float = 0.1, short: int = 200) -> Column:
    """Whether a line is running text.

    It fails with too large a share of symbols, with an exclamation or question mark for every second
    word or more, with a menu sign for every fourth word or more, as a line of several words in capitals,
    or with a boilerplate phrase in up to ``short`` bytes.  Lines without a word pass.
    """
    n_words = F.regexp_count(line, F.lit(" ")) + 1
    marked = line.rlike("[#*$%&|<>»›•·!?]") & (
        (F.regexp_count(line, F.lit(SYMBOLS)) > max_symbol_share * F.octet_length(line))
        | (F.regexp_count(line, F.lit(SHOUTS)) * 2 > n_words + 1)
        | (F.regexp_count(line, F.lit(MENU_SIGNS)) * 4 > n_words))
    capitals = (F.upper(line) == line) & (F.lower(line) != line) & (n_words > 3)
    furniture = (F.octet_length(line) <= short) & computed_once(F.lower(line), lambda lowered: reduce(
        or_, (F.contains(lowered, F.lit(phrase)) for phrase in BOILERPLATE)))
    return ~(marked | capitals | furniture)


def clean_lines(documents: DataFrame, text_column: str = "text", min_words: int = 50, max_repeated: float = 0.5,
                max_lost: float = 0.5) -> DataFrame:
    """``documents`` with the cleaned text and a struct column ``quality``.

    ``clean_text`` has the lines that pass, in order; null if the text is null.  ``quality`` holds n_words,
    word_chars (characters in words), n_symbols, n_dup_lines (lines with a word that equal an earlier one),
    n_repeat_words (words in three-word windows found twice or more), base_failed (fewer than ``min_words``
    words, or more than the share ``max_repeated`` of them repeated) and kept.  A document is kept if it
    passes the base rules and its failing lines hold at most the share ``max_lost`` of its word characters.
    Null and empty texts have no words and are not kept.
    """
    text = F.col("text")
    staged = documents.select(F.struct("*").alias("row"), F.col(text_column).alias("text"))
    staged = staged.withColumn("words", split_words(text)).withColumn("lines", F.split(text, "\n"))
    staged = staged.withColumn("clean_text", F.array_join(F.filter("lines", lambda line: line_passes(line)), "\n"))
    written = F.filter("lines", lambda line: line.rlike(r"[^ \t-\r]"))
    staged = staged.withColumn("quality", F.struct(
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.coalesce(F.regexp_count(text, F.lit(SYMBOLS)), F.lit(0)).cast("long").alias("n_symbols"),
        F.coalesce(F.size(written) - F.size(F.array_distinct(written)), F.lit(0)).cast("long").alias("n_dup_lines"),
        repeated_window_words(F.col("words")).cast("long").alias("n_repeat_words"),
    ))
    quality = F.col("quality")
    failed = (quality["n_words"] < min_words) | (quality["n_repeat_words"] > max_repeated * quality["n_words"])
    left = F.char_length(F.array_join(split_words(F.col("clean_text")), ""))
    kept = ~failed & (left >= (1 - max_lost) * quality["word_chars"])
    judged = staged.withColumn("quality", quality.withField("base_failed", failed).withField("kept", kept))
    return beside(judged, "row", "clean_text", "quality")
