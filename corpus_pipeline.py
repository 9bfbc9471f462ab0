"""From raw documents to training tokens: every stage reads what the one before kept.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is written as Parquet and read
again as the next stage's input.  All but the last return the columns of the documents they were given,
whatever their names.  An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftway.llm import contamination, languages, near_duplicates, personal_data, tokens
from driftway.session import new_work_dir
from driftway.sources.tables import read_table


def packed(docs: DataFrame) -> DataFrame:
    """The documents' texts, each with its whole row in ``row``."""
    return docs.select(F.struct("*").alias("row"), "text")


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sets ``lang`` to the language found in the text and drops documents without any letter.

    Null and empty texts have no letter.  The model learns from the documents that have a language; with
    none, all documents stay as they are.
    """
    model = languages.fit(docs.select("doc_id", "text", "lang"))
    if not model.families:
        return docs
    found = languages.identify(packed(docs), model).filter(F.col("language.code") != languages.UNDETERMINED)
    return found.select(F.col("row").withField("lang", F.col("language.code")).alias("row")).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates.

    Texts without words are near duplicates of each other.
    """
    return near_duplicates.without_near_duplicates(docs, shingle_words=3, max_bits=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that contain a passage of a benchmark item; null and empty texts contain none."""
    found = contamination.find_contamination(packed(docs), read_table(spark, data_dir, "benchmark"))
    return found.filter(F.size("contamination.hits") == 0).select("row.*")


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Puts placeholders where texts hold personal data; ``n_chars`` follows the new text.  Null texts stay null."""
    clean = personal_data.redact_personal_data(docs)
    return clean.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else clean


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Ids of each document's tokens, packed as little-endian unsigned 32-bit integers, and their number.

    Null and empty texts have none.
    """
    encoded = tokens.encode_texts(docs, tokens.broadcast_ranks(spark))
    return encoded.select("doc_id", "lang", "source", tokens.token_count("ids").alias("n_tokens"), "ids")


STAGES = [
    ("identify_language", identify_language),
    ("drop_near_duplicates", drop_near_duplicates),
    ("drop_contaminated", drop_contaminated),
    ("redact_personal_data", redact_personal_data),
    ("encode_tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tokens of the documents that all stages keep, read from the last stage's Parquet files."""
    folder = new_work_dir(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}-{name}")
        docs = spark.read.parquet(f"{folder}/{number}-{name}")
    return docs
