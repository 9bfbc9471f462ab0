"""Each operator applied to the tables of a data folder, with its results as plain columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftway.llm import (chats, contamination, divergence, languages, near_duplicates, personal_data, quality, repeats,
                          shards, shared_shingles, tokens, urls, web_pages)
from driftway.sources.tables import read_table

URL_RULES = [
    urls.Rule("allow", "org", "/"),
    urls.Rule("block", "example.org", "/es/"),
    urls.Rule("block", "example.org", "/en/1"),
    urls.Rule("allow", "com", "/fr/"),
    urls.Rule("block", "com", "/de/"),
]
N_SHARDS = 8


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and the smallest id of its group of near duplicates."""
    found = near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, max_bits=2)
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = web_pages.extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"),
                        F.char_length("main_text").cast("long").alias("n_chars"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality figures of every document and whether line cleaning keeps it."""
    return quality.clean_lines(read_table(spark, data_dir, "documents")).select("doc_id", "quality.*")


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation that no longer one contains, as one text."""
    return chats.render_conversations(read_table(spark, data_dir, "conversations"))


def document_tokens(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Number and digest of every document's tokens, and the digest of the bytes they decode to."""
    found = tokens.encode_and_decode(read_table(spark, data_dir, "documents"), tokens.broadcast_ranks(spark, ranks_path))
    return found.select(F.col("id").alias("doc_id"), tokens.token_count("ids").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document lie in passages of benchmark items, and of how many items."""
    found = contamination.find_contamination(read_table(spark, data_dir, "documents").select("doc_id", "text"),
                                             read_table(spark, data_dir, "benchmark"))
    hit = F.aggregate("contamination.hits", F.lit(0).cast("long"), lambda n, hit: n + hit["last"] - hit["first"] + 1)
    items = F.col("contamination.items")
    return found.select("doc_id", "contamination.n_words", hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
                        (F.size("contamination.hits") > 0).alias("contaminated"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and place in it; shards hold near equal bytes."""
    placed = shards.spread_over_shards(read_table(spark, data_dir, "documents"), N_SHARDS)
    return placed.select(F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of plain identifiers in every document, and where those and the disguised ones are."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    plain = F.filter("personal", lambda span: span["plain"])

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(plain, lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(joined(plain).cast("binary"), 256).alias("base_sha256"),
                        joined(F.col("personal")).alias("spans"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every page's URL is allowed, by rule or by a model trained on the URLs that rules decide."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    model = urls.fit(urls.labels_from_rules(pages, URL_RULES))
    return urls.judge(pages, URL_RULES, model).select("page_id", "judged.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's predicted language; one in five is held out of the fit to measure accuracy."""
    documents = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    model = languages.fit(documents.filter(~held_out).select("doc_id", "text", "lang"))
    return languages.identify(documents.select("doc_id", "text", held_out.alias("held_out")), model).select(
        "doc_id", "held_out", F.col("language.code").alias("lang_pred"), "language.score")


def source_vocabulary_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the vocabularies of a language's sources lie apart, and the terms that stand out in each."""
    return divergence.source_divergence(read_table(spark, data_dir, "documents"))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of each document among those that share most of their shingles, and the one to keep of each."""
    found = shared_shingles.similar_documents(read_table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id",
                        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def repeated_runs(documents: DataFrame) -> DataFrame:
    """Per document how many runs its text has, the longest of them, and digests of all runs and of the text without them."""
    found = repeats.collapse_repeats(documents)
    longest = F.element_at(F.array_sort("runs", lambda a, b: F.when(a["length"] != b["length"], b["length"] - a["length"])
                                        .when(a["start"] != b["start"], a["start"] - b["start"])
                                        .otherwise(a["period"] - b["period"]).cast("int")), 1)
    lines = F.array_join(F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))), "")
    return (found.withColumn("longest", F.when(F.size("runs") > 0, longest))
            .select(F.col("id").alias("doc_id"), F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
                    F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
                    F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
                    F.sha2(F.coalesce("collapsed", F.lit("")).cast("binary"), 256).alias("collapsed_sha256")))
