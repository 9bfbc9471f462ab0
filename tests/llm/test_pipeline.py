"""Every stage of the corpus pipeline, and operators that meet columns named like their own."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from driftway.llm import contamination, near_duplicates, quality, web_pages
from driftway.session import new_work_dir

ENGLISH = "The river runs through the old town and people walk along it every morning before they go to work number {}."
GERMAN = "Der Fluss fließt durch die alte Stadt und jeden Morgen gehen die Leute dort spazieren bevor sie arbeiten Nummer {}."
PASSAGE = "seven green parrots quietly discussed the price of copper wire in autumn"
#: Names that the stages use for columns of their own.
CLASHING = ["_id", "_text_hash", "id", "text_hash", "language", "contamination", "row", "key", "hits", "ids", "personal", "host",
            "template", "quality", "_words"]


@pytest.fixture(scope="module")
def data_dir(spark):
    folder = new_work_dir(spark, "stages")
    spark.createDataFrame([(1, PASSAGE), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.fixture(scope="module")
def documents(spark):
    # Texts and the address are made up.
    different = ["apples", "bridges", "candles", "drums", "engines", "feathers", "gardens", "hammers"]
    rows = [(i, " ".join(f"{word}{i}" for word in different) + " " + ENGLISH.format(i), "en") for i in range(8)]
    rows += [(i, " ".join(f"{word}{i}" for word in different) + " " + GERMAN.format(i), None if i == 10 else "de") for i in range(10, 18)]
    long_text = " ".join(f"the word {i} stands in this long text" for i in range(40_000))
    rows += [(20, f"We read that {PASSAGE} and laughed.", "en"), (21, "Please write to jane@example.com about the green boat today.", "en"),
             (22, long_text, "en"), (23, long_text, "en"), (23, long_text, "en"), (24, None, "en"), (25, "", "en"), (26, "12 !?", "en")]
    documents = spark.createDataFrame([(i, t, lang, "web", len(t or "")) for i, t, lang in rows],
                                      "doc_id long, text string, lang string, source string, n_chars long")
    return documents.select("*", *(F.concat(F.lit(f"{name} of "), F.col("doc_id")).alias(name) for name in CLASHING))


def test_stages_keep_every_column_and_make_their_decisions(spark, documents, data_dir):
    docs, kept = documents, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, data_dir)
        assert found.columns == documents.columns, name
        docs = found.checkpoint()
        rows = docs.collect()
        assert all(row[column] == f"{column} of {row.doc_id}" for row in rows for column in CLASHING), name
        kept[name] = sorted(row.doc_id for row in rows)
    clean = [*range(8), *range(10, 18)]
    assert kept["identify_language"] == [*clean, 20, 21, 22, 23, 23]
    assert kept["drop_near_duplicates"] == [*clean, 20, 21, 22]
    assert kept["drop_contaminated"] == kept["redact_personal_data"] == [*clean, 21, 22]
    by_id = {row.doc_id: row for row in rows}
    assert by_id[10].lang == "de" and by_id[1].lang == "en"
    assert by_id[21].text == "Please write to <EMAIL> about the green boat today." and by_id[21].n_chars == len(by_id[21].text)


def test_stages_take_an_empty_table(spark, documents, data_dir):
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents.limit(0), data_dir).count() == 0, name


def test_operators_keep_columns_named_like_their_own(spark, documents, data_dir):
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    pages = documents.select("*", F.lit("http://a.example/").alias("url"), F.col("text").alias("html"))
    for found, results in [(quality.clean_lines(documents), ["clean_text", "quality"]),
                           (contamination.find_contamination(documents, benchmark), ["contamination"]),
                           (contamination.find_contamination(documents, benchmark, part_bytes=20), ["contamination"]),
                           (near_duplicates.without_near_duplicates(documents), []),
                           (web_pages.extract_main_text(pages), ["main_text"])]:
        own = set(CLASHING) - set(results)
        assert set(found.columns) >= {*CLASHING, *results} and len(found.columns) == len(set(found.columns))
        assert all(row[column] == f"{column} of {row.doc_id}" for row in found.select("doc_id", *own).collect() for column in own)
