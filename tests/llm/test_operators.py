"""The operators on small tables made up by the tests, odd rows included."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from driftway.llm import (chats, contamination, jobs, languages, near_duplicates, personal_data, quality, shards, urls,
                          web_pages)
from driftway.llm.components import connected_components

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed, count, vocabulary="the cat sat on a mat and saw some dogs run far away from home at night".split()):
    chance = random.Random(seed)
    return " ".join(chance.choice(vocabulary) for _ in range(count))


@pytest.fixture(scope="module")
def documents(spark):
    long_text = words(1, 400)
    rows = [(1, long_text), (2, long_text), (3, long_text + " x"), (4, words(2, 300)), (5, None), (6, ""), (7, "..."),
            (8, "One"), (8, "One"), (None, words(3, 80)), (9, words(4, 60_000))]
    return spark.createDataFrame([(i, t, "en", None, 0) for i, t in rows], DOCUMENTS)


def test_components_reach_the_smallest_node(spark):
    chain = [(i, i + 1) for i in range(0, 60)] + [(100, 101), (102, 101), (7, 7), (5, 4)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 101: 100, 102: 100}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_equal_all_pairs(spark, documents):
    rows = near_duplicates.near_duplicates(documents).collect()
    assert len(rows) == documents.count()
    root = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(rows):
            for j, b in enumerate(rows):
                if ((a.fingerprint ^ b.fingerprint) & near_duplicates.ALL).bit_count() <= 2:
                    root[i] = root[j] = min(root[i], root[j])
    for i, row in enumerate(rows):
        ids = [r.id for j, r in enumerate(rows) if root[j] == root[i] and r.id is not None]
        assert row.component_id == min(ids, default=None)
    kept = near_duplicates.without_near_duplicates(documents)
    assert kept.columns == documents.columns and kept.count() == len(set(root))
    assert near_duplicates.near_duplicates(documents.limit(0)).count() == 0


def test_contamination_in_several_parts_equals_one(spark, documents):
    passage = " ".join(words(1, 400).split()[20:45])
    items = spark.createDataFrame([(1, passage), (2, "One"), (3, None), (4, ""), (None, "far away")], "item_id long, text string")
    whole, parts = (contamination.find_contamination(documents, items, part_bytes=size) for size in (10**6, 20))
    found = lambda df: sorted(((r.doc_id or 0, r.contamination) for r in df.collect()), key=str)
    assert found(whole) == found(parts)
    by_id = {r.doc_id: r.contamination for r in whole.collect()}
    assert "1" in by_id[1]["items"] and by_id[8]["items"] == ["2"] and by_id[5]["n_words"] == 0
    assert whole.columns == [*documents.columns, "contamination"]


def test_quality_counts_and_verdict(spark):
    prose = "\n".join(words(i, 30).capitalize() + "." for i in range(6))
    menu = "\n".join("Home | News | Sport | Weather | Shop | Help | Jobs | Maps |" for _ in range(20))
    shout = " ".join(f"WORD{i}!!" for i in range(80))
    rows = [(1, prose), (2, prose + "\n" + menu), (3, shout), (4, "too short"), (5, None), (6, ""), (7, "same " * 90)]
    documents = spark.createDataFrame([(i, t) for i, t in rows], "doc_id long, text string")
    found = {r.doc_id: r for r in quality.clean_lines(documents).collect()}
    assert {i: found[i].quality.kept for i in found} == {1: True, 2: False, 3: False, 4: False, 5: False, 6: False, 7: False}
    assert found[2].clean_text == prose and found[2].quality.n_dup_lines == 19 and found[2].quality.n_symbols == 160
    for i, text in rows:
        own = (text or "").split()
        windows = [tuple(own[k:k + 3]) for k in range(len(own) - 2)]
        seen = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if seen[w] > 1 for j in range(3)}
        assert found[i].quality.n_repeat_words == len(covered) and found[i].quality.word_chars == sum(map(len, own))


def test_chats_keep_the_longest_snapshot(spark):
    # Chat turns are made up.
    turns = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", "hello"), (3, 5, "user", "hi"),
             (3, 6, "assistant", "hello"), (3, 6, "assistant", "hello"), (4, 0, "assistant", "hi"), (5, 0, None, None),
             (None, 0, "user", "hi"), (6, 0, "user", "a<|im_end|>b")]
    found = chats.render_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    assert {(r.conv_id, r.n_turns, r.n_copies) for r in found.collect()} == {(2, 2, 2), (4, 1, 1), (5, 1, 1), (6, 1, 1)}
    texts = {r.conv_id: r.chat for r in found.collect()}
    assert texts[2] == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n"
    assert texts[6].count("<|im_end|>") == 1


def test_shards_weigh_the_same_and_number_their_rows(spark):
    rows = [(i, "copy" * 30 if i % 3 == 0 else words(i, i % 50), "en" if i % 2 else None) for i in range(3000)]
    placed = shards.spread_over_shards(spark.createDataFrame(rows, "doc_id long, text string, lang string"), 8).collect()
    sizes = Counter()
    for row in placed:
        sizes[row.shard] += row["size"]
    assert sorted(sizes) == list(range(8)) and max(sizes.values()) - min(sizes.values()) < 800
    for shard in range(8):
        own = sorted(r.slot for r in placed if r.shard == shard)
        assert own == list(range(len(own)))
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert shards.spread_over_shards(empty, 8).count() == 0


def test_template_boxes_of_a_host_are_removed(spark):
    page = "<div><div><span>Follow our channel</span></div><p>Same words.</p><article-body><p>Own text {}.</p></article-body></div>"
    rows = [(i, f"http://a.example/{i}", page.format(i)) for i in range(12)] + [(99, "http://b.example/", page.format(99)), (100, None, None)]
    found = {r.page_id: r.main_text for r in web_pages.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "Own text 3." and found[99] == "Follow our channel\nSame words.\nOwn text 99." and found[100] == ""


def test_copies_of_a_page_are_no_template(spark):
    copy = "<script>track({})</script><article><div><p>One story in many copies.</p></div></article>"
    counted = "<article><div><p>A story that only a counter tells apart.</p></div><p>Read {} times</p></article>"
    rows = [(i, f"http://a.example/{i}", copy.format(i)) for i in range(12)]
    rows += [(i, f"http://b.example/{i}", counted.format(i)) for i in range(20, 32)]
    rows += [(i, f"http://c.example/{i}", "<div><p>One line.</p><p>Another line.</p><p>The last.</p></div>") for i in range(40, 52)]
    found = {r.page_id: r.main_text for r in web_pages.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {found[i] for i in range(12)} == {"One story in many copies."}
    assert found[25] == "A story that only a counter tells apart.\nRead 25 times"
    assert {found[i] for i in range(40, 52)} == {"One line.\nAnother line.\nThe last."}


def test_boxes_of_a_section_are_removed(spark):
    page = "<div><div><span>More from section {}</span></div><p>The story of page {} is told here.</p></div>"
    rows = [(i, f"http://a.example/{i}", page.format(i % 5, i)) for i in range(60)]
    found = {r.page_id: r.main_text for r in web_pages.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"The story of page {i} is told here." for i in range(60)}


def test_url_rules_and_model(spark):
    rows = ["http://x.org/a", "https://EXAMPLE.org/en/12?q=1", "http://example.org/es/1", "http://a.com/de/1", "http://a.com/fr/",
            "http://badexample.org/es/1", "no url", None, "http://a.net", "http://org"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(rows)], "page_id long, url string")
    model = urls.fit(urls.labels_from_rules(pages, jobs.URL_RULES), n_trees=2)
    found = {r.page_id: r.judged for r in urls.judge(pages, jobs.URL_RULES, model).collect()}
    assert [found[i].rule for i in range(10)] == ["org/", "example.org/en/1", "example.org/es/", "com/de/", "com/fr/", "org/",
                                                  None, None, None, None]
    assert found[1].verdict == "block" and found[0].verdict == "allow" and found[1].host == "example.org"
    assert found[7].host == "" and all(found[i].verdict in ("allow", "block") for i in found)
    nothing = urls.fit(urls.labels_from_rules(pages.limit(0), jobs.URL_RULES))
    assert urls.judge(pages, [], nothing).filter("judged.verdict = 'allow'").count() == 10


def test_languages_on_held_out_documents(spark, data_root):
    found = jobs.document_languages(spark, f"{data_root}/sf0.01").filter("held_out")
    truth = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang")
    right = found.join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    model = languages.fit(spark.createDataFrame([("hello there", "en"), ("guten tag", "de"), (None, "fr")], "text string, lang string"))
    assert model.predict("12 !?") == model.predict(None) == ("und", 0.0) and model.predict("hello")[0] == "en"


def test_personal_data_is_redacted_in_place(spark, documents):
    # The address is made up.
    mixed = documents.limit(1).withColumn("text", F.lit("mail a@example.com now")).union(documents)
    clean = personal_data.redact_personal_data(mixed)
    assert clean.columns == documents.columns and clean.filter("text = 'mail <EMAIL> now'").count() == 1
    assert clean.filter("text IS NULL").count() == 1


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_jobs_give_one_row_for_each_row(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    count = lambda table: spark.read.parquet(f"{data_dir}/{table}.parquet").count()
    for job in (jobs.near_duplicate_documents, jobs.document_quality, jobs.document_tokens, jobs.benchmark_contamination,
                jobs.document_shards, jobs.personal_data_spans, jobs.document_languages):
        assert job(spark, data_dir).count() == count("documents"), job.__name__
    for job in (jobs.page_texts, jobs.url_verdicts):
        assert job(spark, data_dir).count() == count("pages"), job.__name__
    assert jobs.chat_texts(spark, data_dir).count() > 0
