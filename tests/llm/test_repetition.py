"""Repeats within texts, similar documents and source vocabularies against plain statements of their rules."""

import random
import re
from collections import Counter, defaultdict

import pytest

from driftway.llm import divergence, repeats, shared_shingles


def plain_runs(words, min_repeats, min_length):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(min_length, min_repeats * period):
                found.setdefault((start, length), (start, length, period))
            start = end + 1
    return sorted(found.values(), key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("min_repeats, min_length", [(2, 2), (4, 6), (3, 7), (2, 9), (5, 40)])
def test_runs_equal_a_search_of_every_period(min_repeats, min_length):
    chance = random.Random(min_length)
    for _ in range(800):
        words = "".join(chance.choice("aab" if chance.random() < 0.5 else "abcd") for _ in range(chance.randint(0, 50)))
        at, size = chance.randint(0, len(words)), chance.randint(1, 12)
        words = words[:at] + words[at:at + size] * chance.randint(1, 6) + words[at:]
        assert [tuple(run) for run in repeats.find_runs(words, min_repeats, min_length)] == plain_runs(words, min_repeats, min_length)


def test_runs_do_not_depend_on_how_words_arrive():
    words = list("xabababababyabcabcabcabcabcaaaaaaaaz" * 3)
    whole, single = repeats.SquareCatcher(3, 4), repeats.SquareCatcher(3, 4)
    whole.extend(words)
    for i, word in enumerate(words):
        single.extend([word])
        assert [tuple(run) for run in single.all_runs()] == plain_runs(words[:i + 1], 3, 4)
    assert whole.all_runs() == single.all_runs()


def test_repeats_are_collapsed(spark):
    # The texts are made up; clashing column names are not read.
    texts = [(1, "a b  c\na b c a b c a b c d"), (1, "so it goes"), (None, "go " * 40_000), (2, None), (3, ""), (4, " \t"), (5, "É é É é É é É é")]
    documents = spark.createDataFrame([(i, t, "x", 7) for i, t in texts], "doc_id long, text string, runs string, found int")
    found = repeats.collapse_repeats(documents).collect()
    assert [(r.id, [tuple(run) for run in r.runs], r.collapsed) for r in found] == [
        (1, [(0, 12, 3)], "a b c d"), (1, [], "so it goes"), (None, [(0, 40_000, 1)], "go"), (2, [], None), (3, [], ""), (4, [], ""),
        (5, [(0, 8, 2)], "É é")]
    assert repeats.collapse_repeats(documents.limit(0)).count() == 0


def shingles(text, size=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_similar_documents_equal_all_pairs(spark):
    chance = random.Random(11)
    story = [f"w{chance.randint(0, 400)}" for _ in range(150)]
    texts = ["One", "one", "One  ", "two words", None, "", " \n", " ".join(f"v{i}" for i in range(30_000)), " ".join(f"v{i}" for i in range(30_400))]
    for _ in range(150):
        own = list(story)
        for _ in range(chance.randint(0, 4)):
            own[chance.randrange(len(own))] = chance.choice(["new", "WORD", "x"])
        texts.append(" ".join(own))
    rows = [(i if i != 12 else None, text, "x", 1) for i, text in enumerate(texts)] + [(3, "two words", "x", 1), (3, "another text", "x", 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, node string, root int")
    sets, root = [shingles(row[1]) for row in rows], list(range(len(rows)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                root[max(top(i), top(j))] = min(top(i), top(j))
    want = Counter()
    for i, row in enumerate(rows):
        ids = [r[0] for j, r in enumerate(rows) if top(j) == top(i) and r[0] is not None]
        want[row[0], len(sets[i]), min(ids, default=None)] += 1
    found = shared_shingles.similar_documents(documents)
    assert Counter(map(tuple, found.collect())) == want
    assert shared_shingles.similar_documents(documents.limit(0)).count() == 0


def plain_divergence(rows, min_documents, top_terms):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts, holders, found = defaultdict(Counter), defaultdict(Counter), set()
    for row in rows:
        text, lang, source = (value or "" for value in row)
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.translate(lower))
        counts[lang, source].update(terms)
        holders[lang].update(set(terms))
    distance = lambda p, q: (p - q) ** 2 // (p + q)
    for lang, holder in holders.items():
        kept = [term for term in holder if holder[term] >= min_documents]

        def shares(count):
            total = sum(count[term] for term in kept)
            return {term: 1 + 10**9 * (count[term] + 2) // (total + 2 * len(kept)) for term in kept}

        groups = {source: count for (own, source), count in counts.items() if own == lang}
        usual, own = shares(sum(groups.values(), Counter())), {source: shares(count) for source, count in groups.items()}
        for source in groups:
            pairs = [(-sum(distance(own[source][term], own[other][term]) for term in kept), other.encode()) for other in groups if other != source]
            terms = [(-distance(own[source][term], usual[term]), term.encode()) for term in kept
                     if groups[source][term] and own[source][term] > usual[term]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:top_terms])):
                found |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    return found


def test_source_divergence_equals_dense_sums(spark):
    chance = random.Random(3)
    letters = ["aa", "Bb", "bb", "cÉ", "cé", "d4d", "漢字", "e"]
    rows = [(" ".join(chance.choices(letters, k=chance.randint(0, 30))), chance.choice(["x", "y z", None]), chance.choice("pqr")) for _ in range(120)]
    rows += [(None, "x", "silent"), ("aa", "rare", "p"), ("bb", "rare", None), ("", None, ""), ("aa " * 50_000, "x", "p")]
    documents = spark.createDataFrame([(*row, 1, "c") for row in rows], "text string, lang string, source string, total int, `index` string")
    found = divergence.source_divergence(documents, min_documents=10, top_terms=3)
    assert set(map(tuple, found.collect())) == plain_divergence(rows, 10, 3)
    assert divergence.source_divergence(documents.limit(0)).count() == 0
