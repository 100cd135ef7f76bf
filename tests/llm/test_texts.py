"""Operators on whole texts against plain Python. All texts are made up."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from flightops.llm import jaccard_join as jaccard
from flightops.llm import mixing
from flightops.llm.jaccard_join import jaccard_join
from flightops.llm.mixing import mix_sources, pivot
from flightops.llm.quality_classifier import fit_quality_model, score_quality
from flightops.llm.quality_rules import apply_quality_rules
from flightops.llm.repeated_lines import remove_repeated_lines
from flightops.llm.repeated_passages import repeated_passages

SCHEMA = "doc_id bigint, text string, source string, kept string, n_words string"


def prose(rng, n):
    return " ".join("".join(rng.choices("aeioubdklmnrst", k=rng.randrange(2, 9))) for _ in range(n))


def table(spark, texts, sources=None):
    rows = [(i, t, (sources or {}).get(i, "site"), None, "clash") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


def components(links, ids):
    least = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return least


def similar(texts):
    """Number of links and least linked number of each of a list of texts, by brute force."""
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    links = [(i, j) for j in range(len(sets)) for i in range(j) if sets[i] & sets[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    return Counter(x for link in links for x in link), components(links, range(len(sets)))


def near_copies(rng, groups, copies, words, changes):
    for _ in range(groups):
        page = prose(rng, words).split()
        for copy in range(copies):
            changed = list(page)
            for _ in range(copy % changes):
                changed[rng.randrange(len(changed))] = prose(rng, 1)
            yield " ".join(changed)


@pytest.mark.parametrize("neighbours", [2, 64])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, neighbours):
    monkeypatch.setattr(jaccard, "NEIGHBOURS", neighbours)  # few: many texts share a prefix
    monkeypatch.setattr(jaccard, "SLOT_TEXTS", 9)
    monkeypatch.setattr(jaccard, "SLOT_SHINGLES", 1500)
    texts = [None, "", " \n", "one two", "one  two", *near_copies(random.Random(3), 6, 12, 120, 5)]
    degree, least = similar(texts)
    found = {r["doc_id"]: r for r in jaccard_join(table(spark, dict(enumerate(texts)))).collect()}
    assert {i: (r["n_links"], r["class_id"], r["kept"]) for i, r in found.items()} == {i: (degree[i], least[i], least[i] == i) for i in range(len(texts))}


def test_different_texts_under_one_id_keep_their_links(spark):
    one, near_one, two, near_two = near_copies(random.Random(8), 2, 2, 100, 2)
    rows = [(1, one), (1, two), (2, near_one), (3, near_two), (3, near_two), (None, one)]
    found = jaccard_join(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert Counter(map(tuple, found)) == Counter({(1, 1, 1, True): 1, (1, 2, 1, True): 1, (2, 1, 1, False): 1, (3, 2, 1, False): 2, (None, 0, None, True): 1})
    assert jaccard_join(spark.createDataFrame([], SCHEMA)).count() == 0


def test_prefixes_shorten_until_the_recall_is_reached():
    assert jaccard.prefix_lengths(0.8, 0.9998) == [12, 9, 6]
    assert jaccard.prefix_lengths(0.95, 0.9) == [12]
    assert jaccard.prefix_lengths(0.3, 0.9999999) == [12, 9, 6, 3, 1]


def test_shared_passages_are_found_wherever_they_stand(spark):
    rng = random.Random(4)
    passage = prose(rng, 55)
    texts = {i: f"{prose(rng, 40 + 13 * i)} {passage} {prose(rng, 30)}" for i in range(8)}
    texts |= {20: prose(rng, 300), 21: None, 22: "", 23: passage[:60]}
    found = repeated_passages(table(spark, texts)).collect()
    assert {(r["doc_id"], r["removed"]) for r in found} == {(i, i > 0) for i in range(8)}
    assert all(texts[r["doc_id"]][r["start"] : r["end"]].strip() in passage and r["n_words"] >= 20 for r in found)


def test_passages_that_repeat_in_one_document_are_found(spark):
    rng = random.Random(12)
    passage = prose(rng, 55)
    texts = {i: " ".join([prose(rng, 40), passage, prose(rng, 90), passage, prose(rng, 30)]) for i in (1, 2)}
    texts |= {3: " ".join([prose(rng, 20), *[prose(random.Random(13), 55), prose(rng, 50)] * 2])}
    found = {}
    for r in sorted(repeated_passages(table(spark, texts)).collect(), key=lambda r: (r["doc_id"], r["start"])):
        found.setdefault(r["doc_id"], []).append((r["removed"], r["first_doc_id"]))
    assert found == {1: [(False, 1), (True, 1)], 2: [(True, 1), (True, 1)], 3: [(False, 3), (True, 3)]}


def test_repeated_lines_go_from_later_documents(spark):
    rng = random.Random(5)
    shared = [prose(rng, 12) for _ in range(12)]
    own = {i: [prose(rng, 12) for _ in range(5)] for i in range(4)}
    texts = {i: "\n".join([*own[i][:i], *shared, *own[i][i:]]) for i in own} | {9: None, 10: "", 11: "\n\n", 12: shared[0]}
    found = {r["doc_id"]: r for r in remove_repeated_lines(table(spark, texts)).collect()}
    assert found[0]["text"] == texts[0] and found[0]["n_removed"] == 0
    for i in (1, 2, 3):
        left = found[i]["text"].split("\n")
        assert set(own[i]) <= set(left) and found[i]["n_removed"] == 17 - len(left) > 0
    assert all(found[i]["text"] == texts[i] for i in (9, 10, 11, 12))


def test_short_shared_blocks_go_whole(spark):
    rng = random.Random(9)
    for n_lines in (2, 3, 4, 5):
        shared = [prose(rng, 15) for _ in range(n_lines)]
        own = {i: [prose(rng, 12) for _ in range(8)] for i in range(5)}
        texts = {i: "\n".join([*own[i][: i + 1], *shared, *own[i][i + 1 :]]) for i in own}
        found = {r["doc_id"]: r for r in remove_repeated_lines(table(spark, texts)).collect()}
        assert found[0]["text"] == texts[0]
        assert all(found[i]["text"] == "\n".join(own[i]) and found[i]["n_removed"] == n_lines for i in (1, 2, 3, 4))


def test_long_blocks_of_short_lines_go_whole(spark):
    rng = random.Random(10)
    menu = [prose(rng, 1) for _ in range(200)]
    own = {i: [prose(rng, 12) for _ in range(4)] for i in range(3)}
    texts = {i: "\n".join([*own[i][: i + 1], *menu, *own[i][i + 1 :]]) for i in own}
    # Too short together; and the same line over and over, of which one block stays.
    texts |= {10: "one\ntwo\n" + prose(rng, 20), 11: "one\ntwo\n" + prose(rng, 20), 12: "\n".join(["again and again"] * 50)}
    found = {r["doc_id"]: r["text"] for r in remove_repeated_lines(table(spark, texts)).collect()}
    assert found[0] == texts[0] and all(found[i] == "\n".join(own[i]) for i in (1, 2))
    assert found[10] == texts[10] and found[11] == texts[11] and found[12] == "\n".join(["again and again"] * 4)


def test_repeated_lines_equal_brute_force(spark):
    rng = random.Random(11)
    texts = {i: "\n".join(rng.choice(["a", "bb", "", "c" * 9, "d" * 14]) for _ in range(rng.randrange(1, 30))) for i in range(40)}
    seen, expected = {}, {}
    for i, text in texts.items():
        lines, gone = text.split("\n"), set()
        for a in range(len(lines)):
            for b in range(a + 2, len(lines) + 1):
                block = "\n".join(lines[a:b])
                first = seen.setdefault(block, (i, a)) if len(block) >= 20 else (i, a)
                if first[0] != i or first[1] + b - a <= a:
                    gone |= set(range(a, b))
        expected[i] = "\n".join(x for k, x in enumerate(lines) if k not in gone)
    found = {r["doc_id"]: r["text"] for r in remove_repeated_lines(table(spark, texts), least_chars=20).collect()}
    assert found == expected and found != texts


def test_quality_rules(spark):
    rng = random.Random(6)
    common = prose(rng, 30)
    texts = {i: f"{common}\n{prose(rng, 12)}" for i in range(6)}
    texts |= {10: None, 11: "", 12: "few words", 13: "a b c d e f a b c d e g\nx\nx\n \n ", 14: prose(rng, 50), 15: "%# " * 30}
    found = {r["doc_id"]: r for r in apply_quality_rules(table(spark, texts), most_documents=3).collect()}
    assert sum(found[i]["kept"] for i in range(6)) == 1  # one document keeps the common line
    assert all(common not in r["clean_text"] for i, r in found.items() if i < 6 and not r["kept"])
    counts = lambda i: tuple(found[i][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"))
    assert counts(10) == counts(11) == (0, 0, 0, 0, 0, True, False)
    assert counts(13) == (14, 14, 0, 1, 10, True, False) and counts(14)[4:] == (0, False, True)
    assert counts(15) == (30, 60, 60, 0, 30, True, False)


def test_a_line_is_common_by_its_share_of_the_host(spark):
    rng = random.Random(14)
    footer, rare = prose(rng, 30), prose(rng, 30)
    rows, verdicts = [], {}
    for host, n in (("small", 200), ("large", 2000)):
        # A tenth of the documents end in the footer and a fiftieth in the rare line.
        rows += [(len(rows) + i, f"{prose(rng, 12)}\n{footer if i % 10 == 0 else rare if i % 50 == 1 else prose(rng, 30)}", host, None, "") for i in range(n)]
    for r in apply_quality_rules(spark.createDataFrame(rows, SCHEMA)).collect():
        kind = "footer" if footer in r["text"] else "rare" if rare in r["text"] else "own"
        verdicts.setdefault((r["source"], kind), Counter())[r["kept"]] += 1
    for host, n in (("small", 200), ("large", 2000)):
        assert verdicts[host, "footer"] == {True: 1, False: n // 10 - 1}  # one document keeps the line
        assert verdicts[host, "rare"] == {True: n // 50} and False not in verdicts[host, "own"]


def test_mix_comes_near_its_targets_and_agrees_between_runs(spark):
    rows = [(i, None, "abc"[i % 3] if i % 7 else None, None, "") for i in range(6000)] + [(9999, None, "tiny", None, "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    size = F.when(F.col("doc_id") % 50 == 0, 0).otherwise(F.col("doc_id") % 97 + 1)
    found = mix_sources(docs, size).collect()
    assert len(found) == len(rows) and {r["copies"] for r in found} <= {0, 1, 2, 3}
    for source in ("a", "b", "c", "tiny", None):
        own = [r for r in found if r["source"] == source]
        taken = sum(r["copies"] * r["size"] for r in own)
        assert abs(taken - own[0]["target"]) <= 97 and own[0]["target"] <= 3 * own[0]["source_size"]
    assert sorted(map(str, found)) == sorted(map(str, mix_sources(docs.repartition(7), size).collect()))
    assert mix_sources(spark.createDataFrame([], SCHEMA), size).count() == 0


def test_a_large_source_is_rounded_in_many_groups(spark, monkeypatch):
    staged = []
    written = mixing.written
    monkeypatch.setattr(mixing, "written", lambda df, name: staged.append((name, written(df, name))) or staged[-1][1])
    monkeypatch.setattr(mixing, "GROUP_ROWS", 100)
    docs = spark.range(5000).selectExpr("id AS doc_id", "if(id % 10 = 0, 'small', 'large') AS source")
    found = mixing.mix_sources(docs, F.lit(3)).collect()
    levels = [df for name, df in staged if name == "rounded"]
    assert levels[0].groupBy("_source", "_group").count().agg(F.max("count")).first()[0] < 160 and len(levels) == 2
    for source in ("small", "large"):
        own = [r for r in found if r["source"] == source]
        assert abs(3 * sum(r["copies"] for r in own) - own[0]["target"]) <= 3


def test_pivot_keeps_the_sum_and_the_expectation():
    rng = random.Random(7)
    sizes, total = [rng.randrange(1, 50) for _ in range(40)], [0.0] * 40
    for _ in range(3000):
        parts = pivot([0.3] * 40, sizes, [rng.random() for _ in sizes])
        assert abs(sum(p * s for p, s in zip(parts, sizes)) - 0.3 * sum(sizes)) < 1e-6
        assert sum(0 < p < 1 for p in parts) <= 1
        total = [t + p for t, p in zip(total, parts)]
    assert all(abs(t / 3000 - 0.3) < 0.05 for t in total)


def test_classifier_tells_held_out_texts_apart(spark):
    rng = random.Random(8)
    junk = lambda: f"{prose(rng, 1)}!! " * rng.randrange(20, 90)
    texts = {i: junk() if i % 4 == 0 else prose(rng, rng.randrange(20, 90)) for i in range(800)} | {900: None, 901: ""}
    docs = table(spark, texts)
    model = fit_quality_model(docs.where("doc_id < 600"), docs.where("doc_id < 600 AND doc_id % 4 = 1"), prior=0.75)
    found = {r["doc_id"]: r for r in score_quality(docs, model).collect()}
    assert len(found) == 802 and found[900]["score"] == found[901]["score"] and 0 <= found[900]["score"] <= 1
    right = sum(found[i]["predicted"] == (i % 4 != 0) for i in range(600, 800))
    assert right >= 190
