import collections
import hashlib
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from terrace.llm import decontaminate, grades, language, line_dedup, mix, near_duplicates, page_text, quality_rules, shards, warc
from terrace.llm.bytetext import shingles
from terrace.session import run_folder

WORD = r"[^\x20\x09-\x0D]+"


def prose(seed, words=60):
    import random

    r = random.Random(seed)
    return " ".join("".join(r.choice("aeioulnrst") for _ in range(r.randint(2, 9))) for _ in range(words))


def brute_lines(texts, least):
    key = lambda x: re.sub("[A-Z]", lambda m: m[0].lower(), x.strip(" \t\n\x0b\f\r"))
    split = [(t or "").split("\n") for t in texts]
    n = collections.Counter(k for ls in split for k in {key(x) for x in ls})
    return [(len(ls), "\n".join(x for x in ls if not key(x) or n[key(x)] < least)) for ls in split]


def test_frequent_lines_leave_every_document(spark):
    texts = [f"Shared LINE \nown {i}\n\n shared line\nrare" if i < 4 else f"own {i}\nrare" for i in range(5)] + [None, "", "shared line"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_lines long")
    got = line_dedup.drop_frequent_lines(docs, min_documents=5).orderBy("document.doc_id").collect()
    assert [(r.n_lines, r.kept_text) for r in got] == brute_lines(texts, 5)


def test_line_dedup_takes_odd_rows(odd_docs, no_docs):
    assert line_dedup.drop_frequent_lines(odd_docs, 2).count() == odd_docs.count()
    assert line_dedup.drop_frequent_lines(no_docs).count() == 0


def counts(text):
    words = re.findall(WORD, text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    n = collections.Counter(windows)
    lines = [x for x in (text or "").split("\n") if re.search(WORD, x)]
    repeated = {k for i, w in enumerate(windows) if n[w] > 1 for k in range(i, i + 8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_quality_counts_equal_a_plain_count(spark, odd_docs):
    extra = [prose(9, 12) + "\n" + prose(9, 12) + " x " + prose(9, 12), "a a a a a a a a a a", "b # b\n\x0bb # b\n \n", "| x | y"]
    docs = odd_docs.select("doc_id", "text", "size").unionByName(spark.createDataFrame([(50 + i, t, 0) for i, t in enumerate(extra)], "doc_id long, text string, size long"))
    for row in quality_rules.text_counts(docs).collect():
        got = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words)
        assert got == counts(row.document.text), row.document.text


def test_votes_separate_good_from_poor(spark, no_docs):
    good = [prose(i) for i in range(300)]
    poor = [prose(i).upper().replace(" ", "!! ") for i in range(300, 330)] + [prose(i).replace(" ", "### ") for i in range(330, 360)]
    docs = spark.createDataFrame(list(enumerate(good + poor)), "doc_id long, text string")
    assert {r.doc_id for r in quality_rules.keep_good(docs).collect()} == set(range(300))
    assert quality_rules.keep_good(no_docs).count() == 0


def test_near_duplicates_form_classes(spark, no_docs):
    words = prose(1, 100).split()
    edited = " ".join(words[:50] + ["changed"] + words[51:])
    half = " ".join(words[:50] + prose(5, 50).split())
    texts = [" ".join(words), edited, " ".join(words), half, prose(2), "two words", "Two  WORDS", None, None, "", ""]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(0, texts[0], 0)], "doc_id long, text string, root long")
    rows = near_duplicates.with_classes(docs).select("document.doc_id", F.hex("root").alias("root")).collect()
    classes = collections.defaultdict(set)
    for r in rows:
        classes[r.root].add(r.doc_id)
    assert sorted(map(sorted, classes.values())) == [[0, 1, 2], [3], [4], [5, 6], [7, 8], [9, 10]]
    kept = near_duplicates.drop_near_duplicates(docs)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3, 4, 5, 7, 8, 9] and kept.columns == docs.columns
    assert near_duplicates.drop_near_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("group_texts", [2000, 3])
def test_near_duplicates_are_those_of_a_comparison_of_all_pairs(spark, monkeypatch, group_texts):
    monkeypatch.setattr(near_duplicates, "GROUP_TEXTS", group_texts)
    # Made-up texts with up to six changed words each.
    r, texts = random.Random(3), []
    for base in range(30):
        for _ in range(r.choice([1, 2, 3, 6])):
            words = prose(base, r.choice([100, 100, 110])).split()
            for at in r.sample(range(len(words)), r.randint(0, 6)):
                words[at] = f"changed{r.random()}"
            texts.append(words)
    runs = [collections.Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4)) for w in texts]
    found_in = collections.Counter(run for text in runs for run in text)
    weight = {run: 2 - math.log(n) / math.log(len(texts)) for run, n in found_in.items()}
    weighed = lambda counts: sum(weight[run] * n for run, n in counts.items())
    expected = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if weighed(runs[a] & runs[b]) >= 0.8 * weighed(runs[a] | runs[b]):
                expected = [expected[b] if x == expected[a] else x for x in expected]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = near_duplicates.with_classes(docs).select("document.doc_id", "root").collect()
    found = {r.doc_id: r.root for r in rows}
    assert len(set(expected)) < len(texts)
    assert all((found[a] == found[b]) == (expected[a] == expected[b]) for a in found for b in found)


@pytest.mark.parametrize("group_texts", [2000, 100])
def test_near_duplicates_of_a_large_band_all_meet(spark, monkeypatch, group_texts):
    monkeypatch.setattr(near_duplicates, "GROUP_TEXTS", group_texts)
    # Made-up texts: all share most of their words and are just below the limit, two of each kind are just above it.
    shared = prose(1, 887)
    rows = [(2 * i + j, " ".join((shared, prose(1000 + i, 8), prose(2000 + 2 * i + j, 50)))) for i in range(80) for j in (0, 1)]
    found = near_duplicates.with_classes(spark.createDataFrame(rows, "doc_id long, text string")).select("document.doc_id", "root").collect()
    classes = collections.defaultdict(set)
    for r in found:
        classes[r.root].add(r.doc_id)
    assert sorted(map(sorted, classes.values())) == [[2 * i, 2 * i + 1] for i in range(80)]


@pytest.mark.parametrize("parts", [1, 7])
def test_runs_weigh_by_the_number_of_texts_that_have_them(spark, parts):
    # Made-up texts: one passage is in all of them, one in two and one in a single text.
    texts = [prose(1, 5) + " " + prose(2 if i < 2 else 10 + i, 5) for i in range(40)]
    steps = near_duplicates.run_weights(spark.createDataFrame([(t,) for t in texts], "text string").repartition(parts))
    passages = "".join(prose(i, 5) for i in (1, 2, 12)).encode()
    ends = np.cumsum([0] + [len(prose(i, 5).encode()) for i in (1, 2, 12)])
    rows, runs, counts = shingles(np.frombuffer(passages, np.uint8), ends, 5)
    assert rows.tolist() == [0, 1, 2]
    expected = [1, 2 - math.log(2) / math.log(40), 2]
    assert near_duplicates.weights_of(runs, counts, steps) == pytest.approx(expected, abs=0.01)


def test_texts_that_share_all_bands_meet_the_same_leaders(spark):
    n, bands = 300, near_duplicates.BANDS
    shared = spark.range(n * bands).select((F.col("id") % n).alias("node"), F.floor(F.col("id") / n).alias("band"), F.lit(n).alias("n"))
    assert near_duplicates.candidate_pairs(shared).count() <= 2 * near_duplicates.LEADERS * n


def test_bitmap_passes_every_member_and_few_others(spark):
    every = spark.range(4000).select(F.col("id"), near_duplicates.text_key(F.col("id").cast("string")).alias("node"))
    members = every.where("id % 10 = 0").select("node")
    found = {r.id for r in every.where(near_duplicates.may_be_in(members, F.col("node"))).collect()}
    assert found >= set(range(0, 4000, 10)) and len(found) < 410
    assert every.where(near_duplicates.may_be_in(members.limit(0), F.col("node"))).count() == 0


def test_components_follow_long_chains(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 102), (101, 102)]
    links = spark.createDataFrame(edges, "a long, b long")
    roots = {r.node: r.root for r in near_duplicates.components(links).collect()}
    assert roots == {i: 0 for i in range(1, 41)} | {101: 100, 102: 100}


def test_copies_of_passages_are_found(spark, odd_docs):
    passage = prose(20, 30)
    words = passage.split()
    texts = [prose(21) + " " + passage + " " + prose(22), passage.upper().replace(" ", " ,\n"), " ".join(words[:10] + ["xy"] + words[11:]), prose(23), passage[: len(passage) // 2]]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, leaks long")
    benchmark = spark.createDataFrame([(1, passage), (2, None), (3, "short"), (None, prose(3))], "item_id long, text string")
    assert [r.doc_id for r in decontaminate.drop_contaminated(docs, benchmark).orderBy("doc_id").collect()] == [3, 4]
    # One of the odd texts begins with the passage that has no id.
    kept = decontaminate.drop_contaminated(odd_docs, benchmark)
    assert kept.count() == odd_docs.count() - 1 and kept.where(F.col("text").contains(prose(3))).count() == 0
    assert decontaminate.drop_contaminated(docs, benchmark.limit(0)).count() == 5


def test_languages_of_held_out_texts(spark, no_docs):
    import random

    def text(seed, letters):
        r = random.Random(seed)
        return " ".join("".join(r.choice(letters) for _ in range(5)) for _ in range(80))

    rows = [(i, text(i, "abcdeé" if i % 2 else "vwxyzß"), "aa" if i % 2 else "zz") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    net = language.fit_languages(docs.where("doc_id < 300"))
    found = docs.where("doc_id >= 300").select("lang", language.language_of(F.col("text"), net).alias("x")).select("lang", "x.*").collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 98 and all(0 <= r.score <= 1 for r in found)
    odd = spark.createDataFrame([(None,), ("",), ("123 !",)], "text string").select(language.language_of(F.col("text"), net).lang_pred).collect()
    assert [r[0] for r in odd] == ["und"] * 3
    assert language.fit_languages(no_docs) is None


def test_grades_follow_the_ratings(spark, no_docs):
    rows = [(i, prose(i) + (" rotten" if i % 3 == 0 else ""), 0 if i % 3 == 0 else 2 if i % 3 == 1 else 1) for i in range(600)]
    rows = [(i, t + (" middling" if g == 1 else ""), g) for i, t, g in rows]
    docs = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = grades.learn(docs.drop("grade"), docs.where("doc_id < 400").select("doc_id", "grade"))
    found = docs.where("doc_id >= 400").select("grade", grades.graded(F.col("text"), model).alias("x")).select("grade", "x.*").collect()
    assert sum(round(r.expected_grade) == r.grade for r in found) >= 190
    assert grades.learn(no_docs, docs.select("doc_id", "grade")) is None


def test_sources_meet_their_targets(spark, odd_docs, no_docs):
    rows = [(i, prose(i, 5 + i % 90), f"s{i % 5}" if i % 7 else None) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    size = {i: len(t.split()) for i, t, _ in rows}
    taken, total = collections.Counter(), collections.Counter()
    for i, _, s in rows:
        total[s] += size[i]
    got = [r.doc_id for r in mix.mix_documents(docs).collect()]
    source = {i: s for i, _, s in rows}
    for i in got:
        taken[source[i]] += size[i]
    order = ["s0", "s1", "s2", "s3", "s4", None]
    weight, target, free = {s: 1 + k % 3 for k, s in enumerate(order)}, {}, set(order)
    while True:
        left = sum(size.values()) - sum(target.values())
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if share[s] > 3 * total[s]}
        if not over:
            break
        target |= {s: 3 * total[s] for s in over}
        free -= over
    target |= share
    assert all(abs(taken[s] - target[s]) <= 0.01 * target[s] for s in order)
    assert max(collections.Counter(got).values()) <= 3
    assert sorted(got) == sorted(r.doc_id for r in mix.mix_documents(docs).collect())
    assert mix.mix_documents(odd_docs).columns == odd_docs.columns
    assert mix.mix_documents(no_docs).count() == 0


@pytest.mark.parametrize("n_shards", [1, 5, 8])
def test_shards_have_near_equal_bytes(spark, n_shards):
    rows = [(i, prose(i % 1500, 5 + i % 90)) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = shards.sharded(docs, n_shards).collect()
    size = collections.Counter()
    for r in found:
        size[r.shard] += len(r.text.encode()) + 1
    assert sorted(size) == list(range(n_shards)) and max(size.values()) < 1.03 * min(size.values())
    assert len({(r.text, r.shard) for r in found}) == len({r.text for r in found})


def test_shards_split_by_several_measures_to_a_target_size(spark):
    texts = [prose(i, 20 * (1 + i % 40)) for i in range(800)]
    texts = [t.translate(str.maketrans("aeiou", "áéíóú")) if i % 2 else t.replace(" ", "") if i % 3 else t for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    total = sum(len(t.encode()) + 1 for t in texts)
    points = docs.select(shards.text_size(F.col("text")).alias("size"), *shards.coordinates(F.col("text")))
    assert len({node[0] for node in shards.plan_shards(points, 16).nodes}) > 1
    for n in (1, 6):
        sizes = shards.sharded(docs, target_bytes=total // n).groupBy("shard").agg(F.sum(F.octet_length("text") + 1)).collect()
        assert len(sizes) == n and all(abs(size - total / n) < 0.1 * total / n for _, size in sizes)


def test_slots_have_no_gaps(spark):
    rows = spark.createDataFrame([(i % 90, i % 7, i, i % 3) for i in range(300)], "doc_id long, checksum long, size long, shard int")
    slots = shards.numbered(rows, "shard", per_task=20).groupBy("shard").agg(F.sort_array(F.collect_list("slot"))).collect()
    assert [list(found) for _, found in slots] == [list(range(100))] * 3


def test_shards_take_odd_rows(odd_docs, no_docs):
    assert {r.shard for r in shards.sharded(odd_docs).collect()} <= set(range(8))
    assert shards.sharded(no_docs).count() == 0


def test_archives_give_back_what_was_written(spark):
    pages = [(1, "http://a/", "<p>same</p>"), (2, "http://b/\r\nX: y", "<p>same</p>"), (2, None, "<p>same</p>"), (3, "u", None), (4, "u", ""), (None, "u", "é\r\n\r\n" * 9), (5, "u", prose(1, 100000))]
    files = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), run_folder(spark, "test-archives"))
    got = warc.read_archives(files).collect()
    assert len(got) == len(pages)
    assert sorted(r.payload.decode() for r in got if r.record_type == "response") == sorted({p[2] or "" for p in pages})
    assert sorted((r.page_id, r.refers_to) for r in got if r.record_type == "revisit") == [(1, 2), (2, 2), (3, 4)]
    digest = {hashlib.sha1((p[2] or "").encode()).digest(): len((p[2] or "").encode()) for p in pages}
    import base64

    assert all(digest[base64.b32decode(r.payload_digest)] == r.payload_bytes for r in got)
    empty = warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), run_folder(spark, "test-archives"))
    assert warc.read_archives(empty).count() == 0


def test_main_text_without_page_furniture():
    labelled = "<body><nav><ul><li><a>Home</a></li></ul></nav><article><h1>A title</h1><p>Some words of text.</p></article><footer>Foot</footer></body>"
    page = (
        "<header><h1>Site</h1></header><div class='cookie-notice'><p>We use cookies here.</p></div><div><h1>Title &amp; more</h1>"
        "<p>First  text\nwith <a href='x>y'>a link</a>.<div class=ad>Buy this now</div><p>Second text<br>goes on.</div>"
        "<section id='comments'><p>I liked this text a lot, thanks!</p></section><script>var a='<p>no</p>'</script>"
    )
    weights = page_text.PageWeights.learn([labelled] * 20)
    assert weights.main_text(labelled) == "A title\nSome words of text."
    assert weights.main_text(page) == "Title & more\nFirst text with a link.\nSecond text goes on."
    assert [weights.main_text(x) for x in (None, "", "<p>", "<!-- open", "just text")] == ["", "", "", "", "just text"]
    assert pa.array([weights.main_text("<p>x" * 20000)])[0].as_py().count("\n") == 19999


ARTICLE = "<h1>A title</h1><p>Some words of text that go on for a while.</p>"
TEXT = "A title\nSome words of text that go on for a while."


@pytest.mark.parametrize(
    "page",
    [
        f"<div class='layout has-sidebar'>{ARTICLE}<div class=sidebar>More to read</div></div>",
        f"<div id=content class=no-sidebar>{ARTICLE}</div><div id=comments><p>First!</p></div>",
        f"<article class='post comments-open'>{ARTICLE}</article>",
        f"<form action=/><nav><a>Home</a></nav>{ARTICLE}</form>",
        f"<div class='right-sidebar'><div class='ad-slot'>Buy</div>{ARTICLE}</div>",
        f"<ul><li><a>Home</a></li><li><a>About us</a></li></ul><div>{ARTICLE}</div><ul><li><a>Terms</a></li><li><a>Help</a></li></ul>",
        f"<article>{ARTICLE}</article><div class=comments><article><p>{'I do not agree at all. ' * 20}</p></article></div>",
    ],
)
def test_main_text_of_common_layouts(page):
    labelled = f"<nav><ul><li><a>Home</a></li></ul></nav><div class=page><article>{ARTICLE}</article></div><div class=teaser>Read this</div>"
    weights = page_text.PageWeights.learn([labelled] * 20)
    assert weights.main_text(page) == TEXT
    # A name that labelled pages only have apart from the article marks furniture too.
    assert weights.main_text(page + "<div class=teaser><p>Words that no list of names would ever leave out of it.</p></div>") == TEXT


def test_main_texts_keep_every_page_and_column(spark):
    rows = [(1, "u", f"<article>{ARTICLE}</article>", "x"), (1, "u", f"<article>{ARTICLE}</article>", "x"), (2, None, None, None), (3, "u", "", "y"), (None, "u", "<p>" + "word " * 50000, "z")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = page_text.main_texts(pages, page_text.learn_weights(pages)).select("page.*", F.col("text").alias("found")).collect()
    assert sorted((r.text or "", len(r.found)) for r in found) == [("", 0), ("x", len(TEXT)), ("x", len(TEXT)), ("y", 0), ("z", 249999)]
    none = pages.limit(0)
    assert page_text.main_texts(none, page_text.learn_weights(none)).count() == 0


def test_main_text_after_an_open_head_or_a_custom_element():
    weights = page_text.PageWeights()
    head = "<html><head id=menu><meta charset=utf-8><title>Site</title><link rel=icon href=x>"
    for start in ("<body>", "</head><body>", ""):
        assert weights.main_text(head + start + "<p>Some words of text.</p>") == "Some words of text."
    page = "<title-bar>Some words of a title</title-bar><p>and then some <svg-icon></svg-icon>more text after that.</p>"
    assert weights.main_text(page) == "Some words of a title\nand then some\nmore text after that."


def least_edits(passage, text):
    """Least edits between ``passage`` and any part of ``text``, by the plain table of all prefixes."""
    row = [0] * (len(text) + 1)
    for i, letter in enumerate(passage, 1):
        before, row[0] = row[0], i
        for j, other in enumerate(text, 1):
            before, row[j] = row[j], min(before + (letter != other), row[j] + 1, row[j - 1] + 1)
    return min(row)


@pytest.mark.parametrize("part", [50, decontaminate.PART])
def test_leaks_agree_with_plain_edit_distance(monkeypatch, part):
    monkeypatch.setattr(decontaminate, "PART", part)
    draw = random.Random(5)
    passages = ["".join(draw.choices("abcdefgh", k=draw.randint(40, 90))) for _ in range(12)] + ["0" * 60]
    texts = ["0" * 300, "", None]
    for passage in passages * 5:
        copy = list(passage)
        for _ in range(draw.randint(0, 12)):
            copy[draw.randrange(len(copy))] = draw.choice(["", "x", "ab"])
        texts.append("".join(draw.choices("abcdefgh", k=50)) + "".join(copy) + "".join(draw.choices("abcdefgh", k=50)))
    index = decontaminate.PassageIndex.build(np.arange(len(passages)), pa.array(passages))
    found = index.leaks(pa.array(texts)).to_pylist()
    for text, leaks in zip(texts, found):
        edits = {i: least_edits(p, text or "") for i, p in enumerate(passages)}
        assert {x["item_id"]: x["edits"] for x in leaks} == {i: e for i, e in edits.items() if e <= index.edits[i]}


def test_passages_without_an_id_are_dropped_too(spark):
    benchmark = spark.createDataFrame([(None, prose(70)), (1, None)], "item_id long, text string")
    docs = spark.createDataFrame([(1, prose(70)), (2, prose(71)), (3, None)], "doc_id long, text string")
    assert sorted(r.doc_id for r in decontaminate.drop_contaminated(docs, benchmark).collect()) == [2, 3]


def test_rare_runs_keep_their_weight_when_every_cell_is_shared():
    # A block of a large table: each cell holds about 50 rare runs by chance, and one a run of half of the texts.
    texts = np.full(near_duplicates._CELL_BLOCK, 50, np.uint16)
    texts[7] = 5_000
    counted = pa.table({"block": [0], "texts": pa.array([texts.tobytes()], pa.binary())})
    steps = np.frombuffer(near_duplicates._cell_steps(10_000, counted)["steps"][0].as_py(), np.uint8)
    assert steps[0] == 0 and steps[7] == round(near_duplicates.STEPS * np.log(4_951) / np.log(10_000))
