"""Corpus operators against brute-force versions on small tables with odd rows.

All texts, insults and labels are made up for the tests.
"""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from ticketflow.llm import (decontamination, exact_dedup, html_text, jaccard_join, language_id, line_dedup, quality, sharding,
                            source_mixing, toxicity)
from ticketflow.llm.components import merged_components
from ticketflow.llm.storage import bucketed
from ticketflow.session import job_dir

SCHEMA = "doc_id long, text string, source string, shard string, row string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return re.findall("[^\x20\x09-\x0D]+", (text or "").translate(LOWER))


@pytest.fixture(scope="module")
def rows():
    """Random texts, near copies, exact copies, repeated rows, nulls, blanks and one long text."""
    draw = random.Random(5)
    vocabulary = [f"{a}{b}" for a in ("ka", "lo", "mi", "Ne", "öu") for b in ("ra", "st", "nd", "po", "x1")]
    text = lambda n: " ".join(draw.choice(vocabulary) + draw.choice(["", "", "\n", "."]) for _ in range(n))
    out = [(i, text(draw.choice([2, 9, 40, 150])), f"s{i % 3}") for i in range(60)]
    for i in range(60, 100):
        copy = out[i % 12][1].split(" ")
        copy[draw.randrange(len(copy))] = "changed"
        out.append((i, " ".join(copy), "s0"))
    out += [(100, out[3][1].upper(), None), (101, None, "s1"), (102, "", "s1"), (103, " \n\t ", "s2"), (None, out[5][1], "s2"),
            (None, None, None), (104, text(20_000), "s1"), (7, out[7][1], "s1"), (8, "another text under a used id", "s1")]
    return [(*r, "x", "y") for r in out]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def components(rows, k, percent):
    sets = []
    for doc_id, text, *_ in rows:
        w = words(text)
        sets.append({tuple(w[i:i + k]) for i in range(max(len(w) - k + 1, 1))} if w else set())
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                parent[root(i)] = root(j)
    least = {}
    for i, r in enumerate(rows):
        if r[0] is not None:
            least[root(i)] = min(least.get(root(i), r[0]), r[0])
    return [(r[0], len(s), least.get(root(i)) if s else r[0]) for i, (r, s) in enumerate(zip(rows, sets))]


@pytest.mark.parametrize("k, percent", [(3, 90), (5, 80)])
def test_similarity_groups_match_all_pairs(docs, rows, k, percent):
    found = jaccard_join.similarity_groups(docs, k, percent).drop("key").collect()
    order = lambda x: sorted(map(str, x))
    assert order(map(tuple, found)) == order(components(rows, k, percent))


def test_texts_in_buckets_are_found_without_moving_them(spark):
    texts = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, None), (3, "c"), (None, "d")], "key long, text string")
    stored = bucketed(texts, "key", 3)
    assert stored.count() == 5 and not [t for t in spark.catalog.listTables() if t.name.startswith("buckets_")]
    wanted = spark.createDataFrame([(10, 1), (20, 2)], "node long, key long").hint("merge")
    found = jaccard_join._one_of_each_set(stored, wanted)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Bucketed: true" in plan  # the wanted keys alone are moved
    assert sorted(str(r.text) for r in found.collect()) == ["None", "a b"]


def test_short_texts_that_share_a_passage_still_link(spark):
    texts = []
    for p in (22, 23, 33, 54):  # passages whose shingles leave a subspace empty and crowd another
        for i in range(40):
            text = " ".join([f"p{p}x{k}" for k in range(12)] + [f"w{p}x{i}x{k}" for k in range(5)])
            texts += [text, f"{text} and so on"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = jaccard_join.similarity_groups(docs, 5, 80).collect()
    assert [r.doc_id for r in found if r.component_id != r.doc_id - r.doc_id % 2] == []


def test_one_of_each_group_stays_with_all_columns(docs, rows):
    left = jaccard_join.keep_one_of_each_group(docs)
    assert left.columns == docs.columns
    ids = [r.doc_id for r in left.collect() if words(r.text)]
    expected = {c for _, n, c in components(rows, 5, 80) if n}
    assert sorted(set(ids)) == sorted(expected) and ids.count(7) <= 1


@pytest.mark.parametrize("keep_first", [False, True])
def test_repeated_lines(docs, rows, keep_first):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    holders = {}
    for r in rows:
        for line in {key(x) for x in (r[1] or "").split("\n")}:
            holders.setdefault(line, []).append(r[0])
    gone = {line: sorted(h, key=lambda x: (x is None, x))[0] for line, h in holders.items() if line and len(h) >= 5}
    expected = []
    for r in rows:
        lines = (r[1] or "").split("\n")
        kept = [x for x in lines if key(x) not in gone or keep_first and gone[key(x)] == r[0]]
        expected.append((r[0], "\n".join(kept), len(lines), len(lines) - len(kept)))
    found = line_dedup.drop_repeated_lines(docs, min_docs=5, keep_first=keep_first)
    got = [tuple(r) for r in found.select("row.doc_id", "kept", "n_lines", "n_dropped").collect()]
    assert sorted(map(str, got)) == sorted(map(str, expected))


def test_exact_copies_and_a_second_batch(spark, docs, rows):
    index = exact_dedup.DigestIndex(spark, job_dir(spark, "index"), buckets=4)
    digest = lambda text: hashlib.sha256((text or "").translate(LOWER).encode()).digest()
    groups = {}
    for r in rows:
        groups.setdefault(digest(r[1]), []).append(r[0])
    keep = {d: max((i for i in ids if i is not None), default=None) for d, ids in groups.items()}
    got = [(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.deduplicate(docs, index).collect()]
    assert sorted(map(str, got)) == sorted(str((r[0], keep[digest(r[1])], len(groups[digest(r[1])]),
                                                r[0] == keep[digest(r[1])])) for r in rows)
    more = spark.createDataFrame([(900, rows[3][1]), (901, "never seen before")], "doc_id long, text string")
    assert {r.doc_id: r.kept for r in exact_dedup.deduplicate(more, index).collect()} == {900: False, 901: True}
    assert index.read().count() == len(groups) + 1


def test_the_digest_index_is_read_in_place_and_outlives_its_catalog_entry(spark):
    path = job_dir(spark, "index")
    docs = spark.createDataFrame([(1, "a"), (2, "A"), (3, "b")], "doc_id long, text string")
    index = exact_dedup.DigestIndex(spark, path, buckets=4)
    exact_dedup.deduplicate(docs, index)
    groups = spark.range(9).selectExpr("unhex(sha2(string(id), 256)) AS digest", "id AS keep_id", "1L AS group_size")
    plan = index.held(groups)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "SortMergeJoin" in plan  # only the batch is shuffled
    index.close()
    assert not spark.catalog.tableExists(index.name)
    later = exact_dedup.deduplicate(docs, exact_dedup.DigestIndex(spark, path, buckets=4)).collect()
    assert sorted((r.doc_id, r.keep_id, r.kept) for r in later) == [(1, 2, False), (2, 2, True), (3, 3, True)]


def test_shards_are_gapless_and_keep_equal_texts_together(docs, rows):
    found = sharding.shard_documents(docs, shards=3)
    assert found.columns == ["doc_id", "text", "source", "row", "shard", "slot"]
    got = found.collect()
    assert sorted(str(r.text) for r in got) == sorted(str(r[1]) for r in rows)
    for shard in {r.shard for r in got}:
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))


@pytest.mark.parametrize("copies", [[], [17], [56, 56, 3], [90, 80, 60, 30], [450]])
def test_copies_that_fill_much_of_a_shard_stay_together(spark, copies):
    """``copies``: sizes of groups of equal texts, in percent of one of 16 shards."""
    texts = [f"copy {g} {'x' * 90}" for g, n in enumerate(copies) for _ in range(n)]
    texts += [f"{i:05} {'y' * 91}" for i in range(1600 - len(texts))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = sharding.shard_documents(docs, shards=16).collect()
    size = [sum(len(r.text) + 1 for r in got if r.shard == s) for s in range(16)]
    assert len(got) == 1600 and max(size) - min(size) <= 0.03 * sum(size) / 16
    for g, n in enumerate(copies):
        assert len({r.shard for r in got if r.text.startswith(f"copy {g} ")}) <= (1 if n <= 100 else n // 100 + 2)
    for s in range(16):
        slots = sorted(r.slot for r in got if r.shard == s)
        assert slots == list(range(len(slots)))


def test_mix_meets_targets(docs, rows):
    mixed = source_mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    size = lambda some: sum(len(words(r[1])) for r in some)
    taken = mixed.collect()
    longest = max(len(words(r[1])) for r in rows)
    assert abs(size(taken) - 1.5 * size(rows)) <= 2 * longest
    assert sorted(map(str, taken)) == sorted(map(str, source_mixing.mix_sources(docs).collect()))


def test_targets_are_shared_anew_below_the_caps(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000), (None, 90)], "source string, source_size long")
    got = {r.source: r.target for r in source_mixing.source_targets(sizes, [5, 2, 1], 1.5, 2.0).collect()}
    assert got["a"] == 20 and got[None] == 180 and abs(sum(got.values()) - 3150) < 1e-6
    assert abs(got["b"] - min(2000, 2950 * 2 / 3)) < 1e-6


def test_changed_numbers_and_names_are_still_found(spark):
    item = "On Monday the farmer Anna sold 12 kg of apples and Anna kept 30 kg for the long winter months"
    same = item.replace("Anna", "Boris").replace("12", "75")
    mixed = item.replace("Anna sold", "Boris sold").replace("Anna kept", "Carla kept")
    texts = [(1, f"Some words before. {item} and after"), (2, f"intro text {same} more"), (3, mixed), (4, "nothing of the kind here"),
             (5, None), (6, ""), (None, item)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    bench = spark.createDataFrame([(10, item), (11, None), (12, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_benchmark_items(docs, bench).collect()}
    assert {(1, 10), (2, 10), (None, 10)} <= found and not {4, 5, 6} & {d for d, _ in found}
    assert decontamination.drop_benchmark_documents(docs, bench.where("false")).count() == len(texts)


def test_items_with_several_changes_or_quoted_in_part_are_found(spark):
    apples = "Alice has 5 apples. Alice gives 2 apples to Tom. How many apples does Alice have now?"
    bridge = "the old stone bridge over the river was closed last week because heavy rain had washed away part of its northern wall"
    long = " ".join(f"{a}{b}" for a in ("lorn", "bast", "mip", "quod", "zern") for b in ("a", "e", "i", "o", "u", "ax", "ex", "ix"))
    texts = [(1, apples.replace("Alice", "Bob").replace("Tom", "Sam").replace("5", "7").replace("2", "3")),
             (2, bridge.replace("closed", "shut")), (3, "so it says " + " ".join(long.split()[:20]) + " and so on"),
             (4, "the old stone bridge over the road"), (5, " ".join(long.split()[:9])),
             (6, f"Then Mark came. {apples} We like apples, and How is a title")]
    bench = spark.createDataFrame([(1, apples), (2, bridge), (3, long)], "item_id long, text string")
    found = decontamination.find_benchmark_items(spark.createDataFrame(texts, "doc_id long, text string"), bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (2, 2), (3, 3), (6, 1)}


def test_items_in_another_letter_case_are_found(spark):
    items = ["Gestern kaufte Änne für Jörg überall schöne Äpfel, und Jörg gab Änne dafür später 12 süße Öhrchen",
             "Вчера Иван купил у Ольги старый дом, и Ольга потом долго жила рядом с ним", "On Friday Mary Smith met Paul Jones in Rome near Old Bridge"]
    items[0] = items[0].replace("ß", "ss")
    texts = [(10 * i + j, f(t)) for i, t in enumerate(items) for j, f in enumerate((str, str.upper, str.lower, str.title))]
    found = decontamination.find_benchmark_items(spark.createDataFrame(texts, "doc_id long, text string"),
                                                 spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(d, d // 10) for d, _ in texts}


def test_page_text(spark):
    furniture = "<p>We use small files to remember what you like on this site today</p>"
    pages = [(1, "http://a.example/x", "<html><nav><p>Menu</p></nav><article><h1>Title &amp; more</h1><p>One\n two<b>three</b>"
              "<script>if (a</p>) x</script></p><div class='ad'>Buy</div><div class=comments><p>Me too</p></div></article>foot</html>"),
             (2, "http://b.example/1", f"<body>{furniture}<p>First story</p></body>"),
             (3, "http://b.example/2", f"<body>{furniture}<p>Second story</p></body>"), (4, None, None), (5, "", "<p"), (None, "x", "")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_text.extract_text(df).collect()}
    assert got == {1: "Title & more\nOne twothree", 2: "First story", 3: "Second story", 4: "", 5: "<p", None: ""}


@pytest.mark.parametrize("page, text", [
    ("<div class='has-sidebar'><article>Story</article></div>", "Story"),
    ("<article class='no-comments'>Story</article>", "Story"),
    ("<div class='widget'><div id=share><article>Story</article></div></div>", "Story"),
    ("<main><div class='share-page'><article>Story</article></div></main>", "Story"),
    ("<article>Story</article><div class=comments><article>Me too</article></div>", "Story"),
    ("<main><p>Story</p><div class=comments><article>Me too</article></div></main>", "Story"),
    ("<article><p class='ad'>Buy<p>Story</p><p>goes on</p></article>", "Story\ngoes on"),
    ("<article><ul><li class='social'>Like<li>Story</ul><p>goes on</p></article>", "Story\ngoes on"),
    ("<article><ul><li class='social'>Like<ul><li>us</ul></ul><p>Story</p></article>", "Story"),
    ("<article><table><tr><td class=ad><p>Buy<td>Story<tr><td>goes on</table></article>", "Story\ngoes on")])
def test_furniture_names_do_not_hide_the_article(page, text):
    blocks, marked, _ = html_text.page_blocks(page)
    assert marked and "\n".join(blocks) == text


def test_copies_and_quotes_are_not_furniture(spark):
    furniture = "<p>We use small files to remember what you like on this site today</p>"
    quote = "the bridge will be closed from Monday until the end of the month"
    bodies = [f"{furniture}<p>{x}</p>" for x in ("one", quote, f"He said {quote} again", "four", "five")]
    pages = [(i, "http://a.example/", b) for i, b in enumerate(bodies)] + [(i, "http://b.example/", f"<p>{quote}</p>") for i in (8, 9)]
    got = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {0: "one", 1: quote, 2: f"He said {quote} again", 3: "four", 4: "five", 8: quote, 9: quote}


def labelled(spark, make):
    draw = random.Random(3)
    rows = [(i, make(i, draw), i % 3 == 0) for i in range(600)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(None, None), (9000, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(y)) for i, _, y in rows if i < 400], "doc_id long, label int")
    return docs, labels, {i: y for i, _, y in rows if i >= 400}


def test_toxicity_on_held_out_texts(spark):
    plain = [a + b + c for a in "bdfg" for b in "aeo" for c in ("rin", "lut", "mos", "vek")]

    def make(i, draw):
        text = [draw.choice(plain) for _ in range(30)]
        if i % 3 == 0:
            text[draw.randrange(30)] = draw.choice(["zwackel", "zwackel", "zwaackel" if i >= 400 else "zwackels", "z w a c k e l" if i >= 500 else "zwackel"])
        return " ".join(text)

    docs, labels, held = labelled(spark, make)
    score = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, toxicity.train(docs, labels)).collect()}
    assert sum((score[i] >= 0.5) == y for i, y in held.items()) >= 0.95 * len(held)
    assert 0 <= score[9000] < 0.5 and 0 <= score[None] < 0.5


def test_quality_on_held_out_texts(spark):
    def make(i, draw):
        text = " ".join(draw.choice(["stone", "river", "a", "walked", "quietly", "home."]) for _ in range(40))
        return text if i % 3 == 0 else draw.choice([text.upper().replace(" ", "!! "), "word " * 40])

    docs, labels, held = labelled(spark, make)
    score = {r.doc_id: r.score for r in quality.score_quality(docs, quality.train(docs, labels)).collect()}
    assert sum((score[i] >= 0.7) == y for i, y in held.items()) >= 0.95 * len(held)
    assert score[9000] == score[None]


def test_empty_tables(spark, docs):
    none = docs.where("false")
    assert jaccard_join.similarity_groups(none).count() == 0
    assert line_dedup.drop_repeated_lines(none).count() == 0
    assert sharding.shard_documents(none).count() == 0
    assert source_mixing.mix_sources(none).count() == 0
    assert exact_dedup.deduplicate(none, exact_dedup.DigestIndex(spark, job_dir(spark, "index"))).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert html_text.extract_text(pages).count() == 0
    assert language_id.identify_languages(pages, docs.selectExpr("text", "'en' as lang")).count() == 0
    labels = spark.createDataFrame([], "doc_id long, label int")
    for texts in (docs, none):
        toxic = toxicity.score_toxicity(texts, toxicity.train(texts, labels)).collect()
        good = quality.score_quality(texts, quality.train(texts, labels)).collect()
        assert len(toxic) == len(good) == texts.count()
        assert all(r.score < 0.5 for r in toxic) and all(r.score == 0.5 for r in good)
        assert toxicity.drop_toxic_documents(texts, toxicity.train(texts, labels)).count() == len(toxic)


def test_pipeline_over_empty_tables(spark, scratch):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    for name, columns in (("documents", "doc_id long, text string, lang string, source string, n_chars long"),
                          ("labels", "doc_id long, quality int, toxic int"), ("benchmark", "item_id long, text string")):
        spark.createDataFrame([], columns).write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0


def test_items_of_names_and_numbers_are_found_as_written(spark):
    docs = spark.createDataFrame([(1, "In short: Berlin 1989 Wall, they said"), (2, "In short: Paris 1789 Wall, they said"),
                                  (3, "2 4 6 8 10 12 and more"), (4, "3 4 6 8 10 12 and more")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "Berlin 1989 Wall"), (2, "2 4 6 8 10 12")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_benchmark_items(docs, bench).collect()} == {(1, 1), (3, 2)}


def test_the_mix_does_not_depend_on_how_the_work_is_divided(spark, docs, monkeypatch):
    one = sorted(map(str, source_mixing.mix_sources(docs).collect()))
    monkeypatch.setattr(source_mixing, "CELL_ROWS", 3)
    assert sorted(map(str, source_mixing.mix_sources(docs).collect())) == one


def test_components_grow_by_later_edges(spark):
    roots = spark.createDataFrame([(2, 1), (7, 6)], "node long, root long")
    edges = spark.createDataFrame([(3, 2), (2, 1), (7, 3), (5, 4)], "a long, b long")
    grown = {r["node"]: r["root"] for r in merged_components(roots, edges).collect()}
    assert grown == {2: 1, 3: 1, 6: 1, 7: 1, 5: 4}
