"""Corpus operators on small rows made up for the tests, against brute-force versions."""

import math
import os
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from foldwise.llm import language, lines, mixing, pieces, quality, search, simhash, urls, warc
from foldwise.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, n_chars long, row string, size string, id int"
WORDS = "the cat sat on a mat while rain fell over quiet green hills and nobody spoke until dawn".split()


@pytest.fixture(scope="module")
def docs(spark):
    """Sixty texts with copies, NULLs, an empty and a very long text, and columns named like internal ones."""
    rng = random.Random(3)
    texts = [" ".join(rng.choices(WORDS, k=rng.randrange(1, 90))) + "\n" + " ".join(rng.choices(WORDS, k=6)) for _ in range(50)]
    texts += [texts[0], texts[1], texts[1] + " dawn", None, "", "   ", "12 34", "né à côté\r\n", "x" * 5000, "cat " * 30_000]
    rows = [(k, t, "en" if k % 2 else None, [None, "a", "b"][k % 3], len(t or ""), "r", "s", 1) for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5]], DOCS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_mix_meets_targets_and_repeats_itself(docs):
    small = docs.filter(F.length("text") < 2000)
    plan = mixing.plan_mix(small).collect()
    assert sorted(plan) == sorted(mixing.plan_mix(small).collect())
    total = sum(r["size"] * r["copies"] for r in plan)
    assert sum(r["size"] * r["copies"] * r["passes"] for r in plan) <= 1.5 * total
    for source in (None, "a", "b"):
        own = [r for r in plan if r["source"] == source]
        taken = sum(r["size"] * r["copies"] * r["passes"] for r in own)
        assert abs(taken - own[0]["target"]) <= 2 * max(r["size"] * r["copies"] for r in own)
    mixed = mixing.mix_documents(small)
    assert mixed.columns == small.columns
    assert mixed.count() == sum(r["copies"] * r["passes"] for r in plan)


def test_targets_fill_small_sources_first(spark):
    sources = spark.createDataFrame([("a", 10, 5.0), ("b", 100, 2.0), (None, 100, 1.0)], "source string, source_size long, weight double")
    found = {r["source"]: r["target"] for r in mixing.source_targets(sources, 315.0, 2).collect()}
    assert found == {"a": 20.0, "b": pytest.approx(590 / 3), None: pytest.approx(295 / 3)}


def test_languages_are_told_apart_on_unseen_texts(spark):
    rng = random.Random(1)
    stock = {"aa": ["tion", "the", "ing", "wh"], "bb": ["zu", "sch", "ber", "ein"]}
    rows = [(k, " ".join("".join(rng.choices(stock[lang], k=3)) for _ in range(8)), lang) for k in range(300) for lang in stock]
    odd = [(9001, None, "aa"), (9002, "", None), (9003, "12 ?!", "bb"), (9004, "theing " * 200_000, None)]
    found = language.identify_languages(spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")).collect()
    unseen = [r for r in found if r["doc_id"] < 9000]
    assert sum(r["lang"] == r["language"]["lang"] for r in unseen) >= 0.99 * len(unseen)
    by_id = {r["doc_id"]: r["language"] for r in found}
    assert [by_id[k]["lang"] for k in (9001, 9002, 9003, 9004)] == ["und", "und", "und", "aa"]
    assert all(0 <= r["language"]["score"] <= 1 for r in found)


def test_corpus_documents_get_the_language_of_their_text(spark):
    rows = [(k, text, lang) for k in range(0, 200, 2) for k, text, lang in ((k, f"the thing {k}", "aa"), (k + 1, f"zu schein {k}", "bb"))]
    odd = [(901, "the thing", None), (902, "zu schein", "aa"), (903, "12 ?!", "bb")]  # missing and wrong labels, made up
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    found = corpus_pipeline.identify_language(spark, docs, "")
    assert found.columns == docs.columns
    assert {r["doc_id"]: r["lang"] for r in found.filter("doc_id > 900").collect()} == {901: "aa", 902: "bb"}


def test_search_equals_brute_force(docs):
    found = search.search(docs.dropDuplicates(["doc_id"]), docs.filter("doc_id < 9").select(F.col("doc_id").alias("query_id"), "text").distinct(), k=5, query_block=4)
    texts = {r["doc_id"]: Counter((r["text"] or "").lower().split()) for r in docs.collect()}
    mean, df = sum(map(Counter.total, texts.values())) / len(texts), Counter(w for c in texts.values() for w in c)

    def score(q, d):
        norm = 1.2 * (0.25 + 0.75 * texts[d].total() / mean)
        idf = {w: math.log(1 + (len(texts) - df[w] + 0.5) / (df[w] + 0.5)) for w in texts[q]}
        return sum(n * idf[w] * texts[d][w] * 2.2 / (texts[d][w] + norm) for w, n in texts[q].items() if texts[d][w])

    for q in range(9):
        best = sorted((score(q, d) for d in texts), reverse=True)[:5]
        assert [r["score"] for r in found.filter(F.col("query_id") == q).orderBy("rank").collect()] == pytest.approx(best)


def test_quality_measures_and_host_rates(spark, docs):
    for r in quality.measure_texts(docs, "text").collect():
        words = (r["text"] or "").split()
        threes = Counter(zip(words, words[1:], words[2:]))
        inside = {k + j for k in range(len(words) - 2) if threes[tuple(words[k : k + 3])] > 1 for j in range(3)}
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(words), sum(map(len, words)), len(inside))
    judged = spark.createDataFrame([("bad", True)] * 90 + [("bad", False)] * 10 + [("good", False)] * 99 + [("good", True)] + [(None, True)], "host string, failed boolean")
    rates = {r["host"]: r["rate"] for r in quality.host_rates(judged).collect()}
    assert rates["bad"] > 0.5 > rates["good"]
    assert rates[None] < 1  # a single failure is drawn towards the others


def test_archives_return_every_payload(spark, tmp_path):
    blank = "\r\n\r\n"
    html = ["<p>a</p>", "<p>a</p>", None, "", "ends\r\n", f"in{blank}side", f"{blank}WARC/1.1\r\nContent-Length: 3{blank}", "\r\n\r", "é" * 70_000]
    pages = spark.createDataFrame([(k, f"http://x/{k}\n", h) for k, h in enumerate(html)], "page_id long, url string, html string")
    warc.archive_pages(pages.coalesce(1), f"{tmp_path}/w")
    found = {int(r["headers"]["x-page-id"]): r for r in warc.read_archives(spark, f"{tmp_path}/w").collect()}
    assert sorted(found) == list(range(len(html)))
    revisits = {k for k, r in found.items() if r["headers"]["warc-type"] == "revisit"}
    assert revisits == {0, 2}
    assert all(bytes(r["block"]).partition(blank.encode())[2] == (b"" if k in revisits else (html[k] or "").encode()) for k, r in found.items())


NAMES = "Ann Ben Cleo Dan Eve Finn Gus Hana Ivo Jo Kim Lou".split()


@pytest.mark.parametrize("frequent", [1, lines.FREQUENT])  # no template is frequent, every one is
def test_later_lines_of_a_template_go(spark, frequent):
    rows = [(k, f"Printed on {k} May by the office\n{name}\nWe thank you both, {name} too, for the long talk") for k, name in enumerate(NAMES)]
    rows += [(20, None), (21, ""), (22, "1 2 3 4\nOk"), (23, "1 2 3 5\nOk"), (24, "same old line here\nsame old line here"), (25, "We thank you both, Pip too, for the short walk")]
    found = lines.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string"), frequent=frequent)
    expected = {k: text if k in (0, 20, 21, 22, 24, 25) else text.split("\n")[1] for k, text in rows if k != 23} | {23: "1 2 3 5"}
    assert {r["row"]["doc_id"]: r["clean_text"] for r in found.collect()} == expected


def test_sentences_that_a_few_others_resemble_stay(spark):
    texts = [
        "He was born in London", "He was born in Paris", "The treaty was finally signed by both of the kings", "The treaty was never signed by both of the kings",
        "The population of Lyon was 20 in 1200", "The population of Lyon was 35 in 1300",
    ]
    rows = [*enumerate(texts), *((k, f"{name} came home at {k} and went to bed, then slept for days") for k, name in enumerate(NAMES, 10))]
    rows += [(40, "\n".join(f"Row {k} of the same long table" for k in range(30)))]  # many lines, but of one document
    found = lines.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["row"]["doc_id"]: r["clean_text"] for r in found.collect()} == dict(rows)


def test_lines_equal_word_for_word_recur_whatever_their_length(spark):
    rows = [(1, "Les.\n\n12 34 5\n没有空格的一行文字"), (2, "Les.\n\n12 34 5\n没有空格的一行文字\n12 34 6")]
    found = lines.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["row"]["doc_id"]: r["clean_text"] for r in found.collect()} == {1: rows[0][1], 2: "\n12 34 6"}


def test_near_duplicates_equal_brute_force(docs):
    found = {(r["doc_id"], r["fingerprint"] % 2**64): r["component_id"] for r in simhash.near_duplicates(docs).collect()}
    group = {k: k[0] for k in found}
    for _ in group:
        group = {a: min(g for b, g in group.items() if (a[1] ^ b[1]).bit_count() <= 2) for a in group}
    assert found == group
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group.values()))


def test_long_lists_link_like_short_ones():
    rng = random.Random(5)
    prints = list({sum(1 << rng.randrange(14) for _ in range(3)) for _ in range(600)})
    pairs = list(simhash._linked(prints, list(range(16)), 2))
    assert len(prints) > 136 and all((prints[a] ^ prints[b]).bit_count() <= 2 for a, b in pairs)
    group = list(range(len(prints)))
    for a, b in pairs:
        group = [group[a] if g == group[b] else g for g in group]
    assert all(group[a] == group[b] for a in range(len(prints)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 2)


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(k, k + 1) for k in range(1, 200)] + [(900, 800)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(chain).collect()}
    assert found == dict.fromkeys(range(1, 201), 1) | {800: 800, 900: 800}


def test_url_rules_and_trust(spark):
    rules = spark.createDataFrame([("good.org/", "allow"), ("bad.org/", "block"), ("good.org/ads/", "block")], "rule string, verdict string")
    links = '<a href="//bad.org/x">x</a>'
    rows = [
        (1, "http://GOOD.org/a?b", '<a href="http://friend.org/">f</a>'), (2, "https://www.good.org/ads/1", None), (3, "http://friend.org/x", links),
        (4, "http://spam.org/", links), (5, "http://bad.org/#t", ""), (6, None, None), (7, "no scheme", None), (8, "http://notgood.org/", None),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["row"]["page_id"]: (r["url_host"], r["rule"], r["verdict"]) for r in urls.judge_pages(pages, urls.judge_hosts(pages, rules)).collect()}
    assert found == {
        1: ("good.org", "good.org/", "allow"), 2: ("www.good.org", "good.org/ads/", "block"), 3: ("friend.org", None, "allow"),
        4: ("spam.org", None, "block"), 5: ("bad.org", "bad.org/", "block"), 6: ("", None, "allow"), 7: ("", None, "allow"), 8: ("notgood.org", None, "allow"),
    }


def test_distrust_starts_at_pages_that_path_rules_block(spark):
    rules = spark.createDataFrame([("shop.net/es/", "block")], "rule string, verdict string")
    rows = [(1, "http://shop.net/es/1", None), (2, "http://shop.net/en/1", None), (3, "http://farm.org/", '<a href="http://shop.net/es/1">x</a>'), (4, "http://calm.org/", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = urls.judge_pages(pages, urls.judge_hosts(pages, rules)).collect()
    assert {r["row"]["page_id"]: r["verdict"] for r in found} == {1: "block", 2: "allow", 3: "block", 4: "allow"}


def test_pieces_equal_the_models_own_library(docs):
    model = pieces.default_model()
    own = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL))
    found: dict[int, list] = {}
    for r in pieces.encode_documents(docs.dropDuplicates(["doc_id"]), model, part_chars=1000).orderBy("doc_id", "part").collect():
        assert r["restored"]
        found.setdefault(r["doc_id"], []).extend(r["ids"])
    assert all(found[r["doc_id"]] == own.encode(r["text"] or "") for r in docs.collect())


def test_rows_without_an_id_break_nothing(spark, tmp_path):
    rows = spark.createDataFrame([(None, "cat sat"), (1, "cat sat"), (2, "dog ran")], "doc_id long, text string")
    found = search.search(rows, rows.filter("doc_id = 1").withColumnRenamed("doc_id", "query_id"))
    assert [r["doc_id"] for r in found.collect()] == [1]
    pages = spark.createDataFrame([(None, "http://a", "x"), (1, "http://b", "y"), (2, "http://b", "y")], "page_id long, url string, html string")
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    found = {r["page_id"]: (r["record_type"], r["refers_to"]) for r in warc.archived_pages(spark, str(tmp_path)).collect()}
    assert found == {None: ("response", None), 1: ("revisit", 2), 2: ("response", None)}


def test_pipeline_stages_keep_columns_whatever_their_names(spark):
    texts = [*(" ".join(random.Random(k).choices(WORDS, k=40)) for k in range(12)), None, "", "12 ?"]
    rows = [(k, t, "en", "a", 0, "mine", k) for k, t in enumerate([*texts, texts[3]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, language string, `a.b` int")
    for table in (docs, docs.limit(0)):
        now = table
        for _, stage in corpus_pipeline.STAGES[:-1]:
            now = stage(spark, now, "")
            assert now.columns == docs.columns
        left = now.select("doc_id", "language", "`a.b`").distinct().collect()
        assert sorted(r["doc_id"] for r in left) == (list(range(12)) if table is docs else [])
        assert all(r["language"] == "mine" and r["a.b"] == r["doc_id"] for r in left)


def test_search_indexes_documents_once_for_all_query_blocks(docs, monkeypatch):
    built = []
    monkeypatch.setattr(search, "index_documents", lambda d, real=search.index_documents: built.append(1) or real(d))
    queries = docs.filter("doc_id < 9").select(F.col("doc_id").alias("query_id"), "text").dropDuplicates(["query_id"])
    whole, parts = (search.search(docs, queries, query_block=n).orderBy("query_id", "rank").collect() for n in (100, 2))
    assert whole == parts and whole
    assert len(built) == 2  # once a search


def test_index_counts_every_word_of_large_batches(spark):
    rows = spark.range(0, 9000, 1, 1).select(F.col("id").alias("doc_id"), F.expr("if(id % 9 = 0, null, concat(' É', id % 7, ' b\\tB b', id % 5, ' '))").alias("text"))
    found = search.index_documents(rows).select("doc_id", "n_words", F.size("terms").alias("kinds"), F.aggregate("counts", F.lit(0), lambda a, x: a + x).alias("total")).collect()
    assert len(found) == 9000
    assert all((r["n_words"], r["kinds"], r["total"]) == ((4, 3, 4) if r["doc_id"] % 9 else (0, 0, 0)) for r in found)
    assert search.index_documents(rows).select(F.explode("terms")).distinct().count() == 13


def test_corpus_stages_run_one_model_per_row(spark, capsys):
    docs = spark.createDataFrame([(k, "the thing", "aa") for k in range(9)], "doc_id long, text string, lang string")
    for stage in (corpus_pipeline.identify_language, corpus_pipeline.encode):
        stage(spark, docs, "").explain()
        assert capsys.readouterr().out.count("ArrowEvalPython") == 1
