"""Corpus operators against brute force, on rows made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import os
import random
import re

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from clientscope.llm import articles, contamination, neighbours, pieces, pseudonyms, repeats, simhash, toxicity, warc
from clientscope.llm.components import components
from clientscope.session import run_folder

WORDS = "red blue green stone river cloud table chair paper light night water house field".split()
DOCS = "doc_id long, text string, fp string, words int"  # with columns that operators use inside


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randint(0, 99)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Unique, copied, nearly copied, repeating, null, empty and very long texts."""
    shared, near = prose(1, 60), prose(2, 200)
    texts = [prose(3, 80), prose(3, 80), f"{prose(4, 30)} {shared} {prose(5, 30)}", f"{prose(6, 9)} {shared}", near,
             near.replace(near.split()[99], "other", 1), None, "", " \n", "ab " * 300, "é" * 250, prose(7, 6000)]
    return spark.createDataFrame([(i, t, None, 7) for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_components(spark):
    links = spark.createDataFrame([(1, 2), (3, 2), (5, 4), (4, 5), (9, 9), (8, 7), (7, 3), (None, 1)], "a long, b long")
    assert {(r.node, r.root) for r in components(links).collect()} == {(1, 1), (2, 1), (3, 1), (7, 1), (8, 1), (4, 4), (5, 4), (9, 9)}


def test_near_duplicates(docs, empty):
    got = {r.doc_id: (r.fp, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    fps = {i: v[0] % 2**64 for i, v in got.items()}
    root = {i: i for i in fps}
    for _ in fps:
        for a in fps:
            for b in fps:
                if (fps[a] ^ fps[b]).bit_count() <= 2:
                    root[a] = root[b] = min(root[a], root[b])
    assert {i: v[1] for i, v in got.items()} == root
    assert simhash.near_duplicates(empty).count() == 0


def test_contamination(spark, docs, empty):
    item = " ".join(docs.where("doc_id = 3").first().text.split()[20:45])
    items = spark.createDataFrame([(7, item), (8, item.upper()), (9, None), (10, "ab"), (None, "x")], "item_id long, text string")
    got = {r.doc_id: (r.n_hit, r.item_ids) for r in contamination.contamination(docs, items).collect()}
    assert got == {i: {2: (25, ["7", "8"]), 3: (25, ["7", "8"]), 9: (300, ["10"])}.get(i, (0, [])) for i in range(12)}
    assert contamination.contamination(empty, items).count() == 0


def test_proximity_match(spark):
    index = contamination.build_index(spark.createDataFrame([(1, "one two extra three")], "doc_id long, text string"))
    items = spark.createDataFrame([(1, "one two three")], "item_id long, text string")
    assert [r.exact for r in contamination.search(index, items, 3, slop=1).collect()] == [False]


def test_repeated_substrings(docs, empty):
    seen, want = set(), {}
    for r in docs.orderBy("doc_id").collect():
        data = (r.text or "").encode()
        gone = np.zeros(len(data), bool)
        for s in range(len(data) - 99):
            gone[s : s + 100] |= (part := data[s : s + 100]) in seen
            seen.add(part)
        want[r.doc_id] = bytes(b for b, g in zip(data, gone) if not g)
    assert {r.doc_id: bytes(r.kept) for r in repeats.remove_repeats(docs).collect()} == want
    assert repeats.remove_repeats(empty).count() == 0


def test_blocks_of_one_equal_rank_are_no_repeats(spark):
    rows = [(5, 1, 0, 1, 0, 0, False), (5, 2, 0, 1, 0, 1, False), (5, 2, 7, 1, 7, 2, False), (6, 1, 0, 1, 0, 3, False)]
    found = repeats._compared(spark.createDataFrame(rows, repeats._BLOCK))
    assert sorted((r.doc_id, r.again) for r in found.collect()) == [(0, False), (1, False), (2, True)]


def test_near_copies_without_an_id_stay(spark):
    rows = [(1, prose(1, 80)), (2, prose(1, 80)), (None, prose(2, 80)), (3, prose(3, 80))]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 3]


def test_pieces_equal_the_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    pick, letters = random.Random(4), "aaeetthhlrwsn  \n\t_-129éß中😀"
    transducer = pieces.load(path)
    encode = transducer.encoder()
    for _ in range(500):
        text = "".join(pick.choice(letters) for _ in range(pick.randint(0, 40)))
        assert encode(text).tolist() == library.encode(text) and transducer.decode(encode(text)) == text
    rows = docs.join(pieces.tokenise(docs, transducer).withColumnRenamed("text", "back"), "doc_id").collect()
    assert len(rows) == 12 and all(r.back == (r.text or "") for r in rows)


def test_texts_are_cut_between_letters_and_signs_that_share_no_piece():
    parts = pieces.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))._parts()
    text = "▁one,▁(two)_3▁x²..\n"
    assert parts.findall(text) == ["▁one", ",", "▁(", "two", ")_", "3", "▁x²..", "\n"]


def test_pseudonyms(spark, docs):
    text = "born 1980-02-29, card 4111 1111 1111 1111, call +1 (743) 555-3824, at 10.0.0.1 or ann.lee7@mail.example; 4111111111111112 and 999.1.1.1 stay"
    df = spark.createDataFrame([(1, text), (2, "4111111111111111"), (3, None)], "doc_id long, text string")
    one, two, none = pseudonyms.pseudonymise(df, "secret").orderBy("doc_id").collect()
    assert one.n_replaced == 5 and none.text is None and one.text.endswith("4111111111111112 and 999.1.1.1 stay")
    card = re.search(r"card ([\d ]+)", one.text)[1]
    digits = [int(d) for d in card.replace(" ", "")][::-1]
    assert sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
    assert card.replace(" ", "") == two.text != "4111111111111111"
    assert re.fullmatch(r"born \d{4}-\d\d-\d\d, card \d{4} \d{4} \d{4} \d{4}, call \+1 \([2-9]\d\d\) [2-9]\d\d-\d{4}, at [\d.]+ or [a-z]{3}\.[a-z]{3}\d@mail\.example; .*", one.text)
    assert pseudonyms.pseudonymise(docs, "secret").where("n_replaced > 0").count() == 0


def test_pseudonyms_of_national_formats(spark):
    # Made-up numbers and dates.
    phones = ["+1 (743) 555-3824", "+17435553824", "(743) 555-3824", "743-555-3824", "1-743-555-3824", "743.555.3824"]
    others = ["12/31/1990", "31/12/1990", "01 23 45 67 89", "+33 1 23 45 67 89", "030 1234567", "100 743-555-3824", "4111111111111111 743-555-3824"]
    df = spark.createDataFrame(list(enumerate(f"at {v}, ok" for v in phones + others)), "doc_id long, text string")
    rows = pseudonyms.pseudonymise(df, "secret").orderBy("doc_id").collect()
    assert [r.n_replaced for r in rows] == [1] * 12 + [2]
    new = [r.text[3:-4] for r in rows]
    shape = lambda v: re.sub(r"\d", "9", v)
    assert [shape(v) for v in new] == [shape(v) for v in phones + others] and not set(new) & set(phones + others)
    assert len({re.sub(r"\D", "", v)[-10:] for v in [*new[:6], *new[-2:]]}) == 1
    assert new[8].replace(" ", "")[-6:] == new[9].replace(" ", "")[-6:]


def test_pseudonyms_are_a_permutation(spark):
    df = spark.range(2000).select(F.col("id").alias("doc_id"), F.date_add(F.lit("1990-01-01").cast("date"), F.col("id").cast("int")).cast("string").alias("text"))
    assert pseudonyms.pseudonymise(df, "k").select("text").distinct().count() == 2000


def test_toxicity_on_held_out_texts(spark):
    # Made-up rude word; half of the labelled texts hold it.
    text = lambda i: prose(i, 40) + (" zounderkite" if i % 2 else "")
    df = spark.createDataFrame([(i, text(i)) for i in range(300)] + [(300, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, i % 2) for i in range(200)] + [(201, None, 1)], "doc_id long, quality int, toxic int")
    chain = toxicity.fit_chain(df, labels, ["quality", "toxic"])
    got = df.where("doc_id >= 200").select("doc_id", chain.probabilities(F.col("text")).alias("p")).collect()
    assert all((r.p.p_toxic >= 0.5) == (r.doc_id % 2 == 1) for r in got)
    with pytest.raises(ValueError):
        toxicity.fit_chain(df, labels.limit(0), ["toxic"])


def test_page_texts(spark):
    page = ("<html><head><title>T</title></head><body><nav><a>Menu</a></nav><div class='cookie-notice'>Accept</div><article><h1>Cats &amp; dogs</h1>"
            "<p>First  <b>bold</b>\nline.<p>Second<br>line<!-- no --><script>var a='</p>'</script></p><div id=comments>Nice</div></article><footer>End</footer>")
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<p>" + "word " * 50_000)], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in articles.extract(pages, articles.learn_weights(pages)).collect()}
    assert got == {1: "Cats & dogs\n\nFirst bold line.\n\nSecond line", 2: "", 3: "", 4: ("word " * 50_000).strip()}


def test_article_within_named_wrappers():
    text = prose(1, 50)
    for start, end in (("<div class='content has-sidebar'>", "</div>"), ("<div class=no-sidebar><article>", "</article></div>"), ("<form>", "</form>")):
        page = f"<body>{start}<nav><a>Menu</a></nav><p>{text}</p><div class=comments>Nice</div>{end}<footer>End</footer></body>"
        assert articles.content(page, {}) == text
    assert articles.content(f"<article><p>{text}</p></article><div id=comments><p>{prose(2, 90)}</p></div>", {}) == text


def test_best_run_equals_a_search_over_all_runs():
    pick = random.Random(6)
    for n in (0, 1, 2, 9, 40):
        for _ in range(30):
            scores = [pick.choice([-3, -1, -0.5, 1, 2]) for _ in range(n)]
            start, end = articles.best_run(scores)
            assert sum(scores[start:end]) == max([0, *(sum(scores[i:j]) for i in range(n) for j in range(i + 1, n + 1))])


def test_menus_without_a_name_go_and_words_of_articles_stay():
    text, menu = prose(1, 50), "".join(f"<a href=x>Link{i}</a> " for i in range(12))
    assert articles.content(f"<div class='topbar'>{menu}</div><div><p>{text}</p></div><div>{menu}</div>", {}) == text
    page = f"<article><header><h1>A headline of six whole words</h1></header><p>{text}</p><p class='search-term'>a term</p><title-card>x</title-card><div class=menu>Soup</div><p>{text} <a>more</a></p></article>"
    assert articles.content(page, {}).split("\n\n") == ["A headline of six whole words", text, "a term", "x", "Soup", f"{text} more"]


def test_lists_and_tables_stay_whole(spark):
    menu = "<nav><ul>" + "<li><a>Menu</a></li>" * 9 + "</ul><table><tr><td>x</td></tr></table></nav>"
    before, after, cells = prose(1, 60), prose(2, 60), "<tr><td>one</td><td>two</td></tr>" * 300
    page = f"<body>{menu}<article><p>{before}</p><table>{cells}</table><p>{after}</p><ul><li>red</li><li>blue</li></ul></article></body>"
    pages = spark.createDataFrame([(1, "u", page)], "page_id long, url string, html string")
    assert articles.content(page, articles.learn_weights(pages)).split() == [*before.split(), *["one", "two"] * 300, *after.split(), "red", "blue"]


def test_archives(spark):
    big = "<p>é</p>" * 200
    pages = spark.createDataFrame([(1, "http://a", big), (2, None, big), (3, "http://b", "small"), (4, "http://c", "small"), (5, "http://d", None)], "page_id long, url string, html string")
    folder = "file://" + run_folder(spark, "warc").removeprefix("file://").removeprefix("file:")
    index = warc.write_archives(pages, folder)
    got = {r.page_id: r for r in warc.read_records(index, folder).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {1: ("revisit", 2), **{i: ("response", None) for i in (2, 3, 4, 5)}}
    assert got[2].html == big and got[5].html == "" and got[1].payload_bytes == len(big.encode())
    assert got[1].payload_digest == hashlib.sha1(big.encode()).hexdigest()
    assert [r.html for r in warc.read_records(index.where("page_id = 3"), folder).collect()] == ["small"]
    spread = warc.read_records(index, folder, task_bytes=100).select("page_id", F.spark_partition_id().alias("task")).collect()
    assert {r.page_id for r in spread} == set(got) and len({r.task for r in spread}) > 1
    with open(index.first().path, "rb") as file:
        assert gzip.decompress(file.read()).startswith(b"WARC/1.1\r\n")


def test_neighbours(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((800, 16))
    vectors[5] = vectors[4]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest(df, df.where("vec_id % 20 = 0"), 10).collect()
    hits = 0
    for q in range(0, 800, 20):
        score = (vectors * vectors[q]).sum(1)
        score[q] = -np.inf
        hits += len({r.vec_id for r in got if r.query_id == q} & set(np.argsort(-score)[:10].tolist()))
    assert len(got) == 400 and hits / 400 >= 0.9
    assert neighbours.nearest(df.where("vec_id > 899"), df).count() == 0
