"""The corpus jobs on small tables made up here, every column against a plain version."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from clientscope.llm import articles, contamination, neighbours, pseudonyms, repeats, simhash, toxicity, warc
from clientscope.session import run_folder

pick = random.Random(21)
WORDS = [a + b for a in ("ra", "to", "mi", "sel", "ka") for b in ("ren", "dol", "vi", "sum", "to", "nek")]
prose = lambda n: " ".join(pick.choice(WORDS) for _ in range(n))
ITEM, PASSAGE = prose(14), prose(60)
COPY = prose(80)
TEXTS = [COPY, COPY, COPY.replace(" ", " x", 1), f"{prose(30)} {ITEM.upper()} {prose(9)}", f"{prose(5)}\n{PASSAGE} {prose(5)}", f"é {PASSAGE}", None, "", " \n", "two words", "ab " * 200, prose(3000), f"{ITEM[:60]} é {prose(20)}"]
ITEMS = [("i2", ITEM), ("i10", "Two WORDS"), ("i3", None), ("i4", ""), ("i5", prose(12)), ("i6", ITEM + " more")]
PAGE = f"<body><nav><a>Menu</a></nav><article><h1>A &amp; b</h1><p>{'good text ' * 130}</p></article></body>"
PAGES = [(1, "u", PAGE), (2, "v", PAGE), (3, None, PAGE), (4, "w", None), (5, "w", ""), (6, "x", "<p>small"), (7, "x", "<p>small")]


@pytest.fixture(scope="module")
def folder(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, v.tolist(), 1) for i, v in enumerate(rng.standard_normal((300, 8)))] + [(300, [0.0] * 8, 1), (301, None, 1), (302, [float("nan")] * 8, None)]
    vectors[21] = (21, vectors[20][1], 1)
    # Columns of names that the jobs use inside.
    docs = [(i, t, "x", 1, 2.0) for i, t in enumerate(TEXTS)]
    tables = {
        "documents": (docs, "doc_id long, text string, fp string, n_replaced int, score double"),
        "benchmark": (ITEMS, "item_id string, text string"),
        "pages": (PAGES, "page_id long, url string, html string"),
        "embeddings": (vectors, "vec_id long, embedding array<float>, label int"),
        "labels": ([(i, i % 2, int(i % 3 == 0)) for i in range(9)] + [(None, 1, 1), (3, None, 1)], "doc_id long, quality int, toxic int"),
    }
    return _written(spark, tables)


@pytest.fixture(scope="module")
def empty(spark):
    kinds = {"documents": "doc_id long, text string", "benchmark": "item_id string, text string", "pages": "page_id long, url string, html string",
             "embeddings": "vec_id long, embedding array<float>, label int", "labels": "doc_id long, quality int, toxic int"}
    return _written(spark, {name: ([], kind) for name, kind in kinds.items()})


def _written(spark, tables):
    root = run_folder(spark, "corpus_tables")
    for name, (rows, kind) in tables.items():
        spark.createDataFrame(rows, kind).coalesce(2).write.parquet(f"{root}/{name}.parquet")
    return root


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def sha(text):
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def test_contamination_job(spark, folder):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    want = []
    for doc_id, text in enumerate(TEXTS):
        own, hit, found = words(text), set(), set()
        for item_id, item in ITEMS:
            asked = words(item)
            size = min(10, len(asked))
            windows = {tuple(asked[i : i + size]) for i in range(len(asked) - size + 1)} if size else set()
            for i in range(len(own) - size + 1 if size else 0):
                if tuple(own[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    found.add(item_id)
        want.append((doc_id, len(own), len(hit), len(found), sha(",".join(sorted(found))), bool(hit)))
    got = contamination.benchmark_contamination(spark, folder)
    assert rows(got, "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == sorted(want, key=str)


def test_repeated_substrings_job(spark, folder):
    seen, want = set(), []
    for doc_id, text in enumerate(TEXTS):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 99):
            part = data[i : i + 100]
            gone[i : i + 100] |= part in seen
            seen.add(part)
        spans = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        want.append((doc_id, len(data), int(gone.sum()), spans, sha(bytes(b for b, g in zip(data, gone) if not g))))
    assert any(w[2] for w in want)
    assert rows(repeats.document_repeats(spark, folder), "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256") == sorted(want, key=str)


def test_near_duplicates_job(spark, folder):
    prints = []
    for text in TEXTS:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        parts = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
        hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    root = list(range(len(prints)))
    for _ in prints:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 2:
                    root[i] = root[j] = min(root[i], root[j])
    want = [(i, f"{p:016x}", r) for i, (p, r) in enumerate(zip(prints, root))]
    assert rows(simhash.simhash_components(spark, folder), "doc_id", "fingerprint", "component_id") == sorted(want, key=str)


def test_archives_job(spark, folder):
    want = []
    for page_id, _, html in PAGES:
        data = (html or "").encode()
        last = max(i for i, _, h in PAGES if (h or "").encode() == data)
        again = len(data) >= 1000 and last != page_id
        want.append((page_id, len(data), hashlib.sha1(data).hexdigest(), "revisit" if again else "response", last if again else None))
    assert rows(warc.archived_pages(spark, folder), "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to") == sorted(want, key=str)


def test_page_texts_job(spark, folder):
    article = "A & b\n\n" + ("good text " * 130).strip()
    texts = {1: article, 2: article, 3: article, 4: "", 5: "", 6: "small", 7: "small"}
    want = [(i, url, texts[i], len(texts[i])) for i, url, _ in PAGES]
    assert rows(articles.page_texts(spark, folder), "page_id", "url", "text", "n_chars") == sorted(want, key=str)


def test_neighbours_job(spark, folder):
    kept = {r.vec_id: np.array(r.embedding, float) for r in spark.read.parquet(f"{folder}/embeddings.parquet").where("vec_id < 300").collect()}
    got = {}
    for r in neighbours.vector_neighbours(spark, folder).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert set(got) == {i for i in kept if i % 20 == 0}
    hits = 0
    for query, found in got.items():
        found.sort()
        assert [r for r, _, _ in found] == list(range(1, 21)) and query not in {v for _, v, _ in found}
        assert all(score == pytest.approx(float(kept[v] @ kept[query]), abs=1e-12) for _, v, score in found)
        assert found == sorted(found, key=lambda f: (-f[2], f[1]))
        best = sorted((v for v in kept if v != query), key=lambda v: (-float(kept[v] @ kept[query]), v))[:20]
        hits += len(set(best) & {v for _, v, _ in found})
    assert hits >= 0.9 * 20 * len(got)


def test_jobs_on_empty_tables(spark, empty):
    jobs = (contamination.benchmark_contamination, simhash.simhash_components, warc.archived_pages, articles.page_texts, neighbours.vector_neighbours,
            repeats.document_repeats, toxicity.document_toxicity, pseudonyms.document_pseudonyms, corpus_pipeline.run)
    for job in jobs:
        assert job(spark, empty).count() == 0, job


def test_drawn_keys_are_secret_and_last_for_the_application(spark):
    key = pseudonyms.session_key(spark)
    assert len(key) >= 32 and key == pseudonyms.session_key(spark)


def test_pipeline_stages_keep_clean_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = lambda df: {r.doc_id for r in df.collect()}
    everything = ids(docs)
    distinct = corpus_pipeline.drop_near_copies(spark, docs, folder)
    assert distinct.columns == docs.columns and 0 in ids(distinct) and 1 not in ids(distinct) and {3, 4, 5, 9, 10, 11} <= ids(distinct)
    assert everything - ids(corpus_pipeline.drop_contaminated(spark, docs, folder)) == {3, 9, 12}
    replaced = corpus_pipeline.replace_personal_data(spark, docs, folder)
    assert replaced.columns == docs.columns and rows(replaced, "n_replaced") == [(1,)] * len(TEXTS)
    encoded = corpus_pipeline.encode_texts(spark, docs, folder)
    assert {r.doc_id: r.text for r in encoded.collect()} == {i: t or "" for i, t in enumerate(TEXTS)}
    assert ids(corpus_pipeline.run(spark, folder)) <= everything
