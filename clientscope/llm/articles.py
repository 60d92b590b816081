"""Main text of web pages by the maximum-scoring subsequence.

A page becomes a sequence of words and tags.  Words score positive, tags negative, by
weights learned from pages that mark their article; the contiguous run of highest total
score is the content.  Parts that are never an article (menus, adverts, comments and so on)
are left out before.
"""

from __future__ import annotations

import html
import math
import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

#: Pages that the weights are learned from at most, about; taken by the hash of their id.
FIT_PAGES = 2_000
#: A word weighs 1 and a tag between these; only tags that bound whole sections may weigh
#: less than ``LEAST``, down to ``LEAST_SECTION``.  Tags that articles use weigh ``MOST``.
LEAST_SECTION, LEAST, MOST = -12.0, -1.0, -0.01
SECTIONS = {"article", "/article", "main", "/main", "body", "/body"}
#: What a word weighs at least in a block that has nothing but links, as menus have.
LEAST_LINKED = -3.0
#: Stands for such words among the tags, and marks text inside links.
LINK = "#link"

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|textarea|title|noscript|iframe|template)(?=[\s/>]|\Z).*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>|<[!?/][^>]*>|(?P<text>[^<]+|<)",
    re.I | re.S,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Elements that never hold article text.
_ASIDE = set("head nav header footer aside form button select menu dialog svg canvas object".split())
#: Words in class, id or role that say the same of any element.
_ASIDE_NAMES = set(
    "ad ads advert adverts advertisement advertising banner promo promotion sponsor sponsored cookie cookies consent gdpr notice notices alert "
    "newsletter subscribe subscription signup popup modal overlay comment comments disqus replies respond sidebar complementary "
    "breadcrumb breadcrumbs header masthead footer contentinfo share sharing social related recommended widget login".split()
)
#: Words that say so only if most of the element's words are in links: an article may hold a menu's dishes or a search term.
_LINK_NAMES = set("menu nav navbar navigation search".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())

_IN_ARTICLES = _INLINE | set("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption colgroup col thead tbody tfoot tr th td blockquote pre figure figcaption img hr".split())


def _least(tag: str) -> float:
    return LEAST_LINKED if tag == LINK else LEAST_SECTION if tag in SECTIONS else MOST if tag.lstrip("/") in _IN_ARTICLES else LEAST


def page_tokens(page: str | None, whole: bool = False) -> list[tuple[str, str]]:
    """(tag, text) in page order, without parts that are no article unless ``whole``.

    Text has the tag "", or LINK inside a link; a tag like "/p" has no text.

    An element that looks like such a part stays if it holds the longest article or main
    element, or most of the words outside links and no such element holds a tenth of them.
    """
    tokens, opened, spans = [], [], []
    words, every, links = [0], [0], 0  # words outside links, and all words, before each token
    for m in _TOKEN.finditer(page or ""):
        if m["text"]:
            tokens.append((LINK if links else "", m["text"]))
            n = len(m["text"].split())
            words.append(words[-1] + (0 if links else n))
            every.append(every[-1] + n)
        elif m["tag"]:
            tag = m["tag"].lower()
            if m["end"]:
                if any(tag == o[0] for o in opened):
                    while True:
                        name, start, kind = opened.pop()
                        links -= name == "a"
                        if kind:
                            spans.append((start, len(tokens) + (name == tag), kind))
                        if name == tag:
                            break
                tag = "/" + tag
            elif tag not in _VOID:
                names = {w for n in _NAMES.findall(m["rest"]) for w in re.split(r"[^a-z]+", "".join(n).lower())} if m["rest"] else set()
                section = tag in ("html", "body", "main", "article")
                headline = tag == "header" and any(o[2] == "article" for o in opened)
                aside = tag in _ASIDE and not headline or names & _ASIDE_NAMES and not section
                kind = "aside" if aside else "links" if names & _LINK_NAMES and not section else "article" if tag in ("main", "article") else ""
                opened.append((tag, len(tokens), kind))
                links += tag == "a"
            tokens.append((tag, ""))
            words.append(words[-1])
            every.append(every[-1])
    if whole:
        return tokens
    spans += [(start, len(tokens), kind) for _, start, kind in opened if kind]
    size = lambda span: words[span[1]] - words[span[0]]
    longest = max((s for s in spans if s[2] == "article"), key=size, default=None)
    kept, at = [], 0
    for span in sorted(s for s in spans if s[2] == "aside" or s[2] == "links" and 2 * size(s) < every[s[1]] - every[s[0]]):
        start, end, _ = span
        holds = longest and start < longest[0] and longest[1] <= end
        most = 2 * size(span) > words[-1] and (not longest or 10 * size(longest) < size(span))
        if start >= at and not holds and not most:
            kept += tokens[at:start]
            at = end
    return kept + tokens[at:]


def _parts_block(tag: str) -> bool:
    return tag not in ("", LINK, "br") and tag.lstrip("/") not in _INLINE


def _words(tokens: list[tuple[str, str]]) -> list[tuple[int, bool]]:
    """For each token its number of words, and whether all words of its block are in links."""
    counts, found, first = [len(text.split()) for _, text in tokens], [], 0
    for i in range(len(tokens) + 1):
        if i == len(tokens) or _parts_block(tokens[i][0]):
            linked = all(tokens[k][0] == LINK for k in range(first, i) if counts[k])
            found += [(counts[k], linked) for k in range(first, min(i + 1, len(tokens)))]
            first = i + 1
    return found


def best_run(scores: list[float]) -> tuple[int, int]:
    """Start and end of the neighbouring scores of highest sum, found in one scan; (0, 0) if no sum is positive."""
    best, total, start, run = 0.0, 0.0, 0, (0, 0)
    for i, score in enumerate(scores):
        total += score
        if total <= 0:
            total, start = 0.0, i + 1
        elif total > best:
            best, run = total, (start, i + 1)
    return run


def content(page: str | None, weights: dict[str, float]) -> str:
    """Text of the best run of tokens, its blocks parted by an empty line; empty if no word is left."""
    tokens = page_tokens(page)
    run = best_run([
        (n * weights.get(LINK, LEAST) if linked else n) if tag in ("", LINK) else weights.get(tag, max(LEAST, _least(tag)))
        for (tag, _), (n, linked) in zip(tokens, _words(tokens))
    ])
    blocks = [[]]
    for tag, text in tokens[run[0] : run[1]]:
        if _parts_block(tag):
            blocks.append([])
        else:
            blocks[-1].append(" " if tag == "br" else text)
    return "\n\n".join(b for b in (" ".join(html.unescape("".join(x)).split()) for x in blocks) if b)


def learn_weights(pages: DataFrame, fit_pages: int = FIT_PAGES) -> dict[str, float]:
    """A weight for each tag, from pages with one ``article`` element.

    The weight is the log odds of the tag inside an article against outside it, held below
    zero.  Parts that are left out before don't count.  Words of blocks that are all links are
    weighed alike, over whole pages.
    """
    share = fit_pages / max(1, pages.count())
    chosen = pages.where(F.xxhash64("page_id") / 2.0**64 + 0.5 < share).select("html")

    def count(batches):
        for batch in batches:
            rows = []
            for page in batch["html"]:
                tags = [tag for tag, _ in page_tokens(page)]
                if tags.count("article") == 1 == tags.count("/article"):
                    a, b = tags.index("article"), tags.index("/article")
                    rows += [(t, int(a < i < b), 1) for i, t in enumerate(tags) if t not in ("", LINK)]
                    everything = page_tokens(page, whole=True)
                    a, b = everything.index(("article", "")), everything.index(("/article", ""))
                    rows += [(LINK, n * (a < i < b), n) for i, (n, linked) in enumerate(_words(everything)) if n and linked]
            yield pd.DataFrame(rows, columns=["tag", "inside", "n"]).groupby("tag", as_index=False).sum()

    counts = chosen.mapInPandas(count, "tag string, inside long, n long").groupBy("tag").agg(F.sum("inside").alias("inside"), F.sum("n").alias("n"))
    common = counts.orderBy(F.desc("n"), "tag").limit(500).collect()  # HTML has about 110 elements
    return {r.tag: min(MOST, max(_least(r.tag), math.log((r.inside + 1) / (r.n - r.inside + 1)))) for r in common}


def extract(pages: DataFrame, weights: dict[str, float]) -> DataFrame:
    """(page_id, url, text) for every page; null pages and pages without words have an empty text."""

    @pandas_udf("string")
    def texts(batch: pd.Series) -> pd.Series:
        return pd.Series([content(p, weights) for p in batch], dtype=object)

    return pages.select("page_id", "url", texts("html").alias("text"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return extract(pages, learn_weights(pages)).withColumn("n_chars", F.length("text").cast("long"))
