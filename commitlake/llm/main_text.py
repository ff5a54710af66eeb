"""Extract the main text of web pages.

Markup and the host's other pages decide together. Markup says where an article is
(``<article>``, ``<main>``) and which menus, headers, footers, sidebars, notices,
adverts, forms and comments are none of it. What it leaves open, the host's suffix
array tells: the suffixes of all blocks of the host's pages are sorted, so that equal
beginnings of ``RUN`` words lie side by side, and a block all of whose runs stand on a
large share of the host's different pages is boilerplate. Copies of a page count once.

Headings, quotes and whole articles recur on other pages too and must stay. So inside a
marked article a block goes only if it has ``RUN`` words or more and stands on at least
``SURE_PAGES`` pages, and no article loses most of its text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commitlake.llm.textbytes import schema_of
from commitlake.sources.tables import store_once

RUN = 8
#: The share of a host's different pages from which a run of words is boilerplate.
COMMON = 0.5
#: The different pages that must share a block before it goes from a marked article.
SURE_PAGES = 10
#: Runs are first counted by this many hash values for each host.
BUCKETS = 4096

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)>"
    r"|<[!?][^>]*+>"
    r"|<[/a-zA-Z][^<]*+\Z",
    re.S,
)
#: Elements whose content is not text of the page.
UNSEEN = {"script", "style", "template", "noscript", "title", "textarea", "svg", "iframe", "object", "select"}
#: Elements that stand beside an article.
BESIDE = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button"}
ARTICLE = {"article", "main"}
#: Elements that do not interrupt a line of text.
INLINE = set("a abbr b bdi bdo cite code data dfn em font i kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Words that name what is no part of the article, in a block's class, id or role.
BESIDE_WORDS = set(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus footer header masthead
    menu modal nav navbar navigation newsletter notice popup promo promoted related search share sharing sidebar social sponsor sponsored subscribe widget""".split()
)
#: Words that may stand beside those in one name, such as site-footer or comment-list.
PLAIN_WORDS = set("area articles bar bottom box buttons container form global inner item items left links list main media page post posts primary right secondary section signup site top wrapper".split())
#: Elements that are text of the article whatever they are called.
TEXT = {"h1", "h2", "h3", "h4", "h5", "h6", "p", "blockquote", "pre", "li", "table", "figure", "body", "html"}
#: Names with which even an <article> is no article of its page.
SMALL_ARTICLES = {"ad", "advert", "comment", "promo", "related", "reply", "teaser"}
#: Stands between blocks; no text holds it.
BREAK = "\f"
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


def blocks_of(page: str) -> tuple[str | None, list[str]]:
    """What one page alone tells: (its marked article's text or None, else the blocks that could be text)."""
    marked, blocks = marked_blocks(page)
    return (" ".join(blocks), []) if marked else (None, blocks)


def marked_blocks(page: str) -> tuple[bool, list[str]]:
    """(Whether markup names an article, the blocks of the article or else of the page)."""
    article: list[str] = []
    other: list[str] = []
    stack: list[tuple[str, bool, bool]] = []  # name, beside the article, in an article
    beside = inside = marked = False
    at = 0
    while at < len(page):
        found = MARKUP.search(page, at)
        stop = found.start() if found else len(page)
        if stop > at and not beside:
            (article if inside else other).append(page[at:stop].replace(BREAK, " "))
        if not found:
            break
        at = found.end()
        name = (found["name"] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            (article if inside else other).append(BREAK)
        if found["end"]:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == name:
                    del stack[depth:]
                    break
                if (name in INLINE or name == "p") and stack[depth][0] not in INLINE and stack[depth][0] != "p":
                    break
        elif name in UNSEEN:
            closed = re.compile(rf"</{re.escape(name)}(?:\s[^>]*)?>", re.I).search(page, at)
            at = closed.end() if closed else len(page)
        elif name not in VOID and not (name in INLINE or name == "p") or "=" in found["rest"] and name not in VOID:
            own = name in BESIDE or stands_beside(name, found["rest"])
            stack.append((name, beside or own, inside or name in ARTICLE and not beside and not own))
            marked |= stack[-1][2]
        beside, inside = stack[-1][1:] if stack else (False, False)
    lines = "".join(article if marked else other).split(BREAK)
    return marked, [line for line in map(tidy, lines) if line]


def stands_beside(name: str, attributes: str) -> bool:
    """Whether an element's class, id or role says that it is no part of the article."""
    given = " ".join(a or b or c for a, b, c in NAMED.findall(attributes))
    if not given or name in TEXT:
        return False
    if name in ARTICLE:
        return not SMALL_ARTICLES.isdisjoint(given.lower().split())
    words = (set(re.split(r"[-_]+", one)) for one in given.lower().split())
    return any(one <= BESIDE_WORDS | PLAIN_WORDS and one & BESIDE_WORDS for one in words)


def tidy(text: str) -> str:
    """Character references decoded, white space runs as one space, trimmed."""
    return " ".join(html.unescape(text).split())


def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parsed = [marked_blocks(page or "") for page in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array([m for m, _ in parsed], pa.bool_()), pa.array([b for _, b in parsed], pa.list_(pa.string()))],
            ["page_id", "url", "from_article", "blocks"],
        )


def main_text(pages: DataFrame, run: int = RUN) -> DataFrame:
    """``page_id, url, text, from_article`` for each page; the text is empty if there is none.

    A null or empty page has an empty text. Pages without a readable address
    belong to no host and keep all their blocks. Further columns of ``pages`` are not read.
    """
    schema = schema_of(pages.select("page_id", "url"), "from_article boolean, blocks array<string>")
    parsed = pages.select("page_id", "url", "html").mapInArrow(parse, schema)
    parsed = store_once(parsed.select("*", F.try_parse_url("url", F.lit("HOST")).alias("host"), F.monotonically_increasing_id().alias("row")), "page-blocks")
    shared = store_once(common_runs(parsed, run), "common-runs")
    judged = parsed.join(shared, HOST, "left")

    def stays(block: Column) -> Column:
        short = F.col("from_article") & (F.size(F.split(block, " ")) < run)
        return short | F.exists(runs_of(block, run), lambda words: ~F.array_contains("runs", F.array_join(words, " ")))

    whole = F.array_join("blocks", " ")
    own = F.array_join(F.filter("blocks", stays), " ")
    kept = judged.withColumn("own", F.when(F.col("runs").isNotNull(), own))
    repeated = F.col("from_article") & (2 * F.length("own") < F.length(whole))
    return kept.select("page_id", "url", F.when(F.col("own").isNull() | repeated, whole).otherwise(F.col("own")).alias("text"), "from_article")


#: Pages with a marked article are compared with each other, and so are those without.
HOST = ["host", "from_article"]


def runs_of(block: Column, run: int) -> Column:
    """The first ``run`` words of each suffix of a block; a shorter block is one run."""

    def starts(words: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.greatest(F.size(words) - run + 1, F.lit(1))), lambda i: F.slice(words, i, run))

    return F.transform(F.array(F.split(block, " ")), starts)[0]  # a variable's value is not split again for each suffix


def bucket(words: Column) -> Column:
    return F.pmod(F.xxhash64(words), F.lit(BUCKETS)).cast("int")


def common_runs(parsed: DataFrame, run: int, common: float = COMMON) -> DataFrame:
    """``runs``, for each host that has any: those on a large share of its different pages.

    Most runs stand on one page only. A common run's hash value is on as many pages
    as the run, so only runs with a common hash value are sorted. A host has no more
    common runs than two of its pages hold on average.
    """
    pages = parsed.where("host is not null and size(blocks) > 0").withColumn("page", F.sha2(F.array_join("blocks", "\n"), 256))
    copied = store_once(pages.groupBy(*HOST, "page").agg(F.min("row").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "copied-pages")
    different = pages.join(copied, [*HOST, "page"], "left").where("first is null or first = row").select(*HOST, "row", "blocks")

    def enough(found: Column, total: Column) -> Column:
        return (found >= common * total) & (found >= F.when(F.col("from_article"), SURE_PAGES).otherwise(2))

    hashed = F.array_distinct(F.flatten(F.transform("blocks", lambda block: F.transform(runs_of(block, run), bucket))))
    counted = different.select(*HOST, F.explode(F.array_append(hashed, F.lit(-1))).alias("bucket")).groupBy(*HOST, "bucket").agg(F.count("*").alias("pages"))
    hosts = counted.groupBy(*HOST).agg(F.max(F.when(F.col("bucket") == -1, F.col("pages"))).alias("total"), F.collect_list(F.struct("bucket", "pages")).alias("counts"))
    busy = F.filter("counts", lambda c: (c["bucket"] >= 0) & enough(c["pages"], F.col("total")))["bucket"]
    hosts = store_once(hosts.select(*HOST, "total", busy.alias("busy")).where("size(busy) > 0"), "busy-hosts")

    candidates = F.flatten(F.transform("blocks", lambda block: F.filter(runs_of(block, run), lambda words: F.array_contains("busy", bucket(words)))))
    suffixes = different.join(hosts, HOST).select(*HOST, "row", F.explode(F.array_distinct(F.transform(candidates, lambda words: F.array_join(words, " ")))).alias("suffix"))
    order = [*HOST, "suffix", "row"]
    array = suffixes.repartitionByRange(*order).sortWithinPartitions(*order).select(*HOST, "suffix")
    found = array.mapInArrow(count_neighbours, schema_of(array, "pages long")).groupBy(*HOST, "suffix").agg(F.sum("pages").alias("pages"))
    return found.join(hosts, HOST).where(enough(F.col("pages"), F.col("total"))).groupBy(*HOST).agg(F.collect_list("suffix").alias("runs"))


def count_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row of a sorted batch once, with the number of equal rows side by side."""
    for batch in batches:
        rows = zip(*(column.to_pylist() for column in batch.columns))
        found = [(*row, sum(1 for _ in equal)) for row, equal in groupby(rows)]
        columns = zip(*found) if found else [[]] * (batch.num_columns + 1)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [*batch.schema.types, pa.int64()])], [*batch.schema.names, "pages"])
