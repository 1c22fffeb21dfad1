"""Main-text extraction from web pages by a maximum-scoring subsequence.

A page is a sequence of words and tags. Words score positive and tags negative,
by weights learned from pages that mark their article themselves, and one scan
finds the contiguous stretch with the highest sum. Words in elements that are
never part of an article (menus, forms, adverts, reader comments ...) score
slightly negative, and are left out where the stretch spans them. Where a page
marks articles, the best stretch of marked text competes with the best one of
other text; the marks weigh for it, but don't decide alone, as teasers have them too.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bound of the sample of self-labelled pages that the weights are learned from.
SAMPLE_PAGES = 2000

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|iframe|svg|title|select|button)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<close>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9:-]*)(?P<attrs>(?:[^<>"']|"[^"]*"|'[^']*')*+)/?>"""
    r"|<[/!?a-zA-Z][^>]*(?:>|\Z)"
    r"|(?P<text>[^<]+|<)",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_HIDDEN = re.compile(r"""\bhidden\b(?!\s*=\s*["']?false)|display\s*:\s*none""", re.IGNORECASE)

#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot "
    "th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose words are never article text.
ASIDE_TAGS = frozenset("nav footer aside form menu dialog head".split())
#: Words in a class, id or role that mark such elements.
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer "
    "discussion footer masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo "
    "promoted promotion related reply replies respond share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar widget alert".split()
)
#: Elements by which a page marks its article.
ARTICLE_TAGS = frozenset(("article", "main"))
#: Words by which a name says what an element has or lacks, not what it is: ``has-sidebar``.
QUALIFIERS = frozenset("has hide is no not show with without".split())
#: How many other words a marked word outweighs; one, if the page's only main headings are outside the marks.
MARK_WEIGHT = 5.0
#: What crossing the edge of a marked article costs, as a share of the words of the longest one. So parts
#: of one article stay together, and short teasers beside it are left out.
EDGE_SHARE = 0.1
#: Bounds of a tag's cost: tags stay negative however typical they are of articles. The lower one
#: also holds for tags in a marked article and for all that is left out of the text.
LEAST_COST, MOST_COST = 0.01, 2.0


def _names_aside(value: str) -> bool:
    """Whether at least half of the names in a class, id or role are those of elements without article text."""
    names = [re.findall("[a-z]+", name) for name in value.lower().strip("\"'").split()]
    aside = sum(bool(words) and words[0] not in QUALIFIERS and not ASIDE_NAMES.isdisjoint(words) for words in names)
    return 0 < len(names) <= 2 * aside


class Page:
    """Tokens of a page: texts and tags, each with the elements it stands in."""

    def __init__(self, source: str):
        #: (tag or "" for text, text, in an element that is no article text, in a marked article)
        self.tokens: list[tuple[str, str, bool, bool]] = []
        open_tags: list[tuple[str, bool, bool]] = []
        #: How many of each are open, so that only closing tags that end an element search for it.
        depth: Counter = Counter()
        aside = marked = False
        for match in _TOKEN.finditer(source):
            text, tag = match["text"], (match["tag"] or "").lower()
            if text is not None:
                self.tokens.append(("", text, aside, marked))
            elif tag and not match["close"]:
                inside = aside or tag not in VOID and self._starts_aside(tag, match["attrs"], marked)
                self.tokens.append((tag, "", inside, marked))
                if tag not in VOID and (tag in BLOCKS or match["attrs"]):
                    open_tags.append((tag, aside, marked))
                    depth[tag] += 1
                    aside, marked = inside, marked or tag in ARTICLE_TAGS
            elif tag:
                inside, ended = aside, not depth[tag]
                while not ended:
                    last, aside, marked = open_tags.pop()
                    depth[last] -= 1
                    ended = last == tag
                self.tokens.append((tag, "", inside, marked))

    @staticmethod
    def _starts_aside(tag: str, attrs: str, marked: bool) -> bool:
        if tag in ASIDE_TAGS or tag == "header" and not marked:
            return True
        if tag in ("html", "body") or not attrs:
            return False
        return any(map(_names_aside, _NAMES.findall(attrs))) or bool(_HIDDEN.search(attrs))

    def counts(self) -> Iterator[tuple[str, bool, int]]:
        """(tag or "" for words, in the marked article, number)."""
        for tag, text, aside, marked in self.tokens:
            if n := 1 if tag else len(text.split()):
                yield tag, marked and not aside, n

    def _best_stretch(self, costs: dict[str, float], in_marks: bool, edge: float) -> tuple[float, int, int]:
        """Score, start and end of the best stretch, where only words inside or only words outside the marks count."""
        best, total, start, region, before = 0.0, 0.0, 0, (0, 0), False
        for i, (tag, text, aside, marked) in enumerate(self.tokens):
            if marked != before:
                total -= edge
                before = marked
            if total <= 0:
                total, start = 0.0, i
            words = len(text.split())
            if aside or marked != in_marks:
                total -= LEAST_COST * (words or 1)
            elif tag:
                total -= LEAST_COST if marked else costs.get(tag, costs["div"])
            else:
                total += words
            if total > best:
                best, region = total, (start, i + 1)
        return best, *region

    def _longest_mark(self) -> int:
        """Words of the longest marked article."""
        longest = words = 0
        for _, text, aside, marked in self.tokens:
            words = words + len(text.split()) * (not aside) if marked else 0
            longest = max(longest, words)
        return longest

    def main_text(self, costs: dict[str, float]) -> str:
        """Blocks of the best stretch, joined by empty lines; empty if no word scores."""
        longest = self._longest_mark()
        score, *region = self._best_stretch(costs, False, 0.0)
        in_marks = False
        if longest:
            headings = {marked for tag, _, aside, marked in self.tokens if tag == "h1" and not aside}
            weight = 1.0 if headings == {False} else MARK_WEIGHT
            marked_score, *marked_region = self._best_stretch(costs, True, EDGE_SHARE * longest)
            if marked_score * weight >= score:
                in_marks, region = True, marked_region
        start, end = region
        while 0 < start < end and self.tokens[start - 1][0] not in BLOCKS:  # whole blocks only
            start -= 1
        while 0 < end < len(self.tokens) and self.tokens[end][0] not in BLOCKS:
            end += 1
        blocks, parts = [], []
        for tag, text, aside, marked in [*self.tokens[start:end], ("p", "", False, in_marks)]:
            if tag in BLOCKS:
                if block := " ".join(html.unescape("".join(parts)).split()):
                    blocks.append(block)
                parts = []
            elif tag == "br":
                parts.append(" ")
            elif not aside and marked == in_marks:
                parts.append(text)
        return "\n\n".join(blocks)


def learn_tag_costs(pages: DataFrame, sample: int = SAMPLE_PAGES) -> dict[str, float]:
    """Cost of each tag in words, from at most ``sample`` pages that mark their article.

    It is the log-odds of the tag standing outside the articles rather than
    inside, measured against those of a word. The pages are those with the
    smallest hashes of their html.
    """
    marked = pages.filter(F.lower("html").rlike("<(article|main)[ >]")).select("html", F.xxhash64("html").alias("hash"))
    bound = marked.select("hash").distinct().orderBy("hash").limit(sample).agg(F.max("hash")).first()[0]
    chosen = marked.filter(F.col("hash") <= F.lit(bound)).dropDuplicates(["hash"]).select("html")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: Counter = Counter()
            for source in batch["html"]:
                for tag, inside, n in Page(source).counts():
                    if tag in BLOCKS or tag in VOID or tag in ("", "a", "b", "i", "em", "strong", "span"):
                        found[tag, inside] += n
            yield pd.DataFrame([(*k, n) for k, n in found.items()], columns=["tag", "inside", "n"])

    rows = chosen.mapInPandas(count, "tag string, inside boolean, n long").groupBy("tag", "inside").agg(F.sum("n"))
    counts = Counter({(tag, inside): n for tag, inside, n in rows.collect()})
    odds = lambda tag: math.log((counts[tag, False] + 1) / (counts[tag, True] + 1))
    known = {tag for tag, _ in counts if tag}
    return {"div": 1.0} | {tag: min(MOST_COST, max(LEAST_COST, odds(tag) - odds(""))) for tag in known}


def extract_text(pages: DataFrame, tag_costs: dict[str, float]) -> DataFrame:
    """page_id, url, text and n_chars of each row of ``pages`` (page_id, url, html).

    Null or empty html gives an empty text. Pages without any tag are text as a
    whole. Unclosed elements and comments are read to the end of the page.
    Among equal stretches the first one counts. Repeated rows give a row each.
    """

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [Page(source).main_text(tag_costs) if source else "" for source in batch["html"]]
            yield pd.DataFrame({
                "page_id": batch["page_id"].astype("Int64"), "url": batch["url"], "text": texts, "n_chars": [*map(len, texts)],
            })

    columns = pages.select("page_id", "url", "html")
    return columns.mapInPandas(extract, "page_id long, url string, text string, n_chars long")


def extract_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Main texts of the whole ``pages`` table."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return extract_text(pages, learn_tag_costs(pages))
