"""Main text of web pages, found where the pages of a host agree that it is.

A page's containers are named by their path of tags and classes, digits
generalised, and scored by how much of the page's content they hold and how
little else.  Spark averages the scores per host and path; every page is then
read again from the best-placed path of its host that it has.  So a page with
a long advert and a short article still gives the article.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm import tables
from ratewise.llm.url_filter import host

TOKEN = re.compile(r"""<!--.*?(?:--!?>|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"']+)*+|[^>]*)>""", re.S)
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements whose content is not text.
RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "svg", "math", "object", "select", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
BLOCKS = set("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre section summary table tbody
td tfoot th thead tr ul""".split())
CONTAINERS = {"article", "body", "div", "main", "section", "td", "table", "blockquote", "center"}
#: What a start tag ends if it is still open, and the elements that the search for it does not leave.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dd": ({"dd", "dt"}, {"dl"}), "dt": ({"dd", "dt"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
#: Elements, and words in a class, id or role, that mark what is not part of an article.
ASIDE_TAGS = {"nav", "aside", "footer", "form", "button", "menu", "dialog"}
ASIDE_WORDS = set("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar menu nav
navbar navigation breadcrumb breadcrumbs footer masthead cookie cookies consent gdpr notice popup modal overlay newsletter
subscribe subscription signup login share sharing social related recommended recommendations comment comments disqus replies
reply respond widget pagination pager toolbar search form contentinfo complementary alert""".split())
#: These mark a page's head, but inside an article they hold its headline.
HEAD_WORDS = {"header", "head", "top", "topbar"}


class Page:
    """Text blocks of a page, each with the containers it lies in.

    ``blocks`` holds (text, container paths, content) in page order, where
    ``content`` is false for text beside the article; ``scores`` rates each path.
    """

    def __init__(self, source: str):
        self.blocks: list[tuple[str, tuple[str, ...], bool]] = []
        # One entry per open element: tag, container paths so far, beside the article, inside an article.
        self.open: list[tuple[str, tuple[str, ...], bool, bool]] = [("", ("",), False, False)]
        self.parts: list[str] = []
        self.linked, self.links = 0, 0
        self.held: dict[str, float] = defaultdict(float)
        self.content: dict[str, float] = defaultdict(float)
        at, lower = 0, None
        while match := TOKEN.search(source, at):
            self.add(source[at:match.start()])
            at = match.end()
            if not match[2]:
                continue
            tag = match[2].lower()
            if match[1]:
                self.close(tag)
            elif tag in RAW:
                lower = lower if lower is not None else source.lower()
                if len(lower) != len(source):  # some letters change their length
                    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), source)
                end = lower.find(f"</{tag}", at)
                at = len(source) if end < 0 else end
            else:
                self.start(tag, match[3])
        self.add(source[at:])
        self.end_block()

    def add(self, text: str) -> None:
        if text:
            self.parts.append(text)
            self.linked += len(text) if self.links else 0

    def end_block(self) -> None:
        if self.parts:
            text = " ".join(html.unescape("".join(self.parts)).split())
            if text:
                _, paths, beside, _ = self.open[-1]
                self.blocks.append((text, paths, not beside))
                good = 0 if beside else max(0, len(text) - self.linked)
                for path in paths:
                    self.held[path] += len(text)
                    self.content[path] += good
            self.parts = []
        self.linked = 0

    def start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.parts.append(" ")
            return
        if tag in BLOCKS:
            self.end_block()
            if self.open[-1][0] != "" and tag not in ("html", "body", "head"):
                self.leave({"p"}, CONTAINERS | {"li", "td", "th"})
        if tag in ENDS:
            self.leave(*ENDS[tag])
        if tag in VOID:
            return
        _, paths, beside, article = self.open[-1]
        names = {"class": "", "id": "", "role": ""}
        if attributes and "=" in attributes:
            names |= {m[1].lower(): m[2] or m[3] or m[4] or "" for m in NAMES.finditer(attributes)}
        if tag in BLOCKS and not beside and tag not in ("html", "body"):
            words = {w.lower() for w in NAME_PARTS.findall(" ".join(names.values()))}
            beside = (tag in ASIDE_TAGS or not words.isdisjoint(ASIDE_WORDS) or bool(attributes and HIDDEN.search(attributes))
                      or not article and (tag == "header" or not words.isdisjoint(HEAD_WORDS)))
        if tag in CONTAINERS:
            label = ".".join([tag, *sorted(set(re.sub(r"\d+", "#", names["class"]).split()))])
            paths = (*paths, f"{paths[-1]}/{label}")
        self.links += tag == "a"
        self.open.append((tag, paths, beside, article or tag in ("article", "main")))

    def leave(self, tags: set[str], within: set[str]) -> None:
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] in tags:
                return self.cut(k)
            if self.open[k][0] in within:
                return None

    def close(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] == tag:
                return self.cut(k)
            if tag not in BLOCKS and self.open[k][0] in BLOCKS:
                return None

    def cut(self, k: int) -> None:
        self.links -= sum(e[0] == "a" for e in self.open[k:])
        del self.open[k:]

    def scores(self) -> dict[str, float]:
        """For each path, the share of the page's content that it holds times the share of content in it."""
        total = self.content[""]
        return {p: self.content[p] ** 2 / (total * held) for p, held in self.held.items()} if total else {}

    def text(self, path: str | None) -> str:
        """The content under a path."""
        return "\n".join(text for text, paths, content in self.blocks if content and path in paths)


def path_scores(pages: DataFrame) -> DataFrame:
    """host, page, path and score of every container path of every page."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(k, path, score) for k, source in enumerate(batch.column(2).to_pylist()) for path, score in Page(source or "").scores().items()]
            at, paths, scores = (pa.array([r[k] for r in rows], kind) for k, kind in enumerate((pa.int64(), pa.string(), pa.float64())))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(at), batch.column(1).take(at), paths, scores], ["host", "page", "path", "score"])

    return pages.select("host", "page", "html").mapInArrow(run, "host string, page binary, path string, score double")


def best_paths(pages: DataFrame) -> DataFrame:
    """host, page and the path of the page that is placed best on its host: by mean score, a path of few pages counting less."""
    scores = tables.keep(path_scores(pages), "path-scores")
    votes = scores.groupBy("host", "path").agg((F.sum("score") / (F.count("*") + 1)).alias("value"))
    place = F.struct((-F.col("value")).alias("value"), (-F.length("path")).alias("length"), "path")
    return (scores.filter("score > 0").select("host", "page", "path").distinct().join(votes, ["host", "path"])
            .groupBy("host", "page").agg(F.min(place)["path"].alias("path")))


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url and the main text of every page: its blocks, joined by line feeds.

    A null, empty or textless page gives the empty text.  Pages without a host
    vote together.  Repeated rows are extracted alike, each on its own row.
    """
    typed = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                         F.col("html").cast("string").alias("html"), host("url").alias("host"))
    typed = typed.withColumn("page", F.unhex(F.sha2(F.col("html").cast("binary"), 256)))
    best = tables.keep(best_paths(typed), "best-paths")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [Page(source or "").text(path) for source, path in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return (typed.join(best, ["host", "page"], "left").select("page_id", "url", "html", "path")
            .mapInArrow(run, "page_id long, url string, text string"))


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract(tables.load(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
