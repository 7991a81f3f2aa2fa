"""Main text of web pages: flat text blocks, classified by a decision tree over their surroundings.

A page is read once into a flat list of text blocks. Each has its own word count and link density and
those of its neighbours, and says in what part of the page it stands. A decision tree trained on a
small labelled table tells article text from everything around it, and is applied as a plain column
expression.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelroute.llm.texts import filled, slices

#: What the tree sees of a block. part: -1 in a menu, advert and the like, 1 in an article, else 0.
FEATURES = ("part", "words", "links", "words_before", "links_before", "words_after", "links_after")
#: Words beyond which a block is no longer than any other to the tree.
MANY_WORDS = 100

#: Labelled blocks, made up after common page designs: the FEATURES, then 1 for article text.
LABELLED = (
    # paragraphs and headings inside a marked article, among long and short neighbours
    (1, 60, 0.0, 45, 0.0, 70, 0.0, 1), (1, 8, 0.0, 6, 1.0, 60, 0.0, 1), (1, 2, 0.0, 80, 0.0, 3, 0.0, 1),
    (1, 1, 0.0, 1, 0.0, 2, 0.0, 1), (1, 35, 0.4, 50, 0.1, 20, 0.0, 1), (1, 4, 1.0, 30, 0.0, 40, 0.0, 1),
    (1, 12, 0.0, 5, 1.0, 7, 0.2, 1), (1, 100, 0.05, 0, 0.0, 0, 0.0, 1), (1, 3, 0.0, 0, 0.0, 9, 0.0, 1),
    (1, 20, 0.0, 90, 0.0, 6, 1.0, 1), (1, 15, 0.9, 3, 1.0, 5, 1.0, 1), (1, 5, 0.0, 1, 1.0, 1, 1.0, 1),
    # menus, footers, side columns, adverts, notices, forms and comments that the page marks as such
    (-1, 1, 1.0, 0, 0.0, 1, 1.0, 0), (-1, 1, 1.0, 1, 1.0, 8, 0.0, 0), (-1, 9, 0.0, 1, 1.0, 50, 0.0, 0),
    (-1, 40, 0.0, 60, 0.0, 30, 0.0, 0), (-1, 70, 0.0, 12, 0.0, 0, 0.0, 0), (-1, 12, 0.3, 80, 0.0, 0, 0.0, 0),
    (-1, 25, 0.1, 3, 0.0, 4, 0.0, 0), (-1, 100, 0.0, 90, 0.0, 90, 0.0, 0), (-1, 2, 0.0, 2, 0.0, 2, 0.0, 0),
    (-1, 6, 0.0, 100, 0.0, 0, 0.0, 0), (-1, 18, 1.0, 20, 1.0, 20, 1.0, 0), (-1, 3, 0.0, 0, 0.0, 60, 0.0, 0),
    # pages without marks: running text and the headings and short lines beside it
    (0, 55, 0.0, 8, 0.0, 60, 0.0, 1), (0, 30, 0.1, 40, 0.0, 25, 0.0, 1), (0, 80, 0.2, 2, 1.0, 3, 1.0, 1),
    (0, 18, 0.0, 45, 0.0, 50, 0.0, 1), (0, 6, 0.0, 2, 1.0, 55, 0.0, 1), (0, 5, 0.0, 50, 0.0, 60, 0.1, 1),
    (0, 3, 0.0, 70, 0.0, 40, 0.0, 1), (0, 22, 0.0, 5, 0.0, 4, 1.0, 1), (0, 7, 0.0, 35, 0.1, 28, 0.0, 1),
    (0, 16, 0.1, 20, 0.0, 2, 1.0, 1), (0, 100, 0.0, 0, 0.0, 0, 0.0, 1), (0, 8, 0.0, 1, 1.0, 40, 0.0, 1),
    (0, 5, 0.0, 2, 1.0, 60, 0.0, 1), (0, 3, 0.0, 0, 0.0, 80, 0.0, 1), (0, 4, 0.0, 1, 1.0, 45, 0.0, 1),
    # pages without marks: link lists, bylines of buttons, notes under the text
    (0, 1, 1.0, 1, 1.0, 1, 1.0, 0), (0, 2, 1.0, 0, 0.0, 2, 1.0, 0), (0, 4, 1.0, 60, 0.0, 3, 1.0, 0),
    (0, 9, 0.9, 8, 1.0, 10, 1.0, 0), (0, 30, 0.9, 12, 1.0, 5, 1.0, 0), (0, 3, 0.0, 2, 1.0, 2, 1.0, 0),
    (0, 5, 0.0, 1, 1.0, 3, 0.0, 0), (0, 6, 0.3, 4, 0.0, 0, 0.0, 0), (0, 2, 0.0, 3, 0.0, 1, 0.0, 0),
    (0, 4, 0.0, 6, 0.0, 0, 0.0, 0), (0, 25, 0.7, 40, 0.0, 30, 0.8, 0), (0, 1, 0.0, 0, 0.0, 1, 1.0, 0),
)

#: Elements whose text is never shown as part of the page's text.
HIDDEN = frozenset("head script style noscript template svg math canvas object iframe select textarea button title datalist audio video".split())
#: Elements that begin and end a block.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3"
    " h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold a page's surroundings, and elements that hold its article.
AROUND, ARTICLE = frozenset("nav footer aside menu dialog".split()), frozenset({"article", "main"})
#: Parts of the page that are its surroundings by name alone, where an article may still begin, and for certain.
NAMED, SURROUNDINGS = -1, -2
#: Words of a block that show that an article has begun in earnest, so that articles in named parts are others.
RUNNING_WORDS = 10
#: Class names, ids and roles of a page's surroundings; a longer name may go on after - or _.
NAMES = re.compile(
    r"(?:^|\s)(?:ads?|advert\w*|adsense|banner|sponsor\w*|promo\w*|nav|navbar|navigation|menu|breadcrumbs?|sidebar|side|"
    r"widgets?|related|recommended|share|sharing|social|cookies?|consent|gdpr|notices?|alert|popup|modal|newsletter|subscribe|"
    r"signup|login|search|comments?|disqus|replies|respond|footer|masthead|site-header|page-header|pagination|pager|"
    r"complementary|contentinfo|dialog)(?=$|[\s_-])",
    re.IGNORECASE,
)


class BlockReader(HTMLParser):
    """Collects (text, part, wrapper, words, linked words) of each block with text, in page order.

    A form, or an element that only its name marks as surroundings, may wrap the whole page. So text in
    a form, and articles in such an element, keep their part, and the wrapper's number is kept with them.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, int, int, int]] = []
        self.open: list[tuple[str, tuple[int, int]]] = []
        self.place, self.hidden, self.in_link = (0, 0), "", False
        self.outer = [0]  # the wrapper around each wrapper; the page is number 0
        self.begun: set[int] = set()
        self.text: list[str] = []
        self.linked = 0

    def end_block(self) -> None:
        words = "".join(self.text).split()
        if words:
            self.blocks.append((" ".join(words), *self.place, len(words), min(self.linked, len(words))))
            if self.place[0] == 1 and len(words) >= RUNNING_WORDS:
                self.begun.add(self.place[1])
        self.text, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.hidden:
            if tag != "body":
                return
            self.hidden = ""
        if tag in HIDDEN:
            self.hidden = tag
        elif tag == "br":
            self.text.append(" ")
        elif tag == "a":
            self.in_link = True
        elif tag in BLOCKS:
            self.end_block()
            self.in_link = False
            if tag not in VOID:
                self.open.append((tag, self.place))
                self.place = self.place_inside(tag, attrs)

    def place_inside(self, tag: str, attrs: list[tuple[str, str | None]]) -> tuple[int, int]:
        part, wrapper = self.place
        named = tag not in ("html", "body", "main") and any(
            name in ("class", "id", "role") and value and NAMES.search(value) for name, value in attrs
        )
        page_header = tag == "header" and part == 0
        if part == SURROUNDINGS or tag in AROUND or page_header or (named and wrapper in self.begun):
            return SURROUNDINGS, wrapper
        if part == NAMED:
            return 1 if tag in ARTICLE and not named else NAMED, wrapper
        if named or tag == "form":
            self.outer.append(wrapper)
            return NAMED if named else part, len(self.outer) - 1
        return 1 if tag in ARTICLE else part, wrapper

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID or tag not in HIDDEN:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            self.hidden = "" if tag == self.hidden else self.hidden
        elif tag == "a":
            self.in_link = False
        elif tag in BLOCKS:
            self.end_block()
            for at in range(len(self.open) - 1, -1, -1):
                if self.open[at][0] == tag:
                    self.place = self.open[at][1]
                    del self.open[at:]
                    break

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.text.append(data)
            if self.in_link:
                self.linked += len(data.split())


def read_blocks(html: str) -> list[tuple[str, int, int, int]]:
    """(text, part, words, linked words) of each block with text, in page order.

    The wrapper with most words outside of links, or the page itself, holds the main text. Other
    wrappers, unless they are around that one, are forms and side columns: surroundings.
    """
    reader = BlockReader()
    reader.feed(html)
    reader.close()
    reader.end_block()
    sizes = Counter({0: 0})
    for _, part, wrapper, words, linked in reader.blocks:
        if part >= 0:
            sizes[wrapper] += words - linked
    own = {0, wrapper := max(sizes, key=sizes.get)}
    while wrapper := reader.outer[wrapper]:
        own.add(wrapper)
    return [(text, part if part >= 0 and at in own else -1, words, linked) for text, part, at, words, linked in reader.blocks]


BLOCK = T.StructType([T.StructField("text", T.StringType())] + [T.StructField(name, T.DoubleType()) for name in FEATURES])


def _described(pages: pa.Array) -> pa.Array:
    columns: list[list] = [[] for _ in BLOCK.names]
    ends = [0]
    for html in pages.to_pylist():
        blocks = read_blocks(html)
        sizes = [(float(min(words, MANY_WORDS)), linked / words) for _, _, words, linked in blocks]
        around = [(0.0, 0.0), *sizes, (0.0, 0.0)]
        for i, (text, part, _, _) in enumerate(blocks):
            for column, value in zip(columns, (text, float(part), *sizes[i], *around[i], *around[i + 2]), strict=True):
                column.append(value)
        ends.append(len(columns[0]))
    kinds = [pa.string()] + [pa.float64()] * len(FEATURES)
    items = pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=BLOCK.names)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), items)


def text_blocks(html: Column) -> Column:
    """The text blocks of a page with their FEATURES, in page order; none for null."""

    @F.arrow_udf(T.ArrayType(BLOCK))
    def blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            done = [_described(part) for part in slices(filled(pages))]
            yield pa.concat_arrays(done) if done else _described(pages)

    return blocks(html)


def train_tree(spark: SparkSession, rows: tuple[tuple[float, ...], ...] = LABELLED) -> DecisionTreeClassificationModel:
    """A decision tree over labelled blocks (the FEATURES, then the label)."""
    table = spark.createDataFrame([(Vectors.dense(row[:-1]), float(row[-1])) for row in rows], ["features", "label"])
    return DecisionTreeClassifier(maxDepth=6, minInstancesPerNode=1, seed=1).fit(table.coalesce(1))


def tree_condition(model: DecisionTreeClassificationModel, block: Column) -> Column:
    """The tree's verdict on a block as a condition on its features."""

    def below(node) -> Column:
        if node.subtreeDepth() == 0:
            return F.lit(node.prediction() == 1.0)
        split = node.split()
        left = block[FEATURES[split.featureIndex()]] <= split.threshold()
        return F.when(left, below(node.leftChild())).otherwise(below(node.rightChild()))

    return below(model._call_java("rootNode"))


def with_main_text(pages: DataFrame, html: str = "html", into: str = "text") -> DataFrame:
    """The pages with their main text: the article's blocks in page order, an empty line between them.

    White space inside a block becomes one space and character references are decoded. A page without
    article text, or without html, gets an empty text. A column of the target's name is replaced.
    """
    model = train_tree(pages.sparkSession)
    kept = F.filter(F.col("_blocks"), lambda block: tree_condition(model, block))
    found = pages.withColumn("_blocks", text_blocks(F.col(html)))
    return found.withColumn(into, F.array_join(F.transform(kept, lambda block: block["text"]), "\n\n")).drop("_blocks")
