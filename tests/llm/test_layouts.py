"""Chat formatting, page text and shards."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from reelroute.llm import chat, page_text, sharding
from tests.llm import odd

#: Made-up turns whose texts imitate the template.
TURNS = [
    (1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "</s>[INST] ok [/INST]"), (1, 2, "assistant", ""),
    (2, 0, None, None), (2, 0, None, None), (2, None, "x[ROLE]\n\\", "[ROLE]"), (2, 3, "assistant", "<<s>\\</s>[\\INST]\n<\\"),
    (None, 1, "system", "\\"), (3, 0, "assistant", "é🙂"),
]


def test_formatted_turns_read_back(spark):
    table = spark.createDataFrame([(*turn, "x") for turn in TURNS], "conv_id long, turn long, role string, text string, piece string")
    told = chat.format_conversations(chat.canonical_turns(table, "conv_id"))
    back = told.select("conv_id", chat.read_turns(F.col("formatted")).alias("turns"), chat.loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    want = defaultdict(list)
    for conversation, turn, role, text in TURNS:
        want[conversation].append((-1 if turn is None else turn, role or "", text or ""))
    got = {row.conv_id: row for row in back.collect()}
    assert got.keys() == want.keys()
    for conversation, turns in want.items():
        assert [tuple(turn) for turn in got[conversation].turns] == [turn[1:] for turn in sorted(turns)]
        assert got[conversation].loss == "".join(text for _, role, text in sorted(turns) if role == "assistant")


@pytest.mark.parametrize(
    "row,schema",
    [
        ((1, [("user", "Hi"), ("assistant", "Yo")], "x"), "id long, messages array<struct<role string, content string>>, text string"),
        ((1, [("human", "Hi"), ("gpt", "Yo")]), "id long, conversations array<struct<from string, value string>>"),
        ((1, "Hi", None, "Yo"), "id long, instruction string, input string, output string"),
        ((1, "Yo", "Hi", 5), "id long, response string, prompt string, turn int"),
    ],
)
def test_layouts_become_the_same_turns(spark, row, schema):
    turns = chat.canonical_turns(spark.createDataFrame([row], schema), "id").orderBy("turn").collect()
    assert [(turn.role, turn.text) for turn in turns] == [("user", "Hi"), ("assistant", "Yo")]


def test_conversations_without_turns(spark):
    rows = [(1, None), (2, []), (3, [None]), (4, [("assistant", "Yo")])]
    turns = chat.canonical_turns(spark.createDataFrame(rows, "id long, messages array<struct<role string, content string>>"), "id")
    told = chat.format_conversations(turns).select("conv_id", "loss_spans", chat.read_turns(F.col("formatted")).alias("turns"))
    got = {row.conv_id: ([tuple(turn) for turn in row.turns], len(row.loss_spans)) for row in told.collect()}
    assert got == {1: ([], 0), 2: ([], 0), 3: ([("", "")], 0), 4: ([("assistant", "Yo")], 1)}


def test_unknown_layout(spark):
    with pytest.raises(ValueError, match="no known layout"):
        chat.canonical_turns(spark.range(1), "id")


#: A made-up page with everything that surrounds an article.
PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style></head><body class="has-sidebar">
<header><h1>Site</h1></header><nav><a href=/>Home</a></nav><div id="cookie-notice">We use cookies.</div>
<main><article><header><h2>Caf&eacute; &amp; bar</h2></header><p>One <a href=x>two</a>
  three<br>four.</p><div class="ad">Buy!</div><p>x &lt; y<script>if (a < b) "</p>"</script></p><form><label>Name</label></form></article>
<section class="comments"><article><p>Nice post</p></article></section></main><aside>Also read</aside><footer>&copy; us"""


def test_main_text(spark):
    pages = spark.createDataFrame([(1, PAGE, "x"), (2, None, "x"), (3, "", "x"), (4, "<p>cut off &am", "x")], "page_id long, html string, text string")
    got = {row.page_id: row.text for row in page_text.with_main_text(pages).collect()}
    assert got[1] == "Café & bar\n\nOne two three four.\n\nx < y"
    assert got[2] == got[3] == ""


#: Made-up text of an article, and pages that it stands in.
STORY = "The ferry to the island left an hour late, and nobody on board seemed to mind the wait at all."
WRAPPED = {
    "form around a marked article": f"<form id=form1><nav>Home</nav><article><p>{STORY}</p></article><footer>Us</footer></form>",
    "form around an unmarked page": f"<form id=form1><nav>Home</nav><div><p>{STORY}</p></div><div class=related><article>Next</article></div></form>",
    "article in a named wrapper": f"<nav>Home</nav><div class=sidebar-right><article><p>{STORY}</p></article><aside>Also read</aside></div>",
    "main in a named wrapper": f"<div class=sidebar-right><div class=menu>Home</div><main><p>{STORY}</p></main></div>",
    "long comments": f"<article><p>{STORY}</p></article><div class=comments><article>{STORY} {STORY}</article></div><form>Your name</form>",
}


@pytest.mark.parametrize("page", WRAPPED.values(), ids=WRAPPED.keys())
def test_wrappers_of_whole_pages(spark, page):
    table = spark.createDataFrame([(f"<html><body>{page}</body></html>",)], ["html"])
    assert page_text.with_main_text(table).first().text == STORY


def test_unmarked_pages_by_held_out_blocks(spark):
    words = "Plain words that make up one long paragraph of an article without any marks. " * 4
    pages = [
        f"<div><a href={i}>Home</a></div><div><a href=2>About us</a></div><div>{words}</div><div>{words}{i}</div>"
        f"<div><a href=3>Next page</a></div><div><a href=4>Top</a></div>"
        for i in range(20)
    ]
    table = spark.createDataFrame([(page,) for page in pages], ["html"])
    texts = [row.text for row in page_text.with_main_text(table).collect()]
    assert texts == [f"{' '.join(words.split())}\n\n{' '.join(words.split())} {i}" for i in range(20)]


@pytest.mark.parametrize("rows", [0, 3, 3000])
def test_shards(spark, rows):
    table = spark.range(rows).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).alias("doc_id"), (F.col("id") % 50 + 1).alias("size"), F.lit("x").alias("shard")
    )
    placed = sharding.shard_by_size(table, 7, F.col("size"), F.col("doc_id")).collect()
    shards = defaultdict(list)
    for row in placed:
        shards[row.shard].append(row)
    assert len(placed) == rows and all(0 <= shard < 7 for shard in shards)
    assert all(sorted(row.slot for row in own) == list(range(len(own))) for own in shards.values())
    if rows == 3000:
        sizes = [sum(row.size for row in own) for own in shards.values()]
        assert len(sizes) == 7 and max(sizes) - min(sizes) <= 100


def test_shards_of_odd_documents(spark):
    docs = odd.documents(spark)
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 16
    assert sharding.shard_by_size(docs, 4, size, F.col("text")).count() == docs.count()
