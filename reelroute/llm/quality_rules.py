"""Line-first cleaning: drop lines that fail a rule, then reject documents that lost too much text.

A line fails for its punctuation (it is a short fragment without an end mark, or symbols and
exclamation marks stand at a large share of its words), as navigation (separators between a few
words each), or as boilerplate (a legal or site phrase in a short passage, or words that mostly repeat
what the text has said before). Whoever loses more than half of the text was not prose.

Short lines are judged with their passage: the lines around them up to an end mark at a line's end or
an empty line. So prose wrapped at a fixed width, verse and headings stay, and lists of links go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelroute.llm.texts import codes, flat, owners, repeats, sliced, summed, words

#: Fewest words of a document, and the largest percentage of words in repeated three-word windows.
MIN_WORDS, MAX_REPEATED = 50, 50
#: Largest percentage of a document's word characters that failing lines may take with them.
MAX_LOST = 50
#: Words below which a line without an end mark is a fragment, and below which a phrase condemns a passage.
FRAGMENT_WORDS, PHRASE_WORDS = 10, 25
#: Mean words of a passage's lines, none counted above FRAGMENT_WORDS, from which its fragments stay.
PASSAGE_WORDS = 5
#: Symbols, and exclamation marks with them, per hundred words of a line.
MAX_MARKS = 30
#: Separators of menus and breadcrumbs, per hundred words of a line.
MAX_SEPARATORS = 15

SYMBOLS = r"[#*$%&|<>]"
SEPARATORS = r"[|»›•·→]"
#: Sentence ends of Latin, Arabic, Devanagari and East Asian scripts, with closing quotes or brackets.
END_MARK = r"[.!?…:;。！？؟۔।][\"'”’»)\]]*\s*$"
#: Phrases of licences, cookie notices and site chrome.
PHRASES = (
    r"(?i)all rights reserved|licensed under|under the [\w ]+ license|©|copyright|privacy policy|"
    r"terms of (use|service)|(uses?|accept|enable|allow|our) (all )?cookies\b|cookie (policy|notice|settings|consent)|"
    r"subscribe|newsletter|sign (in|up)\b|log ?in\b|click here|"
    r"enable javascript|read more|share (this|on)\b"
)

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
VERDICT = T.StructType(
    [T.StructField(name, T.LongType()) for name in MEASURES]
    + [T.StructField(name, T.BooleanType()) for name in ("base_failed", "kept")]
    + [T.StructField("cleaned", T.StringType())]
)


def _counted(lines: pa.Array, pattern: str) -> np.ndarray:
    return pc.count_substring_regex(lines, pattern).to_numpy(zero_copy_only=False).astype(np.int64)


def _marked(lines: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)


def _repeated_words(ids: np.ndarray, text: np.ndarray, n_known: int) -> tuple[np.ndarray, np.ndarray]:
    """Marks of the words inside three-word windows that their text holds twice or more, and that it held before."""
    marks, again = np.zeros((2, len(ids)), bool)
    if len(ids) < 3:
        return marks, again
    pairs = ids[:-1] * n_known + ids[1:]
    if n_known >= 1 << 21:  # three numbers no longer fit into 63 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * n_known + ids[2:]
    inside = text[:-2] == text[2:]
    earlier, later = repeats(windows[inside], text[:-2][inside])
    place = np.flatnonzero(inside)
    for shift in range(3):
        marks[place[earlier | later] + shift] = True
        again[place[earlier] + shift] = True
    return marks, again


def _passages(text: np.ndarray, has_words: np.ndarray, ended: np.ndarray) -> np.ndarray:
    """The number of each line's passage: neighbouring lines of one text, of which only the last has an end mark."""
    goes_on = (text[1:] == text[:-1]) & ~ended[:-1] & has_words[1:] & has_words[:-1]
    return np.cumsum(np.append(False, ~goes_on))[: len(text)]


def judge(texts: pa.Array) -> pa.Array:
    """The measures, the verdict and the cleaned text of each text, as a VERDICT."""
    n = len(texts)
    lines, n_lines = flat(pc.split_pattern(texts, "\n"))
    text = owners(n_lines)
    each, line_words = words(lines)
    line = owners(line_words)
    chars = summed(pc.utf8_length(each).to_numpy(zero_copy_only=False), line, len(lines))
    ids, known = codes(each)
    repeated, said_before = _repeated_words(ids, text[line], len(known))
    symbols = _counted(lines, SYMBOLS)
    has_words = line_words > 0
    again, _ = repeats(codes(lines)[0], text)

    shouts = symbols + _counted(lines, "!")
    ended = _marked(lines, END_MARK)
    passage = _passages(text, has_words, ended)
    n_passages = int(passage[-1]) + 1 if len(passage) else 0
    breadth = summed(np.minimum(line_words, FRAGMENT_WORDS), passage, n_passages) / np.bincount(passage, minlength=n_passages)
    fragment = (line_words < FRAGMENT_WORDS) & ~ended & (breadth < PASSAGE_WORDS)[passage]
    punctuation = fragment | (100 * shouts > MAX_MARKS * line_words)
    navigation = 100 * _counted(lines, SEPARATORS) > MAX_SEPARATORS * line_words
    repetition = 2 * summed(said_before, line, len(lines)) > line_words
    boilerplate = (_marked(lines, PHRASES) & (summed(line_words, passage, n_passages) < PHRASE_WORDS)[passage]) | repetition
    fails = has_words & (punctuation | navigation | boilerplate)

    n_words, word_chars = summed(line_words, text, n), summed(chars, text, n)
    n_repeat = np.bincount(text[line], weights=repeated, minlength=n).astype(np.int64)
    base_failed = (n_words < MIN_WORDS) | (100 * n_repeat > MAX_REPEATED * n_words)
    lost = summed(np.where(fails, chars, 0), text, n)
    kept = ~base_failed & (100 * lost <= MAX_LOST * word_chars)
    stay = lines.filter(pa.array(~fails))
    ends = np.append(0, np.cumsum(summed(~fails, text, n))).astype(np.int32)
    cleaned = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), stay), "\n")
    measures = [n_words, word_chars, summed(symbols, text, n), summed(again & has_words, text, n), n_repeat]
    columns = [*map(pa.array, [*measures, base_failed, kept]), cleaned]
    return pa.StructArray.from_arrays(columns, names=VERDICT.names)


def _judged(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        yield sliced(judge, texts)


def verdict(text: Column) -> Column:
    """The VERDICT on a text column; marked as not repeatable so that a filter on it runs it once."""
    return F.arrow_udf(_judged, VERDICT).asNondeterministic()(text)


def with_quality(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents with their measures, ``kept`` and ``cleaned``, the text without failing lines.

    Words are runs without ASCII white space, counted over the whole text. base_failed says that a
    text has under 50 words, or over half of them in three-word windows that the text repeats; such
    a text is not kept. A null text counts as empty. Repeated rows get equal verdicts, and columns of
    docs with the name of a measure are replaced.
    """
    judged = docs.withColumn("_judged", verdict(F.col(text)))
    return judged.withColumns({name: F.col("_judged")[name] for name in VERDICT.names}).drop("_judged")


def clean_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents worth keeping, in the columns of docs, with failing lines taken out of their text."""
    judged = docs.withColumn("_judged", verdict(F.col(text))).filter(F.col("_judged.kept"))
    return judged.withColumn(text, F.col("_judged.cleaned")).drop("_judged")
