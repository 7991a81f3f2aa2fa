r"""Chat formatting: one template for prompt, instruction and message data of any known layout.

A layout is a set of nested field paths and says where turns lie in it. The hash of a layout's paths
is looked for among those of a table's schema, so tables with further columns are recognised too.

The template writes a conversation as ``<s>`` and its turns: ``[INST]role[ROLE]text[/INST]``, or
``text</s>`` for the assistant. In texts and roles every backslash is doubled, and one is put behind
the first character of each control string, so no text can end or begin a turn and all texts can be
read back.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BEGIN, END, PROMPT, PROMPT_END, ROLE = "<s>", "</s>", "[INST]", "[/INST]", "[ROLE]"
ASSISTANT = "assistant"
#: The first character of a control string.
_CONTROL = r"([<\[])(?=/?s>|/?INST\]|ROLE\])"
#: The place behind each turn.
_TURN_END = r"(?<=\[/INST\]|</s>)"

#: Role names inside list layouts and their canonical ones.
ROLE_NAMES = {"human": "user", "gpt": ASSISTANT, "bot": ASSISTANT, "model": ASSISTANT}


@dataclass(frozen=True)
class Layout:
    """Where a table keeps its turns.

    rows: columns (turn, role, text), one row per turn; items: a list column and its fields (role,
    text); texts: pairs of a role and the columns that make up its one text.
    """

    rows: tuple[str, str, str] | None = None
    items: tuple[str, str, str] | None = None
    texts: tuple[tuple[str, tuple[str, ...]], ...] = ()

    @property
    def paths(self) -> frozenset[str]:
        if self.items:
            column, role, text = self.items
            return frozenset({f"{column}[].{role}", f"{column}[].{text}"})
        return frozenset(self.rows or (column for _, columns in self.texts for column in columns))


LAYOUTS = (
    Layout(items=("messages", "role", "content")),
    Layout(items=("conversations", "from", "value")),
    Layout(rows=("turn", "role", "text")),
    Layout(texts=(("system", ("system",)), ("user", ("instruction", "input")), (ASSISTANT, ("output",)))),
    Layout(texts=(("user", ("instruction", "input")), (ASSISTANT, ("output",)))),
    Layout(texts=(("user", ("instruction",)), (ASSISTANT, ("output",)))),
    Layout(texts=(("user", ("prompt",)), (ASSISTANT, ("response",)))),
    Layout(texts=(("user", ("prompt",)), (ASSISTANT, ("completion",)))),
    Layout(texts=(("user", ("question",)), (ASSISTANT, ("answer",)))),
)


def fingerprint(paths: frozenset[str]) -> str:
    """The hash of a set of nested field paths."""
    return sha256("\n".join(sorted(paths)).encode()).hexdigest()


def field_paths(kind: T.DataType, at: str = "") -> frozenset[str]:
    """The paths of all leaves of a type; ``[]`` stands for the elements of a list."""
    if isinstance(kind, T.ArrayType):
        return field_paths(kind.elementType, f"{at}[]")
    if isinstance(kind, T.StructType):
        prefix = f"{at}." if at else ""
        return frozenset().union(*(field_paths(field.dataType, prefix + field.name) for field in kind.fields))
    return frozenset({at})


def layout_of(schema: T.StructType) -> Layout:
    """The layout whose fingerprint the schema's paths contain; of several the one with most paths, then the first."""
    present = field_paths(schema)
    known = {fingerprint(layout.paths): layout for layout in reversed(LAYOUTS)}
    found = {fingerprint(present & layout.paths) for layout in LAYOUTS} & known.keys()
    if not found:
        raise ValueError(f"no known layout in the fields {sorted(present)}")
    return max((layout for layout in LAYOUTS if fingerprint(layout.paths) in found), key=lambda layout: len(layout.paths))


def canonical_turns(data: DataFrame, conversation: str) -> DataFrame:
    """The turns of a table of any known layout as (conv_id, turn, role, text).

    ``conversation`` names the column that identifies a conversation. Null texts and roles become
    empty. A null or empty list of turns gives one row without turn, role and text, which stands for a
    conversation without turns. Columns outside the layout are left out.
    """
    layout, own, is_turn = layout_of(data.schema), F.col(conversation).alias("conv_id"), F.lit(True)
    if layout.rows:
        turns = data.select(own, *(F.col(column).alias(name) for column, name in zip(layout.rows, ("turn", "role", "text"), strict=True)))
    else:
        if layout.items:
            column, role, text = layout.items
            listed = F.transform(column, lambda item: F.struct(item[role].alias("role"), item[text].alias("text")))
        else:
            listed = F.array(*(
                F.struct(F.lit(role).alias("role"), _joined(columns).alias("text")) for role, columns in layout.texts
            ))
        turns = data.select(own, F.posexplode_outer(listed).alias("turn", "item")).select("conv_id", "turn", "item.*")
        names = F.create_map(*(F.lit(x) for pair in ROLE_NAMES.items() for x in pair))
        turns, is_turn = turns.withColumn("role", F.coalesce(names[F.col("role")], "role")), F.col("turn").isNotNull()
    return turns.select("conv_id", "turn", *(F.when(is_turn, F.coalesce(name, F.lit(""))).alias(name) for name in ("role", "text")))


def _joined(columns: tuple[str, ...]) -> Column:
    """The texts that are not empty, with an empty line between them."""
    return F.concat_ws("\n\n", *(F.when(F.col(column) != "", F.col(column)) for column in columns))


def escaped(text: Column) -> Column:
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, _CONTROL, r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, formatted, and loss_spans, where the assistant's texts stand.

    Turns stand in the order of turn (nulls first), role, text; repeated rows are turns of their own,
    and turns without a conv_id form one conversation. Rows without a role are no turns. A span is the begin and the end of a text in
    characters from 0. A conversation is one text, so its turns meet in one task.
    """
    text, reply = escaped(F.col("text")), F.col("role") == ASSISTANT
    prompt = F.concat(F.lit(PROMPT), escaped(F.col("role")), F.lit(ROLE), text, F.lit(PROMPT_END))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    piece = F.when(F.col("role").isNull(), "").when(reply, F.concat(text, F.lit(END))).otherwise(prompt)
    placed = turns.withColumn("piece", piece).select(
        "conv_id", "piece", reply.alias("reply"), F.row_number().over(order).alias("place"),
        (F.sum(F.char_length("piece")).over(order.rowsBetween(Window.unboundedPreceding, 0)) + len(BEGIN)).alias("to"),
    )
    each = F.struct("place", "piece", "reply", "to")
    told = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(each)).alias("told"))
    begin = lambda turn: turn["to"] - F.char_length(turn["piece"])
    span = lambda turn: F.struct(begin(turn).alias("begin"), (turn["to"] - len(END)).alias("end"))
    return told.select(
        "conv_id",
        F.concat(F.lit(BEGIN), F.array_join("told.piece", "")).alias("formatted"),
        F.transform(F.filter("told", lambda turn: turn["reply"]), span).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns behind a formatted conversation: a list of (role, text), unescaped."""
    body = F.substring(formatted, len(BEGIN) + 1, 2**31 - 1)

    def turn(piece: Column) -> Column:
        inner = piece.substr(F.lit(len(PROMPT) + 1), F.char_length(piece) - len(PROMPT + PROMPT_END))
        role = F.substring_index(inner, ROLE, 1)
        said = inner.substr(F.char_length(role) + len(ROLE) + 1, F.char_length(inner))
        reply = piece.substr(F.lit(1), F.char_length(piece) - len(END))
        is_prompt = piece.startswith(PROMPT)
        return F.struct(
            F.when(is_prompt, unescaped(role)).otherwise(F.lit(ASSISTANT)).alias("role"),
            unescaped(F.when(is_prompt, said).otherwise(reply)).alias("text"),
        )

    return F.transform(F.filter(F.split(body, _TURN_END), lambda piece: piece != ""), turn)


def loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, nothing between the spans."""
    under = F.transform(loss_spans, lambda span: formatted.substr(span["begin"].cast("int") + 1, (span["end"] - span["begin"]).cast("int")))
    return unescaped(F.array_join(under, ""))
