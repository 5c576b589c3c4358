"""Turn chat records of any known layout into one marked-up training text.

Records come as JSON in many layouts: a prompt and its completion, an
instruction with or without input, lists of messages. The nested field paths
that a record has are hashed into a fingerprint of its schema, and the
fingerprint selects the declared mapping from that layout to canonical turns.
The turns are then written with control strings around them; where a text holds
such a string itself, it is escaped and can be read back exactly.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, NEWLINE = "<|im_start|>", "<|im_end|>", "<|newline|>"
#: The role whose texts are learned.
LEARNED = "assistant"


@dataclass(frozen=True)
class Layout:
    """A record layout: its field paths (of lists, those of the first element)
    and the SQL expression that gives its turns from ``r``, the map of the
    record's fields; lists and objects are JSON text there."""

    name: str
    paths: tuple[str, ...]
    turns: str


def _pair(user: str, assistant: str) -> str:
    return f"array(named_struct('role', 'user', 'text', {user}), named_struct('role', 'assistant', 'text', {assistant}))"


#: The JSON reader's own limit would make texts over 20 million characters null.
_JSON = {"maxStringLen": str(2**31 - 1)}


def _field(name: str) -> str:
    return f"r['{name}']"


def _items(name: str) -> str:
    options = ", ".join(f"'{key}', '{value}'" for key, value in _JSON.items())
    return f"from_json(r['{name}'], 'array<map<string, string>>', map({options}))"


def _messages(name: str, role: str, text: str, role_names: str = "m['role']") -> str:
    return f"transform({_items(name)}, m -> named_struct('role', {role_names}, 'text', m['{text}']))"


def _has(path: str) -> Column:
    """Whether the record has the field ``a``, or its list the field ``a[0].b``."""
    name, _, inner = path.partition("[0].")
    return F.expr(f"map_contains_key(get({_items(name)}, 0), '{inner}')" if inner else f"map_contains_key(r, '{name}')")


_INPUT = f"concat({_field('instruction')}, '\\n\\n', {_field('input')})"
_SPEAKERS = "CASE m['from'] WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m['from'] END"

LAYOUTS = (
    Layout("prompt_completion", ("prompt", "completion"), _pair(_field("prompt"), _field("completion"))),
    Layout("prompt_response", ("prompt", "response"), _pair(_field("prompt"), _field("response"))),
    Layout("instruction", ("instruction", "output"), _pair(_field("instruction"), _field("output"))),
    Layout("instruction_input", ("instruction", "input", "output"), _pair(_INPUT, _field("output"))),
    Layout("messages", ("messages", "messages[0].role", "messages[0].content"), _messages("messages", "role", "content")),
    Layout("speakers", ("conversations", "conversations[0].from", "conversations[0].value"), _messages("conversations", "from", "value", _SPEAKERS)),
    Layout("no_messages", ("messages",), "CAST(array() AS array<struct<role: string, text: string>>)"),
)


def fingerprint(paths: Column) -> Column:
    """Hash of a set of field paths."""
    return F.xxhash64(F.array_join(F.array_sort(paths), "\n"))


def canonical_turns(records: DataFrame, column: str = "record", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Add ``layout`` and ``turns``, an array of ``(role, text)``.

    Fields that no layout knows are ignored, null and missing roles and texts
    are empty. Both columns are null for a record that is null, no JSON object or
    in no known layout; no row is left out. Texts may be as long as a string can be.
    """
    known = sorted({path for layout in layouts for path in layout.paths})
    there = F.array_compact(F.array(*(F.when(_has(path), F.lit(path)) for path in known)))
    parsed = records.drop("layout", "turns").withColumn("r", F.from_json(column, "map<string, string>", _JSON)).withColumn("schema", fingerprint(there))
    name, turns = F.lit(None).cast("string"), F.lit(None).cast("array<struct<role: string, text: string>>")
    for layout in layouts:
        same = F.col("schema") == fingerprint(F.array(*map(F.lit, layout.paths)))
        name, turns = F.when(same, F.lit(layout.name)).otherwise(name), F.when(same, F.expr(layout.turns)).otherwise(turns)
    filled = F.transform(turns, lambda t: F.struct(*(F.coalesce(t[c], F.lit("")).alias(c) for c in ("role", "text"))))
    return parsed.withColumns({"layout": name, "turns": filled}).drop("r", "schema")


def escape(text: Column) -> Column:
    """One more backslash inside each ``<|``, ``<\\|`` and so on, so that none
    of the control strings is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often it is used."""
    return F.transform(F.array(value), body)[0]


def format_chats(records: DataFrame, column: str = "record") -> DataFrame:
    """Add ``layout``, ``formatted`` and ``loss_spans`` to JSON chat records.

    ``loss_spans`` are ``(start, length)`` of the assistant's texts in
    ``formatted``, counted in characters from 0. A chat without turns is an
    empty text; ``formatted`` is null where the layout is unknown.
    """

    def write(turn: Column) -> Column:
        head = F.concat(F.lit(START), F.replace(escape(turn["role"]), F.lit("\n"), F.lit(NEWLINE)), F.lit("\n"))
        return F.struct(head.alias("head"), escape(turn["text"]).alias("text"), (turn["role"] == LEARNED).alias("learned"))

    def add(state: Column, turn: Column) -> Column:
        start, size = state["at"] + F.length(turn["head"]), F.length(turn["text"])
        span = F.array(F.struct(start.alias("start"), size.alias("length")))
        spans = F.when(turn["learned"], F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct((start + size + len(END) + 1).alias("at"), spans.alias("spans"))

    def chat(written: Column) -> Column:
        text = F.array_join(F.transform(written, lambda t: F.concat(t["head"], t["text"], F.lit(f"{END}\n"))), "")
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, length: int>>").alias("spans"))
        return F.struct(text.alias("formatted"), F.aggregate(written, start, add)["spans"].alias("loss_spans"))

    turns = canonical_turns(records, column).withColumn("chat", _let(F.transform("turns", write), chat))
    return turns.drop("turns", "formatted", "loss_spans").select("*", "chat.*").drop("chat")


def read_turns(formatted: Column) -> Column:
    """The turns ``(role, text)`` of a formatted chat."""

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        text = F.substring(part, F.length(role) + 2, F.length(part))
        plain = unescape(F.replace(F.substring(role, len(START) + 1, F.length(role)), F.lit(NEWLINE), F.lit("\n")))
        return F.struct(plain.alias("role"), unescape(text).alias("text"))

    parts = F.split(formatted, r"<\|im_end\|>\n")
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)


def read_learned(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing in between."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))), "")
