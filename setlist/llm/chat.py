"""Chat records of any known layout, formatted for training.

Data sets store conversations in different ways: a prompt and its response, an
instruction with an optional input, a list of messages.  The field paths of a
record are hashed to a fingerprint, which selects a declared mapping to turns
of a role and a text.  All steps are Spark expressions.

The template puts ``<turn ROLE>`` before and ``</turn>`` with a line feed
after each text.  A text that contains such a control string gets a backslash
into it, and one more if it had some already, so the original can be restored.
Nothing else is changed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD = """
    system string, prompt string, response string, completion string,
    instruction string, input string, output string,
    messages array<struct<role: string, content: string>>,
    conversations array<struct<`from`: string, value: string>>
"""
LISTS = ["messages", "conversations"]
FIELDS = ["system", "prompt", "response", "completion", "instruction", "input", "output"]
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant"}
LEARNED_ROLE = "assistant"
TURNS = "array<struct<role: string, text: string>>"

_END = "</turn>\n"


def _turn(role: Column, text: Column) -> Column:
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def _pair(question: Column, answer: str) -> Callable[[Column], Column]:
    return lambda r: F.array(_turn(F.lit("user"), question(r)), _turn(F.lit("assistant"), r[answer]))


def _named(role: Column) -> Column:
    names = F.create_map(*(F.lit(x) for pair in ROLE_NAMES.items() for x in pair))
    return F.coalesce(names[F.coalesce(role, F.lit(""))], role)


# The field paths of a layout, and how its records become turns.
LAYOUTS: dict[tuple[str, ...], Callable[[Column], Column]] = {
    ("messages.content", "messages.role"): lambda r: F.transform(r["messages"], lambda m: _turn(m["role"], m["content"])),
    ("conversations.from", "conversations.value"): lambda r: F.transform(
        r["conversations"], lambda m: _turn(_named(m["from"]), m["value"])
    ),
    ("prompt", "response"): _pair(lambda r: r["prompt"], "response"),
    ("completion", "prompt"): _pair(lambda r: r["prompt"], "completion"),
    ("instruction", "output"): _pair(lambda r: r["instruction"], "output"),
    ("input", "instruction", "output"): _pair(
        lambda r: F.concat_ws("\n\n", r["instruction"], F.when(r["input"] != "", r["input"])), "output"
    ),
}


def _paths_below(record: Column, name: str) -> Column:
    """Field paths of the first item of a list."""
    keys = F.json_object_keys(F.get_json_object(record, f"$.{name}[0]"))
    return F.transform(F.coalesce(keys, F.array().cast("array<string>")), lambda key: F.concat(F.lit(f"{name}."), key))


def fingerprint(record: Column) -> Column:
    """Hash of the known field paths that a JSON record has, in alphabetical order; other fields don't count."""
    fields = F.filter(F.json_object_keys(record), lambda key: key.isin(FIELDS))
    nested = [_paths_below(record, name) for name in LISTS]
    paths = F.filter(F.concat(*nested), lambda path: path.isin([p for layout in LAYOUTS for p in layout]))
    return F.xxhash64(F.array_join(F.array_sort(F.concat(F.array_except(fields, F.array(F.lit("system"))), paths)), " "))


def to_turns(record: Column) -> Column:
    """Turns of a JSON record; null if it is malformed or of no known layout.

    A ``system`` field beside the others becomes a first turn.  Null roles and
    texts become empty.
    """
    fields, mark = F.from_json(record, RECORD), fingerprint(record)
    turns = F.lit(None).cast(TURNS)
    for paths, mapping in LAYOUTS.items():
        turns = F.when(mark == F.xxhash64(F.lit(" ".join(paths))), mapping(fields).cast(TURNS)).otherwise(turns)
    system = F.when(fields["system"].isNotNull(), F.array(_turn(F.lit("system"), fields["system"])))
    return F.concat(F.coalesce(system, F.array().cast(TURNS)), turns)


def schema_turns(record: Column, schema: T.StructType) -> Column:
    """Turns of a typed record, by the field paths of its schema; null if they are of no known layout.

    Unlike JSON text, a typed record may hold texts of any length.
    """
    nested = [f"{f.name}.{g.name}" for f in schema if f.name in LISTS for g in f.dataType.elementType]
    known = [path for path in nested if any(path in layout for layout in LAYOUTS)]
    mapping = LAYOUTS.get(tuple(sorted([f.name for f in schema if f.name in FIELDS and f.name != "system"] + known)))
    turns = F.lit(None).cast(TURNS) if mapping is None else mapping(record).cast(TURNS)
    if "system" not in schema.names:
        return turns
    system = F.when(record["system"].isNotNull(), F.array(_turn(F.lit("system"), record["system"])))
    return F.concat(F.coalesce(system, F.array().cast(TURNS)), turns)


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*/?turn)", r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*/?turn)", "<$1")


def segments(turns: Column) -> Column:
    """The formatted conversation in segments of ``text`` and whether the model's ``loss`` counts there."""
    def of_turn(turn: Column) -> Column:
        part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(
            part(F.concat(F.lit("<turn "), F.url_encode(turn["role"]), F.lit(">")), F.lit(False)),
            part(escape(turn["text"]), turn["role"] == LEARNED_ROLE),
            part(F.lit(_END), F.lit(False)),
        )

    return F.flatten(F.transform(turns, of_turn))


def formatted_text(parts: Column) -> Column:
    return F.array_join(F.transform(parts, lambda part: part["text"]), "")


def learned_text(parts: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(F.filter(parts, lambda part: part["loss"]), lambda part: unescape(part["text"])), "")


def read_turns(text: Column) -> Column:
    """Turns of a formatted conversation."""
    def turn(part: Column) -> Column:
        role = F.regexp_extract(part, "^<turn ([^>]*)>", 1)
        return F.struct(F.url_decode(role).alias("role"), unescape(F.substr(part, F.length(role) + 8)).alias("text"))

    return F.transform(F.filter(F.split(text, _END), lambda part: part != ""), turn)


def message_records(conversations: DataFrame) -> DataFrame:
    """One record of ``messages`` per conversation, from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Messages are in order of turn, then role and text; null turns come first.
    """
    message = F.struct(F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("content"))
    ordered = F.sort_array(F.collect_list(F.struct("turn", message.alias("message"))))
    return conversations.groupBy("conv_id").agg(
        F.struct(F.transform(ordered, lambda m: m["message"]).alias("messages")).alias("record")
    )


def format_records(records: DataFrame) -> DataFrame:
    """Format the ``record`` of every row, JSON text or typed: ``conv_id``, ``segments`` and ``formatted``; null for unknown layouts."""
    kind, record = records.schema["record"].dataType, F.col("record")
    turns = schema_turns(record, kind) if isinstance(kind, T.StructType) else to_turns(record)
    parts = records.select("conv_id", segments(turns).alias("segments"))
    return parts.select("conv_id", "segments", formatted_text(F.col("segments")).alias("formatted"))
