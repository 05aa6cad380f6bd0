"""Chat records of any known layout as one training text per conversation.

A record's layout is recognised by its fingerprint: the hash of its nested
field paths.  Each fingerprint selects a declarative mapping that says where
roles and texts lie, so that message lists, prompts with responses and
instructions with inputs all become the same canonical turns.  A new
fingerprint takes the mapping that finds most of its fields in the record;
fields that no mapping uses, such as ids, don't matter.

The template writes a turn as ``<s>[role]text</s>``.  Inside roles and texts a
backslash follows every ``<``, ``[``, ``]`` and backslash, which breaks up any
control string they hold; reading takes those backslashes away again.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

TURNS = "array<struct<role:string,text:string>>"


def _text(value) -> str:
    """A value as text: nothing for null, anything but a string as JSON."""
    return value if isinstance(value, str) else "" if value is None else json.dumps(value, ensure_ascii=False)


@dataclass(frozen=True)
class MessageList:
    """Turns are the items of one list."""

    items: str
    role: str
    text: str
    #: The layout's own role names, where they differ from ``system``, ``user`` and ``assistant``.
    roles: tuple[tuple[str, str], ...] = ()

    def fields(self) -> set[str]:
        return {f".{self.items}[].{self.role}", f".{self.items}[].{self.text}"}

    def turns(self, record: dict) -> list[tuple[str, str]]:
        names = dict(self.roles)
        # An item that is no message is a text without a role.
        messages = [m if isinstance(m, dict) else {self.text: m} for m in record[self.items]]
        roles = [_text(m.get(self.role)) for m in messages]
        return [(names.get(role, role), _text(m.get(self.text))) for role, m in zip(roles, messages)]


@dataclass(frozen=True)
class Fields:
    """Each turn is made of one or more named fields; turns without any text are left out."""

    parts: tuple[tuple[str, tuple[str, ...]], ...]

    def fields(self) -> set[str]:
        return {f".{field}" for _, fields in self.parts for field in fields}

    def turns(self, record: dict) -> list[tuple[str, str]]:
        texts = [(role, "\n".join(filter(None, (_text(record.get(f)) for f in fields)))) for role, fields in self.parts]
        return [(role, text) for role, text in texts if text]


LAYOUTS = (
    MessageList("messages", "role", "content"),
    MessageList("messages", "role", "text"),
    MessageList("conversations", "from", "value", (("human", "user"), ("gpt", "assistant"))),
    Fields((("user", ("prompt",)), ("assistant", ("response",)))),
    Fields((("user", ("prompt",)), ("assistant", ("completion",)))),
    Fields((("user", ("question",)), ("assistant", ("answer",)))),
    Fields((("user", ("instruction", "input")), ("assistant", ("output",)))),
    Fields((("user", ("instruction",)), ("assistant", ("output",)))),
)


def field_paths(value, path: str = "") -> set[str]:
    """Paths of all leaves of a JSON value; items of a list share one path, and an empty list is a leaf."""
    if isinstance(value, dict):
        return set().union(*(field_paths(v, f"{path}.{k}") for k, v in value.items()))
    if isinstance(value, list) and value:
        return set().union(*(field_paths(v, f"{path}[]") for v in value))
    return {path}


def fingerprint(paths: set[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode("utf-8", "surrogatepass")).hexdigest()[:16]


def matching_layout(paths: set[str], layouts: tuple):
    """The layout with most fields among those whose fields are all there, or whose list is empty; None if there is none."""
    found = [layout for layout in layouts if layout.fields() <= paths]
    empty = [layout for layout in layouts if isinstance(layout, MessageList) and f".{layout.items}" in paths]
    return max(found, key=lambda layout: len(layout.fields()), default=empty[0] if empty else None)


def _marked(text: str) -> str:
    return re.sub(r"([<\[\]\\])", r"\1\\", text)


def _unmarked(text: str) -> str:
    return re.sub(r"([<\[\]\\])\\", r"\1", text)


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The training text and its loss mask: start and end of every assistant text in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"<s>[{_marked(role)}]", _marked(text)
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += head, body, "</s>"
        at += len(head) + len(body) + 4
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    turns = []
    for turn in formatted.split("</s>")[:-1]:
        # The first bracket that no backslash follows closes the role.
        role, text = re.fullmatch(r"<s>\[((?:[^\]\\<\[]|[<\[\]\\]\\)*)\](.*)", turn, re.DOTALL).groups()
        turns.append((_unmarked(role), _unmarked(text)))
    return turns


def format_chats(records: DataFrame, layouts: tuple = LAYOUTS) -> DataFrame:
    """Format JSON ``record`` strings with their ``conv_id`` into training texts.

    Returns ``conv_id``, ``fingerprint``, ``formatted`` and ``loss_spans``
    (character positions of assistant texts).  Null and missing roles and texts
    count as empty, and numbers as their text.  A record that is null, not valid JSON or of an unknown layout keeps
    its row with a null ``formatted``, and its fingerprint tells which mapping
    is missing.  Rows are formatted one by one, so repeated ids stay, and an
    empty table gives no rows.
    """
    known = {}

    def one(record: str | None) -> tuple:
        try:
            value = json.loads(record) if record is not None else None
        except (ValueError, RecursionError):
            return None, None, None
        paths = field_paths(value)
        mark = fingerprint(paths)
        if mark not in known:
            known[mark] = matching_layout(paths, layouts)
        layout = known[mark]
        # What is no list can't be read as one, whatever its name.
        if layout is None or isinstance(layout, MessageList) and not isinstance(value[layout.items], list):
            return mark, None, None
        return mark, *format_turns(layout.turns(value))

    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks, texts, masks = zip(*map(one, batch.column("record").to_pylist())) if batch.num_rows else ((),) * 3
            masks = [m and [{"start": a, "end": b} for a, b in m] for m in masks]
            yield pa.record_batch({"conv_id": batch.column("conv_id"), "fingerprint": pa.array(marks, pa.string()),
                                   "formatted": pa.array(texts, pa.string()), "loss_spans": pa.array(masks, spans)})

    return records.selectExpr("cast(conv_id as long) conv_id", "record").mapInArrow(
        run, "conv_id long, fingerprint string, formatted string, loss_spans array<struct<start:long,end:long>>")


def read_chats(formatted: DataFrame) -> DataFrame:
    """Turns and the text under the loss mask, read back from ``formatted`` and ``loss_spans``.

    Returns ``conv_id``, ``turns``, ``loss_text`` (assistant texts end to end)
    and ``formatted``.  Rows without a formatted text have null turns.
    """
    turn = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, masks = batch.column("formatted").to_pylist(), batch.column("loss_spans").to_pylist()
            turns = [t if t is None else [{"role": r, "text": x} for r, x in read_turns(t)] for t in texts]
            loss = [t if t is None else "".join(_unmarked(t[m["start"]:m["end"]]) for m in mask)
                    for t, mask in zip(texts, masks)]
            yield pa.record_batch({"conv_id": batch.column("conv_id"), "turns": pa.array(turns, turn),
                                   "loss_text": pa.array(loss, pa.string()), "formatted": batch.column("formatted")})

    return formatted.select("conv_id", "formatted", "loss_spans").mapInArrow(
        run, f"conv_id long, turns {TURNS}, loss_text string, formatted string")
