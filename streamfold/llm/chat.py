"""Chat records of many layouts, rendered with one template that can be read back."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
#: What follows the first character of a control string of this or another common chat template:
#: ``<|...``, ``<s>``, ``</s>``, ``[INST]``, ``[/INST]``, ``<<SYS>>`` and ``<</SYS>>``.
_TAIL = r"(?=\||/?s>|/?INST\]|</?SYS>>)"
_CONTROL = re.compile(r"([<\[]\\*)" + _TAIL)
_ESCAPED = re.compile(r"([<\[]\\*)\\" + _TAIL)
_TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END), re.DOTALL)


@dataclass(frozen=True)
class Layout:
    """How one record layout becomes turns.

    ``turns`` lists (role, path) in order. A path names nested fields joined by
    dots; ``messages[]`` repeats its parts for each element, with the role read
    from ``role_field`` and renamed by ``roles``.
    """

    turns: tuple[tuple[str, str], ...] = ()
    messages: str = ""
    role_field: str = "role"
    text_field: str = "content"
    roles: tuple[tuple[str, str], ...] = ()

    def paths(self) -> set[str]:
        """The nested field paths of a record of this layout."""
        if self.messages:
            return {f"{self.messages}[].{self.role_field}", f"{self.messages}[].{self.text_field}"}
        return {path for _, path in self.turns}

    def read(self, record: dict) -> list[tuple[str, str]]:
        """The record's (role, text) turns."""
        if self.messages:
            names = dict(self.roles)
            found = _at(record, self.messages)
            return [(names.get(m[self.role_field], m[self.role_field]) or "", _text(m[self.text_field])) for m in found]
        return [(role, _text(_at(record, path))) for role, path in self.turns]


LAYOUTS = (
    Layout(messages="messages"),
    Layout(messages="conversations", role_field="from", text_field="value",
           roles=(("human", "user"), ("gpt", "assistant"))),
    Layout(turns=(("user", "prompt"), ("assistant", "response"))),
    Layout(turns=(("user", "prompt"), ("assistant", "completion"))),
    Layout(turns=(("user", "question"), ("assistant", "answer"))),
    Layout(turns=(("user", "instruction"), ("assistant", "output"))),
    Layout(turns=(("system", "instruction"), ("user", "input"), ("assistant", "output"))),
    Layout(turns=(("system", "system"), ("user", "prompt"), ("assistant", "response"))),
)


def _at(record: dict, path: str) -> object:
    for name in path.split("."):
        record = record[name]
    return record


def _text(value: object) -> str:
    return "" if value is None else value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)


def field_paths(value: object, at: str = "") -> set[str]:
    """Nested field paths of a JSON value; list elements share the path ``name[]``."""
    if isinstance(value, dict) and value:
        return set().union(*(field_paths(v, f"{at}.{k}" if at else k) for k, v in value.items()))
    if isinstance(value, list) and value:
        return set().union(*(field_paths(v, f"{at}[]") for v in value))
    return {at}


def schema_fingerprint(paths: Iterable[str]) -> str:
    """Hash of a set of field paths, whatever their order."""
    return xxhash.xxh64_hexdigest("\n".join(sorted(paths)))


def escape(text: str) -> str:
    """Put a backslash into each control string, so that none is left; ``unescape`` takes it out again."""
    return _CONTROL.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def render(turns: list[tuple[str, str]], learn: str = "assistant") -> tuple[str, list[list[int]]]:
    """The formatted conversation and the spans (code points) of the texts to learn from."""
    out, spans, at = [], [], 0
    for role, text in turns:
        head = f"{START}{escape(role.replace('%', '%25').replace(chr(10), '%0A'))}\n"
        body = escape(text)
        if role == learn:
            spans.append([at + len(head), at + len(head) + len(body)])
        out += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(out), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    return [(unescape(role).replace("%0A", "\n").replace("%25", "%"), unescape(text))
            for role, text in _TURN.findall(formatted)]


def message_records(turns: DataFrame, key: str = "conv_id", order: str = "turn", role: str = "role",
                    text: str = "text") -> DataFrame:
    """One JSON record with a list of messages per conversation, from a table with one row per turn.

    Null roles and texts become empty. Rows that share a turn number follow in
    the order of role and text.
    """
    row = F.struct(F.col(order).alias("at"), F.coalesce(role, F.lit("")).alias("role"),
                   F.coalesce(text, F.lit("")).alias("content"))
    messages = F.transform(F.sort_array(F.collect_list(row)), lambda m: F.struct(m["role"], m["content"]))
    return turns.groupBy(key).agg(F.to_json(F.struct(messages.alias("messages"))).alias("record"))


def format_chats(records: DataFrame, record: str = "record", layouts: tuple[Layout, ...] = LAYOUTS,
                 learn: str = "assistant") -> DataFrame:
    """Add ``layout``, ``formatted`` and ``loss_spans`` to a table of JSON chat records.

    The nested field paths of a record are hashed to its ``layout``, which
    selects the declarative mapping that gives its turns; records of different
    layouts may lie in one table. ``loss_spans`` holds the start and end, in
    code points of ``formatted``, of each text with the role ``learn``.

    Control strings inside texts are escaped reversibly, so ``parse`` gives the
    turns back. Null texts are empty. A null or unreadable record has all three
    columns null; one whose layout no mapping names keeps its ``layout`` so
    that a mapping can be written, and has no ``formatted``. Repeated records
    each return a row; columns named like the added ones are replaced.
    """
    known = {schema_fingerprint(layout.paths()): layout for layout in layouts}
    empty = {schema_fingerprint({layout.messages}): layout for layout in layouts if layout.messages}

    def one(raw: str | None) -> dict:
        try:
            value = json.loads(raw) if raw else None
        except ValueError:
            value = None
        if not isinstance(value, dict):
            return {"layout": None, "formatted": None, "loss_spans": None}
        shape = schema_fingerprint(field_paths(value))
        if layout := known.get(shape) or empty.get(shape):
            formatted, spans = render(layout.read(value), learn)
            return {"layout": shape, "formatted": formatted, "loss_spans": spans}
        return {"layout": shape, "formatted": None, "loss_spans": None}

    @F.pandas_udf("layout string, formatted string, loss_spans array<array<int>>")
    def chats(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([one(x) for x in batch], columns=["layout", "formatted", "loss_spans"])

    added = ("layout", "formatted", "loss_spans")
    return (records.withColumn("__chat", chats(F.col(record)))
            .select(*[records[c] for c in records.columns if c not in added], *[F.col(f"__chat.{c}") for c in added]))
