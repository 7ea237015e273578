"""Conversations as training text with a loss mask, from a declarative template.

A finite-state machine over the roles says whether the turns come in a valid
order. Each turn becomes segments of text with a flag for those that the model
learns to write. Control strings inside a text are escaped, so the formatted
text can always be read back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What stands before and after the text of a turn, and whether the text is learnt.
TEMPLATE = {
    "system": ("[SYSTEM]", "[/SYSTEM]", False),
    "user": ("[INST] ", " [/INST]", False),
    "assistant": ("", "</s>", True),
}
#: For any other role, which is written out before its text.
OTHER = ("[ROLE]", "[/ROLE]", "[/TURN]")
#: The roles that may follow each role; None is the start. A conversation ends with an answer.
NEXT = {None: {"system", "user"}, "system": {"user"}, "user": {"assistant"}, "assistant": {"user"}}
LAST = {"assistant"}

_CONTROL = r"(?=/?(?:s>|(?:SYSTEM|INST|ROLE|TURN)\]))"
_ESCAPE, _UNESCAPE = re.compile(r"([<\[]\\*)" + _CONTROL), re.compile(r"([<\[]\\*)\\" + _CONTROL)
_SEGMENTS = pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))


def escape(text: str) -> str:
    """Put a backslash into each control string, and one more into those that have some."""
    return _ESCAPE.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1", text)


def segments(turns: list[tuple[str, str]]) -> tuple[list[dict], bool]:
    """The segments of (role, text) turns and whether the roles come in a valid order."""
    out, state, valid = [], None, True
    for role, text in turns:
        valid = valid and role in NEXT.get(state, ())
        state = role
        if role in TEMPLATE:
            before, after, loss = TEMPLATE[role]
        else:
            before, after, loss = f"{OTHER[0]}{escape(role)}{OTHER[1]}", OTHER[2], False
        out += [{"text": t, "loss": flag} for t, flag in ((before, False), (escape(text), loss), (after, False)) if t]
    return out, valid and state in LAST


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    turns, at = [], 0
    while at < len(formatted):
        role = next((r for r, (before, _, _) in TEMPLATE.items() if before and formatted.startswith(before, at)), "assistant")
        if formatted.startswith(OTHER[0], at):
            end = formatted.index(OTHER[1], at)
            role, before, after = unescape(formatted[at + len(OTHER[0]) : end]), formatted[at : end + len(OTHER[1])], OTHER[2]
        else:
            before, after, _ = TEMPLATE[role]
        end = formatted.index(after, at + len(before))
        turns.append((role, unescape(formatted[at + len(before) : end])))
        at = end + len(after)
    return turns


def format_conversations(conversations: DataFrame) -> DataFrame:
    """One row per conversation of ``conversations`` (conv_id, turn, role, text): conv_id,
    segments (text, loss) and valid (the order of the roles).

    Turns come by number, null numbers first; equal numbers by role and text, and
    repeated rows stay repeated. A null text or role is empty, rows without
    conv_id are one conversation, other columns are ignored, no rows give no
    rows. A conversation out of order is formatted too. Tasks stream through
    sorted turns and hold one conversation, a single output row, at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = None

        def turns() -> Iterator[tuple]:
            nonlocal kind
            for b in batches:
                kind = b.schema.field(0).type
                yield from zip(*(c.to_pylist() for c in b.columns))

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (kind, _SEGMENTS, pa.bool_()))], ["conv_id", "segments", "valid"])

        rows = []
        for name, own in groupby(turns(), key=lambda r: r[0]):
            rows.append((name, *segments([(role, text) for _, role, text in own])))
            if len(rows) == 1000:
                yield batch()
                rows = []
        if rows:
            yield batch()

    text = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    ordered = conversations.select("conv_id", "turn", *text).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").drop("turn")
    kind = conversations.schema["conv_id"].dataType.simpleString()
    return ordered.mapInArrow(run, f"conv_id {kind}, segments array<struct<text:string,loss:boolean>>, valid boolean")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format ``conversations`` and read the result back: per conversation the number and
    digest of its turns, length and digest of what is learnt, and the formatted length."""
    def digest(found: pa.Array) -> pa.Array:
        rows = []
        for parts in found.to_pylist():
            formatted, learnt = "".join(p["text"] for p in parts), "".join(unescape(p["text"]) for p in parts if p["loss"])
            turns = read_turns(formatted)
            rows.append({
                "n_turns": len(turns), "turns_sha256": hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                "loss_chars": len(learnt), "loss_sha256": hashlib.sha256(learnt.encode()).hexdigest(), "formatted_chars": len(formatted),
            })
        whole, text = pa.int64(), pa.string()
        return pa.array(rows, pa.struct([("n_turns", whole), ("turns_sha256", text), ("loss_chars", whole), ("loss_sha256", text), ("formatted_chars", whole)]))

    kind = "struct<n_turns:bigint,turns_sha256:string,loss_chars:bigint,loss_sha256:string,formatted_chars:bigint>"
    return format_conversations(conversations).select("conv_id", F.arrow_udf(digest, kind)("segments").alias("d"), "valid").select("conv_id", "d.*", "valid")
