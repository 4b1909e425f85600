"""Rebuild chats from logs of events, and render them as training text.

A log holds what a chat client sent: pieces of messages as they were streamed,
edits, and answers generated anew. Each message is the fold of its events in
order of sequence. Messages are rendered one row each; a chat's text is its
rows' text, in order, so a chat of any length needs no memory of its size.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds of events: a streamed piece, a new text from the user, and an answer begun anew.
DELTA, EDIT, REGENERATE = "delta", "edit", "regenerate"

#: How the template marks the turns of each role. Other roles are named in their mark.
MARKS = {"user": ("<s>[INST] ", " [/INST]"), "assistant": ("<s>[OUT] ", " [/OUT]</s>"), "system": ("<s>[SYS] ", " [/SYS]")}
OTHER = ("<s>[ROLE] ", " [/ROLE]")
#: A control string has a backslash put behind its bracket; one that has some already gets one more.
ESCAPE = r"([<\[])(\\*)(?=/?s>|/?(?:INST|OUT|SYS|ROLE)\])"
UNESCAPE = re.compile(r"([<\[])\\(\\*)(?=/?s>|/?(?:INST|OUT|SYS|ROLE)\])")


def fold_events(events: DataFrame) -> DataFrame:
    """``conv_id, message, role, text``: the final state of every message.

    ``events`` has ``conv_id``, ``message`` (any type that sorts in the chat's order),
    ``seq``, ``kind``, ``role`` and ``text``. An edit or a regeneration replaces what came before
    it, a delta is appended. Events delivered twice count once; a null text is
    empty; a message takes the role of its last event that names one. Other kinds are
    left out. Rows are grouped by message, so a long chat is spread over many tasks.
    """
    event = F.struct("seq", (F.col("kind") != DELTA).alias("resets"), F.coalesce("text", F.lit("")).alias("text"))
    folded = events.where(F.col("kind").isin(DELTA, EDIT, REGENERATE)).groupBy("conv_id", "message").agg(
        F.max_by("role", F.when(F.col("role").isNotNull(), F.col("seq"))).alias("role"), F.array_sort(F.collect_set(event)).alias("events"))
    last = F.coalesce(F.array_max(F.transform(F.filter("events", lambda e: e.resets), lambda e: e.seq)), F.element_at("events", 1).seq)
    kept = F.filter("events", lambda e: e.seq >= F.col("last"))
    return folded.withColumn("last", last).select("conv_id", "message", "role", F.array_join(F.transform(kept, lambda e: e.text), "").alias("text"))


def escaped(text: Column) -> Column:
    """The text with every control string made harmless, so that it can be restored."""
    return F.regexp_replace(text, ESCAPE, r"$1\\$2")


def render(messages: DataFrame) -> DataFrame:
    r"""``conv_id, message, rendered, loss_start, loss_end``: a part of the chat's text for each message.

    The loss mask is in code points of ``rendered``, end exclusive: an assistant's text without its marks, nothing
    for other roles. A role outside the template is put before its text, up to the first line end; its own line ends are
    written as ``\n``, and its backslashes twice.
    """
    text, role = escaped(F.coalesce("text", F.lit(""))), F.coalesce("role", F.lit(""))
    one_line = F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
    body = F.when(role.isin(*MARKS), text).otherwise(F.concat(escaped(one_line), F.lit("\n"), text))
    before, after = F.lit(OTHER[0]), F.lit(OTHER[1])
    for name, (a, b) in MARKS.items():
        before, after = F.when(role == name, a).otherwise(before), F.when(role == name, b).otherwise(after)
    start = F.when(role == "assistant", F.length(before)).otherwise(0)
    return messages.select("conv_id", "message", F.concat(before, body, after).alias("rendered"), start.alias("loss_start"),
                           F.when(role == "assistant", start + F.length(body)).otherwise(0).alias("loss_end"))


_TURN = re.compile("|".join(f"{re.escape(a)}(?P<{name}>.*?){re.escape(b)}" for name, (a, b) in {**MARKS, "other": OTHER}.items()), re.S)


def read_turns(rendered: str) -> list[tuple[str, str]]:
    """``(role, text)`` of every turn in a rendered text."""
    turns = []
    for m in _TURN.finditer(rendered):
        role, text = m.lastgroup, m[m.lastgroup]
        if role == "other":
            role, _, text = text.partition("\n")
            role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], UNESCAPE.sub(r"\1\2", role))
        turns.append((role, UNESCAPE.sub(r"\1\2", text)))
    return turns


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each chat, from rendered rows sorted by chat and message."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    now, started = None, False
    for batch in batches:
        done = []
        for conv, text, a, b in zip(*(batch.column(k).to_pylist() for k in ("conv_id", "rendered", "loss_start", "loss_end"))):
            if not started or conv != now:
                if started:
                    done.append((now, n, turns.hexdigest(), chars, loss.hexdigest(), size))
                now, started, n, chars, size, turns, loss = conv, True, 0, 0, 0, hashlib.sha256(), hashlib.sha256()
            for role, said in read_turns(text):
                n += 1
                turns.update(f"{role}\n{said}\n".encode())
            learned = UNESCAPE.sub(r"\1\2", text[a:b])
            loss.update(learned.encode())
            chars, size = chars + len(learned), size + len(text)
        if done:
            yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*done)))))
    if started:
        yield pa.RecordBatch.from_pydict(dict(zip(names, ([x] for x in (now, n, turns.hexdigest(), chars, loss.hexdigest(), size)))))


def chat_report(events: DataFrame) -> DataFrame:
    """Digests of every chat's turns and learned text, read back from its rendered text.

    ``turns_sha256`` is of role, line end, text, line end for each turn; ``loss_sha256`` of the text under
    the loss mask. A chat's rows pass through one task in order, as a digest needs, without being kept.
    """
    rendered = render(fold_events(events))
    return (rendered.repartition("conv_id").sortWithinPartitions("conv_id", "message")
            .select("conv_id", "rendered", "loss_start", "loss_end")
            .mapInArrow(_digests, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"))
