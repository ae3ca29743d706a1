"""Writing conversations as training text with turn marks and a loss mask.

A turn is ``<|im_start|>role``, a line break, the text, ``<|im_end|>`` and a line break.  Control strings
inside roles and texts get a backslash after their first character, and backslashes are
doubled, so no text can end its own turn and ``unescaped`` restores it exactly.  A line break in a
role becomes a backslash and an n.

Turns are assembled by column: the lengths of all segments of a batch give their offsets in
one output buffer, and every segment is copied there at once.

Null texts and roles count as empty; rows without ``conv_id`` form one conversation.  Rows of
the same turn follow by role, then text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
#: Strings with a meaning to this or other common chat templates.
_CONTROL = r"(<|\[)(\|[a-z_]+\|>|/?s>|/?INST\]|/?SYS>|<SYS>|</SYS>)"

_FORMATTED = "conv_id long, n_turns long, text string, loss array<struct<start:long,stop:long>>"


def escaped(texts: pa.Array) -> pa.Array:
    doubled = pc.replace_substring(texts, "\\", "\\\\")
    return pc.replace_substring_regex(doubled, _CONTROL, r"\1\\\2")


def unescaped(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


def _unescaped_role(role: str) -> str:
    return re.sub(r"\\([\\n]?)", lambda m: "\n" if m[1] == "n" else m[1], role)


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes and where each begins, with one more entry at the end."""
    texts = texts.cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.empty(0, np.uint8)
    return data[bounds[0]: bounds[-1]], bounds - bounds[0]


def assemble(turns: pa.Table) -> pa.RecordBatch:
    """Whole conversations from their turns, which come sorted."""
    role, text = (escaped(pc.fill_null(turns[c].combine_chunks().cast(pa.large_string()), "")) for c in ("role", "text"))
    role, n = pc.replace_substring(role, "\n", "\\n"), len(role)
    fixed = [pa.array([x], pa.large_string()) for x in (START, "\n", END)]
    parts = [fixed[0], role, fixed[1], text, fixed[2]]
    sources = [_bytes(x) for x in parts]
    lengths = np.empty((n, len(parts)), np.int64)
    letters = np.empty((n, len(parts)), np.int64)
    for i, (part, (_, bounds)) in enumerate(zip(parts, sources)):
        lengths[:, i], letters[:, i] = np.diff(bounds), pc.utf8_length(part).to_numpy(zero_copy_only=False)
    begins = (np.cumsum(lengths) - lengths.ravel()).reshape(lengths.shape)
    out = np.empty(int(lengths.sum()), np.uint8)
    for i, (data, _) in enumerate(sources):
        if len(parts[i]) == 1 and n != 1:
            out[begins[:, i, None] + np.arange(len(data))] = data
        else:
            before = np.cumsum(lengths[:, i]) - lengths[:, i]
            out[np.arange(len(data)) + np.repeat(begins[:, i] - before, lengths[:, i])] = data

    ids = turns["conv_id"].combine_chunks()
    plain, missing = pc.fill_null(ids, 0).to_numpy(), pc.is_null(ids).to_numpy(zero_copy_only=False)
    first = np.flatnonzero(np.r_[True, (plain[1:] != plain[:-1]) | (missing[1:] != missing[:-1])])
    offsets = np.r_[begins[first, 0], len(out)]
    texts = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(out))

    # The mask counts characters from the start of the conversation.
    place = (np.cumsum(letters) - letters.ravel()).reshape(letters.shape)
    count = np.diff(np.r_[first, n])
    start = place[:, 3] - np.repeat(place[first, 0], count)
    spoken = pc.equal(pc.fill_null(turns["role"].combine_chunks(), ""), "assistant").to_numpy(zero_copy_only=False)
    spans = pa.StructArray.from_arrays([pa.array(start[spoken]), pa.array((start + letters[:, 3])[spoken])], names=["start", "stop"])
    masks = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(np.add.reduceat(spoken.astype(np.int32), first))], pa.int32()), spans)
    return pa.record_batch([ids.take(pa.array(first)), pa.array(count, pa.int64()), texts.cast(pa.string()), masks],
                           names=["conv_id", "n_turns", "text", "loss"])


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Conversations may go on over several batches; each is assembled once it is complete."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch["conv_id"].to_pylist()
        first = len(ids)
        while first and ids[first - 1] == ids[-1]:
            first -= 1
        begun = waiting and waiting[-1]["conv_id"][-1].as_py()
        if first or waiting and begun != ids[0]:
            yield assemble(pa.Table.from_batches([*waiting, batch.slice(0, first)]))
            waiting = []
        waiting.append(batch.slice(first))
    if waiting:
        yield assemble(pa.Table.from_batches(waiting))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``n_turns``, its training ``text``, and ``loss``, the
    character ranges of the assistant's texts, which alone are to be learned."""
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn"), F.col("role").cast("string"), F.col("text").cast("string"))
    return (
        rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
        .select("conv_id", "role", "text").mapInArrow(_format, _FORMATTED)
    )


def parsed(text: str) -> list[tuple[str, str]]:
    """The (role, text) pairs that a formatted conversation was made from."""
    turns = (turn.partition("\n") for turn in text.split(START)[1:])
    return [(_unescaped_role(role), unescaped(said.removesuffix(END))) for role, _, said in turns]


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, loss in zip(batch["text"], batch["loss"]):
            text = text.as_py()
            turns = parsed(text)
            learned = "".join([unescaped(text[span["start"]: span["stop"]]) for span in loss.as_py()])
            whole = "".join([f"{role}\n{said}\n" for role, said in turns])
            rows.append((len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest(), len(text)))
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
        yield pa.record_batch([batch["conv_id"], *[pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)]],
                              names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations: their turns, and the text under the mask."""
    return formatted.select("conv_id", "text", "loss").mapInArrow(
        _digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
