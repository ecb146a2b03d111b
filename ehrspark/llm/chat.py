"""Chat turns as token sequences with a loss mask, assembled from separately encoded segments.

A turn reads ``### <role>: <text></turn>``. The three control strings are ids beyond the vocabulary, put
between the ids of role and text, so no text can produce them. In written form they must not occur in texts
either: ``###`` and ``</turn>`` inside a text get a backslash before them and backslashes are doubled, which
can be undone exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ehrspark.llm.token_ids import TextEncoder
from ehrspark.llm.word_hashes import text_slices

CONTROLS = ("### ", ": ", "</turn>")
_ESCAPED = re.compile(r"\\|###|</turn>")


def escaped(text: str) -> str:
    return _ESCAPED.sub(lambda m: "\\" + m[0], text)


def unescaped(text: str) -> str:
    return re.sub(r"\\(\\|###|</turn>)", r"\1", text)


def formatted_turns(turns: DataFrame, tokenizer: str) -> DataFrame:
    """``conv_id, turn, ids, loss_mask`` for each row of ``turns (conv_id, turn, role, text)``.

    ``tokenizer`` is the content of a byte-level tokenizer file whose ids give back any text. ``ids`` are
    little-endian unsigned 32-bit integers; ``loss_mask`` has a byte for each, 1 on the texts of assistants.
    Null roles and texts count as empty. Turns are encoded one by one, so a conversation of any length is
    never held as a whole. Repeated rows are repeated turns; other columns are not read.
    """

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder.of(tokenizer, True)
        start, colon, end = (encoder.tokenizer.get_vocab_size() + k for k in range(3))
        for batch in batches:
            for at, texts in text_slices(batch.column(3)):
                roles = [r or "" for r in batch.column(2).slice(at, len(texts)).to_pylist()]
                (role_ids, role_at), (text_ids, text_at) = (
                    encoder.encode(pa.array(map(escaped, part), pa.large_string())) for part in (roles, texts.to_pylist())
                )
                ids, bounds, change = [], [0], np.zeros(len(role_ids) + len(text_ids) + 3 * len(texts) + 1, np.int8)
                for k, role in enumerate(roles):
                    segments = [[start], role_ids[role_at[k] : role_at[k + 1]], [colon], text_ids[text_at[k] : text_at[k + 1]], [end]]
                    ids += segments
                    bounds.append(bounds[-1] + sum(map(len, segments)))
                    if role == "assistant":
                        change[bounds[-1] - 1 - len(segments[3])] += 1
                        change[bounds[-1] - 1] -= 1
                mask = np.cumsum(change, dtype=np.int8)
                flat = np.concatenate(ids).astype("<u4")
                yield pa.record_batch(
                    [
                        batch.column(0).slice(at, len(texts)),
                        batch.column(1).slice(at, len(texts)),
                        pa.array([flat[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary()),
                        pa.array([mask[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary()),
                    ],
                    ["conv_id", "turn", "ids", "loss_mask"],
                )

    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
    return rows.mapInArrow(part, "conv_id long, turn long, ids binary, loss_mask binary")


def conversation_digests(formatted: DataFrame, tokenizer: str) -> DataFrame:
    """What formatted turns say, read back from their ids: one row of counts and digests per conversation.

    The turns of a conversation follow each other by ``turn``, ties by their ids. They are digested as they
    stream past, so a task holds one batch of them and not the conversation.
    """

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = TextEncoder.of(tokenizer, True).tokenizer
        start, colon, end = (library.get_vocab_size() + k for k in range(3))
        current, state = None, None

        def summary() -> pa.RecordBatch:
            n, turns, loss_chars, loss, chars = state
            row = {"conv_id": current[0], "n_turns": n, "turns_sha256": turns.hexdigest(), "loss_chars": loss_chars, "loss_sha256": loss.hexdigest(), "formatted_chars": chars}
            return pa.RecordBatch.from_pylist([row], pa.schema([(c, pa.int64() if c in ("conv_id", "n_turns", "loss_chars", "formatted_chars") else pa.string()) for c in row]))

        for batch in batches:
            for at in range(0, len(batch), 500):
                some = batch.slice(at, 500)
                rows = [np.frombuffer(b, "<u4") for b in some.column(1).to_pylist()]
                masks = [np.frombuffer(b, np.int8) == 1 for b in some.column(2).to_pylist()]
                colons = [int(np.flatnonzero(ids == colon)[0]) for ids in rows]
                parts = [p.tolist() for ids, mask, c in zip(rows, masks, colons) for p in (ids[1:c], ids[c + 1 : -1], ids[mask])]
                written = library.decode_batch(parts, skip_special_tokens=False)
                for k, conv_id in enumerate(some.column(0).to_pylist()):
                    if rows[k][0] != start or rows[k][-1] != end:
                        raise ValueError(f"conversation {conv_id} has a turn without its control ids")
                    if current != (conv_id,):
                        if current is not None:
                            yield summary()
                        current, state = (conv_id,), [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                    role, text, loss = written[3 * k : 3 * k + 3]
                    state[0] += 1
                    state[1].update(f"{unescaped(role)}\n{unescaped(text)}\n".encode())
                    state[2] += len(unescaped(loss))
                    state[3].update(unescaped(loss).encode())
                    state[4] += len(role) + len(text) + sum(map(len, CONTROLS))
        if current is not None:
            yield summary()

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "ids").select("conv_id", "ids", "loss_mask")
    return ordered.mapInArrow(part, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
