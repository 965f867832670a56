"""Format conversations as training text and read them back.

A message is a list of typed parts. Text is written out; images, audio and
documents leave a placeholder each, and the message records what is attached and
how many tokens it expands to. Control strings that occur in a text are escaped,
so no text can end its turn or begin another, and reading restores it exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, END = "<|turn|>", "<|end|>\n"
LEARNED_ROLE = "assistant"
PART = "struct<kind:string,text:string,reference:string,tokens:int>"


def escape(text: Column) -> Column:
    """Write ``&`` and ``<`` as entities: all control strings begin with ``<``."""
    return F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;"))


def restore(text: str) -> str:
    return text.replace("&#10;", "\n").replace("&lt;", "<").replace("&amp;", "&")


def visit_text(part: Column) -> Column:
    return escape(F.coalesce(part["text"], F.lit("")))


def visit_attachment(kind: str):
    return lambda part: F.lit(f"<|{kind}|>")


#: How each kind of part is written; parts of any other kind are written as text.
VISITORS = {kind: visit_attachment(kind) for kind in ("image", "audio", "document")}


def visit(part: Column) -> Column:
    written = visit_text(part)
    for kind, visitor in VISITORS.items():
        written = F.when(part["kind"] == kind, visitor(part)).otherwise(written)
    return written


def format_turns(messages: DataFrame) -> DataFrame:
    """The training text of each turn; a conversation's text is that of its turns in order.

    ``messages`` needs conv_id, turn, role and parts (an array of kind, text,
    reference and tokens); other columns are ignored. Null roles, texts and lists
    are empty. Repeated turns stay, ordered by role and text.

    Returns conv_id, turn, formatted, attachments (kind, reference and tokens, in
    the order of their placeholders), attached_tokens, and loss_start and
    loss_stop: the characters of ``formatted`` to learn from, which are the parts
    of the assistant's turns.
    """
    role = F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit("&#10;"))
    parts = F.coalesce("parts", F.array().cast(f"array<{PART}>"))
    attached = F.filter(parts, lambda p: p["kind"].isin(*VISITORS))
    rows = messages.select("conv_id", "turn", F.concat(F.lit(TURN), role, F.lit("\n")).alias("head"),
                           F.array_join(F.transform(parts, visit), "").alias("body"),
                           F.transform(attached, lambda p: F.struct(p["kind"].alias("kind"), p["reference"].alias("reference"),
                                                                    p["tokens"].alias("tokens"))).alias("attachments"),
                           F.col("role").eqNullSafe(LEARNED_ROLE).alias("learned"))
    return rows.select("conv_id", "turn", F.concat("head", "body", F.lit(END)).alias("formatted"), "attachments",
                       F.aggregate("attachments", F.lit(0), lambda n, a: n + F.coalesce(a["tokens"], F.lit(0))).alias("attached_tokens"),
                       F.length("head").alias("loss_start"),
                       (F.length("head") + F.when(F.col("learned"), F.length("body")).otherwise(0)).alias("loss_stop"))


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of one formatted turn; placeholders stay in the text."""
    if not (formatted.startswith(TURN) and formatted.endswith(END)):
        raise ValueError(f"not a turn: {formatted[:40]!r}")
    role, _, body = formatted[len(TURN):-len(END)].partition("\n")
    return restore(role), restore(body)


def read_back(turns: DataFrame) -> DataFrame:
    """What ``format_turns`` wrote, read back: sizes and digests for each conversation.

    Turns stream past in order and only running digests are kept, so a
    conversation may have any number of turns. Returns conv_id, n_turns,
    turns_sha256 (role, line feed, text, line feed for each turn), loss_chars,
    loss_sha256 (all text to learn from, nothing between) and formatted_chars.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        current = None

        def result(done: list[list]) -> pa.RecordBatch:
            rows = [[c[0], c[1], c[2].hexdigest(), c[3], c[4].hexdigest(), c[5]] for c in done]
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names=names)

        for batch in batches:
            done = []
            for conv_id, formatted, start, stop in zip(*(c.to_pylist() for c in batch.columns)):
                if current is None or current[0] != conv_id:
                    if current is not None:
                        done.append(current)
                    current = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text = read_turn(formatted)
                loss = restore(formatted[start:stop])
                current[1] += 1
                current[2].update(f"{role}\n{text}\n".encode())
                current[3] += len(loss)
                current[4].update(loss.encode())
                current[5] += len(formatted)
            yield result(done)
        if current is not None:
            yield result([current])

    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
            .select("conv_id", "formatted", "loss_start", "loss_stop")
            .mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"))


def format_report(conversations: DataFrame) -> DataFrame:
    """Format plain conversations (conv_id, turn, role, text), and describe what reads back."""
    part = F.struct(F.lit("text").alias("kind"), F.col("text"), F.lit(None).cast("string").alias("reference"), F.lit(0).alias("tokens"))
    return read_back(format_turns(conversations.select("conv_id", "turn", "role", F.array(part).alias("parts"))))
