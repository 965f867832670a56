"""Find the token windows that occur more than once in a corpus.

Windows of one length are compared in passes over ever longer parts of them.
``windows.anchors`` names a few places in each text; a pass groups them by the
hash of the next ``length`` tokens. An anchor alone in its group leaves the
search, and with it all windows around it. Where every member of a group also
agrees on all tokens that its windows cover, the windows are settled at once.
Only one text of each remaining kind goes on to the next pass, whose length is
greater; in the last pass the length is the window's own.

Counts and smallest ids are aggregated before they are joined back, so a passage
that a third of the corpus shares is one row of the small side.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliokit.llm.storage import stored
from heliokit.llm.windows import BYTE_VALUES, anchors, mix, split_words, text_slices

RUN_SCHEMA = ("doc_id long, version int, offset int, copies long, first_doc long, "
              "start int, stop int, core long, block long")
PIECE_SCHEMA = "doc_id long, version int, offset int, copies long, first_doc long, text binary"
KEY = ["doc_id", "version", "offset"]


def same(left: DataFrame, right: DataFrame, names: list[str]) -> Column:
    """Equality of the named columns, null equal to null."""
    out = F.lit(True)
    for name in names:
        out = out & left[name].eqNullSafe(right[name])
    return out


def find_runs(window: int, length: int, words: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each run of windows with one anchor: where they start, and its hashes."""
    def run(batches):
        for batch in batches:
            for part in text_slices(batch):
                if words:
                    found = split_words(part.data, part.starts)
                    values, starts = found.values, found.starts
                else:
                    values, starts = BYTE_VALUES[part.data], part.starts
                a = anchors(values, starts, window, window - length + 1)
                rows = part.rows.select(["doc_id", "version", "offset", "copies", "first_doc"]).take(pa.array(a.row))
                offset = np.asarray(rows.column("offset"))
                shape = (a.lead.astype(np.uint64) << np.uint64(32)) | a.trail.astype(np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array((offset + a.at - a.lead).astype(np.int32)),
                     pa.array((offset + a.at - a.trail).astype(np.int32)),
                     pa.array(a.core.view(np.int64)), pa.array((a.block ^ mix(shape)).view(np.int64))],
                    names=[*rows.schema.names, "start", "stop", "core", "block"])
    return run


def cut_pieces(window: int, words: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The tokens that each undecided run covers, as a text of its own."""
    def run(batches):
        for batch in batches:
            for part in text_slices(batch):
                rows = part.rows
                lists = rows.column("runs")
                runs = lists.flatten()
                row = np.repeat(np.arange(len(rows)), np.diff(lists.offsets.to_numpy()))
                start, stop = (np.asarray(runs.field(x)).astype(np.int64) for x in ("start", "stop"))
                base = np.asarray(rows.column("offset")).astype(np.int64)[row]
                if words:
                    found = split_words(part.data, part.starts)
                    first = found.starts[row] + start - base
                    begin, end = found.begin[first], found.end[first + stop - start + window - 1]
                else:
                    begin = part.starts[row] + start - base
                    end = begin + stop - start + window
                data = part.data.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").take(pa.array(row)), rows.column("version").take(pa.array(row)),
                     runs.field("start"), runs.field("copies"), runs.field("first_doc"),
                     pa.array([data[b:e] for b, e in zip(begin.tolist(), end.tolist())], pa.binary())],
                    names=["doc_id", "version", "offset", "copies", "first_doc", "text"])
    return run


def repeated_spans(documents: DataFrame, window: int, lengths: list[int], words: bool,
                   covered: Callable[[Column, Column, Column], Column]) -> DataFrame:
    """Spans of tokens that repeated windows cover, one row for each run of windows.

    ``documents`` has doc_id (long), version (int, tells rows of one id apart) and
    text (binary). ``covered(copies, first_doc, doc_id)`` says whether a window
    counts as repeated, from how often and in which smallest doc_id its tokens
    occur. Returns doc_id, version, start and stop (in tokens, stop excluded).
    Spans may overlap.
    """
    pieces = documents.select("doc_id", "version", F.lit(0).alias("offset"), F.lit(1).cast("long").alias("copies"),
                              F.col("doc_id").alias("first_doc"), "text")
    spans = None
    for length in lengths:
        runs = stored(pieces.mapInArrow(find_runs(window, length, words), RUN_SCHEMA), f"runs-{length}")
        cores = (runs.groupBy("core")
                 .agg(F.sum("copies").alias("all_copies"), F.min("first_doc").alias("all_first"),
                      F.min("block").alias("low"), F.max("block").alias("high"))
                 .where("all_copies > 1"))
        alike = F.col("low") == F.col("high")
        settled = alike & covered(F.col("all_copies"), F.col("all_first"), F.col("doc_id"))
        shared = stored(runs.join(cores, "core").where(~alike | settled).select(*runs.columns, alike.alias("alike")),
                        f"shared-{length}")
        found = shared.where("alike").select("doc_id", "version", "start", (F.col("stop") + window).alias("stop"))
        if length < window:
            mixed = shared.where("not alike").drop("alike")
            place = F.struct("doc_id", "version", "start")
            kinds = mixed.groupBy("core", "block").agg(
                F.sum("copies").alias("all_copies"), F.min("first_doc").alias("all_first"), F.min(place).alias("chosen"))
            mixed = mixed.join(kinds, ["core", "block"]).withColumn(
                "covered", F.coalesce(covered(F.col("all_copies"), F.col("all_first"), F.col("doc_id")), F.lit(False)))
            mixed = stored(mixed.select(*KEY, "start", "stop", "all_copies", "all_first", "covered",
                                        (~F.col("covered") | place.eqNullSafe(F.col("chosen"))).alias("open")),
                           f"kinds-{length}")
            found = found.unionByName(mixed.where("covered").select("doc_id", "version", "start",
                                                                    (F.col("stop") + window).alias("stop")))
            undecided = mixed.where("open").groupBy(*KEY).agg(F.collect_set(F.struct(
                "start", "stop", F.col("all_copies").alias("copies"), F.col("all_first").alias("first_doc"))).alias("runs"))
            pieces = stored(pieces.join(undecided, same(pieces, undecided, KEY))
                            .select(*(pieces[c] for c in KEY), pieces["text"], undecided["runs"])
                            .mapInArrow(cut_pieces(window, words), PIECE_SCHEMA), f"pieces-{length}")
        spans = found if spans is None else spans.unionByName(found)
    return spans
