"""Find the phrases of two to five words that occur together more than chance has it.

Frequent words are numbered, and neighbouring ones counted as pairs of numbers, which
fall into square tiles. A tile's pairs are its cells: many of them are counted by direct
addressing in a dense array, few as sorted coordinates. The most frequent words are dealt
out over the tiles, so all tiles hold about as much, and there are never more than a few
hundred of them: with more words the tiles grow, not their number. Frequent pairs are
numbered again and take the place of words, so two of them that overlap make a phrase one
word longer, up to the longest.

Only phrases whose parts are frequent can be frequent themselves, so nothing is
lost by leaving rare ones out at each step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heliokit.llm.items import listed, listed_items, looked_up, stretch_ids, structs
from heliokit.llm.storage import stored
from heliokit.llm.windows import text_slices

MIN_COUNT = 100
LONGEST = 5
TOP = 2000
#: Bytes of text whose words are numbered together.
STRETCH_BYTES = 4 << 20
#: Tiles along each side of the square of all pairs.
TILES = 24
#: Numbers along a tile's side, at least: of words, and of phrases, whose pairs are far more thinly spread.
WORD_TILE = 1024
PHRASE_TILE = 4096
#: Cells of the largest tile that is counted densely, which it is from a sixteenth as many pairs on.
CELLS = WORD_TILE * WORD_TILE
DENSE = CELLS // 16
#: Rows with the content of a whole stretch that are held at a time.
STRETCH_ROWS = 8

WORDS_SCHEMA = "stretch long, lang string, steps array<int>, numbers array<int>, items array<struct<word:string,n:long>>"
PAIRS_SCHEMA = ("stretch long, steps array<int>, numbers array<int>, "
                "items array<struct<tile:long,first:int,size:int,cells:binary>>")
KNOWN_SCHEMA = "stretch long, known array<struct<place:int,id:long>>"

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
BLANKS = np.isin(np.arange(256), list(b" \t"))


def number_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each stretch of text in one language, as numbers.

    ``steps`` is 1 where a word directly follows the one before it, and 2 where a
    piece or text ends between them.
    """
    ids = stretch_ids()
    for batch in batches:
        langs = batch.column("lang")
        for lang in pc.unique(langs).to_pylist():
            for part in text_slices(batch.filter(pc.equal(langs, lang)), size=STRETCH_BYTES):
                breaks = BREAKS[part.data]
                inside = np.zeros(len(part.data) + 2, bool)
                inside[1:-1] = ~(breaks | BLANKS[part.data])
                opens, closes = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
                cuts = part.starts[1:-1]
                cuts = cuts[inside[cuts] & inside[cuts + 1]]
                opens[cuts] = closes[cuts] = True
                begin, end = np.flatnonzero(opens), np.flatnonzero(closes)
                if not len(begin):
                    continue
                piece = np.cumsum(breaks)[begin] + np.searchsorted(part.starts, begin, "right")
                steps = np.r_[1, 1 + (piece[1:] != piece[:-1])].astype(np.int32)
                words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(begin), [
                    None, pa.py_buffer(np.r_[0, np.cumsum(end - begin)].astype(np.int64)),
                    pa.py_buffer(LOWER[part.data[inside[1:-1]]])]).dictionary_encode()
                numbers = words.indices.to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([next(ids)]), pa.array([lang]), listed(steps), listed(numbers),
                     listed(structs(word=words.dictionary.cast(pa.binary()).cast(pa.string()), n=np.bincount(numbers)))],
                    names=["stretch", "lang", "steps", "numbers", "items"])


def count_cells(cells: np.ndarray, counts: np.ndarray | None = None, side: int = WORD_TILE) -> tuple[np.ndarray, np.ndarray]:
    """The distinct cells of a tile in ascending order, and their total counts."""
    if len(cells) >= DENSE and side <= WORD_TILE:
        sums = np.bincount(cells, counts, CELLS)
        found = np.flatnonzero(sums)
        return found, sums[found].astype(np.int64)
    found, number = np.unique(cells, return_inverse=True)
    return found, np.bincount(number, counts, len(found)).astype(np.int64)


def count_pairs(a: np.ndarray, b: np.ndarray, side: int) -> tuple[list[tuple[int, np.ndarray, np.ndarray]], np.ndarray]:
    """The tiles of pairs (a, b) of ranks, with their cells and counts, and each pair's number among all cells."""
    tiles, which = np.unique(a // side << 32 | b // side, return_inverse=True)
    order = np.argsort(which, kind="stable")
    ends = np.cumsum(np.bincount(which))
    cell = (a % side * side + b % side)[order]
    numbers, blocks, size, start = np.empty(len(a), np.int32), [], 0, 0
    for tile, end in zip(tiles.tolist(), ends.tolist()):
        cells, counts = count_cells(cell[start:end], side=side)
        numbers[order[start:end]] = np.searchsorted(cells, cell[start:end]) + size
        blocks.append((tile, cells, counts))
        size, start = size + len(cells), end
    return blocks, numbers


def pack(cells: np.ndarray, counts: np.ndarray) -> bytes:
    """Ascending cells, as the steps from one to the next, and their counts.

    Bytes of the same weight lie side by side: the high ones are mostly zero and take no room.
    """
    values = np.stack([np.diff(cells, prepend=0), counts]).astype("<i8")
    return pa.compress(values.reshape(-1, 1).view(np.uint8).T.tobytes(), "zstd", asbytes=True)


def unpack(packed: bytes, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``size`` cells and counts of ``pack``."""
    data = np.frombuffer(pa.decompress(packed, 16 * size, "zstd"), np.uint8)
    steps, counts = np.ascontiguousarray(data.reshape(8, -1).T).view("<i8").reshape(2, -1)
    return np.cumsum(steps), counts


def pair_neighbours(side: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pairs of frequent items that directly follow one another, as the next items of their stretch."""
    def run(batches):
        for batch in batches:
            for i in range(len(batch)):
                steps, numbers = (batch.column(c)[i].values.to_numpy() for c in ("steps", "numbers"))
                known = batch.column("known")[i].values
                if known is None or not len(known):
                    continue
                place, ids = (known.field(c).to_numpy() for c in ("place", "id"))
                rank = np.full(max(numbers.max(), place.max()) + 1, -1)
                rank[place] = ids
                at, ranks = np.cumsum(steps), rank[numbers]
                at, ranks = at[ranks >= 0], ranks[ranks >= 0]
                follows = np.flatnonzero(at[1:] == at[:-1] + 1)
                if not len(follows):
                    continue
                blocks, pairs = count_pairs(ranks[follows], ranks[follows + 1], side)
                tiles, cells, counts = zip(*blocks)
                sizes = np.array(list(map(len, cells)), np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("stretch")[i:i + 1], listed(np.diff(at[follows], prepend=0).astype(np.int32)), listed(pairs),
                     listed(structs(tile=np.array(tiles), first=np.cumsum(sizes, dtype=np.int32) - sizes, size=sizes,
                                    cells=pa.array(map(pack, cells, counts), pa.binary())))],
                    names=["stretch", "steps", "numbers", "items"])
    return run


def add_tiles(batches: Iterator[pa.RecordBatch], side: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each tile with its cells and their total counts, from rows in the order of their tiles."""
    tile, parts, pending, limit = None, [], 0, 2 * CELLS

    def total():
        return count_cells(*map(np.concatenate, zip(*parts)), side=side)

    for batch in batches:
        for new, size, packed in zip(*(batch.column(c).to_pylist() for c in ("tile", "size", "cells"))):
            if new != tile and parts:
                yield tile, *total()
                parts, pending, limit = [], 0, 2 * CELLS
            tile = new
            parts.append(unpack(packed, size))
            pending += size
            if pending > limit:
                parts = [total()]
                pending = len(parts[0][0])
                limit = 2 * max(CELLS, pending)
    if parts:
        yield tile, *total()


def frequent_pairs(min_count: int, side: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The pairs of numbers that occur ``min_count`` times or more, from rows in the order of their tiles."""
    def run(batches):
        for tile, cells, counts in add_tiles(batches, side):
            cells, counts = cells[counts >= min_count], counts[counts >= min_count]
            yield pa.RecordBatch.from_arrays(
                [pa.array((tile >> 32) * side + cells // side), pa.array((tile & 0xFFFFFFFF) * side + cells % side),
                 pa.array(counts)], names=["a", "b", "f"])
    return run


def find_known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The frequent pairs of each stretch, from rows in the order of their tiles, a tile's frequent cells first."""
    cells = ids = np.zeros(0, np.int64)
    tile = None
    for batch in batches:
        rows = zip(*(batch.column(c).to_pylist() for c in ("tile", "stretch", "first", "size", "cells")))
        for i, (new, stretch, first, size, packed) in enumerate(rows):
            if stretch is None:
                frequent = batch.column("frequent")[i].values
                cells, ids = (frequent.field(c).to_numpy() for c in ("cell", "id"))
                order = np.argsort(cells)
                cells, ids, tile = cells[order], ids[order], new
            elif new == tile:
                own, _ = unpack(packed, size)
                at = np.minimum(np.searchsorted(cells, own), len(cells) - 1)
                met = np.flatnonzero(cells[at] == own)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([stretch]), listed(structs(place=(met + first).astype(np.int32), id=ids[at[met]]))],
                    names=["stretch", "known"])


def numbered(phrases: DataFrame, label: str, least_side: int) -> tuple[DataFrame, int]:
    """The phrases with a number of their own as ``id``, and how many numbers lie along a tile's side.

    By frequency, phrases go to the tiles in turn.
    """
    order = [F.desc("f"), F.col("lang"), F.col("phrase")]
    dealt = stored(phrases.repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumns({"part": F.spark_partition_id(), "row": F.monotonically_increasing_id() % (1 << 33)}), label)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (dealt.groupBy("part").agg(F.count("*").alias("rows"))
               .select("part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("offset")))
    side = max(least_side, -(-dealt.count() // TILES))
    rank = F.col("offset") + F.col("row")
    return (dealt.join(offsets, "part").withColumn("id", rank % TILES * side + F.floor(rank / TILES))
            .drop("part", "row", "offset")), side


def known_pairs(tiles: DataFrame, pairs: DataFrame, side: int) -> DataFrame:
    """The stretches whose tiles hold frequent pairs, each with the places and ids of these."""
    cell = (F.col("a") % side * side + F.col("b") % side).alias("cell")
    frequent = (pairs.groupBy((F.shiftleft(F.floor(F.col("a") / side), 32) + F.floor(F.col("b") / side)).alias("tile"))
                .agg(F.collect_list(F.struct(cell, "id")).alias("frequent")))
    return (tiles.unionByName(frequent, allowMissingColumns=True)
            .repartition("tile").sortWithinPartitions("tile", F.asc_nulls_first("stretch"))
            .mapInArrow(find_known, KNOWN_SCHEMA).groupBy("stretch").agg(F.flatten(F.collect_list("known")).alias("known")))


def frequent_phrases(documents: DataFrame, min_count: int, longest: int) -> tuple[list[DataFrame], DataFrame]:
    """Frequent phrases by number of words, from 1 to ``longest``, and all word occurrences by language.

    Phrases have lang, phrase, f (occurrences) and id; those of two words and more
    also a and b, the ids of the phrases without their last and their first word.
    """
    texts = documents.select(F.coalesce(documents["lang"].cast("string"), F.lit("und")).alias("lang"), documents["text"])
    stretches = stored(texts.mapInArrow(number_words, WORDS_SCHEMA), "words", group_rows=STRETCH_ROWS)
    words = stored(listed_items(stretches).groupBy("lang", F.col("word").alias("phrase")).agg(F.sum("n").alias("f")), "word-counts")
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    level, side = numbered(words.where(F.col("f") >= min_count), "phrases-1", WORD_TILE)
    levels = [level]
    stretches = looked_up(stretches, levels[0].select("lang", F.col("phrase").alias("word"), "id"), ["lang", "word"],
                          F.when(F.col("id").isNotNull(), F.struct("place", "id")))
    for size in range(2, longest + 1):
        stretches = stored(stretches.select("stretch", "steps", "numbers", "known").mapInArrow(pair_neighbours(side), PAIRS_SCHEMA),
                           f"pairs-{size}", batch_rows=STRETCH_ROWS, group_rows=STRETCH_ROWS)
        tiles = listed_items(stretches).drop("place")
        pairs = (tiles.select("tile", "size", "cells").repartition("tile").sortWithinPartitions("tile")
                 .mapInArrow(frequent_pairs(min_count, side), "a long, b long, f long"))
        first = levels[-1].select(F.col("id").alias("a"), "lang", F.col("phrase").alias("first"))
        rest = levels[-1].select(F.col("id").alias("b"), F.substring_index("phrase", " ", -1).alias("last"))
        level, next_side = numbered(pairs.join(first, "a").join(rest, "b").select(
            "lang", F.concat_ws(" ", "first", "last").alias("phrase"), "f", "a", "b"), f"phrases-{size}", PHRASE_TILE)
        levels.append(level)
        if size < longest:
            stretches = stretches.join(known_pairs(tiles, level, side), "stretch")
        side = next_side
    return levels, totals


def collocations(documents: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language by how much their words attract each other.

    ``documents`` needs text and lang and may have any other columns. A null text
    is empty, a null lang is ``und``. A-Z count as lower case. Texts are cut into pieces at
    line ends and ``.,;:!?``, and pieces into words at spaces and tabs; phrases
    of 2 to ``longest`` words lie within a piece and occur ``min_count`` times or more.
    Repeated rows count each time.

    Cut after some word, a phrase with a occurrences has parts with l and r of them.
    Of n words it scores floor(1000 * a * n / (l * r)), at the cut that scores
    lowest (the first of equal ones). A phrase that always stands within one longer
    frequent phrase is left out. Returns lang, rank, phrase, a, l, r, n and score.
    """
    levels, totals = frequent_phrases(documents, min_count, longest)
    longer = [level.select(F.explode(F.array("a", "b")).alias("id"), "f").groupBy("id").agg(F.max("f").alias("within"))
              for level in levels[2:]]
    open_phrases = [level.join(above, "id", "left").where("within is null or within < f")
                    for level, above in zip(levels[1:-1], longer)] + [levels[-1]]
    phrases = reduce(DataFrame.unionByName, [p.select("lang", "phrase", F.col("f").alias("a"), F.lit(size).alias("size"))
                                             for size, p in enumerate(open_phrases, 2)])
    parts = reduce(DataFrame.unionByName, [level.select("lang", "phrase", "f") for level in levels[:-1]])
    cuts = (phrases.select("*", F.explode(F.expr("sequence(1, size - 1)")).alias("cut"))
            .withColumns({"left": F.expr("substring_index(phrase, ' ', cut)"),
                          "right": F.expr("substring_index(phrase, ' ', cut - size)")})
            .join(parts.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"])
            .join(parts.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"])
            .join(totals, "lang")
            # Decimals of up to 38 digits hold the products exactly.
            .withColumn("score", F.expr("(cast(a as decimal(17, 0)) * cast(n as decimal(17, 0)) * 1000BD)"
                                        " div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")))
    scored = (cuts.groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r", "n")).alias("best"))
              .select("lang", "phrase", "best.*"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def collocations_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases that stand out in each language of the table."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))
