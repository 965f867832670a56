"""Find benchmark questions in a corpus, also with other numbers, names and units.

Numbers, names and units become typed placeholders, so a question keeps its
template when its values change. Windows of template words are matched by a hash
join. A match stands if one and the same value in the question always meets one
and the same value in the document.

A capital at the start of a sentence may or may not mean a name, so texts are read
both ways, and each reading is matched with its own kind.

Questions that are short, or made mostly of numbers and names, have no template to
speak of. So windows of the words themselves are matched as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliokit.llm.storage import stored
from heliokit.llm.windows import Sums, mix, split_words, text_slices

WINDOW_WORDS = 6
MIN_SHARE = 0.5
#: Bits of the filter that spares the join most windows; its size never grows.
FILTER_BITS = 24
KEPT_WORDS = 300_000

EDGES = ".,;:!?\"'()[]{}«»“”‘’…"
#: Units of length, mass, volume, time, money, temperature, speed and energy.
UNITS = frozenset("""
mm cm m km inch inches foot feet yard yards mile miles metre metres meter meters
mg g kg gram grams kilogram kilograms ounce ounces pound pounds ton tons tonne tonnes
ml l litre litres liter liters gallon gallons cup cups
s second seconds minute minutes hour hours day days week weeks month months year years
cent cents dollar dollars euro euros pence percent %
degree degrees celsius fahrenheit kelvin mph kph watt watts kw kwh volt volts joule joules
""".split())

LITERAL, NUMBER, UNIT = range(3)
NAME = 3
#: How a window is read: as template, as plain words, or as template with names at the start of sentences.
TEMPLATE, PLAIN, NAMES_FIRST = range(3)
#: Keep the windows of each reading apart.
SALTS = np.array([0, 0x5851F42D4C957F2D, 0x2545F4914F6CDD1D], np.uint64)
CAPITAL, ENDS = 4, 8


class Templates(dict):
    """What a word (bytes) is in a template: a hash over four bits of kind and shape."""

    def __missing__(self, word: bytes) -> int:
        text = word.decode("utf-8", "replace")
        core = text.strip(EDGES) or text
        kind = NUMBER if any(c.isdigit() for c in core) else UNIT if core.lower() in UNITS else LITERAL
        shape = kind | CAPITAL * core[0].isupper() | ENDS * (text.rstrip("\"')]}»”’")[-1:] in (".", "!", "?"))
        out = xxhash.xxh64_intdigest(core.lower().encode("utf-8", "replace")) & ~15 | shape
        if len(self) >= KEPT_WORDS:
            self.clear()
        self[word] = out
        return out


_templates = Templates()


def places_of(starts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, place in the row and place in the slice of each window of ``window`` words."""
    counts = np.maximum(np.diff(starts) - window + 1, 0)
    row = np.repeat(np.arange(len(counts)), counts)
    at = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    return row, at, starts[row] + at


def passes(prints: np.ndarray, allowed: np.ndarray | None) -> np.ndarray:
    """Which hashes the bit filter over their highest FILTER_BITS bits lets through."""
    if allowed is None:
        return np.ones(len(prints), bool)
    high = prints >> np.uint64(64 - FILTER_BITS)
    return (allowed[(high >> np.uint64(6)).astype(np.int64)] >> (high & np.uint64(63)) & np.uint64(1)) > 0


def batch_of(part, row: np.ndarray, at: np.ndarray, prints: np.ndarray, slots: np.ndarray, reading: int) -> pa.RecordBatch:
    own = part.rows.select(["id", "version"]).take(pa.array(row))
    ends = pa.array(np.arange(len(row) + 1, dtype=np.int32) * slots.shape[1])
    return pa.RecordBatch.from_arrays(
        [*own.columns, pa.array(at.astype(np.int32)), pa.array(np.full(len(row), reading, np.int32)), pa.array(prints.view(np.int64)),
         pa.ListArray.from_arrays(ends, pa.array(slots.ravel()))], names=["id", "version", "at", "reading", "print", "slots"])


def text_windows(part, window: int, allowed: np.ndarray | None, lengths: list[int] | None) -> Iterator[pa.RecordBatch]:
    """Windows of template words with at least half of them literal, in both readings, and windows of plain words.

    Plain windows have each of ``lengths`` words; without it, ``window`` words or
    all words of a shorter text.
    """
    words = split_words(part.data, part.starts)
    data = part.data.tobytes()
    packed = np.fromiter((_templates[data[a:b]] for a, b in zip(words.begin.tolist(), words.end.tolist())),
                         np.uint64, len(words.begin))
    shape = (packed & np.uint64(15)).astype(np.int64)
    begins = np.zeros(len(packed) + 1, bool)
    begins[words.starts] = True
    begins[1:] |= (shape & ENDS) > 0
    value = packed & ~np.uint64(15)
    row, at, place = places_of(words.starts, window)
    for reading in (TEMPLATE, NAMES_FIRST):
        kind = shape & 3
        kind[(kind == LITERAL) & ((shape & CAPITAL) > 0) & ((reading == NAMES_FIRST) | ~begins[:-1])] = NAME
        prints = Sums(mix(np.where(kind == LITERAL, value, kind.astype(np.uint64)) ^ SALTS[reading])).every(window)
        literal = np.r_[0, np.cumsum(kind == LITERAL)]
        good = 2 * (literal[place + window] - literal[place]) >= window
        good &= passes(prints[place], allowed)
        around = place[good][:, None] + np.arange(window)
        slots = np.where(kind[around] == LITERAL, 0, value[around].view(np.int64)) if good.any() else np.zeros((0, window), np.int64)
        yield batch_of(part, row[good], at[good], prints[place[good]], slots, reading)
    sums = Sums(mix(value ^ SALTS[PLAIN]))
    sizes = np.diff(words.starts)
    for length in range(1, window + 1) if lengths is None else lengths:
        prints = sums.every(length)
        row, at, place = places_of(words.starts, length)
        good = passes(prints[place], allowed)
        if lengths is None:
            good &= np.minimum(sizes[row], window) == length
        yield batch_of(part, row[good], at[good], prints[place[good]], np.zeros((good.sum(), 0), np.int64), PLAIN)


def windows_of(texts: DataFrame, window: int, allowed=None, lengths: list[int] | None = None) -> DataFrame:
    """Windows of ``texts`` (id, version, text), those that the broadcast filter lets through."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                yield from text_windows(part, window, None if allowed is None else allowed.value, lengths)
    return texts.mapInArrow(run, "id long, version int, at int, reading int, print long, slots array<long>")


def bit_filter(windows: DataFrame) -> np.ndarray:
    """A filter of 2**FILTER_BITS bits, set where ``windows`` has hashes; Spark sends at most its 2 MB."""
    high = F.shiftrightunsigned("print", 64 - FILTER_BITS)
    cells = windows.groupBy(F.shiftright(high, 6).cast("int").alias("cell")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(print, {64 - FILTER_BITS}) & 63 as int))")).alias("bits"))
    out = np.zeros(1 << FILTER_BITS - 6, np.int64)
    for cell, bits in cells.collect():
        out[cell] = bits
    return out.view(np.uint64)


def find_benchmark(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                   min_share: float = MIN_SHARE) -> DataFrame:
    """Pairs of documents and the benchmark items that they hold.

    ``documents`` needs doc_id and text, ``benchmark`` item_id and text; other
    columns are ignored. An item is found if at least ``min_share`` of its windows
    of ``window`` template words stand in the document in their order, with
    placeholders filled consistently. Where most of its windows have a template even if
    each capital at the start of a sentence is a placeholder, these windows count as well.
    It is also found if all its words stand there,
    whatever their case and punctuation; where under half of its windows have a
    template, ``min_share`` of its windows of plain words are enough. Items without
    words or without an id match nothing. Repeated rows count once.

    Returns doc_id, version (``hash(text)``, tells rows of one id apart), item_id
    and share.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("id"), F.hash("text").alias("version"), "text").distinct()
    known = stored(windows_of(items, window), "benchmark-windows")
    allowed = documents.sparkSession.sparkContext.broadcast(bit_filter(known))
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), F.hash("text").alias("version"), "text")
    item = ["item_id", "item_version", "item_reading"]
    sizes = (known.groupBy(F.col("id").alias("item_id"), F.col("version").alias("item_version"))
             .agg(*(F.count_if(F.col("reading") == reading).alias(f"windows_{reading}") for reading in (TEMPLATE, PLAIN, NAMES_FIRST))))
    known = known.select(F.col("id").alias("item_id"), F.col("version").alias("item_version"), F.col("reading").alias("item_reading"), "print",
                         F.col("at").alias("item_at"), F.col("slots").alias("item_slots"))
    short = F.size(F.filter(F.split("text", "[ \\t-\\r]+"), lambda word: word != ""))
    lengths = [r[0] for r in items.select(F.least(short, F.lit(window)).alias("n")).where("n > 0").distinct().collect()]
    met = windows_of(texts, window, allowed, lengths).join(known, "print")
    pairs = F.filter(F.arrays_zip("item_slots", "slots"), lambda p: p["item_slots"] != 0)
    aligned = (met.groupBy("id", "version", *item, (F.col("at") - F.col("item_at")).alias("shift"))
               .agg(F.collect_set("item_at").alias("places"), F.array_distinct(F.flatten(F.collect_set(pairs))).alias("pairs"))
               .where(F.size(F.array_distinct("pairs.item_slots")) == F.size("pairs")))
    found = (aligned.groupBy("id", "version", *item)
             .agg(F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("found"))
             .join(sizes, item[:2]))
    plain = F.col("item_reading") == PLAIN
    windows = F.when(plain, F.col(f"windows_{PLAIN}")).when(F.col("item_reading") == TEMPLATE, F.col(f"windows_{TEMPLATE}"))
    share = F.col("found") / windows.otherwise(F.col(f"windows_{NAMES_FIRST}"))
    whole = plain & (2 * F.col(f"windows_{TEMPLATE}") >= F.col(f"windows_{PLAIN}"))
    # Of an item that is mostly names and numbers in this reading, too little is left to tell it by.
    found = found.where((F.col("item_reading") != NAMES_FIRST) | (2 * F.col(f"windows_{NAMES_FIRST}") >= F.col(f"windows_{PLAIN}")))
    return (found.withColumn("share", share).where(F.col("share") >= F.when(whole, 1.0).otherwise(min_share))
            .groupBy(F.col("id").alias("doc_id"), "version", "item_id").agg(F.max("share").alias("share")))


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items and how much of them was found."""
    return find_benchmark(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                          spark.read.parquet(f"{tables_dir}/benchmark.parquet")).select("doc_id", "item_id", "share")
