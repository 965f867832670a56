"""Remove lines that an earlier line already says, up to a few edits or one changed place.

Equal lines are found by hash. Two longer lines count as nearly equal if they are
within MAX_EDITS edits, wherever these are, or differ in one place only, such as a
changed word, that takes up at most 1 / PLACE_PARTS of the shorter line.

Of MAX_EDITS + 1 pieces of a line, some piece i survives with at most i edits before
it and MAX_EDITS - i after it, so it is found near its place, counted from the nearer
end. One changed place leaves the first or the last piece whole. Lines that meet under
a piece are then verified. As a corpus grows, ever more variants of a common line meet
under each of its pieces, so two small marks of each line tell most of them apart before
their texts are compared. Everything is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heliokit.llm.repeats import same
from heliokit.llm.storage import stored

MAX_EDITS = 2
PLACE_PARTS = 8
#: Shorter lines are compared for equality only.
MIN_CHARS = 24
#: Lines whose lengths differ by less than this factor have pieces of one size, or of two neighbouring ones.
LEVEL = 1.3


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, though lambdas in ``use`` read it at every step."""
    return F.transform(F.array(value), use)[0]


def level(chars: Column) -> Column:
    return F.floor(F.log(LEVEL, F.greatest(chars, F.lit(1)))).cast("int")


def shortest_with_place(length: Column) -> Column:
    """The length of the shortest line that can differ in one place only from one of ``length``."""
    return F.ceil(length * PLACE_PARTS / (PLACE_PARTS + 1))


def segment_keys(line: Column, length: Column, max_edits: int) -> Column:
    """Keys under which any two lines that ``nearly_equal`` accepts meet at least once."""
    def keys(shortest: Column, pieces: list[int]) -> Column:
        """Keys of the pieces, in the sizes for partners of ``shortest`` to ``length`` characters."""
        def of(n: Column) -> Column:
            share = min(1 / (max_edits + 1), (1 - 1 / PLACE_PARTS) / 2)
            size = F.floor(F.pow(F.lit(LEVEL), n) * share).cast("int")
            out = []
            for i in pieces:
                moved = min(i, max_edits - i)
                start = size * i if 2 * i <= max_edits else length - size * (max_edits - i + 1)
                out += [F.xxhash64(n, F.lit(i), F.substring(line, start + 1 + shift, size)) for shift in range(-moved, moved + 1)]
            return F.array(*out)
        return F.flatten(F.transform(F.sequence(level(shortest), level(length)), of))

    ends = keys(F.least(length - max_edits, shortest_with_place(length)), sorted({0, max_edits}))
    return F.array_distinct(F.concat(ends, keys(length - max_edits, list(range(1, max_edits)))) if max_edits > 1 else ends)


def odd_letters(line: Column) -> Column:
    """One bit for each of 64 kinds of characters: whether their number is odd. An edit changes two bits at most."""
    return F.aggregate(F.split(line, ""), F.lit(0).cast("long"), lambda bits, letter: bits.bitwiseXOR(
        F.call_function("shiftleft", F.lit(1).cast("long"), F.ascii(letter) % 64)))


def end_keys(line: Column, length: Column) -> Column:
    """Keys of beginnings and ends taken together. Lines that differ in one place only share at least one.

    Of PLACE_PARTS parts of the shorter line the place takes up one at most, and a
    beginning and an end in whole parts leave out less than two more.
    """
    def of(n: Column) -> Column:
        size = F.floor(F.pow(F.lit(LEVEL), n) / PLACE_PARTS).cast("int")
        parts = PLACE_PARTS - 2
        return F.array(*(F.xxhash64(n, F.lit(i), F.substring(line, F.lit(1), size * i),
                                    F.substring(line, length - size * (parts - i) + 1, size * (parts - i)))
                         for i in range(parts + 1)))
    return F.flatten(F.transform(F.sequence(level(shortest_with_place(length)), level(length)), of))


def may_be_near(one: str, two: str, max_edits: int) -> Column:
    """Whether two lines' marks allow that ``nearly_equal`` accepts them, which takes far longer to tell."""
    changed = F.bit_count(F.col(f"{one}.letters").bitwiseXOR(F.col(f"{two}.letters")))
    return (changed <= 2 * max_edits) | F.arrays_overlap(f"{one}.ends", f"{two}.ends")


def common_prefix(a: Column, b: Column) -> Column:
    """How many characters two texts have in common at the start, found by halving steps."""
    def within(shortest: Column) -> Column:
        def longer(n: Column, power: Column) -> Column:
            step = F.call_function("shiftleft", F.lit(1), power)
            fits = n + step <= shortest
            return n + F.when(fits & (F.substring(a, n + 1, step) == F.substring(b, n + 1, step)), step).otherwise(0)
        powers = F.sequence(F.floor(F.log2(shortest + 1)).cast("int"), F.lit(0), F.lit(-1))
        return F.aggregate(powers, F.lit(0), longer)
    return bind(F.least(F.length(a), F.length(b)), within)


def between_common_ends(a: Column, b: Column) -> Column:
    """What differs between the common ends of two texts, as a struct of a and b."""
    def rest(x: Column, n: Column) -> Column:
        return F.reverse(F.substring(x, n + 1, F.length(x)))

    def cut(x: Column, y: Column) -> Column:
        return bind(common_prefix(x, y), lambda n: F.struct(rest(x, n).alias("a"), rest(y, n).alias("b")))
    return bind(cut(a, b), lambda e: cut(e["a"], e["b"]))


def within_edits(a: Column, b: Column, max_edits: int) -> Column:
    """Whether two texts are within ``max_edits`` edits."""
    return (F.abs(F.length(a) - F.length(b)) <= max_edits) & (F.levenshtein(a, b, max_edits) >= 0)


def nearly_equal(a: Column, b: Column, max_edits: int) -> Column:
    """Whether two texts are within ``max_edits`` edits or differ in one place of at most 1 / PLACE_PARTS of the shorter."""
    shorter, longer = F.least(F.length(a), F.length(b)), F.greatest(F.length(a), F.length(b))
    place = bind(between_common_ends(a, b), lambda middle: F.greatest(F.length(middle["a"]), F.length(middle["b"])) * PLACE_PARTS <= shorter)
    return within_edits(a, b, max_edits) | ((longer - shorter <= shorter / PLACE_PARTS) & place)


def drop_repeated_lines(documents: DataFrame, max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """Keep only the first of equal or nearly equal lines in a corpus.

    ``documents`` needs doc_id and text and may have any other columns. Lines end
    with a line feed and come in the order of doc_id and place. A line goes if an
    equal line, or one that ``nearly_equal`` accepts, stands before it, whether or
    not that one stays. Lines shorter than ``min_chars`` characters go only if an
    equal line stands before them, as a few edits make other lines of them. Blank
    lines always stay. Null texts stay null; rows of equal id and text count as one.

    Returns the input's columns, with what is left as text, in the struct
    ``document``, and n_lines and n_removed.
    """
    rows = documents.select(F.struct(*(documents[f"`{c}`"] for c in documents.columns)).alias("document"),
                            documents["doc_id"].cast("long").alias("doc_id"), F.hash(documents["text"]).alias("version"))
    text = F.col("document.text")
    length = F.length("line")
    lines = stored(
        rows.select("doc_id", "version", F.posexplode(F.split(text, "\n")).alias("place", "line"))
        .where(F.col("line").rlike(r"(?U)\S"))
        .select("doc_id", "version", "place", F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2"),
                F.when(length >= min_chars, segment_keys(F.col("line"), length, max_edits)).alias("keys")), "lines")
    first = F.struct("doc_id", "version", "place")
    filed = lines.select("doc_id", "version", "place", "h1", "h2", F.explode("keys").alias("key"))
    shared = filed.groupBy("key").agg(F.min("h1").alias("low"), F.max("h1").alias("high")).where("low <> high").select("key")
    met = stored(filed.join(shared, "key").groupBy("key", "h1", "h2").agg(F.min(first).alias("first")), "met-lines")

    # The texts of the lines that met others, each from its first place.
    wanted = met.select("h1", "h2", "first.*").distinct()
    places = wanted.groupBy("doc_id", "version").agg(F.collect_set(F.struct("place", "h1", "h2")).alias("places"))
    texts = (rows.join(places, same(rows, places, ["doc_id", "version"]))
             .select(F.split(text, "\n").alias("all"), F.explode("places").alias("at"))
             .select("at.h1", "at.h2", F.get("all", F.col("at.place")).alias("line")))
    texts = stored(texts.dropDuplicates(["h1", "h2"])
                   .select("*", odd_letters(F.col("line")).alias("letters"), end_keys(F.col("line"), length).alias("ends")), "met-texts")
    # Few bytes but many comparisons: a fixed number of partitions keeps Spark from joining them in one task.
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = met.join(texts, ["h1", "h2"]).repartition(parts, "key")
    one, two = met.alias("one"), met.alias("two")
    # Whether any earlier line is near is enough, so each line stops at its first match.
    near = (two.join(one, (F.col("one.key") == F.col("two.key")) & (F.col("one.first") < F.col("two.first"))
                     & may_be_near("one", "two", max_edits) & nearly_equal(F.col("one.line"), F.col("two.line"), max_edits), "left_semi")
            .select("h1", "h2").distinct().withColumn("near", F.lit(True)))

    fates = (lines.groupBy("h1", "h2").agg(F.min(first).alias("first"), F.count("*").alias("copies"))
             .join(near, ["h1", "h2"], "left").where("copies > 1 or near"))
    gone = (lines.drop("keys").join(fates, ["h1", "h2"])
            .where(F.col("near") | ~first.eqNullSafe(F.col("first")))
            .groupBy("doc_id", "version").agg(F.collect_set("place").alias("gone")))
    split = F.split(text, "\n")
    places = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), F.col("gone"))
    kept = bind(split, lambda all_lines: F.transform(places, lambda i: F.get(all_lines, i)))
    return (rows.join(gone, same(rows, gone, ["doc_id", "version"]), "left")
            .select(F.when(F.col("gone").isNull(), F.col("document"))
                    .otherwise(F.col("document").withField("text", F.array_join(kept, "\n"))).alias("document"),
                    F.coalesce(F.size(split), F.lit(0)).alias("n_lines"),
                    F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).alias("n_removed")))


def repeated_lines_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's text without lines that the corpus held before."""
    return (drop_repeated_lines(spark.read.parquet(f"{tables_dir}/documents.parquet"))
            .select("document.doc_id", "n_lines", "n_removed", "document.text"))
