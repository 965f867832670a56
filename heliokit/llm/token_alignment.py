"""Align the tokens that two tokenizers give for the same texts.

Both give tokens whose bytes, joined, are a space and the text, so tokens are aligned
by the byte offsets at which they end. Most stretches are one to one: there, both
lists of ends agree at the current shift between their indexes, and probes that
double in length jump along that diagonal. Where they disagree, the side that is
behind moves on until both end together again, which shifts the diagonal.

Both tokenizers end a token before a space that follows other text. What lies between
two such places, mostly a word, is aligned when a task first meets it, and kept.

Tokens that end together are linked. How often two token ids are linked in
the whole corpus tells which token of one vocabulary stands for which of the other.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from heliokit.llm.items import listed, listed_items, looked_up, stretch_ids, structs
from heliokit.llm.storage import stored
from heliokit.llm.windows import text_slices

#: Bytes of text whose links are numbered together.
STRETCH_BYTES = 2 << 20
#: Aligned parts after which those not met lately are forgotten, and the longest that are kept, in bytes.
KEPT_PARTS = 60_000
LONGEST_KEPT = 64
#: Parts that are encoded and aligned at a time.
CHUNK = 16_384
WHITE = [chr(c).encode() for c in range(0x3001) if chr(c).isspace()]

ALIGNED_SCHEMA = ("stretch long, documents array<struct<doc_id:long,n_a:long,n_b:long,n_groups:long,n_parts:int,groups:string>>, "
                  "parts array<int>, part_links array<int>, links array<int>, items array<struct<a:int,b:int,n:long>>")
RESULT_SCHEMA = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
                 "groups string")


def common_ends(ends_a: list[int], ends_b: list[int]) -> tuple[list[int], list[int]]:
    """How many tokens of each side lie before each offset at which both sides end one.

    Both lists ascend and have the same last value.
    """
    i, j, size = 0, 0, len(ends_a)
    cuts_a, cuts_b = [], []
    while i < size:
        step = 1
        while step:
            stretch = ends_a[i:i + step]
            if stretch and stretch == ends_b[j:j + step]:
                cuts_a += range(i + 1, i + len(stretch) + 1)
                cuts_b += range(j + 1, j + len(stretch) + 1)
                i += len(stretch)
                j += len(stretch)
                step *= 2
            else:
                step //= 2
        if i < size:
            a, b = ends_a[i], ends_b[j]
            while a != b:
                if a < b:
                    i += 1
                    a = ends_a[i]
                else:
                    j += 1
                    b = ends_b[j]
            i += 1
            j += 1
            cuts_a.append(i)
            cuts_b.append(j)
    return cuts_a, cuts_b


#: An aligned part: its tokens by A and by B, its groups, and its links as 64-bit numbers. One that a
#: tokenizer does not give back byte for byte has no tokens.
Part = tuple[int, int, str, bytes]
LACKING = (0, 0, "", b"")


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable characters of Latin-1 stand for themselves, the characters from
    U+0100 on for the other bytes in ascending order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


@cache
def digits(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The decimal digits of 0 to ``size`` - 1, each with room for one sign after them, and their number."""
    texts = [str(i).encode() for i in range(size)]
    width = len(texts[-1]) + 1
    return np.frombuffer(b"".join(t.ljust(width) for t in texts), np.uint8).reshape(size, width), np.array([len(t) for t in texts])


def write_groups(a: np.ndarray, b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray) -> tuple[str, np.ndarray]:
    """The groups between common ends as ``a1,a2|b1;a3|b2,b3;``, and where each token begins in that."""
    table, lengths = digits(1 << int(max(a.max(), b.max())).bit_length())
    size_a, size_b = np.diff(cuts_a, prepend=0), np.diff(cuts_b, prepend=0)
    place_a = np.arange(len(a)) + np.repeat(cuts_b - size_b, size_a)
    place_b = np.arange(len(b)) + np.repeat(cuts_a, size_b)
    ids, signs = np.empty(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
    ids[place_a], ids[place_b] = a, b
    signs[place_a[cuts_a - 1]], signs[place_b[cuts_b - 1]] = ord("|"), ord(";")
    out, length = table[ids], lengths[ids]
    out[np.arange(len(ids)), length] = signs
    return out[np.arange(out.shape[1]) <= length[:, None]].tobytes().decode(), np.r_[0, np.cumsum(length + 1)]


class Aligner:
    """Both tokenizers, and the parts that they have met."""

    def __init__(self, byte_level_path: str, piece_path: str):
        # Spark runs one task for each core already.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.byte_level = Tokenizer.from_file(byte_level_path)
        self.byte_level.encode_special_tokens = True
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        alphabet, vocabulary = byte_alphabet(), self.byte_level.get_vocab(False)
        self.bytes_a = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            if alphabet.keys() >= set(token):
                self.bytes_a[i] = bytes(map(alphabet.get, token))
        self.bytes_b = [bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode()
                        for i, piece in enumerate(map(self.pieces.id_to_piece, range(self.pieces.get_piece_size())))]
        self.lengths = [np.array([len(t) for t in tokens]) for tokens in (self.bytes_a, self.bytes_b)]
        # Parts move on from ``earlier`` when they are met again; the others go with it.
        self.earlier, self.known = {}, {}

    def align(self, parts: list[bytes], tokens: list[tuple[list[int], list[int]]]) -> list[Part]:
        """Parts with their tokens, laid end to end and aligned in one go."""
        a, b = (np.fromiter(chain.from_iterable(t[side] for t in tokens), np.int64) for side in (0, 1))
        whole = b"".join(parts)
        if any(b"".join(map(names.__getitem__, ids.tolist())) != whole for names, ids in ((self.bytes_a, a), (self.bytes_b, b))):
            same = [b"".join(map(self.bytes_a.__getitem__, i)) == part == b"".join(map(self.bytes_b.__getitem__, j))
                    for part, (i, j) in zip(parts, tokens)]
            aligned = iter(self.align([p for p, s in zip(parts, same) if s], [t for t, s in zip(tokens, same) if s]))
            return [next(aligned) if s else LACKING for s in same]
        if not parts:
            return []
        cuts_a, cuts_b = map(np.array, common_ends(*(np.cumsum(n[ids]).tolist() for n, ids in zip(self.lengths, (a, b)))))
        text, begins = write_groups(a, b, cuts_a, cuts_b)
        n_a, n_b = (np.fromiter((len(t[side]) for t in tokens), np.int64, len(tokens)) for side in (0, 1))
        ends = begins[np.r_[0, np.cumsum(n_a + n_b)]].tolist()
        at = (8 * np.r_[0, np.searchsorted(cuts_a, np.cumsum(n_a), "right")]).tolist()
        links = (a[cuts_a - 1] << 32 | b[cuts_b - 1]).tobytes()
        return [(i, j, text[ends[k]:ends[k + 1] - 1], links[at[k]:at[k + 1]])
                for k, (i, j) in enumerate(zip(n_a.tolist(), n_b.tolist()))]

    def parts(self, contents: list[bytes]) -> list[Part]:
        """The aligned parts, each a space and its content."""
        found = {c: self.earlier[c] for c in contents if c in self.earlier and c not in self.known}
        self.known.update(found)
        new = [c for c in contents if c not in self.known]
        fresh = {}
        for start in range(0, len(new), CHUNK):
            chunk = new[start:start + CHUNK]
            texts = [c.decode() for c in chunk]
            a = [e.ids for e in self.byte_level.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)]
            # The piece model adds the first space itself, but nothing to an empty text.
            b = [ids or [self.pieces.piece_to_id("▁")] for ids in self.pieces.encode(texts, num_threads=1)]
            fresh.update(zip(chunk, self.align([b" " + c for c in chunk], list(zip(a, b)))))
        aligned = [fresh[c] if c in fresh else self.known[c] for c in contents]
        self.known.update((c, part) for c, part in fresh.items() if len(c) <= LONGEST_KEPT)
        if len(self.known) > KEPT_PARTS:
            self.earlier, self.known = self.known, {}
        return aligned


@cache
def shared_aligner(byte_level_path: str, piece_path: str) -> Aligner:
    return Aligner(byte_level_path, piece_path)


def split_parts(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    """The parts of texts laid end to end, as numbers of their distinct contents, and each text's first part.

    A part begins with a space that follows something other than white space, which its
    content leaves out; a text's first part lacks that space.
    """
    blank = np.flatnonzero(data == 32)
    offset = blank - starts[np.searchsorted(starts, blank, "right") - 1]
    last = data[blank - 1]
    after_white = (offset == 0) | np.isin(last, [w[0] for w in WHITE if len(w) == 1])
    beyond_ascii = np.flatnonzero((last >= 128) & ~after_white)
    at = blank[beyond_ascii]
    for white in WHITE:
        if len(white) > 1:
            # Beyond ASCII, a character's last bytes tell its length, so none of these reaches into the text before.
            same = np.logical_and.reduce([data[at - k] == byte for k, byte in enumerate(reversed(white), 1)])
            after_white[beyond_ascii[same]] = True
    cuts = blank[~after_white]
    filled = starts[:-1][np.diff(starts) > 0]
    # A space at the end of a text begins an empty content, which comes before the next text's first part.
    begin = np.concatenate([cuts + 1, filled])
    order = np.argsort(begin, kind="stable")
    is_cut = (np.arange(len(begin)) < len(cuts))[order]
    begin = begin[order]
    # A part ends where the next one begins, or one place before if a space lies between.
    end = np.r_[begin[1:] - is_cut[1:], len(data)] if len(begin) else begin
    kept = np.ones(len(data), bool)
    kept[cuts] = False
    contents = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(begin), [
        None, pa.py_buffer(np.r_[0, np.cumsum(end - begin)].astype(np.int64)), pa.py_buffer(data[kept])]).dictionary_encode()
    first = np.r_[0, np.cumsum(np.bincount(np.searchsorted(starts, begin - is_cut, "right") - 1, minlength=len(starts) - 1))]
    return contents.indices.to_numpy(), contents.dictionary.to_pylist(), first


def sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums over runs of ``values``, some of which may be empty."""
    return np.diff(np.r_[0, np.cumsum(values)][np.r_[0, np.cumsum(sizes)]])


def align(byte_level_path: str, piece_path: str, digest: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each stretch's documents with their groups, and the links of their parts."""
    def run(batches):
        aligner, ids = shared_aligner(byte_level_path, piece_path), stretch_ids()
        for batch in batches:
            for stretch in text_slices(batch, size=STRETCH_BYTES):
                numbers, contents, first = split_parts(stretch.data, stretch.starts)
                parts = aligner.parts(contents)
                whole = np.diff(first) > 0
                lacking = np.array([not p[0] for p in parts], bool)[numbers]
                whole &= sums(lacking, np.diff(first)) == 0
                kept = np.repeat(whole, np.diff(first))
                n_parts = np.where(whole, np.diff(first), 0)
                numbers = numbers[kept]
                texts = [p[2] for p in parts]
                groups, at = [], 0
                for n in n_parts.tolist():
                    text = ";".join([texts[i] for i in numbers[at:at + n].tolist()])
                    groups.append(hashlib.sha256(text.encode()).hexdigest() if digest and n else text)
                    at += n
                sizes = np.array([len(p[3]) // 8 for p in parts], np.int32)
                links = np.frombuffer(b"".join([p[3] for p in parts]), np.int64)
                pairs, links = np.unique(links, return_inverse=True)
                used = np.bincount(numbers, minlength=len(parts))
                counts = np.bincount(links, np.repeat(used, sizes), len(pairs)).astype(np.int64)
                n_a, n_b = (np.array([p[side] for p in parts], np.int64)[numbers] for side in (0, 1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([next(ids)]),
                     listed(structs(doc_id=stretch.rows.column("doc_id"), n_a=sums(n_a, n_parts), n_b=sums(n_b, n_parts),
                                    n_groups=sums(sizes[numbers].astype(np.int64), n_parts), n_parts=n_parts.astype(np.int32),
                                    groups=pa.array(groups, pa.string()))),
                     listed(numbers.astype(np.int32)), listed(sizes), listed(links.astype(np.int32)),
                     listed(structs(a=(pairs >> 32).astype(np.int32), b=(pairs & 0xFFFFFFFF).astype(np.int32), n=counts))],
                    names=["stretch", "documents", "parts", "part_links", "links", "items"])
    return run


def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document with its number of links, of best links, and the sum of their counts."""
    for batch in batches:
        for i in range(len(batch)):
            documents = batch.column("documents")[i].values
            parts, part_links, links = (batch.column(c)[i].values.to_numpy() for c in ("parts", "part_links", "links"))
            known = batch.column("known")[i].values
            best, count = np.zeros((2, links.max(initial=-1) + 1), np.int64)
            if known is not None:
                place = known.field("place").to_numpy()
                best[place], count[place] = known.field("best").to_numpy(), known.field("count").to_numpy()
            n_parts = documents.field("n_parts").to_numpy()
            totals = [pa.array(sums(sums(x[links], part_links)[parts], n_parts)) for x in (best, count)]
            names = ["doc_id", "n_a", "n_b", "n_groups"]
            yield pa.RecordBatch.from_arrays(
                [*map(documents.field, names), documents.field("n_groups"), *totals, documents.field("groups")],
                names=[*names, "n_links", "n_best", "count_sum", "groups"])


def align_tokens(documents: DataFrame, byte_level_path: str, piece_path: str, digest: bool = False) -> DataFrame:
    """Groups of tokens that a byte-level BPE (A) and a piece model (B) give for the same bytes.

    ``documents`` needs doc_id and text and may have any other columns. Both tokenizers
    encode a space and the text; special tokens' names in a text are plain text. Cutting
    at each byte offset where tokens of both end gives groups; a group's last tokens are
    linked. A link's count is how often the corpus links its two ids.

    Returns, for each row of the input: doc_id, n_a, n_b, n_groups, n_links, n_best
    (links whose count is the highest of their B id), count_sum (over links) and groups,
    written ``a1,a2|b1;a3|b2,b3``, or with ``digest`` the SHA-256 of that. Texts that are null
    or empty, or that a tokenizer does not give back byte for byte, have no tokens:
    zeros and ''.
    """
    rows = documents.select(documents["doc_id"].cast("long").alias("doc_id"), documents["text"])
    stretches = stored(rows.mapInArrow(align(byte_level_path, piece_path, digest), ALIGNED_SCHEMA), "aligned", group_rows=4)
    pairs = stored(listed_items(stretches).groupBy("a", "b").agg(F.sum("n").alias("count")), "linked-ids")
    highest = F.max("count").over(Window.partitionBy("b"))
    known = looked_up(stretches, pairs.withColumn("best", (F.col("count") == highest).cast("int")), ["a", "b"],
                      F.struct("place", "best", "count"))
    return stored(known.select("documents", "parts", "part_links", "links", "known").mapInArrow(add_up, RESULT_SCHEMA),
                  "token-links", batch_rows=4)


def alignment_report(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How two public tokenizers' tokens for the table's documents correspond."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return (align_tokens(documents, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"), True)
            .withColumnRenamed("groups", "groups_sha256"))
