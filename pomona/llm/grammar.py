"""Token-id files compressed by a pair grammar.

Each shard repeatedly replaces frequent pairs of neighbouring symbols by new
symbols. The rules and the number of ids each symbol expands to are stored with
the symbols, so any range of ids can be decoded without the rest of its text.

File layout, all little-endian: the magic ``PGT2``; seven 64-bit counts (texts,
symbols, rules, first rule's symbol, bytes per symbol, end id, texts without an
id, which come last); the rules as pairs of 32-bit symbols; the 32-bit expansion
length of each rule; per text its id (64-bit), its first symbol and its first
token (one more entry each); the symbols.
The symbol before the first rule's stands for the end of a text.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pomona.llm.tokens import encoder, read_tokenizer
from pomona.llm.words import text_slices
from pomona.session import scratch_path, ship_package, write_scratch
from pomona.sources.store import open_store

MAGIC = b"PGT2"
SHARD_TOKENS = 1 << 20
SHARE = 8  # a round may take this part of the symbol space, so that later, longer pairs find room
RULE_BYTES = 12


@dataclass
class Shard:
    """One file's content; see the module's description for the fields."""

    doc_ids: np.ndarray
    symbols: np.ndarray
    rules: np.ndarray
    first_rule: int
    end: int
    lengths: np.ndarray
    symbol_at: np.ndarray
    token_at: np.ndarray
    unnamed: int = 0

    def to_bytes(self) -> bytes:
        counts = np.array([len(self.doc_ids), len(self.symbols), len(self.rules), self.first_rule,
                           self.symbols.itemsize, self.end, self.unnamed], "<i8")
        return b"".join([MAGIC, counts.tobytes(), self.rules.astype("<u4").tobytes(), self.lengths.astype("<u4").tobytes(),
                         *(x.astype("<i8").tobytes() for x in (self.doc_ids, self.symbol_at, self.token_at)),
                         self.symbols.tobytes()])

    @staticmethod
    def from_bytes(raw: bytes) -> Shard:
        if raw[:4] != MAGIC:
            raise ValueError("not a token grammar file")
        texts, symbols, rules, first, width, end, unnamed = np.frombuffer(raw, "<i8", 7, 4).tolist()
        at, fields = 60, []
        for kind, n in (("<u4", 2 * rules), ("<u4", rules), ("<i8", texts), ("<i8", texts + 1), ("<i8", texts + 1),
                        (f"<u{width}", symbols)):
            fields.append(np.frombuffer(raw, kind, n, at))
            at += fields[-1].nbytes
        pairs, lengths, ids, symbol_at, token_at, body = fields
        return Shard(ids, body, pairs.reshape(-1, 2), first, end, lengths, symbol_at, token_at, unnamed)

    def expansions(self) -> tuple[np.ndarray, np.ndarray]:
        """The ids of every symbol, one after the other, and where each begins."""
        size = np.concatenate([np.ones(self.first_rule, np.int64), self.lengths.astype(np.int64)])
        at = np.concatenate([[0], np.cumsum(size)])
        flat = np.empty(int(at[-1]), np.uint32)
        flat[:self.first_rule] = np.arange(self.first_rule)
        flat[self.first_rule - 1] = self.end
        for rule, (a, b) in enumerate(self.rules.tolist()):  # a rule only uses earlier symbols
            start = at[self.first_rule + rule]
            flat[start:start + size[a]] = flat[at[a]:at[a + 1]]
            flat[start + size[a]:start + size[a] + size[b]] = flat[at[b]:at[b + 1]]
        return flat, at

    def decode(self) -> np.ndarray:
        """All ids of the shard."""
        flat, at = self.expansions()
        begin, size = at[self.symbols], np.diff(at)[self.symbols]
        before = np.cumsum(size) - size
        return flat[np.repeat(begin - before, size) + np.arange(int(size.sum()))]

    def read(self, text: int, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` up to before ``stop`` of one text, expanding only the symbols that cover them."""
        body = self.symbols[self.symbol_at[text]:self.symbol_at[text + 1]]
        size = np.concatenate([np.ones(self.first_rule, np.int64), self.lengths])[body]
        after = np.cumsum(size)
        a, b = np.searchsorted(after, start, side="right"), np.searchsorted(after, stop, side="left") + 1
        out, todo = [], body[a:b][::-1].tolist()
        while todo:
            s = todo.pop()
            if s < self.first_rule:
                out.append(self.end if s == self.first_rule - 1 else s)
            else:
                todo += self.rules[s - self.first_rule][::-1].tolist()
        skip = start - int(after[a - 1] if a else 0)
        return np.array(out[skip:skip + max(0, stop - start)], np.uint32)


def compress(doc_ids: np.ndarray, ids: np.ndarray, offsets: np.ndarray, vocabulary: int, unnamed: int = 0) -> Shard:
    """Build the grammar of one shard; each text ends with the same id, its end. The last ``unnamed`` texts have no doc_id.

    Each round counts all neighbouring pairs, gives the most frequent ones a rule each
    and replaces all occurrences that don't overlap a more frequent one. Rounds go on until no pair saves more than
    its rule takes or all symbols are in use. Rules never cross the end of a text.
    """
    close = vocabulary  # texts end with a symbol of their own
    first = vocabulary + 1
    limit = 1 << 16 if first < 60_000 else first + (1 << 17)
    kind, pair_kind, bits = (np.uint16, np.uint32, 16) if limit == 1 << 16 else (np.uint32, np.uint64, 32)
    s, end = ids.astype(kind), int(ids[offsets[1] - 1])
    s[offsets[1:] - 1] = close
    n = len(s)
    s = np.append(s, kind(close))
    # replaced pairs leave holes, so later rounds only visit the pairs that may still be frequent
    following, previous, hole = np.arange(1, n + 2), np.arange(-1, n), np.zeros(n + 1, bool)
    rules, size = [], np.concatenate([np.ones(first, np.int64), np.zeros(limit - first, np.int64)])
    least, rank = RULE_BYTES // s.itemsize + 1, np.zeros(n + 1, np.int32)
    place = np.flatnonzero((s[:-1] != close) & (s[1:] != close))
    while len(rules) < limit - first:
        room = min((limit - first) // SHARE, limit - first - len(rules))
        left, right = s.take(place), s.take(following.take(place))
        code, counted = (left.astype(pair_kind) << pair_kind(bits)) | right, np.ones(len(place), bool)
        twin = np.flatnonzero(left == right)  # in a run of one symbol every other pair counts
        if len(twin):
            number = np.arange(len(twin))
            begins = np.append(True, previous[place[twin[1:]]] != place[twin[:-1]])
            counted[twin[(number - np.maximum.accumulate(np.where(begins, number, 0))) % 2 == 1]] = False
        pairs = np.sort(code[counted])
        begin = np.flatnonzero(np.diff(pairs, prepend=~pairs[:1]))
        count = np.diff(begin, append=len(pairs))
        often = count >= least
        pair, count = pairs[begin[often]], count[often]
        best = np.lexsort((pair, -count))[:room][::-1]
        if not len(best):
            break
        # which pair a code is, by a hash: -1 for one that is frequent but not among the best, 0 for one that stays rare
        slot, known, picked = pair_kind(2 * bits - 20), np.zeros(1 << 20, np.int32), np.append(pair[:1], pair[best])
        known[(pair * pair_kind(0x9E3779B1)) >> slot] = -1
        known[(picked[1:] * pair_kind(0x9E3779B1)) >> slot] = np.arange(1, len(picked))  # the most frequent come last and win
        weight = known.take((code * pair_kind(0x9E3779B1)) >> slot)
        spot = np.flatnonzero(weight > 0)
        spot = spot[counted[spot] & (picked[weight[spot]] == code[spot])]
        often, weight, spot = weight != 0, weight[spot], place[spot]
        rank[spot] = weight
        wins = (weight > rank[previous[spot]]) & (weight >= rank[following[spot]])
        rank[spot] = 0
        at, weight = spot[wins], weight[wins]
        pays = np.flatnonzero(np.bincount(weight, minlength=len(picked)) >= least)[::-1]  # always the most frequent pair
        new = np.zeros(len(picked), kind)
        new[pays] = first + len(rules) + np.arange(len(pays))
        a, b = (picked[pays] >> pair_kind(bits)).astype(np.int64), (picked[pays] & pair_kind((1 << bits) - 1)).astype(np.int64)
        used = new[weight] > 0
        at, weight = at[used], weight[used]
        gone = following[at]
        s[at], hole[gone] = new[weight], True
        following[at] = following[gone]
        previous[following[at]] = at
        before = previous[at]
        changed = np.concatenate([at, before[(before >= 0) & (before != np.append(-1, at[:-1]))]])
        place, hole[changed] = place[often], True  # for now, to take them out
        place, hole[changed] = place[~hole.take(place)], False
        changed = changed[(s[changed] != close) & (s[following[changed]] != close)]
        place = np.sort(np.concatenate([place, changed]), kind="stable")
        size[first + len(rules):first + len(rules) + len(a)] = size[a] + size[b]
        rules += list(zip(a.tolist(), b.tolist()))
    s = s[:-1][~hole[:-1]]
    ends = np.flatnonzero(s == close) + 1
    return Shard(doc_ids, s, np.array(rules, np.uint32).reshape(-1, 2), first, end, size[first:first + len(rules)],
                 np.concatenate([[0], ends]), offsets, unnamed)


def write_token_files(docs: DataFrame, tokenizer_path: str, end: int, folder: str, by_word: bool = False,
                      shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Tokenise whole texts and write them to ``folder`` in ascending ``doc_id`` order, null ids last.

    ``docs`` needs ``doc_id`` (bigint) and ``text`` (null counts as
    empty); every text ends with the id ``end``. Returns the manifest: one row per
    file with ``path``, ``texts``, ``tokens`` and ``start``, the number of ids in all
    files before it. File names are unique per attempt and only files of
    finished tasks are in the manifest, so retried tasks do no harm. Repeated rows
    are written each; an empty table gives an empty manifest.
    """
    spark = docs.sparkSession
    ship_package(spark)
    tokenizer = read_tokenizer(tokenizer_path)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = open_store(folder)
        fs.create_dir(root, recursive=True)
        part, number, held, tokens = TaskContext.get().partitionId(), 0, [], 0
        source = encoder(tokenizer, by_word)
        vocabulary = source.tokenizer.get_vocab_size()

        def flush():
            nonlocal number, held, tokens
            sizes = np.concatenate([np.diff(h[2]) for h in held])
            offsets = np.concatenate([[0], np.cumsum(sizes)])
            shard = compress(np.concatenate([h[0] for h in held]), np.concatenate([h[1] for h in held]), offsets, vocabulary,
                             sum(h[3] for h in held))
            path = f"{root}/{part:06d}-{number:06d}-{uuid.uuid4().hex[:12]}.tokens"
            with fs.open_output_stream(path) as out:
                out.write(shard.to_bytes())
            row = pa.RecordBatch.from_pydict({"part": [part], "number": [number], "path": [f"{folder}/{path.rsplit('/', 1)[1]}"],
                                              "texts": [len(sizes)], "tokens": [int(offsets[-1])]})
            number, held, tokens = number + 1, [], 0
            return row

        for batch in text_slices(batches, "text", 1 << 20):
            ids, offsets = source.encode(batch.column("text"), end)
            names = batch.column("doc_id")
            held.append((names.fill_null(0).to_numpy(), ids, offsets, names.null_count))
            tokens += len(ids)
            if tokens >= shard_tokens:
                yield flush()
        if held:
            yield flush()

    by_id = F.col("doc_id").asc_nulls_last()
    ordered = (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
               .repartitionByRange(by_id, F.when(F.col("doc_id").isNull(), F.xxhash64("text")))  # many null ids are spread
               .sortWithinPartitions(by_id))
    files, _ = write_scratch(ordered.mapInArrow(
        write, "part bigint, number bigint, path string, texts bigint, tokens bigint"), "token-files")
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = files.groupBy("part").agg(F.sum("tokens").alias("n")).select(  # one row per task
        "part", F.coalesce(F.sum("n").over(earlier.orderBy("part")), F.lit(0)).alias("base"))
    inside = F.coalesce(F.sum("tokens").over(earlier.partitionBy("part").orderBy("number")), F.lit(0))
    return files.withColumn("inside", inside).join(parts, "part").select(
        "path", "texts", "tokens", (F.col("base") + F.col("inside")).alias("start"))


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Decode whole files: ``doc_id``, ``start`` (ids of all texts before it) and ``ids`` (little-endian 32-bit)."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                fs, name = open_store(path)
                with fs.open_input_stream(name) as file:
                    shard = Shard.from_bytes(file.read())
                nameless = np.arange(len(shard.doc_ids)) >= len(shard.doc_ids) - shard.unnamed
                view, at = memoryview(shard.decode()).cast("B"), shard.token_at
                for a in range(0, len(shard.doc_ids), 1000):
                    span = list(zip(at[a:a + 1000].tolist(), at[a + 1:a + 1001].tolist()))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(shard.doc_ids[a:a + 1000], mask=nameless[a:a + 1000]), pa.array(start + at[a:a + len(span)]),
                         pa.array([bytes(view[4 * x:4 * y]) for x, y in span], pa.binary())], names=["doc_id", "start", "ids"])

    spark = manifest.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, manifest.count() // 16)
    return manifest.select("path", "start").repartition(tasks).mapInArrow(read, "doc_id bigint, start bigint, ids binary")


def stored_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the whole ``documents`` table as token files, read them back, and describe each document's ids."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    manifest = write_token_files(docs, f"{tokenizer_dir}/word_bpe_49k.json", 2, scratch_path(spark, "token-shards"), by_word=True)
    return read_token_files(manifest).select("doc_id", "start", (F.length("ids") / 4).cast("bigint").alias("n_tokens"),
                                             F.crc32("ids").alias("ids_crc32"))
