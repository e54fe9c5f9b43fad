"""Text likelihood under a hidden Markov language model.

Latent states emit word classes: each of the most frequent words is a class of
its own, and the others fall into classes by their last letters. Within a class
a word has its smoothed share of the training counts, so every text gets a
proper probability. Baum-Welch trains the states: each pass sums expected counts
over all partitions, and a few thousand totals return to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pomona.llm.labelled import fold
from pomona.llm.words import WordIndex, Words, segment_sums, split_words, text_slices
from pomona.session import remove_scratch, ship_package, write_scratch

STATES = 8
OWN_CLASSES = 2048  # words that are classes of their own
TAIL_CLASSES = 256
CLASSES = OWN_CLASSES + TAIL_CLASSES + 1
END = CLASSES - 1
HEAD_WORDS = 1 << 18  # words whose counts travel to every task (4 MB); the others are joined
PASSES = 6
_SEGMENT = 256  # words of a training piece that are counted
_CONTEXT = 24  # words read on either side of them, after which the state hardly depends on earlier ones


def _tail_class(words: Words) -> np.ndarray:
    """A class from a word's last two bytes, also for words never seen in training."""
    data = np.frombuffer(words.data, np.uint8)
    if not len(words.ends):
        return np.zeros(0, np.int64)
    last = data[words.ends - 1].astype(np.int64)
    before = np.where(words.ends - words.starts > 1, data[np.maximum(words.ends - 2, 0)], 0)
    return (last * 31 + before * 7) % TAIL_CLASSES


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word counts, merged inside a task until about a million distinct words are held."""
    held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def merge():
        word, tail, n = (np.concatenate(c) for c in zip(*held))
        order = np.argsort(word)
        first = np.flatnonzero(np.diff(word[order], prepend=~word[order][:1]))
        held[:] = [(word[order][first], tail[order][first], np.add.reduceat(n[order], first))]

    def rows():
        word, tail, n = held.pop()
        return pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(tail.astype(np.int32)), pa.array(n)],
                                          names=["word", "tail", "n"])

    for part in text_slices(batches, "text"):
        words = split_words(part.column("text"))
        if len(words.hashes):
            held.append((words.hashes, _tail_class(words), np.ones(len(words.hashes), np.int64)))
            merge() if len(held) == 1 else None
        if sum(len(h[0]) for h in held) > 1_000_000:
            merge()
            if len(held[0][0]) > 700_000:
                yield rows()
    if held:
        merge()
        yield rows()


@dataclass
class Vocabulary:
    """Counts of the training tokens: totals, the head of the list, and sums per tail class."""

    tokens: int  # N
    distinct: int  # V
    texts: int
    words: np.ndarray  # head, most frequent first
    counts: np.ndarray
    tail_total: np.ndarray  # tokens + distinct words + 1 of each tail class


@dataclass
class HiddenMarkovModel:
    start: np.ndarray  # states
    move: np.ndarray  # states x states
    emit: np.ndarray  # classes x states


def count_vocabulary(texts: DataFrame) -> tuple[Vocabulary, DataFrame, str]:
    """Count all words of ``texts``; also returns the full table (``word``, ``tail``, ``n``) and its path."""
    table, path = write_scratch(texts.select("text").mapInArrow(_count_words, "word bigint, tail int, n bigint")
                                .groupBy("word").agg(F.min("tail").alias("tail"), F.sum("n").alias("n")), "vocabulary")
    ends = texts.count()
    # The head ends at a count that leaves at most HEAD_WORDS above it, found from a histogram of
    # counts, so no task has to merge the top of every partition.
    sizes, least, room = table.groupBy(F.floor(F.log("n") * 32).alias("step")).agg(F.count("*"), F.min("n")), None, HEAD_WORDS
    for _, words, count in sorted(sizes.collect(), reverse=True):  # under 1,400 rows
        room -= words
        if room < 0:
            break
        least = count
    head = table.where(F.col("n") >= F.lit(least)).toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    words, counts = head["word"].to_numpy().view(np.uint64), head["n"].to_numpy()
    sums = table.groupBy("tail").agg(F.sum("n"), F.count("*")).collect()  # one row per tail class
    total = np.ones(TAIL_CLASSES)
    for tail, n, distinct in sums:
        total[tail] += n + distinct
    np.subtract.at(total, head["tail"].to_numpy()[:OWN_CLASSES], counts[:OWN_CLASSES] + 1)
    return Vocabulary(ends + sum(r[1] for r in sums), sum(r[2] for r in sums) + (ends > 0), ends,
                      words, counts, total), table, path


def _encode(vocabulary: Vocabulary):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = WordIndex(vocabulary.words)
        log_count = np.append(np.log10(vocabulary.counts + 1.0), 0.0)
        log_total = np.log10(vocabulary.tail_total)
        row = TaskContext.get().partitionId() << 33
        for part in text_slices(batches, "text"):
            words = split_words(part.column("text"))
            place, tail = index.find(words.hashes), _tail_class(words)
            own = (place >= 0) & (place < OWN_CLASSES)
            code = np.where(own, place, OWN_CLASSES + tail).astype(np.uint16)
            n, offsets = part.num_rows, words.offsets
            logs = log_count[place]  # the last entry, zero, stands for words outside the head
            within = np.where(own, 0.0, logs - log_total[tail])
            text = np.repeat(np.arange(n), words.counts)
            rare = place < 0
            word, text = words.hashes[rare], text[rare]
            order = np.lexsort((word, text))
            word, text = word[order], text[order]
            first = np.flatnonzero((np.diff(word, prepend=~word[:1]) != 0) | (np.diff(text, prepend=-1) != 0))
            pairs = pa.StructArray.from_arrays(
                [pa.array(word[first].view(np.int64)), pa.array(np.diff(first, append=len(word)))], names=["word", "n"])
            codes = [code[a:b].tobytes() for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(row, row + n)), part.column("doc_id"), part.column("training"), pa.array(words.counts + 1),
                 pa.array(segment_sums((~rare).astype(np.int64), offsets)), pa.array(segment_sums(logs, offsets)),
                 pa.array(segment_sums(within, offsets)), pa.array(codes, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(np.searchsorted(text[first], np.arange(n + 1)).astype(np.int32)), pairs)],
                names=["row", "doc_id", "training", "n_tokens", "known", "log_counts", "log_within", "codes", "rare"])
            row += n
    return encode


def _sequences(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Class codes with an end after each text, and each text's start and length."""
    texts = [np.frombuffer(c, np.uint16) for c in column.to_pylist()]
    codes = np.concatenate([x for t in texts for x in (t, np.array([END], np.uint16))])
    length = np.array([len(t) + 1 for t in texts])
    return codes, np.cumsum(length) - length, length


@dataclass
class _Pieces:
    """Pieces of texts, longest first: all words, and those counted (``low`` to ``high`` within the piece)."""

    start: np.ndarray
    length: np.ndarray
    low: np.ndarray
    high: np.ndarray
    opens: np.ndarray  # whether the piece begins its text

    @classmethod
    def cut(cls, start: np.ndarray, length: np.ndarray, longest: int, context: int) -> _Pieces:
        n = -(-length // longest)
        counted = (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)) * longest
        length = np.repeat(length, n)
        first = np.maximum(counted - context, 0)
        until = np.minimum(counted + longest, length)
        size = np.minimum(until + context, length) - first
        order = np.argsort(-size, kind="stable")
        return cls(*(c[order] for c in (np.repeat(start, n) + first, size, counted - first, until - first, first == 0)))

    def __getitem__(self, part: slice) -> _Pieces:
        return _Pieces(self.start[part], self.length[part], self.low[part], self.high[part], self.opens[part])


def _usual_states(move: np.ndarray) -> np.ndarray:
    """How often each state occurs in a long text."""
    return np.linalg.matrix_power(move, 1 << 12).mean(axis=0)


def expected_counts(column: pa.Array, model: HiddenMarkovModel, longest: int = _SEGMENT,
                    context: int = _CONTEXT) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Baum-Welch: expected starts, moves and emissions over whole texts.

    Long texts are worked on in pieces side by side. Each piece also reads the
    words around it, so its states follow from the text before and after, and
    every word and every move between words is counted in exactly one piece.
    Only the first word of a text counts as a start.
    """
    codes, starts, lengths = _sequences(column)
    pieces = _Pieces.cut(starts, lengths, longest, context)
    first, moves, emits = np.zeros(STATES), np.zeros((STATES, STATES)), np.zeros((CLASSES, STATES))
    move, emit = model.move.astype(np.float32), model.emit.astype(np.float32)
    begin = np.stack([_usual_states(model.move), model.start]).astype(np.float32)
    for at in range(0, len(pieces.start), 2048):
        part = pieces[at:at + 2048]
        steps = int(part.length[0])
        active = np.searchsorted(-part.length, -np.arange(steps), side="left")  # pieces longer than t
        seen = [codes[part.start[:active[t]] + t] for t in range(steps)]
        likely = [emit[s] for s in seen]
        forward, scale = [], []
        for t in range(steps):
            a = likely[t] * (begin[part.opens.astype(int)] if t == 0 else forward[-1][:active[t]] @ move)
            s = a.sum(axis=1, keepdims=True)
            forward.append(a / s)
            scale.append(s)
        back = np.ones((active[-1], STATES), np.float32)
        posterior = [None] * steps
        for t in range(steps - 1, -1, -1):
            if len(back) < active[t]:
                back = np.concatenate([back, np.ones((active[t] - len(back), STATES), np.float32)])
            counted = ((part.low[:active[t]] <= t) & (t < part.high[:active[t]])).astype(np.float32)[:, None]
            posterior[t] = forward[t] * back * counted
            if t:
                ahead = likely[t] * back / scale[t]
                moves += forward[t - 1][:active[t]].T @ (ahead * counted)
                back = ahead @ move.T
        first += posterior[0][part.opens].sum(axis=0)
        seen, posterior = np.concatenate(seen), np.concatenate(posterior)
        for k in range(STATES):
            emits[:, k] += np.bincount(seen, posterior[:, k], CLASSES)
    return first, moves * model.move, emits


def log_likelihoods(column: pa.Array, model: HiddenMarkovModel) -> np.ndarray:
    """Exact log10 probability of each text's classes, by the scaled forward recursion."""
    codes, start, length = _sequences(column)
    order = np.argsort(-length, kind="stable")
    start, length = start[order], length[order]
    out = np.zeros(len(start))
    active = np.searchsorted(-length, -np.arange(int(length[0])), side="left")
    a = np.repeat(model.start[None, :], len(start), axis=0) * model.emit[codes[start]]
    for t in range(1, int(length[0])):
        n = active[t]
        if t % 16 == 0 or n < len(a):
            s = a.sum(axis=1)
            out[:len(a)] += np.log10(s)
            a = a[:n] / s[:n, None]
        a = (a @ model.move) * model.emit[codes[start[:n] + t]]
    out[:len(a)] += np.log10(a.sum(axis=1))
    back = np.empty(len(out))
    back[order] = out
    return back


def train(encoded: DataFrame, passes: int = PASSES) -> HiddenMarkovModel:
    """Baum-Welch over all rows of ``encoded`` (column ``codes``)."""
    rng = np.random.default_rng(11)
    emit = rng.uniform(0.5, 1.5, (CLASSES, STATES)) / CLASSES
    move = np.full((STATES, STATES), 0.1 / (STATES - 1))
    np.fill_diagonal(move, 0.9)
    model = HiddenMarkovModel(np.full(STATES, 1 / STATES), move, emit / emit.sum(axis=0))
    size = STATES + STATES * STATES + CLASSES * STATES
    for _ in range(passes):
        def count(batches: Iterator[pa.RecordBatch], model=model) -> Iterator[pa.RecordBatch]:
            total = np.zeros(size)
            for batch in batches:
                for at in range(0, batch.num_rows, 1000):
                    total += np.concatenate([c.ravel() for c in expected_counts(batch.column("codes")[at:at + 1000], model)])
            cell = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(total[cell])], names=["cell", "n"])

        sums = encoded.select("codes").mapInArrow(count, "cell bigint, n double").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
        total = np.zeros(size)
        total[sums["cell"].to_numpy()] = sums["n"].to_numpy()
        first, moves, emits = np.split(total, [STATES, STATES + STATES * STATES])
        emits = emits.reshape(CLASSES, STATES)
        # every state keeps a little of the overall distribution, and every class some chance
        emits = emits + 0.01 * (emits.sum(axis=1, keepdims=True) + 1)
        moves = moves.reshape(STATES, STATES) + 0.01
        model = HiddenMarkovModel((first + 0.01) / (first + 0.01).sum(), moves / moves.sum(axis=1, keepdims=True),
                                  emits / emits.sum(axis=0))
    return model


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Train on the rows where ``training`` holds and score every row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``. Words are lower-cased (A-Z) runs
    without white space; each text ends with one end token. Returns ``doc_id``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability by smoothed word counts alone) and
    ``score`` (log10 probability by the model). Null texts are empty: one end
    token. Repeated rows are scored each; without training rows every token is
    unknown. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select("doc_id", "text", training.alias("training"))
    vocabulary, table, table_path = count_vocabulary(rows.where("training"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    encoded, encoded_path = write_scratch(rows.mapInArrow(_encode(vocabulary), (
        f"row bigint, doc_id {kind}, training boolean, n_tokens bigint, known bigint, log_counts double, log_within double, "
        "codes binary, rare array<struct<word:bigint,n:bigint>>")), "encoded-texts")
    model = train(encoded.where("training"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(log_likelihoods(batch.column("codes"), model))],
                                                 names=["row", "classes"])

    forward = encoded.select("row", "codes").mapInArrow(score, "row bigint, classes double")
    rare = (encoded.select("row", F.inline("rare")).join(table.select("word", F.col("n").alias("c")), "word")
            .groupBy("row").agg(F.sum("n").alias("seen"), F.sum(F.col("n") * F.log10(F.col("c") + 1)).alias("rare_logs")))
    unit = float(np.log10(vocabulary.tokens + vocabulary.distinct + 1))
    end = float(np.log10(vocabulary.texts + 1))
    logs = F.coalesce("rare_logs", F.lit(0.0))
    scored, _ = write_scratch(
        encoded.drop("codes", "rare").join(forward, "row").join(rare, "row", "left").select(
            "doc_id", "n_tokens", (F.col("known") + F.coalesce("seen", F.lit(0)) + int(vocabulary.texts > 0)).alias("n_known"),
            F.lit(vocabulary.tokens).cast("bigint").alias("train_tokens"),
            (F.col("log_counts") + logs + end - F.col("n_tokens") * unit).alias("base_score"),
            (F.col("classes") + F.col("log_within") + logs).alias("score")), "text-scores")
    for path in (table_path, encoded_path):
        remove_scratch(spark, path)
    return scored


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likelihood of the whole ``documents`` table; a seventh, by crc32 of the id, is held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = fold("doc_id", 7) == 2
    scored = score_texts(docs, F.coalesce(~held_out, F.lit(False)))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
