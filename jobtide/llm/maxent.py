"""Language-model scores from a hashed maximum-entropy model.

A word's probability is factored: first its class, then the word within the
class.  The class comes from a softmax over hashed features of the context:
the word before, the word before that (a skip), and both together.  The most
frequent words are classes of their own; all others are classed by their
ending, which tells languages and parts of speech apart.  Within a class the
only feature is the word itself, for which the maximum-entropy solution is its
share of the class, smoothed by one.  No word is cut from the vocabulary.

The weights grow with the corpus and never leave Spark.  Contexts are dealt
into blocks of about ``BLOCK_TOKENS`` tokens by the word before; a word too
frequent for one block is spread over several by the word before that.  Each
block has weights of its own, so a larger corpus has more of them and not more
words to a weight.  A task learns a block: the weights of the word before start
at their solution without other features, then gradient steps fit all three
kinds together.  Texts are scored where the weights are: their contexts are
sent to the blocks, and one sum per text and block comes back.

Word counts cover the whole corpus and stay in Spark.  The ``COMMON_WORDS``
most frequent ones are broadcast; occurrences of all others are joined with
the table of counts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.llm.groups import whole_groups
from jobtide.llm.rows import per_text
from jobtide.llm.words import LOWER, NON_SPACE, find_words, mix, slices, sums_by_text
from jobtide.session import materialize, ship_package

COMMON_WORDS = 1 << 20
CLASSES, OWN_CLASS = 128, 63
# Weight rows of a block: words before, skip words, and twice as many for both together.
ROWS = 2048
BLOCK_TOKENS = 1 << 20
STEP_WORDS = 1 << 15
# A weight moves by RATE x slope / sqrt(CALM + the squares of its slopes), so little evidence moves it little.
RATE, CALM = 1.0, 300
NEXT_TEXT = 1 << 29
# Tokens that the overall class shares count for in the first solution of a word's weights.
PULL = 200
END, START = np.uint64(0x0123456789ABCDEF), np.uint64(0xFEDCBA9876543210)


def tokens_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(tokens, endings, cuts)``: hashed words of each text and one end token."""
    words = find_words(data, offsets, NON_SPACE)
    last = LOWER[data[words.ends - 1]].astype(np.int64)
    before = LOWER[data[np.maximum(words.ends - 2, 0)]] * (words.ends - words.starts > 1).astype(np.int64)
    endings = ((last * 31 + before * 1009) % 8191) % (CLASSES - OWN_CLASS - 1)
    at = words.cuts[1:]
    return np.insert(words.hashes(), at, END), np.insert(endings, at, 0), words.cuts + np.arange(len(offsets))


def lookup(known: np.ndarray, values: np.ndarray, tokens: np.ndarray, missing: int) -> np.ndarray:
    """``values`` of ``tokens`` in the sorted array ``known``."""
    if not len(known):
        return np.full(len(tokens), missing, values.dtype)
    at = np.minimum(np.searchsorted(known, tokens), len(known) - 1)
    return np.where(known[at] == tokens, values[at], missing)


def classes_of(own: np.ndarray, numbers: np.ndarray, tokens: np.ndarray, endings: np.ndarray) -> np.ndarray:
    """Class of each token: the end is 0, frequent words have their own, others go by ending."""
    found = lookup(own, numbers, tokens, -1)
    return np.where(tokens == END, 0, np.where(found >= 0, found, endings + OWN_CLASS + 1))


def contexts(model: Model, tokens: np.ndarray, cuts: np.ndarray, counts: np.ndarray, kinds: np.ndarray):
    """``(places, blocks, entries)`` of all tokens but the first of each text, which has no context.

    ``counts`` and ``kinds`` are the count and the class of every token.  An
    entry packs the weight rows of both words before and the class.
    """
    later = np.ones(len(tokens), bool)
    later[cuts[:-1]] = False
    places = np.flatnonzero(later)
    two = np.where(later[places - 1], tokens[places - 2], START)
    parts = (counts[places - 1] // model.block_tokens + 1).astype(np.uint64)
    home = mix(tokens[places - 1] + two % parts * np.uint64(0x9E3779B97F4A7C15))
    blocks = ((home >> np.uint64(32)) % np.uint64(model.blocks)).astype(np.int32)
    rows = (home % np.uint64(ROWS)).astype(np.int32) * ROWS + (two >> np.uint64(53)).astype(np.int32)
    return places, blocks, rows * CLASSES + kinds[places].astype(np.int32)


def features(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The three weight rows of each entry, and its class."""
    words, kinds = np.divmod(entries, CLASSES)
    one, two = np.divmod(words, ROWS)
    both = (words.astype(np.uint32) * np.uint32(0x9E3779B1)) % np.uint32(1 << 31) // np.uint32((1 << 31) // (2 * ROWS))
    return np.stack([one, two + ROWS, both.astype(np.int32) + 2 * ROWS], 1), kinds


def chances(weights: np.ndarray, prior: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Probability of every class for each row of context features."""
    out = weights.take(rows[:, 0], axis=0)
    out += weights.take(rows[:, 1], axis=0)
    out += weights.take(rows[:, 2], axis=0)
    out += prior
    np.exp(np.minimum(out, 60, out=out), out=out)
    out /= (out @ np.ones(out.shape[1], np.float32))[:, None]
    return out


def sums_by_row(slope: np.ndarray, column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of ``column``, and the sum of ``slope`` over the places of each."""
    order = np.argsort(column, kind="stable")
    first = np.flatnonzero(np.append(True, np.diff(column[order]) > 0))
    sorted_, ones = slope.take(order, axis=0), np.ones(len(order), np.float32)
    total = np.empty((len(first), slope.shape[1]), np.float32)
    # Whole runs at a time; adding up row by row would take several times as long.
    for i, (a, b) in enumerate(zip(first.tolist(), [*first[1:].tolist(), len(order)])):
        np.dot(ones[a:b], sorted_[a:b], out=total[i])
    return column[order[first]], total


def packed(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """One binary value for each ``values[cuts[i]:cuts[i + 1]]``."""
    at = (cuts * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(cuts) - 1, [None, pa.py_buffer(at), pa.py_buffer(np.ascontiguousarray(values))])


def unpacked(column, kind) -> tuple[np.ndarray, np.ndarray]:
    """The values and cuts that ``packed`` was given; a null holds none."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    _, at, body = column.buffers()
    at = np.frombuffer(at, np.int64)[column.offset :][: len(column) + 1] if len(column) else np.zeros(1, np.int64)
    size = np.dtype(kind).itemsize
    if at[-1] == at[0]:
        return np.zeros(0, kind), at * 0
    return np.frombuffer(body, kind, (at[-1] - at[0]) // size, at[0]), (at - at[0]) // size


def count_words(docs: DataFrame, text: str) -> DataFrame:
    """``token, n, ending``: how often each word and the end of a text occur."""
    ship_package(docs.sparkSession)

    def run(batches):
        held, size = [], 0

        def merged():
            token, n, ending = (np.concatenate(part) for part in zip(*held))
            order = np.argsort(token)
            token = token[order]
            first = np.flatnonzero(np.append(True, token[1:] != token[:-1]))
            return token[first], np.add.reduceat(n[order], first), ending[order][first]

        def batch_of(token, n, ending):
            return pa.RecordBatch.from_arrays(
                [pa.array(token.view(np.int64)), pa.array(n), pa.array(ending)], names=["token", "n", "ending"])

        for batch in batches:
            for _, data, offsets in slices(batch.column(0)):
                tokens, endings, _ = tokens_of(data, offsets)
                token, first, n = np.unique(tokens, return_index=True, return_counts=True)
                held.append((token, n.astype(np.int64), endings[first]))
                size += len(token)
                if size > 2_000_000:
                    held = [merged()]
                    size = len(held[0][0])
                    if size > 1_000_000:
                        yield batch_of(*held[0])
                        held, size = [], 0
        if held:
            yield batch_of(*merged())

    found = docs.select(text).mapInArrow(run, "token bigint, n bigint, ending bigint")
    return found.groupBy("token").agg(F.sum("n").alias("n"), F.first("ending").alias("ending"))


class Model:
    """Counts and classes of words, and the number of blocks that hold the weights."""

    def __init__(self, counts: DataFrame, block_tokens: int = BLOCK_TOKENS):
        """``counts`` as ``count_words`` returns them, read from a written table."""
        total = counts.agg(F.sum("n"), F.count("*")).first()
        self.total, self.distinct = total[0] or 0, total[1]
        # The least count at which all words fit into the broadcast.
        sizes = sorted(((r["n"], r["k"]) for r in counts.groupBy("n").agg(F.count("*").alias("k")).collect()), reverse=True)
        held, self.least = 0, sizes[0][0] + 1 if sizes else 1
        for n, k in sizes:
            held += k
            if held > COMMON_WORDS:
                break
            self.least = n
        common = counts.filter(F.col("n") >= self.least).toArrow()
        tokens = common.column("token").to_numpy().view(np.uint64)
        order = np.argsort(tokens)
        self.tokens, self.counts = tokens[order], common.column("n").to_numpy()[order]
        frequent = np.lexsort((self.tokens, -self.counts))
        frequent = np.sort(frequent[self.tokens[frequent] != END][:OWN_CLASS])
        self.own, self.numbers = self.tokens[frequent], np.arange(1, len(frequent) + 1)
        # Words and distinct words of every class.
        alone = [int(token) for token in self.own.view(np.int64)] + [int(np.int64(END))]
        sizes = counts.filter(~F.col("token").isin(alone)).groupBy("ending").agg(
            F.sum("n").alias("n"), F.count("*").alias("k")).collect()
        words, kinds = np.zeros(CLASSES), np.zeros(CLASSES)
        for row in sizes:
            words[row["ending"] + OWN_CLASS + 1], kinds[row["ending"] + OWN_CLASS + 1] = row["n"], row["k"]
        words[1 : len(self.own) + 1] = self.counts[frequent]
        words[0] = lookup(self.tokens, self.counts, np.array([END]), 0)[0]
        self.within = words + kinds + 1
        self.prior = np.log((words + 1) / (words + 1).sum()).astype(np.float32)
        self.block_tokens, self.blocks = block_tokens, self.total // block_tokens + 1

    def classes(self, tokens: np.ndarray, endings: np.ndarray) -> np.ndarray:
        return classes_of(self.own, self.numbers, tokens, endings)


def learn(entries: np.ndarray, times: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Weights of a block from its distinct ``entries`` and how often each occurs."""
    rows, kinds = features(entries)
    seen = np.bincount(rows[:, 0] * CLASSES + kinds, times, ROWS * CLASSES).reshape(ROWS, CLASSES)
    weights = np.zeros((4 * ROWS, CLASSES), np.float32)
    weights[:ROWS] = np.log((seen + PULL * np.exp(prior)) / (seen.sum(axis=1, keepdims=True) + PULL)) - prior
    squares = np.full(weights.shape, CALM, np.float32)
    order = np.random.default_rng(5).permutation(len(entries))
    for at in range(0, len(order), STEP_WORDS):
        part = order[at : at + STEP_WORDS]
        slope = chances(weights, prior, rows[part])
        slope[np.arange(len(part)), kinds[part]] -= 1
        slope *= times[part, None].astype(np.float32)
        for column in rows[part].T:
            row, total = sums_by_row(slope, column)
            squares[row] += total * total
            weights[row] -= RATE * total / np.sqrt(squares[row])
    return weights


def train(model: Model, shared, docs: DataFrame, text: str) -> DataFrame:
    """``block, seen, weights``: tokens and weights of every block that ``docs`` reach.

    ``shared`` is ``model`` as a broadcast.  Equal entries are counted before
    they are sent, so a phrase repeated without end takes no more room.
    """

    def pack(batches):
        model = shared.value
        for batch in batches:
            for _, data, offsets in slices(batch.column(0)):
                tokens, endings, cuts = tokens_of(data, offsets)
                _, blocks, entries = contexts(
                    model, tokens, cuts, lookup(model.tokens, model.counts, tokens, 0), model.classes(tokens, endings))
                found, times = np.unique(blocks.astype(np.int64) << 32 | entries, return_counts=True)
                block, first = np.unique(found >> 32, return_index=True)
                at = np.append(first, len(found))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block), packed(found.astype(np.int32), at), packed(times.astype(np.int32), at)],
                    names=["block", "entries", "times"])

    def fit(batches):
        prior = shared.value.prior
        for table in whole_groups(batches, "block"):
            block = table.column("block").to_numpy()
            (entries, cuts), (times, _) = (unpacked(table.column(name), np.int32) for name in ("entries", "times"))
            edges = np.append(np.flatnonzero(np.append(True, block[1:] != block[:-1])), len(block))
            for a, b in zip(edges[:-1], edges[1:]):
                part = slice(cuts[a], cuts[b])
                found, back = np.unique(entries[part], return_inverse=True)
                total = np.bincount(back, times[part])
                weights = learn(found, total, prior).astype(np.float16)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block[a : a + 1]), pa.array([int(total.sum())]),
                     packed(weights.ravel(), np.array([0, weights.size]))],
                    names=["block", "seen", "weights"])

    sent = docs.select(text).mapInArrow(pack, "block bigint, entries binary, times binary")
    return materialize(
        sent.repartition("block").sortWithinPartitions("block")
        .mapInArrow(fit, "block bigint, seen bigint, weights binary"), "weights")


def class_scores(packets: DataFrame, weights: DataFrame, shared) -> DataFrame:
    """``id, classes``: per text the log10 probability of the classes of all ``packets`` (``id, block, texts, entries``).

    Weights travel to the packets of their block.  A block with many tokens is
    cut into pieces, each with a copy of the weights.
    """
    pieces = F.floor(F.col("seen") / (4 * shared.value.block_tokens)) + 1
    # Written, so that Spark knows how small it is and need not shuffle the packets for it.
    large = materialize(weights.select("block", pieces.alias("pieces")).filter("pieces > 1"), "large-blocks")
    asked = packets.join(large, "block", "left").select(
        "block", F.pmod(F.xxhash64("id"), F.coalesce("pieces", F.lit(1))).alias("piece"), "id", "texts", "entries",
        F.lit(None).cast("binary").alias("weights"))
    held = weights.select(
        "block", F.explode(F.sequence(F.lit(0).cast("bigint"), pieces - 1)).alias("piece"),
        F.lit(-1).cast("bigint").alias("id"), F.lit(None).cast("binary").alias("texts"),
        F.lit(None).cast("binary").alias("entries"), "weights")

    def look_up(batches):
        prior, of, weights = shared.value.prior, None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            block, ids = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            entries, cuts = unpacked(batch.column(4), np.int32)
            opens = np.flatnonzero(entries & NEXT_TEXT)
            rows, kinds = features(entries & (NEXT_TEXT - 1))
            logs = np.empty(len(entries))
            edges = np.flatnonzero(np.append(True, (block[1:] != block[:-1]) | (ids[1:] < 0)))
            for a, b in zip(edges, np.append(edges[1:], len(block))):
                if ids[a] < 0:
                    weights = np.frombuffer(batch.column(5)[int(a)].as_py(), np.float16).reshape(-1, CLASSES)
                    weights = weights.astype(np.float32)
                elif of != block[a]:
                    weights = np.zeros((4 * ROWS, CLASSES), np.float32)
                of = block[a]
                for at in range(cuts[a], cuts[b], STEP_WORDS):
                    part = slice(at, min(at + STEP_WORDS, cuts[b]))
                    every = chances(weights, prior, rows[part])
                    logs[part] = np.log10(np.maximum(every[np.arange(len(every)), kinds[part]], 1e-30))
            sums = np.add.reduceat(logs, opens) if len(opens) else logs
            yield pa.RecordBatch.from_arrays(
                [batch.column(2), batch.column(3), packed(sums, np.searchsorted(opens, cuts))],
                names=["id", "texts", "sums"])

    def add(batches):
        for table in whole_groups(batches, "id"):
            texts, cuts = unpacked(table.column("texts"), np.int32)
            text, back = np.unique(np.repeat(table.column("id").to_numpy(), np.diff(cuts)) + texts, return_inverse=True)
            total = np.bincount(back, unpacked(table.column("sums"), np.float64)[0], len(text))
            yield pa.RecordBatch.from_arrays([pa.array(text), pa.array(total)], names=["id", "classes"])

    by_block = asked.unionByName(held).repartition("block", "piece").sortWithinPartitions("block", "piece", "id")
    partial = by_block.mapInArrow(look_up, "id bigint, texts binary, sums binary").filter("id >= 0")
    return partial.repartition("id").sortWithinPartitions("id").mapInArrow(add, "id bigint, classes double")


def score(docs: DataFrame, learned: DataFrame, text: str = "text", keep=("doc_id",),
          block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """``row`` (a struct of ``keep``), ``n_tokens, n_known, train_tokens, base_score, score``.

    The model learns from the texts of ``learned``.  ``score`` is the base-10
    log probability of the text and its end under the model, ``base_score``
    under smoothed word counts alone.  A null or empty text is just an end;
    with nothing to learn from, all words are equally unknown.
    """
    counts = materialize(count_words(learned, text), "words")
    model = Model(counts, block_tokens)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    weights = train(model, shared, learned, text)
    every = float(np.log10(model.total + model.distinct + 1))

    def prepare():
        model = shared.value
        rare_kind = pa.struct([("token", pa.int64()), ("ending", pa.int64())])
        packet_kind = pa.struct([("block", pa.int32()), ("texts", pa.binary()), ("entries", pa.binary())])

        def compute(texts):
            out, lists, sizes = np.zeros((4, len(texts))), [], []
            packets, sent = [], np.zeros(len(texts) + 1, np.int32)
            for first, data, offsets in slices(texts):
                tokens, endings, cuts = tokens_of(data, offsets)
                n = lookup(model.tokens, model.counts, tokens, 0)
                kind = model.classes(tokens, endings)
                places, blocks, entries = contexts(model, tokens, cuts, n, kind)
                order = np.argsort(blocks, kind="stable")
                block, starts = np.unique(blocks[order], return_index=True)
                at = np.append(starts, len(order))
                of = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(cuts))[places][order]
                # A packet names each of its texts once; a mark on an entry says that the next one begins.
                fresh = np.append(True, of[1:] != of[:-1])[: len(of)]
                fresh[starts] = True
                opens = np.flatnonzero(fresh)
                packets.append(pa.StructArray.from_arrays([
                    pa.array(block), packed(of[opens], np.searchsorted(opens, at)),
                    packed(entries[order] | fresh * np.int32(NEXT_TEXT), at),
                ], fields=list(packet_kind)))
                # All packets of a slice travel with its first text.
                sent[first + 1] = len(block)
                opening = np.zeros(len(tokens))
                opening[cuts[:-1]] = model.prior[kind[cuts[:-1]]] / np.log(10)
                common = n > 0
                inside = np.where(kind > OWN_CLASS, np.log10((n + 1) / model.within[kind]), 0)
                base = np.log10(n + 1) - every
                # What depends on a rare word's count is added once the count is joined.
                by_token = np.stack([
                    np.ones(len(tokens)), common, np.where(common, base, 0),
                    opening + np.where(common | (kind <= OWN_CLASS), inside, 0),
                ], 1)
                out[:, first : first + len(offsets) - 1] = sums_by_text(by_token, cuts).T
                sizes.append(sums_by_text((~common).astype(np.int64), cuts))
                lists.append(pa.StructArray.from_arrays(
                    [pa.array(tokens[~common].view(np.int64)), pa.array(endings[~common])], fields=list(rare_kind)))
            ends = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]) if sizes else np.zeros(1)
            rare = pa.concat_arrays(lists) if lists else pa.array([], rare_kind)
            travelling = pa.concat_arrays(packets) if packets else pa.array([], packet_kind)
            return (pa.array(out[0].astype(np.int64)), pa.array(out[1].astype(np.int64)), pa.array(out[2]),
                    pa.array(out[3]), pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), rare),
                    pa.ListArray.from_arrays(pa.array(np.cumsum(sent, dtype=np.int32)), travelling))

        return compute

    fields = ("n_tokens bigint, known bigint, base double, model double, rare array<struct<token:bigint,ending:bigint>>, "
              "packets array<struct<block:int,texts:binary,entries:binary>>")
    scored = materialize(
        per_text(docs, text, keep, fields, prepare).withColumn("id", F.monotonically_increasing_id()), "scores")
    rare = scored.select("id", F.inline("rare")).join(
        counts.filter(F.col("n") < model.least).select("token", "n"), "token", "left")
    n = F.coalesce("n", F.lit(0))
    within = F.get(F.array(*[F.lit(float(x)) for x in model.within]), (F.col("ending") + OWN_CLASS + 1).cast("int"))
    own = F.col("token") == int(np.int64(END))
    added = rare.groupBy("id").agg(
        F.count("n").alias("_known"), F.sum(F.log10(n + 1) - every).alias("_base"),
        F.sum(F.when(own, 0.0).otherwise(F.log10((n + 1) / within))).alias("_model"),
    )
    more = {name: F.coalesce(f"_{name}", F.lit(0)) for name in ("known", "base", "model")}
    classes = class_scores(scored.select("id", F.inline("packets")), weights, shared)
    return scored.drop("rare", "packets").join(added, "id", "left").join(classes, "id", "left").select(
        "row", "n_tokens", (F.col("known") + more["known"]).alias("n_known"),
        F.lit(model.total).cast("bigint").alias("train_tokens"), (F.col("base") + more["base"]).alias("base_score"),
        (F.col("model") + more["model"] + F.coalesce("classes", F.lit(0))).alias("score"),
    )
