"""Passages that documents share, exactly or nearly, wherever they stand.

A text is a sequence of overlapping word shingles.  For one hash function,
every run of at least ``least`` shingles has a smallest hash, and all runs with
the same smallest shingle form one compact window: the stretch around that
shingle in which no hash is smaller.  The windows are the nodes of a Cartesian
tree over the hashes, and there are only about ``2 n / least`` of them in ``n``
words.  Two passages that share most shingles share their smallest one with
the same probability, so with ``HASHES`` functions a pair at similarity 0.8 is
missed in 1 of 625 cases, and exact copies never.

Windows with equal signatures are first joined to the first document that has
the signature, so a passage in a million documents gives a million rows.  The
intersection of the two windows bounds the common passage, which is then
verified shingle by shingle.  A window outside every passage found so has its
smallest shingle in common with the first document by chance.  It is compared
with all other windows of its signature by the shingles around that one; those
with too few shingles that any other document of the group has drop out first.
The others are looked up by their rarest shingles, so a frequent phrase in
different surroundings does not bring them together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.llm.groups import whole_groups
from jobtide.llm.words import LETTERS_DIGITS, find_words, mix, run_hashes, slices
from jobtide.session import discard, materialize, ship_package

HASHES = 4
CHUNK = 128
_SEEDS = np.random.default_rng(5).integers(1, 2**63, HASHES, dtype=np.uint64)


def shingles_of(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, cuts)`` of the runs of ``width`` words of each text."""
    words = find_words(data, offsets, LETTERS_DIGITS)
    last = np.repeat(words.cuts[1:], words.counts)
    first = np.flatnonzero(np.arange(len(words.starts)) + width <= last)
    cuts = np.concatenate([[0], np.cumsum(np.maximum(words.counts - width + 1, 0))])
    return run_hashes(words.hashes(), first, first + width), cuts


def compact_windows(hashes: np.ndarray, cuts: np.ndarray, least: int):
    """``(text, low, middle, high)`` of all windows of ``least`` or more shingles; ``high`` is included."""
    n = len(hashes)
    ends = np.repeat(cuts[1:], np.diff(cuts))
    starts = np.flatnonzero(np.arange(n) + least <= ends)
    if not len(starts):
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    # Hash and position in one number: a minimum then tells where it stands.
    bits = np.uint64(int(n).bit_length())
    run = (hashes >> bits << bits) | np.arange(n, dtype=np.uint64)
    width = 1
    while 2 * width <= least:
        run = np.minimum(run[:-width], run[width:])
        width *= 2
    smallest = np.minimum(run[starts], run[starts + least - width])
    middle = (smallest & np.uint64((1 << int(bits)) - 1)).astype(np.int64)
    middle = middle[np.append(True, middle[1:] != middle[:-1])]
    text = np.searchsorted(cuts, middle, "right") - 1
    low, high = cuts[text].copy(), cuts[text + 1] - 1
    # The next smaller hash on either side always belongs to a window of its own.
    value, left, right, open_ = hashes[middle].tolist(), {}, {}, []
    place, owner = middle.tolist(), text.tolist()
    for i in range(len(place)):
        while open_ and (owner[open_[-1]] != owner[i] or value[open_[-1]] > value[i]):
            ended = open_.pop()
            if owner[ended] == owner[i]:
                right[ended] = place[i] - 1
        if open_:
            left[i] = place[open_[-1]] + 1
        open_.append(i)
    low[list(left)] = list(left.values())
    high[list(right)] = list(right.values())
    return text, low, middle, high


def packed(middle: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """A window as one number: its middle, and how far it reaches to either side, 65,535 at most."""
    return middle << 32 | np.minimum(middle - low, 0xFFFF) << 16 | np.minimum(high - middle, 0xFFFF)


def unpacked(place: str) -> tuple[Column, Column, Column]:
    """Middle of a window and the number of shingles before and after it."""
    part = F.col(place)
    return F.shiftright(part, 32), F.shiftright(part, 16).bitwiseAND(0xFFFF), part.bitwiseAND(0xFFFF)


def signature_windows(docs: DataFrame, width: int, least: int) -> DataFrame:
    """``signature, doc, place``: the compact windows of every text."""
    kind = docs.schema["doc"].dataType.simpleString()

    def run(batches):
        for batch in batches:
            for first, data, offsets in slices(batch.column(1)):
                shingles, cuts = shingles_of(data, offsets, width)
                for seed in _SEEDS:
                    hashes = mix(shingles ^ seed)
                    text, low, middle, high = compact_windows(hashes, cuts, least)
                    begin = cuts[text]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(hashes[middle].view(np.int64)), batch.column(0).take(pa.array(text + first)),
                        pa.array(packed(middle - begin, low - begin, high - begin)),
                    ], names=["signature", "doc", "place"])

    return docs.mapInArrow(run, f"signature bigint, doc {kind}, place bigint")


def shingle_chunks(docs: DataFrame, width: int) -> DataFrame:
    """``doc, chunk, shingles``: the hashed shingles of every text, ``CHUNK`` to a row."""
    kind = docs.schema["doc"].dataType.simpleString()

    def run(batches):
        for batch in batches:
            for first, data, offsets in slices(batch.column(1)):
                shingles, cuts = shingles_of(data, offsets, width)
                pieces = -(-np.diff(cuts) // CHUNK)
                text = np.repeat(np.arange(len(pieces)), pieces)
                chunk = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                starts = np.append(cuts[text] + chunk * CHUNK, len(shingles)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(text + first)), pa.array(chunk.astype(np.int32)),
                    pa.ListArray.from_arrays(pa.array(starts), pa.array((shingles >> np.uint64(32)).astype(np.uint32).view(np.int32))),
                ], names=["doc", "chunk", "shingles"])

    return docs.mapInArrow(run, f"doc {kind}, chunk int, shingles array<int>")


def similar_runs(own: np.ndarray, other: np.ndarray, least: int, similarity: float) -> list[tuple[int, int, float]]:
    """Stretches ``(first, last, share)`` of ``own`` whose shingles are in ``other`` to at least ``similarity``.

    A shared shingle gains and a foreign one costs so that a stretch holds
    enough shared ones exactly if the balance is not lower at its end than at
    its start.  The longest stretch between two shared shingles is taken
    first, then the longest on either side of it.  A stretch shorter than
    ``least`` is filled up with foreign shingles if it holds enough shared ones.
    """
    shared = np.isin(own, other)
    cost = round(similarity * 1_000_000)
    balance = np.concatenate([[0], np.cumsum(np.where(shared, 1_000_000 - cost, -cost))])
    until = np.maximum.accumulate(np.where(shared, np.arange(len(own)), -1))
    found, asked = [], [(0, len(own))]
    while asked:
        low, high = asked.pop()
        starts = low + np.flatnonzero(shared[low:high])
        if high - low < least or not len(starts):
            continue
        # The highest balance from each place on never rises, so the last end is found by bisection.
        ahead = np.maximum.accumulate(balance[low : high + 1][::-1])[::-1]
        ends = until[low + np.searchsorted(-ahead, -balance[starts], "right") - 2]
        longest = int(np.argmax(ends - starts))
        first, last = int(starts[longest]), int(ends[longest])
        if last - first + 1 < least:
            gain = balance[low + least : high + 1] - balance[low : high + 1 - least]
            first = low + int(np.argmax(gain))
            last = first + least - 1
            if gain[first - low] < 0:
                continue
        found.append((first, last, float(shared[first : last + 1].mean())))
        asked += [(low, first), (last + 1, high)]
    return sorted(found)


def surroundings(docs: DataFrame, marks: DataFrame, width: int, least: int) -> DataFrame:
    """``signature, doc, place, open, near``: the shingles around the middle of each window of ``marks``.

    ``near`` holds those that can be in one run of ``least`` shingles with the
    middle and lie inside the window.
    """
    kind = docs.schema["doc"].dataType.simpleString()
    asked = marks.groupBy("doc").agg(F.collect_list(F.struct("signature", "place", "open")).alias("marks"))
    texts = docs.join(asked.select("doc"), "doc", "left_semi").dropDuplicates(["doc"]).join(asked, "doc")

    def run(batches):
        for batch in batches:
            lists = batch.column(2)
            for first, data, offsets in slices(batch.column(1)):
                shingles, cuts = shingles_of(data, offsets, width)
                short = (shingles >> np.uint64(32)).astype(np.uint32).view(np.int32)
                part = lists.slice(first, len(offsets) - 1)
                mark, sizes = part.flatten(), part.value_lengths().to_numpy()
                text = np.repeat(np.arange(len(sizes)), sizes)
                place = mark.field(1).to_numpy()
                middle = cuts[text] + (place >> 32)
                low = middle - np.minimum(place >> 16 & 0xFFFF, least - 1)
                high = np.minimum(middle + np.minimum(place & 0xFFFF, least - 1) + 1, cuts[text + 1])
                size = np.maximum(high - low, 0)
                ends = np.concatenate([[0], np.cumsum(size)])
                at = np.repeat(low - ends[:-1], size) + np.arange(ends[-1])
                yield pa.RecordBatch.from_arrays([
                    mark.field(0), batch.column(0).take(pa.array(text + first)), mark.field(1), mark.field(2),
                    pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(short[at])),
                ], names=["signature", "doc", "place", "open", "near"])

    return texts.select("doc", "text", "marks").mapInArrow(
        run, f"signature bigint, doc {kind}, place bigint, open boolean, near array<int>")


def earlier_matches(group: np.ndarray, doc: np.ndarray, open_: np.ndarray, values: np.ndarray, cuts: np.ndarray,
                    least: int, similarity: float) -> list[tuple[int, int]]:
    """For every open row the first row of its group, in an earlier document, with a similar run around the middle.

    Rows are sorted by group and document; ``values[cuts[i]:cuts[i + 1]]`` are
    the shingles of row ``i``.
    """
    owner = np.repeat(np.arange(len(group)), np.diff(cuts))
    order = np.lexsort((values, group[owner]))
    value, own = values[order], owner[order]
    heads = np.flatnonzero(np.append(True, (value[1:] != value[:-1]) | (group[own[1:]] != group[own[:-1]])))[: len(own)]
    tails = np.append(heads[1:], len(own)) - 1
    common = np.repeat(doc[own[heads]] != doc[own[tails]], tails - heads + 1) if len(own) else np.zeros(0, bool)
    need = int(np.ceil(least * similarity - 1e-9))
    left = np.flatnonzero(np.bincount(own[common], minlength=len(group)) >= need)
    entries = rare_entries(group, open_, cuts, order, heads, left, need)
    place = np.empty(len(order), np.int64)
    place[order] = np.repeat(np.arange(len(heads)), tails - heads + 1)
    # The last row entered under each shingle: only rows after a lead count.
    last = np.full(len(heads) + 1, -1)
    last[list(entries)] = [rows[-1] for rows in entries.values()]
    waiting = np.zeros(len(group), bool)
    waiting[left] = open_[left]
    found = []
    for rows in np.split(left, np.flatnonzero(np.diff(group[left])) + 1):
        known, count = set(), int(waiting[rows].sum())
        for lead in rows.tolist():
            if not count:
                break
            count -= int(waiting[lead])
            waiting[lead] = False
            span = slice(cuts[lead], cuts[lead + 1])
            near = values[span]
            shingles = place[span][last[place[span]] > lead]
            if not len(shingles) or near.tobytes() in known:
                continue
            known.add(near.tobytes())
            met = []
            for shingle in set(shingles.tolist()):
                # Rows that are settled leave the entry for good.
                rest = entries[shingle] = entries[shingle][waiting[entries[shingle]]]
                met.append(rest)
            later = np.unique(np.concatenate(met))
            later = later[doc[later] != doc[lead]]
            if not len(later):
                continue
            sizes = cuts[later + 1] - cuts[later]
            ends = np.cumsum(sizes)
            shared = np.isin(values[np.repeat(cuts[later] - ends + sizes, sizes) + np.arange(ends[-1])], near)
            likely = later[np.add.reduceat(shared.astype(np.int64), ends - sizes) >= need]
            hits = [row for row in likely.tolist()
                    if similar_runs(values[cuts[row] : cuts[row + 1]], near, least, similarity)]
            found += [(row, lead) for row in hits]
            waiting[hits] = False
            count -= len(hits)
    return found


def rare_entries(group: np.ndarray, open_: np.ndarray, cuts: np.ndarray, order: np.ndarray, heads: np.ndarray,
                 left: np.ndarray, need: int) -> dict[int, np.ndarray]:
    """Of each distinct shingle of a group the open rows that are looked up by it.

    A row of ``m`` shingles that shares ``need`` of them with another shares at
    least one of any ``m - need + 1``.  It is entered under its rarest ones, so
    the phrase that made the group frequent brings no rows together.
    """
    if not len(left):
        return {}
    uses = np.diff(np.append(heads, len(order)))
    shingle = np.empty(len(order), np.int64)
    shingle[order] = np.repeat(np.arange(len(heads)), uses)
    rows = left[open_[left]]
    sizes = cuts[rows + 1] - cuts[rows]
    ends = np.cumsum(sizes)
    row = np.repeat(rows, sizes)
    mine = shingle[np.repeat(cuts[rows] - ends + sizes, sizes) + np.arange(len(row))]
    by_use = np.lexsort((mine, uses[mine], row))
    first = np.arange(len(row)) - np.repeat(ends - sizes, sizes) <= np.repeat(sizes - need, sizes)
    pairs = np.unique(np.stack([mine[by_use][first], row[first]]), axis=1)
    starts = np.flatnonzero(np.append(True, pairs[0, 1:] != pairs[0, :-1])) if pairs.shape[1] else []
    return dict(zip(pairs[0, starts].tolist(), np.split(pairs[1], starts[1:]))) if len(starts) else {}


def matches_among(near: DataFrame, least: int, similarity: float) -> DataFrame:
    """``doc, place, source, source_place``: open windows and an earlier one of their signature that is similar."""
    kind = near.schema["doc"].dataType.simpleString()

    def run(batches):
        for table in whole_groups(batches, "signature"):
            signature = table.column("signature").to_numpy()
            group = np.cumsum(np.append(0, signature[1:] != signature[:-1]))
            names = table.column("doc").combine_chunks()
            doc = names.dictionary_encode().indices.to_numpy()
            lists = table.column("near").combine_chunks()
            cuts = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())]).astype(np.int64)
            found = earlier_matches(group, doc, table.column("open").to_numpy(), lists.flatten().to_numpy(), cuts,
                                    least, similarity)
            if found:
                row, lead = np.array(found).T
                place = table.column("place").to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [names.take(pa.array(row)), pa.array(place[row]), names.take(pa.array(lead)), pa.array(place[lead])],
                    names=["doc", "place", "source", "source_place"])

    return near.repartition("signature").sortWithinPartitions("signature", "doc", "place").mapInArrow(
        run, f"doc {kind}, place bigint, source {kind}, source_place bigint")


def stretches(matches: DataFrame, least: int) -> DataFrame:
    """``pair, doc, source, low, high, low_there, high_there``: what to compare of each two documents."""
    (middle, before, after), (there, before_there, after_there) = unpacked("place"), unpacked("source_place")
    before, after = F.least(before, before_there), F.least(after, after_there)
    return matches.filter((F.col("doc") != F.col("source")) & (before + after + 1 >= least)).groupBy("doc", "source").agg(
        F.min(middle - before).alias("low"), F.max(middle + after).alias("high"),
        F.min(there - before).alias("low_there"), F.max(there + after).alias("high_there"),
    ).withColumn("pair", F.xxhash64("doc", "source"))


def verified(rows: DataFrame, pairs: DataFrame, shingle_words: int, least: int, similarity: float) -> DataFrame:
    """The passages that the stretches of ``pairs`` have in common, shingle by shingle."""
    pairs = materialize(pairs, "pairs")
    # Both stretches as chunks of their documents.
    sides = F.array(
        F.struct(F.lit(0).alias("side"), F.col("doc").alias("of"), F.col("low").alias("a"), F.col("high").alias("b")),
        F.struct(F.lit(1).alias("side"), F.col("source").alias("of"), F.col("low_there").alias("a"),
                 F.col("high_there").alias("b")),
    )
    asked = pairs.select("pair", "doc", "source", F.inline(sides)).withColumn(
        "chunk", F.explode(F.sequence(F.floor(F.col("a") / CHUNK).cast("int"), F.floor(F.col("b") / CHUNK).cast("int"))))
    involved = asked.select(F.col("of").alias("doc")).distinct()
    texts = rows.join(involved, "doc", "left_semi").dropDuplicates(["doc"])
    chunks = shingle_chunks(texts, shingle_words).withColumnRenamed("doc", "of")
    parts = asked.join(chunks, ["of", "chunk"]).select(
        "pair", "side", "chunk", "doc", "source", "a", "b", "shingles"
    ).repartition("pair").sortWithinPartitions("pair", "side", "chunk")
    kind = rows.schema["doc"].dataType.simpleString()

    names = ["doc", "source", "first_word", "last_word", "source_word", "similarity"]

    def verify(batches):
        for table in whole_groups(batches, "pair"):
            pair, side, chunk, a, b = (table.column(x).to_numpy() for x in ("pair", "side", "chunk", "a", "b"))
            lists = table.column("shingles").combine_chunks()
            values, ends = lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy())
            starts = np.append(0, ends[:-1])
            heads = np.flatnonzero(np.append(True, (pair[1:] != pair[:-1]) | (side[1:] != side[:-1])))
            stops, found = np.append(heads[1:], len(pair)), []
            for i in range(0, len(heads) - 1):
                x, y = heads[i], heads[i + 1]
                if pair[x] != pair[y] or side[x] != 0:
                    continue
                own, other = (
                    values[starts[z] : ends[stop - 1]][a[z] - chunk[z] * CHUNK : b[z] + 1 - chunk[z] * CHUNK]
                    for z, stop in ((x, stops[i]), (y, stops[i + 1]))
                )
                for p, q, share in similar_runs(own, other, least, similarity):
                    match = p + int(np.argmax(np.isin(own[p : q + 1], other)))
                    there = a[y] + max(int(np.argmax(other == own[match])) - (match - p), 0)
                    found.append((x, a[x] + p, a[x] + q + shingle_words - 1, there, share))
            if found:
                row, *places, share = map(np.array, zip(*found))
                at = table.select(["doc", "source"]).take(pa.array(row)).combine_chunks().to_batches()[0]
                yield pa.RecordBatch.from_arrays(
                    [at.column(0), at.column(1), *(pa.array(x.astype(np.int64)) for x in places), pa.array(share)],
                    names=names)

    return parts.mapInArrow(verify, f"doc {kind}, source {kind}, first_word bigint, last_word bigint, "
                                     "source_word bigint, similarity double")


def shared_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", least_words: int = 50,
                    shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``key, source, first_word, last_word, source_word, similarity``: one row per repeated passage.

    ``source`` is the key of an earlier document (by key) that holds the
    passage near ``source_word``.  Words are runs of letters and digits,
    counted from 0.  Null, empty and short texts share nothing.  Rows without
    a key are left out; rows with one key count as one document, of which one
    text is compared.
    """
    ship_package(docs.sparkSession)
    least = least_words - shingle_words + 1
    rows = docs.select(docs[key].alias("doc"), docs[text].alias("text")).filter("doc is not null")
    windows = materialize(signature_windows(rows, shingle_words, least), "windows")
    # Written before the join: on one shuffle with it, Spark could not split a frequent signature.
    first = materialize(windows.groupBy("signature").agg(
        F.min(F.struct("doc", "place")).alias("first"), F.max("doc").alias("_last"), (F.count("*") > 2).alias("more")
    ).filter(F.col("first.doc") < F.col("_last")).drop("_last"), "owners")
    met = materialize(
        windows.join(first, "signature")
        .select("signature", "doc", "place", F.col("first.doc").alias("source"),
                F.col("first.place").alias("source_place"), "more")
        .filter((F.col("doc") != F.col("source")) | (F.col("place") != F.col("source_place"))), "met")
    discard(windows)
    discard(first)
    found = materialize(verified(rows, stretches(met, least), shingle_words, least, similarity), "passages")
    # Windows of three or more where one is in no passage yet.
    several = met.filter("more")
    middle = F.shiftright("place", 32)
    spans = found.select(F.col("doc").alias("_doc"), "first_word", "last_word")
    unmatched = several.filter(F.col("doc") != F.col("source")).join(spans, (F.col("doc") == F.col("_doc")) & middle.between(
        F.col("first_word"), F.col("last_word") - shingle_words + 1), "left_anti").select("signature", "doc", "place")
    unmatched = materialize(unmatched, "unmatched")
    marks = several.join(unmatched.select("signature").distinct(), "signature", "left_semi").select(
        "signature", "doc", "place", F.lit(False).alias("open")
    ).unionByName(unmatched.withColumn("open", F.lit(True))).groupBy("signature", "doc", "place").agg(
        F.max("open").alias("open"))
    matches = matches_among(surroundings(rows, marks, shingle_words, least), least, similarity)
    more = verified(rows, stretches(matches, least), shingle_words, least, similarity)
    return found.unionByName(more).dropDuplicates(["doc", "source", "first_word", "last_word"]).withColumnRenamed("doc", key)
