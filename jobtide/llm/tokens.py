"""Token counts from a byte-pair vocabulary compiled into a finite-state transducer.

A greedy merge tokenizer looks as if it needed the whole text, but whether two
tokens may stand side by side depends on those two alone.  So the encoding of
a prefix is known from its last token, and the encoding one character later
from a few earlier positions: those from which a vocabulary entry could still
be growing.  These positions, with their last tokens and how many tokens were
written since, are the state.  Each transition is annotated with the change in
the number of tokens, so counting is a table lookup per character.

States are compiled when a text first reaches them and kept for the life of
the Python worker.  No vocabulary entry goes on past the end of a word, so
every word starts in the initial state whatever came before: all words of a
batch run in step, one character at a time.  Long words are cut into chunks,
whose state maps are composed.  A prefix sum gives the count of each text.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from jobtide.llm.rows import per_text
from jobtide.llm.words import slices, sums_by_text

SPACE = "▁"
# Beyond this many states all are dropped and compiled anew, which bounds memory.
STATES = 200_000
# Words are run in chunks of this many characters, and so many words at a time.
CHUNK, WORDS = 256, 100_000
_CODES, _CODE_BITS = 0x110000, 21
# Transitions are looked up in a table of fixed size first, 64 MB in all.
_TABLE_BITS = 22
_EMIT_BITS, _EMIT_ZERO = 6, 32


class Transducer:
    """Counts tokens of words; ``scores`` maps every vocabulary entry to its merge priority."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.growing = {piece[:i] for piece in scores for i in range(1, len(piece))}
        # Of every code point whether the vocabulary uses it.
        self.known = np.zeros(_CODES, bool)
        self.known[[ord(char) for char in set("".join(scores))]] = True
        self.clear()

    def clear(self) -> None:
        """Forget all compiled states."""
        # A state lists (characters since the position, last token before it, tokens since).
        self.states = [(("", "", 0),)]
        self.numbers = {self.states[0]: 0}
        self.adjacent, self.needed, self.compiled = {}, {}, {}
        self.cells = np.full(1 << _TABLE_BITS, -1, np.int64)
        self.packed = np.zeros(1 << _TABLE_BITS, np.int64)

    def may_follow(self, left: str, right: str) -> bool:
        """Whether merging ``left + right`` from single characters ends in these two tokens."""
        if not left:
            return True
        known = self.adjacent.get((left, right))
        if known is None:
            parts, scores = list(left + right), self.scores
            while len(parts) > 1:
                best, at = max((scores.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if best == -np.inf:
                    break
                parts[-at : 2 - at] = [parts[-at] + parts[1 - at]]
            known = self.adjacent[left, right] = parts == [left, right]
        return known

    def relevant(self, left: str, text: str) -> str:
        """``left``, or nothing if no entry can join its end with what follows it.

        ``text`` is what is known of the following token.  Forgetting tokens
        that cannot matter any more keeps the number of states small.
        """
        known = self.needed.get((left, text))
        if known is None:
            ends = [left[i:] for i in range(len(left))]
            known = self.needed[left, text] = any(end + text in self.growing for end in ends) or any(
                end + text[:i] in self.scores for end in ends for i in range(1, len(text) + 1)
            )
        return left if known else ""

    def compile(self, state: int, char: str) -> int:
        """Packed next state and change in the number of tokens."""
        open_ = [(text + char, last, since) for text, last, since in self.states[state]]
        token, last, since = next(
            (x for x in open_ if (x[0] in self.scores or len(x[0]) == 1) and self.may_follow(x[1], x[0]))
        )
        change = 1 - since
        after = tuple(
            (text, self.relevant(last, text), since + change) for text, last, since in open_ if text in self.growing
        ) + (("", self.relevant(token, ""), 0),)
        number = self.numbers.get(after)
        if number is None:
            number = self.numbers[after] = len(self.states)
            self.states.append(after)
        return (number << _EMIT_BITS) | (change + _EMIT_ZERO)

    def transition(self, cell: int) -> int:
        """The compiled transition of a state and a character, packed into ``cell``."""
        known = self.compiled.get(cell)
        if known is None:
            known = self.compile(cell >> _CODE_BITS, chr(cell & ((1 << _CODE_BITS) - 1)))
            self.compiled[cell] = known
        return known

    def step(self, states: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Packed transitions from ``states`` by the characters ``codes``."""
        cells = states << _CODE_BITS | codes
        # Spread over the table by multiplication; a later transition takes the place of an earlier one.
        places = (cells.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)
        packed = self.packed[places]
        missing = np.flatnonzero(self.cells[places] != cells)
        if len(missing):
            new, at = np.unique(cells[missing], return_inverse=True)
            packed[missing] = np.array([self.transition(cell) for cell in new.tolist()], np.int64)[at]
            self.cells[places[missing]], self.packed[places[missing]] = cells[missing], packed[missing]
        return packed

    def run(self, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, entry: np.ndarray
            ) -> tuple[np.ndarray, np.ndarray]:
        """Last state and number of tokens of each run of characters, started in state ``entry``."""
        # Longest first: those still running are always a leading part.
        order = np.argsort(-lengths, kind="stable")
        first, length, state = starts[order], lengths[order], entry[order]
        total = np.zeros(len(order), np.int64)
        running = len(order)
        for step in range(int(length[0]) if len(length) else 0):
            while running and length[running - 1] <= step:
                running = int(np.searchsorted(-length, -step, "left"))
            packed = self.step(state[:running], codes[first[:running] + step])
            state[:running] = packed >> _EMIT_BITS
            total[:running] += (packed & ((1 << _EMIT_BITS) - 1)) - _EMIT_ZERO
        last, out = np.empty_like(state), np.empty_like(total)
        last[order], out[order] = state, total
        return last, out

    def count(self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Number of tokens of each word ``codes[start:end]``.

        Long words are cut into chunks that run side by side.  A chunk maps the
        state it is entered in to its last state and its tokens.  Maps are only
        worked out for states that occur: first for the initial state, then,
        where the chunk before ends in another one, for that.  As a state forgets
        what lies more than a few tokens back, two or three rounds settle a word.
        """
        if len(self.states) > STATES:
            self.clear()
        pieces = np.maximum(1, -(-(ends - starts) // CHUNK))
        word = np.repeat(np.arange(len(starts)), pieces)
        turn = np.arange(len(word)) - (np.cumsum(pieces) - pieces)[word]
        begin = starts[word] + turn * CHUNK
        length = np.minimum(ends[word] - begin, CHUNK)
        entry, last, total = (np.zeros(len(word), np.int64) for _ in range(3))
        open_ = np.arange(len(word))
        while len(open_):
            last[open_], total[open_] = self.run(codes, begin[open_], length[open_], entry[open_])
            behind = open_[open_ + 1 < len(word)] + 1
            behind = behind[turn[behind] > 0]
            open_ = behind[entry[behind] != last[behind - 1]]
            entry[open_] = last[open_ - 1]
        return sums_by_text(total, np.append(np.cumsum(pieces) - pieces, len(word)))


def read_vocabulary(path: str) -> dict[str, float]:
    """Entries and merge scores of a sentencepiece BPE model with byte fallback."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special = (model.is_byte, model.is_control, model.is_unknown, model.is_unused)
    return {
        model.id_to_piece(i): model.get_score(i)
        for i in range(model.get_piece_size())
        if not any(is_special(i) for is_special in special)
    }


def count_tokens(transducer: Transducer, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Tokens of each text of a slice.

    A text is written with a mark for every space and one before its start; a
    character outside the vocabulary's alphabet costs one token per byte.
    """
    codes = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    heads = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=heads[1:])
    cuts = heads[offsets]
    some = np.flatnonzero(np.diff(cuts) > 0)
    codes = np.insert(np.where(codes == 32, ord(SPACE), codes), cuts[some], ord(SPACE)).astype(np.int64)
    added = np.zeros(len(cuts), np.int64)
    added[some + 1] = 1
    cuts = cuts + np.cumsum(added)
    known = transducer.known[codes]
    space = codes == ord(SPACE)
    # A word starts at a mark that follows another character, and around foreign characters.
    begins = np.ones(len(codes), bool)
    begins[1:] = (space[1:] & ~space[:-1]) | ~known[1:] | ~known[:-1]
    begins[cuts[:-1][cuts[:-1] < len(codes)]] = True
    starts = np.flatnonzero(begins)
    ends = np.append(starts[1:], len(codes))
    counts = np.zeros(len(starts), np.int64)
    own = known[starts]
    first, last, found = starts[own], ends[own], []
    for at in range(0, len(first), WORDS):
        low, high = first[at], last[at : at + WORDS][-1]
        found.append(transducer.count(codes[low:high], first[at : at + WORDS] - low, last[at : at + WORDS] - low))
    counts[own] = np.concatenate([np.zeros(0, np.int64), *found])
    foreign = codes[starts[~own]]
    counts[~own] = 1 + (foreign > 0x7F) + (foreign > 0x7FF).astype(int) + (foreign > 0xFFFF)
    return sums_by_text(counts, np.searchsorted(starts, cuts))


_compiled = {}


def compiled(name: str, vocabulary: dict[str, float]) -> Transducer:
    """The transducer of a vocabulary, kept between the tasks of a Python worker."""
    if name not in _compiled:
        _compiled.clear()
        _compiled[name] = Transducer(vocabulary)
    return _compiled[name]


def add_token_counts(docs: DataFrame, vocabulary: dict[str, float], text: str = "text",
                     keep=("doc_id",)) -> DataFrame:
    """``row`` (a struct of the ``keep`` columns), ``n_bytes`` and ``n_tokens`` of every row.

    A null or empty text has no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    name = uuid.uuid4().hex

    def prepare():
        transducer = compiled(name, shared.value)

        def compute(texts):
            size, count = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
            for first, data, offsets in slices(texts):
                last = first + len(offsets) - 1
                size[first:last] = np.diff(offsets)
                count[first:last] = count_tokens(transducer, data, offsets)
            return pa.array(size), pa.array(count)

        return compute

    return per_text(docs, text, keep, "n_bytes bigint, n_tokens bigint", prepare)
