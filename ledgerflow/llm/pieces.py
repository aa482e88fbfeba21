"""SentencePiece encoding and decoding by a Viterbi search that runs along the text.

For a byte-pair model the best segmentation is the one in which every two
neighbouring pieces stay apart when they are merged alone.  For each prefix of
a text exactly one last piece satisfies this, so the search keeps one
backpointer per place.  Only places within the longest piece can still be
reached, so older ids are committed as soon as the paths from all of those meet
in one boundary, and the window moves on.

No piece spans the start of a word or a character that no longer piece holds, so
all paths meet there too.  Texts repeat most of the words between such places.
Each worker therefore searches a word when it first meets it, many new words side
by side, and remembers the ids of recent ones.  Words longer than the window, such
as texts without blanks, are committed in steps.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from ahocorasick import Automaton
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ledgerflow.llm.storage import then_free

#: How pieces write a blank.
SPACE = "▁"


def _code(piece_id: int) -> bytes:
    return np.int32(piece_id).tobytes()


#: Bytes of recent words that a worker remembers, twice over, and what an entry takes besides its content.
HELD, ENTRY = 10_000_000, 150
#: Pairs of pieces of long words that a worker remembers.
NEAR = 100_000
#: The window in characters; longer words are searched by themselves, with a window that moves.
WINDOW = 48
#: New words searched side by side, and texts encoded at a time.
ABREAST, AT_ONCE = 20_000, 256


class Table:
    """A map from non-negative integers to small ones that looks up whole arrays; it forgets all when half full."""

    def __init__(self, bits: int):
        self.bits, self.used = bits, 0
        self.keys = np.full(1 << bits, -1, np.int64)
        self.values = np.zeros(1 << bits, np.int64)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The values, -1 for keys that are not there."""
        slot = self._slot(keys)
        held = self.keys[slot]
        found = np.where(held == keys, self.values[slot], -1)
        rest = np.flatnonzero((held != keys) & (held != -1))
        while len(rest):
            slot[rest] = (slot[rest] + 1) & (len(self.keys) - 1)
            held = self.keys[slot[rest]]
            same = held == keys[rest]
            found[rest[same]] = self.values[slot[rest[same]]]
            rest = rest[~same & (held != -1)]
        return found

    def add(self, keys: list[int], values: list[int]) -> None:
        if 2 * (self.used + len(keys)) > len(self.keys):
            self.keys[:], self.used = -1, 0
        for key, value, slot in zip(keys, values, self._slot(np.array(keys, np.int64)).tolist()):
            while self.keys[slot] != -1:
                slot = (slot + 1) & (len(self.keys) - 1)
            self.keys[slot], self.values[slot] = key, value
        self.used += len(keys)


class PieceModel:
    """Encodes to the ids the model's own library gives, without begin and end ids."""

    def __init__(self, model: bytes):
        library = SentencePieceProcessor(model_proto=model)
        size = library.get_piece_size()
        text = [library.id_to_piece(i).replace(SPACE, " ") for i in range(size)]
        byte_of = {i: int(text[i][3:5], 16) for i in range(size) if library.is_byte(i)}
        self.byte_code = {b: _code(i) for i, b in byte_of.items()}
        self.unknown = _code(library.unk_id())
        self.content = [bytes((byte_of[i],)) if i in byte_of else b"" if library.is_control(i) else text[i].encode("utf-8")
                        for i in range(size)]
        self.cost = {text[i]: -library.get_score(i) for i in range(size)
                      if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i))}
        if any(" " in p.lstrip(" ") or p.startswith("  ") and p.strip(" ") for p in self.cost):
            raise ValueError("a piece of this model spans the start of a word")
        letters = sorted({c for p in self.cost if len(p) > 1 for c in p} - {" "})
        #: Pieces by number: those of the model under their ids, then characters that only longer pieces hold.
        self.pieces = text + [c for c in letters if c not in self.cost]
        self.number = {p: i for i, p in enumerate(self.pieces) if i >= size or p in self.cost}
        self.codes = [_code(i) for i in range(size)] + [self._fallback(c) for c in self.pieces[size:]]
        self.longest = max(map(len, self.number))
        joined = re.escape("".join(letters))
        self.split = re.compile(f" *[{joined}]+| +|[^{joined} ]").findall
        self.ends = Automaton()  # finds the pieces that end at each place
        for piece, number in self.number.items():
            self.ends.add_word(piece, (len(piece), number))
        self.ends.make_automaton()
        self.sizes = np.array([len(p) for p in self.pieces], np.int32)
        self._make_steps()
        self.fits, self.near, self.merges = Table(20), {}, {}
        self.words: dict[str, bytes] = {}  # the coded ids of recent words
        self.older: dict[str, bytes] = {}  # those of the words before them
        self.held = 0

    def _make_steps(self) -> None:
        """A tree of all pieces read backwards: ``steps`` leads from node and character to node, ``at`` names its piece."""
        nodes, at, keys = {"": 0}, [-1], []
        for piece in self.number:
            for i in range(len(piece) - 1, -1, -1):
                if piece[i:] not in nodes:
                    nodes[piece[i:]] = len(at)
                    at.append(self.number.get(piece[i:], -1))
                    keys.append(nodes[piece[i + 1:]] << 21 | ord(piece[i]))
        self.at = np.array(at, np.int64)
        self.steps = Table(len(keys).bit_length() + 1)
        self.steps.add(keys, range(1, len(at)))

    def _merges(self, piece: int) -> list[tuple[float, str, str]] | None:
        """How a piece's characters merge: the cost of each step with the first and last part after it.

        None if they do not end up as this one piece.
        """
        if piece not in self.merges:
            parts = list(self.pieces[piece])
            found = [(0.0, parts[0], parts[-1])]
            while len(parts) > 1:
                cost, place = min((self.cost.get(a + b, np.inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if cost == np.inf:
                    break
                parts[place:place + 2] = [parts[place] + parts[place + 1]]
                found.append((cost, parts[0], parts[-1]))
            self.merges[piece] = found if len(parts) == 1 else None
        return self.merges[piece]

    def _fit(self, left: int, right: int) -> bool:
        """Whether merging the characters of two neighbouring pieces gives just these two; ``left`` is -1 at the start.

        Both sides merge as they would alone until a merge across their border
        is cheaper than the next one of either; of equal ones the first is taken.
        """
        ours, theirs = self._merges(right), left < 0 or self._merges(left)
        if left < 0 or not (ours and theirs):
            return bool(ours and theirs)
        i = j = 0
        while True:
            before = theirs[i + 1][0] if i + 1 < len(theirs) else np.inf
            after = ours[j + 1][0] if j + 1 < len(ours) else np.inf
            across = self.cost.get(theirs[i][2] + ours[j][1], np.inf)
            if across < before and across <= after:
                return False
            if before == after == np.inf:
                return True
            if before <= after:
                i += 1
            else:
                j += 1

    def _all_fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left.astype(np.int64) + 1) * len(self.pieces) + right
        found = self.fits.get(keys)
        missing = np.flatnonzero(found < 0)
        if len(missing):
            new, where = np.unique(keys[missing], return_inverse=True)
            fit = [self._fit(k // len(self.pieces) - 1, k % len(self.pieces)) for k in new.tolist()]
            self.fits.add(new.tolist(), fit)
            found[missing] = np.array(fit)[where]
        return found == 1

    def search(self, words: list[str]) -> list[bytes]:
        """The coded ids of words that the window holds, given by length; each step looks at one more place of all."""
        length = np.array([len(w) for w in words])
        text = np.zeros((length[-1], len(words)), np.int64)
        text.T[np.arange(length[-1]) < length[:, None]] = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        last = np.full((length[-1] + 1, len(words)), -1, np.int32)  # the last piece up to each place
        for end in range(1, length[-1] + 1):
            word = np.arange(np.searchsorted(length, end), len(words))
            node = np.zeros(len(word), np.int64)
            for start in range(end - 1, max(0, end - self.longest) - 1, -1):
                node = self.steps.get(node << 21 | text[start, word])
                word, node = word[node >= 0], node[node >= 0]
                if not len(word):
                    break
                named = self.at[node] >= 0
                ours, piece = word[named], self.at[node[named]]
                fit = self._all_fit(last[start, ours], piece)
                last[end, ours[fit]] = piece[fit]
        return self._paths(last, length)

    def _paths(self, last: np.ndarray, length: np.ndarray) -> list[bytes]:
        """The coded ids along the backpointers from the end of each word."""
        at, word = length.copy(), np.arange(len(length))
        found = np.full((length[-1], len(length)), -1, np.int32)
        for step in range(length[-1]):
            found[-1 - step, word] = piece = last[at[word], word]
            at[word] -= self.sizes[piece]
            word = word[at[word] > 0]
            if not len(word):
                break
        ids = np.ascontiguousarray(found[-1 - step:].T)
        first = (ids < 0).sum(1).tolist()
        if ids.max() < len(self.content):
            return [row[n:].tobytes() for row, n in zip(ids, first)]
        return [b"".join([self.codes[p] for p in row[n:].tolist()]) for row, n in zip(ids, first)]

    def _stream(self, text: str) -> Iterator[int]:
        """The pieces of a text without word ends, given out once no later text can change them."""
        last, start, solved = {0: -1}, 0, 0  # everything before the start is given out
        for end, (size, piece) in self.ends.iter(text):
            end += 1
            if end > solved and end - size >= start and self._fits(last[end - size], piece):
                last[end], solved = piece, end
                if end == len(text) or end - start >= 2 * self.longest:
                    paths = []
                    for at in [end] if end == len(text) else range(end - self.longest + 1, end + 1):
                        path = [at]
                        while at > start:
                            at -= len(self.pieces[last[at]])
                            path.append(at)
                        paths.append(path)
                    meet = max(set(paths[0]).intersection(*paths[1:]))
                    yield from (last[p] for p in reversed(paths[0]) if start < p <= meet)
                    start = meet
                    last = {p: piece for p, piece in last.items() if p >= start}

    def _fits(self, left: int, right: int) -> bool:
        found = self.near.get((left, right))
        if found is None:
            if len(self.near) > NEAR:
                self.near.clear()
            found = self.near[left, right] = self._fit(left, right)
        return found

    def _fallback(self, character: str) -> bytes:
        return b"".join(self.byte_code[b] for b in character.encode("utf-8")) if self.byte_code else self.unknown

    def _learn(self, words: set[str]) -> None:
        """Encode the words that are not remembered from before, and remember them all."""
        again = {w: self.older[w] for w in words if w in self.older}
        rest = words.difference(again)
        plain = sorted((w for w in rest if len(w) <= WINDOW and (len(w) > 1 or w in self.number)), key=len)
        for at in range(0, len(plain), ABREAST):
            again |= zip(plain[at:at + ABREAST], self.search(plain[at:at + ABREAST]))
        for word in rest.difference(plain):
            again[word] = b"".join([self.codes[p] for p in self._stream(word)]) if len(word) > 1 else self._fallback(word)
        self.words |= again
        self.held += sum(len(w) + len(ids) for w, ids in again.items()) + ENTRY * len(again)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text; empty text has none."""
        if self.held > HELD:  # the words met least recently go
            self.older, self.words, self.held = self.words, {}, 0
        split = [self.split(" " + text.replace(SPACE, " ")) if text else [] for text in texts]
        new = set().union(*split).difference(self.words)
        if new:
            self._learn(new)
        return [np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.int32) for words in split]

    def decode(self, ids: list[int]) -> str:
        """The text of the ids: bytes are joined into characters and the leading blank goes."""
        return b"".join(map(self.content.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


_models: dict[int, PieceModel] = {}


def _shared_model(spark: SparkSession, model_file: str):
    """A function that gives the model on any worker, which keeps it for its next task."""
    with open(model_file, "rb") as file:
        content = file.read()
    shared, key = spark.sparkContext.broadcast(content), hash(content)

    def model() -> PieceModel:
        if key not in _models:
            _models.clear()
            _models[key] = PieceModel(shared.value)
        return _models[key]

    return model


def encode(spark: SparkSession, docs: DataFrame, model_file: str) -> DataFrame:
    """The documents with ``piece_ids`` and ``restored`` added.

    ``piece_ids`` are the ids of the whole text, none for a NULL or empty one.
    ``restored`` tells whether decoding them gives the text back exactly; a
    text that holds the model's own blank sign does not.  Columns that already
    have one of the names are replaced.
    """
    model = _shared_model(spark, model_file)

    @F.arrow_udf("piece_ids array<int>, restored boolean")
    def coded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in then_free(batches):  # holds up to some thousand whole texts, so only a few at a time become strings
            for at in range(0, len(batch), AT_ONCE):
                texts = batch.slice(at, AT_ONCE).to_pylist()
                ids = model().encode(texts)
                restored = [model().decode(i.tolist()) == t for i, t in zip(ids, texts)]
                yield pa.StructArray.from_arrays([pa.array(ids, pa.list_(pa.int32())), pa.array(restored)],
                                                 ["piece_ids", "restored"])

    found = docs.drop("piece_ids", "restored").withColumn("_coded", coded(F.coalesce("text", F.lit(""))))
    return found.select("*", "_coded.*").drop("_coded")


def decode(spark: SparkSession, encoded: DataFrame, model_file: str, into: str = "decoded") -> DataFrame:
    """The rows with the text of ``piece_ids`` added under the name ``into``; NULL ids give empty text."""
    model = _shared_model(spark, model_file)

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for ids in batches:
            yield ids.map(lambda x: "" if x is None else model().decode(x.tolist()))

    return encoded.withColumn(into, text("piece_ids"))
