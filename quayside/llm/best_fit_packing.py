"""Packing whole documents into as few training sequences as possible by bin completion.

The longest document left opens a sequence, and a search completes it: it enumerates
fillings, each leaving less room than those before it, since a filling is never worse than
one that its documents could replace. Sequences are filled one after another as long as the
room lost stays within what a given number of sequences can lose; where that fails, the next
best filling is tried. Best-fit packing gives the solution to beat. Groups of documents are
packed independently, each in one task.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

END_OF_DOCUMENT = 1
PIECES_PER_GROUP = 50_000
# Steps of the search for one filling, and for a group's packing into a given number.
FILLING_STEPS = 300
SEARCH_STEPS = 300_000
KNOWN_STRETCHES = 300_000
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
WORD_END = "</w>"


@lru_cache(maxsize=2)
def _vocabulary(path: str) -> tuple[tiktoken.Encoding, np.ndarray, dict[str, int]]:
    """The word vocabulary at ``path`` with a space as word end.

    With it come the ids of the tokens that end a word, and the marker tokens.

    Ids follow the order of merges, as ranks do, so they are the same numbers.
    """
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    # In the file, printable bytes stand for themselves, the others for code points from 256 on.
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}

    def token(name: str) -> bytes:
        word = name.removesuffix(WORD_END)
        return bytes(map(byte.get, word)) + b" " * (word != name)

    ranks = {token(name): i for name, i in stored["model"]["vocab"].items()}
    markers = {added["content"]: added["id"] for added in stored["added_tokens"]}
    ending = np.array([i for token, i in ranks.items() if token.endswith(b" ")])
    return tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks,
                             special_tokens={}), ending, markers


class WordEncoder:
    """Encodes texts with the word vocabulary at ``path``, each different stretch only once."""

    def __init__(self, path: str):
        self.encoding, ending, self.markers = _vocabulary(path)
        self.ends_word = np.isin(np.arange(self.encoding.n_vocab), ending)
        self.marker = re.compile(f"({'|'.join(map(re.escape, self.markers))})")
        self.known: dict[str, bytes] = {}

    def _learn(self, stretches: list[str]) -> None:
        """Add the token ids of new stretches, which are encoded together."""
        words = [[s] if s.isalpha() else WORD.findall(s) for s in stretches]
        text = "".join(f"{word} " for found in words for word in found)
        ids = np.array(self.encoding.encode_ordinary(text), "<u4")
        after_word = np.concatenate([[0], np.flatnonzero(self.ends_word[ids]) + 1])
        bounds = 4 * after_word[np.cumsum([0, *map(len, words)])]
        raw = ids.tobytes()
        self.known.update(zip(stretches, map(raw.__getitem__, map(slice, bounds, bounds[1:]))))

    def _plain_ids(self, text: str) -> bytes:
        # Each letter becomes small on its own; str.lower would look at a sigma's place.
        text = normalize("NFC", text).replace("\u03a3", "\u03c3").lower()
        # Tokens never reach across white space. Other white space is left to WORD.
        stretches = text.replace("\n", " ").split(" ")
        if len(self.known) > KNOWN_STRETCHES:
            self.known.clear()
        if new := set(stretches).difference(self.known):
            self._learn(list(new))
        return b"".join(map(self.known.__getitem__, stretches))

    def token_ids(self, text: str) -> bytes:
        """The text's token ids as little-endian unsigned 32-bit numbers."""
        return b"".join(
            np.array([self.markers[part]], "<u4").tobytes() if part in self.markers
            else self._plain_ids(part) for part in self.marker.split(text))


def document_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 4096,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's tokens and an end token, in one piece unless it exceeds ``capacity``.

    Columns: ``id_col``, ``piece`` (from 0), ``start`` (tokens before the piece), ``length``
    and ``token_ids`` (little-endian unsigned 32-bit numbers). Longer documents are cut into
    pieces of ``capacity`` tokens; the last one may be shorter. ``tokenizer_path`` names a
    file that every executor can open. A null or empty text is one piece that holds only the
    end token, and repeated rows are documents of their own.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_path)
        for whole in batches:
            for first in range(0, whole.num_rows, 512):
                batch = whole.slice(first, 512)
                found = []
                for row, text in enumerate(batch.column(1)):
                    ids = encoder.token_ids(text.as_py()) + end
                    found += [(row, at, ids[4 * at:4 * (at + capacity)])
                              for at in range(0, len(ids) // 4, capacity)]
                row, start, ids = zip(*found)
                start = np.array(start, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row, pa.int64())),
                     pa.array((start // capacity).astype(np.int32)), pa.array(start),
                     pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary())],
                    ["id", "piece", "start", "length", "token_ids"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(
        encode, f"id {id_type}, piece int, start long, length long, token_ids binary"
    ).withColumnRenamed("id", id_col)


def fewest_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A number of sequences that no packing of pieces of these lengths can undercut.

    Pieces above half the capacity never share a sequence. Without the pieces shorter than
    some length, the rest must still fit beside those, for whichever length says most.
    """
    count = np.bincount(lengths, minlength=capacity + 1)
    tokens = np.cumsum(count * np.arange(capacity + 1))
    half = capacity // 2
    shortest = np.arange(half + 1)
    middle = tokens[half] - tokens[shortest] + count[shortest] * shortest
    # Pieces that leave less room than the shortest one considered take a sequence each.
    beside, up_to = capacity - shortest, np.cumsum(count)
    sharing = up_to[beside] - up_to[half]
    room = sharing * capacity - (tokens[beside] - tokens[half])
    extra = np.maximum(0, -(-(middle - room) // capacity))
    return int(max(count[half + 1:].sum() + extra.max(), -(-tokens[-1] // capacity)))


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Lengths in falling order, each placed where it leaves the least room."""
    rooms: list[tuple[int, int]] = []
    filled: list[list[int]] = []
    for length in sorted(lengths, reverse=True):
        at = bisect_left(rooms, (length, -1))
        if at < len(rooms):
            room, number = rooms.pop(at)
        else:
            room, number = capacity, len(filled)
            filled.append([])
        filled[number].append(length)
        if room > length:
            insort(rooms, (room - length, number))
    return filled


class _Pieces:
    """How many pieces of each length are left."""

    def __init__(self, lengths: list[int], capacity: int):
        self.count = np.bincount(lengths, minlength=capacity + 1).tolist()
        self.present = sum(1 << length for length, n in enumerate(self.count) if n)

    def longest(self, limit: int) -> int:
        """The greatest length left that is at most ``limit``; 0 if there is none."""
        return max(0, (self.present & ((2 << limit) - 1)).bit_length() - 1)

    def take(self, length: int) -> None:
        self.count[length] -= 1
        if not self.count[length]:
            self.present ^= 1 << length

    def put_back(self, length: int) -> None:
        if not self.count[length]:
            self.present ^= 1 << length
        self.count[length] += 1


def fillings(left: _Pieces, room: int, spare: int) -> tuple[list[tuple[int, list[int]]], int]:
    """Fillings of ``room`` that lose at most ``spare``, from the worst to the best, and steps.

    Each one loses less than those before it, so none could be replaced by an earlier one.
    """
    found, chosen, steps = [], [], 0
    length, best = left.longest(room), spare + 1
    while steps < FILLING_STEPS:
        steps += 1
        if length:
            left.take(length)
            chosen.append(length)
            room -= length
            length = left.longest(min(room, length))
            continue
        if room < best:
            best = room
            found.append((room, chosen.copy()))
        if not best or not chosen:
            break
        last = chosen.pop()
        left.put_back(last)
        room += last
        length = left.longest(last - 1)
    for length in chosen:
        left.put_back(length)
    return found, steps


def complete(lengths: list[int], capacity: int, sequences: int) -> list[list[int]] | None:
    """A packing into at most ``sequences``, or None if the search finds none."""
    left = _Pieces(lengths, capacity)
    spare = sequences * capacity - sum(lengths)
    tried: list[tuple[list, int, int]] = []  # other fillings, first length, room lost
    packed: list[list[int]] = []
    steps = 0
    while left.present:
        first = left.longest(capacity)
        left.take(first)
        choices, used = fillings(left, capacity - first, spare)
        steps += used
        while not choices:
            left.put_back(first)
            if not tried or steps > SEARCH_STEPS:
                return None
            choices, first, lost = tried.pop()
            spare += lost
            for length in packed.pop()[1:]:
                left.put_back(length)
        lost, chosen = choices.pop()
        for length in chosen:
            left.take(length)
        packed.append([first, *chosen])
        tried.append((choices, first, lost))
        spare -= lost
    return packed


def packed_lengths(lengths: list[int], capacity: int) -> list[list[int]]:
    """The lengths in as few sequences as the search finds."""
    packed = best_fit(lengths, capacity)
    fewest = fewest_sequences(np.array(lengths), capacity)
    while fewest < len(packed):
        aim = (fewest + len(packed)) // 2
        better = complete(lengths, capacity, aim)
        if better is None:
            fewest = aim + 1
        else:
            packed = better
    return packed


def pack_whole(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """``pieces`` with the ``sequence_id`` that holds each one and its ``offset`` there.

    ``pieces`` needs ``length`` (1 to ``capacity``); all its columns stay. It is read twice,
    so pass a stored table, best without token ids. Groups of about PIECES_PER_GROUP pieces
    are packed independently, which loses less than one sequence for each group.
    """
    groups = 1 + pieces.count() // PIECES_PER_GROUP
    grouped = pieces.withColumn("group", F.pmod(
        F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))

    def pack(table: pa.Table) -> pa.Table:
        group = table.column("group")[0].as_py()
        lengths = table.column("length").to_pylist()
        waiting = defaultdict(list)
        for row, length in enumerate(lengths):
            waiting[length].append(row)
        sequence, offset = np.empty((2, len(lengths)), np.int64)
        for number, filled in enumerate(packed_lengths(lengths, capacity)):
            at = 0
            for length in filled:
                row = waiting[length].pop()
                sequence[row], offset[row] = number * groups + group, at
                at += length
        return table.drop_columns("group").append_column(
            "sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")
    return grouped.groupBy("group").applyInArrow(pack, schema)
