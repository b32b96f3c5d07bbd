"""Encoding texts with a SentencePiece BPE model, each piece traced back to the bytes it came from.

A text is first normalised: at each place the longest prefix that the model's compiled character map
knows is replaced by its counterpart, and the byte where each resulting character came from is noted.
The normalised text is then merged into pieces, and the notes turn every piece into a span of the
original UTF-8 text. The ids equal those of the sentencepiece library.

Merges never join two characters that no piece holds side by side. Texts are therefore cut there,
and the pieces of a part that came before are looked up instead of merged again.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwise.llm.hashing import slices

SPACE = "▁"
_KNOWN_PARTS = 200_000
_LONG_PART = 64
_NONE = (1 << 31) - 1


class CharacterMap:
    """The compiled map of a model: a double-array trie over UTF-8 bytes, and the replacements it points to."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist()
        self.replacements = compiled[4 + size:]

    def longest(self, data: bytes, at: int) -> tuple[int, str] | None:
        """Length in bytes and replacement of the longest known prefix of ``data[at:]``."""
        units, found, node = self.units, None, 0

        def below(unit: int) -> int:
            return (unit >> 10) << ((unit & (1 << 9)) >> 6)

        node ^= below(units[0])
        for i in range(at, len(data)):
            node ^= data[i]
            unit = units[node]
            if unit & 0x800000FF != data[i]:
                break
            node ^= below(unit)
            if unit & (1 << 8):
                found = i + 1 - at, units[node] & 0x7FFFFFFF
        if found is None:
            return None
        return found[0], self.replacements[found[1]:self.replacements.index(b"\0", found[1])].decode()


class PieceModel:
    """The vocabulary and normalisation rules of a serialised BPE model."""

    def __init__(self, serialised: bytes):
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto.FromString(serialised)
        kinds, rules, trainer = model.SentencePiece, model.normalizer_spec, model.trainer_spec
        if trainer.model_type != trainer.BPE or trainer.treat_whitespace_as_suffix or not rules.escape_whitespaces or any(
                p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in model.pieces):
            raise ValueError("Only BPE models with leading white space marks and without user-defined or unused pieces can be used")
        self.map = CharacterMap(rules.precompiled_charsmap) if rules.precompiled_charsmap else None
        self.dummy_prefix, self.trim = rules.add_dummy_prefix, rules.remove_extra_whitespaces
        self.unknown, self.begin, self.end = trainer.unk_id, trainer.bos_id, trainer.eos_id
        self.bytes = [0] * 256 if trainer.byte_fallback else None
        scores: dict[str, tuple[float, int]] = {}
        self.surfaces: list[bytes] = []
        for i, piece in enumerate(model.pieces):
            surface = b""
            if piece.type == kinds.NORMAL:
                scores[piece.piece] = -piece.score, i
                surface = piece.piece.replace(SPACE, " ").encode()
            elif piece.type == kinds.BYTE:
                surface = bytes([int(piece.piece[3:5], 16)])
                if self.bytes:
                    self.bytes[surface[0]] = i
            elif piece.type == kinds.UNKNOWN:
                surface = trainer.unk_surface.encode()
            self.surfaces.append(surface)
        self.marked = {i for p, (_, i) in scores.items() if p.startswith(SPACE)}
        # Pieces are numbered from the best on. ``joins`` has the piece that two neighbours make, sorted by
        # the pair's numbers.
        ordered = sorted(scores, key=scores.get)
        ranks = {p: n for n, p in enumerate(ordered)}
        pairs = {pair for p in scores for pair in pairwise(p)}
        joined = {c for pair in pairs for c in pair} - {SPACE}
        if not joined <= ranks.keys() or any(b == SPACE != a for a, b in pairs):
            raise ValueError("Pieces with white space inside or with characters that are no pieces cannot be used")
        self.packed = np.array([scores[p][1] | len(p) << 32 for p in ordered], np.int64)
        self.single = {p: n for p, n in ranks.items() if len(p) == 1}
        joins = sorted((ranks[p[:i]] << 32 | ranks[p[i:]], n) for p, n in ranks.items()
                       for i in range(1, len(p)) if p[:i] in ranks and p[i:] in ranks)
        self.joins = np.array([*joins, (_NONE << 32, _NONE)], np.int64).T.copy()
        mixed = any(a.isalpha() != b.isalpha() for a, b in pairs if a != SPACE)
        alike = [joined] if mixed else [{c for c in joined if c.isalpha()}, {c for c in joined if not c.isalpha()}]
        runs = [f"[{''.join(map(re.escape, sorted(k)))}]+" for k in alike if k]
        self.parts = re.compile(f"(?s){SPACE}*(?:{'|'.join(runs)})|{SPACE}+|." if runs else f"(?s){SPACE}+|.")
        self.known: dict[str, bytes] = {}

    def __reduce_ex__(self, protocol):
        return _restored, (self.__dict__ | {"known": {}},)

    def normalised(self, text: str) -> tuple[str, np.ndarray]:
        """The text that is merged, and for each of its characters and its end the byte it came from."""
        data = text.encode()
        if not data:
            return "", np.zeros(1, np.int64)
        prefix = [0] if self.dummy_prefix else []
        if self.map is None and not self.trim:
            starts = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
            return SPACE * len(prefix) + text.replace(" ", SPACE), np.concatenate([prefix, starts, [len(data)]]).astype(np.int64)
        out, origin, at, after_space = [], [], 0, self.trim
        while at < len(data):
            hit = self.map and self.map.longest(data, at)
            if hit:
                size, new = hit
            else:
                size = 1 + (data[at] >= 0xC0) + (data[at] >= 0xE0) + (data[at] >= 0xF0)
                new = data[at:at + size].decode()
            if after_space:
                new = new.lstrip(" ")
            if new:
                if not out and prefix:
                    out, origin = [SPACE], [at if self.trim else 0]
                out.append(new.replace(" ", SPACE))
                origin += [at] * len(new)
                after_space = self.trim and new.endswith(" ")
            at += size
        made = "".join(out)
        end = len(data)
        if self.trim:
            kept = len(made.rstrip(SPACE))
            end = origin[kept] if kept < len(origin) else end
            made, origin = made[:kept], origin[:kept]
        return made, np.array([*origin, end], np.int64)

    def joined(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Numbers of the pieces that pairs of neighbours make, ``_NONE`` where there is no such piece."""
        pair = first << 32 | second
        at = np.searchsorted(self.joins[0], pair)
        return np.where(self.joins[0][at] == pair, self.joins[1][at], _NONE)

    def learn(self, parts: list[str]) -> None:
        """Merges parts of a normalised text and adds them to ``known``: for each piece an integer with its
        id and, from bit 32 on, its length in characters.

        Of each part, the pair of neighbours that makes the best piece is merged first, the leftmost of equal
        ones. All parts are merged side by side, one pair of each at a time.
        """
        for part in [p for p in parts if len(p) == 1 and p not in self.single]:
            # The last byte stands for the whole character.
            ids = [self.bytes[b] for b in part.encode()] if self.bytes else [self.unknown]
            self.known[part] = np.array([*ids[:-1], ids[-1] | 1 << 32], np.int64).tobytes()
        parts = [p for p in parts if len(p) > 1 or p in self.single]
        for part in [p for p in parts if len(p) > _LONG_PART]:
            self.known[part] = self.packed[self.merged(part)].tobytes()
        parts = [p for p in parts if len(p) <= _LONG_PART]
        if not parts:
            return
        letters = "".join(parts)
        codes, which = np.unique(np.frombuffer(letters.encode("utf-32-le"), "<u4"), return_inverse=True)
        signs = np.array([self.single[chr(c)] for c in codes], np.int64)[which]
        part = np.repeat(np.arange(len(parts)), list(map(len, parts)))
        place = np.arange(len(letters))
        made = np.where(np.diff(part, append=-1) == 0, self.joined(signs, np.append(signs[1:], 0)), _NONE)
        places, finished = [], []
        while len(signs):
            first = np.flatnonzero(np.diff(part, prepend=-1))
            best = np.repeat(np.minimum.reduceat(made, first), np.diff(first, append=len(part)))
            kept = best != _NONE
            places.append(place[~kept])
            finished.append(signs[~kept])
            at = np.flatnonzero(kept & (made == best))
            at = at[np.diff(part[at], prepend=-1) != 0]
            signs[at] = made[at]
            after = np.minimum(at + 2, len(part) - 1)
            made[at] = np.where((after == at + 2) & (part[after] == part[at]), self.joined(signs[at], signs[after]), _NONE)
            later = at[(at > 0) & (part[at - 1] == part[at])]
            made[later - 1] = self.joined(signs[later - 1], signs[later])
            kept[at + 1] = False
            signs, made, part, place = signs[kept], made[kept], part[kept], place[kept]
        order = np.argsort(place := np.concatenate(places))
        pieces = self.packed[np.concatenate(finished)[order]].tobytes()
        ends = np.searchsorted(place[order], np.cumsum(list(map(len, parts))))
        ends = (ends * self.packed.itemsize).tolist()
        self.known.update((p, pieces[a:b]) for p, a, b in zip(parts, [0, *ends], ends, strict=False))

    def merged(self, part: str) -> list[int]:
        """Numbers of the pieces of one long part. A queue of pairs keeps the time near proportional to its length."""
        signs = [self.single[c] for c in part]
        size = len(signs)
        left, right = list(range(-1, size - 1)), [*range(1, size), -1]
        pairs = dict(zip(*self.joins.tolist(), strict=True))
        queue: list[tuple[int, int, int, int, int]] = []

        def offer(i: int, j: int) -> None:
            if i >= 0 and j >= 0 and (made := pairs.get(signs[i] << 32 | signs[j])) is not None:
                heapq.heappush(queue, (made, i, j, signs[i], signs[j]))

        for i in range(size - 1):
            offer(i, i + 1)
        while queue:
            made, i, j, first, second = heapq.heappop(queue)
            if right[i] != j or signs[i] != first or signs[j] != second:
                continue
            signs[i], signs[j], right[i] = made, -1, right[j]
            if right[j] >= 0:
                left[right[j]] = i
            offer(left[i], i)
            offer(i, right[i])
        return [s for s in signs if s >= 0]

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of each text's pieces and the byte of the text where each ends. Each piece starts where the one
        before it ends; a begin and an end piece enclose them if the model has such."""
        if len(self.known) >= _KNOWN_PARTS:
            self.known.clear()
        made = [self.normalised(text) for text in texts]
        parts = [self.parts.findall(text) for text, _ in made]
        self.learn(list(set().union(*parts) - self.known.keys()))
        first, final = [self.begin] * (self.begin >= 0), [self.end] * (self.end >= 0)
        for listed, (_, origin) in zip(parts, made, strict=True):
            packed = np.frombuffer(b"".join(map(self.known.__getitem__, listed)), np.int64)
            ids, ends = packed & 0xFFFFFFFF, origin[np.cumsum(packed >> 32)]
            if self.bytes is None and len(ids):  # neighbouring unknown characters are one piece
                last = ~((ids == self.unknown) & np.append(ids[1:] == self.unknown, False))
                ids, ends = ids[last], ends[last]
            yield (np.concatenate([first, ids, final]).astype("<u4"),
                   np.concatenate([[0] * len(first), ends, [origin[-1]] * len(final)]).astype("<u4"))

    def decode(self, ids: np.ndarray) -> str:
        """The text of a list of ids. Bytes that are no valid character each become
        U+FFFD; a begin or end piece between two bytes parts them."""
        listed = ids.tolist()
        parts = list(map(self.surfaces.__getitem__, listed))
        if self.dummy_prefix or self.trim:
            for i, surface in enumerate(parts):
                if listed[i] in self.marked:
                    parts[i] = surface[1:]
                    if not self.trim:
                        break
                if parts[i]:
                    break
        runs = [parts] if b"" not in parts[1:-1] else (run for some, run in groupby(parts, bool) if some)
        return re.sub("[\udc80-\udcff]", "�", "".join(b"".join(run).decode("utf-8", "surrogateescape") for run in runs))


def _restored(state: dict) -> PieceModel:
    model = object.__new__(PieceModel)
    model.__dict__.update(state)
    return model


def read_model(path: str) -> PieceModel:
    """Reads a model file that the driver can open; tasks get the parsed model."""
    with open(path, "rb") as file:
        return PieceModel(file.read())


def _added(frame: DataFrame, source: str, columns: dict[str, str], make) -> DataFrame:
    """Adds columns that ``make`` computes from one column, a few megabytes of it at a time."""
    kept = [c for c in frame.columns if c not in columns]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, source):
            made = make(batch.column(source))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *made], names=[*kept, *columns])

    types = {f.name: f.dataType.simpleString() for f in frame.select(*kept).schema} | columns
    return frame.mapInArrow(add, ", ".join(f"`{name}` {kind}" for name, kind in types.items()))


def encode_texts(frame: DataFrame, model: PieceModel, text: str = "text") -> DataFrame:
    """Adds ``piece_ids`` and ``piece_ends`` to a table: the pieces of each text and the byte of its UTF-8
    form where each ends, which is where the next one begins. Both are packed as little-endian unsigned 32-bit
    integers, as ``numpy.frombuffer(value, "<u4")`` reads them.

    Every row gives one row, repeated ones too. Null counts as empty and has only the begin and end pieces.
    Columns of those two names are replaced, all others stay. A text is encoded whole, whatever its length.
    """
    def pieces(texts: pa.Array) -> list[pa.Array]:
        found = model.encode(texts.fill_null("").to_pylist())
        return [pa.array(values, pa.binary()) for values in zip(*((ids.tobytes(), ends.tobytes()) for ids, ends in found), strict=True)]

    return _added(frame, text, {"piece_ids": "binary", "piece_ends": "binary"}, pieces)


def decode_texts(frame: DataFrame, model: PieceModel, ids: str = "piece_ids") -> DataFrame:
    """Adds ``decoded_text`` to a table with packed piece ids; null ids give an empty text."""
    def texts(packed: pa.Array) -> list[pa.Array]:
        return [pa.array([model.decode(np.frombuffer(value or b"", "<u4")) for value in packed.to_pylist()], pa.string())]

    return _added(frame, ids, {"decoded_text": "string"}, texts)
