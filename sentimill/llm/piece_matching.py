"""SentencePiece encoding and decoding by matching all pieces at once.

The distinct words of a batch are joined and indexed with a suffix array.  A
binary search finds every piece's range in it, which gives all occurrences of
all pieces: the edges of a graph over text positions.  Relaxing the edges in
the order of their ends builds the encoding, since for byte-pair models one
edge at most fits the encoding of the text before it: the one that no merge
across the border would have broken up.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import slices, utf8
from .token_ids import WordEncoder

BLANK = "▁"
BORDER = 0xFF  # never part of UTF-8 text
SLICE_BYTES = 1 << 23
INDEX_BYTES = 1 << 20
NEVER = 1 << 40


class Pieces:
    """The pieces of a byte-pair SentencePiece model and how they merge.

    Numbers up to ``size`` are the model's ids.  Characters that occur only
    inside longer pieces get numbers beyond; they are written as bytes.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        if model.normalize("ﬁ  A ") != f"{BLANK}ﬁ{BLANK}{BLANK}A{BLANK}":
            raise ValueError("only models that keep the text as it is, with a blank before it, are supported")
        self.size = model.get_piece_size()
        self.byte_ids = np.full(256, model.unk_id(), np.uint32)
        self.texts = [b""] * self.size
        number: dict[str, int] = {}
        for i in range(self.size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[3:-1], 16)] = i
                self.texts[i] = bytes([int(piece[3:-1], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                number[piece] = i
                self.texts[i] = piece.replace(BLANK, " ").encode()
        if any(a != BLANK and b == BLANK for piece in number for a, b in zip(piece, piece[1:])):
            raise ValueError("models with pieces that span words are not supported")
        for char in sorted({c for piece in number for c in piece} - number.keys()):
            number[char] = len(self.texts)
            self.texts.append(char.encode())
        total = len(self.texts)
        scores = np.array([model.get_score(i) for i in range(self.size)] + [0.0] * (total - self.size))
        if (scores % 1 != 0).any():  # those of byte-pair models number the merges
            raise ValueError("only byte-pair models are supported")
        self.total = total
        self.rank = np.full(total, -1, np.int64)  # -1: a character, there from the start
        self.left, self.right = np.zeros(total, np.int64), np.zeros(total, np.int64)
        self._find_merges(number, scores)

    def _find_merges(self, number: dict[str, int], scores: np.ndarray) -> None:
        splits = np.array([(number[piece[:i]], number[piece[i:]], whole, len(piece))
                           for piece, whole in number.items() for i in range(1, len(piece))
                           if piece[:i] in number and piece[i:] in number], np.int64).reshape(-1, 4)
        order = np.unique(-scores, return_inverse=True)[1]
        keys = splits[:, 0] * self.total + splits[:, 1]
        at = np.argsort(keys)
        self.merge_keys, self.merge_ranks = keys[at], order[splits[at, 2]]
        usable = np.zeros(self.total, bool)
        usable[[n for piece, n in number.items() if len(piece) == 1]] = True
        for length in range(2, int(splits[:, 3].max(initial=1)) + 1):
            # The last merge of a piece joins the two halves that no other merge breaks up.
            a, b, whole, _ = splits[(splits[:, 3] == length) & usable[splits[:, 0]] & usable[splits[:, 1]]].T
            good = self.stay_apart(a, b, joined=True)
            a, b, whole = a[good], b[good], whole[good]
            self.left[whole], self.right[whole], self.rank[whole] = a, b, order[whole]
            usable[whole] = True
        self.usable = np.flatnonzero(usable)

    def _merge_rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        keys = a * self.total + b
        at = np.minimum(np.searchsorted(self.merge_keys, keys), len(self.merge_keys) - 1)
        return np.where(self.merge_keys[at] == keys, self.merge_ranks[at], NEVER) if len(self.merge_keys) else \
            np.full(len(keys), NEVER)

    def stay_apart(self, a: np.ndarray, b: np.ndarray, joined: bool = False) -> np.ndarray:
        """Whether encoding a's text followed by b's gives just a and b.

        Merges are undone from the latest on, on whichever side it was; if the
        parts then facing each other would have merged earlier, they do not
        stay apart.  ``joined`` allows a and b themselves to merge at the end.
        """
        apart = np.ones(len(a), bool) if joined else self._merge_rank(a, b) == NEVER
        live = np.flatnonzero(apart)
        a, b = a[live].copy(), b[live].copy()
        while len(live):
            first, second = self.rank[a], self.rank[b]
            undo_first = first > second  # of equal merges the left one came first
            limit = np.where(undo_first, first, second + 1)
            going = np.maximum(first, second) >= 0
            a = np.where(undo_first, self.right[a], a)
            b = np.where(undo_first, b, self.left[b])
            a, b, live, limit = a[going], b[going], live[going], limit[going]
            clash = self._merge_rank(a, b) < limit
            apart[live[clash]] = False
            a, b, live = a[~clash], b[~clash], live[~clash]
        return apart


def packed(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on as one number, first byte highest."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    out = np.zeros(len(data), np.uint64)
    for i in range(8):
        out = out << np.uint64(8) | padded[i:i + len(data)]
    return out


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Positions in the order of the text from there on, compared over at least ``depth`` bytes."""
    def ranked(order: np.ndarray, *keys: np.ndarray) -> np.ndarray:
        steps = np.zeros(len(order), np.int64)
        for key in keys:
            steps[1:] |= key[order[1:]] != key[order[:-1]]
        rank = np.empty(len(order), np.int64)
        rank[order] = np.cumsum(steps) + 1
        return rank

    first = packed(data)
    order = np.argsort(first, kind="stable")
    rank, known = ranked(order, first), 8
    while known < depth:
        later = np.concatenate([rank[known:], np.zeros(min(known, len(rank)), np.int64)])[:len(rank)]
        both = rank * (len(rank) + 2) + later
        order = np.argsort(both, kind="stable")
        rank, known = ranked(order, both), 2 * known
    return order


class PieceMatcher(WordEncoder):
    """Encode texts with a SentencePiece model; distinct words are matched once."""

    def __init__(self, path: str, limit: int = 2_000_000):
        self.pieces = pieces = Pieces(path)
        texts = [pieces.texts[i] for i in pieces.usable]
        self.sizes = np.array([len(t) for t in pieces.texts], np.int64)
        self.depth = max(map(len, texts))
        chunks = -(-self.depth // 8)
        table = np.zeros((len(texts), 8 * chunks), np.uint8)
        mask = np.zeros_like(table)
        for row, text in enumerate(texts):
            table[row, :len(text)] = np.frombuffer(text, np.uint8)
            mask[row, :len(text)] = 0xFF
        self.wanted = table.view(">u8").astype(np.uint64)
        self.masks = mask.view(">u8").astype(np.uint64)
        self.single = np.zeros(pieces.total, bool)
        self.single[[i for i in pieces.usable if pieces.rank[i] < 0]] = True
        self.known_pairs, self.known_apart = np.zeros(0, np.int64), np.zeros(0, bool)
        self._remember(limit)

    def occurrences(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(position, piece) of every occurrence of every piece."""
        order = suffix_array(data, self.depth)
        chunks = self.wanted.shape[1]
        ahead = np.concatenate([packed(data), np.zeros(8 * chunks, np.uint64)])

        def bound(after: bool) -> np.ndarray:
            low, high = np.zeros(len(self.wanted), np.int64), np.full(len(self.wanted), len(order))
            while (open_ := low < high).any():
                middle = (low + high) // 2
                at = order[np.minimum(middle, len(order) - 1)]
                less, same = np.zeros(len(low), bool), np.ones(len(low), bool)
                for i in range(chunks):
                    here = ahead[at + 8 * i] & self.masks[:, i]
                    less |= same & (here < self.wanted[:, i])
                    same &= here == self.wanted[:, i]
                right = less | same if after else less
                low = np.where(open_ & right, middle + 1, low)
                high = np.where(open_ & ~right, middle, high)
            return low

        first, last = bound(False), bound(True)
        counts = last - first
        places = np.repeat(first - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        return order[places], np.repeat(self.pieces.usable, counts)

    def apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """``Pieces.stay_apart``, with a memory of the pairs met before."""
        keys = a * self.pieces.total + b
        at = np.minimum(np.searchsorted(self.known_pairs, keys), max(len(self.known_pairs) - 1, 0))
        new = np.unique(keys[self.known_pairs[at] != keys] if len(self.known_pairs) else keys)
        if len(new):
            if len(self.known_pairs) > 5_000_000:
                self.known_pairs, self.known_apart = self.known_pairs[:0], self.known_apart[:0]
                new = np.unique(keys)
            pairs = np.concatenate([self.known_pairs, new])
            answers = np.concatenate([self.known_apart, self.pieces.stay_apart(*divmod(new, self.pieces.total))])
            order = np.argsort(pairs, kind="stable")
            self.known_pairs, self.known_apart = pairs[order], answers[order]
            at = np.searchsorted(self.known_pairs, keys)
        return self.known_apart[at]

    def encode_parts(self, data: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the parts that end at ``stops``, and how many each has.
        About ``INDEX_BYTES`` of text are indexed at a time."""
        cuts = np.unique(np.append(np.searchsorted(stops, np.arange(INDEX_BYTES, stops[-1], INDEX_BYTES)), len(stops)))
        done, first = [], 0
        for last in cuts[cuts > 0].tolist():
            start = stops[first - 1] if first else 0
            done.append(self._match(data[start:stops[last - 1]], stops[first:last] - start))
            first = last
        ids, counts = zip(*done)
        return np.concatenate(ids), np.concatenate(counts)

    def _match(self, data: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        numbers = np.arange(len(stops))
        data = np.insert(data, stops, BORDER)
        stops = stops + numbers
        begins = np.concatenate([[0], stops[:-1] + 1])
        position, piece = self.occurrences(data)
        known = np.zeros(len(data), bool)
        known[position[self.single[piece]]] = True
        chars = np.flatnonzero((data & 0xC0 != 0x80) & (data != BORDER))
        widths = np.diff(np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data)))[
            np.searchsorted(np.flatnonzero(data & 0xC0 != 0x80), chars)]
        strange = ~known[chars]
        position = np.concatenate([position, chars[strange]])
        piece = np.concatenate([piece, np.full(strange.sum(), -1)])  # -1: a character without a piece
        end = position + np.concatenate([self.sizes[piece[:len(piece) - strange.sum()]], widths[strange]])
        # Edges by their end within the word: one step relaxes those of all words.
        reach = end - begins[np.searchsorted(begins, position, side="right") - 1]
        order = np.argsort(reach, kind="stable")
        position, piece, end, reach = position[order], piece[order], end[order], reach[order]
        steps = np.flatnonzero(np.append(True, np.diff(reach) > 0)) if len(reach) else []
        before = np.full(len(data) + 1, -3)  # the last piece of the encoding up to here; -3: none yet
        before[begins] = -2  # nothing before a word
        origin = np.zeros(len(data) + 1, np.int64)
        for a, b in zip(steps, [*steps[1:], len(reach)]):
            last, now = before[position[a:b]], piece[a:b]
            fits = last > -3
            both = np.flatnonzero((last >= 0) & (now >= 0))
            fits[both] = self.apart(last[both], now[both])
            chosen = end[a:b][fits]
            before[chosen], origin[chosen] = now[fits], position[a:b][fits]
        taken, at = [], np.flatnonzero(stops > begins)
        at = stops[at]
        starts = np.zeros(len(data) + 1, bool)
        starts[begins] = True
        while len(at):
            taken.append(at)
            at = origin[at]
            at = at[~starts[at]]
        ends = np.sort(np.concatenate(taken)) if taken else np.zeros(0, np.int64)
        ids, origins = before[ends], origin[ends]
        as_bytes = (ids < 0) | (ids >= self.pieces.size)
        repeats = np.where(as_bytes, ends - origins, 1)
        within = np.arange(repeats.sum()) - np.repeat(np.cumsum(repeats) - repeats, repeats)
        spelled = self.pieces.byte_ids[data[np.repeat(origins, repeats) + within]]
        out = np.where(np.repeat(as_bytes, repeats), spelled, np.repeat(ids, repeats)).astype(np.uint32)
        return out, np.bincount(np.searchsorted(stops, ends), repeats, minlength=len(stops)).astype(np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = pc.replace_substring(pc.fill_null(texts, ""), BLANK, " ")
        prefixed = pc.binary_join_element_wise(pa.scalar("", texts.type), texts, pa.scalar(" ", texts.type))
        return super().encode(pc.if_else(pc.equal(texts, ""), texts, prefixed))

    def decode(self, ids: np.ndarray, sizes: np.ndarray) -> list[str]:
        """The texts of ``sizes`` ids each.  Bytes that form no character are replaced."""
        raw = b"".join([self.pieces.texts[i] for i in ids.tolist()])
        ends = np.concatenate([[0], np.cumsum(self.sizes[ids])])[np.concatenate([[0], np.cumsum(sizes)])].tolist()
        return [raw[a + (raw[a:a + 1] == b" "):b].decode("utf-8", "replace") for a, b in zip(ends, ends[1:])]


@functools.lru_cache(maxsize=1)
def matcher(path: str) -> PieceMatcher:
    """The worker's matcher for a model file; it outlives single tasks."""
    return PieceMatcher(path)


def encode_documents(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_pieces``, ``ids`` (little-endian unsigned 32-bit) and
    ``decoded``, the text that the ids give back.  Null and empty texts have no ids."""
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = matcher(model_path)
        for part in slices(batches, text_col, SLICE_BYTES):
            ids, sizes = own.encode(part.column(text_col))
            ends = np.cumsum(sizes)
            flat = ids.astype("<u4")
            yield pa.RecordBatch.from_arrays([
                part.column(id_col), pa.array(sizes, pa.int64()),
                pa.array([flat[a:b].tobytes() for a, b in zip(ends - sizes, ends)], pa.binary()),
                pa.array(own.decode(ids, sizes), pa.string())], names=[id_col, "n_pieces", "ids", "decoded"])

    return docs.select(F.col(id_col).cast("bigint").alias(id_col), text_col) \
        .mapInArrow(encoded, f"`{id_col}` bigint, n_pieces bigint, ids binary, decoded string")
