"""URL filtering with a bit-parallel wildcard automaton.

Every rule becomes a glob over a page's canonical address, and the states of
all globs together are one row of bits.  Reading a byte shifts the bits along
and masks them (Shift-And), so one pass over an address tells every rule that
fits, whatever their number.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .arrays import utf8

WORD = 64
ALLOW, BLOCK = "allow", "block"
_BYTES = np.arange(256)
_NO_SLASH = _BYTES != ord("/")
_LATER_BYTES = (_BYTES & 0xC0) == 0x80  # all but the first byte of a character
ROWS = 4096


class UrlRule(NamedTuple):
    """``verdict`` for a host with its subdomains, where the path starts with ``path``.

    Both parts may hold ``?`` (one character) and ``*`` (any number of them),
    which stop at a slash, and ``**``, which does not.
    """

    verdict: str
    host: str
    path: str

    def name(self) -> str:
        return self.host + self.path

    def glob(self) -> str:
        """The rule over a canonical address: a dot, the host and the path."""
        return f"*.{self.host.translate(_LOWER)}{self.path}**"


_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class GlobAutomaton:
    """Matches many globs at once.  Where several fit, the first one counts.

    The tables take 4 KB for every 64 characters of all globs together.
    """

    def __init__(self, globs: Sequence[str]):
        parsed = [self._parse(glob) for glob in globs]
        self.ends = np.cumsum([len(steps) for steps in parsed], dtype=np.int64)  # states of each glob
        words = -(-int(self.ends[-1] if len(parsed) else 0) // WORD) or 1
        self.enter, self.stay = np.zeros((256, words), np.uint64), np.zeros((256, words), np.uint64)
        self.start, self.accept, self.settled = (np.zeros(words, np.uint64) for _ in range(3))
        for steps, end in zip(parsed, self.ends.tolist()):
            for state, (enter, stay) in enumerate(steps, end - len(steps)):
                word, bit = state // WORD, np.uint64(1 << state % WORD)
                self.enter[enter, word] |= bit
                self.stay[stay, word] |= bit
            self.accept[word] |= bit
            if stay.all():
                self.settled[word] |= bit
            first = end - len(steps)
            self.start[first // WORD] |= np.uint64(1 << first % WORD)

    @staticmethod
    def _parse(glob: str) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per state the bytes that lead to it from the state before, and those that stay in it."""
        nothing = np.zeros(256, bool)
        steps, i = [(nothing, nothing)], 0
        while i < len(glob):
            if glob[i] == "*":
                wide = glob.startswith("**", i)
                enter, stay = steps[-1]
                steps[-1] = enter, stay | (True if wide else _NO_SLASH)
                i += 2 if wide else 1
                continue
            if glob[i] == "?":
                steps.append((_NO_SLASH & ~_LATER_BYTES, _LATER_BYTES))
            else:
                steps += [(_BYTES == byte, nothing) for byte in glob[i].encode("utf-8", "surrogatepass")]
            i += 1
        return steps

    def first_match(self, texts: pa.Array) -> np.ndarray:
        """For every text the number of the first glob that fits all of it, or -1."""
        data, starts = utf8(texts)
        sizes = np.diff(starts)
        state = np.tile(self.start, (len(texts), 1))
        rows, at = np.flatnonzero(sizes), 0
        while len(rows):
            byte = data[starts[rows] + at]
            old = state[rows]
            moved = old << np.uint64(1)
            moved[:, 1:] |= old[:, :-1] >> np.uint64(WORD - 1)
            new = (moved & self.enter[byte]) | (old & self.stay[byte])
            state[rows] = new
            at += 1
            # A text is done at its end, or once no glob can begin or stop to fit.
            rows = rows[(sizes[rows] > at) & (new & ~self.settled).any(axis=1)]
        found = state & self.accept
        word = (found != 0).argmax(axis=1)
        bits = found[np.arange(len(found)), word]
        lowest = np.bitwise_count((bits & (~bits + np.uint64(1))) - np.uint64(1))
        number = np.searchsorted(self.ends, word * WORD + lowest, side="right")
        return np.where(bits != 0, number, -1)


def url_parts(url: str | Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address.

    The host is what follows the first ``://``; it ends before ``/``, ``?`` or
    ``#``, the path before ``?`` or ``#``.  Null, or an address without
    ``://``, has empty ones.
    """
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, i), F.lit("")) for i in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], url_col: str = "url", default: str = ALLOW) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    Of the rules that fit, the one with the longest name (host and path) wins,
    then the earlier one.  Without any, ``rule`` is null and the verdict is
    ``default``.  Columns of these names are replaced, all others stay.  Null
    and broken addresses have an empty host, which no rule fits.
    """
    ranked = sorted(rules, key=lambda rule: -len(rule.name()))
    automaton = GlobAutomaton([rule.glob() for rule in ranked])
    names = pa.array([rule.name() for rule in ranked], pa.string())
    verdicts = pa.array([rule.verdict for rule in ranked] + [default], pa.string())

    @F.arrow_udf("struct<rule:string,verdict:string>")
    def judged(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [automaton.first_match(texts.slice(i, ROWS)) for i in range(0, len(texts), ROWS)]
            number = np.concatenate(parts or [np.zeros(0, np.int64)])
            rule = names.take(pa.array(number, mask=number < 0))
            yield pa.StructArray.from_arrays([rule, verdicts.take(pa.array(number % len(verdicts)))],
                                             names=["rule", "verdict"])

    host, path = url_parts(url_col)
    judgement = judged(F.concat(F.lit("."), host, path))
    return pages.withColumns({"host": host, "path": path, "rule": judgement["rule"], "verdict": judgement["verdict"]})
