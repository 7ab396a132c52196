"""Re-Pair grammar compression of token ids, and the file format that stores it.

Frequent neighbouring pairs of symbols are replaced by new symbols (rules) again and again. The
length of every rule's expansion is stored, so any span of tokens can be decoded without the rest.

File layout, all little-endian: the eight bytes ``TOKREP01``; int64 counts of documents, symbols and
rules, and the first rule's symbol; then the arrays ``rules`` (uint32 pairs), ``lengths`` (uint32,
tokens in each rule's expansion), ``doc_ids`` (int64), ``symbol_starts`` and ``token_starts`` (int64,
one more than documents) and the symbols themselves, three bytes each.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

MAGIC = b"TOKREP01"
#: A pair becomes a rule only if it occurs this often: a rule takes 12 bytes, each use saves 3.
MIN_USES = 16
#: Symbols are stored in three bytes.
MOST_SYMBOLS = 1 << 24


@dataclass
class Grammar:
    """Token sequences of several documents as symbols and rules."""

    first_rule: int
    rules: np.ndarray
    lengths: np.ndarray
    doc_ids: np.ndarray
    symbol_starts: np.ndarray
    token_starts: np.ndarray
    symbols: np.ndarray

    def _rule_tokens(self) -> tuple[np.ndarray, np.ndarray]:
        """Expansions of all rules, one after another, and where each starts."""
        row = self.rules.ravel()
        while (inner := row >= self.first_rule).any():
            at = np.cumsum(1 + inner) - 1
            wider = np.empty(len(row) + int(inner.sum()), row.dtype)
            wider[at[~inner]] = row[~inner]
            pair = self.rules[row[inner] - self.first_rule]
            wider[at[inner] - 1], wider[at[inner]] = pair[:, 0], pair[:, 1]
            row = wider
        return row, np.cumsum(self.lengths, dtype=np.int64) - self.lengths

    def symbol_lengths(self, symbols: np.ndarray) -> np.ndarray:
        out = np.ones(len(symbols), np.int64)
        rule = symbols >= self.first_rule
        out[rule] = self.lengths[symbols[rule] - self.first_rule]
        return out

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """Token ids of a run of symbols."""
        tokens, starts = self._rule_tokens()
        plain = np.arange(self.first_rule, dtype=np.uint32)
        table = np.concatenate([plain, tokens])
        starts = np.concatenate([np.arange(self.first_rule), starts + self.first_rule])
        lengths = self.symbol_lengths(symbols)
        shift = starts[symbols] - (np.cumsum(lengths) - lengths)
        return table[np.repeat(shift, lengths) + np.arange(lengths.sum())]

    def tokens(self, doc: int, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Tokens ``start`` to ``stop`` of the document at position ``doc``, decoding only their symbols."""
        symbols = self.symbols[self.symbol_starts[doc]:self.symbol_starts[doc + 1]]
        ends = np.cumsum(self.symbol_lengths(symbols))
        size = int(ends[-1]) if len(ends) else 0
        start, stop, _ = slice(start, stop).indices(size)
        if start >= stop:
            return np.empty(0, np.uint32)
        first = int(np.searchsorted(ends, start, "right"))
        last = int(np.searchsorted(ends, stop, "left")) + 1
        before = int(ends[first - 1]) if first else 0
        return self.expand(symbols[first:last])[start - before:stop - before]

    def to_bytes(self) -> bytes:
        counts = np.array([len(self.doc_ids), len(self.symbols), len(self.rules), self.first_rule], "<i8")
        return b"".join([
            MAGIC, counts.tobytes(), self.rules.astype("<u4").tobytes(), self.lengths.astype("<u4").tobytes(),
            self.doc_ids.astype("<i8").tobytes(), self.symbol_starts.astype("<i8").tobytes(),
            self.token_starts.astype("<i8").tobytes(),
            np.ascontiguousarray(self.symbols.astype("<u4").view("u1").reshape(-1, 4)[:, :3]).tobytes(),
        ])

    @classmethod
    def from_bytes(cls, data: bytes) -> Grammar:
        if data[:8] != MAGIC:
            raise ValueError("not a token file")
        docs, symbols, rules, first_rule = np.frombuffer(data, "<i8", 4, 8).tolist()
        at = 40
        parts = []
        for kind, count in (("<u4", 2 * rules), ("<u4", rules), ("<i8", docs), ("<i8", docs + 1), ("<i8", docs + 1)):
            parts.append(np.frombuffer(data, kind, count, at))
            at += parts[-1].nbytes
        packed = np.zeros((symbols, 4), "u1")
        packed[:, :3] = np.frombuffer(data, "u1", 3 * symbols, at).reshape(-1, 3)
        return cls(first_rule, parts[0].reshape(-1, 2), *parts[1:], packed.view("<u4").ravel())


def compress(tokens: np.ndarray, doc_ids: np.ndarray, token_starts: np.ndarray) -> Grammar:
    """Replace frequent pairs until none is left that occurs ``MIN_USES`` times.

    Each pass takes all pairs within a thirty-second of the most frequent one. Once a pass has taken
    every pair of ``MIN_USES``, only pairs with a new symbol can be frequent, and only those are
    counted from then on. A pair never spans two documents.
    """
    first_rule = int(tokens.max()) + 1 if len(tokens) else 0
    symbols = tokens.astype(np.uint32)
    final = np.zeros(len(symbols), bool)  # the last symbol of a document
    final[token_starts[1:] - 1] = True
    rules = [np.empty((0, 2), np.uint32)]
    made, limit, new = 0, None, 0
    while len(symbols) > 1:
        recent = symbols >= new
        at = np.flatnonzero((recent[:-1] | recent[1:]) & ~final[:-1])
        pair = symbols[at].astype(np.uint64) << np.uint64(32) | symbols[at + 1]
        ordered = np.sort(pair)
        firsts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(at) else at
        uses = np.diff(firsts, append=len(ordered))
        most = int(uses.max(initial=0))
        if most < MIN_USES:
            break
        limit = max(MIN_USES, min(limit or most, most) // 32)
        taken = ordered[firsts[uses >= limit]]
        if first_rule + made + len(taken) > MOST_SYMBOLS:
            break
        place = np.minimum(np.searchsorted(taken, pair), len(taken) - 1)
        hit = taken[place] == pair
        at, place = at[hit], place[hit]
        # Neighbouring hits overlap: take every second one of a run.
        run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, np.arange(len(at)), 0))
        chosen = (np.arange(len(at)) - run) % 2 == 0
        at, place = at[chosen], place[chosen]
        used = np.zeros(len(taken), bool)
        used[place] = True
        number = (np.cumsum(used) - 1 + first_rule + made).astype(np.uint32)
        if limit == MIN_USES:
            new = first_rule + made
        rules.append(np.stack([taken[used] >> np.uint64(32), taken[used] & np.uint64(0xFFFFFFFF)], 1).astype(np.uint32))
        made += int(used.sum())
        symbols[at] = number[place]
        final[at] = final[at + 1]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols, final = symbols[keep], final[keep]
    table = np.concatenate(rules)
    lengths = np.ones(first_rule + made, np.uint32)
    done = first_rule
    for batch in rules:
        lengths[done:done + len(batch)] = lengths[batch].sum(1)
        done += len(batch)
    ends = np.flatnonzero(final) + 1
    return Grammar(first_rule, table, lengths[first_rule:], doc_ids, np.concatenate([[0], ends]),
                   token_starts, symbols)
