"""Encode texts with a SentencePiece model of the merge type (BPE), exactly, and decode them.

Merging symbol pairs by score gives one encoding, and it is the only one in which every two neighbouring tokens would
also come out of merging their joint text. So the encoder searches for that encoding directly: it takes the longest
token at each position (one Aho-Corasick pass finds all matches), checks it against the token before by merging the two
anew, tries shorter tokens if they don't fit, and steps back if none does. A bitfield remembers positions from which
the rest can't be encoded, so each is tried once and the time is in proportion to the text.

No token holds a space but at its start, and characters outside the vocabulary become single bytes. Texts are cut there,
and the encodings of short cuts are remembered. Most cuts are single words: those not met before are merged many at a time,
in numpy arrays with a row for each.
"""

from __future__ import annotations

import hashlib
import heapq
import re
import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rhymebook.llm.words import describe

SPACE = "▁"
NORMAL, BYTE = 1, 6
#: What a worker remembers at a time: cuts, of up to so many characters, and pairs of tokens. Together about 80 MB.
CUTS, LONGEST_CUT, PAIRS = 300_000, 48, 200_000
#: Cuts of up to so many characters are merged together, so many at a time.
WORD, WORDS = 16, 8192
#: Texts of up to so many characters are merged without a heap.
SHORT = 40
NO_TOKEN = float("-inf")
#: Tables of joins have a place for each of so many bits of a hash.
JOIN_BITS = 18


def _place(keys: np.ndarray, table: int) -> np.ndarray:
    """The place of each key in one of the tables of joins."""
    return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15 + 0x632BE5AC * 2 * table)) >> np.uint64(64 - JOIN_BITS)).view(np.int64)


class PieceCodec(dict):
    """A model's tokens. As a dict: a cut of text -> its ids joined by commas.

    Nearly all cuts are decoded as they were. Others are not remembered; `changed` has what they become in the texts at hand.
    """

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        options = spec.normalizer_spec
        if (spec.trainer_spec.model_type != 2 or not spec.trainer_spec.byte_fallback or options.precompiled_charsmap
                or not options.add_dummy_prefix or options.remove_extra_whitespaces):
            raise ValueError("only merge-type models with byte fallback and plain text are supported")
        self.scores = {p.piece: p.score for p in spec.pieces if p.type == NORMAL}
        self.ids = {p.piece: i for i, p in enumerate(spec.pieces) if p.type == NORMAL}
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(spec.pieces) if p.type == BYTE}
        self.byte_of = {i: b for b, i in self.bytes.items()}
        self.shown = [None if p.type == BYTE else p.piece.replace(SPACE, " ") for p in spec.pieces]
        if any(SPACE in p.lstrip(SPACE) or p.startswith(2 * SPACE) and p.strip(SPACE) for p in self.scores):
            raise ValueError("a token with a space inside is not supported")
        self.unknown = re.compile(f"([^{''.join(re.escape(p) for p in self.scores if len(p) == 1)}]+)")
        self.matches = ahocorasick.Automaton()
        for piece in self.scores:
            self.matches.add_word(piece, len(piece))
        self.matches.make_automaton()
        self.shorter = {"": ""}
        for piece in sorted(self.scores, key=len):
            self.shorter[piece] = next((piece[:n] for n in range(len(piece) - 1, 0, -1) if piece[:n] in self.scores), "")
        self.pairs: dict[int, bool] = {}
        self.changed: dict[str, str] = {}
        self._prepare_words(len(spec.pieces))

    def _prepare_words(self, tokens: int) -> None:
        """Tables for merging words together. The number after the last token stands for no token."""
        self.none, ids = tokens, self.ids
        self.symbols = np.full(0x110000, self.none, np.int32)
        for piece in self.scores:
            if len(piece) == 1:
                self.symbols[ord(piece)] = ids[piece]
        self.symbols[ord(" ")] = self.symbols[ord(SPACE)]
        joins = np.array([(ids[p[:i]] * (tokens + 1) + ids[p[i:]], ids[p]) for p in self.scores for i in range(1, len(p))
                          if p[:i] in ids and p[i:] in ids], np.int64).reshape(-1, 2)
        # Tables with a place for each hash: what finds its place taken in the first one goes on to the next.
        self.joins = []
        while len(joins):
            keys, ids_at = np.full(1 << JOIN_BITS, -1), np.full(1 << JOIN_BITS, self.none, np.int32)
            places = _place(joins[:, 0], len(self.joins))
            keys[places], ids_at[places] = joins.T
            self.joins.append((keys, ids_at))
            joins = joins[keys[places] != joins[:, 0]]
        ranks = np.full(tokens + 1, -1, np.int32)  # a better score has a higher rank, no join has -1
        ranks[list(ids.values())] = np.unique([self.scores[p] for p in ids], return_inverse=True)[1]
        self.ranks = ranks
        self.decimals, self.shown_pieces = pa.array(map(str, range(tokens))), pa.array(self.shown, pa.string())

    def merge(self, text: str) -> list[str]:
        """Join neighbours, best score first and leftmost among equals, until no two form a token."""
        return self._merge_long(text) if len(text) > SHORT else self._merge_short(text)

    def _merge_short(self, text: str) -> list[str]:
        """Look through all neighbours for each join: the quickest way for a few characters."""
        parts, score = list(text), self.scores.get
        joins = [score(a + b, NO_TOKEN) for a, b in zip(parts, parts[1:], strict=False)]
        while joins and (best := max(joins)) != NO_TOKEN:
            i = joins.index(best)
            parts[i] += parts.pop(i + 1)
            del joins[i]
            if i < len(joins):
                joins[i] = score(parts[i] + parts[i + 1], NO_TOKEN)
            if i:
                joins[i - 1] = score(parts[i - 1] + parts[i], NO_TOKEN)
        return parts

    def _merge_long(self, text: str) -> list[str]:
        """Keep the possible joins in a heap, for runs of any length."""
        parts, after, before = list(text), list(range(1, len(text) + 1)), list(range(-1, len(text) - 1))
        waiting: list[tuple[float, int, str]] = []

        def consider(left: int) -> None:
            if left >= 0 and after[left] < len(parts):
                joined = parts[left] + parts[after[left]]
                if joined in self.scores:
                    heapq.heappush(waiting, (-self.scores[joined], left, joined))

        for i in range(len(parts) - 1):
            consider(i)
        while waiting:
            _, left, joined = heapq.heappop(waiting)
            right = after[left]
            if not parts[left] or right >= len(parts) or parts[left] + parts[right] != joined:
                continue  # one of the two has been joined to another part meanwhile
            parts[left], parts[right] = joined, ""
            after[left] = after[right]
            if after[left] < len(parts):
                before[after[left]] = left
            consider(before[left])
            consider(left)
        return [p for p in parts if p]

    def _joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each two neighbours form, if any."""
        keys = left.astype(np.int64) * (self.none + 1) + right
        found = np.full(len(keys), self.none, np.int32)
        for number, (taken, ids) in enumerate(self.joins):
            places = _place(keys, number)
            hits = np.flatnonzero(taken[places] == keys)
            found[hits] = ids[places[hits]]
        return found

    def _merge_words(self, symbols: np.ndarray) -> np.ndarray:
        """`merge` for a row of symbols for each word: each round makes the best join of every word that has one."""
        words, width = symbols.shape[0], symbols.shape[1] + 2  # with an empty place at both ends
        parts = np.full((words, width), self.none, np.int32)
        parts[:, 1:-1] = symbols
        joins = np.full((words, width), self.none, np.int32)
        pairs = np.nonzero(parts[:, 1:] != self.none)
        joins[pairs] = self._joined(parts[pairs], parts[:, 1:][pairs])
        ranks = self.ranks[joins]
        after = np.tile(np.arange(1, width + 1), (words, 1))
        before = after - 2
        flat_parts, flat_joins, flat_ranks, flat_after, flat_before = (x.reshape(-1) for x in (parts, joins, ranks, after, before))
        rows = np.arange(words)
        while len(rows):
            best = ranks[rows].argmax(axis=1)  # the leftmost among equals
            open_ = ranks[rows, best] >= 0
            rows = rows[open_]
            start = rows * width
            left = start + best[open_]
            right = start + flat_after[left]
            following, previous = start + flat_after[right], start + flat_before[left]
            flat_parts[left], flat_parts[right], flat_ranks[right] = flat_joins[left], self.none, -1
            flat_after[left], flat_before[following] = following - start, left - start
            for one, other in ((previous, left), (left, following)):
                flat_joins[one] = self._joined(flat_parts[one], flat_parts[other])
                flat_ranks[one] = self.ranks[flat_joins[one]]
        return parts

    def remember(self, cuts: set[str]) -> None:
        """Encode the words among cuts that are new, all together. Others are left to be encoded one by one."""
        new = cuts - self.keys()
        if len(self) + len(new) > CUTS:
            self.clear()
            new = cuts
        short = [c for c in new if len(c) <= WORD]
        for at in range(0, len(short), WORDS):
            words = short[at : at + WORDS]
            symbols = self.symbols[np.array(words, f"U{WORD}").view(np.uint32).reshape(-1, WORD)]
            known = (symbols != self.none).sum(axis=1) == np.fromiter(map(len, words), int, len(words))
            known &= symbols[:, 1] != self.symbols[ord(SPACE)]  # several spaces
            parts = self._merge_words(symbols[known])
            found = parts != self.none
            starts = pa.array(np.append(0, found.sum(axis=1).cumsum()), pa.int32())
            ids, decoded = (pc.binary_join(pa.ListArray.from_arrays(starts, names.take(pa.array(parts[found]))), by)
                            for names, by in ((self.decimals, ","), (self.shown_pieces, "")))
            words = np.array(words, object)[known]
            same = pc.equal(decoded, pa.array(words, pa.string())).to_numpy(zero_copy_only=False).astype(bool)
            self.update(zip(words[same].tolist(), ids.to_numpy(zero_copy_only=False)[same].tolist(), strict=True))

    def fits(self, pair: int, left: str, right: str) -> bool:
        """Whether merging the joint text gives these two tokens; for an empty left, this one token."""
        if len(self.pairs) >= PAIRS:
            self.pairs.clear()
        found = self.pairs[pair] = self.merge(left + right) == ([left, right] if left else [right])
        return found

    def search(self, text: str) -> list[str]:
        """The tokens of a text whose characters are all in the vocabulary, with a space at its start only."""
        longest = [1] * len(text)
        for end, size in self.matches.iter(text):
            longest[end - size + 1] = size  # matches come by their ends, so the last one at a start is the longest
        ids, known = self.ids, self.pairs.get
        failed, found, at, before, token = 0, [], 0, 0, text[: longest[0]]
        while at < len(text):
            while token:
                number = ids[token]
                fits = known(before + number)
                if fits is None:
                    fits = self.fits(before + number, found[-1] if found else "", token)
                if fits and not (failed and failed >> (at + len(token)) & 1):
                    break
                token = self.shorter[token]
            if token:
                found.append(token)
                at += len(token)
                before = number + 1 << 32
                token = text[at : at + longest[at]] if at < len(text) else ""
            else:
                failed |= 1 << at
                token = found.pop()
                at -= len(token)
                before = ids[found[-1]] + 1 << 32 if found else 0
                token = self.shorter[token]
        return found

    def encode_cut(self, cut: str) -> list[int]:
        """The ids of spaces followed by other characters; either may be missing."""
        word = cut.lstrip(SPACE)
        spaces = len(cut) - len(word)
        ids: list[int] = []
        if word:
            # Spaces join each other last, so one of them belongs to the word first.
            runs = self.unknown.split(SPACE * bool(spaces) + word)
            for i, run in enumerate(runs):
                if i % 2:
                    ids += [self.bytes[b] for b in run.encode()]
                elif run:
                    ids += [self.ids[t] for t in self.search(run)]
            if spaces and ids[0] == self.ids[SPACE]:
                ids = ids[1:]
            else:
                spaces -= bool(spaces)
        return [self.ids[t] for t in self.merge(SPACE * spaces)] + ids if spaces else ids

    def decode(self, ids: list[int]) -> str:
        """The text of token ids; bytes that form no character become U+FFFD, one each."""
        parts = [self.shown[i] for i in ids]
        if None not in parts:
            return "".join(parts)
        parts, run = [], bytearray()
        for i in [*ids, None]:
            if i in self.byte_of:
                run.append(self.byte_of[i])
                continue
            if run:
                parts.append(run.decode("utf-8", "replace"))
                run.clear()
            if i is not None:
                parts.append(self.shown[i])
        return "".join(parts)

    def __missing__(self, cut: str) -> str:
        ids = self.encode_cut(cut.replace(" ", SPACE))
        found, decoded = ",".join(map(str, ids)), self.decode(ids)
        if decoded != cut:
            self.changed[cut] = decoded
        elif len(cut) <= LONGEST_CUT and len(self) < CUTS:
            self[cut] = found
        return found

    def forget(self) -> None:
        """Free what is remembered of texts; the tokens stay."""
        self.clear()
        self.pairs.clear()

    def encode(self, texts: list[str]) -> list[tuple[int, str, str]]:
        """For each text the number of its tokens, their ids joined by commas, and the text decoded from them."""
        cuts = [_CUT.findall(" " + t) if t else [] for t in texts]
        self.remember(set().union(*cuts))
        encoded = []
        for each in cuts:
            ids = ",".join(map(self.__getitem__, each))
            decoded = "".join([self.changed.get(c, c) for c in each] if self.changed else each)
            encoded.append((ids.count(",") + bool(ids), ids, decoded[1:]))
        self.changed.clear()
        return encoded


_CUT = re.compile(f"[ {SPACE}]+[^ {SPACE}\n]*|\n+|[^ {SPACE}\n]+")
_codecs: dict[str, PieceCodec] = {}


def codec(model: bytes) -> PieceCodec:
    """The codec of a model, built once in each process."""
    key = hashlib.sha256(model).hexdigest()
    if key not in _codecs:
        _codecs[key] = PieceCodec(model)
    return _codecs[key]


def encode(docs: DataFrame, model: bytes, ids: bool = True, keep_text: bool = True, forget: bool = False) -> DataFrame:
    """Add the tokens of each whole text to documents with the column `text`; a null text has none.

    n_tokens; with ids=True also token_ids, an array; ids_sha256, of the decimal ids joined by commas; decoded_sha256,
    of the text decoded from the ids. Columns of these names in the input are replaced.

    Workers remember encodings for later tasks. With `forget` each task frees them at its end: a little slower, but it
    leaves more memory for other work of the session.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batch: pa.RecordBatch) -> list:
        known = codec(shared.value)
        found = known.encode([t or "" for t in batch["text"].to_pylist()])
        digests = [pa.array([hashlib.sha256(f[k].encode()).hexdigest() for f in found]) for k in (1, 2)]
        lists = [pa.array([[int(i) for i in f[1].split(",") if i] for f in found], pa.list_(pa.int32()))] if ids else []
        return [pa.array([f[0] for f in found], pa.int64()), *lists, *digests]

    def clear() -> None:
        codec(shared.value).forget()

    added = "n_tokens long, " + "token_ids array<int>, " * ids + "ids_sha256 string, decoded_sha256 string"
    return describe(docs, work, added, keep_text, after=clear if forget else None)
