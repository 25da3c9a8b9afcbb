"""Byte-pair encoding and decoding with a given tokenizer file, left to right in constant memory.

A usual encoder needs a whole word before it can merge.  This one is a
transducer: for each position it keeps the token that ends there in the
encoding of everything up to it.  That token is the only one whose pair with
the token before it would survive the merge list.  No token is longer than
``lookahead`` symbols, so what comes next can only build on the last
``lookahead`` positions; tokens that all of these agree on are stable and are
emitted.  Texts are read, and their tokens decoded and digested, ``PIECE``
characters at a time, so texts and words of any length need the same memory
besides the text itself and the columns that are asked for.

``Decoder`` turns token ids back into text piece by piece.  It holds back the
bytes of an unfinished character until the rest of it has come.

A null text is empty and gives no tokens.
"""

from __future__ import annotations

import codecs
import json
import os
from collections.abc import Iterable, Iterator, Sequence
from hashlib import sha256
from itertools import batched
from unicodedata import is_normalized, normalize

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from roadcast.llm.words import slices

TOKENIZER = "word_bpe_49k.json"
#: Distinct words whose tokens a worker remembers.
REMEMBERED = 500_000
#: Characters of a text that are encoded together, up to the next white space.
PIECE = 1 << 16
_NEVER = 1 << 60
#: Python takes these control characters for white space, but patterns do not.
_CONTROL, _SPACE = regex.compile(r"[\x1c-\x1f]"), regex.compile(r"\s+")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself, or the next free one from U+0100 on."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(free)) for b in range(256)]


class Merges:
    """Vocabulary and merge list of a tokenizer file, and which tokens may stand side by side."""

    def __init__(self, description: dict):
        model = description["model"]
        self.vocabulary: dict[str, int] = model["vocab"]
        self.suffix: str = model.get("end_of_word_suffix") or ""
        self.special = {t["content"]: t["id"] for t in description["added_tokens"]}
        self.names = {i: t for t, i in (self.vocabulary | self.special).items()}
        self.rank, self.parts = {}, {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.rank[left, right] = rank
            self.parts.setdefault(left + right, (rank, left, right))
        self.beside: dict[tuple[str, str], bool] = {}
        self.symbols = byte_symbols()
        self.lookahead = max(len(t.removesuffix(self.suffix)) for t in self.vocabulary)

    def side_by_side(self, left: str, right: str) -> bool:
        """Whether the merge list leaves the boundary between two tokens alone.

        Their merges are undone, latest first.  At every moment the parts at the
        boundary must not have merged with each other before their next own merge;
        of equal merges the left one comes first.
        """
        rank, parts = self.rank, self.parts
        left_next = right_next = _NEVER
        while True:
            across = rank.get((left, right), _NEVER)
            if across < left_next and across <= right_next and across != _NEVER:
                return False
            a, b = parts.get(left), parts.get(right)
            if a is None and b is None:
                return True
            if b is None or a is not None and a[0] > b[0]:
                left_next, left = a[0], a[2]
            else:
                right_next, right = b[0], b[1]

    def encode(self, symbols: Iterable[str]) -> Iterator[int]:
        """Token ids of one word, given symbol by symbol; each is emitted once nothing can change it."""
        text, lasts, held = "", [None], None  # lasts[i]: the token that ends at place i
        for symbol in symbols:
            if held is not None:
                text += held
                lasts.append(self._last(text, lasts, ""))
                if len(text) > 16 * self.lookahead:
                    done = self._stable(lasts)
                    yield from self._tokens(lasts, done, "")
                    text, lasts = text[done:], lasts[done:]
            held = symbol
        if held is not None:
            lasts.append(self._last(text + held, lasts, self.suffix))
            yield from self._tokens(lasts, len(text) + 1, self.suffix)

    def _last(self, text: str, lasts: list[str | None], suffix: str) -> str:
        """The token at the end of the encoding of ``text``, given those of everything shorter."""
        vocabulary, beside, end = self.vocabulary, self.beside, len(text)
        whole = text + suffix
        for at in range(max(0, end - self.lookahead), end):
            token = whole[at:]
            if token in vocabulary:
                pair = lasts[at], token
                fits = beside.get(pair)
                if fits is None:
                    if len(beside) >= REMEMBERED:
                        beside.clear()
                    fits = beside[pair] = pair[0] is None or self.side_by_side(*pair)
                if fits:
                    return token
        raise ValueError(f"the vocabulary has no token for {text[-1]!r}")

    def _stable(self, lasts: list[str | None]) -> int:
        """The last place that the encodings of all recent prefixes pass through."""
        live = set(range(len(lasts) - self.lookahead, len(lasts)))
        while len(live) > 1:
            latest = max(live)
            live.remove(latest)
            live.add(max(0, latest - len(lasts[latest])))
        return live.pop()

    def _tokens(self, lasts: list[str | None], at: int, suffix: str) -> list[int]:
        """Tokens up to place ``at``; what lies before place 0 has been emitted."""
        found = []
        while at > 0:
            found.append(self.vocabulary[lasts[at]])
            at -= len(lasts[at]) - len(suffix)
            suffix = ""
        return found[::-1]


class Encoder:
    """Whole texts to token ids, as the tokenizer file describes: its special tokens, normal forms and split pattern."""

    def __init__(self, description: dict):
        def steps(part: str, inner: str) -> list[dict]:
            found = description.get(part) or {}
            return found.get(inner, [found] if found else [])

        self.merges = Merges(description)
        kinds = {s["type"] for s in steps("normalizer", "normalizers")}
        if not kinds <= {"NFC", "Lowercase", "Replace"}:
            raise ValueError(f"unknown normal forms: {sorted(kinds)}")
        self.composed, self.lower = "NFC" in kinds, "Lowercase" in kinds
        split = next((s for s in steps("pre_tokenizer", "pretokenizers") if s["type"] == "Split"), None)
        if split is None:
            raise ValueError("the tokenizer file has no split pattern")
        self.words = regex.compile(split["pattern"]["Regex"])
        special = sorted(self.merges.special, key=len, reverse=True)
        self.marks = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.known: dict[str, tuple[int, ...]] = {}

    def encode(self, text: str) -> list[int]:
        return [i for ids in self.pieces(text) for i in ids]

    def pieces(self, text: str) -> Iterator[Sequence[int]]:
        """Token ids of ``text``, a bounded number at a time."""
        at = 0
        for mark in self.marks.finditer(text) if self.marks else ():
            yield from self._between(text, at, mark.start())
            yield [self.merges.special[mark[0]]]
            at = mark.end()
        yield from self._between(text, at, len(text))

    def _between(self, text: str, at: int, end: int) -> Iterator[Sequence[int]]:
        """Token ids of a range without special tokens.  Normal forms never reach across white space."""
        while at < end:
            space = _SPACE.search(text, at + PIECE, end) if end - at > PIECE else None
            to = space.start() if space else end
            part, ids, at = text[at:to], [], to
            if self.composed and not is_normalized("NFC", part):
                part = normalize("NFC", part)
            if self.lower:
                part = part.replace("\u03a3", "\u03c3").lower()  # the final form of sigma is not used
            known = self.known
            for piece in _SPACE.split(part) if _CONTROL.search(part) else part.split():
                found = known.get(piece)
                if found is None and len(piece) > PIECE:
                    yield ids
                    yield from batched(self._encode_long(piece), PIECE)
                    ids = []
                else:
                    ids.extend(self._encode(piece) if found is None else found)
            yield ids

    def _encode_long(self, piece: str) -> Iterator[int]:
        symbols = self.merges.symbols
        for word in self.words.finditer(piece):
            yield from self.merges.encode(symbols[b] for b in word[0].encode())

    def _encode(self, piece: str) -> Iterable[int]:
        """Token ids of what stands between white space."""
        symbols, found = self.merges.symbols, []
        for word in self.words.findall(piece):
            ids = self.known.get(word)
            found.extend(self.merges.encode([symbols[b] for b in word.encode()]) if ids is None else ids)
        if len(piece) < 64:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            self.known[piece] = found = tuple(found)
        return found


class Decoder:
    """Token ids to text, piece by piece.

    Files that name no decoder show their tokens with spaces between them.  For
    the others ``push`` returns the characters that are complete so far.
    """

    def __init__(self, description: dict):
        merges = Merges(description)
        self.names, self.spaced = merges.names, description.get("decoder") is None
        self.byte = {c: b for b, c in enumerate(merges.symbols)}
        self.characters = codecs.getincrementaldecoder("utf-8")("replace")
        self.begun = False

    def push(self, ids: Iterable[int]) -> str:
        names = [self.names[i] for i in ids]
        if self.spaced:
            out = " " * (self.begun and bool(names)) + " ".join(names)
            self.begun |= bool(names)
            return out
        return self.characters.decode(bytes(self.byte[c] for name in names for c in name))

    def finish(self) -> str:
        """What an unfinished character leaves; the decoder is then as new."""
        self.begun = False
        return "" if self.spaced else self.characters.decode(b"", final=True)


_loaded: dict[int, tuple[Encoder, Decoder]] = {}


def tokenizer_file(folder: str | None = None, name: str = TOKENIZER) -> str:
    """Text of a tokenizer file, by default in the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


_CODED = [StructField("n_tokens", LongType()), StructField("ids", ArrayType(IntegerType())),
          StructField("decoded", StringType()), StructField("ids_sha256", StringType()),
          StructField("decoded_sha256", StringType())]


def encode_texts(docs: DataFrame, description: str, with_ids: bool = True) -> DataFrame:
    """Add token ids of ``text``, the text they decode to, and digests of both.

    ``description`` is the text of a tokenizer file (a few megabytes, sent to
    each worker once).  Without ``with_ids`` the two long columns are null.
    Columns of ``docs`` with the names of the new ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(description)
    names = [f.name for f in _CODED]
    rows = docs.drop(*names)
    schema = StructType([*rows.schema.fields, *_CODED])

    def run(batches):
        key = hash(shared.value)
        if key not in _loaded:
            found = json.loads(shared.value)
            _loaded[key] = Encoder(found), Decoder(found)
        for batch in batches:
            for part in slices(batch, "text"):
                yield _coded(part, *_loaded[key], with_ids)

    return rows.mapInArrow(run, schema)


def _coded(part: pa.RecordBatch, encoder: Encoder, decoder: Decoder, with_ids: bool) -> pa.RecordBatch:
    counts, all_ids, texts, id_digests, text_digests = [], [], [], [], []
    for text in part.column("text"):
        count, ids, decoded, id_digest, text_digest = 0, [], [], sha256(), sha256()
        for piece in encoder.pieces(text.as_py() or ""):
            shown = decoder.push(piece)
            count += len(piece)
            id_digest.update(np.array(piece, dtype="<u4").tobytes())
            text_digest.update(shown.encode())
            if with_ids:
                ids.extend(piece)
                decoded.append(shown)
        rest = decoder.finish()
        text_digest.update(rest.encode())
        counts.append(count)
        id_digests.append(id_digest.hexdigest())
        text_digests.append(text_digest.hexdigest())
        all_ids.append(ids if with_ids else None)
        texts.append("".join([*decoded, rest]) if with_ids else None)
    new = [pa.array(counts, pa.int64()), pa.array(all_ids, pa.list_(pa.int32())), pa.array(texts, pa.string()),
           pa.array(id_digests), pa.array(text_digests)]
    return pa.RecordBatch.from_arrays([*part.columns, *new], names=[*part.schema.names, *(f.name for f in _CODED)])
