"""Token ids of whole texts from a tokenizer file, with a memory of what was seen.

Words repeat, so a worker asks the tokenizers library once for each and joins
remembered ids for the rest.  Ordinary text is split into pre-tokens here, which
go straight to the library's model; that spares them the making of offsets.
Text with other characters is cut into pieces only where the tokenizer itself
always starts a new pre-token, and the library encodes new pieces:

* a tokenizer that drops white space: at every run of it;
* a byte-level one that keeps it: before a single space that precedes a
  character of another kind.

For any other tokenizer, and for texts that hold a special token next to white
space that would be cut, the whole text is one piece.  The tokenizer file is
read on the driver and sent with the task, so executors need no copy of it.
"""

from __future__ import annotations

import json
import os
import re
from itertools import chain, islice

import regex
from tokenizers import Tokenizer

#: Remembered pieces of a worker, and the longest piece that is remembered.
MOST_PIECES = 300_000
#: Remembered words with their punctuation; fewer would be looked up anew too often.
MOST_WORDS = 1_000_000
LONGEST_PIECE = 48

_ODD_SPACE = re.compile(r" (?:\s|$)")
_BEFORE_WORD = re.compile(r"(?= \S)")
#: Latin letters, common punctuation and simple white space: composed already, and lower-cased letter by letter.
_ORDINARY = re.compile("[\t\n\r -~\u00a1-\u024f\u2010-\u2027\u20ac]*")
#: How byte-level tokenizers split a text.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_loaded: dict = {}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file in ``folder``, by default that of ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def for_worker(kind: type, source: str):
    """One ``kind(source)`` for each Python worker, kept between its tasks."""
    key = (kind, hash(source))
    if key not in _loaded:
        _loaded[key] = kind(source)
    return _loaded[key]


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


_LETTERS = dict(enumerate(byte_letters()))


def in_letters(text: str) -> str:
    """``text`` as byte-level vocabularies spell it."""
    return text if text.isascii() and text.isalnum() else text.encode().decode("latin-1").translate(_LETTERS)


def make_room(memory: dict, most: int) -> None:
    """Forget the older half of a memory that is full."""
    if len(memory) >= most:
        for piece in list(islice(memory, most // 2)):
            del memory[piece]


class ModelMemory(dict):
    """Pre-token to ids, found by a model of the tokenizers library when first asked for."""

    def __init__(self, model, spell=in_letters):
        super().__init__()
        self.model, self.spell = model, spell

    def __missing__(self, token: str) -> bytes:
        ids = b"".join([x.id.to_bytes(4, "little") for x in self.model.tokenize(self.spell(token))])
        if len(token) <= LONGEST_PIECE:
            make_room(self, MOST_PIECES)
            self[token] = ids
        return ids


class BlankMemory(dict):
    """What stands between blanks to ids, for tokenizers that drop blanks: most words then cost one look-up."""

    def __init__(self, pre_tokens, tokens: ModelMemory):
        super().__init__()
        self.pre_tokens, self.tokens = pre_tokens, tokens

    def __missing__(self, piece: str) -> bytes:
        ids = b"".join(map(self.tokens.__getitem__, self.pre_tokens(piece)))
        if len(piece) <= LONGEST_PIECE:
            make_room(self, MOST_WORDS)
            self[piece] = ids
        return ids


class PieceMemory(dict):
    """Piece to ids (little-endian, unsigned 32-bit), bounded in number and length."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def learn(self, pieces) -> list:
        """Remember all of ``pieces``; returns those to forget after use."""
        pieces = set(pieces)
        new = pieces - self.keys()
        if len(self) + len(new) > MOST_PIECES:
            self.clear()
            new = pieces
        new = list(new)
        self.update(zip(new, self.encode(new)))
        return [x for x in new if len(x) > LONGEST_PIECE]


class TextEncoder:
    """``encode(texts)`` gives each text's ids as the library does without added special tokens."""

    def __init__(self, source: str, plain: bool = False):
        """``plain`` takes the names of special tokens in a text as ordinary text."""
        self.library = Tokenizer.from_str(source)
        self.library.encode_special_tokens = plain
        self.library.no_truncation()
        self.library.no_padding()
        spec = json.loads(source)
        self.special = [] if plain else [x["content"] for x in spec["added_tokens"]]
        self.rule = self._rule(spec)
        self.lower, pattern = False, BYTE_LEVEL_PATTERN
        self.direct = self.rule == "spaced"
        if self.rule == "words":
            normal = spec["normalizer"] or {"normalizers": []}
            kinds = {x["type"] for x in normal.get("normalizers", [normal])
                     if x != {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}}
            steps = spec["pre_tokenizer"].get("pretokenizers", [])
            self.direct = kinds <= {"NFC", "Lowercase"} and [x["type"] for x in steps] == ["Split", "ByteLevel"] \
                and not steps[1]["add_prefix_space"] and not steps[1]["use_regex"]
            self.lower = "Lowercase" in kinds
            pattern = steps[0]["pattern"]["Regex"] if self.direct else pattern
        self.pre_tokens = regex.compile(pattern).findall
        self.tokens = ModelMemory(self.library.model)
        self.between_blanks = BlankMemory(self.pre_tokens, self.tokens)
        self.words = PieceMemory(lambda new: self._library([x.decode() for x in new]))
        self.spaced = PieceMemory(lambda new: self._library([" " + x for x in new]))

    def _rule(self, spec: dict) -> str:
        steps = spec["pre_tokenizer"] or {}
        steps = steps.get("pretokenizers", [steps])
        first = steps[0]
        if any(x["lstrip"] or x["rstrip"] or x["single_word"] or x["content"].split() != [x["content"]]
               for x in spec["added_tokens"]):
            return "whole"
        if spec["normalizer"] is None and first == {"type": "ByteLevel", "add_prefix_space": False,
                                                    "trim_offsets": True, "use_regex": True}:
            return "spaced"
        pattern = first.get("pattern", {}).get("Regex", " ")
        if first.get("behavior") == "Removed" and first.get("invert") and not re.search(r" |\\s[+*]", pattern):
            return "words"
        return "whole"

    def _library(self, texts: list[str]) -> list[bytes]:
        found = self.library.encode_batch_fast(texts, add_special_tokens=False)
        return [b"".join([i.to_bytes(4, "little") for i in x.ids]) for x in found]

    def _ordinary(self, text: str) -> bool:
        return self.direct and _ORDINARY.fullmatch(text) is not None and not any([x in text for x in self.special])

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers (null: none)."""
        ids: list[bytes] = [b""] * len(texts)
        others = []
        for i, text in enumerate(texts):
            if text and self._ordinary(text):
                text = text.lower() if self.lower else text
                find, pieces = (self.between_blanks, text.split()) if self.rule == "words" else \
                    (self.tokens, self.pre_tokens(text))
                ids[i] = b"".join(map(find.__getitem__, pieces))
            elif text:
                others.append(i)
        for i, found in zip(others, self._by_pieces([texts[i] for i in others])):
            ids[i] = found
        return ids

    def _by_pieces(self, texts: list[str]) -> list[bytes]:
        if self.rule == "words":
            split = [x.encode().split() for x in texts]
            forget = self.words.learn(chain.from_iterable(split))
            ids = [b"".join([self.words[w] for w in words]) for words in split]
            for x in forget:
                self.words.pop(x, None)
            return ids
        if self.rule == "whole":
            return self._library(texts)
        ids: list[bytes] = [b""] * len(texts)
        split, whole = {}, {}
        for i, text in enumerate(texts):
            if any(x in text for x in self.special):
                whole[i] = text
            elif _ODD_SPACE.search(text):
                head, *rest = _BEFORE_WORD.split(text)
                split[i] = (head, [x[1:] for x in rest])
            else:
                head, *rest = text.split(" ")
                split[i] = (head, rest)
        heads = self._library([head for head, _ in split.values() if head])
        forget = self.spaced.learn(chain.from_iterable(rest for _, rest in split.values()))
        heads = iter(heads)
        for i, (head, rest) in split.items():
            ids[i] = (next(heads) if head else b"") + b"".join([self.spaced[w] for w in rest])
        for x in forget:
            self.spaced.pop(x, None)
        for i, found in zip(whole, self._library(list(whole.values()))):
            ids[i] = found
        return ids
