"""Token counts that follow edits without encoding the whole text again.

A text is cut where its tokenizer always starts a new pre-token.  The pieces are
the leaves of a segment tree that sums characters and tokens.  An edit finds its
leaves by descending the tree, joins them if they lost the boundary between
them, and marks what it touched.  Only marked leaves are encoded again, all of a
batch together, and the sums above them updated.

Works for tokenizers that are byte-level and keep white space.  Special tokens'
names in a text are ordinary text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caixa.llm.encoding import TextEncoder, for_worker
from caixa.llm.words import slices

#: Characters of a leaf, at least, when a text is first cut.
LEAF = 400
_BOUNDARY = re.compile(r" (?=\S)")


class TokenTree:
    """Sums of characters and tokens over the leaves of one text."""

    def __init__(self, text: str):
        self.leaves, at = [], 0
        while (m := _BOUNDARY.search(text, at + LEAF)) is not None:
            self.leaves.append(text[at:m.start()])
            at = m.start()
        self.leaves.append(text[at:])
        self.size = 1 << (len(self.leaves) - 1).bit_length()
        self.chars = [0] * (2 * self.size)
        self.tokens = [0] * (2 * self.size)
        for i, leaf in enumerate(self.leaves):
            self.chars[self.size + i] = len(leaf)
        for i in range(self.size - 1, 0, -1):
            self.chars[i] = self.chars[2 * i] + self.chars[2 * i + 1]
        self.changed = set(range(len(self.leaves)))

    def _set(self, sums: list[int], leaf: int, value: int) -> None:
        i = self.size + leaf
        more = value - sums[i]
        while i:
            sums[i] += more
            i //= 2

    def _find(self, position: int) -> tuple[int, int]:
        """The leaf of a character, and its place there; the end counts as after the last character."""
        i = 1
        while i < self.size:
            i *= 2
            if position >= self.chars[i] and self.chars[i + 1]:
                position -= self.chars[i]
                i += 1
        return i - self.size, position

    def _write(self, leaf: int, text: str) -> None:
        self.leaves[leaf] = text
        self._set(self.chars, leaf, len(text))
        self.changed.add(leaf)

    def edit(self, position: int, removed: int, inserted: str) -> None:
        """Put ``inserted`` in place of ``removed`` characters from ``position`` on, both cut to the text."""
        position = min(max(position, 0), self.chars[1])
        removed = min(max(removed, 0), self.chars[1] - position)
        first, start = self._find(position)
        last, end = self._find(position + removed)
        text = self.leaves[first][:start] + inserted + self.leaves[last][end:]
        for i in range(first + 1, last + 1):
            self._write(i, "")
        # Without its boundary, a leaf belongs to the one before.
        while first and text and not _BOUNDARY.match(text):
            self._write(first, "")
            first -= 1
            text = self.leaves[first] + text
        self._write(first, text)

    def count(self, tokens: dict[int, int]) -> None:
        """Take the new token counts of changed leaves."""
        for leaf, n in tokens.items():
            self._set(self.tokens, leaf, n)
        self.changed = set()


def _recount(trees: list[TokenTree], encoder: TextEncoder) -> list[int]:
    """Encode what has changed in any tree; returns the characters encoded of each."""
    places = [(t, i) for t in trees for i in sorted(t.changed)]
    ids = iter(encoder.encode([t.leaves[i] for t, i in places]))
    done = []
    for t in trees:
        done.append(sum(len(t.leaves[i]) for i in t.changed))
        t.count({i: len(next(ids)) // 4 for i in sorted(t.changed)})
    return done


def count_edited(docs: DataFrame, source: str, doc_id: str = "doc_id", text: str = "text",
                 edits: str = "edits") -> DataFrame:
    """``(doc_id, n_tokens_before, n_tokens, n_chars, n_chars_encoded)`` for each row of ``docs``.

    ``edits`` is an array of ``(position, removed, inserted)``, in characters,
    applied one after another.  Positions beyond the text mean its end.  Null
    texts are empty; null edits, or nulls within one, change nothing.
    ``n_chars_encoded`` is what the edits caused to be encoded again.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = for_worker(_PlainEncoder, source)
        for part in slices(batches, "text"):
            trees = [TokenTree(x or "") for x in part["text"].to_pylist()]
            _recount(trees, encoder)
            before = [t.tokens[1] for t in trees]
            for tree, changes in zip(trees, part["edits"].to_pylist()):
                for e in changes or ():
                    if e and None not in e.values():
                        tree.edit(e["position"], e["removed"], e["inserted"])
            again = _recount(trees, encoder)
            columns = (before, [t.tokens[1] for t in trees], [t.chars[1] for t in trees], again)
            yield pa.RecordBatch.from_arrays([part["doc_id"], *(pa.array(x, pa.int64()) for x in columns)],
                                             ["doc_id", "n_tokens_before", "n_tokens", "n_chars", "n_chars_encoded"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return (docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(edits).alias("edits"))
            .mapInArrow(counted, f"doc_id {kind}, n_tokens_before long, n_tokens long, n_chars long, "
                                 "n_chars_encoded long"))


class _PlainEncoder(TextEncoder):
    def __init__(self, source: str):
        super().__init__(source, plain=True)
        if self.rule != "spaced":
            raise ValueError("the tokenizer must be byte-level and keep white space")
