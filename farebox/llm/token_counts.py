"""Token counts by dynamic programming over a trie of words.

A text's tokens never reach from one word into the next, so a text has as many tokens as its
words have together.  Words with the same beginning share a path in a trie, and a forward
pass over the trie does each node once: for a unigram model a node holds the best score of
any segmentation of its prefix and that segmentation's length, for a BPE model the last piece
of the prefix's segmentation and the length.  The words' last nodes hold their counts.

Sorted words visit the trie depth first, so only the path of the current word is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import inf

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from farebox.llm.pieces import NORMAL, PieceModel, blocks, word_splitter

CACHED_WORDS = 1_000_000
# What SentencePiece takes off the lowest score for a character that no piece covers.
UNKNOWN_PENALTY = 10.0


class TokenCounter:
    """Counts the tokens of normalised words, each distinct beginning once."""

    def __init__(self, model: PieceModel):
        if not model.words_apart:
            raise ValueError("pieces that reach from one word into the next can't be counted by word")
        self.scores = {p: s for p, s, k in zip(model.pieces, model.scores, model.kinds) if k == NORMAL}
        self.longest = max(map(len, self.scores))
        self.unigram, self.byte_fallback = model.unigram, model.byte_fallback
        self.unknown_score = min(self.scores.values()) - UNKNOWN_PENALTY
        # For each piece, whether it stays apart from the pieces met before it; None for mere ends of pieces.
        self.after: dict[str, dict[str | None, bool] | None] = {p[i:]: None for p in self.scores for i in range(len(p))}
        self.after.update((piece, {}) for piece in self.scores)
        self.counts: dict[str, int] = {}

    def learn(self, words: set[str]) -> None:
        """Store the counts of all ``words``."""
        if len(self.counts) + len(words) > CACHED_WORDS:
            self.counts.clear()
        forward = self._best if self.unigram else self._merged
        states: list = [0.0 if self.unigram else ""]  # at 0 and after each character
        tokens, last = [0], ""
        for word in sorted(w for w in words if w not in self.counts):
            shared = 0
            for a, b in zip(last, word):
                if a != b:
                    break
                shared += 1
            del states[shared + 1 :], tokens[shared + 1 :]
            forward(word, states, tokens)
            self.counts[word], last = tokens[-1], word

    def _uncovered(self, char: str, joins: bool) -> int:
        """Tokens for a character without a piece: its bytes, or one for all such neighbours."""
        return len(char.encode()) if self.byte_fallback else int(not joins)

    def _best(self, word: str, states: list[float], tokens: list[int]) -> None:
        """Extend the path to the word's end by the highest score of any segmentation."""
        for end in range(len(states), len(word) + 1):
            score, count = -inf, 0
            for start in range(max(0, end - self.longest), end):
                found = self.scores.get(word[start:end])
                if found is not None and states[start] + found > score:
                    score, count = states[start] + found, tokens[start] + 1
            if (char := word[end - 1]) not in self.scores and states[end - 1] + self.unknown_score > score:
                joins = end > 1 and word[end - 2] not in self.scores
                score, count = states[end - 1] + self.unknown_score, tokens[end - 1] + self._uncovered(char, joins)
            states.append(score)
            tokens.append(count)

    def _merged(self, word: str, states: list[str | None], tokens: list[int]) -> None:
        """Extend the path by the last piece of each prefix's BPE segmentation: the one that
        stays apart from the last piece before it."""
        find = self.after.get
        for end in range(len(states), len(word) + 1):
            last = None
            for start in range(end - 1, -1, -1):
                piece = word[start:end]
                known = find(piece, False)
                if known is None:
                    continue
                if known is False:
                    break
                apart = known.get(left := states[start])
                if apart is None:
                    apart = known[left] = self._stay_apart(left or "", piece)
                if apart:
                    last = piece
                    break
            tokens.append(tokens[-1] + self._uncovered(word[end - 1], states[-1] is None) if last is None else tokens[start] + 1)
            states.append(last)

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether merging the characters of both pieces ends with exactly these two."""
        parts, border, score = [*left, *right], len(left), self.scores.get
        while len(parts) > 1:
            best, at = -inf, -1
            for i in range(len(parts) - 1):
                found = score(parts[i] + parts[i + 1], -inf)
                if found > best:
                    best, at = found, i
            if at < 0 or at == border - 1:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            border -= at < border
        return at < 0 and len(parts) == 2 and border == 1 if left else len(parts) == 1


def count_tokens(text: Column | str, model: PieceModel) -> Column:
    """The number of tokens of a text column under a SentencePiece model.

    Null texts have a null count, empty ones 0.  Counts of words are kept from batch to batch,
    up to ``CACHED_WORDS`` of them.
    """
    counter, split = TokenCounter(model), word_splitter(model)

    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            out = []
            for block in blocks(batch):
                texts = list(map(split, block))
                counter.learn(set().union(*texts))
                out += [sum(map(counter.counts.__getitem__, words)) for words in texts]
            yield pa.array(out, pa.int64(), mask=batch.is_null().to_numpy(zero_copy_only=False))

    return count(text)
