"""Count tokens with a unigram model, sharing Viterbi state between words with a common prefix.

The best segmentation of a prefix does not depend on what follows it. The distinct pre-tokens in
a batch of documents are therefore inserted into a trie, where each node computes its forward score
once for all words with that prefix, and a word's terminal node holds its token count. Documents
are never shuffled.
"""

import math
from collections import deque
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from weirline.llm.batches import map_chunks
from weirline.llm.documents import sanitize_text
from weirline.session import ship_with_tasks

ship_with_tasks(__name__)

WORD_START = "▁"
_UNKNOWN_PENALTY = 10.0
_BLOCK_BYTES = 24 << 20
# Words are inserted in sorted order, so each trie reset loses only one shared path.
_WORDS_PER_TRIE = 2000
# Deeper nodes are scored but not cached, which bounds memory use for texts without spaces.
_SHARED_DEPTH = 128


class PrefixTrie:
    """A trie that stores ``(best score, token count, children)`` for each prefix."""

    def __init__(self, scores: Mapping[str, float]) -> None:
        self.unknown = min(scores.values()) - _UNKNOWN_PENALTY
        self.longest = max(map(len, scores))
        # Index every suffix of each piece so that the search for the last piece can stop early.
        suffixes = {
            piece[start:]: -math.inf
            for piece in scores
            for start in range(1, len(piece))
        }
        self.endings = suffixes | dict(scores)
        self.letters = {piece for piece in scores if len(piece) == 1}
        self.clear()

    def clear(self) -> None:
        """Remove all words from the trie."""
        self.root = (0.0, 0, {})

    def insert(self, word: str) -> int:
        """Insert a word and return its token count. Break score ties by the longer last piece."""
        node, get_score = self.root, self.endings.get
        path = deque([node], self.longest)
        for stop, char in enumerate(word, 1):
            parent, node = node, node[2].get(char)
            if node is None:
                best_score, n_tokens, start = -math.inf, 0, stop
                if char not in self.letters:
                    best_score = parent[0] + self.unknown
                    n_tokens = parent[1] + len(char.encode())
                for ancestor in path:
                    start -= 1
                    if (score := get_score(word[start:stop])) is None:
                        break
                    if (score := score + ancestor[0]) >= best_score:
                        best_score, n_tokens = score, ancestor[1] + 1
                node = (best_score, n_tokens, {})
                if stop <= _SHARED_DEPTH:
                    parent[2][char] = node
            path.appendleft(node)
        return node[1]


def read_piece_scores(model_file: str) -> dict[str, float]:
    """Return the log-probability of each non-special piece in a SentencePiece model.

    Unigram models store these directly. BPE models store ranks, which are converted to
    probabilities using Zipf's law, so the resulting token counts only approximate the model's own.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    special_checks = model.is_control, model.is_unknown, model.is_byte, model.is_unused
    piece_ids = [
        i for i in range(len(model)) if not any(check(i) for check in special_checks)
    ]
    scores = {model.id_to_piece(i): model.get_score(i) for i in piece_ids}
    if not all(score.is_integer() for score in scores.values()):
        return scores
    harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
    ranked_pieces = sorted(scores, key=scores.get, reverse=True)
    return {
        piece: -math.log(rank * harmonic_sum)
        for rank, piece in enumerate(ranked_pieces, 1)
    }


def count_tokens(docs: DataFrame, scores: Mapping[str, float]) -> DataFrame:
    """Return ``doc_id``, ``n_pre_tokens`` and ``n_tokens`` for each input row.

    A pre-token begins at the start of the text and at every space, which is encoded as U+2581.
    Each is segmented into the pieces with the highest sum of ``scores``. Out-of-vocabulary
    characters fall back to one token per UTF-8 byte.

    Null or empty texts have no tokens, and there is no limit on text or word length. Counts depend
    only on the text, so duplicate rows get the same counts and null ids are allowed. Empty input
    returns no rows, and other columns are ignored.
    """
    broadcast_scores = docs.sparkSession.sparkContext.broadcast(dict(scores))
    return map_chunks(
        docs.select("doc_id", sanitize_text()),
        "text",
        lambda texts: _count_batch_tokens(texts, PrefixTrie(broadcast_scores.value)),
        "n_pre_tokens long, n_tokens long",
        _BLOCK_BYTES,
    )


def _count_batch_tokens(
    texts: pa.Array, trie: PrefixTrie
) -> tuple[np.ndarray, np.ndarray]:
    pre_tokens = pc.split_pattern(pc.replace_substring(texts, WORD_START, " "), " ")
    words = pre_tokens.flatten().dictionary_encode()
    order = pc.sort_indices(words.dictionary).to_numpy()
    counts = np.zeros(len(order), np.int32)
    for start in range(0, len(order), _WORDS_PER_TRIE):
        trie.clear()
        batch_indices = order[start : start + _WORDS_PER_TRIE]
        batch_words = words.dictionary.take(batch_indices).to_numpy(
            zero_copy_only=False
        )
        counts[batch_indices] = [trie.insert(WORD_START + word) for word in batch_words]
    offsets = pre_tokens.offsets.to_numpy()
    is_nonempty = pc.binary_length(texts).to_numpy() > 0
    cumulative_counts = np.cumulative_sum(
        counts[words.indices.to_numpy()], include_initial=True
    )
    return (
        np.diff(offsets) * is_nonempty,
        np.diff(cumulative_counts[offsets]) * is_nonempty,
    )
