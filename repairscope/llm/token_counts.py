"""Token counts of texts under a unigram vocabulary, by a trie of their words."""

from __future__ import annotations

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame

from repairscope.llm.common import map_columns

WORD_START = "▁"
CHARACTERS = 0x110000
SLICE_CHARS = 2_000_000
MOST_WORDS = 1_000_000


def load_vocabulary(path: str) -> dict[str, float]:
    """Pieces of a sentencepiece file with a log-probability each.

    The pieces are listed by falling frequency, and the file has no
    probabilities, so they follow Zipf's law by rank."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    total = sum(1 / rank for rank in range(1, len(pieces) + 1))
    return {piece: -float(np.log(rank * total)) for rank, piece in enumerate(pieces, 1)}


class UnigramCounter:
    """Number of pieces in the likeliest segmentation of each word.

    A character that no piece covers costs ten more than the rarest piece and
    counts as its UTF-8 bytes."""

    def __init__(self, vocabulary: dict[str, float]):
        steps: dict[int, int] = {}
        scores = [-np.inf]
        for piece, score in vocabulary.items():
            state = 0
            for character in piece:
                key = state * CHARACTERS + ord(character)
                if key not in steps:
                    steps[key] = len(scores)
                    scores.append(-np.inf)
                state = steps[key]
            scores[state] = score
        self.keys = np.array(sorted(steps), np.int64)
        self.next = np.array([steps[key] for key in self.keys.tolist()] + [-1], np.int64)
        self.scores = np.array(scores + [-np.inf])  # the last is for state -1: no piece starts like this
        self.longest = max(map(len, vocabulary), default=1)
        self.unknown = min(vocabulary.values(), default=0.0) - 10

    def _step(self, states: np.ndarray, characters: np.ndarray) -> np.ndarray:
        out = np.full(states.shape, -1, np.int64)
        alive = np.nonzero(states >= 0)
        keys = states[alive] * CHARACTERS + characters[alive[0]]
        place = np.searchsorted(self.keys, keys)
        place[place == len(self.keys)] = 0
        out[alive] = np.where(self.keys[place] == keys, self.next[place], -1)
        return out

    def count(self, words: list[str]) -> list[int]:
        """The words go into a trie, level by level.  Each node takes the best score
        of all segmentations of its prefix, once for all words that share it, from
        the scores of the nodes above; a word's count is that of its last node."""
        texts = [WORD_START + word for word in words]
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        starts = np.cumsum(lengths) - lengths
        counts = np.zeros(len(texts), np.int64)
        active, node = np.arange(len(texts)), np.zeros(len(texts), np.int64)
        # By node and distance back: the vocabulary state of the piece begun there,
        # and score and count of the prefix before that piece.
        states = np.full((1, self.longest), -1, np.int64)
        before, pieces = np.full((1, self.longest), -np.inf), np.zeros((1, self.longest), np.int64)
        best, used = np.zeros(1), np.zeros(1, np.int64)
        depth = 0
        while len(active):
            children, node = np.unique(node * CHARACTERS + codes[starts[active] + depth], return_inverse=True)
            parent, character = children // CHARACTERS, children % CHARACTERS
            states = self._step(np.hstack([np.zeros((len(parent), 1), np.int64), states[parent, :-1]]), character)
            before = np.hstack([best[parent, None], before[parent, :-1]])
            pieces = np.hstack([used[parent, None], pieces[parent, :-1]])
            scores = before + self.scores[states]
            size = np.ones(len(parent), np.int64)
            unknown = np.isneginf(self.scores[states[:, 0]])
            scores[unknown, 0] = before[unknown, 0] + self.unknown
            size[unknown] += (character[unknown, None] >= np.array([0x80, 0x800, 0x10000])).sum(axis=1)
            choice = scores.argmax(axis=1)
            rows = np.arange(len(parent))
            best, used = scores[rows, choice], pieces[rows, choice] + np.where(choice == 0, size, 1)
            depth += 1
            ended = lengths[active] == depth
            counts[active[ended]] = used[node[ended]]
            active, node = active[~ended], node[~ended]
        return counts.tolist()


def count_tokens(docs: DataFrame, vocabulary: dict[str, float]) -> DataFrame:
    """(doc_id, n_words, n_tokens) of every document, over its whole text.

    Words are what white space separates.  Each task segments every distinct word
    once and adds up the counts; nothing is shuffled.  Null and empty texts have no
    tokens.  Every row has its own result."""
    counter = UnigramCounter(vocabulary)

    def count(columns):
        counts: dict[str, int] = {}

        def counted(texts):
            words = [text.split() for text in texts]
            new = sorted(set().union(*words) - counts.keys())
            counts.update(zip(new, counter.count(new)))
            return [len(found) for found in words], [sum(map(counts.__getitem__, found)) for found in words]

        ids, texts, size = [], [], 0
        for doc, text in zip(columns["doc_id"], columns["text"]):
            ids.append(doc)
            texts.append(text or "")
            size += len(texts[-1])
            if size >= SLICE_CHARS:
                n_words, n_tokens = counted(texts)
                yield {"doc_id": ids, "n_words": n_words, "n_tokens": n_tokens}
                ids, texts, size = [], [], 0
                if len(counts) > MOST_WORDS:  # kept only to save time
                    counts.clear()
        n_words, n_tokens = counted(texts)
        yield {"doc_id": ids, "n_words": n_words, "n_tokens": n_tokens}

    return map_columns(docs.select("doc_id", "text"), count, "doc_id long, n_words long, n_tokens long")
