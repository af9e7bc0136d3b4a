"""Token counts under a unigram piece model, sharing work between words with equal prefixes.

The best segmentation of a word is found by dynamic programming over its
prefixes, and a prefix has the same forward scores in every word that starts
with it. The distinct words of a batch are therefore visited in sorted order,
which walks their trie depth first: scores up to the branching point are
reused and only the new letters are computed. The count at each word's end is
kept for the following batches.

Piece scores come from the model. A merge-ranked vocabulary has ranks and no
probabilities; its pieces get the share that they have of the corpus as the
model itself cuts it. Characters outside the vocabulary cost one token per
UTF-8 byte.

Defined results: null or empty text has no words and no tokens; equal scores
prefer fewer tokens. Extra columns of the input are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.sentencepiece_codec import SPACE, Codec

MAX_CACHED_WORDS = 400_000
UNKNOWN_BYTE_PENALTY = 10.0


def words_of(text: str | None) -> list[str]:
    return [SPACE + w for w in (text or "").split()]


def model_scores(codec: Codec) -> tuple[dict[str, float], bool]:
    """The model's score of every ordinary piece, and whether these are merge ranks (whole numbers)."""
    model = codec.processor
    pieces = {model.id_to_piece(i): model.get_score(i) for i in range(len(model))
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}
    return pieces, all(map(float.is_integer, pieces.values()))


def count_pieces(docs: DataFrame, model: bytes) -> dict[int, int]:
    """How often the model uses each piece id in all words; tasks cut each distinct word once."""
    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(model)
        used = np.zeros(len(codec.processor), np.int64)
        words: Counter = Counter()

        def add_words() -> None:
            cut = codec.segmenter.encode(list(words), num_threads=1)
            repeats = np.repeat(np.fromiter(words.values(), np.int64, len(words)), [len(ids) for ids in cut])
            np.add.at(used, np.fromiter((i for ids in cut for i in ids), np.int64, len(repeats)), repeats)
            words.clear()

        for batch in batches:
            for text in batch.column(0):
                words.update(words_of(text.as_py()))
                if len(words) > MAX_CACHED_WORDS:
                    add_words()
        if words:
            add_words()
        ids = np.flatnonzero(used)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(used[ids])], ["id", "n"])

    counted = docs.select("text").mapInArrow(per_task, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    return {r["id"]: r["n"] for r in counted.collect()}  # at most one row for each piece of the model


def piece_scores(docs: DataFrame, model: bytes) -> dict[str, float]:
    """Log probability of every ordinary piece of the model; unused pieces count as half a use."""
    codec = Codec(model)
    scores, ranks_only = model_scores(codec)
    if not ranks_only:
        return scores
    used = {codec.processor.id_to_piece(i): n for i, n in count_pieces(docs, model).items()}
    counts = np.array([used.get(piece, 0.5) for piece in scores])
    return dict(zip(scores, np.log(counts / counts.sum()).tolist()))


def piece_endings(scores: dict[str, float]) -> dict[str, float | None]:
    """Every ending of a piece, with its score if it is a piece itself."""
    return {piece[i:]: scores.get(piece[i:]) for piece in scores for i in range(len(piece))}


def count_words(words: Iterable[str], scores: dict[str, float],
                endings: dict[str, float | None] | None = None) -> dict[str, int]:
    """Tokens in the best segmentation of every word; ``words`` in any order.

    ``endings`` are those of ``scores``, for callers that count more than once.
    """
    endings = endings or piece_endings(scores)
    floor = min(scores.values()) - UNKNOWN_BYTE_PENALTY
    counts, before = {}, ""
    forward = [(0.0, 0)]  # per prefix length: best score and minus its number of tokens
    for word in sorted(words):
        shared = 0
        for a, b in zip(before, word):
            if a != b:
                break
            shared += 1
        del forward[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            size = len(word[end - 1].encode("utf-8", "replace"))
            score, tokens = forward[end - 1]
            best = (score + floor * size, tokens - size)
            for start in range(end - 1, -1, -1):
                own = endings.get(word[start:end], False)
                if own is False:  # no piece ends like this, so no longer one does
                    break
                if own is not None:
                    score, tokens = forward[start]
                    best = max(best, (score + own, tokens - 1))
            forward.append(best)
        counts[word] = -forward[-1][1]
        before = word
    return counts


def count_tokens(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of every whole text."""
    scores = piece_scores(docs, model)

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        endings = piece_endings(scores)
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                texts = [words_of(t.as_py()) for t in part.column(1)]
                unseen = set().union(*texts) - known.keys()
                if len(known) + len(unseen) > MAX_CACHED_WORDS:
                    known.clear()
                    unseen = set().union(*texts)
                known.update(count_words(unseen, scores, endings))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(map(len, texts), pa.int64()),
                     pa.array([sum(map(known.__getitem__, t)) for t in texts], pa.int64())],
                    ["doc_id", "n_words", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(per_batch, "doc_id long, n_words long, n_tokens long")
