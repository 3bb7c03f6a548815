"""Scoring of texts by an n-gram language model learnt from the corpus itself.

The probability of a word after a context is its share among the words seen there, smoothed with the
probability after the context's shorter form as if that had been seen ``prior`` times (a hierarchical Dirichlet prior).
The shortest form is the word's own share, with one added to each count and one place for all unknown words.

No task holds the model of the whole corpus. Texts are split into blocks. Each block asks for the
counts of its own n-grams, by hashes spread over buckets; each bucket adds up what all blocks have
counted and answers in the order of the question. A block then builds a trie (``ngram_trie``) of
the n-grams that its texts need, and scores them. Single words have 62-bit hashes. Longer n-grams, of which there are
many more, have as many bits as the corpus needs for a chance of 1 in 65,536 that one is taken for another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.ngram_trie import STEPS, Level, quantised
from tallyspark.llm.words import slices, window_hashes, word_hashes

#: The token that ends every text; no word has this hash but by a chance of 2 to the power -64.
_END = np.uint64(0x5BD1E995C6A4A793)
_ONE = np.uint64(1)
#: Set in the hashes of n-grams of two words and more, so that they come after those of single words.
_LONGER = np.uint64(1 << 63)


def token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashed words of all texts, each text closed by an end token, and the number of tokens of each."""
    tokens, lengths = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for _, data, at in slices(texts):
        words, first = word_hashes(data, at)
        tokens.append(np.insert(words, first[1:], _END))
        lengths.append(np.diff(first) + 1)
    return np.concatenate(tokens), np.concatenate(lengths)


def hash_bits(n_tokens: int, order: int) -> int:
    """Bits that tell an n-gram from all others of ``n_tokens`` words but for a chance of 1 in 65,536."""
    return min(62, (n_tokens * order).bit_length() + 16)


def ngrams(tokens: np.ndarray, lengths: np.ndarray, order: int, bits: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Even hashes of all n-grams inside texts, shortest first, and the places of the last words for each length.

    Those of several words keep ``bits`` bits; the lower ones are 0.
    """
    place = np.arange(len(tokens)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    last = [np.flatnonzero(place >= k) for k in range(order)]
    hashes = np.concatenate([window_hashes(tokens, k + 1)[at - k] for k, at in enumerate(last)]) >> _ONE
    words, unused = len(tokens), np.uint64(63 - bits)
    hashes[:words] &= ~_ONE
    hashes[words:] = hashes[words:] >> unused << unused | _LONGER
    return hashes, last


def _smallest(counts: np.ndarray) -> bytes:
    """The counts as integers of the smallest size that holds them all, compressed, as most are small; the size comes first."""
    small = counts.astype(np.min_scalar_type(int(counts.max())))
    return bytes([small.itemsize]) + pa.compress(small.tobytes(), codec="zstd", asbytes=True)


def _counts(stored: bytes, n: int) -> np.ndarray:
    size = stored[0]
    return np.frombuffer(pa.decompress(stored[1:], n * size, codec="zstd"), dtype=f"u{size}").astype(np.int64)


def packed(ascending: np.ndarray) -> bytes:
    """The first of some ascending integers, then the steps between them in as few bytes each as the largest takes."""
    steps = np.diff(ascending)
    width = (int(steps.max(initial=0)).bit_length() + 7) // 8
    return ascending[:1].tobytes() + steps.view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def unpacked(stored: bytes, n: int) -> np.ndarray:
    steps = np.zeros((n, 8), dtype=np.uint8)
    steps[0] = np.frombuffer(stored[:8], dtype=np.uint8)
    if n > 1:
        rest = np.frombuffer(stored[8:], dtype=np.uint8).reshape(n - 1, -1)
        steps[1:, : rest.shape[1]] = rest
    return np.cumsum(steps.view(np.uint64).ravel(), dtype=np.uint64)


def corpus_size(texts: DataFrame) -> tuple[int, int, int]:
    """Bytes of all texts; tokens and distinct tokens of those to learn from."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, _ = token_hashes(batch.column(2).filter(batch.column(1)))
            words = pa.array(np.unique(tokens).view(np.int64))
            n = np.zeros((2, len(words) + 1), dtype=np.int64)
            n[:, -1] = batch.column(2).nbytes, len(tokens)  # on a row without a word
            yield pa.RecordBatch.from_arrays([pa.concat_arrays([words, pa.nulls(1, pa.int64())]), *map(pa.array, n)], ["word", "bytes", "tokens"])

    found = texts.mapInArrow(run, "word long, bytes long, tokens long").groupBy("word").agg(F.sum("bytes").alias("bytes"), F.sum("tokens").alias("tokens"))
    return tuple(v or 0 for v in found.agg(F.sum("bytes"), F.sum("tokens"), F.count("word")).first())


def _ask(order: int, bits: int, buckets: int):
    """Counts of a block's n-grams in the texts to learn from, a row for each bucket.

    The first ``buckets`` buckets hold single words, as many others longer n-grams.
    """

    def run(block: pa.Table) -> pa.Table:
        tokens, lengths = token_hashes(block["text"].combine_chunks())
        hashes, last = ngrams(tokens, lengths, order, bits)
        learn = np.repeat(block["learn"].to_numpy(), lengths).astype(np.uint64)
        hashes |= np.concatenate([learn[at] for at in last])
        hashes.sort()
        grams = hashes >> _ONE
        first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
        counts, grams = np.add.reduceat((hashes & _ONE).astype(np.int64), first), grams[first]
        bucket = ((grams >> np.uint64(32)) * np.uint64(2 * buckets) >> np.uint64(31)).astype(np.int64)
        grams >>= np.where(bucket < buckets, 0, 62 - bits).astype(np.uint64)
        cuts = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1], [True]]))
        spans = list(zip(cuts, cuts[1:], strict=False))
        return pa.table({
            "block": pa.array([block["block"][0].as_py()] * len(spans), pa.int64()),
            "bucket": pa.array(bucket[cuts[:-1]]),
            "n": pa.array(np.diff(cuts)),
            "grams": pa.array([packed(grams[a:b]) for a, b in spans], pa.binary()),
            "counts": pa.array([_smallest(counts[a:b]) for a, b in spans], pa.binary()),
        })

    return run


def _answer(bucket: pa.Table) -> pa.Table:
    """The sums of all blocks' counts, for each block in the order in which it asked."""
    grams = [unpacked(g, n) for g, n in zip(bucket["grams"].to_pylist(), bucket["n"].to_pylist(), strict=True)]
    counts = [_counts(c, len(g)) for c, g in zip(bucket["counts"].to_pylist(), grams, strict=True)]
    _, place = np.unique(np.concatenate(grams), return_inverse=True)
    total = np.bincount(place, weights=np.concatenate(counts)).astype(np.int64)
    ends = np.cumsum([len(g) for g in grams])
    answers = [_smallest(total[p]) for p in np.split(place, ends[:-1])]
    return pa.table({"block": bucket["block"], "bucket": bucket["bucket"], "n": bucket["n"], "counts": pa.array(answers, pa.binary())})


def _score(order: int, bits: int, prior: float, n_tokens: int, n_words: int, names: list[str]):
    """Scores of a block's texts, from the trie of its n-grams."""
    everything = n_tokens + n_words + 1

    def run(block: pa.Table, answers: pa.Table) -> pa.Table:
        tokens, lengths = token_hashes(block["text"].combine_chunks())
        hashes, last = ngrams(tokens, lengths, order, bits)
        _, example = np.unique(hashes, return_index=True)
        answers = answers.sort_by("bucket")
        counts = np.concatenate([_counts(c, n) for c, n in zip(answers["counts"].to_pylist(), answers["n"].to_pylist(), strict=True)])
        example, counts = example[counts > 0], counts[counts > 0]
        del hashes

        # Words are numbered by hash; -1 is a word that the model doesn't know.
        starts = np.cumsum([0, *map(len, last)])
        single = example < starts[1]
        known, seen = tokens[example[single]], counts[single]
        by_hash = np.argsort(known)
        known, seen = known[by_hash], seen[by_hash]
        word = np.searchsorted(known, tokens)
        word[word == len(known)] = 0
        word = np.where(known[word] == tokens, word, -1) if len(known) else np.full(len(tokens), -1)
        count = np.where(word >= 0, seen[word], 0) if len(known) else np.zeros(len(tokens), np.int64)
        base = np.log10((count + 1) / everything)
        score = np.where(word >= 0, (quantised(np.log10((seen + 1) / everything)) / -STEPS)[word], base) if len(known) else base

        node = word
        for k in range(1, order):
            mine = (example >= starts[k]) & (example < starts[k + 1])
            at, count = last[k][example[mine] - starts[k]], counts[mine]
            sound = (node[at - 1] >= 0) & (word[at] >= 0)  # n-grams taken for others may hold words never seen there
            at, count = at[sound], count[sound]
            context = node[at - 1]
            by_context = np.lexsort((word[at], context))
            at, count, context = at[by_context], count[by_context], context[by_context]
            smoothed = (count + prior * 10 ** score[at]) / (seen[context] + prior)
            level = Level(context, word[at], len(seen), len(known), np.log10(smoothed))
            less = quantised(np.log10(prior / (seen + prior))) / -STEPS

            at = last[k][node[last[k] - 1] >= 0]  # where the context is known
            context, found = node[at - 1], np.full(len(at), -1)
            asked = word[at] >= 0
            found[asked] = level.find(context[asked], word[at][asked])
            score[at] = np.where(found >= 0, level.log10(found), score[at] + less[context]) if len(count) else score[at] + less[context]
            node = np.full(len(tokens), -1)
            node[at], seen = found, count

        first = np.cumsum(lengths) - lengths
        columns = [block["id"], block["learn"], lengths, np.add.reduceat((word >= 0).astype(np.int64), first), np.full(len(lengths), n_tokens), np.add.reduceat(base, first), np.add.reduceat(score, first)]
        return pa.table(columns, names=names)

    return run


def score_texts(
    docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text", order: int = 3, prior: float = 1000.0, block_bytes: int = 8 << 20
) -> DataFrame:
    """The log10 probability of each whole text under a model of the rows where ``learn`` is true.

    Returns the id, ``learnt`` (whether the row was learnt from), ``n_tokens`` (words and one end), ``n_known`` (those
    found in the texts learnt from), ``train_tokens``, ``base_score`` (by single words alone) and ``score``. A-Z count as a-z. A null
    text is empty: one end token. A null ``learn`` counts as false. Repeated rows are all counted and get equal scores. When no
    row is learnt from, every token is unknown with probability one. An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(learn, F.lit(False)).alias("learn"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    n_bytes, n_tokens, n_words = corpus_size(texts)
    bits = hash_bits(n_tokens, order)
    blocks = n_bytes // block_bytes + 1
    # Both uses share one exchange of the texts.
    texts = texts.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks))).repartition("block")
    asked = texts.groupBy("block").applyInArrow(_ask(order, bits, blocks), "block long, bucket long, n long, grams binary, counts binary")
    answers = asked.groupBy("bucket").applyInArrow(_answer, "block long, bucket long, n long, counts binary")
    id_type = texts.schema["id"].dataType.simpleString()
    names = [id_col, "learnt", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    schema = f"`{id_col}` {id_type}, learnt boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_score(order, bits, prior, n_tokens, n_words, names), schema)
