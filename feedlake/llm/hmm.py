"""Hidden Markov language model: exact text likelihoods from latent states.

Every state has its own probability for every word of the training texts. Baum-Welch
runs over all whole training texts until their likelihood settles; in its first round each
block already learns from the texts it has read. A block of texts gets
the expected counts of just the words it has and sends back its share of the next ones,
so no task and no driver ever holds the vocabulary. A scaled forward recursion gives each
whole text its likelihood.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.exchange import SENT, answered, from_planes, planes, read_answers, run_lengths, send, squeezed, text_blocks, unsqueezed
from feedlake.llm.langid import fold
from feedlake.llm.tables import stored_for_now, table
from feedlake.llm.text import NON_SPACE, column_words, mixed, slices

STATES = 8
#: Keys before those of words: the end of a text, then sums that belong to no word, namely
#: moves from each state, text starts, tokens of each state, and the negative log10-likelihood.
END, MOVES, START, USE, FIT = 0, 1, 1 + STATES, 2 + STATES, 3 + STATES
FIRST_WORD = 4 + STATES
#: Training occurrences of a key, and how many of them are expected in each state, in
#: steps of 1 / ``STEPS``: whole numbers have the same sum in any order, and small ones pack well.
COUNTS = np.dtype([("seen", np.uint64), ("states", np.uint64, (STATES,))])
STEPS = 1024
#: Share of the moves that stay in their state before anything is learned.
STAY = 0.9
#: Training ends when a round adds less than this to the mean log10 probability of a token.
SETTLED = 0.001
#: Text bytes of a block. Larger blocks repeat fewer words, so fewer counts travel in each round.
BLOCK_BYTES = 16 << 20
#: Tokens whose state probabilities a task holds at a time.
TOGETHER = 1 << 18
#: Tokens after which a block improves its own copy of the chain in the first round.
PORTION = 1 << 18
PACKED = "block int, doc_id array<bigint>, trained array<boolean>, sizes array<bigint>, keys binary, tokens binary"


@dataclass
class Vocabulary:
    """Tokens and distinct words of all training texts, and the probability of all other words."""

    tokens: int
    distinct: int
    unseen: float


@dataclass
class Chain:
    """Start and transition probabilities, and one row of emission probabilities for each key."""

    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray


def symbols(column) -> tuple[np.ndarray, np.ndarray]:
    """Key of every word and of the end of every text, and the number of tokens of each text."""
    hashes, first = column_words(column, NON_SPACE)
    return np.insert(np.maximum(hashes, np.uint64(FIRST_WORD)), first[1:], np.uint64(END)), np.diff(first) + 1


def sums_only(n: int) -> np.ndarray:
    """Which of the first ``n`` keys hold sums over all tokens and not the counts of a word or the end."""
    return (np.arange(n) > END) & (np.arange(n) < FIRST_WORD)


def counted(seen: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Counts to send, with the tokens of each state summed from the rounded ones of its words."""
    out = np.zeros(len(seen), COUNTS)
    out["seen"] = seen
    out["states"] = np.rint(expected * STEPS)
    out["states"][USE] = out["states"][END] + out["states"][FIRST_WORD:].sum(0)
    return out


def first_counts(keys: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Expected counts to start from: each word leans to states that its key draws."""
    draws = mixed(keys[:, None] + np.arange(1, STATES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    lean = 0.5 + draws / 2.0 ** 64
    out = lean * (seen / lean.sum(1))[:, None]
    out[MOVES:MOVES + STATES] = (STAY * np.eye(STATES) + (1 - STAY) / STATES) * out.sum(0)[:, None]
    return out


def estimated(counts: np.ndarray, vocabulary: Vocabulary) -> Chain:
    """The chain that fits summed counts.

    Each word has one more occurrence, spread as the states are used. So the emissions of
    a state over all known words and the end, and ``unseen``, sum to one.
    """
    states = counts["states"] / STEPS
    use = (states[USE] + 1) / (states[USE] + 1).sum()
    emits = (states + use) * ((1 - vocabulary.unseen) / (states[USE] + use * max(vocabulary.distinct, 1)))
    emits[counts["seen"] == 0] = vocabulary.unseen
    start, moves = states[START] + 1, states[MOVES:MOVES + STATES] + 1
    return Chain(start / start.sum(), moves / moves.sum(1, keepdims=True), emits)


def side_by_side(sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Texts from long to short, in portions of at most ``TOGETHER`` tokens or one longer text.

    Yields their tokens by place in the text, and where each place begins.
    """
    order, first = np.argsort(-sizes, kind="stable"), np.cumsum(sizes) - sizes
    for a, b in slices(np.concatenate([[0], np.cumsum(sizes[order])]), TOGETHER):
        texts = order[a:b]
        alive = np.searchsorted(-sizes[texts], -np.arange(sizes[texts[0]]), "left")
        edges = np.concatenate([[0], np.cumsum(alive)])
        text = np.arange(edges[-1]) - np.repeat(edges[:-1], alive)
        yield first[texts][text] + np.repeat(np.arange(len(alive)), alive), edges


def forward(chain: Chain, emits: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """State probabilities after each token given the text so far, and the probability of the token."""
    ahead, scale = np.empty_like(emits), np.empty(len(emits), emits.dtype)
    moves, ones = chain.moves.astype(emits.dtype), np.ones(STATES, emits.dtype)
    now = None
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        now = (now[:b - a] @ moves if a else chain.start.astype(emits.dtype)) * emits[a:b]
        np.matmul(now, ones, out=scale[a:b])
        now = np.divide(now, scale[a:b, None], out=ahead[a:b])
    return ahead, scale


def expected_counts(chain: Chain, tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Expected counts for each row of the emissions, from whole texts."""
    out, rows = np.zeros((STATES, len(chain.emits))), chain.emits.astype(np.float32)
    back = np.ascontiguousarray(chain.moves.T, np.float32)
    for at, edges in side_by_side(sizes):
        here = tokens[at]
        emits = rows.take(here, 0)
        ahead, scale = forward(chain, emits, edges)
        emits /= scale[:, None]
        behind, bounds = np.ones_like(emits), edges.tolist()
        for t in range(len(bounds) - 2, 0, -1):
            a, b, before = bounds[t], bounds[t + 1], bounds[t - 1]
            now = np.multiply(emits[a:b], behind[a:b], out=emits[a:b])
            np.dot(now, back, out=behind[before:before + b - a])
        alive = np.diff(edges)
        before = np.arange(edges[1], edges[-1]) - np.repeat(alive[:-1], alive[1:])
        out[:, MOVES:MOVES + STATES] += (ahead.take(before, 0).T @ emits[edges[1]:] * chain.moves).T
        behind *= ahead
        for k in range(STATES):
            out[k] += np.bincount(here, behind[:, k], len(rows))
        out[:, START] += behind[:edges[1]].sum(0)
        out[0, FIT] -= np.log10(scale, dtype=float).sum()
    return out.T


def first_expected_counts(counts: np.ndarray, vocabulary: Vocabulary, tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Expected counts as above, from a chain that learns from each portion of texts before it reads the next.

    The words' first leanings say little, so rounds that leave them as they are for a whole pass bring
    little too. Here they count as much as one portion, beside all portions read so far.
    """
    known = np.where(sums_only(len(counts)), vocabulary.tokens, counts["seen"]).astype(float)
    weight = min(1, PORTION / vocabulary.tokens)
    out, read, place = np.zeros((len(counts), STATES)), np.zeros(len(counts)), np.zeros(len(counts), np.int32)
    first = np.concatenate([[0], np.cumsum(sizes)])
    for a, b in slices(first, PORTION):
        here = tokens[first[a]:first[b]]
        times = np.where(sums_only(len(counts)), len(here), np.bincount(here, minlength=len(counts)))
        rows = np.flatnonzero(times)
        place[rows] = np.arange(len(rows))
        now = counts[rows]
        share = known[rows] / (weight * known[rows] + read[rows])
        now["states"] = np.rint((weight * now["states"] + STEPS * out[rows]) * share[:, None])
        expected = expected_counts(estimated(now, vocabulary), place[here], sizes[a:b])
        expected[USE] = expected[END] + expected[FIRST_WORD:].sum(0)
        out[rows] += expected
        read += times
    return out


def log_likelihood(chain: Chain, tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """log10 probability of each whole text."""
    logs = np.empty(len(tokens))
    for at, edges in side_by_side(sizes):
        logs[at] = np.log10(forward(chain, chain.emits.take(tokens[at], 0), edges)[1])
    return np.add.reduceat(logs, np.cumsum(sizes) - sizes)


def score_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", trained: str = "trained") -> DataFrame:
    """Learn from the rows whose ``trained`` is true and score all rows.

    Returns ``doc_id``, ``trained``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``
    and ``score``. The base is an add-one unigram model. ``score`` is the log10 probability
    under the chain, in which words never seen share the probability of words seen once.
    Words are what stands between ASCII white space, with A-Z in lower case; each text has
    one more token for its end, so null and empty texts have just that. Without training
    rows every word is unseen.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                       F.coalesce(F.col(trained), F.lit(False)).alias("trained"))
    blocks, parts = text_blocks(docs, "doc_id", "text", "trained", block_bytes=BLOCK_BYTES)

    def pack(rows: pa.Table) -> pa.Table:
        keys, sizes = symbols(rows["text"])
        keys, tokens = np.unique(np.concatenate([np.arange(FIRST_WORD, dtype=np.uint64), keys]), return_inverse=True)
        whole = lambda column: pa.array([column.to_pylist()], pa.list_(column.type))
        return pa.table({"block": rows["block"].slice(0, 1), "doc_id": whole(rows["doc_id"]), "trained": whole(rows["trained"]),
                         "sizes": pa.array([sizes], pa.list_(pa.int64())), "keys": [squeezed(planes(np.diff(keys, prepend=np.uint64(0))))],
                         "tokens": [squeezed(planes(tokens[FIRST_WORD:].astype(np.int32)))]})

    def unpack(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        trained, sizes = (rows[c].combine_chunks().flatten().to_numpy(zero_copy_only=False) for c in ("trained", "sizes"))
        return (np.cumsum(from_planes(unsqueezed(rows["keys"][0].as_py()), np.uint64), dtype=np.uint64),
                from_planes(unsqueezed(rows["tokens"][0].as_py()), np.int32), sizes, trained)

    def begin(rows: pa.Table) -> pa.Table:
        keys, tokens, sizes, trained = unpack(rows)
        seen = np.bincount(tokens[np.repeat(trained, sizes)], minlength=len(keys))
        counts = counted(seen, first_counts(keys, seen))
        # What words lean to follows from their keys, so only its sums are sent.
        counts["states"][END] = counts["states"][FIRST_WORD:] = 0
        return pa.Table.from_batches([send(rows["block"][0].as_py(), keys, counts, parts)])

    def total(keys, counts, starts):
        out = np.empty_like(counts)
        for name in COUNTS.names:
            out[name] = np.repeat(np.add.reduceat(counts[name], starts), run_lengths(starts, len(keys)), 0)
        return out

    def about(keys, counts, starts):
        seen = np.add.reduceat(counts["seen"], starts)
        once = (seen == 1) & (keys[starts] >= FIRST_WORD)
        return np.array([seen.sum(), (seen > 0).sum(), once.sum(), counts["states"][keys == FIT, 0].sum()], np.int64).tobytes()

    def summed(asked: DataFrame, spent: Callable[[], None]) -> tuple[DataFrame, Callable[[], None], list[int]]:
        """Sums of what the blocks send; ``spent`` deletes the sums they worked with."""
        sent, delete_sent = stored_for_now(asked, "sent-counts")
        spent()
        counts, delete = stored_for_now(answered(sent, COUNTS, total, about), "word-counts")
        delete_sent()
        facts = b"".join(r[0] for r in counts.where("summary IS NOT NULL").select("summary").collect())
        return counts.drop("summary"), delete, np.frombuffer(facts, np.int64).reshape(-1, 4).sum(0).tolist()

    packed = stored_for_now(blocks.groupBy("block").applyInArrow(pack, PACKED), "packed-texts")[0].groupBy("block")
    counts, delete, (n, distinct, once, _) = summed(packed.applyInArrow(begin, SENT), lambda: None)
    vocabulary = Vocabulary(n, distinct, (once + 1) / (n + distinct + 1))

    def learn(rows: pa.Table, answers: pa.Table) -> pa.Table:
        keys, tokens, sizes, trained = unpack(rows)
        tokens = tokens[np.repeat(trained, sizes)]
        counts = read_answers(answers, COUNTS)
        if counts["states"][END].any():
            expected = expected_counts(estimated(counts, vocabulary), tokens, sizes[trained])
        else:
            leaning = np.rint(first_counts(keys, counts["seen"]) * STEPS)
            counts["states"][END], counts["states"][FIRST_WORD:] = leaning[END], leaning[FIRST_WORD:]
            expected = first_expected_counts(counts, vocabulary, tokens, sizes[trained])
        return pa.Table.from_batches([send(rows["block"][0].as_py(), keys, counted(np.bincount(tokens, minlength=len(keys)), expected), parts)])

    def next_round() -> float:
        nonlocal counts, delete
        counts, delete, (*_, misfit) = summed(packed.cogroup(counts.groupBy("block")).applyInArrow(learn, SENT), delete)
        return misfit / STEPS / n

    if n:
        next_round()  # its chains differ from block to block, so its fit is no measure for the next
    before, gain = np.inf, np.inf
    while n and gain >= SETTLED:
        now = next_round()
        before, gain = now, before - now

    def score(rows: pa.Table, answers: pa.Table) -> pa.Table:
        _, tokens, sizes, _ = unpack(rows)
        counts = read_answers(answers, COUNTS)
        found, first = counts["seen"][tokens].astype(np.int64), np.cumsum(sizes) - sizes
        return pa.table({
            "doc_id": rows["doc_id"].combine_chunks().flatten(), "trained": rows["trained"].combine_chunks().flatten(),
            "n_tokens": sizes, "n_known": np.add.reduceat((found > 0).astype(np.int64), first),
            "train_tokens": np.full(len(sizes), n), "base_score": np.add.reduceat(np.log10((found + 1) / (n + distinct + 1)), first),
            "score": log_likelihood(estimated(counts, vocabulary), tokens, sizes)})

    return packed.cogroup(counts.groupBy("block")).applyInArrow(
        score, "doc_id bigint, trained boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score all documents with a model that learns from six sevenths of them."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text", (fold("doc_id", 7) != 2).alias("trained"))
    return score_texts(docs).select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known",
                                    "train_tokens", "base_score", "score")
