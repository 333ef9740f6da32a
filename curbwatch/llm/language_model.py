"""Perplexity scoring with a hierarchical Pitman-Yor bigram model (Teh, 2006).

Each context word has a Chinese restaurant process whose customers are the words that follow it. Each of its tables adds
a customer to the shared root restaurant, whose base distribution is uniform over the vocabulary plus one unknown word.
A Gibbs sweep resamples the context restaurants in parallel across the cells of the bigram grid, conditioned on the root
from the previous sweep. It then resamples the root per vocabulary shard and samples the context strength parameter.
A token's probability is its mean predictive probability over the sweeps after burn-in. Only a few totals per shard are
collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from math import ceil, sqrt
from typing import NamedTuple

import numpy as np
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, octet_length

from curbwatch.llm import seating
from curbwatch.llm.bigrams import (
    Bigrams,
    merge_counts,
    merge_counts_by_band,
    partition_bigrams_by_cell,
    tokenize,
)
from curbwatch.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    join_doc_attributes,
    select_keyed_texts,
    sanitized_text,
)
from curbwatch.llm.parcels import (
    Inbox,
    Message,
    process_messages,
    deliver,
    iter_inboxes,
    emit_messages,
    settle,
    unpack,
)
from curbwatch.llm.tasks import Batches, rebatch_text_blocks, map_partitions
from curbwatch.plans.lineage import materialize
from curbwatch.plans.lookup import Lookup

# Message tags, in the order a target receives them.
(
    _GROUP,
    _CONTEXTS,
    _WORDS,
    _REPEATED,
    _SINGLE,
    _BIGRAMS,
    _TALLY,
    _TOTALS,
    _TEXTS,
    _SCORES,
) = range(10)
_BLOCK_BYTES = 12 * 2**20
_MIN_GRID_SIDE = 2
_UNKNOWN_WORD = np.uint64(2**64 - 1)
_SENTINEL_KEY = np.iinfo(np.int64).max
_UNIGRAM_PSEUDO_COUNT = 0.5
_SUM_COLUMNS = ("n_tokens", "n_known", "unigram_score", "score")


@dataclass(frozen=True)
class PitmanYorConfig:
    """Prior hyperparameters and Gibbs sampler settings.

    Attributes:
        discount: Discount of the context restaurants, between 0 and 1. Their strength is sampled.
        root_discount: Discount of the root restaurant, between 0 and 1.
        root_strength: Strength (concentration) parameter of the root restaurant.
        burn_in: Sweeps before the first sample. The initial state, one table per word type, is Kneser-Ney smoothing.
        n_samples: Number of sweeps whose predictions are averaged.
        seed: Random seed. Sampling is deterministic regardless of input partitioning and task retries.
        cell_bytes: Approximate bytes of training text per grid cell.
    """

    discount: float = 0.8
    root_discount: float = 0.5
    root_strength: float = 1.0
    burn_in: int = 3
    n_samples: int = 3
    seed: int = 0
    cell_bytes: int = 20 * 2**20


class SweepStats(NamedTuple):
    """Statistics after a sweep: the root's customer and table counts, and the strength of the context restaurants."""

    root_customers: int
    root_tables: int
    strength: float


class VocabularyShard(NamedTuple):
    """A sorted shard of the vocabulary, ending in a zero-count sentinel entry for unknown words.

    ``counts`` holds each word's frequency, which is also the customer count of its context restaurant. ``n_followers``
    and ``n_contexts`` count the distinct words after and before it. The other fields have one row per retained sweep:
    the ``tables`` in the word's context restaurant, and its customer and table counts in the root.
    """

    words: np.ndarray
    counts: np.ndarray
    n_followers: np.ndarray
    n_contexts: np.ndarray
    tables: np.ndarray
    root_customers: np.ndarray
    root_tables: np.ndarray

    @classmethod
    def unseated(cls, words: np.ndarray, *count_columns: np.ndarray) -> VocabularyShard:
        counts, n_followers, n_contexts = (
            np.append(column, 0) for column in count_columns
        )
        initial_state = (
            n_followers[None],
            n_contexts[None],
            np.minimum(n_contexts, 1)[None],
        )
        return cls(
            np.append(words, _UNKNOWN_WORD),
            counts,
            n_followers,
            n_contexts,
            *initial_state,
        )

    def find(self, words: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self.words, words)
        return np.where(self.words[indices] == words, indices, len(self.words) - 1)


@dataclass(frozen=True)
class ChainState:
    """Sampler state sent to every task. Sweeps use negative indices, as in ``VocabularyShard``."""

    prior: PitmanYorConfig
    side: int
    n_tokens: int = 0
    n_words: int = 0
    sweeps: tuple[SweepStats, ...] = ()

    def random(self, after: int, *stream_key: int) -> np.random.Generator:
        """Return the RNG for ``stream_key`` in the sweep following ``after``, seeded identically in every task."""
        return np.random.default_rng(
            [self.prior.seed, len(self.sweeps) + after + 1, *stream_key]
        )

    def root_probabilities(self, shard: VocabularyShard, sweep: int) -> np.ndarray:
        discount = self.prior.root_discount
        strength = self.prior.root_strength
        totals = self.sweeps[sweep]
        base_mass = (strength + discount * totals.root_tables) / (self.n_words + 1)
        discounted_counts = (
            shard.root_customers[sweep] - discount * shard.root_tables[sweep]
        )
        return (discounted_counts + base_mass) / (strength + totals.root_customers)

    def after_sweep(self, shards: DataFrame) -> ChainState:
        rows = (
            shards.filter(col("tag") == _TOTALS).select("target", "payload").collect()
        )
        totals = np.zeros(4, np.int64)
        log_likelihood = np.zeros(len(seating.STRENGTH_GRID))
        for shard_totals, shard_log_likelihood in (
            unpack(payload) for _, payload in sorted(rows)
        ):
            totals = totals + shard_totals
            log_likelihood = log_likelihood + shard_log_likelihood
        n_tokens, n_words, *root_totals = totals.tolist()
        sweep = SweepStats(
            *root_totals,
            seating.sample_strength(log_likelihood, self.random(-1, _TOTALS)),
        )
        return replace(
            self, n_tokens=n_tokens, n_words=n_words, sweeps=(*self.sweeps, sweep)
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: bigram counts per cell and sampler state per vocabulary shard, as materialized messages."""

    chain: ChainState
    cells: DataFrame
    groups: DataFrame


def fit_language_model(
    docs: DataFrame, config: PitmanYorConfig = PitmanYorConfig()
) -> LanguageModel:
    """Fit the model on the full text of every row, including duplicates. A null or empty text is just an end token.

    If the input has no rows, the vocabulary contains only the unknown word and every token has probability 1.
    """
    texts = docs.select(sanitized_text().alias("text"))
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    chain = ChainState(
        config, max(ceil(sqrt(n_bytes / config.cell_bytes)), _MIN_GRID_SIDE)
    )
    cell_counts = settle(
        process_messages(
            emit_messages(texts, partial(_count_text_bigrams, chain)),
            partial(_merge_cell_counts, chain),
        ),
        "bigrams",
    )
    repeated = materialize(_filter_by_tags(cell_counts, _REPEATED))
    shards = settle(
        process_messages(
            _filter_by_tags(cell_counts, _TALLY), partial(_init_vocabulary_shard, chain)
        ),
        "words",
    )
    chain = chain.after_sweep(shards)
    for _ in range(config.burn_in + config.n_samples):
        table_counts = process_messages(
            repeated.unionByName(_replicate_shards_to_cells(shards, chain.side)),
            partial(_resample_cell, chain),
        )
        shards = settle(
            process_messages(
                table_counts.unionByName(_filter_by_tags(shards, _GROUP)),
                partial(_resample_root, chain),
            ),
            "words",
        )
        chain = chain.after_sweep(shards)
    return LanguageModel(
        chain, _filter_by_tags(cell_counts, _REPEATED, _SINGLE), shards
    )


def score_documents(
    docs: DataFrame, model: LanguageModel, n_passes: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, ``n_known`` tokens, ``unigram_score``, ``score`` and ``perplexity``.

    Scores are log10 probabilities of the words and the end token: ``score`` under the model, and ``unigram_score``
    under a unigram baseline with add-0.5 smoothing. A null or empty text is just an end token. Rows are scored
    independently, so null and duplicate ids pass through.

    Shuffling all bigrams at once takes about three times the size of the compressed corpus. Cells are therefore
    processed in ``n_passes`` passes, each of which rereads the texts and releases its shuffle data before the next.
    """
    texts = select_keyed_texts(docs)
    cells_by_pass = (
        range(pass_index, model.chain.side**2, n_passes)
        for pass_index in range(n_passes)
    )
    partial_scores = [
        settle(_score_in_cells(texts.drop("doc_id"), model, cells), "scores")
        for cells in cells_by_pass
    ]
    totals = (
        reduce(DataFrame.union, partial_scores)
        .groupBy(*DOC_KEY)
        .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
    )
    scores = join_doc_attributes(texts.drop("text"), totals).select(
        "doc_id", *_SUM_COLUMNS
    )
    return scores.withColumn("perplexity", expr("pow(10, -score / n_tokens)"))


def _score_in_cells(texts: DataFrame, model: LanguageModel, cells: range) -> DataFrame:
    """Sum each document's token counts and scores within ``cells``. Skewed cells are salted across several tasks."""
    chain = model.chain
    model_messages = model.cells.unionByName(
        _replicate_shards_to_cells(model.groups, chain.side)
    ).filter(f"target % {cells.step} = {cells.start}")
    tokens_per_replica = 2 * chain.n_tokens // chain.side**2 + 1
    replica_counts = model.cells.groupBy("target").agg(
        expr(f"int(ceil(sum(weight) / {tokens_per_replica})) AS n_copies")
    )
    salt_sql = f"explode(if(tag = {_BIGRAMS}, array(pmod(hash(payload), n_copies)), sequence(0, n_copies - 1)))"
    salted_messages = (
        Lookup.of(replica_counts.filter("n_copies > 1"))
        .join_to(
            emit_messages(
                texts, partial(_emit_score_requests, chain, cells)
            ).unionByName(model_messages),
            "target",
            how="left",
        )
        .fillna(1, "n_copies")
        .withColumn("copy", expr(salt_sql))
    )
    responses = deliver(
        process_messages(salted_messages, partial(_score_cell, chain), "copy")
    )
    schema = f"{DOC_KEY_SCHEMA}, n_tokens long, n_known long, unigram_score double, score double"
    return map_partitions(responses, _sum_scores, schema).dropDuplicates(DOC_KEY)


class _CellState:
    """Task-local state for one cell: its two vocabulary shards, and its repeated bigrams as indices into them."""

    def __init__(
        self, chain: ChainState, number: int, payloads: dict[int, list[np.ndarray]]
    ) -> None:
        empty_words = np.empty(0, np.uint64)
        empty_counts = np.empty(0, np.int64)
        empty_history = np.zeros((3, len(chain.sweeps), 1), np.int64)
        empty_shard = (np.array([_UNKNOWN_WORD]), *empty_history[:, 0], *empty_history)
        self.chain, self.number = chain, number
        self.contexts, self.words = (
            VocabularyShard(*payloads.get(tag, empty_shard))
            for tag in (_CONTEXTS, _WORDS)
        )
        self.repeated = self.locate(
            *payloads.get(_REPEATED, (empty_words, empty_words, empty_counts))
        )

    def locate(
        self, contexts: np.ndarray, words: np.ndarray, counts: np.ndarray
    ) -> Bigrams:
        return Bigrams(self.contexts.find(contexts), self.words.find(words), counts)

    def keys(self, indexed_bigrams: Bigrams) -> np.ndarray:
        """Encode each bigram as an integer key that preserves sort order."""
        return indexed_bigrams.contexts * len(self.words.words) + indexed_bigrams.words

    def draw_tables(self, after: int) -> np.ndarray:
        """Sample table counts for repeated bigrams in the sweep following ``after``. Scoring replays the same draw."""
        chain, (contexts, words, counts) = self.chain, self.repeated
        discount = chain.prior.discount
        row_rng = chain.random(after, _CONTEXTS, self.number // chain.side)
        aux_weights = seating.sample_auxiliary_weights(
            self.contexts.tables[after], discount, chain.sweeps[after].strength, row_rng
        )
        weights = (
            aux_weights[contexts] * chain.root_probabilities(self.words, after)[words]
        )
        return seating.draw_tables(
            counts, weights, discount, chain.random(after, _REPEATED, self.number)
        )


class _CellPredictor:
    """Predictive probabilities for one cell, averaged over the Gibbs samples.

    Most bigrams are singletons. Singletons in one context share the same discounted mass, so only their keys are kept.
    """

    def __init__(self, cell: _CellState, singleton_keys: list[np.ndarray]) -> None:
        chain = cell.chain
        discount = cell.chain.prior.discount
        repeated = cell.repeated
        self.cell, self.backoffs = cell, []
        self.repeated_keys = np.append(cell.keys(repeated), _SENTINEL_KEY)
        self.single_keys = np.concatenate([*singleton_keys, [_SENTINEL_KEY]])
        self.single_keys.sort()
        self.joining = np.zeros(len(self.repeated_keys))
        self.joining_single = np.zeros(len(cell.contexts.words))
        for sweep in range(-chain.prior.n_samples, 0):
            strength = chain.sweeps[sweep].strength
            denominator = (strength + cell.contexts.counts) * chain.prior.n_samples
            tables = cell.draw_tables(after=sweep - 1)
            self.joining[:-1] += (repeated.counts - discount * tables) / denominator[
                repeated.contexts
            ]
            self.joining_single += (1 - discount) / denominator
            backoff_weights = (
                strength + discount * cell.contexts.tables[sweep]
            ) / denominator
            self.backoffs.append(
                (backoff_weights, chain.root_probabilities(cell.words, sweep))
            )
        smoothed_total = chain.n_tokens + _UNIGRAM_PSEUDO_COUNT * (chain.n_words + 1)
        self.unigram_scores = np.log10(
            (cell.words.counts + _UNIGRAM_PSEUDO_COUNT) / smoothed_total
        )

    def scores(self, queries: Bigrams) -> list[np.ndarray]:
        """Return whether each bigram's word is in the vocabulary, and its unigram and model log10 probabilities."""
        indices = np.searchsorted(self.repeated_keys, keys := self.cell.keys(queries))
        is_singleton = self.single_keys[np.searchsorted(self.single_keys, keys)] == keys
        singleton_probs = is_singleton * self.joining_single[queries.contexts]
        probabilities = np.where(
            self.repeated_keys[indices] == keys, self.joining[indices], singleton_probs
        )
        for backoff_weights, root_probs in self.backoffs:
            probabilities += (
                backoff_weights[queries.contexts] * root_probs[queries.words]
            )
        return [
            self.cell.words.counts[queries.words] > 0,
            self.unigram_scores[queries.words],
            np.log10(probabilities),
        ]


def _filter_by_tags(messages: DataFrame, *tags: int) -> DataFrame:
    return messages.filter(col("tag").isin(*tags))


def _replicate_shards_to_cells(shards: DataFrame, grid_side: int) -> DataFrame:
    """Replicate each vocabulary shard to the cells in its grid row (as contexts) and its grid column (as words)."""
    routing_sql = f"stack(2, target * {grid_side} + other, {_CONTEXTS}, other * {grid_side} + target, {_WORDS}) AS (target, tag)"
    replicas = _filter_by_tags(shards, _GROUP).withColumn(
        "other", expr(f"explode(sequence(0, {grid_side - 1}))")
    )
    return replicas.selectExpr(routing_sql, "payload", "weight")


def _count_text_bigrams(chain: ChainState, batches: Batches) -> Iterator[Message]:
    for block in rebatch_text_blocks(batches, _BLOCK_BYTES):
        for cell, bigrams, _ in partition_bigrams_by_cell(
            *tokenize(block["text"]), chain.side
        ):
            yield Message(cell, _BIGRAMS, bigrams)


def _merge_cell_counts(chain: ChainState, cell: int, inbox: Inbox) -> Iterator[Message]:
    """Merge a cell's bigram counts. Singletons always have one table, so they are split off and never resampled."""
    repeated_parts, by_context, by_word = [], [], []
    for band in merge_counts_by_band((arrays for _, arrays in inbox), chain.side):
        is_singleton = band.counts == 1
        yield Message(
            cell,
            _SINGLE,
            [column[is_singleton] for column in band],
            int(is_singleton.sum()),
        )
        repeated_parts.append([column[~is_singleton] for column in band])
        ones = np.ones_like(band.counts)
        zeros = np.zeros_like(band.counts)
        by_context.append(merge_counts([[band.contexts, zeros, ones, zeros]], n_keys=1))
        by_word = [
            merge_counts([*by_word, [band.words, band.counts, zeros, ones]], n_keys=1)
        ]
    repeated = Bigrams(*map(np.concatenate, zip(*repeated_parts, strict=True)))
    yield Message(cell, _REPEATED, repeated, int(repeated.counts.sum()))
    yield Message(cell // chain.side, _TALLY, merge_counts(by_context, n_keys=1))
    yield Message(cell % chain.side, _TALLY, by_word[0])


def _init_vocabulary_shard(
    chain: ChainState, number: int, inbox: Inbox
) -> Iterator[Message]:
    return _emit_shard_state(
        chain,
        number,
        VocabularyShard.unseated(
            *merge_counts((arrays for _, arrays in inbox), n_keys=1)
        ),
    )


def _resample_cell(chain: ChainState, number: int, inbox: Inbox) -> Iterator[Message]:
    """Resample a cell and send both vocabulary shards the table counts in excess of one per bigram."""
    cell = _CellState(chain, number, dict(inbox))
    if len(extra_tables := cell.draw_tables(after=-1) - 1):
        by_context = np.bincount(
            cell.repeated.contexts, extra_tables, len(cell.contexts.words)
        ).astype(np.int64)
        by_word = np.bincount(
            cell.repeated.words, extra_tables, len(cell.words.words)
        ).astype(np.int64)
        yield Message(
            number // chain.side, _TALLY, (by_context, np.zeros_like(by_context))
        )
        yield Message(number % chain.side, _TALLY, (np.zeros_like(by_word), by_word))


def _resample_root(chain: ChainState, number: int, inbox: Inbox) -> Iterator[Message]:
    shard = VocabularyShard(*next(inbox)[1])
    config = chain.prior
    tables = shard.n_followers
    customers = shard.n_contexts
    for _, (by_context, by_word) in inbox:
        tables = tables + by_context
        customers = customers + by_word
    n_tables = chain.sweeps[-1].root_tables
    aux_weight = seating.sample_auxiliary_weights(
        n_tables, config.root_discount, config.root_strength, chain.random(-1, _WORDS)
    )
    weights = np.full(len(customers), aux_weight / (chain.n_words + 1))
    root_tables = seating.draw_tables(
        customers, weights, config.root_discount, chain.random(-1, _GROUP, number)
    )

    is_sample = len(chain.sweeps) > config.burn_in
    latest = {"tables": tables, "root_customers": customers, "root_tables": root_tables}
    history = {
        name: np.vstack([getattr(shard, name), row] if is_sample else [row])
        for name, row in latest.items()
    }
    return _emit_shard_state(chain, number, shard._replace(**history))


def _emit_shard_state(
    chain: ChainState, number: int, shard: VocabularyShard
) -> Iterator[Message]:
    totals = [
        shard.counts.sum(),
        len(shard.words) - 1,
        shard.root_customers[-1].sum(),
        shard.root_tables[-1].sum(),
    ]
    log_likelihood = seating.strength_log_likelihood(
        shard.counts, shard.tables[-1], chain.prior.discount
    )
    yield Message(number, _GROUP, shard)
    yield Message(number, _TOTALS, (np.array(totals), log_likelihood))


def _emit_score_requests(
    chain: ChainState, cells: range, batches: Batches
) -> Iterator[Message]:
    """Emit scoring requests for each text block.

    A block's responses and document keys go to one reply address, which is negative to avoid colliding with cell ids.
    """
    for block_index, block in enumerate(rebatch_text_blocks(batches, _BLOCK_BYTES)):
        keys = np.array([block[name].to_numpy() for name in DOC_KEY])
        reply_address = ~(
            xxhash.xxh3_64_intdigest(
                keys.tobytes(), TaskContext.get().partitionId() << 32 | block_index
            )
            >> 1
        )
        n_requested = 0
        for cell, bigrams, doc_indices in partition_bigrams_by_cell(
            *tokenize(block["text"]), chain.side
        ):
            if cell in cells:
                n_requested += len(doc_indices)
                yield Message(
                    cell, _BIGRAMS, (*bigrams, doc_indices, np.array(reply_address))
                )
        yield Message(reply_address, _TEXTS, (keys, np.array(n_requested)))


def _score_cell(chain: ChainState, target: int, inbox: Inbox) -> Iterator[Message]:
    payloads, singleton_keys, cell, predictor = {}, [], None, None
    for tag, arrays in inbox:
        if tag == _TEXTS:
            yield Message(target, tag, arrays)
        elif tag < _SINGLE:
            payloads[tag] = arrays
        elif tag == _SINGLE:
            cell = cell or _CellState(chain, target, payloads)
            singleton_keys.append(cell.keys(cell.locate(*arrays)))
        else:
            predictor = predictor or _CellPredictor(
                cell or _CellState(chain, target, payloads), singleton_keys
            )
            payloads, singleton_keys = {}, []
            *bigrams, doc_indices, reply_address = arrays
            queries, n_tokens = predictor.cell.locate(*bigrams), np.bincount(
                doc_indices
            )
            scored_indices = np.flatnonzero(n_tokens)
            sums = [
                np.bincount(doc_indices, np.repeat(values, queries.counts))
                for values in predictor.scores(queries)
            ]
            yield Message(
                int(reply_address),
                _SCORES,
                (scored_indices, np.array([n_tokens, *sums])[:, scored_indices].copy()),
            )


def _sum_scores(batches: Batches) -> Iterator[list]:
    for _, inbox in iter_inboxes(batches):
        _, (keys, n_requested) = next(inbox)
        totals = np.zeros((len(_SUM_COLUMNS), keys.shape[1]))
        for _, (scored_indices, sums) in inbox:
            totals[:, scored_indices] += sums
        if totals[0].sum() != n_requested:
            raise RuntimeError(
                "a retried task got its documents in another order; write them to a table first"
            )
        yield [*keys, *totals[:2].astype(np.int64), *totals[2:]]
