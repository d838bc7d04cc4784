"""Scores texts with a hierarchical Pitman-Yor bigram model trained on a whole corpus.

A text's tokens are its ASCII-lowercased words plus an end token, which is also the context of the
first word. In Chinese restaurant process terms, every word is both a restaurant (a context) and a
dish (a predicted word). Words are identified by 64-bit hashes, and every bigram is counted exactly.
Counts are never collected or broadcast. Only a bounded-size codebook is, so that the most frequent
words can be shuffled as small integer codes instead of hashes.

Words are hash-partitioned into groups, and bigrams into a square grid of shards: the row is the
context's group and the column is the dish's. Each shard therefore joins to the totals of just two
groups, and even the most frequent context is spread over a whole row. For scoring, each text's
bigrams are shuffled to their shards.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acervo.functions.columns import lookup_number
from acervo.llm.arrays import GOLDEN_RATIO, find, sizes_to_offsets, sizes_to_row_indices
from acervo.llm.codebook import Codebook
from acervo.llm.corpus import (
    Batches,
    map_text_batches,
    stage_with_shuffle_cleanup,
    select_text_columns,
)
from acervo.llm.seating import (
    GibbsChain,
    SweepParameters,
    SeatingState,
    sample_table_counts,
    histogram,
)
from acervo.llm.shards import (
    BLOCKS_SCHEMA,
    Block,
    ShardRouter,
    iter_record_batches,
    map_shards,
    pack,
    pack_pairs,
    hash_partition_keys,
    sum_by_key,
    unpack,
    unpack_pairs,
)
from acervo.llm.words import tokenize_lowercase
from acervo.storage.scratch import StagedTable

# A bigram's key within its shard packs the indices of its two words within their groups.
_INDEX_BITS = 32
_END_TOKEN = GOLDEN_RATIO.view(np.int64)
_NULL_ID = -(1 << 63)
# Scores are summed as fixed-point integers, so the result does not depend on summation order.
_SCORE_SCALE = 1 << 32
_SLICE_BYTES = 2 << 20
_KEYS_PER_BLOCK = 1 << 17
_SCORE_BATCH_SIZE = 1 << 13
_COUNTS_SCHEMA = "shard long, single binary, repeated binary, load long"
_GROUPS_SCHEMA = "shard long, block binary, sizes binary, sums array<long>"
_WORD_TOTALS_SCHEMA = "shard long, contexts binary, dishes binary"
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class ModelSettings:
    """Sampler and partitioning settings. Concentration parameters are sampled, not configured."""

    discount: float = 0.5
    burn_in: int = 5
    samples: int = 3
    seed: int = 0
    words_per_group: int = 1 << 21
    text_bytes_per_shard: int = 16 << 20
    min_shards: int = 64
    fan_out: int = ShardRouter.fan_out
    coded_words: int = 1 << 18

    def shards_for(self, texts: DataFrame) -> int:
        n_bytes = texts.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
        return max(self.min_shards, n_bytes // self.text_bytes_per_shard)


@dataclass(frozen=True)
class ModelTotals:
    """Global model statistics that every task needs: a few numbers per sample."""

    settings: ModelSettings
    n_tokens: int
    n_distinct: int
    seatings: list[SeatingState]


@dataclass(frozen=True)
class LanguageModel:
    """DataFrames of packed records, which grow with the corpus and stay distributed, plus `totals`.

    Each record holds a key, a count and per-sample statistics. In `words`, these are table counts
    for `contexts`, and parent-restaurant customer and table counts for `dishes`. For `repeated`
    bigrams they are table counts. A `single` bigram always has one table, so none are stored.
    """

    words: DataFrame
    single: DataFrame
    repeated: DataFrame
    n_groups: int
    copies: np.ndarray
    totals: ModelTotals
    codebook: Broadcast


def extract_token_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's key and the index of its text."""
    words = tokenize_lowercase(texts)
    tokens = np.insert(words.hashes.view(np.int64), words.offsets[1:], _END_TOKEN)
    return tokens, sizes_to_row_indices(words.counts + 1)


def get_bigram_indices(bigrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each bigram's context and dish within their groups."""
    return bigrams >> _INDEX_BITS, bigrams & ((1 << _INDEX_BITS) - 1)


def fit_language_model(
    documents: DataFrame, settings: ModelSettings = ModelSettings()
) -> LanguageModel:
    """Count all words and bigrams, then Gibbs-sample seating arrangements from those counts.

    A null or empty text contributes one end token, and duplicate rows are counted again. A bigram
    seen once always has one table, so sweeps read only the repeated bigrams. With no documents, the
    vocabulary holds only the unknown word and every text gets probability 1.
    """
    texts = select_text_columns(documents).select("text")
    vocabulary, n_groups = _count_words(texts, settings)
    count_histogram, (n_words, n_tokens) = _summary(vocabulary.rows, n_groups)
    codebook = _broadcast_codebook(
        vocabulary.rows, count_histogram, settings.coded_words
    )
    bigram_counts = _count_bigrams(texts, vocabulary.rows, n_groups, codebook, settings)
    staged_counts = stage_with_shuffle_cleanup(bigram_counts, "bigrams").rows
    single = staged_counts.selectExpr("shard", "single AS block")
    repeated = staged_counts.selectExpr("shard", "repeated AS block")
    fixed_tables = stage_with_shuffle_cleanup(
        _cogroup_shards(
            [_count_tables_by_word(single, n_groups)], _sum_blocks, BLOCKS_SCHEMA
        ),
        "fixed-tables",
    )
    sampler = GibbsChain(count_histogram, n_words, settings.discount, settings.seed)

    def advance_chain(bigram_tables: DataFrame) -> tuple[StagedTable, SweepParameters]:
        table_counts = _count_tables_by_word(bigram_tables, n_groups).union(
            fixed_tables.rows
        )
        tables = _resample_parent_tables(
            table_counts, settings.discount, *sampler.parent_conditions()
        )
        table_histogram, sums = _summary(tables.rows, n_groups)
        return tables, sampler.advance(table_histogram, *sums)

    tables, params = advance_chain(repeated)
    for _ in range(settings.burn_in):
        previous_tables = tables
        tables, params = advance_chain(
            _run_gibbs_sweep(repeated, 0, tables.rows, params, n_groups)
        )
        previous_tables.release()
    previous_tables = tables
    samples = []
    seatings = []
    staged = None
    for n_samples in range(settings.samples):
        resampled = _run_gibbs_sweep(repeated, n_samples, tables.rows, params, n_groups)
        previous_staged = staged
        staged = stage_with_shuffle_cleanup(resampled, "seated-bigrams")
        if previous_staged:
            previous_staged.release()
        repeated = staged.rows
        tables, params = advance_chain(repeated)
        samples.append(tables)
        seatings.append(params.seating)

    parts = [part.rows for part in (*samples, vocabulary)]
    words = stage_with_shuffle_cleanup(
        _cogroup_shards(parts, _compute_word_totals, _WORD_TOTALS_SCHEMA), "word-totals"
    ).rows
    for part in (vocabulary, fixed_tables, previous_tables, *samples):
        part.release()
    totals = ModelTotals(settings, int(n_tokens.sum()), int(n_words.sum()), seatings)
    salt_factors = _compute_salt_factors(staged_counts, n_groups**2)
    return LanguageModel(
        words, single, repeated, n_groups, salt_factors, totals, codebook
    )


def score_texts(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id, n_tokens, n_known, base_score, score, perplexity` for each document ID.

    `score` is the log10 probability of the whole text, with each token's probability averaged over
    the sampled seatings. `base_score` is the same under an add-one unigram baseline. Both give
    every out-of-vocabulary word the unknown word's probability. A null or empty text is just the
    end token. Rows with the same ID, including null, are scored separately and summed.
    """
    texts = select_text_columns(documents)
    totals = model.totals
    settings = model.totals.settings
    salt_factors = model.copies
    n_groups = model.n_groups
    codebook = model.codebook
    salt_offsets = sizes_to_offsets(salt_factors)
    n_output_shards = settings.shards_for(texts)

    def get_salted_shard(records: np.ndarray) -> np.ndarray:
        shard = _get_bigram_shard(n_groups, codebook, records)
        return salt_offsets[shard] + hash_partition_keys(
            records[2], salt_factors[shard]
        )

    query_router = ShardRouter(
        int(salt_offsets[-1]),
        get_salted_shard,
        settings.fan_out,
        pack_pairs,
        unpack_pairs,
    )
    score_router = _route_by_key(n_output_shards, settings)

    def build_queries(batch: pa.RecordBatch) -> dict:
        records = _extract_bigrams(
            *extract_token_keys(batch["text"]), len(batch), codebook.value
        )
        records[2] = np.asarray(batch["doc_id"].fill_null(_NULL_ID))[records[2]]
        return query_router.send(records)

    def score_shard(
        _: int, queries: Iterator[Block], *model_blocks: list[Block]
    ) -> Iterator[dict]:
        shard = _BigramShard(*model_blocks, totals)
        for records in iter_record_batches(
            queries, partial(shard.read, codebook.value)
        ):
            yield score_router.send(shard.score(*records))

    def sum_scores(_: int, rows: Iterator[tuple]) -> Iterator[dict]:
        ids, n_tokens, n_known, base_score, score = sum_by_key(
            iter_record_batches(block for (block,) in rows)
        )
        yield {
            "doc_id": pa.array(ids, mask=ids == _NULL_ID),
            "n_tokens": n_tokens,
            "n_known": n_known,
            "base_score": base_score / _SCORE_SCALE,
            "score": score / _SCORE_SCALE,
        }

    start, stop = (
        lookup_number(salt_offsets.tolist(), F.col("shard").cast("int") + n)
        for n in (0, 1)
    )
    model_dfs = [
        part.select(F.explode(F.sequence(start, stop - 1)).alias("shard"), "block")
        for part in (
            *_replicate_to_shards(model.words, n_groups),
            model.single,
            model.repeated,
        )
    ]
    queries = query_router.deliver(
        map_text_batches(texts, build_queries, BLOCKS_SCHEMA, _SLICE_BYTES)
    )
    partial_scores = score_router.deliver(
        _cogroup_shards([*model_dfs, queries], score_shard, BLOCKS_SCHEMA)
    )
    scores = map_shards(partial_scores, sum_scores, _SCORES_SCHEMA)
    return scores.withColumn(
        "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
    )


class _KeyLookup:
    """Maps each key in `blocks` to `width` values. A missing key has index -1 and reads as zeros."""

    def __init__(self, blocks: list[Block], width: int):
        parts = sorted(map(unpack, blocks), key=lambda records: records[0, :1].tolist())
        self._keys = np.hstack(
            [*(records[0] for records in parts), np.zeros(0, np.int64)]
        )
        self._rows = np.zeros((len(self._keys) + 1, width), np.int64)
        if parts:
            np.concatenate([records[1:].T for records in parts], out=self._rows[:-1])

    def places(self, keys: np.ndarray) -> np.ndarray:
        return find(self._keys, keys)

    def at(self, indices: np.ndarray) -> np.ndarray:
        return self._rows.take(indices, axis=0).T


class _BigramShard:
    """One shard's bigrams, with the totals of their contexts and dishes."""

    def __init__(
        self,
        contexts: list[Block],
        dishes: list[Block],
        single: list[Block],
        repeated: list[Block],
        totals: ModelTotals,
    ):
        self._totals, n = totals, len(totals.seatings)
        self._dishes = _KeyLookup(dishes, 1 + 2 * n)
        self._contexts = _KeyLookup(contexts, 1 + n)
        self._single = _KeyLookup(single, 1)
        self._repeated = _KeyLookup(repeated, 1 + n)

    def read(self, codebook: Codebook, query: Block) -> np.ndarray:
        return _read_bigrams(codebook, self._contexts, self._dishes, query)

    def score(
        self,
        context: np.ndarray,
        dish: np.ndarray,
        doc_ids: np.ndarray,
        counts: np.ndarray,
    ) -> np.ndarray:
        """Return one `doc_id, n_tokens, n_known, base_score, score` record per ID, sorted by ID.

        `counts` holds each bigram's frequency in its document. Each distinct bigram is looked up
        and predicted only once.
        """
        pairs, pair_idx = np.unique(
            _make_bigram_key(context + 1, dish + 1), return_inverse=True
        )
        batches = _split_into_blocks(
            np.stack(get_bigram_indices(pairs)) - 1, _SCORE_BATCH_SIZE
        )
        is_known, *log_probs = np.hstack([self._predict(*batch) for batch in batches])
        scaled = (
            np.rint(log_prob.take(pair_idx) * counts * _SCORE_SCALE).astype(np.int64)
            for log_prob in log_probs
        )
        docs = pa.array(doc_ids).dictionary_encode()
        sums = np.zeros((4, len(docs.dictionary)), np.int64)
        doc_idx = np.asarray(docs.indices, int)
        for total, terms in zip(
            sums, chain([counts, counts * (is_known > 0).take(pair_idx)], scaled)
        ):
            np.add.at(total, doc_idx, terms)
        return sum_by_key([np.vstack([docs.dictionary, sums])])

    def _predict(self, context: np.ndarray, dish: np.ndarray) -> np.ndarray:
        """Return each dish's in-vocabulary flag and its unigram and bigram log10 probabilities."""
        totals = self._totals
        keys = _make_bigram_key(context, dish)
        bigram = sum(
            lookup.at(lookup.places(keys)) for lookup in (self._single, self._repeated)
        )
        context, dish = self._contexts.at(context), self._dishes.at(dish)
        predictions = (
            seating.predict(
                bigram[[0, s]], context[[0, s]], dish[2 * s - 1 : 2 * s + 1]
            )
            for s, seating in enumerate(totals.seatings, 1)
        )
        score = np.log10(sum(predictions) / len(totals.seatings))
        base_score = np.log10((dish[0] + 1) / (totals.n_tokens + totals.n_distinct + 1))
        return np.stack([dish[0] > 0, base_score, score])


def _count_words(texts: DataFrame, settings: ModelSettings) -> tuple[StagedTable, int]:
    """Return each group's sorted `key, count` records and the number of groups.

    The number of groups grows with the vocabulary.
    """
    n_shards = settings.shards_for(texts)
    count_router = _route_by_key(n_shards, settings)

    def count_batch(batch: pa.RecordBatch) -> dict:
        return count_router.send(histogram(extract_token_keys(batch["text"])[0]))

    def merge_counts(shard: int, blocks: Iterator[Block]) -> Iterator[dict]:
        words = sum_by_key(iter_record_batches(blocks))
        yield _build_group_row(shard, words, words.shape[1], words[1].sum())

    blocks = count_router.deliver(
        map_text_batches(texts, count_batch, BLOCKS_SCHEMA, _SLICE_BYTES)
    )
    word_counts = stage_with_shuffle_cleanup(
        _cogroup_shards([blocks], merge_counts, _GROUPS_SCHEMA),
        "words",
        n=F.sum(F.col("sums")[0]),
    )
    n_full_groups = (word_counts.metrics["n"] or 0) / settings.words_per_group
    n_groups = math.ceil(max(math.sqrt(n_shards), n_full_groups))
    group_router = _route_by_key(n_groups, settings)
    blocks = group_router.deliver(
        _map_blocks(word_counts.rows, lambda _, words: group_router.send(words))
    )
    vocabulary = stage_with_shuffle_cleanup(
        _cogroup_shards([blocks], merge_counts, _GROUPS_SCHEMA), "vocabulary"
    )
    word_counts.release()
    return vocabulary, n_groups


def _broadcast_codebook(
    vocabulary: DataFrame, count_histogram: np.ndarray, max_words: int
) -> Broadcast:
    """Broadcast a `Codebook` of up to `max_words` words above a histogram-based count cutoff."""
    counts, n_words = count_histogram[:, ::-1]
    cutoff = counts[np.cumsum(n_words) > max_words].max(initial=0)

    def select_frequent_keys(_: int, words: np.ndarray) -> dict:
        return {"key": words[0, words[1] > cutoff]}

    keys = (
        _map_blocks(vocabulary, select_frequent_keys, "key long")
        .toArrow()["key"]
        .to_numpy()
    )
    return vocabulary.sparkSession.sparkContext.broadcast(Codebook(keys))


def _count_bigrams(
    texts: DataFrame,
    vocabulary: DataFrame,
    n_groups: int,
    codebook: Broadcast,
    settings: ModelSettings,
) -> DataFrame:
    """Return blocks of `single` and `repeated` bigrams, with their total count as `load`.

    Every bigram starts with one table.
    """
    partitioner = partial(_get_bigram_shard, n_groups, codebook)
    router = ShardRouter(
        n_groups**2, partitioner, settings.fan_out, pack_pairs, unpack_pairs
    )

    def count_batch(batch: pa.RecordBatch) -> dict:
        return router.send(
            _extract_bigrams(
                extract_token_keys(batch["text"])[0], 0, 1, codebook.value
            )[[0, 1, 3]]
        )

    def merge_counts(
        shard: int, blocks: Iterator[Block], *groups: list[Block]
    ) -> Iterator[dict]:
        lookups = [_KeyLookup(group, 1) for group in groups]
        batches = iter_record_batches(
            blocks, partial(_read_bigrams, codebook.value, *lookups)
        )
        counts = sum_by_key(
            np.stack([_make_bigram_key(context, dish), n])
            for context, dish, n in batches
        )
        for part in _split_into_blocks(counts):
            repeated = part[:, part[1] > 1]
            yield {
                "shard": [shard],
                "single": [pack(part[:, part[1] == 1])],
                "repeated": [pack(np.vstack([repeated, np.ones_like(repeated[1])]))],
                "load": [part[1].sum()],
            }

    words = vocabulary.selectExpr("shard", "block AS contexts", "block AS dishes")
    blocks = router.deliver(
        map_text_batches(texts, count_batch, BLOCKS_SCHEMA, _SLICE_BYTES)
    )
    return _cogroup_shards(
        [*_replicate_to_shards(words, n_groups), blocks], merge_counts, _COUNTS_SCHEMA
    )


def _run_gibbs_sweep(
    repeated: DataFrame,
    n_samples: int,
    tables: DataFrame,
    params: SweepParameters,
    n_groups: int,
) -> DataFrame:
    """Resample each bigram's table count and append it after the first `n_samples` samples."""

    def compute_rates(group: int, words: np.ndarray) -> dict:
        indices, context_tables, dish_tables, n_repeated, parent_tables = words
        rates = params.of_group(group, context_tables, dish_tables, parent_tables).view(
            np.int32
        )
        contexts, dishes = (
            pack(np.stack([indices, rate])[:, n_repeated > 0]) for rate in rates
        )
        return {"shard": [group], "contexts": [contexts], "dishes": [dishes]}

    def resample_shard(
        shard: int, blocks: Iterator[Block], *groups: list[Block]
    ) -> Iterator[dict]:
        rate_lookups = [_KeyLookup(group, 1) for group in groups]
        for bigrams in map(unpack, blocks):
            context_rate, dish_rate = (
                lookup.at(lookup.places(words))[0].astype(np.int32).view(np.float32)
                for lookup, words in zip(rate_lookups, get_bigram_indices(bigrams[0]))
            )
            sampled = params.tables(
                [shard, *bigrams[0, :1]], bigrams[1], context_rate * dish_rate
            )
            yield {
                "shard": [shard],
                "block": [pack(np.vstack([bigrams[: 2 + n_samples], sampled]))],
            }

    rate_dfs = _replicate_to_shards(
        _map_blocks(tables, compute_rates, _WORD_TOTALS_SCHEMA), n_groups
    )
    return _cogroup_shards([*rate_dfs, repeated], resample_shard, BLOCKS_SCHEMA)


def _count_tables_by_word(bigrams: DataFrame, n_groups: int) -> DataFrame:
    """Return per-group blocks of `word index, context tables, dish tables, repeated bigrams`."""

    def count_tables(shard: int, records: np.ndarray) -> dict:
        blocks = []
        for zero_row, indices in zip((2, 1), get_bigram_indices(records[0])):
            sums = sum_by_key([np.stack([indices, records[-1], records[1] > 1])])
            blocks.append(pack(np.insert(sums, zero_row, 0, axis=0)))
        return {"shard": list(divmod(shard, n_groups)), "block": blocks}

    return _map_blocks(bigrams, count_tables)


def _resample_parent_tables(
    table_counts: DataFrame, discount: float, rate: float, seed: int
) -> StagedTable:
    """Sum each group's table counts and append its dishes' newly sampled parent table counts."""

    def resample_group(group: int, blocks: Iterator[Block]) -> Iterator[dict]:
        sums = _sum_by_index(blocks)
        rng = np.random.default_rng([seed, group])
        parent_tables = sample_table_counts(
            sums[2], np.full(sums.shape[1], rate), discount, rng
        )
        yield _build_group_row(
            group, np.vstack([sums, parent_tables]), sums[2].sum(), parent_tables.sum()
        )

    return stage_with_shuffle_cleanup(
        _cogroup_shards([table_counts], resample_group, _GROUPS_SCHEMA), "word-tables"
    )


def _sum_blocks(group: int, blocks: Iterator[Block]) -> Iterator[dict]:
    yield {"shard": [group], "block": [pack(_sum_by_index(blocks))]}


def _sum_by_index(blocks: Iterator[Block]) -> np.ndarray:
    sums = np.zeros((3, 0), np.int64)
    for indices, *count_rows in map(unpack, blocks):
        if (n_missing := indices[-1] + 1 - sums.shape[1]) > 0:
            sums = np.pad(sums, ((0, 0), (0, n_missing)))
        for total, counts in zip(sums, count_rows):
            total[indices] += counts
    return np.vstack([np.arange(sums.shape[1]), sums])


def _compute_word_totals(
    group: int, vocabulary: Iterator[Block], *samples: list[Block]
) -> Iterator[dict]:
    contexts = dishes = unpack(next(vocabulary))
    for (block,) in samples:
        _, context_tables, dish_tables, _, parent_tables = unpack(block)
        contexts = np.vstack([contexts, context_tables])
        dishes = np.vstack([dishes, dish_tables, parent_tables])
    yield {"shard": [group], "contexts": [pack(contexts)], "dishes": [pack(dishes)]}


def _build_group_row(group: int, words: np.ndarray, *sums: int) -> dict:
    sizes = pack(histogram(words[1]))
    return {
        "shard": [group],
        "block": [pack(words)],
        "sizes": [sizes],
        "sums": [list(sums)],
    }


def _summary(groups: DataFrame, n_groups: int) -> tuple[np.ndarray, np.ndarray]:
    """Collect the merged `sizes` histogram and a two-row array of per-group sums."""
    rows = groups.drop("block").toArrow()
    sums = np.zeros((n_groups, 2), np.int64)
    sums[rows["shard"].to_numpy()] = np.reshape(rows["sums"].to_pylist(), (-1, 2))
    sizes = (
        sum_by_key(iter_record_batches(rows["sizes"]))
        if len(rows)
        else np.zeros((2, 0), np.int64)
    )
    return sizes, sums.T


def _replicate_to_shards(words: DataFrame, n_groups: int) -> list[DataFrame]:
    """Replicate each group's `contexts` across its grid row and its `dishes` down its column."""
    group, last = F.col("shard"), n_groups - 1
    row = F.sequence(group * n_groups, group * n_groups + last)
    column = F.sequence(group, group + last * n_groups, F.lit(n_groups))
    return [
        words.select(F.explode(shards).alias("shard"), F.col(role).alias("block"))
        for shards, role in ((row, "contexts"), (column, "dishes"))
    ]


def _cogroup_shards(dfs: list[DataFrame], func: Callable, schema: str) -> DataFrame:
    """Cogroup `dfs` by shard and apply `func` to each shard present in the last DataFrame.

    `func` receives the shard, an iterator over the last DataFrame's blocks, and a list of blocks
    from each of the others.
    """
    last = len(dfs) - 1

    def process_shard(shard: int, rows: Iterator[tuple]) -> Iterator[dict]:
        buffered = defaultdict(list)
        for source, block in rows:
            if source.as_py() == last:
                stream = chain([block], (block for _, block in rows))
                yield from func(shard, stream, *(buffered[i] for i in range(last)))
            else:
                buffered[source.as_py()].append(block)

    tagged = (
        df.select("shard", F.lit(i).alias("table"), "block") for i, df in enumerate(dfs)
    )
    return map_shards(reduce(DataFrame.union, tagged), process_shard, schema)


def _map_blocks(
    blocks: DataFrame, func: Callable, schema: str = BLOCKS_SCHEMA
) -> DataFrame:
    """Apply `func(shard, records)` to each non-empty block."""

    def process_partition(batches: Batches) -> Batches:
        for shard, block in (row for batch in batches for row in zip(*batch.columns)):
            if (records := unpack(block)).size:
                yield pa.record_batch(func(shard.as_py(), records))

    return blocks.select("shard", "block").mapInArrow(process_partition, schema)


def _split_into_blocks(
    records: np.ndarray, size: int = _KEYS_PER_BLOCK
) -> list[np.ndarray]:
    return np.split(records, range(size, records.shape[1], size), axis=1)


def _extract_bigrams(
    tokens: np.ndarray, text_idx: np.ndarray | int, n_texts: int, codebook: Codebook
) -> np.ndarray:
    """Return sorted `context, dish, text index, count` records, with words encoded by `codebook`."""
    keys, key_idx = np.unique(tokens, return_inverse=True)
    codes, code_idx = np.unique(codebook.codes_of(keys), return_inverse=True)
    dish = code_idx.take(key_idx)
    composite_keys, counts = histogram(
        (np.roll(dish, 1) * len(codes) + dish) * n_texts + text_idx
    )
    pair, text_idx = np.divmod(composite_keys, n_texts)
    return np.stack(
        [*(codes[idx] for idx in np.divmod(pair, len(codes))), text_idx, counts]
    )


def _read_bigrams(
    codebook: Codebook, contexts: _KeyLookup, dishes: _KeyLookup, block: Block
) -> np.ndarray:
    """Unpack a block of `_extract_bigrams` records, mapping word codes to within-group indices."""
    return unpack_pairs(
        block,
        lambda codes: contexts.places(codebook.keys_of(codes)),
        lambda codes: dishes.places(codebook.keys_of(codes)),
    )


def _compute_salt_factors(counts: DataFrame, n_shards: int) -> np.ndarray:
    """Return the number of scoring tasks per shard. Shards skewed by a hot bigram get several."""
    loads = np.zeros(n_shards)
    shard_loads = counts.groupBy("shard").agg(F.sum("load").alias("load")).toArrow()
    loads[shard_loads["shard"].to_numpy()] = shard_loads["load"].to_numpy()
    return np.maximum(np.rint(loads / max(loads.mean(), 1)), 1).astype(np.int64)


def _route_by_key(n_shards: int, settings: ModelSettings) -> ShardRouter:
    return ShardRouter(
        n_shards,
        lambda records: hash_partition_keys(records[0], n_shards),
        settings.fan_out,
    )


def _get_bigram_shard(
    n_groups: int, codebook: Broadcast, bigrams: np.ndarray
) -> np.ndarray:
    row, column = (
        hash_partition_keys(codebook.value.keys_of(codes), n_groups)
        for codes in bigrams[:2]
    )
    return row * n_groups + column


def _make_bigram_key(context: np.ndarray, dish: np.ndarray) -> np.ndarray:
    """Pack two word indices into a key. An unknown word makes it negative, matching no bigram."""
    return context << _INDEX_BITS | dish
