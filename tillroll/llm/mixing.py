"""Mix data sources according to target weights, using only native Spark expressions.

Each source's words are packed contiguously into fixed-length blocks. For every output shard, the
number of slots per source is sampled from a multinomial distribution. A source's slots are numbered
across shards, and a per-epoch pseudorandom permutation maps each number to a block index. Joining
on that index assigns word spans to slots.

Only sizes and indexes are shuffled until the texts are requested. Unpartitioned windows only ever
run over one row per source.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tillroll.llm.corpus import deduplicate_by_doc_id, task_count
from tillroll.llm.words import WORD_PATTERN
from tillroll.storage.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    release,
)

_DOCUMENTS_PER_SLICE = 100_000
_MIN_SLICES = 256
_CELLS = 2**16
_DRAWS_PER_TASK = 2**20
_SHUFFLE_ROUNDS = 48


@dataclass(frozen=True)
class MixPlan:
    """The word spans that a mix samples from each document.

    ``documents`` has ``doc_id``, ``source``, ``size``, ``source_size`` and the source's ``target``.
    Each row of ``spans`` maps ``n_words`` words of ``doc_id``, starting at ``first_word`` and
    sampled in ``epoch``, to ``block_offset`` in the block at ``slot`` of ``shard``. All indexes are
    zero-based.
    """

    documents: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return ``documents`` with the sampled word count as ``taken``, including repeats."""
        sampled_counts = self.spans.groupBy("doc_id").agg(
            F.sum("n_words").alias("taken")
        )
        return self.documents.join(sampled_counts, "doc_id", "left").fillna(
            0, ["taken"]
        )

    def blocks(self, docs: DataFrame) -> DataFrame:
        """Build the output blocks: the ``words`` in each ``slot`` of each ``shard``."""
        span_cols = ("shard", "slot", "block_offset", "first_word", "n_words")
        doc_spans = self.spans.groupBy("doc_id").agg(
            collect_list(struct(*span_cols)).alias("spans")
        )
        span_words = F.slice("words", col("first_word") + 1, col("n_words")).alias(
            "words"
        )
        sorted_spans = sort_array(collect_list(struct("block_offset", span_words)))
        return (
            deduplicate_by_doc_id(docs.select("doc_id", "text"))
            .join(doc_spans, "doc_id")
            .withColumn("words", _words(col("text")))
            .select("words", inline("spans"))
            .groupBy("shard", "slot")
            .agg(flatten(sorted_spans.words).alias("words"))
        )

    def taken_documents(self, docs: DataFrame) -> DataFrame:
        """Return each row of ``docs`` once per epoch in which it is sampled.

        For a partially sampled document, ``text`` is the sampled words joined by single spaces.
        """
        spans = sort_array(collect_list(struct("first_word", "n_words")))
        doc_epochs = self.spans.groupBy("doc_id", "epoch").agg(
            when(F.sum("n_words") < F.max("size"), spans).alias("parts")
        )
        rows = deduplicate_by_doc_id(docs).select("doc_id", struct("*").alias("row"))

        def extract_sampled_text(words: Column) -> Column:
            span_words = transform(
                "parts", lambda span: F.slice(words, span.first_word + 1, span.n_words)
            )
            return array_join(flatten(span_words), " ")

        # Bind the words via a single-element array so the text is tokenized once, not per span.
        partial_text = transform(array(_words(col("row.text"))), extract_sampled_text)[
            0
        ]
        text = when(isnull("parts"), col("row.text")).otherwise(partial_text)
        updated_row = col("row").withField("text", text).alias("row")
        return rows.join(doc_epochs, "doc_id").select(updated_row).select("row.*")


def assign_cyclic_weights(docs: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin by name with nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = lit([float(weight) for weight in cycle])[source_index % len(cycle)]
    return docs.select("source").distinct().withColumn("weight", weight)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_epochs: float = 1.0,
    block_words: int = 2048,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``total_share`` times the total word count, split by per-source ``weight``.

    Each source is capped at ``max_epochs`` times its size, and the excess is redistributed among
    the others by weight. Every source meets its target to the nearest word: its last block is
    truncated, any further slots it draws stay empty, and any shortfall after the last shard goes
    into one overflow shard. The mix is deterministic for a given input and seed.

    A null text has no words, a null source is treated like any other, and a source without a
    positive weight is not sampled. Null and duplicate ids are handled as in
    :func:`deduplicate_by_doc_id`; other columns are ignored.
    """
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast(
        "bigint"
    )
    doc_sizes, num_docs = materialize_with_count(
        deduplicate_by_doc_id(docs).select("doc_id", "source", word_count.alias("size"))
    )
    num_slices = max(_MIN_SLICES, num_docs // _DOCUMENTS_PER_SLICE)
    sources, metrics = materialize_with_metrics(
        _with_quotas(
            _compute_source_targets(doc_sizes, weights, total_share, max_epochs),
            block_words,
        ),
        draws=F.sum("quota"),
    )
    packed = materialize(_pack_documents(doc_sizes, sources, num_slices, seed))
    release(doc_sizes)
    num_draws = metrics["draws"] or 0
    shard_counts = _compute_shard_counts(sources, num_draws, shard_blocks, seed)
    sampled = _sample_blocks(
        shard_counts,
        task_count(shard_counts, num_draws, _DRAWS_PER_TASK),
        block_words,
        seed,
    )
    n_words = least("n_words", col("block_length") - col("block_offset")).cast("int")
    spans = (
        sampled.join(
            _map_documents_to_blocks(packed, block_words), ["source_no", "block"]
        )
        .withColumn("n_words", n_words)
        .filter("n_words > 0")
    )
    return MixPlan(
        packed.drop("source_no", "start"),
        spans.drop("source_no", "block", "block_length"),
    )


def permute_index(index: Column, count: Column, key: Column) -> Column:
    """Map ``index`` through the permutation of ``0 .. count - 1`` determined by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which needs no lookup table.
    """

    def swap_or_not(acc: Column, round_no: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_no), count) - acc, count)
        return when(
            xxhash64(key, round_no, greatest(acc, partner)) < 0, partner
        ).otherwise(acc)

    return aggregate(
        sequence(lit(1), lit(_SHUFFLE_ROUNDS)), index.cast("bigint"), swap_or_not
    )


def _words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def _integer_divide(dividend: Column | str, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _exclusive_prefix_sum(value: Column | str, window: WindowSpec) -> Column:
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(value).over(preceding_rows), lit(0))


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Compute each source's ``target`` by water-filling: weight times a common scale, up to a cap.

    Sources reach their caps in order of size-to-weight ratio. Each yields a candidate scale that
    assumes only the preceding sources are capped, and the largest candidate is the correct one.
    """
    source_weights = weights.groupBy(col("source").alias("weighed")).agg(
        F.max("weight").alias("weight")
    )
    sources = (
        doc_sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, col("source").eqNullSafe(col("weighed")), "left")
        .withColumn("weight", greatest("weight", lit(0.0)))
    )
    cap = col("source_size") * float(max_epochs)
    global_window = Window.partitionBy()
    ratio_window = Window.orderBy(
        try_divide("source_size", "weight").asc_nulls_last(), "source"
    )
    candidate_scale = try_divide(
        F.sum("source_size").over(global_window) * float(share)
        - _exclusive_prefix_sum(cap, ratio_window),
        F.sum("weight").over(global_window)
        - _exclusive_prefix_sum("weight", ratio_window),
    )
    scale = coalesce(F.max("proposal").over(global_window), lit(0.0))
    return sources.withColumn(
        "proposal", when(col("weight") > 0, candidate_scale)
    ).select(
        "source",
        row_number().over(Window.orderBy(asc_nulls_last("source"))).alias("source_no"),
        "source_size",
        least(cap, scale * col("weight")).alias("target"),
    )


def _with_quotas(sources: DataFrame, block_words: int) -> DataFrame:
    """Add ``wanted`` (target words), ``n_blocks`` (blocks per epoch) and ``quota`` (draws)."""

    def count_blocks(num_words: Column) -> Column:
        return _integer_divide(num_words + block_words - 1, block_words)

    target_words = F.round("target").cast("bigint")
    size = greatest("source_size", lit(1))
    quota = _integer_divide(target_words, size) * count_blocks(size) + count_blocks(
        target_words % size
    )
    return sources.withColumns(
        {"wanted": target_words, "n_blocks": count_blocks(size), "quota": quota}
    ).withColumn(
        "quotas_before", _exclusive_prefix_sum("quota", Window.orderBy("source_no"))
    )


def _pack_documents(
    doc_sizes: DataFrame, sources: DataFrame, num_slices: int, seed: int
) -> DataFrame:
    """Assign each document a ``start`` word offset within its source, in pseudorandom order.

    The prefix sum is computed in slices so that even the largest source is spread over many tasks.
    """
    sliced = doc_sizes.withColumn("lot", xxhash64("doc_id", lit(seed))).withColumn(
        "slice", struct("source", pmod("lot", lit(num_slices)).alias("number"))
    )
    source_window = Window.partitionBy("slice.source").orderBy("slice.number")
    slice_starts = (
        sliced.groupBy("slice")
        .agg(F.sum("size").alias("words"))
        .withColumn("slice_start", _exclusive_prefix_sum("words", source_window))
        .join(sources, col("slice.source").eqNullSafe(col("source")))
        .select("slice", "slice_start", "source_no", "source_size", "target")
    )
    slice_window = Window.partitionBy("slice").orderBy("lot", "doc_id")
    start = col("slice_start") + _exclusive_prefix_sum("size", slice_window)
    return sliced.join(slice_starts, "slice").select(
        "doc_id",
        "source",
        "source_no",
        "size",
        "source_size",
        "target",
        start.alias("start"),
    )


def _map_documents_to_blocks(packed: DataFrame, block_words: int) -> DataFrame:
    """Explode each document into one row per block that it overlaps."""
    start = col("start")
    end = col("start") + col("size")
    blocks = sequence(
        _integer_divide(start, block_words), _integer_divide(end - 1, block_words)
    )
    block_start = col("block") * block_words
    span_start = greatest(start, block_start)
    return (
        packed.filter("size > 0")
        .withColumn("block", explode(blocks))
        .select(
            "source_no",
            "block",
            "doc_id",
            "size",
            (span_start - block_start).cast("int").alias("block_offset"),
            (span_start - start).cast("int").alias("first_word"),
            (least(end, block_start + block_words) - span_start).alias("n_words"),
        )
    )


def _compute_shard_counts(
    sources: DataFrame, num_draws: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Sample the slot ``count`` per source and shard, and join it with the source's columns.

    Each slot samples a point in the cumulative quota range. The range is binned into cells, which
    turns the range join that finds the point's source into an equi-join.
    """
    first = col("quotas_before")
    last = col("quotas_before") + col("quota") - 1
    cell_length = num_draws // _CELLS + 1
    cell_ids = sequence(
        _integer_divide(first, cell_length), _integer_divide(last, cell_length)
    )
    cells = sources.filter("quota > 0").withColumn("cell", explode(cell_ids))
    point = pmod(xxhash64("id", lit(seed)), lit(max(num_draws, 1)))
    sampled_counts = (
        sources.sparkSession.range(num_draws)
        .select(
            _integer_divide("id", shard_blocks).alias("shard"), point.alias("point")
        )
        .withColumn("cell", _integer_divide("point", cell_length))
        .join(cells, "cell")
        .filter(col("point").between(first, last))
        .groupBy("source_no", "shard")
        .count()
    )
    overflow_counts = sources.select(
        "source_no",
        lit(-(-num_draws // shard_blocks)).alias("shard"),
        col("quota").alias("count"),
    )
    return sampled_counts.unionByName(overflow_counts).join(sources, "source_no")


def _sample_blocks(
    shard_counts: DataFrame, num_partitions: int, block_words: int, seed: int
) -> DataFrame:
    """Assign each filled slot a source ``block`` and the number of words to take from it.

    A source's final block may be partial. It stays last in every epoch, so the number of words
    preceding a draw can be derived from the draw's index.
    """
    first_draw = _exclusive_prefix_sum(
        "count", Window.partitionBy("source_no").orderBy("shard")
    )
    last_draw = least(col("first") + col("count"), "quota") - 1
    draws = (
        shard_counts.withColumn("first", first_draw)
        .filter("first < quota")
        .repartition(num_partitions, "shard")
        .withColumn("draw", explode(sequence("first", last_draw)))
    )
    epoch = _integer_divide("draw", col("n_blocks"))
    index = col("draw") % col("n_blocks")
    full_blocks = _integer_divide("source_size", block_words)
    key = xxhash64("source", epoch, lit(seed))
    block = when(index < full_blocks, permute_index(index, full_blocks, key)).otherwise(
        index
    )
    remaining_words = col("wanted") - epoch * col("source_size") - index * block_words
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64(key, "draw"), "source_no", "draw"
    )
    return draws.select(
        "shard",
        (row_number().over(shard_window) - 1).alias("slot"),
        "source_no",
        epoch.alias("epoch"),
        block.alias("block"),
        least(remaining_words, lit(block_words)).alias("block_length"),
    )
