"""Mix sources to target weights by repeating each document a Poisson-distributed number of times."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.documents import pack_with_tiebreaker, unpack_rows, text_or_empty
from ordermill.operators.lookup import Lookup
from ordermill.session import get_shuffle_partitions

# Means above _MEAN_PER_PART are sampled as a sum of smaller Poisson draws. Up to that mean, the probability of a count
# above _TERMS is less than 1e-18.
_MEAN_PER_PART, _TERMS = 16, 64


def compute_source_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
) -> Lookup:
    """Compute the sampling ``rate`` that makes each ``source``'s share of bytes equal its share of the total weight.

    Sources missing from ``weights`` get zero weight, and the weight of a source with no documents is redistributed to
    the others. Without ``weights``, each source is weighted by ``size ** exponent``. The mix totals ``epochs`` times
    the corpus size, where a document's size is its UTF-8 byte length plus one for a separator.
    """
    if epochs < 0 or any(not weight >= 0 for weight in (weights or {}).values()):
        raise ValueError("Weights and epochs must not be negative")
    source, size = F.col("source"), F.col("size")
    if weights is None:
        weight = F.pow(size, exponent)
    else:
        map_args = [
            F.lit(arg)
            for name, value in weights.items()
            if name is not None
            for arg in (name, float(value))
        ]
        configured_weight = F.try_element_at(
            F.create_map(*map_args).cast("map<string, double>"), source
        )
        weight = F.when(source.isNull(), float(weights.get(None, 0))).otherwise(
            F.zeroifnull(configured_weight)
        )

    sizes = docs.groupBy("source").agg(
        F.sum(F.octet_length(text_or_empty()) + 1).alias("size")
    )
    # Decimal sums are order-independent, which keeps the rates, and therefore the samples, deterministic.
    totals = {
        "size": F.sum(size),
        "weight": F.sum(F.col("weight").cast("decimal(38, 15)")).cast("double"),
    }
    sources = Lookup.of(sizes.withColumn("weight", weight), "source", **totals)
    scale = epochs * (sources.measured["size"] or 0) / (sources.measured["weight"] or 1)
    return sources.select((F.col("weight") * scale / size).alias("rate"))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
    seed: int = 0,
    annotate: bool = True,
) -> DataFrame:
    """Repeat each document a Poisson-distributed number of times, with its source's rate as the mean, and shuffle.

    See :func:`compute_source_rates` for the weights. ``annotate`` adds ``rate``, the zero-based ``copy`` index, and the
    ``shuffle_key`` that globally sorts the rows, replacing any columns with those names. Random draws are hashes of the
    seed, id and text, so retries and repartitioning produce the same rows in the same order.

    A null source is treated as a separate source. Null ids and null, empty or long texts are sampled normally, and
    duplicate rows are sampled independently. Empty input or zero total weight gives an empty result.
    """
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    rate = F.col("rate")
    rates = compute_source_rates(docs, weights, exponent, epochs)
    row_seed = F.xxhash64(F.lit(seed), "doc_id", text_or_empty(), "mark").alias("draw")
    with_rates = rates.attach(
        pack_with_tiebreaker(docs, "doc_id", "text", "source").select(
            "row", "source", row_seed
        ),
        "inner",
    )
    with_counts = with_rates.select(
        "row", "rate", "draw", _sample_poisson(rate, F.col("draw")).alias("copies")
    )

    # Generate copies in chunks. Repartition the chunks of heavily upsampled sources first to avoid skew; otherwise the
    # few tasks that read their files would write every copy.
    chunk_starts = F.when(
        F.col("copies") > 0, F.sequence(F.lit(0), F.col("copies") - 1, F.lit(_TERMS))
    )
    chunks = with_counts.withColumn("first", F.explode(chunk_starts))
    if not rates.table.where(rate > _MEAN_PER_PART).isEmpty():
        rebalanced = chunks.where(rate > _MEAN_PER_PART).repartition(
            num_partitions, "draw", "first"
        )
        chunks = chunks.where(rate <= _MEAN_PER_PART).union(rebalanced)
    copies = chunks.withColumn(
        "copy",
        F.explode(F.sequence("first", F.least(F.col("first") + _TERMS, "copies") - 1)),
    )

    # The keys are uniform, so equal-width ranges give balanced partitions and the global sort needs no sampling pass.
    keyed = copies.select(
        "row",
        "rate",
        "copy",
        F.xxhash64("draw", "copy", F.lit("order")).alias("shuffle_key"),
    )
    partition_id = F.shiftright(
        (F.shiftright("shuffle_key", 32) + 2**31) * num_partitions, 32
    ).cast("int")
    shuffled = keyed.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        "shuffle_key"
    )
    return (
        unpack_rows(shuffled, "rate", "copy", "shuffle_key")
        if annotate
        else unpack_rows(shuffled)
    )


def poisson_quantile(mean: Column, uniform: Column) -> Column:
    """Return the smallest count whose Poisson CDF exceeds ``uniform``. Supports means up to 16."""

    def make_state(count: Column, pmf: Column, remaining: Column) -> Column:
        return F.struct(
            count.alias("count"), pmf.alias("mass"), remaining.alias("rest")
        )

    def step(acc: Column, count: Column) -> Column:
        return F.when(acc["rest"] < acc["mass"], acc).otherwise(
            make_state(count, acc["mass"] * mean / count, acc["rest"] - acc["mass"])
        )

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_TERMS)),
        make_state(F.lit(0), F.exp(-mean), uniform),
        step,
    )["count"]


def _sample_poisson(mean: Column, row_seed: Column) -> Column:
    num_parts = F.greatest(F.ceil(mean / _MEAN_PER_PART), F.lit(1))

    def add_part(total: Column, part: Column) -> Column:
        return total + poisson_quantile(
            mean / num_parts,
            F.shiftrightunsigned(F.xxhash64(row_seed, part), 11) / 2.0**53,
        )

    return F.aggregate(F.sequence(F.lit(1), num_parts), F.lit(0).cast("long"), add_part)
