"""Random matrices with given row and column sums, drawn with SQL functions alone.

How many rows of a uniformly shuffled table move from each source to each target follows the multivariate
hypergeometric law (Gustedt, 2003). Every random number is a hash of a seed and a place, so a retried task
draws the same matrix.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.llm.arrays import let, total
from reelwise.operators.skew import force_repartition

# By Bernstein's inequality, less than 1e-19 of the law lies further from its mean than 10 deviations plus 30.
_DEVIATIONS, _MARGIN = 10, 30
_HALVINGS_PER_SHUFFLE = 6


def hypergeometric(
    marked: Column, others: Column, drawn: Column, seed: Column
) -> Column:
    """How many marked items there are among ``drawn`` items, taken without replacement.

    One pass over the possible counts updates the log-probability by the ratio of neighbouring terms, and keeps
    the count for which it is largest after adding Gumbel noise. That is an exact draw and needs no normalising.
    """
    population = F.greatest(marked + others, F.lit(1))
    mean = drawn * (marked / population)
    reach = _DEVIATIONS * F.sqrt(mean) + _MARGIN
    least = F.greatest(F.lit(0), drawn - others, F.floor(mean - reach))
    most = F.least(marked, drawn, F.ceil(mean + reach))

    def consider(state: Column, count: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(seed, count), 12) + 0.5) / 2.0**52
        noisy = F.struct(
            (state["log_p"] - F.log(-F.log(uniform))).alias("key"), count.alias("count")
        )
        ratio = (
            (marked - count)
            / (count + 1)
            * ((drawn - count) / (others - drawn + count + 1))
        )
        return F.struct(
            (state["log_p"] + F.log(ratio)).alias("log_p"),
            F.greatest(state["best"], noisy).alias("best"),
        )

    nothing = F.struct(F.lit(float("-inf")).alias("key"), least.alias("count"))
    start = F.struct(F.lit(0.0).alias("log_p"), nothing.alias("best"))
    return F.aggregate(F.sequence(least, most), start, consider)["best"]["count"]


def multivariate_hypergeometric(counts: Column, drawn: Column, seed: Column) -> Column:
    """How many items of each kind there are among ``drawn`` items, from ``counts`` of each: one kind after another."""

    def state_of(taken: Column, left: Column, wanted: Column) -> Column:
        return F.struct(
            taken.alias("taken"), left.alias("left"), wanted.alias("wanted")
        )

    def draw(state: Column, count: Column) -> Column:
        taken = state["taken"]
        others = state["left"] - count
        wanted = state["wanted"]
        share = hypergeometric(count, others, wanted, F.xxhash64(seed, F.size(taken)))
        return let(
            share,
            lambda own: state_of(F.array_append(taken, own), others, wanted - own),
        )

    return F.aggregate(
        counts, state_of(F.array().cast("array<bigint>"), total(counts), drawn), draw
    )["taken"]


def communication_matrix(margins: DataFrame, longest: int, seed: int) -> DataFrame:
    """The positive entries of a random matrix, as ``source``, ``target`` and ``n_rows``.

    ``margins`` is one row with the arrays ``sources`` and ``targets``, which have the same sum and at most
    ``longest`` counts. A block of the matrix is halved by drawing what its first half takes of each count on the
    other side. Sides take turns, empty blocks are dropped, and blocks are dealt out to tasks as they multiply.
    """
    halved, other = F.col("halved"), F.col("other")
    half = F.shiftright(F.size(halved) + 1, 1)
    front = F.slice(halved, 1, half)
    back = F.slice(halved, half + 1, half)
    block_seed = F.xxhash64(F.lit(seed), "level", "halved_from", "other_from")
    taken = multivariate_hypergeometric(other, total(front), block_seed)

    def block(
        counts: Column,
        counts_from: Column,
        across: Column,
        across_from: Column,
        level: Column,
    ) -> Column:
        fields = {
            "halved": counts,
            "halved_from": counts_from,
            "other": across,
            "other_from": across_from,
        }
        return F.struct(
            *(value.alias(name) for name, value in fields.items()), level.alias("level")
        )

    def child(share: Column, part: Column, skipped: Column | int) -> Column:
        return block(
            share,
            F.col("other_from"),
            part,
            F.col("halved_from") + skipped,
            F.col("level") + 1,
        )

    rest = F.zip_with(other, "taken", lambda count, gone: count - gone)
    halves = F.array(child(F.col("taken"), front, 0), child(rest, back, half))
    filled_halves = F.inline(F.filter(halves, lambda part: total(part["other"]) > 0))

    blocks = margins.select(
        F.inline(
            F.array(
                block(F.col("sources"), F.lit(0), F.col("targets"), F.lit(0), F.lit(0))
            )
        )
    )
    for level in range(2 * (longest - 1).bit_length()):
        if level and level % _HALVINGS_PER_SHUFFLE == 0:
            blocks = force_repartition(blocks, "halved_from", "other_from")
        blocks = blocks.withColumn("taken", taken).select(filled_halves)
    entries = blocks.select("halved_from", "other_from", halved[0]).toDF(
        "source", "target", "n_rows"
    )
    return entries.filter("n_rows > 0")
