"""Hypergeometric sampling as Spark expressions, used to generate random matrices with fixed marginals.

Samples use inverse transform sampling on a hash, so they need no RNG state and are deterministic across task retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.arrays import bind_once
from shelfcast.operators.frames import create_parameter_grid, long_array

_UNIFORM_BITS = 53
# Repartition the submatrices across more tasks after this many bisections.
_HALVINGS_PER_STAGE = 5
# A task samples a submatrix's receivers sequentially, so receivers are split into groups of at most this size.
_GROUP_SIZE = 256


def _walk_tail(
    decreasing: tuple[Column, Column],
    increasing: tuple[Column, Column],
    max_step: Column,
    target_mass: Column,
) -> Column:
    """Count the ``steps`` from the mode of a 2x2 contingency table until cumulative ``mass`` exceeds ``target_mass``.

    Each step decrements both ``decreasing`` cells and increments both ``increasing`` cells. The mode has weight 1.
    """

    def advance(acc: Column, step: Column) -> Column:
        ratio = (
            (decreasing[0] - step)
            * (decreasing[1] - step)
            / ((increasing[0] + step + 1) * (increasing[1] + step + 1))
        )
        weight = acc["weight"] * ratio
        next_state = F.struct(
            weight.alias("weight"),
            (acc["mass"] + weight).alias("mass"),
            (step + 1).alias("steps"),
        )
        return F.when(acc["mass"] > target_mass, acc).otherwise(next_state)

    initial_state = F.expr("struct(1D AS weight, 0D AS mass, 0 AS steps)")
    return F.aggregate(
        F.sequence(F.lit(0), F.least(*decreasing, max_step).cast("int")),
        initial_state,
        advance,
    )


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, hash_value: Column
) -> Column:
    """Sample how many of a ``population``'s ``successes`` occur in ``draws`` draws, using a 64-bit hash as randomness.

    Probabilities are accumulated outwards from the mode using their ratios, which avoids factorials. Counts more
    than ten standard deviations away have probabilities below the resolution of a 53-bit uniform variate.
    """
    uniform = F.shiftrightunsigned(hash_value, 64 - _UNIFORM_BITS) / float(
        1 << _UNIFORM_BITS
    )

    def invert_cdf(table: Column) -> Column:
        diagonal = (table[0], table[3])
        off_diagonal = (table[1], table[2])
        max_step = 10 * F.sqrt(F.array_min(table) + 1) + 20
        infinity = F.lit(float("inf"))

        def find_mode_offset(tail_masses: Column) -> Column:
            target_mass = uniform * (tail_masses[0] + tail_masses[1] + 1)
            return (
                F.when(
                    target_mass < tail_masses[0],
                    _walk_tail(off_diagonal, diagonal, max_step, target_mass)["steps"],
                )
                .when(
                    target_mass - tail_masses[0] < tail_masses[1],
                    -_walk_tail(
                        diagonal, off_diagonal, max_step, target_mass - tail_masses[0]
                    )["steps"],
                )
                .otherwise(0)
            )

        tail_masses = F.array(
            *(
                _walk_tail(*cells, max_step, infinity)["mass"]
                for cells in ((off_diagonal, diagonal), (diagonal, off_diagonal))
            )
        )
        return table[0].cast("bigint") + bind_once(tail_masses, find_mode_offset)

    def build_table(mode: Column) -> Column:
        return F.array(
            mode, successes - mode, draws - mode, population - successes - draws + mode
        ).cast("array<double>")

    raw_mode = F.floor((draws + 1.0) * (successes + 1) / (population + 2))
    return bind_once(
        bind_once(
            F.greatest(
                F.least(raw_mode, successes, draws), successes + draws - population
            ),
            build_table,
        ),
        invert_cdf,
    )


def _id_count_struct(number: Column, count: Column) -> Column:
    return F.struct(number.alias("id"), count.alias("count"))


def _sum_counts(entries: Column) -> Column:
    return F.aggregate(
        entries, F.lit(0).cast("bigint"), lambda acc, entry: acc + entry["count"]
    )


def _filter_nonzero_counts(entries: Column) -> Column:
    return F.filter(entries, lambda entry: entry["count"] > 0)


def _bisect_senders(seed: Column) -> Column:
    """Bisect a submatrix by its ``senders``, sampling how the counts of its ``receivers`` split between the halves.

    Each half lists only the receivers with a nonzero count.
    """
    midpoint = F.expr("int((size(senders) + 1) div 2)")
    first_half = F.slice("senders", 1, midpoint)
    second_half = F.slice("senders", midpoint + 1, midpoint)
    submatrix_seed = F.xxhash64(seed, F.expr("senders[0].id"), F.size("senders"))

    def build_state(
        population: Column, draws: Column, sampled_counts: Column
    ) -> Column:
        return F.struct(
            population.alias("left"),
            draws.alias("wanted"),
            sampled_counts.alias("taken"),
        )

    def sample_receiver(acc: Column, receiver: Column) -> Column:
        count = receiver["count"]
        sampled = sample_hypergeometric(
            acc["left"],
            count,
            acc["wanted"],
            F.xxhash64(submatrix_seed, receiver["id"]),
        )
        return bind_once(
            sampled,
            lambda n: build_state(
                acc["left"] - count,
                acc["wanted"] - n,
                F.concat(acc["taken"], F.array(n)),
            ),
        )

    def build_submatrix(senders: Column, counts: Column) -> Column:
        receivers = _filter_nonzero_counts(
            F.zip_with("receivers.id", counts, _id_count_struct)
        )
        return F.struct(senders.alias("senders"), receivers.alias("receivers"))

    def build_halves(sampled_counts: Column) -> Column:
        remaining_counts = F.zip_with(
            "receivers.count", sampled_counts, lambda count, sampled: count - sampled
        )
        halves = F.array(
            build_submatrix(first_half, sampled_counts),
            build_submatrix(second_half, remaining_counts),
        )
        return F.filter(halves, lambda half: F.size(half["senders"]) > 0)

    initial_state = build_state(
        _sum_counts(F.col("senders")),
        _sum_counts(first_half),
        F.array().cast("array<bigint>"),
    )
    return bind_once(
        F.aggregate("receivers", initial_state, sample_receiver)["taken"], build_halves
    )


def _split_receiver_groups(
    coarse_matrix: DataFrame, n_senders: int, demands: Sequence[int], seed: int
) -> DataFrame:
    """Distribute each receiver group's counts in ``coarse_matrix`` among the receivers in that group.

    Each group collects one count per sender. Its senders are bisected repeatedly, and the submatrices of all
    groups are sampled in parallel.
    """
    n_groups = max(-(-len(demands) // _GROUP_SIZE), 1)
    max_partitions = coarse_matrix.sparkSession.sparkContext.defaultParallelism
    senders = F.sort_array(
        F.collect_list(_id_count_struct(F.col("sender"), F.col("count")))
    )
    groups = (
        coarse_matrix.repartition(min(n_groups, max_partitions), "receiver")
        .groupBy("receiver")
        .agg(senders.alias("senders"))
    )

    group_start = F.col("receiver") * _GROUP_SIZE
    receivers = F.transform(
        F.slice(long_array(demands), group_start + 1, _GROUP_SIZE),
        lambda n, i: _id_count_struct(group_start + i, n),
    )
    submatrices = groups.select(
        "senders", _filter_nonzero_counts(receivers).alias("receivers")
    )
    halves = _bisect_senders(F.xxhash64(F.lit(seed), F.lit(len(demands))))
    for depth in range((n_senders - 1).bit_length()):
        if depth and depth % _HALVINGS_PER_STAGE == 0:
            partition_keys = F.expr("senders[0].id"), F.expr("receivers[0].id")
            submatrices = submatrices.repartition(
                min(n_groups << depth, max_partitions), *partition_keys
            )
        submatrices = submatrices.select(F.inline(halves))
    return submatrices.selectExpr(
        "senders[0].id AS sender", "inline(receivers) AS (receiver, count)"
    )


def sample_communication_matrix(
    spark: SparkSession, supplies: Sequence[int], demands: Sequence[int], seed: int
) -> DataFrame:
    """Sample a sparse matrix with one row per ``sender`` and ``receiver`` pair that has a nonzero ``count``.

    Counts sum to ``supplies`` by sender and to ``demands`` by receiver, and follow the distribution induced
    by a uniform random permutation. The matrix is sampled for groups of receivers first. Empty submatrices
    are never split, so the cost of a large matrix scales with the rows moved rather than the number of cells.
    """
    if sum(supplies) != sum(demands):
        raise ValueError("Supplies and demands must have the same total.")
    if len(demands) > _GROUP_SIZE:
        group_demands = [
            sum(demands[start : start + _GROUP_SIZE])
            for start in range(0, len(demands), _GROUP_SIZE)
        ]
        coarse_matrix = sample_communication_matrix(
            spark, supplies, group_demands, seed
        )
    else:
        sender_counts = create_parameter_grid(spark, receiver=[0]).select(
            "*", F.posexplode(long_array(supplies)).alias("sender", "count")
        )
        coarse_matrix = sender_counts.filter(F.col("count") > 0)
    return _split_receiver_groups(coarse_matrix, len(supplies), demands, seed)
