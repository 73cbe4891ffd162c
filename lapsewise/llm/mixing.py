"""Source mixing to target weights using entropy balancing (Hainmueller, 2012).

Among all sampling rates that meet each source's target word count, those with the lowest KL
divergence from the corpus are exponential tilts, ``exp(level[source] + slopes . covariates)``,
capped at the maximum number of copies. The levels (per-source intercepts) and slopes minimise a
convex dual. Each Newton step computes its gradient and Hessian in one aggregation over document
sizes, and the final rates are rounded to integer copy counts. The solution is only a few values per
source, so copy counts are computed map-side and no text is shuffled.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    ceil,
    coalesce,
    col,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
)

from lapsewise.execution import checkpoint, collect_bounded, create_local_df
from lapsewise.llm.corpus import WHITE_SPACE, with_surrogate_key
from lapsewise.operators.ranking import running_totals

Source = str | None


@dataclass(frozen=True)
class MixConfig:
    """Target composition and solver settings for a data mix.

    The total target is ``budget`` times the corpus word count, allocated to sources in proportion
    to ``weights``. This is either a mapping, where missing sources have zero weight, or a function
    that takes the sources (sorted by code point, null last) and returns their weights. No document
    is sampled more than ``max_copies`` times; any resulting shortfall in a source is redistributed
    to the others by weight.

    ``means`` maps numeric columns, such as a quality score or a 0/1 language flag, to their target
    word-weighted means in the mix. Null, NaN and infinite values are imputed with the target mean.

    One row per source is collected and broadcast, so exceeding ``max_sources`` raises an error.
    """

    weights: Mapping[Source, float] | Callable[[Sequence[Source]], Sequence[float]]
    budget: float = 1.0
    max_copies: int = 2
    means: Mapping[str, float] = field(default_factory=dict)
    seed: int = 1
    tolerance: float = 1e-6
    max_steps: int = 60
    max_sources: int = 1_000_000

    def weights_of(self, sources: Sequence[Source]) -> np.ndarray:
        """Return the validated weight of each of the sorted sources."""
        if callable(self.weights):
            weights = np.array(self.weights(sources), float)
        else:
            weights = np.array(
                [self.weights.get(source, 0) for source in sources], float
            )
        if (
            len(weights) != len(sources)
            or not (np.isfinite(weights) & (weights >= 0)).all()
        ):
            raise ValueError("each source needs one finite weight of 0 or more")
        return weights


def word_count(text: Column) -> Column:
    """Count whitespace-delimited words."""
    return regexp_count(text, lit(f"[^{WHITE_SPACE}]+")).cast("long")


def allocate_capped_shares(
    total: float, weights: np.ndarray, caps: np.ndarray
) -> np.ndarray:
    """Allocate ``total`` by weight, redistributing any excess until no share exceeds its cap."""
    capped = np.zeros(len(weights), bool)
    while weights[~capped].any():
        shares = np.where(
            capped,
            caps,
            weights * (total - caps[capped].sum()) / weights[~capped].sum(),
        )
        if not (shares > caps).any():
            return shares
        capped |= shares > caps
    return np.where(capped, caps, 0.0)


class _DualProblem:
    """The dual of the balancing problem. Its variables are the levels, followed by the slopes."""

    def __init__(self, doc_stats: DataFrame, config: MixConfig) -> None:
        source_totals = doc_stats.groupBy("source").agg(F.sum("size"))
        source_sizes = dict(
            collect_bounded(source_totals, config.max_sources, "sources")
        )
        self._sized, self._mix = doc_stats, config
        self._sources = sorted(
            source_sizes, key=lambda source: (source is None, source or "")
        )
        self._sizes = np.array(
            [source_sizes[source] for source in self._sources], np.int64
        )
        self._targets = allocate_capped_shares(
            config.budget * self._sizes.sum(),
            config.weights_of(self._sources),
            config.max_copies * self._sizes,
        )

    def rates(self, doc_stats: DataFrame, variables: np.ndarray) -> DataFrame:
        """Add ``tilt``, sampling ``rate`` and per-source statistics to each document."""
        levels, slopes = np.split(variables, [len(self._sources)])
        source_stats = create_local_df(
            self._sized.sparkSession,
            "source_no int, name string, source_size long, target double, level double",
            zip(range(len(levels)), self._sources, self._sizes, self._targets, levels),
        )
        terms = [
            slope * col("covariates")[i] for i, slope in enumerate(slopes.tolist())
        ]
        tilt = sum(terms, col("level"))
        rate = when(col("target") > 0, least(exp(tilt), lit(self._mix.max_copies)))
        return doc_stats.join(
            broadcast(source_stats), col("source").eqNullSafe(col("name"))
        ).withColumns({"tilt": tilt, "rate": rate.otherwise(0.0)})

    def _evaluate(self, variables: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the objective and the per-source gradient and Hessian w.r.t. level and slopes."""
        terms = [lit(1.0), *[col("covariates")[i] for i in range(len(self._mix.means))]]
        expected_words = col("size") * col("rate")
        # Above the cap the exponential is extended linearly, so its curvature is zero.
        excess = greatest(col("tilt") - math.log(self._mix.max_copies), lit(0.0))
        curvature = when(excess == 0, expected_words).otherwise(0.0)
        source_sums = (
            self.rates(self._sized, variables)
            .groupBy("source_no")
            .agg(
                F.sum(expected_words * (1 + excess)),
                array([F.sum(expected_words * term) for term in terms]),
                array(
                    [array([F.sum(curvature * a * b) for b in terms]) for a in terms]
                ),
            )
        )
        _, values, gradient, hessian = map(
            np.array, zip(*sorted(source_sums.collect()))
        )
        gradient[:, 0] -= self._targets
        return (
            values.sum() - self._targets @ variables[: len(self._targets)],
            gradient,
            hessian,
        )

    def _newton_step(self, gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        """Compute a Newton step using the Schur complement.

        The Hessian's level block is diagonal, so eliminating it leaves one equation per slope.
        """
        residuals = gradient[:, 0]
        coupling = hessian[:, 0, 1:]
        diagonal = np.maximum(hessian[:, 0, 0], 1e-6 * np.maximum(self._targets, 1e-6))
        means = coupling / diagonal[:, None]
        schur = hessian[:, 1:, 1:].sum(axis=0) - coupling.T @ means
        slope_step = np.linalg.pinv(schur) @ (
            means.T @ residuals - gradient[:, 1:].sum(axis=0)
        )
        # A source's word count is exponential in its level, so take the step in log space.
        level_step = (
            np.log(np.clip(1 - residuals / diagonal, 0.01, 100)) - means @ slope_step
        )
        return np.concatenate([level_step, slope_step])

    def _is_balanced(self, gradient: np.ndarray, hessian: np.ndarray) -> bool:
        scales = np.sqrt(self._targets.sum() * np.diag(hessian.sum(axis=0))[1:])
        errors = np.abs([*gradient[:, 0], *gradient[:, 1:].sum(axis=0)])
        return bool(
            (errors <= self._mix.tolerance * np.array([*self._targets, *scales])).all()
        )

    def minimise(self) -> np.ndarray:
        """Solve for variables that meet all constraints, using Newton's method with backtracking."""
        variables = np.zeros(len(self._sources) + len(self._mix.means))
        if not self._targets.any():
            return variables
        best_objective = math.inf
        step = np.zeros_like(variables)
        for _ in range(self._mix.max_steps):
            objective, gradient, hessian = self._evaluate(variables + step)
            if self._is_balanced(gradient, hessian):
                return variables + step
            if objective < best_objective:
                best_objective = objective
                variables = variables + step
                step = self._newton_step(gradient, hessian)
            else:
                step /= 2
        raise ValueError(
            f"no mix with these weights has the means {dict(self._mix.means)}"
        )


class _ParetoRounder:
    """Rounds sampling rates to integer copy counts, keeping each source close to its target.

    Pareto sampling (Rosén, 1997) ranks documents for rounding up, weighted by the fractional part
    of each rate. Each source's cutoff is where its sampled word count is closest to the target.
    """

    def __init__(self, doc_stats: DataFrame, config: MixConfig) -> None:
        self._dual = _DualProblem(doc_stats, config)
        self._seed = config.seed
        self._variables = self._dual.minimise()
        self._cuts = checkpoint(self._last_served(doc_stats))

    def _queued(self, doc_stats: DataFrame) -> DataFrame:
        rates = self._dual.rates(doc_stats, self._variables).withColumn(
            "rate", F.round("rate", 9)
        )
        fraction = col("rate") - floor("rate")
        uniform = xxhash64(lit("mix"), lit(self._seed), "key") / 2.0**64 + 0.5
        rank_score = try_divide(uniform * (1 - fraction), (1 - uniform) * fraction)
        return rates.withColumn("turn", coalesce(rank_score, lit(math.inf)))

    def _last_served(self, doc_stats: DataFrame) -> DataFrame:
        """Return each source's cutoff, if any: the sort key of the last document to round up."""
        size = col("size")
        cumulative = running_totals(
            self._queued(doc_stats).select(
                "source_no", "turn", "key", "size", "rate", "target"
            ),
            ["source_no"],
            ["turn", "key"],
            {"offered": size, "certain": size * floor("rate")},
        )
        within_target = col("certain_total") + col("offered_up_to") - size / 2 < col(
            "target"
        )
        cutoff = F.max(struct("turn", "key")).alias("last_served")
        return cumulative.filter(within_target).groupBy("source_no").agg(cutoff)

    def with_copies(self, doc_stats: DataFrame) -> DataFrame:
        """Add sampling ``rate``, ``copies`` and per-source statistics to each document."""
        ranked = self._queued(doc_stats).join(
            broadcast(self._cuts), "source_no", "left"
        )
        should_round_up = struct("turn", "key") <= col("last_served")
        copies = when(should_round_up, ceil("rate")).otherwise(floor("rate"))
        return ranked.withColumn("copies", copies)


def _deviation(value: Column, mean: float) -> Column:
    """Return ``value - mean``, or 0 if null or non-finite. Spark orders NaN above infinity."""
    deviation = value.cast("double") - mean
    return when(F.abs(deviation) < math.inf, deviation).otherwise(0.0)


def _compute_document_stats(
    docs: DataFrame, config: MixConfig
) -> tuple[DataFrame, DataFrame]:
    """Return per-document statistics with the input ``row``, and a checkpointed copy without it."""
    covariates = [
        _deviation(col("row")[name], mean) for name, mean in config.means.items()
    ]
    docs_with_stats = with_surrogate_key(docs).select(
        "row",
        "key",
        "doc_id",
        col("row")["source"].cast("string").alias("source"),
        word_count(col("text")).alias("size"),
        array(covariates).cast("array<double>").alias("covariates"),
    )
    return docs_with_stats, checkpoint(docs_with_stats.drop("row"))


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    ``docs`` must have a ``source`` column; null is treated as its own source. Returns ``doc_id``,
    ``source``, ``size`` in words, ``source_size``, the source's ``target``, ``rate`` and ``copies``
    for each input row. A source deviates from its target by at most half its longest document.
    Null and empty texts have size 0, a source with no words gets no copies, and repeated rows are
    counted separately. Results are deterministic for the same rows and seed, regardless of layout.
    """
    _, doc_stats = _compute_document_stats(docs, config)
    plan = _ParetoRounder(doc_stats, config).with_copies(doc_stats)
    return plan.select(
        "doc_id", "source", "size", "source_size", "target", "rate", "copies"
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mixed corpus with all columns, repeating each document as per ``plan_mix``."""
    keyed_docs, doc_stats = _compute_document_stats(docs, config)
    copies = explode(array_repeat("key", col("copies").cast("int")))
    return (
        _ParetoRounder(doc_stats, config)
        .with_copies(keyed_docs)
        .select("row", copies)
        .select("row.*")
    )
