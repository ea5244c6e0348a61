"""Estimate each host's bad-page rate from a small sample of labelled pages.

Hosts are grouped by registered domain, and domains by public suffix. At each level, sibling bad-page rates follow a
beta prior centred on their parent's rate, with a strength estimated from the observed variance between siblings
(empirical Bayes, using the moment estimator of Kleinman, 1973). A host with many labels is scored mostly on those,
while one with few or none is shrunk towards its domain, its suffix and finally the whole crawl.

Counts are aggregated upwards by effective sample size, so one large host cannot dominate its domain. Priors are
propagated downwards without the child's own contribution, so no label is counted twice. Everything runs as Spark
expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    cosh,
    count,
    count_if,
    exp,
    expm1,
    greatest,
    lit,
    log1p,
    regexp_replace,
    sequence,
    sinh,
    size,
    split,
    sqrt,
    struct,
    substring_index,
    transform,
    when,
)

from scholarflow.functions.arrays import evaluate_once
from scholarflow.operators.joins import join_skewed
from scholarflow.scratch import materialize

LEVELS = ("suffix", "domain", "site")

# Common multi-label public suffixes. For any other host, the top-level domain is the suffix.
COMMON_SUFFIXES = tuple(
    """com.ar com.au edu.au gov.au net.au org.au com.br gov.br org.br com.cn edu.cn gov.cn org.cn co.id ac.il co.il
    ac.in co.in gov.in ac.jp co.jp ne.jp or.jp ac.kr co.kr com.mx ac.nz co.nz com.sg com.tr com.tw com.ua ac.uk co.uk
    gov.uk org.uk ac.za co.za""".split()
)

_IP_ADDRESS = r"\A(\d{1,3}(\.\d{1,3}){3}|\[.*\])\z"
# Integration grid for the beta density: _GRID_CELLS cells extending sinh(_GRID_REACH) standard deviations from the mode.
_GRID_CELLS, _GRID_REACH = 256, 8.0


@dataclass(frozen=True)
class ShrinkageConfig:
    """Bounds on the prior strength, expressed as a pseudo-count of labelled pages.

    ``default`` is used at levels where the variance between siblings cannot be estimated, e.g. if no node has siblings.
    """

    weakest: float = 0.5
    strongest: float = 200.0
    default: float = 10.0


@dataclass(frozen=True)
class ReputationModel:
    """The fitted beta posteriors of the bad-page rate.

    Attributes:
        posteriors: For each of ``LEVELS``, a ``(<level>, n, bad, alpha, beta)`` table of the nodes with labelled pages.
        strengths: The prior strength at each level, as a pseudo-count of labelled pages.
        overall_rate: The fallback rate for suffixes with no labelled pages.
    """

    posteriors: dict[str, DataFrame]
    strengths: dict[str, float]
    overall_rate: float
    suffixes: Sequence[str] = COMMON_SUFFIXES

    def of_hosts(self, hosts: DataFrame) -> DataFrame:
        """Return ``(host, site, domain, suffix, n_labelled, n_bad, alpha, beta)`` for each ``host`` row in the input.

        A host with no labelled pages falls back to the prior from its nearest ancestor that has some.
        """
        df = add_host_hierarchy(hosts.select("host"), self.suffixes).withColumn(
            "rate", lit(self.overall_rate)
        )
        for level in LEVELS[:-1]:
            rates = self.posteriors[level].select(
                level, posterior_mean().alias("own_rate")
            )
            df = join_skewed(df, rates, level, "left")
            df = df.withColumn("rate", coalesce("own_rate", "rate")).drop("own_rate")
        strength = self.strengths["site"]
        return join_skewed(df, self.posteriors["site"], "site", "left").select(
            "host",
            *reversed(LEVELS),
            coalesce("n", lit(0)).cast("long").alias("n_labelled"),
            coalesce("bad", lit(0)).cast("long").alias("n_bad"),
            coalesce("alpha", strength * col("rate")).alias("alpha"),
            coalesce("beta", strength * (1 - col("rate"))).alias("beta"),
        )


def fit_reputation(
    outcomes: DataFrame,
    shrinkage: ShrinkageConfig = ShrinkageConfig(),
    suffixes: Sequence[str] = COMMON_SUFFIXES,
) -> ReputationModel:
    """Fit a reputation model on all ``(host, bad)`` rows, one per labelled page.

    Rows with a null in either column or an empty host are dropped, and extra columns are ignored. With no labelled
    pages, every host gets a rate of 0.5. Only three scalars per level are collected to the driver.
    """
    by_host = outcomes.select("host", "bad").dropna().groupBy("host")
    host_counts = add_host_hierarchy(
        by_host.agg(count("*").alias("n"), count_if("bad").alias("bad")), suffixes
    )
    evidence = host_counts.filter(col("site") != "").withColumn("weight", lit(1.0))

    nodes, strengths = {}, {}
    for depth in reversed(range(len(LEVELS))):
        level = LEVELS[depth]
        level_counts = materialize(
            evidence.groupBy(*LEVELS[: depth + 1]).agg(*_weighted_counts())
        )
        strength = strengths[level] = _estimate_prior_strength(
            level_counts, LEVELS[:depth], shrinkage
        )
        evidence = nodes[level] = level_counts.withColumn(
            "weight", (strength + 1) / (strength + col("n"))
        )

    n, bad = (value or 0.0 for value in evidence.agg(*_weighted_counts()).first())
    posteriors: dict[str, DataFrame] = {}
    for parent, level in zip((None, *LEVELS), LEVELS):
        if parent:
            children = join_skewed(
                nodes[level], posteriors[parent].select(parent, "alpha", "beta"), parent
            )
        else:
            children = nodes[level].withColumns(
                {"alpha": lit(1 + bad), "beta": lit(1 + n - bad)}
            )
        posteriors[level] = materialize(
            _compute_posteriors(children, level, strengths[level])
        )
    return ReputationModel(posteriors, strengths, (1 + bad) / (2 + n), suffixes)


def add_host_hierarchy(
    hosts: DataFrame, suffixes: Sequence[str] = COMMON_SUFFIXES
) -> DataFrame:
    """Add ``site`` (``host`` without user info, port or trailing dot), its registered ``domain`` and its ``suffix``.

    ``suffixes`` are rules in Public Suffix List syntax, including wildcards and exceptions. An IP address is treated
    as its own domain, with an empty suffix.
    """
    labels = split("site", r"\.")

    def last_labels(n_labels: Column | int) -> Column:
        return call_function("substring_index", col("site"), lit("."), -lit(n_labels))

    def matches_rule(prefix: str, n_labels: int) -> Column:
        rules = [
            rule.removeprefix(prefix) for rule in suffixes if rule.startswith(prefix)
        ]
        return last_labels(n_labels).isin(
            [rule for rule in rules if rule.count(".") == n_labels - 1]
        )

    depths = range(1, max((rule.count(".") for rule in suffixes), default=0) + 2)
    exact_depths = [when(matches_rule("", depth), depth) for depth in depths]
    wildcard_depths = [
        when(matches_rule("*.", depth) & (size(labels) > depth), depth + 1)
        for depth in depths
    ]
    exception_depths = [when(matches_rule("!", depth), depth - 1) for depth in depths]
    is_ip_address = col("site").rlike(_IP_ADDRESS)
    return (
        hosts.withColumn(
            "site",
            regexp_replace(substring_index("host", "@", -1), r"\.?(:\d*)?\z", ""),
        )
        .withColumn(
            "suffix_labels",
            coalesce(
                *exception_depths, greatest(*exact_depths, *wildcard_depths, lit(1))
            ),
        )
        .withColumn(
            "domain",
            when(is_ip_address, col("site")).otherwise(
                last_labels(col("suffix_labels") + 1)
            ),
        )
        .withColumn(
            "suffix",
            when(is_ip_address, "").otherwise(last_labels(col("suffix_labels"))),
        )
        .drop("suffix_labels")
    )


def posterior_mean() -> Column:
    return col("alpha") / (col("alpha") + col("beta"))


def beta_quantile(alpha: Column, beta: Column, probability: float) -> Column:
    """Approximate the beta distribution's quantile at ``probability``, to about 1% of its spread.

    The density is integrated on the logit scale, where it is smooth for all parameters, over cells that widen with
    distance from the mode. Unlike a normal approximation, this stays accurate for hosts with one or two labelled pages.
    """
    logit_std = sqrt(1 / alpha + 1 / beta)
    mean = alpha / (alpha + beta)

    def grid_position(cell: Column) -> Column:
        return (2 * cell / _GRID_CELLS - 1) * _GRID_REACH

    def cell_mass(cell: Column) -> Column:
        def log_density(offset: Column) -> Column:
            above_mode = -beta * offset - (alpha + beta) * log1p(
                (1 - mean) * expm1(-offset)
            )
            return when(offset > 0, above_mode).otherwise(
                alpha * offset - (alpha + beta) * log1p(mean * expm1(offset))
            )

        return exp(
            evaluate_once(logit_std * sinh(grid_position(cell + 0.5)), log_density)
        ) * cosh(grid_position(cell + 0.5))

    def find_quantile_cell(masses: Column) -> Column:
        def accumulate(acc: Column, mass: Column) -> Column:
            fraction = (
                when(acc.rest <= 0, 0.0)
                .when(acc.rest >= mass, 1.0)
                .otherwise(acc.rest / mass)
            )
            return struct(
                (acc.rest - mass).alias("rest"), (acc.cells + fraction).alias("cells")
            )

        target_mass = probability * aggregate(
            masses, lit(0.0), lambda acc, mass: acc + mass
        )
        return aggregate(
            masses,
            struct(target_mass.alias("rest"), lit(0.0).alias("cells")),
            accumulate,
        ).cells

    masses = transform(
        sequence(lit(0), lit(_GRID_CELLS - 1)),
        lambda cell: coalesce(cell_mass(cell), lit(0.0)),
    )
    return alpha / (
        alpha
        + beta
        * exp(
            -logit_std * sinh(grid_position(evaluate_once(masses, find_quantile_cell)))
        )
    )


def _weighted_counts() -> list[Column]:
    return [F.sum(col("weight") * col(name)).alias(name) for name in ("n", "bad")]


def _estimate_prior_strength(
    level_counts: DataFrame, parent_cols: Sequence[str], shrinkage: ShrinkageConfig
) -> float:
    """Estimate the prior strength at which a beta-binomial matches the siblings' variance around their pooled rate."""
    n, bad = col("n"), col("bad")
    pooled_rate = F.sum(bad) / F.sum(n)
    degrees_of_freedom = count("*") - 1
    variance = pooled_rate * (1 - pooled_rate)
    sibling_stats = level_counts.groupBy(*parent_cols).agg(
        degrees_of_freedom.alias("n_others"),
        (
            F.sum(bad * bad / n)
            - F.sum(bad) * pooled_rate
            - variance * degrees_of_freedom
        ).alias("beyond_chance"),
        (variance * (F.sum(n) - F.sum(n * n) / F.sum(n) - degrees_of_freedom)).alias(
            "if_unrelated"
        ),
    )
    totals = sibling_stats.filter(col("n_others") > 0).agg(
        F.sum("beyond_chance"), F.sum("if_unrelated")
    )
    excess_variance, max_excess_variance = (value or 0.0 for value in totals.first())
    if max_excess_variance < 1e-9:
        return shrinkage.default
    if excess_variance <= 0:
        return shrinkage.strongest
    return min(
        max(max_excess_variance / excess_variance - 1, shrinkage.weakest),
        shrinkage.strongest,
    )


def _compute_posteriors(children: DataFrame, level: str, strength: float) -> DataFrame:
    """Compute each child's posterior from its counts and its parent's ``alpha`` and ``beta``."""
    n = col("n")
    bad = col("bad")
    weight = col("weight")
    # Clamp the leave-one-out parameters so that rounding errors cannot make them zero or negative.
    loo_alpha = greatest(col("alpha") - weight * bad, lit(1e-9))
    loo_beta = greatest(col("beta") - weight * (n - bad), lit(1e-9))
    scale = strength / (loo_alpha + loo_beta)
    alpha = scale * loo_alpha + bad
    beta = scale * loo_beta + greatest(n - bad, lit(0.0))
    return children.select(level, n, bad, alpha.alias("alpha"), beta.alias("beta"))
