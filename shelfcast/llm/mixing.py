"""Sample a corpus to match target token shares across several dimensions, using raking.

Tokens are aggregated by *cell*, a combination of dimension values such as source, language and
topic. Iterative proportional fitting rescales the cell weights one dimension at a time until all
marginals match their targets (Deming and Stephan, 1940). A weight is the sampling probability of
the cell's documents, so it is capped at 1 and the other cells absorb the shortfall.

Cells are stored in a DataFrame, so dimensions can have any cardinality, and a skewed source with a
third of all rows reduces to a few large sums. There are two equivalent execution strategies: small
cell tables are raked on the driver, and large ones with distributed aggregations and joins.
"""

import math
from collections.abc import Hashable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.frames import prepare_join_side, deduplicate_by_id, hash_uniform
from shelfcast.llm.topics import fit_topics, with_topics
from shelfcast.storage.scratch import materialize, create_small_dataframe

# Target share of the sampled tokens, by column and value. Unlisted values share the remainder.
# Each column's targets are a mapping, or a DataFrame with one row per `value` and its `share`.
Targets = Mapping[str, Mapping[Hashable, float] | DataFrame]

# Convergence tolerance for the marginals, as a fraction of the sampled tokens.
TOLERANCE = 1e-4
MAX_SWEEPS = 100_000

# This many cells take about 10 MB. Larger cell tables stay distributed.
MAX_CELLS_IN_MEMORY = 100_000


def _tokens_by_cell(
    docs: DataFrame, dimensions: Sequence[str], tokens_col: str
) -> DataFrame:
    """Sum `tokens` per observed cell, with a `cell` id and one `value_<n>` column per dimension."""
    value_cols = [F.col(name).alias(f"value_{n}") for n, name in enumerate(dimensions)]
    total_tokens = (
        F.sum(F.greatest(F.col(tokens_col), F.lit(0))).cast("double").alias("tokens")
    )
    cell_totals = docs.groupBy(*value_cols).agg(total_tokens)
    return materialize(cell_totals.withColumn("cell", F.monotonically_increasing_id()))


def _unmet_targets_error(residual: float) -> ValueError:
    return ValueError(
        f"no sample of this size meets the targets; shares stay {residual:.2%} off"
    )


def rake(
    cells: np.ndarray, tokens: np.ndarray, target_marginals: Sequence[np.ndarray]
) -> np.ndarray:
    """Fit per-cell sampling probabilities that match each dimension's target token counts."""
    weights = np.full(len(tokens), target_marginals[0].sum() / tokens.sum())
    for _ in range(MAX_SWEEPS):
        residual = 0.0
        for codes, target in zip(cells, target_marginals, strict=True):
            marginal = np.bincount(codes, tokens * np.minimum(weights, 1), len(target))
            residual += np.abs(marginal - target).max() / target.sum()
            factors = np.divide(
                target, marginal, out=np.ones(len(target)), where=marginal > 0
            )
            weights = np.minimum(weights * factors[codes], 1e100)
        if residual <= TOLERANCE:
            return np.minimum(weights, 1)
    raise _unmet_targets_error(residual)


def _rake_in_memory(cells: DataFrame, n_dimensions: int) -> DataFrame:
    group_cols, target_cols = (
        [f"{name}_{n}" for n in range(n_dimensions)] for name in ("group", "goal")
    )
    table = cells.select("cell", "tokens", *group_cols, *target_cols).toArrow()
    table = table.sort_by([(name, "ascending") for name in (*group_cols, "tokens")])
    group_codes, target_marginals = [], []
    for group_col, target_col in zip(group_cols, target_cols, strict=True):
        _, first_indices, codes = np.unique(
            table[group_col].to_numpy(), return_index=True, return_inverse=True
        )
        group_codes.append(codes)
        target_marginals.append(table[target_col].to_numpy()[first_indices])
    probabilities = rake(
        np.array(group_codes), table["tokens"].to_numpy(), target_marginals
    )
    rates = pa.table({"cell": table["cell"], "probability": probabilities})
    return cells.join(F.broadcast(cells.sparkSession.createDataFrame(rates)), "cell")


def _rake_partitioned(
    cells: DataFrame, n_dimensions: int, token_share: float
) -> DataFrame:
    """Run a distributed `rake`, storing cell weights as one scaling factor per dimension group."""
    factors: dict[int, DataFrame] = {}

    def compute_probabilities() -> DataFrame:
        joined = cells
        for n, factor_df in factors.items():
            joined = joined.join(factor_df, f"group_{n}")
        weight = math.prod(
            (F.col(f"factor_{n}") for n in factors), start=F.lit(token_share)
        )
        return joined.withColumn("probability", F.least(weight, F.lit(1.0)))

    marginal = F.sum(F.col("tokens") * F.col("probability"))
    for _ in range(MAX_SWEEPS):
        residual = 0.0
        for n in range(n_dimensions):
            target = F.first(f"goal_{n}")
            previous_factor = F.first(f"factor_{n}") if n in factors else 1.0
            factor = (
                F.when(marginal > 0, target / marginal).otherwise(1.0) * previous_factor
            )
            aggregates = F.least(factor, F.lit(1e100)), F.abs(marginal - target)
            group_stats = (
                compute_probabilities().groupBy(f"group_{n}").agg(*aggregates, target)
            )
            group_stats = materialize(
                group_stats.toDF(f"group_{n}", f"factor_{n}", "gap", "goal")
            )
            residual += group_stats.agg(F.max("gap") / F.sum("goal")).first()[0]
            factors[n] = group_stats.drop("gap", "goal")
        if residual <= TOLERANCE:
            return compute_probabilities()
    raise _unmet_targets_error(residual)


def tempered_targets(
    docs: DataFrame,
    dimensions: Sequence[str],
    token_share: float,
    exponent: float = 0.5,
    tokens_col: str = "n_tokens",
) -> dict[str, DataFrame]:
    """Compute target shares that upweight rare values and are always feasible at `token_share`.

    The targets are the marginals of a mixture that weights each cell by its token count raised to
    `exponent`, capped at the tokens available. Returns a (`value`, `share`) DataFrame per dimension.
    """
    cells = _tokens_by_cell(deduplicate_by_id(docs), dimensions, tokens_col)
    available = F.col("tokens")
    weight = F.when(available > 0, available**exponent).otherwise(0.0)

    # Redistribute the shortfall of capped cells to the others until no more cells hit their cap.
    scale = 0.0
    while True:
        is_capped = weight * scale >= available
        sums = map(
            F.sum, (available, F.when(is_capped, available), F.when(~is_capped, weight))
        )
        total_tokens, capped_tokens, uncapped_weight = (
            x or 0.0 for x in cells.agg(*sums).first()
        )
        budget = token_share * total_tokens
        if not uncapped_weight or (budget - capped_tokens) / uncapped_weight <= scale:
            break
        scale = (budget - capped_tokens) / uncapped_weight
    share = (F.sum(F.least(available, weight * scale)) / (budget or 1.0)).alias("share")
    return {
        name: cells.groupBy(F.col(f"value_{n}").alias("value")).agg(share)
        for n, name in enumerate(dimensions)
    }


def _with_targets(cells: DataFrame, targets: Targets, budget: float) -> DataFrame:
    """Add a group key `group_<n>` and its target token count `goal_<n>` for each dimension."""
    for n, shares in enumerate(targets.values()):
        value = F.col(f"value_{n}")
        if not isinstance(shares, DataFrame):
            schema = f"value {cells.schema[f'value_{n}'].dataType.simpleString()}, share double"
            shares = create_small_dataframe(cells.sparkSession, shares.items(), schema)
        min_share, total_share = (
            x or 0.0 for x in shares.agg(F.min("share"), F.sum("share")).first()
        )
        if not (min_share > -1e-9 and total_share < 1 + 1e-9):
            raise ValueError("target shares must not be negative, and sum to at most 1")
        group_key = F.when(
            F.col("share").isNotNull(), F.to_json(F.struct(value))
        ).otherwise("others")
        target = budget * F.greatest(
            F.coalesce("share", F.lit(1 - total_share)), F.lit(0.0)
        )
        cells = cells.join(
            shares["value", "share"], value.eqNullSafe(F.col("value")), "left"
        )
        cells = cells.withColumns({f"group_{n}": group_key, f"goal_{n}": target}).drop(
            "value", "share"
        )
    return materialize(cells)


def _shortfall(cells: DataFrame, n_dimensions: int, budget: float) -> float:
    """Return the largest unavoidable shortfall of any dimension, as a fraction of the budget."""
    targets = (
        F.struct(
            F.lit(n).alias("n"),
            *(F.col(f"{x}_{n}").alias(x) for x in ("group", "goal")),
        )
        for n in range(n_dimensions)
    )
    groups = cells.select("tokens", F.inline(F.array(*targets))).groupBy("n", "group")
    achievable = groups.agg(F.least(F.sum("tokens"), F.first("goal")).alias("tokens"))
    return (
        1
        - min(tokens for _, tokens in achievable.groupBy("n").sum("tokens").collect())
        / budget
    )


def mix_to_targets(
    docs: DataFrame,
    targets: Targets,
    token_share: float,
    tokens_col: str = "n_tokens",
    seed: int = 0,
) -> DataFrame:
    """Sample `token_share` of all tokens so that, in expectation, every target share is met.

    Null is a regular dimension value and may have a target. Null or negative token counts are
    treated as 0; if the corpus has no tokens, every probability is `token_share`. Sampling is
    without replacement, and infeasible targets raise `ValueError`. A document's random draw depends
    only on its id and the seed.

    Returns the documents with their sampling `probability` and a `sampled` flag. Invalid and
    duplicate rows follow the package-level conventions.
    """
    if not (0 < token_share <= 1 and targets):
        raise ValueError(
            "token_share must be in (0, 1], and some column must have targets"
        )
    docs = deduplicate_by_id(docs)
    cells = _tokens_by_cell(docs, list(targets), tokens_col)
    n_cells, total_tokens = cells.agg(F.count("*"), F.sum("tokens")).first()
    budget = token_share * (total_tokens or 0.0)
    cells = _with_targets(cells, targets, budget)
    if not budget:
        cells = cells.withColumn("probability", F.lit(float(token_share)))
    elif (shortfall := _shortfall(cells, len(targets), budget)) > TOLERANCE:
        raise _unmet_targets_error(shortfall)
    elif n_cells <= MAX_CELLS_IN_MEMORY:
        cells = _rake_in_memory(cells, len(targets))
    else:
        cells = _rake_partitioned(cells, len(targets), token_share)

    value_cols = {name: f"value_{n}" for n, name in enumerate(targets)}
    docs, rates = docs.drop("probability"), prepare_join_side(
        cells.select(*value_cols.values(), "probability")
    )
    join_condition = [
        docs[name].eqNullSafe(rates[value_col])
        for name, value_col in value_cols.items()
    ]
    docs_with_rates = docs.join(rates, join_condition).select(
        docs["*"], rates["probability"]
    )
    return docs_with_rates.withColumn(
        "sampled", hash_uniform("doc_id", F.lit(seed)) < F.col("probability")
    )


def balance_corpus(
    docs: DataFrame, token_share: float = 0.6, n_topics: int = 8
) -> DataFrame:
    """Sample raw documents to tempered source, language and topic shares, counting words as tokens.

    Returns `doc_id`, `source`, `lang`, `topic`, `n_tokens`, `probability` and `sampled` per document.
    """
    dimensions = ["source", "lang", "topic"]
    metadata = with_topics(docs, fit_topics(docs, n_topics)).select(
        "doc_id", *dimensions, "n_words"
    )
    metadata = materialize(metadata.withColumnRenamed("n_words", "n_tokens"))
    return mix_to_targets(
        metadata, tempered_targets(metadata, dimensions, token_share), token_share
    )
