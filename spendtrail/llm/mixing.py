"""Mix sources to target weights by allocating token blocks with Sainte-Lague apportionment.

Uses only built-in DataFrame functions, and does not assume that there are few sources or that a source fits in one task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendtrail.llm.texts import variant, word_count
from spendtrail.operators.ordering import (
    RunningAggregate,
    row_number,
    with_running_aggregates,
)
from spendtrail.operators.skew import SkewAwareLookup
from spendtrail.workspace import materialize_to_parquet

_WORD_WITH_LEADING_SPACE = r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]*+"


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `weight_cycle`, with sources sorted by code point, nulls last."""
    ranked = with_running_aggregates(
        docs.select("source").distinct(),
        [],
        [F.asc_nulls_last("source")],
        place=row_number(),
    )
    weights = F.lit([float(weight) for weight in weight_cycle])
    return ranked.select(
        "source",
        weights[((F.col("place") - 1) % len(weight_cycle)).cast("int")].alias("weight"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.5,
    max_epochs: int = 2,
    block_tokens: int = 64,
    shard_docs: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Compute how many tokens (words) to sample from each document.

    1. A budget of `total_share` times the corpus size is split among the sources by `weights` (`source`, `weight`).
       Each target is capped at `max_epochs` times its source's size, and the excess is redistributed.
    2. The total is divided into blocks of `block_tokens`, apportioned to sources by target with the Sainte-Lague method.
    3. Each source is hashed into shards of about `shard_docs` documents, and its blocks are apportioned the same way.
    4. Each shard concatenates its documents in an order determined by `seed`, once per epoch, and takes its quota of
       blocks from the start. At most one document per shard is truncated, and none is repeated before all are used.

    Returns one row per input row: `doc_id`, `source`, `variant` (a checksum of the text), `size`, `source_size`,
    `target`, `shard`, `shard_blocks` and `taken` (tokens sampled over all epochs). Input order does not affect the result.

    A null text has size 0, and a null source is treated as a regular source. A source without a positive weight gets
    no tokens; one with several weights uses the maximum. Duplicate rows and rows with null ids are treated as regular
    documents. Empty input returns an empty result.
    """
    if total_share < 0 or min(max_epochs, block_tokens, shard_docs) < 1:
        raise ValueError(
            "total_share must not be negative, and epochs, blocks and shards must be at least 1"
        )
    doc_sizes = docs.select(
        "doc_id", "source", variant().alias("variant"), word_count("text").alias("size")
    )
    keyed_sizes = materialize_to_parquet(
        doc_sizes.withColumn("key", _source_sort_key()), "sizes"
    )
    source_totals = keyed_sizes.groupBy("key").agg(
        F.sum("size").alias("source_size"),
        F.ceil(F.count("*") / shard_docs).alias("shards"),
    )
    source_weights = weights.groupBy(_source_sort_key().alias("key")).agg(
        F.max(F.col("weight").cast("double")).alias("weight")
    )
    weighted_sources = source_totals.join(source_weights, "key", "left").withColumn(
        "weight", F.greatest("weight", F.lit(0.0))
    )
    targets, total_tokens, num_sources = _with_targets(
        materialize_to_parquet(weighted_sources, "sources"), total_share, max_epochs
    )
    num_blocks = F.lit(round(total_tokens / block_tokens))
    source_lookup = SkewAwareLookup(
        apportion(
            targets,
            [],
            "key",
            F.col("target"),
            F.lit(total_tokens),
            F.lit(num_sources),
            num_blocks,
        ),
        "key",
    )

    hashed = source_lookup.join_to(keyed_sizes).withColumn(
        "draw", F.xxhash64(F.lit(seed), "doc_id", "variant")
    )
    sharded = hashed.withColumn("shard", F.pmod("draw", "shards")).withColumnRenamed(
        "seats", "source_blocks"
    )
    by_shard = sharded.groupBy("key", "source_size", "shards", "source_blocks", "shard")
    shard_sizes = by_shard.agg(F.sum("size").alias("length"))
    apportion_cols = map(F.col, ("length", "source_size", "shards", "source_blocks"))
    quotas = apportion(
        materialize_to_parquet(shard_sizes, "shards"), ["key"], "shard", *apportion_cols
    )
    quotas = materialize_to_parquet(
        quotas.selectExpr("key", "shard", "length", "seats AS shard_blocks"), "quotas"
    )

    # Duplicate rows have the same hash, so collapse them for the running sum and explode them again afterwards.
    output_cols = [
        "doc_id",
        "source",
        "variant",
        "size",
        "source_size",
        "target",
        "shard",
    ]
    distinct_docs = (
        sharded.groupBy("key", "draw", *output_cols)
        .agg(F.count("*").alias("copies"))
        .join(quotas, ["key", "shard"])
    )
    shard_window = Window.partitionBy("key", "shard").orderBy(
        "draw", "doc_id", "variant", "size"
    )
    with_offsets = distinct_docs.withColumn(
        "reached", F.sum(F.col("size") * F.col("copies")).over(shard_window)
    )
    exploded = with_offsets.withColumn("copy", F.expr("explode(sequence(1L, copies))"))
    remaining_tokens = F.col("shard_blocks") * block_tokens - (
        F.col("reached") - F.col("copy") * F.col("size")
    )
    tokens_per_epoch = (
        F.greatest(
            F.least(remaining_tokens - epoch * F.col("length"), "size"), F.lit(0)
        )
        for epoch in range(max_epochs)
    )
    return exploded.select(
        *output_cols, "shard_blocks", sum(tokens_per_epoch).alias("taken")
    )


def round_to_documents(plan: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Round `taken` in `plan` to the nearest whole number of copies of each document.

    A source is left unrounded only if rounding would miss its target by more than both the original error and
    `tolerance` times the target, for example when one long document makes up most of the source.
    """
    rounded_tokens = F.expr("if(size > 0, (2 * taken + size) div (2 * size) * size, 0)")
    rounded_plan = materialize_to_parquet(
        plan.withColumns({"key": _source_sort_key(), "whole": rounded_tokens}), "plan"
    )
    planned_error, rounded_error = (
        F.abs(F.sum(col_name) - F.max("target")) for col_name in ("taken", "whole")
    )
    within_tolerance = rounded_error <= F.greatest(
        planned_error, tolerance * F.max("target")
    )
    source_lookup = SkewAwareLookup(
        rounded_plan.groupBy("key").agg(within_tolerance.alias("is_near")), "key"
    )
    return (
        source_lookup.join_to(rounded_plan)
        .withColumn("taken", F.expr("if(is_near, whole, taken)"))
        .select(plan.columns)
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return one row for each copy of a document that `plan` samples, with the columns of `docs`.

    For a partial copy, `text` is truncated after the last sampled word. Unsampled documents are dropped.
    Rows with the same id, source and text take their other columns from an arbitrary one of those rows.
    """
    key_cols = ["doc_id", "source", "variant"]
    join_key = F.struct("doc_id", "source", variant().alias("variant")).alias(
        "identity"
    )
    distinct_docs = docs.groupBy(join_key).agg(F.any_value(F.struct("*")).alias("row"))
    samples = plan.filter("taken > 0").select(
        F.struct(*key_cols).alias("identity"),
        "size",
        F.expr("explode(sequence(taken, 1L, -size))").alias("left"),
    )
    words = F.regexp_extract_all("row.text", F.lit(_WORD_WITH_LEADING_SPACE), 0)
    truncated_text = F.array_join(F.slice(words, 1, F.col("left").cast("int")), "")
    text = F.when(F.col("left") < F.col("size"), truncated_text).otherwise(
        F.col("row.text")
    )
    return (
        distinct_docs.join(samples, "identity")
        .select(F.col("row").withField("text", text).alias("row"))
        .select("row.*")
    )


def apportion(
    df: DataFrame,
    group_cols: Sequence[str],
    id_col: str,
    weight: Column,
    total_weight: Column,
    group_size: Column,
    total_units: Column,
) -> DataFrame:
    """Add `seats`: each row's integer share of its group's units by the Sainte-Lague method (weight / 1, 3, 5, ...).

    `total_weight`, `group_size` and `total_units` are the group's sum of weights, its row count (or an upper bound)
    and the number of units to allocate. Ties go to the smaller `id_col`. Rounding with a slightly too large and a
    slightly too small divisor bounds the result, so only about two quotients per row are ranked, regardless of the
    number of units.
    """

    def round_share(units: Column) -> Column:
        return F.floor(
            F.coalesce(F.try_divide(weight, total_weight), F.lit(0.0))
            * F.greatest(units, F.lit(0))
            + 0.5
        )

    with_bounds = df.withColumns(
        {
            "_sure": round_share(total_units - group_size),
            "_most": round_share(total_units + group_size),
        }
    )
    # The candidate with `_claim` equal to `_sure` represents all units guaranteed by the lower bound.
    candidates = with_bounds.withColumn(
        "_claim", F.explode(F.sequence("_sure", "_most"))
    )
    above_lower_bound = F.col("_claim") > F.col("_sure")
    candidates = candidates.withColumns(
        {
            "_quotient": F.when(
                above_lower_bound, weight / (2 * F.col("_claim") - 1)
            ).otherwise(float("inf")),
            "_worth": F.when(above_lower_bound, 1).otherwise(F.col("_sure")),
        }
    )
    ranked = with_running_aggregates(
        candidates,
        group_cols,
        [F.desc("_quotient"), id_col],
        _given=RunningAggregate(F.sum, F.col("_worth")),
    )
    allocated_units = F.when(F.col("_given") <= total_units, F.col("_worth")).otherwise(
        0
    )
    return ranked.groupBy(*df.columns).agg(F.sum(allocated_units).alias("seats"))


def _source_sort_key() -> Column:
    """Return a non-null key that sorts like `source` with nulls last."""
    return F.coalesce(
        F.concat(F.lit("="), F.col("source").cast("string")), F.lit("null")
    )


def _with_targets(
    sources: DataFrame, total_share: float, max_epochs: int
) -> tuple[DataFrame, float, int]:
    """Return `sources` with a `target` token count, along with the sum of the targets and the number of sources."""
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    tokens_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = cap <= weight * tokens_per_weight
        num_sources, corpus_tokens, num_capped, capped_tokens, uncapped_weight = (
            sources.agg(
                F.count("*"),
                F.sum("source_size"),
                F.count_if(is_capped),
                F.sum(F.when(is_capped, cap)),
                F.sum(F.when(~is_capped, weight)),
            ).first()
        )
        budget = total_share * (corpus_tokens or 0)
        capped_tokens = capped_tokens or 0.0
        if num_capped <= prev_num_capped or not uncapped_weight:
            return (
                sources.withColumn("target", F.least(cap, weight * tokens_per_weight)),
                budget if uncapped_weight else capped_tokens,
                num_sources,
            )
        tokens_per_weight = (budget - capped_tokens) / uncapped_weight
        prev_num_capped = num_capped
