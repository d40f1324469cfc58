"""Mix sources to target weights using pivotal sampling (Deville and Tille, 1998).

A source sampled at 1.4 times its word count contributes every document once, plus a second copy
with probability 0.4. Sampling those copies independently would make the total vary around the
target. Instead, each pivotal step pairs two undecided documents and transfers probability mass,
measured in words, in a random direction until one is selected or rejected. A step preserves each
document's expected copies and the pair's total mass, so a source misses its target by at most half
the size of its last undecided document.

The steps form a tree aggregation in which each node passes one undecided document to its parent.
The implementation uses only Spark SQL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewing.llm import corpus
from latewing.operators.lookup import join_lookup
from latewing.operators.ranking import with_rank
from latewing.sources.staging import stage

# Number of children per tree node, and approximate number of documents per leaf.
FAN_IN = 128

# ``held`` gains mass with the probability that preserves both documents' expected values.
_PIVOTAL_STEP_SQL = """
    CASE WHEN next.draw * (least(held.size, {pot}) - greatest(0D, {pot} - next.size))
              < held.mass - greatest(0D, {pot} - next.size)
        THEN if({pot} >= held.size,
                struct(next.doc_id, next.size, {pot} - held.size AS mass,
                       array_append(held.won, held.doc_id) AS won),
                struct(held.doc_id, held.size, {pot} AS mass, held.won))
        ELSE if({pot} >= next.size,
                struct(held.doc_id, held.size, {pot} - next.size AS mass,
                       array_append(held.won, next.doc_id) AS won),
                struct(next.doc_id, next.size, {pot} AS mass, held.won))
    END
""".format(pot="(held.mass + next.mass)")

_PIVOTAL_SAMPLING_SQL = f"""
    aggregate(
        slice(entrants, 2, size(entrants)),
        struct(entrants[0].doc_id AS doc_id, entrants[0].size AS size, entrants[0].mass AS mass,
               CAST(array() AS array<bigint>) AS won),
        (held, next) -> {_PIVOTAL_STEP_SQL})
"""


def cyclic_weights(docs: DataFrame, cycle: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    ranked = with_rank(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "rank"
    )
    index = ((F.col("rank") - 1) % len(cycle)).cast("int")
    return ranked.select(
        "source", F.get(F.lit(list(map(float, cycle))), index).alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each ``doc_id`` to include in the mix.

    A budget of ``total_share`` times the total word count is allocated to sources by ``weight``.
    Each source is capped at ``max_copies`` times its own word count, and any excess is
    redistributed to the others. The output also includes the document's ``size`` in words and its
    source's ``source_size`` and ``target``. The result is deterministic for given ids, sizes,
    sources and seed, regardless of partitioning.

    A null source is treated as its own source. Sources without a positive weight contribute
    nothing. Null or empty text has size 0 and is excluded from pivotal sampling. Rows are
    deduplicated by id, and null ids are dropped. Other columns are ignored. Empty input produces
    empty output.
    """
    sizes = stage(
        corpus.deduplicate_by_key(docs).select(
            F.col("doc_id").cast("bigint"),
            _source_key(),
            corpus.count_words(corpus.text_or_empty()).alias("size"),
        )
    ).rows
    sources = stage(_source_targets(sizes, weights, total_share, max_copies))
    rate = F.zeroifnull(F.try_divide("target", "source_size"))
    with_targets = join_lookup(
        sizes, sources, on=["source"], take=["n_docs", "source_size", "target"]
    )

    n_leaves = F.ceil(F.col("n_docs") / FAN_IN)
    undecided = with_targets.select(
        "source",
        F.pmod(F.xxhash64("doc_id", F.lit(seed)), n_leaves).alias("node"),
        "doc_id",
        "size",
        ((rate - F.floor(rate)) * F.col("size")).alias("mass"),
    ).filter("mass > 0")
    max_leaves = sources.rows.agg(F.max(n_leaves)).first()[0] or 1
    selected = _sample_fractional_copies(undecided, max_leaves, seed).withColumn(
        "extra", F.lit(1)
    )
    copies = F.floor(rate) + F.zeroifnull("extra")
    # The selected ids grow with the corpus, so use a sort-merge join rather than a broadcast.
    return with_targets.join(selected.hint("merge"), "doc_id", "left").select(
        "doc_id", "size", "source_size", "target", copies.alias("copies")
    )


def mix_sources(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Replicate each document according to ``plan_mix``, with its id and all columns unchanged."""
    copy_counts = (
        plan_mix(docs, weights, **options)
        .filter("copies > 0")
        .select("doc_id", "copies")
    )
    keyed_rows = corpus.deduplicate_by_key(docs).select(
        "doc_id", F.struct("*").alias("row")
    )
    return keyed_rows.join(copy_counts, "doc_id").selectExpr(
        "inline(array_repeat(row, int(copies)))"
    )


def _source_key() -> Column:
    """Build a null-safe join key from the source."""
    return F.expr("coalesce(':' || string(source), '')").alias("source")


def _source_targets(
    sizes: DataFrame, weights: DataFrame, total_share: float, max_copies: int
) -> DataFrame:
    """Compute each source's target word count by water-filling.

    The words per unit of weight are increased until the uncapped sources fill the remaining budget.
    """
    totals = sizes.groupBy("source").agg(
        F.count("*").alias("n_docs"), F.sum("size").alias("source_size")
    )
    source_weights = weights.groupBy(_source_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = stage(totals.join(source_weights, "source", "left")).rows
    weight = F.greatest("weight", F.lit(0.0))
    cap = F.col("source_size") * max_copies

    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight > cap
        remaining_budget, uncapped_weight = sources.agg(
            total_share * F.sum("source_size")
            - F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or remaining_budget / uncapped_weight <= words_per_weight
        ):
            return sources.withColumn("target", F.least(weight * words_per_weight, cap))
        words_per_weight = remaining_budget / uncapped_weight


def _sample_fractional_copies(
    undecided: DataFrame, n_nodes: int, seed: int
) -> DataFrame:
    """Return the ``doc_id`` of each document whose fractional copy is rounded up."""
    selected = []
    while True:
        hash_bits = F.xxhash64("doc_id", F.lit(seed), F.lit(len(selected)))
        draw = (F.shiftrightunsigned(hash_bits, 11) / 2.0**53).alias("draw")
        candidates = F.sort_array(
            F.collect_list(F.struct("doc_id", "size", "mass", draw))
        )
        outcomes = stage(
            undecided.groupBy("source", "node")
            .agg(candidates.alias("entrants"))
            .select("source", "node", F.expr(_PIVOTAL_SAMPLING_SQL).alias("outcome"))
        ).rows
        selected.append(outcomes.select(F.explode("outcome.won").alias("doc_id")))
        undecided = outcomes.selectExpr(
            "source", f"node DIV {FAN_IN} AS node", "outcome.*"
        )
        if n_nodes == 1:
            # A source's last undecided document cannot be paired, so round to the nearest copy.
            rounded_up = undecided.filter("2 * mass >= size").select("doc_id")
            return reduce(DataFrame.union, selected, rounded_up)
        n_nodes = -(-n_nodes // FAN_IN)
