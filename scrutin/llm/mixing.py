"""Mixing sources to target weights.

Every source gets a budget of words in proportion to its weight, at most
``cap`` times what it holds. Its documents are put in a hash-random order and
taken from the start until the budget is spent; a budget beyond the source's
size takes whole passes first. The order comes from a range sort, so a source
of any size is spread over many tasks, and the words before each document are
a prefix sum over partition totals.

Rows with a null source form a source of their own, ordered last. A document
without words is never taken. Repeated rows count like any others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scrutin.functions.ranking import global_rank
from scrutin.session import ensure_checkpoint_dir

WORDS = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Words of a text, separated by ASCII white space (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), cap: float = 3.0) -> DataFrame:
    """Add ``target`` to a table of ``source, source_size``.

    Sources in code point order take the weights in turn. Together they get
    the sum of all sizes; a source stops at ``cap`` times its own size and the
    others share the excess by weight, until none is above its limit.
    """
    ranked = global_rank(sizes, [F.col("source").isNull(), F.col("source")], "_place")
    turn = F.pmod(F.col("_place") - 1, F.lit(len(weights)))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))
    ranked = ranked.select("source", "source_size", weight.alias("_weight"), (F.col("source_size") * cap).alias("_limit"))
    total = ranked.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    share, full = 0.0, -1
    while True:
        at_limit = F.col("_limit") <= F.col("_weight") * share
        row = ranked.agg(
            F.count_if(at_limit).alias("full"),
            F.coalesce(F.sum(F.when(at_limit, F.col("_limit"))), F.lit(0.0)).alias("spent"),
            F.coalesce(F.sum(F.when(~at_limit, F.col("_weight"))), F.lit(0.0)).alias("open"),
        ).first()
        if row["full"] == full or not row["open"]:
            break
        full, share = row["full"], (total - row["spent"]) / row["open"]
    target = F.least(F.col("_limit"), F.col("_weight") * share)
    return ranked.select("source", "source_size", target.alias("target"))


def mix_sources(df: DataFrame, id: str = "doc_id", source: str = "source", text: str = "text", weights: tuple[float, ...] = (1, 2, 3), cap: float = 3.0, seed: int = 0) -> DataFrame:
    """How many words the mix takes of each document.

    Returns ``<id>, source, size, source_size, target, taken``, one row per
    input row; ``taken`` counts repeats. A source's ``taken`` words add up to
    its target, rounded: the document at the cut gives only its first words.
    """
    ensure_checkpoint_dir(df.sparkSession)
    rows = df.select(F.col(id).alias("_id"), F.col(source).alias("source"), word_count(text).alias("size"))
    rows = rows.withColumn("_key", F.xxhash64(F.lit(seed), "_id"))
    order = ["source", "_key", "_id", "size"]
    dealt = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    dealt = dealt.select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_at")).checkpoint()

    parts = dealt.groupBy("source", "_part").agg(F.sum("size").alias("_words"))
    earlier = Window.partitionBy("source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("source", "_part", F.coalesce(F.sum("_words").over(earlier), F.lit(0)).alias("_offset"))
    targets = source_targets(dealt.groupBy("source").agg(F.sum("size").alias("source_size")), weights, cap)

    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    parts = parts.join(targets, same(parts, targets)).drop(targets["source"])
    within = Window.partitionBy("source", "_part").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    dealt = dealt.withColumn("_before", F.coalesce(F.sum("size").over(within), F.lit(0)))
    out = dealt.join(parts, same(dealt, parts) & (dealt["_part"] == parts["_part"])).drop(parts["source"], parts["_part"])

    budget = F.round("target").cast("bigint")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("bigint")
    rest = budget - passes * F.col("source_size") - F.col("_offset") - F.col("_before")
    taken = passes * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))
    return out.select(F.col("_id").alias(id), "source", "size", "source_size", "target", taken.cast("bigint").alias("taken"), "_key")


def repeat_documents(df: DataFrame, id: str = "doc_id", source: str = "source", text: str = "text", **options) -> DataFrame:
    """The mixed corpus: whole documents, each as often as the mix takes it.

    The document at a source's cut stays if the mix takes over half of it.
    Every source's cut is one position of its order, so the texts themselves
    are never sorted or shuffled: each row is compared with its source's cut.
    Columns are those of ``df``.
    """
    plan = mix_sources(df, id, source, text, **options).where("size > 0")
    copies = F.floor(F.col("taken") / F.col("size") + F.lit(0.5 - 1e-12)).cast("int")
    place = F.struct("_key", F.col(id).alias("_id"))
    plan = plan.select("source", copies.alias("_n"), place.alias("_place"))
    # Copies fall by one at most along a source's order: at the cut.
    cuts = plan.groupBy(F.col("source").alias("_source")).agg(F.min("_n").alias("_least"), F.max("_n").alias("_most"), F.max_by("_place", F.struct("_n", "_place")).alias("_cut"))
    seed = F.lit(options.get("seed", 0))
    own = F.struct(F.xxhash64(seed, F.col(id)).alias("_key"), F.col(id).alias("_id"))
    joined = df.join(cuts, df[source].eqNullSafe(cuts["_source"])).where(word_count(df[text]) > 0)
    times = F.when(own <= F.col("_cut"), F.col("_most")).otherwise(F.col("_least"))
    return joined.withColumn("_again", F.explode(F.array_repeat(F.lit(0), times))).select(*[df[c] for c in df.columns])
