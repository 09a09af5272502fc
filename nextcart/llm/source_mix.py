"""Temperature mixing: how much of each source a model sees, and in which order.

A source's weight is its share of all tokens, raised to an exponent and normalised. At 1
sources count by size; towards 0 they count ever more alike. The exponent is bisected until
the weights are as even as the target entropy asks, or, if that comes first, until the
smallest source would be repeated more than the limit allows.

The token budget is the least at which every document is seen: the source with the
largest surplus is read once, the others in as many passes as their weights ask for, the
last pass up to where the budget ends. Each pass is a permutation of its own. The stream
is dealt into blocks in which all sources keep their weights, in random order, so blocks
may be read one after the other, or by different workers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextcart.llm.common import BLANKS, scratch, whole_text, written

#: Of the highest entropy that the sources could have, the share to reach.
TARGET_EVENNESS = 0.9
#: How often a document may be seen, at most.
MOST_PASSES = 2.0
BLOCK_TOKENS = 50_000_000
#: Exponents tried in one pass over the sources: four steps of bisection at once.
TRIED = 16
ROUNDS = 6
#: Documents among which the end of a source's last pass is searched.
STRETCH = 10_000


def count_words(text: str = "text") -> Column:
    """Words plus one, for the end of the document: a stand-in for tokens that needs no tokenizer."""
    return F.regexp_count(whole_text(text), F.lit(f"[^{BLANKS}]+")).cast("long") + 1


def find_exponent(sources: DataFrame, evenness: float = TARGET_EVENNESS, most_passes: float = MOST_PASSES) -> float:
    """The exponent for sources (source, tokens): the largest that is even enough, or the least that repeats too little."""
    total, n, least, most = sources.agg(
        F.sum("tokens"), F.count("*"), F.min("tokens"), F.max("tokens")).first()
    if not n or least == most:
        return 1.0
    share = F.col("tokens") / F.lit(float(total))

    def entropy_reached(exponents: list[float]) -> list[bool]:
        sums = []
        for a in exponents:
            weight = F.pow(share, F.lit(a))
            sums += [F.sum(weight), F.sum(weight * F.log(share))]
        row = sources.agg(*[s.alias(f"s{i}") for i, s in enumerate(sums)]).selectExpr(
            *[f"ln(s{2 * i}) - {a!r} * s{2 * i + 1} / s{2 * i} >= {evenness!r} * ln({n}) - 1e-9" for i, a in enumerate(exponents)])
        return list(row.first())

    def repeats_little(exponents: list[float]) -> list[bool]:
        # The largest source is read once; the smallest has the most passes.
        return [(most / least) ** (1 - a) <= most_passes for a in exponents]

    def bisect(holds, low: float, high: float, rising: bool) -> float:
        """Where ``holds`` changes: from false to true if rising, else from true to false."""
        for _ in range(ROUNDS):
            step = (high - low) / TRIED
            tried = [low + step * i for i in range(1, TRIED)]
            below = sum(h != rising for h in holds(tried))
            low, high = low + step * below, low + step * (below + 1)
        return high if rising else low

    even = 1.0 if entropy_reached([1.0])[0] else bisect(entropy_reached, 0.0, 1.0, rising=False)
    few = 0.0 if repeats_little([0.0])[0] else bisect(repeats_little, 0.0, 1.0, rising=True)
    return max(even, few)


def _place(seed: int, pass_number: Column, of: str = "") -> Column:
    """Where in [0, 1) a document stands in a pass; the order of these is the pass's permutation."""
    row = F.coalesce(F.col(f"{of}doc_id").cast("string"), F.col(f"{of}text"))
    return F.xxhash64(F.lit(seed), pass_number.cast("long"), row).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))


def mix_sources(docs: DataFrame, seed: int, tokens: Column | None = None, evenness: float = TARGET_EVENNESS,
                most_passes: float = MOST_PASSES, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Documents (doc_id, text, source, ...) once per pass that shows them, with ``_mix``.

    ``_mix`` holds ``weight`` of the source, ``pass`` from 0, ``block`` from 0, and ``place``,
    the order within the block. Every document is in pass 0. Documents without a source
    form one source; those without an id are placed by their text; repeated rows stand side
    by side. Other columns are kept, and an empty table stays empty.
    """
    folder = scratch(docs.sparkSession, "mix")
    docs = docs.drop("_mix")
    sized = written(docs.select("source", F.coalesce(F.col("doc_id").cast("string"), F.col("text")).alias("text"),
                                F.lit(None).cast("long").alias("doc_id"),
                                (count_words() if tokens is None else tokens).alias("tokens")), folder, "sized")
    sources = written(sized.groupBy("source").agg(F.sum("tokens").alias("tokens"), F.count("*").alias("n")), folder, "sources")
    exponent = find_exponent(sources, evenness, most_passes)
    total, largest = sources.agg(F.sum("tokens"), F.max("tokens")).first()
    total, largest = total or 1, largest or 1
    # Passes of a source are its weight over its share, scaled so that the largest source has one.
    passes = F.pow(F.col("tokens") / F.lit(float(largest)), F.lit(exponent - 1))
    plan = sources.select(
        F.col("source").alias("_source"), passes.alias("passes"), F.floor(passes + 1e-9).alias("full"),
        (F.col("tokens") * passes).alias("budget"), F.col("tokens").alias("held"), F.ceil(F.col("n") / STRETCH).alias("stretches"))
    budget = plan.agg(F.sum("budget")).first()[0] or 1.0
    same = F.col("source").eqNullSafe(F.col("_source"))

    # The last pass ends where its share of the budget is used up: first find the stretch of
    # the permutation in which that happens, then the document.
    left = F.col("budget") - F.col("full") * F.col("held")
    last = sized.join(plan.filter(left >= 1), same).select(
        "_source", "tokens", "stretches", left.alias("left"), _place(seed, F.col("full")).alias("place")
    ).withColumn("stretch", F.floor(F.col("place") * F.col("stretches")))
    so_far = Window.partitionBy("_source").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = last.groupBy("_source", "stretch").agg(F.sum("tokens").alias("sum"), F.first("left").alias("left")).withColumn(
        "before", F.coalesce(F.sum("sum").over(so_far), F.lit(0)))
    ending = stretches.filter("before < left and before + sum >= left").select(
        F.col("_source").alias("_ending"), F.col("stretch").alias("_stretch"), "before")
    within = Window.partitionBy("_source").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = (
        last.join(ending, F.col("_source").eqNullSafe(F.col("_ending")) & (F.col("stretch") == F.col("_stretch")))
        .withColumn("used", F.col("before") + F.sum("tokens").over(within))
        .filter("used <= left").groupBy("_source").agg(F.max("place").alias("end"))
    )
    reached = ending.join(ends.withColumnRenamed("_source", "_with_end"), F.col("_ending").eqNullSafe(F.col("_with_end")), "left").join(
        plan.select(F.col("_source").alias("_planned"), "stretches"), F.col("_ending").eqNullSafe(F.col("_planned"))
    ).select("_ending", F.coalesce("end", F.col("_stretch") / F.col("stretches") - F.lit(1e-15)).alias("end"))
    plan = written(
        plan.join(reached, F.col("_source").eqNullSafe(F.col("_ending")), "left")
        .select("_source", "passes", "full", F.coalesce("end", F.lit(-1.0)).alias("end"),
                (F.col("budget") / F.lit(budget)).alias("weight")), folder, "plan")

    blocks = max(1, round(budget / block_tokens))
    shown = F.when(_place(seed, F.col("full"), "doc.") <= F.col("end"), F.col("full")).otherwise(F.col("full") - 1)
    # The caller's columns stay in a struct of their own, so no name can clash.
    copies = docs.select(F.struct("*").alias("doc")).join(plan, F.col("doc.source").eqNullSafe(F.col("_source"))).select(
        "doc", F.explode(F.sequence(F.lit(0).cast("long"), shown)).alias("_pass"), "passes", "weight")
    # Passes follow each other, each source's spread over the whole stream.
    along = F.least((F.col("_pass") + _place(seed, F.col("_pass"), "doc.")) / F.col("passes"), F.lit(1 - 1e-12))
    return copies.select("doc.*", F.struct(
        "weight", F.col("_pass").cast("int").alias("pass"), F.floor(along * blocks).alias("block"),
        F.xxhash64(F.lit(seed), along).alias("place")).alias("_mix"))
