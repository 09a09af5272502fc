"""Document fingerprints: spot signatures, compared by Jaccard likeness.

A signature is a common word (the anchor) with the chain of content words that follow it.
Running text is full of anchors, while menus, tags and other page furniture have few, so
the set of a document's signatures describes its prose. Two documents are as alike as
their sets: shared signatures over all signatures.

The likeness of two sets cannot exceed the shorter length over the longer, so the search
for similar documents parts them by set length and compares only sets of near lengths, and
every comparison looks at the lengths before the sets. All of it is Spark expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Common words of English, French, German and Spanish that run through any prose.
ANCHORS = [
    "the", "of", "and", "to", "in", "is", "that", "by", "for", "are", "as",
    "le", "la", "les", "de", "des", "et", "est", "un", "une", "dans", "que",
    "der", "die", "das", "und", "ist", "den", "von", "zu", "mit", "auf", "nicht",
    "el", "los", "las", "del", "es", "una", "por", "con", "para", "se",
]
#: Content words in a chain, and how many words after the anchor may hold them.
CHAIN, REACH = 2, 6


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def signatures(text: str | Column = "text") -> Column:
    """The sorted distinct signatures of a text, as 32-bit numbers.

    A text without anchors has one signature, all of its words. One without words, or a
    missing one, has none.
    """
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    words = F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")

    def number(words: Column) -> Column:
        return F.xxhash64(words).bitwiseAND(F.lit(0xFFFFFFFF))

    def spot(words: Column) -> Column:
        def chain(word: Column, i: Column) -> Column:
            content = F.filter(F.slice(words, i + 2, F.lit(REACH)), lambda w: ~w.isin(ANCHORS))
            return F.when(word.isin(ANCHORS), number(F.array_join(F.concat(F.array(word), F.slice(content, 1, CHAIN)), " ")))

        found = F.array_compact(F.transform(words, chain))
        return F.when(F.size(found) > 0, F.array_sort(F.array_distinct(found))).when(
            F.element_at(words, 1) == "", F.array().cast("array<bigint>")).otherwise(F.array(number(F.array_join(words, " "))))

    return _let(words, spot)


def as_string(found: Column) -> Column:
    """A fingerprint to store: the signatures in hex, rising, with spaces between."""
    return F.array_join(F.transform(found, F.hex), " ")


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard likeness of two signature sets; 0 if their lengths alone rule out ``least``.

    Two empty sets are alike (1), an empty and a filled one are not (0).
    """
    shorter, longer = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b))
    return (
        F.when(longer == 0, F.lit(1.0))
        .when((shorter == 0) | (shorter < longer * F.lit(least)), F.lit(0.0))
        .otherwise(_let(shared, lambda n: n / (F.size(a) + F.size(b) - n)))
    )


def similar_fingerprints(docs: DataFrame, least: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """Documents by fingerprint, and the pairs of different fingerprints that are alike.

    From (doc_id, text) to (doc_id, class_id) for every document with a fingerprint, where
    ``class_id`` is the smallest id with that fingerprint, and (a, b, likeness) for classes
    with a likeness of at least ``least``. Copies are thus never paired with each other.

    Sets are parted into bands of length in which the shortest is ``least`` times the
    longest, so only a band and the next can match. Within these, sets that are alike
    share one of their rarest signatures: a set of n needs only the first
    n - ceil(least * n) + 1 by rising frequency.
    """
    sets = docs.select("doc_id", signatures().alias("found")).filter(F.size("found") > 0)
    classes = sets.groupBy("found").agg(F.min("doc_id").alias("class_id"))
    members = sets.join(classes, "found").select("doc_id", "class_id")

    spots = classes.select("class_id", F.size("found").alias("n"), F.explode("found").alias("signature"))
    common = spots.groupBy("signature").agg(F.count("*").alias("uses")).filter("uses > 1")
    rarest = Window.partitionBy("class_id").orderBy(F.coalesce("uses", F.lit(1)), "signature")
    needed = F.col("n") - F.ceil(F.col("n") * least) + 1
    band = F.floor(F.log(F.col("n").cast("double")) / math.log(1 / least))
    keys = (
        spots.join(common, "signature", "left").withColumn("rank", F.row_number().over(rarest))
        .filter((F.col("rank") <= needed) & F.col("uses").isNotNull())
        .select("signature", band.alias("band"), "class_id", "n")
    )
    near = keys.select("signature", F.explode(F.array(F.col("band"), F.col("band") + 1)).alias("band"),
                       F.col("class_id").alias("a"), F.col("n").alias("n_a"))
    pairs = (
        near.join(keys.withColumnsRenamed({"class_id": "b", "n": "n_b"}), ["signature", "band"])
        .filter("(n_a < n_b or (n_a = n_b and a < b))").filter(F.col("n_a") >= F.col("n_b") * least)
        .select("a", "b").distinct()
    )
    left, right = (classes.select(F.col("class_id").alias(k), F.col("found").alias(f"set_{k}")) for k in "ab")
    compared = pairs.join(left, "a").join(right, "b").select(
        "a", "b", likeness(F.col("set_a"), F.col("set_b"), least).alias("likeness"))
    return members, compared.filter(F.col("likeness") >= least)
