"""SpotSigs fingerprints, with built-in functions only.

Common words such as "the" are frequent in running prose and rare in menus and adverts. A signature
is one such anchor with the chain of content words after it, so a text's set of signatures describes
its prose. Sets are compared by Jaccard likeness, which cannot exceed the ratio of their lengths;
sets are therefore partitioned by length, and only those in neighbouring partitions are compared.
"""

import math
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dustline.functions.parsing import quote_identifier
from dustline.llm.batches import evaluate_once, doc_id_column, text_or_empty
from dustline.llm.components import find_connected_components
from dustline.sources.workspace import Workspace, materialize

# Articles, auxiliaries and other very common words of English, German, French and Spanish.
ANCHORS = frozenset(
    """a an and are as at be by for from had has have in is it of on that the this to was were with
    auf das dem den der des die ein eine für im ist mit nicht sich sind und von zu
    au avec dans de du en est et la le les par pour que qui sont sur un une
    al con del el es las los no para por se son una y""".split()
)
_SEPARATOR = r"[^\p{L}\p{M}\p{N}]+"
_FLOAT_TOLERANCE = 1e-9


def signatures(
    text: Column, anchors: Collection[str] = ANCHORS, chain_length: int = 2
) -> Column:
    """The sorted, distinct 64-bit hashes of the signatures of ``text``.

    Words are runs of letters and digits, in lower case. A chain is the next ``chain_length`` words
    that are no anchors, or as many as are left. So that every text with a word has a signature, the
    start of a text counts as an anchor, and in a text without any other a chain starts at every
    word. A null text, or one without words, has no signatures.
    """
    if chain_length < 1:
        raise ValueError("a chain needs a word")
    lowered = F.lower(F.coalesce(text, F.lit("")))
    all_words = F.array_remove(F.split(lowered, _SEPARATOR), "")

    def of_words(words: Column) -> Column:
        def if_anchor(word: Column, place: Column) -> Column:
            return F.when(word.isin(sorted(anchors)), place)

        spots = F.array_compact(F.transform(words, if_anchor))
        content = F.filter(words, lambda word: ~word.isin(sorted(anchors)))
        both = F.struct(spots.alias("spots"), content.alias("content"))
        return evaluate_once(
            both, lambda found: of_spots(words, found["spots"], found["content"])
        )

    def of_spots(words: Column, spots: Column, content: Column) -> Column:
        def signature(anchor: Column, skipped: Column) -> Column:
            return F.xxhash64(
                anchor, *(F.get(content, skipped + n) for n in range(chain_length))
            )

        # The anchor at a place, with so many anchors before it, follows the difference in content.
        anchored = F.transform(
            spots, lambda place, n: signature(F.get(words, place), place - n)
        )
        everywhere = F.transform(content, lambda _, n: signature(F.lit(""), n))
        opening = signature(F.lit(""), F.lit(0))
        return F.when(F.size(spots) > 0, F.array_append(anchored, opening)).otherwise(
            everywhere
        )

    return F.sort_array(F.array_distinct(evaluate_once(all_words, of_words)))


def serialise_signatures(signature_set: Column) -> Column:
    """A set of signatures as one string, which is equal exactly for equal sets."""
    return F.array_join(F.transform(signature_set, lambda value: F.hex(value)), " ")


def length_partition(signature_set: Column, threshold: float) -> Column:
    """A number that differs by at most one for sets whose likeness can reach ``threshold``."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    width = _FLOAT_TOLERANCE - math.log(threshold)
    return F.floor(F.log(F.greatest(F.size(signature_set), F.lit(1))) / width)


def jaccard_similarity(left: Column, right: Column, threshold: float) -> Column:
    """The Jaccard likeness of two signature sets; 1 if both are empty.

    Sets whose lengths alone put them below ``threshold`` are not intersected, and score 0.
    """
    gap = F.abs(length_partition(left, threshold) - length_partition(right, threshold))
    shorter = F.least(F.size(left), F.size(right))
    longer = F.greatest(F.size(left), F.size(right))
    jaccard = evaluate_once(
        F.size(F.array_intersect(left, right)),
        lambda shared: shared / (shorter + longer - shared),
    )
    pruned = (gap > 1) | (shorter < longer * (threshold - _FLOAT_TOLERANCE))
    return F.when(longer == 0, 1.0).when(pruned, 0.0).otherwise(jaccard)


def with_signatures(docs: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """``docs`` with the ``signatures`` of their texts. Nothing is shuffled."""
    return docs.withColumn("signatures", signatures(text_or_empty(text_col), **options))


def compare_texts(
    rows: DataFrame,
    others: Sequence[str],
    threshold: float,
    text_col: str = "text",
    **options,
) -> DataFrame:
    """Compare each row's text with those in its columns ``others``, such as earlier versions.

    The rows gain the text's ``signatures`` and, for each other column ``x``, ``x_signatures`` and
    the ``likeness`` as ``near_x``. Texts that are null or have no words are like each other and
    unlike all else. Nothing is shuffled.
    """
    sets = {
        f"{name}_signatures": signatures(text_or_empty(name), **options)
        for name in others
    }
    scores = {
        f"near_{name}": jaccard_similarity(
            F.col("signatures"), F.col(quote_identifier(signed)), threshold
        )
        for name, signed in zip(dict.fromkeys(others), sets)
    }
    own = signatures(text_or_empty(text_col), **options)
    return rows.withColumns({"signatures": own, **sets}).withColumns(scores)


def similar_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    **options,
) -> DataFrame:
    """Every row's ``doc_id`` and ``component_id``: the least id that similar texts lead to.

    Texts are similar if the likeness of their signatures reaches ``threshold``, and no such link is
    missed. Texts without words form one group. Repeated rows stay, and other columns do not; a
    group of null ids has a null ``component_id``.

    Equal sets are reduced to one. The others are first compared with the most typical member of
    each of their buckets, which unites a crowd of near copies at linear cost. Then they meet those
    members of other groups that have enough signatures left to share, so a crowd whose own parts
    keep it just below the threshold gives no pairs.
    """
    signed = with_signatures(
        docs.select(doc_id_column(id_col), text_or_empty(text_col).alias("text")),
        **options,
    )
    address = F.sha2(serialise_signatures(F.col("signatures")), 256).alias("node")
    with Workspace(docs.sparkSession, "spotsigs") as workspace:
        rows = workspace.store(signed.select("doc_id", address, "signatures"))
        sets = workspace.store(rows.drop("doc_id").dropDuplicates(["node"]))
        buckets = workspace.store(_assign_buckets(sets, threshold))

        def verified(pairs: DataFrame) -> DataFrame:
            pairs = pairs.select("a", "b").filter(F.col("a") != F.col("b")).distinct()
            both = pairs.join(sets.toDF("a", "left"), "a").join(
                sets.toDF("b", "right"), "b"
            )
            similar = (
                jaccard_similarity(F.col("left"), F.col("right"), threshold)
                >= threshold
            )
            return workspace.store(both.filter(similar).select("a", "b"))

        def grouped(members: DataFrame, links: DataFrame) -> DataFrame:
            rooted = members.join(
                find_connected_components(links, workspace), "node", "left"
            )
            return workspace.store(
                rooted.withColumn("root", F.coalesce("root", "node"))
            )

        typical = F.max_by(
            "node", F.struct(F.col("rest") / F.col("length"), "node")
        ).alias("b")
        pivots = workspace.store(buckets.filter("leads").groupBy("bucket").agg(typical))
        links = verified(buckets.withColumnRenamed("node", "a").join(pivots, "bucket"))
        links = links.union(
            verified(_find_candidate_pairs(grouped(buckets, links), threshold))
        )
        members = grouped(rows.select("doc_id", "node"), links)
        least = workspace.store(
            members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
        )
        return materialize(members.join(least, "root").select("doc_id", "component_id"))


def _assign_buckets(sets: DataFrame, threshold: float) -> DataFrame:
    """(bucket, node, length, rest, leads), such that similar sets share a bucket.

    A bucket is a signature and two neighbouring length partitions. With a set's signatures in order
    of rarity, ``rest`` counts this one and those after it: no more can be shared if this is the
    rarest that two sets share. So a set is only in the buckets whose rest can reach the threshold,
    and ``leads`` those in which it could do so as the shorter set of the two.
    """
    own = F.col("signatures")
    length = F.col("length")
    rest = F.col("rest")
    postings = sets.select(
        "node",
        F.size(own).alias("length"),
        length_partition(own, threshold).alias("partition"),
        F.explode(own).alias("signature"),
    )
    rarity = F.row_number().over(
        Window.partitionBy("node").orderBy("count", "signature")
    )
    # Rebalancing parts the count from the join, so that a common signature can be split there.
    counts = postings.groupBy("signature").count().hint("rebalance")
    rarest = (
        postings.join(counts, "signature")
        .withColumn("rest", length - rarity + 1)
        .filter(
            (rest >= length * (threshold - _FLOAT_TOLERANCE)) & (F.col("count") > 1)
        )
    )
    both = [F.xxhash64("signature", F.col("partition") + step) for step in (0, 1)]
    leads = (rest >= _min_overlap(length, length, threshold)).alias("leads")
    return rarest.select(
        F.explode(F.array(*both)).alias("bucket"), "node", length, rest, leads
    )


def _min_overlap(length: Column, other_length: Column, threshold: float) -> Column:
    """How many signatures two sets must share for their likeness to reach ``threshold``."""
    return (length + other_length) * (threshold / (1 + threshold) - _FLOAT_TOLERANCE)


def _find_candidate_pairs(members: DataFrame, threshold: float) -> DataFrame:
    """Pairs of a node ``a`` that leads a bucket and a longer ``b`` in it that could be similar.

    Pairs of nodes with the same root are never formed.
    """
    others = members.select("bucket", "root", "node", "length", "rest").toDF(
        "bucket", "other_root", "b", "other_length", "other_rest"
    )
    length = F.col("length")
    other_length = F.col("other_length")
    return (
        members.filter("leads")
        .withColumnRenamed("node", "a")
        .join(others.select("bucket", "other_root").distinct(), "bucket")
        .filter(F.col("root") != F.col("other_root"))
        .join(others, ["bucket", "other_root"])
        .filter(
            (length < other_length)
            | ((length == other_length) & (F.col("a") < F.col("b")))
        )
        .filter(
            F.least("rest", "other_rest")
            >= _min_overlap(length, other_length, threshold)
        )
    )
