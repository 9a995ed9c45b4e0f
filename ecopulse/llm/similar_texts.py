"""Group texts whose word shingles overlap, by a set-similarity join with adaptive prefixes.

Shingles are ordered from rare to common.  Two sets with a Jaccard similarity of
at least t must share one shingle among the first ``(1 - t) * size + 1`` of each,
and k shingles if both prefixes are k - 1 longer.  Each text takes the k that its
own shingles' frequencies make cheapest, so texts full of common passages need
several common shingles before they are compared in full.

Only components are wanted, so pairs that are connected already are never
compared: first each shingle's texts meet one pivot, then only texts of different
components meet.  The result is that of comparing all pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ecopulse.llm.components import connected_components
from ecopulse.llm.storage import small_batches, stored, stored_result
from ecopulse.llm.sums import partition_sums
from ecopulse.llm.words import mixed, shingles, split_words, text_blocks

CELL_BITS = 20
MOST_MATCHES = 4
# Comparing two sets costs about as much as reading this many postings.
COMPARE_COST = 20
MARKS = 1 << 21
# Ratio of the largest to the smallest size in a band.
SIZE_BAND = 1.025


def shingle_sets(column: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row and sorted distinct shingle hashes of every text."""
    for first, data, offsets in text_blocks(column):
        h, begins = shingles(split_words(data, offsets), words)
        for row, (a, b) in enumerate(zip(begins[:-1].tolist(), begins[1:].tolist(), strict=True)):
            own = np.sort(h[a:b])
            yield first + row, own[np.concatenate(([True], own[1:] != own[:-1]))] if b > a else own


def _cell(h: np.ndarray) -> np.ndarray:
    return (h & np.uint64((1 << CELL_BITS) - 1)).astype(np.int64)


def _name(own: np.ndarray) -> int:
    """One 64-bit name per set of shingles."""
    return int.from_bytes(hashlib.blake2b(own.tobytes(), digest_size=8).digest(), "little", signed=True)


def _needed(size: int, percent: int) -> int:
    """Least overlap of a set of ``size`` with any similar one."""
    return -(-size * percent // 100)


def prefix(own: np.ndarray, cells: np.ndarray, usual: int, percent: int) -> tuple[int, np.ndarray]:
    """Matches to ask for, and the shingles to offer for them, rarest first.

    Shingles are named by frequency and hash together, which orders them alike in all texts.
    """
    often = np.minimum(cells[_cell(own)], (1 << 20) - 1).astype(np.uint64)
    order = np.sort(often << np.uint64(43) | own >> np.uint64(21))
    shortest = len(own) - _needed(len(own), percent) + 1
    most = min(MOST_MATCHES, len(own) - shortest + 1)
    partners = np.cumsum(np.maximum((order[: shortest + most - 1] >> np.uint64(43)).astype(np.int64) - usual, 0) + 1)
    cost = [partners[shortest + k - 2] * (1 + COMPARE_COST / k**2) for k in range(1, most + 1)]
    matches = int(np.argmin(cost)) + 1
    return matches, order[: shortest + matches - 1]


def text_prefixes(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """doc_id, digest of the text, n_shingles, name of the set, matches and prefix of every row; counts shingles over all texts first."""
    def count(batch: pa.RecordBatch, total: np.ndarray) -> None:
        for _, own in shingle_sets(batch.column("text"), words):
            np.add.at(total, _cell(own), 1)

    cells = partition_sums(docs.select("text"), count, (1 << CELL_BITS,), np.uint32)
    usual = int(np.median(cells))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, name, matches, offered = [], [], [], []
            for _, own in shingle_sets(batch.column("text"), words):
                k, first = prefix(own, cells, usual, percent) if len(own) else (0, own)
                size.append(len(own))
                name.append(_name(own) if len(own) else None)
                matches.append(k)
                offered.append(first.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("digest"), pa.array(size, pa.int64()), pa.array(name, pa.int64()), pa.array(matches, pa.int32()),
                 pa.array(offered, pa.list_(pa.int64()))], ["doc_id", "digest", "n_shingles", "node", "matches", "prefix"])

    return docs.withColumn("digest", F.xxhash64("text")).mapInArrow(
        rows, "doc_id bigint, digest bigint, n_shingles bigint, node bigint, matches int, prefix array<bigint>")


def _within(size: Column, other: Column, place: Column, matches: Column, percent: int) -> Column:
    """Whether the shingle at ``place`` is among those that must hold ``matches`` common ones, for a partner of size ``other``."""
    overlap = F.ceil(percent * (size + other) / (100 + percent) - 1e-9)
    return place < size - overlap + matches


def _compared(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose whole sets are similar enough.

    Reads the texts again and computes only the sets in question: a bitmap of
    fixed size tells the tasks which documents those are, so no text is shuffled.
    """
    asked = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes.select("node", "doc_id"), "node")

    def mark_of(ids: pa.Array) -> np.ndarray:
        return (mixed(ids.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)) & np.uint64(MARKS - 1)).astype(np.int64)

    def mark(batch: pa.RecordBatch, total: np.ndarray) -> None:
        total[mark_of(batch.column("doc_id"))] = 1

    marks = partition_sums(asked.select("doc_id"), mark, (MARKS,), np.uint8) > 0

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column("text").filter(pa.array(marks[mark_of(batch.column("doc_id"))]))
            sets = [own for _, own in shingle_sets(text, words) if len(own)]
            yield pa.RecordBatch.from_arrays([pa.array([_name(s) for s in sets], pa.int64()), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                                             ["node", "own"])

    sets = stored(docs.mapInArrow(rows, "node bigint, own array<bigint>").join(asked.select("node"), "node", "left_semi"), "sets")
    common = F.size(F.array_intersect("own_a", "own_b"))
    return (
        pairs.join(sets.select(F.col("node").alias("a"), F.col("own").alias("own_a")), "a")
        .join(sets.select(F.col("node").alias("b"), F.col("own").alias("own_b")), "b")
        .where(100 * common >= percent * (F.size("own_a") + F.size("own_b") - common)).select("a", "b").distinct()
    )


def similar_texts(docs: DataFrame, words: int = 3, percent: int = 90) -> DataFrame:
    """doc_id, digest (a hash of the text), n_shingles and component_id of every row of ``docs``.

    Texts are linked when their sets of ``words``-word shingles have a Jaccard
    similarity of ``percent`` / 100 or more; component_id is the smallest doc_id
    that links lead to.  Words are runs of non-blanks with A-Z in lower case.  A
    text with fewer words is one shingle; null and empty texts have none and
    stand alone.  A null doc_id names a component only if there is no other.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    with small_batches(docs.sparkSession):
        return stored_result("similar-texts", lambda: _grouped(docs, words, percent))


def _grouped(docs: DataFrame, words: int, percent: int) -> DataFrame:
    rows = stored(text_prefixes(docs, words, percent), "prefixes")
    # copies have one set, and are one node
    classes = stored(rows.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("doc_id")), "classes")
    links = stored_result("links", lambda: _links(rows, classes, docs, words, percent))
    of_node = stored(connected_components(links), "components")
    named = (
        classes.select("node", "doc_id").join(of_node, "node", "left").withColumn("component", F.coalesce("component", "node")))
    names = stored(named.groupBy("component").agg(F.min("doc_id").alias("component_id")), "component-names")
    ids = stored(named.select("node", "component").join(names, "component").select(F.col("node").alias("of_node"), "component_id"), "node-components")
    return rows.join(ids, F.col("node") == F.col("of_node"), "left").select(
        "doc_id", "digest", "n_shingles", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without those similar to one with a smaller doc_id, unchanged.

    Of rows that repeat a doc_id and text one stays.  Rows without a doc_id, text or words all stay.
    """
    groups = similar_texts(docs, words, percent)
    names = docs.columns
    rows = docs.select(F.struct(*[F.col(f"`{n}`") for n in names]).alias("doc"), F.col("doc_id").cast("bigint").alias("doc_id"),
                       F.xxhash64(F.col("text").cast("string")).alias("digest"))
    kept = rows.join(groups.where("n_shingles > 0 AND doc_id != component_id").select("doc_id", "digest").distinct(), ["doc_id", "digest"], "left_anti")
    repeated = stored(groups.where("n_shingles > 0 AND doc_id = component_id").groupBy("doc_id", "digest").count().where("count > 1"), "repeated")
    if not repeated.isEmpty():
        again = ["doc_id", "digest"]
        kept = kept.join(repeated, again, "left_anti").unionByName(kept.join(repeated, again, "left_semi").dropDuplicates(again))
    return kept.select(*[F.col("doc")[n].alias(n) for n in names])


def _links(rows: DataFrame, classes: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) between nodes that connect all that are similar."""
    sets = rows.where("node IS NOT NULL").groupBy("node").agg(
        F.first("n_shingles").alias("size"), F.first("matches").alias("matches"), F.first("prefix").alias("prefix"))
    postings = sets.select("node", "size", "matches", F.posexplode("prefix").alias("place", "token"))
    tokens = postings.groupBy("token").count().where("count > 1").select("token")
    members = stored(postings.join(tokens, "token").withColumn("nth", F.col("place") + 1), "members")

    # the text with the fewest rare shingles of its own is most like all others that share the token
    pivots = stored(members.groupBy("token").agg(F.min(F.struct((F.col("place") / F.col("size")).alias("odd"), "node", "size", "matches", "place", "nth")).alias("p"))
                    .select("token", *[F.col(f"p.{c}").alias(f"p_{c}") for c in ("node", "size", "matches", "place", "nth")]), "pivots")
    near = stored(_candidates(members.join(pivots, "token").where("node != p_node"), percent), "pivot-pairs")
    links = stored(_compared(near, classes, docs, words, percent), "pivot-links")

    component = stored(connected_components(links), "pivot-components")
    placed = stored(_shared(members.join(component, "node", "left").withColumn("component", F.coalesce("component", "node"))), "placed")
    rest = stored(_candidates(_across_components(placed, percent), percent).join(near, ["a", "b"], "left_anti"), "further-pairs")
    if rest.isEmpty():
        return links
    return links.unionByName(_compared(rest, classes, docs, words, percent))


def _shared(placed: DataFrame) -> DataFrame:
    """Those tokens that texts of several components offer; ``nth`` counts them within each text.

    Texts of different components have no other token in common before one at
    which they meet, so its ``nth`` bounds how many they share up to there.
    """
    several = placed.groupBy("token").agg(F.min("component").alias("one"), F.max("component").alias("other")).where("one < other").select("token")
    return placed.join(several, "token").withColumn("nth", F.row_number().over(Window.partitionBy("node").orderBy("place")))


def _across_components(placed: DataFrame, percent: int) -> DataFrame:
    """Texts of different components that meet at a token, the smaller in the p_ columns.

    The nearer two sizes are, the fewer shingles need to be searched, about half
    as many for equal sizes.  So the larger text offers each shingle only to
    those bands of sizes that call for it.  Components meet first, so members of
    one component never do.
    """
    def band(size: Column) -> Column:
        return F.floor(F.log(size.cast("double")) / math.log(SIZE_BAND) + 1e-9)

    size, place = F.col("size"), F.col("place")
    least = F.ceil(size * percent / 100 - 1e-9)
    # the least size of a partner: the smaller text's own, or what the band allows
    small = placed.withColumn("partner", size).withColumn("band", band(size))
    large = placed.withColumn("band", F.explode(F.sequence(band(least), band(size)))).withColumn(
        "partner", F.greatest(F.floor(F.pow(F.lit(SIZE_BAND), F.col("band"))), least))
    small, large = (side.where(_within(size, F.col("partner"), place, F.least("matches", "nth"), percent)) for side in (small, large))

    members = placed.groupBy("component").agg(F.count("*").alias("members"))
    met = large.select("token", "band", "component").distinct().join(small.select("token", "band", F.col("component").alias("p_component")).distinct(), ["token", "band"])
    met = stored(met.where("component != p_component").join(members, "component").join(
        members.select(F.col("component").alias("p_component"), F.col("members").alias("p_members")), "p_component"), "met-components")

    def texts(side: DataFrame, prefix: str) -> DataFrame:
        return side.select("token", "band", *[F.col(c).alias(prefix + c) for c in ("component", "node", "size", "matches", "place", "nth", "partner")])

    def sharing(side: DataFrame, prefix: str, other: str) -> DataFrame:
        """Drop texts that lack too many of their first shingles among those of the whole other component."""
        shared = F.dense_rank().over(Window.partitionBy(prefix + "node", other + "component").orderBy(prefix + "place"))
        return side.withColumn(prefix + "nth", F.least(prefix + "nth", shared)).where(
            _within(F.col(prefix + "size"), F.col(prefix + "partner"), F.col(prefix + "place"), F.least(prefix + "matches", prefix + "nth"), percent))

    # the component with fewer members goes first, so that a large one only meets those texts that can be like one of its own
    key, p_key = ["token", "band", "component"], ["token", "band", "p_component"]
    columns = ["component", "node", "size", "matches", "place", "nth", "p_component", "p_node", "p_size", "p_matches", "p_place", "p_nth", "token"]
    by_large = sharing(met.where("members <= p_members").join(texts(large, ""), key), "", "p_").join(texts(small, "p_"), p_key)
    by_small = sharing(met.where("members > p_members").join(texts(small, "p_"), p_key), "p_", "").join(texts(large, ""), key)
    return by_large.select(columns).unionByName(by_small.select(columns)).where(F.struct("p_size", "p_node") < F.struct("size", "node"))


def _candidates(met: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of texts that met at enough tokens, given one row per pair and token."""
    size, other, asked = F.col("size"), F.col("p_size"), F.least("matches", "p_matches")
    first = F.least(asked, "nth", "p_nth")
    after = F.least(size - F.max("place"), other - F.max("p_place")) - 1  # shingles behind the last common one
    return (
        met.where((F.least(size, other) * 100 >= F.greatest(size, other) * percent)
                  & _within(size, other, F.col("place"), first, percent) & _within(other, size, F.col("p_place"), first, percent))
        .groupBy("node", "p_node", "size", "p_size").agg(F.count("*").alias("met"), F.min(asked).alias("asked"), after.alias("after"))
        .where((F.col("met") >= F.col("asked")) & ((F.col("met") + F.col("after")) * (100 + percent) >= percent * (size + other)))
        .select(F.least("node", "p_node").alias("a"), F.greatest("node", "p_node").alias("b"))
    )


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of the rows of ``documents`` whose three-word shingles agree to 90 percent."""
    return similar_texts(spark.read.parquet(f"{folder}/documents.parquet")).drop("digest")
