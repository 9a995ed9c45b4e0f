"""Find benchmark items in training texts, also when copied with changes.

Smith-Waterman alignment compares a stretch of text with an item wherever the
two share so many pairs of nearby words that the alignment could reach the
wanted score.  That bound is exact, so no copy that scores enough is missed.
The benchmark is broadcast in blocks of bounded size, so texts stay where they
are and nothing is shuffled.

A phrase that every other text holds is no copy, however much of a short item it
makes up.  So words also count by their rarity in the corpus, as in the cosine of
tf-idf vectors, and a copy must hold as large a share of an item's rarity as of its
words.  Copies of the item raise the counts of all its words alike, which leaves
these shares as they are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ecopulse.llm.sums import partition_sums
from ecopulse.llm.words import BASE, mixed, split_words, text_blocks

# Shorter items count only where they stand word for word.
LEAST_WORDS = 8
# A copy aligns half of the item's words, or a passage of fifty.
LEAST_SHARE, PASSAGE_WORDS = 0.5, 50
MISMATCH, GAP = 0.5, 0.5
BLOCK_BYTES = 8 << 20
FILTER_BITS = 22
COUNT_BITS = 20
ALL_ALIKE = np.zeros(1 << COUNT_BITS, np.int64)

# Scripts without spaces between words; each of their characters counts as a word.
UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
LETTERS = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])


def align(item: np.ndarray, text: np.ndarray) -> tuple[float, int]:
    """Best local alignment score (1 per equal word) and the position in ``text`` after its last word."""
    slope = GAP * np.arange(len(text) + 1)
    row, best, end = np.zeros(len(text) + 1), 0.0, 0
    for word in item:
        new = np.zeros(len(text) + 1)
        new[1:] = np.maximum(row[:-1] + np.where(text == word, 1.0, -MISMATCH), row[1:] - GAP)
        row = np.maximum.accumulate(np.maximum(new, 0) + slope) - slope
        at = int(row.argmax())
        if row[at] > best:
            best, end = float(row[at]), at
    return best, end


def spaced(texts: pa.Array) -> pa.Array:
    """Texts in lower case, with spaces around each character of a script that has none between words."""
    return pc.replace_substring_regex(pc.utf8_lower(texts), UNSPACED, r" \1 ")


def needed_score(size: int) -> float:
    """The least alignment score that counts as a copy of an item of ``size`` words."""
    return min(LEAST_SHARE * size, PASSAGE_WORDS) if size >= LEAST_WORDS else size


def near_pairs(words: np.ndarray, single: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each word with the next one and with the one after that, and the place of the first word.

    With ``single``, each word by itself is listed too, for items of one word.
    """
    pairs = [mixed(words[:-step] * np.uint64(BASE) + words[step:]) for step in (1, 2)] + [words] * single
    return np.concatenate(pairs), np.concatenate([np.arange(len(p)) for p in pairs])


@dataclass
class Benchmark:
    """Items of one block: ids, words, and the items that hold each pair of nearby words.

    Equal words next to each other in an alignment are close if at most one
    changed, added or missing word parts them; both sides then hold them as a
    near pair.  Others are parted by a penalty of 1 at least, as much as a word
    scores, so an alignment of score s has s - 1 close pairs or more.  It spans
    no more words of text than the item has and the score leaves room to add.
    """

    ids: list[int | None]
    words: list[np.ndarray]
    pairs: np.ndarray
    first: np.ndarray  # where the items of each pair begin in ``holders``, with the total at the end
    holders: np.ndarray
    least: np.ndarray  # close pairs that a copy of each item has at least
    span: np.ndarray  # words of text that a copy of each item takes at most
    filter: np.ndarray
    single: bool  # whether any item is one word
    rarity: list[np.ndarray]  # what share of each item's rarity each of its words has

    @staticmethod
    def of(items: list[tuple[int | None, str]], counts: np.ndarray = ALL_ALIKE) -> Benchmark:
        """Items with equal words count once, under their smallest id, or none if all lack one."""
        ids, own, seen = [], [], set()
        for item_id, text in sorted(((i, t) for i, t in items if t), key=lambda x: (x[0] is None, x[0] or 0, x[1])):
            for _, data, offsets in text_blocks(spaced(pa.array([text]))):
                words = split_words(data, offsets, LETTERS).hash
                if not len(words) or words.tobytes() in seen:
                    continue
                seen.add(words.tobytes())
                ids.append(item_id)
                own.append(words)
        held = [np.unique(near_pairs(words, len(words) == 1)[0]) for words in own]
        pair = np.concatenate([np.zeros(0, np.uint64), *held])
        item = np.repeat(np.arange(len(own)), [len(h) for h in held])
        order = np.argsort(pair, kind="stable")
        pairs, first = np.unique(pair[order], return_index=True)
        bits = np.zeros(1 << FILTER_BITS, bool)
        bits[pairs & np.uint64(len(bits) - 1)] = True
        needed = [needed_score(len(words)) for words in own]
        return Benchmark(
            ids, own, pairs, np.append(first, len(pair)), item[order], np.array([max(math.ceil(n - 1), 1) for n in needed], np.int64),
            np.array([len(w) + math.floor((len(w) - n) / GAP) for w, n in zip(own, needed, strict=True)], np.int64), bits,
            any(len(words) == 1 for words in own), [rarity(words, counts) for words in own])

    def hits(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Items that share a near pair with a text, and the place of its first word there; each once, in order."""
        h, at = near_pairs(words, self.single)
        maybe = np.flatnonzero(self.filter[h & np.uint64(len(self.filter) - 1)])
        if not len(maybe):
            return maybe, maybe
        pair = np.minimum(np.searchsorted(self.pairs, h[maybe]), len(self.pairs) - 1)
        same = self.pairs[pair] == h[maybe]
        pair, at = pair[same], at[maybe[same]]
        count = self.first[pair + 1] - self.first[pair]
        nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        item = self.holders[np.repeat(self.first[pair], count) + nth]
        return np.divmod(np.unique(item * len(words) + np.repeat(at, count)), len(words))

    def stretches(self, words: np.ndarray) -> dict[int, list[list[int]]]:
        """By item, the parts of a text that can hold a copy: those with enough near pairs close together."""
        item, at = self.hits(words)
        last = np.arange(len(item)) + self.least[item] - 1
        inside = np.flatnonzero(last < len(item))
        item, begin, own, end = item[inside], at[inside], item[last[inside]], at[last[inside]]
        span = self.span[item]
        out: dict[int, list[list[int]]] = {}
        for k in np.flatnonzero((item == own) & (end - begin < span)).tolist():
            low, high = max(int(end[k] - span[k]) + 1, 0), min(int(begin[k] + span[k]), len(words))
            parts = out.setdefault(int(item[k]), [])
            if parts and low <= parts[-1][1]:
                parts[-1][1] = max(high, parts[-1][1])
            else:
                parts.append([low, high])
        return out

    def matches(self, words: np.ndarray) -> Iterator[tuple[int, float, int, int]]:
        """(item, score, first word, end) for the items that a text's words hold.

        Score is the alignment's share of the item's words; the best place counts.
        """
        for item, parts in self.stretches(words).items():
            own, best = self.words[item], (0.0, 0, 0)
            needed = needed_score(len(own))
            for low, high in parts:
                part = words[low:high]
                if np.isin(own, part).sum() >= needed:  # no alignment can score more
                    score, end = align(own, part)
                    if score >= needed and score > best[0] and self.rarity[item][np.isin(own, part)].sum() * len(own) >= needed - 1e-6:
                        best = (score, low, low + end)
            if best[0]:
                _, length = align(own[::-1], words[best[1]: best[2]][::-1])
                yield item, best[0] / len(own), best[2] - length, best[2]


def _texts(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Row and words of each text with words."""
    for first, data, offsets in text_blocks(spaced(column)):
        words = split_words(data, offsets, LETTERS)
        bounds = words.bounds()
        for row in np.flatnonzero(np.diff(bounds)).tolist():
            yield first + row, words.hash[bounds[row]: bounds[row + 1]]


def word_counts(docs: DataFrame) -> np.ndarray:
    """How often the words of all texts fall into each of a fixed number of cells."""
    def add(batch: pa.RecordBatch, total: np.ndarray) -> None:
        for _, data, offsets in text_blocks(spaced(batch.column("text"))):
            np.add.at(total, _cell(split_words(data, offsets, LETTERS).hash), 1)

    return partition_sums(docs.select(F.col("text").cast("string").alias("text")), add, (1 << COUNT_BITS,), np.int64)


def _cell(words: np.ndarray) -> np.ndarray:
    return (words & np.uint64((1 << COUNT_BITS) - 1)).astype(np.int64)


def rarity(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Squared log of how rare each word is, as a share of the sum over the item."""
    rare = np.log((counts.sum() + 2) / (counts[_cell(words)] + 1)) ** 2
    return rare / rare.sum()


def benchmark_blocks(benchmark: DataFrame, docs: DataFrame) -> Iterator[Benchmark]:
    """The benchmark in blocks of about ``BLOCK_BYTES`` of text, one at least, weighed by the words of ``docs``."""
    counts = word_counts(docs)
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    for i in range(blocks):
        part = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i)
        yield Benchmark.of([(r["item_id"], r["text"]) for r in part.select("item_id", "text").collect()], counts)


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of text and benchmark item: doc_id, item_id, score, first_word and end_word of the passage.

    Words are runs of letters and digits, in lower case, and single characters
    of scripts without spaces.  Null and empty texts match nothing.  Items of
    fewer than ``LEAST_WORDS`` words match where they stand word for word, and
    items without an id are listed with a null one.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = None
    for block in benchmark_blocks(benchmark, docs):
        def rows(batches: Iterator[pa.RecordBatch], block: Benchmark = block) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                out = [(batch.column("doc_id")[row].as_py(), block.ids[item], score, low, high)
                       for row, words in _texts(batch.column("text")) for item, score, low, high in block.matches(words)]
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(names, r, strict=True)) for r in out],
                    pa.schema(list(zip(names, (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()), strict=True))))

        names = ("doc_id", "item_id", "score", "first_word", "end_word")
        part = docs.mapInArrow(rows, "doc_id bigint, item_id bigint, score double, first_word bigint, end_word bigint")
        found = part if found is None else found.unionByName(part)
    return found


def holds_item(block: Benchmark) -> Column:
    """A function of a text column: whether it holds an item of the block."""
    @F.arrow_udf("boolean")
    def leaked(text: pa.Array) -> pa.Array:
        out = np.zeros(len(text), bool)
        for row, words in _texts(text):
            out[row] = next(block.matches(words), None) is not None
        return pa.array(out)

    return leaked


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, unchanged."""
    kept = docs
    for block in benchmark_blocks(benchmark, docs):
        kept = kept.where(~holds_item(block)(F.coalesce(F.col("text").cast("string"), F.lit(""))))
    return kept


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of ``documents`` that hold an item of ``benchmark``, with the item and the passage."""
    return contaminated(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
