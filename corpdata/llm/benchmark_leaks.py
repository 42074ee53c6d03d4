"""Finding benchmark items in documents, reworded ones too, by latent semantic retrieval.

1. All documents are cut into passages.  One pass counts, for the benchmark's
   terms, how many passages have each; a second takes a random projection of the
   passages' weighted term matrix.  This randomised singular value decomposition
   gives the corpus' :data:`RANK` strongest latent directions, in which words used
   in the same surroundings lie close together.
2. Items are cut into passages no longer than a window, too.  A third pass projects
   overlapping windows of every document and takes those near an item's passage as
   candidates for a reworded item if its answer stands there.  Copies are sought
   by the terms themselves, as so few directions don't tell one text from all others.
3. Around a candidate, the longest common subsequence with the item decides, and
   where the wording differs more, whether the item's whole answer stands there too.

The benchmark is small and is used in groups of some :data:`GROUP` passages; everything
else is spread over the documents, whose texts are never moved.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpdata.llm.common import numbered, release_memory
from corpdata.llm.shingles import STEPS, WHITE_OR_MARK, text_words
from corpdata.sources.tables import read_table

GROUP = 1000
PASSAGE = 32
PROBES = 32
"""Random directions that the corpus is projected on."""
RANK = 24
"""Latent directions that are kept of them."""
LEAST_COSINE = 0.4
"""Least product of a window's terms and a passage's, relative to the shorter of the two.  A copied passage
has at least half its squared length in one of the windows over it."""
LEAST_LATENT = 0.7
"""Least cosine of a window and a passage in the latent space."""
ANCHOR = 3
"""Words at an answer's start by which its places are found."""
SAME = 0.75
"""Share of an item's words, in order, that makes a leak."""
REWORDED = 0.5
"""Share that makes a leak if the answer is there, too."""
LEAST_WORDS = 5
"""Items of fewer words must stand in a document word for word; single words must be all there is of it."""
BLOCK_TERMS = 512
LEAKS = "id long, item_id long, share double, cosine double, answered boolean, at_word long"
LEAK_COLUMNS = [c.split()[0] for c in LEAKS.split(", ")]


@dataclass
class Item:
    """A benchmark item as word hashes; its answer is the last sentence or line."""

    item_id: int
    words: np.ndarray
    answer: np.ndarray


def read_items(rows: list) -> list[Item]:
    """The items that have words."""
    rows = [r for r in rows if r["text"]]
    texts = [r["text"].strip() for r in rows]
    answers = [" ".join(t.replace("\n", " ").split()[-_answer_words(t):]) for t in texts]
    if not rows:
        return []
    words, last = (text_words(pa.array(x, pa.string()), WHITE_OR_MARK) for x in (texts, answers))
    return [Item(r["item_id"], w, a) for r, w, a in zip(rows, words, last) if len(w)]


def _answer_words(text: str) -> int:
    """How many words the last sentence has, three at least being counted."""
    words = text.split()
    n = next((k for k in range(1, len(words)) if words[-k - 1][-1] in ".?!:"), len(words))
    return max(n, 3)


def item_passages(items: list[Item]) -> tuple[list[np.ndarray], np.ndarray]:
    """The items' words in near-equal passages of ``PASSAGE`` words at most, and the item of each."""
    parts = [np.array_split(i.words, -(-len(i.words) // PASSAGE)) for i in items]
    return [p for own in parts for p in own], np.repeat(np.arange(len(items)), [len(own) for own in parts])


def _lookup(vocabulary: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Each word's place in the sorted vocabulary, or -1."""
    at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
    return np.where(vocabulary[at] == words, at, -1)


def _batches(texts: pa.Array, words_at_once: int = 200_000) -> Iterator[tuple[int, list[np.ndarray]]]:
    """The texts' word hashes in lots, each with its first text's place."""
    first, held, n = 0, [], 0
    for i, w in enumerate(text_words(texts, WHITE_OR_MARK)):
        held.append(w)
        n += len(w)
        if n >= words_at_once:
            yield first, held
            first, held, n = i + 1, [], 0
    if held:
        yield first, held


def _sum_groups(rows: np.ndarray, of: np.ndarray, n: int) -> np.ndarray:
    """Sums of ``rows`` by ``of``, which is sorted."""
    out = np.zeros((n, rows.shape[1]), np.float32)
    if len(of):
        starts = np.flatnonzero(np.append(True, of[1:] != of[:-1]))
        out[of[starts]] = np.add.reduceat(rows, starts, axis=0)
    return out


def corpus_sketch(docs: DataFrame, vocabulary: np.ndarray, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Over all passages: term counts, the projected term matrix, and how many passages there are.

    Partial sums are added up by blocks of terms, in two steps.
    """
    n_terms = len(vocabulary)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_terms + 1, 1 + probes.shape[1]))  # the last row counts passages
        for batch in batches:
            for _, texts in _batches(batch.column(0)):
                lengths = np.array([len(w) for w in texts])
                passages = -(-lengths // PASSAGE)
                total[-1, 0] += passages.sum()
                inside = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
                passage = np.repeat(np.cumsum(passages) - passages, lengths) + inside // PASSAGE
                term = _lookup(vocabulary, np.concatenate(texts))
                known = term >= 0
                passage, term = np.divmod(np.unique(passage[known] * n_terms + term[known]), n_terms)
                total[:-1, 0] += np.bincount(term, minlength=n_terms)
                if probes.shape[1]:
                    sums = _sum_groups(probes[term], passage, int(passages.sum()))
                    order = np.argsort(term, kind="stable")
                    total[:-1, 1:] += _sum_groups(sums[passage[order]], term[order], n_terms)
        release_memory()
        part = TaskContext.get().partitionId()
        starts = range(0, n_terms + 1, BLOCK_TERMS)
        yield pa.record_batch([pa.array(starts, pa.int32()), pa.array([part % 64] * len(starts), pa.int32()),
                               pa.array([total[s:s + BLOCK_TERMS].tobytes() for s in starts], pa.binary())],
                              ["block", "part", "sums"])

    def add(rows: pa.Table) -> pa.Table:
        sums = sum(np.frombuffer(x.as_py()) for x in rows.column("sums"))
        return pa.table({"block": rows.column("block")[:1], "sums": pa.array([sums.tobytes()], pa.binary())})

    sums = (docs.select("text").mapInArrow(sketch, "block int, part int, sums binary")
            .groupBy("block", "part").applyInArrow(add, "block int, sums binary")
            .groupBy("block").applyInArrow(add, "block int, sums binary").collect())
    total = np.concatenate([np.frombuffer(r["sums"]) for r in sorted(sums)]).reshape(n_terms + 1, -1)
    return total[:-1, 0], total[:-1, 1:], int(total[-1, 0])


def latent_space(docs: DataFrame, vocabulary: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The corpus' strongest latent directions (terms x rank), of length 1."""
    probes = np.random.default_rng(1).standard_normal((len(vocabulary), PROBES))
    _, projected, _ = corpus_sketch(docs, vocabulary, (weight[:, None] * probes).astype(np.float32))
    # Nystroem: the weighted term-by-term matrix C is near Y (P'Y)^-1 Y' with Y = C P
    sketch = weight[:, None] * projected
    values, vectors = np.linalg.eigh((probes.T @ sketch + sketch.T @ probes) / 2)
    good = values > 1e-6 * max(values.max(), 1e-30)
    return np.linalg.svd(sketch @ vectors[:, good] / np.sqrt(values[good]), full_matrices=False)[0][:, :RANK]


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1), 1e-9)[:, None]


class _Answers:
    """Where the answers of ``items`` may stand in a run of terms."""

    def __init__(self, items: list[Item], vocabulary: np.ndarray):
        self.base = len(vocabulary) + 1
        self.reach = np.array([len(i.words) + len(i.words) // 4 for i in items])
        starts = [_lookup(vocabulary, i.answer[:ANCHOR]) for i in items]
        self.keys = {}
        for n in {len(s) for s in starts} - {0}:
            own = [i for i, s in enumerate(starts) if len(s) == n]
            keys = np.array([self._runs(starts[i], n)[0] for i in own])
            order = np.argsort(keys, kind="stable")
            self.keys[n] = keys[order], np.array(own)[order]

    def _runs(self, terms: np.ndarray, n: int) -> np.ndarray:
        return sum((terms[k:len(terms) - n + 1 + k] + 1) * self.base ** k for k in range(n))

    def places(self, terms: np.ndarray) -> np.ndarray:
        """Sorted numbers ``item * len(terms) + place`` of all answer starts."""
        found = [np.zeros(0, np.int64)]
        for n, (keys, own) in self.keys.items():
            runs = self._runs(terms, n)
            at = np.flatnonzero(np.isin(runs, keys))
            first, last = (np.searchsorted(keys, runs[at], side) for side in ("left", "right"))
            many = last - first
            inside = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
            found.append(own[np.repeat(first, many) + inside] * len(terms) + np.repeat(at, many))
        return np.sort(np.concatenate(found))

    def near(self, places: np.ndarray, item: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
        """Whether an answer of each ``item`` starts within its reach of the window at ``at``; ``size`` is that of the run."""
        low = item * size + np.maximum(at - self.reach[item], 0)
        high = item * size + np.minimum(at + PASSAGE + self.reach[item], size - 1)
        return np.searchsorted(places, low) < np.searchsorted(places, high, "right")


def common_subsequence(masks: dict[int, int], size: int, words: list[int]) -> int:
    """Length of the longest common subsequence of ``words`` and an item given as bit masks by word."""
    full = (1 << size) - 1
    row = full
    for w in words:
        if m := masks.get(w):
            both = row & m
            row = (row + both | row - both) & full
    return size - row.bit_count()


class _Matcher:
    def __init__(self, item: Item, vocabulary: np.ndarray):
        terms = _lookup(vocabulary, item.words).tolist()
        self.size, self.masks = len(terms), {}
        for i, t in enumerate(terms):
            self.masks[t] = self.masks.get(t, 0) | 1 << i
        self.answer = _lookup(vocabulary, item.answer).tolist()
        self.text, self.seen = None, {}

    def judge(self, terms: np.ndarray, at: int, text: int) -> tuple[float, bool]:
        """The item's share found in order near word ``at``, and whether its answer is there word for word.

        ``text`` tells apart the texts that ``terms`` are of.
        """
        reach, step = self.size + self.size // 4, max(2, self.size // 8)
        best, where = 0, 0
        first = max(0, at + min(0, PASSAGE - reach - self.size // 4))
        if step >= PASSAGE:  # many windows lie in one copy of a long item and share their starts
            first -= first % step
        if self.text != text:
            self.text, self.seen = text, {}
        for start in range(first, at + PASSAGE // 2 + 1, step):
            if start not in self.seen:
                self.seen[start] = common_subsequence(self.masks, self.size, terms[start:start + reach].tolist())
            found = self.seen[start]
            if found > best:
                best, where = found, start
        near = terms[max(0, where - reach):where + 2 * reach].tolist()
        n = len(self.answer)
        answered = any(near[i:i + n] == self.answer for i in range(len(near) - n + 1)) if n else False
        return best / self.size, answered


def _find(docs: DataFrame, items: list[Item], vocabulary: np.ndarray, weight: np.ndarray, space: np.ndarray,
          vectors: np.ndarray, lengths_of: np.ndarray, owner: np.ndarray) -> DataFrame:
    """Leaks of ``items`` in all documents.

    ``vectors`` are the unit term vectors of the items' passages, ``lengths_of`` their lengths before, ``owner`` their
    items; ``space`` holds the latent directions.
    """
    def with_other_words(rows: np.ndarray) -> np.ndarray:
        return np.append(rows, np.zeros((1, rows.shape[1])), axis=0).astype(np.float32)  # at -1

    # what a term adds to a window's product with each item, and to its place in the latent space
    adds = with_other_words(weight[:, None] * vectors.T)
    latent, latent_items = with_other_words(weight[:, None] * space), _unit(vectors @ space).astype(np.float32)
    energy = np.append(weight ** 2, 0)
    most = np.maximum(adds, 0).max(axis=1)
    most_share = np.maximum(adds / lengths_of, 0).max(axis=1)
    step = PASSAGE // 2
    lot_size = max(1, 2 ** 17 // len(vectors))
    answers = _Answers(items, vocabulary)

    def reworded(terms: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """Windows near an item in the latent space and near its answer: window, item, cosine."""
        places = answers.places(terms)
        if not len(places):
            return
        halves = latent[terms].reshape(-1, step, latent.shape[1]).sum(axis=1)
        windows = _unit(halves[:-1] + halves[1:])
        for lot in range(0, len(windows), 16 * lot_size):
            cosine = windows[lot:lot + 16 * lot_size] @ latent_items.T
            w, p = np.nonzero(cosine >= LEAST_LATENT)
            good = answers.near(places, owner[p], (lot + w) * step, len(terms))
            yield from zip((lot + w[good]).tolist(), owner[p[good]].tolist(), cosine[w[good], p[good]].tolist())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matchers = [_Matcher(i, vocabulary) for i in items]
            ids = batch.column(0)
            found: dict[tuple[int, int], tuple[float, float, bool, int]] = {}
            for first, texts in _batches(batch.column(1)):
                lengths = np.array([len(w) for w in texts])
                steps = np.maximum(1, -(-lengths // step))
                # texts stand apart by a multiple of the step, so that windows don't cross them
                room = (steps + 1) * step
                begin = np.cumsum(room) - room
                terms = np.full(room.sum(), -1)
                inside = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
                terms[np.repeat(begin, lengths) + inside] = _lookup(vocabulary, np.concatenate(texts))
                norm, bound, share_bound = (x[:-1] + x[1:] for x in (
                    y[terms].reshape(-1, step).sum(axis=1) for y in (energy, most, most_share)))
                norm = np.sqrt(np.maximum(norm, 1e-9))
                near = np.flatnonzero((bound >= LEAST_COSINE * norm) | (share_bound >= LEAST_COSINE))
                close: dict[tuple[int, int], float] = {}
                for lot in range(0, len(near), lot_size):
                    windows = near[lot:lot + lot_size]
                    product = adds[terms[windows[:, None] * step + np.arange(PASSAGE)]].sum(axis=1)
                    for w, p in zip(*np.nonzero(product >= LEAST_COSINE * np.minimum(norm[windows, None], lengths_of))):
                        pair = int(windows[w]), int(owner[p])
                        close[pair] = max(close.get(pair, 0), float(product[w, p] / norm[windows[w]]))
                for w, i, cosine in reworded(terms):
                    close[w, i] = max(close.get((w, i), 0), cosine)
                for (w, i), cosine in sorted(close.items()):
                    place = w * step
                    doc = int(np.searchsorted(begin, place, "right")) - 1
                    key = (first + doc, i)
                    own_terms = terms[begin[doc]:begin[doc] + lengths[doc]]
                    share, answered = matchers[i].judge(own_terms, int(place - begin[doc]), first + doc)
                    if share >= SAME or share >= REWORDED and answered:
                        new = (share, cosine, answered, int(place - begin[doc]))
                        found[key] = max(found.get(key, new), new)
            if found:
                yield pa.record_batch(
                    [ids.take(pa.array([d for d, _ in found])), pa.array([items[i].item_id for _, i in found], pa.int64()),
                     *map(pa.array, zip(*found.values()))],
                    LEAK_COLUMNS)
            release_memory()

    return docs.select("id", "text").mapInArrow(search, LEAKS)


def _exact_leaks(docs: DataFrame, items: list[Item]) -> DataFrame:
    """Documents that hold items of few words, found by the hashes of all runs of so many words."""
    known: dict[int, dict[int, list[int]]] = {}
    for item in items:
        key = int((item.words * np.array(STEPS[:len(item.words)])).sum())
        known.setdefault(len(item.words), {}).setdefault(key, []).append(item.item_id)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = {n: np.array(sorted(ids), np.uint64) for n, ids in known.items()}
        for batch in batches:
            found = []
            for i, words in enumerate(text_words(batch.column(1), WHITE_OR_MARK)):
                for n, own in keys.items():
                    if len(words) < n or n == 1 < len(words):
                        continue
                    runs = sum(words[k:len(words) - n + 1 + k] * STEPS[k] for k in range(n))
                    at = np.flatnonzero(np.isin(runs, own))
                    first = dict(zip(runs[at[::-1]].tolist(), at[::-1].tolist()))
                    found += [(i, item, place) for run, place in first.items() for item in known[n][run]]
            if found:
                rows, ids, places = zip(*found)
                ones = pa.array(np.ones(len(found)))
                yield pa.record_batch([batch.column(0).take(pa.array(rows)), pa.array(ids, pa.int64()), ones, ones,
                                       pa.array([True] * len(found)), pa.array(places, pa.int64())], LEAK_COLUMNS)

    return docs.select("id", "text").mapInArrow(search, LEAKS)


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document and benchmark item found in it.

    Case and punctuation don't count.  ``share`` is the part of the item's words found in order, ``cosine`` the
    similarity of the passage at ``at_word``, by its terms or in the latent space, whichever is higher, ``answered``
    whether the item's last sentence stands there word for word.  Items of fewer than five
    words count only where they stand word for word, single words only as a
    whole text.  Null and empty texts and items match nothing.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.lower(text_col).alias("text"))
    rows = benchmark.select("item_id", F.lower("text").alias("text")).sort("item_id").toLocalIterator()
    found, group, passages = [], [], 0
    for row in rows:
        group.append(row)
        passages += len((row["text"] or "").split()) // PASSAGE + 1
        if passages >= GROUP:
            found.append(_group_leaks(docs, read_items(group)))
            group, passages = [], 0
    found.append(_group_leaks(docs, read_items(group)))
    return reduce(DataFrame.unionByName, found).withColumnRenamed("id", id_col)


def _group_leaks(docs: DataFrame, items: list[Item]) -> DataFrame:
    short = [i for i in items if len(i.words) < LEAST_WORDS]
    items = [i for i in items if len(i.words) >= LEAST_WORDS]
    if short:
        exact = _exact_leaks(docs, short)
        return exact.unionByName(_group_leaks(docs, items)) if items else exact
    if not items:
        return docs.sparkSession.createDataFrame([], LEAKS)
    vocabulary = np.unique(np.concatenate([i.words for i in items]))
    counts, _, passages = corpus_sketch(docs, vocabulary, np.zeros((len(vocabulary), 0), np.float32))
    # squared, so that words of every text weigh next to nothing
    weight = np.log((passages + 2) / (np.minimum(counts, passages) + 1)) ** 2
    parts, owner = item_passages(items)
    vectors = np.zeros((len(parts), len(vocabulary)), np.float32)
    for row, part in zip(vectors, parts):
        terms = np.unique(_lookup(vocabulary, part))
        row[terms] = weight[terms]
    lengths_of = np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)
    vectors /= lengths_of[:, None]
    return _find(docs, items, vocabulary, weight, latent_space(docs, vocabulary, weight), vectors, lengths_of, owner)


def without_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents in which no benchmark item was found, with all their columns.

    Each row is judged by its own text, whether its id is missing, repeated or unique.
    """
    rows, number = numbered(docs, "searched-documents")
    leaks = find_leaks(rows, benchmark, number, text_col).select(number).distinct()
    return rows.join(leaks, number, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """All benchmark items found in documents."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
