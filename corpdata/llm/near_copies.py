"""Exact Jaccard join of documents' word shingles, with components.

The hashed shingles stand in one global order, which is cut into fragments.  A
fragment holds its part of every document, and overlaps are counted fragment by
fragment and summed per pair, so no task needs a whole document or a whole
posting list of a common passage:

1. Documents with equal sets form a class; only classes are compared.
2. The fragments in the first part of the order count how many of a class's
   shingles occur elsewhere.  A class with more shingles of its own there than a
   partner may lack in all can't have a partner, which settles most documents.
3. Each class left is checked against the one class in another component with
   which it shares most, twice over.  Links merge components.
   A large group of near copies thus takes one check for each member.
4. Linked documents have one of their rarest shingles in common.  All pairs across
   components that do are checked, so the components are exact.  What is rare is
   settled over the whole order, so more fragments don't mean more pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpdata.llm.common import likely_among, release_memory, stored
from corpdata.llm.shingles import shingle_set, text_words
from corpdata.sources.tables import read_table

FRAGMENT_SHINGLES = 4_000_000
"""Shingles that a fragment should hold."""
LOT = 250_000
"""Shingles that a task gathers before it passes them on."""
COUNTED = 0.4
"""Part of the global order in which shingles of a class's own are counted.  Any part gives right results."""
SLICE_BITS = 4
"""A fragment is sorted out in ``2 ** SLICE_BITS`` slices, one after the other."""
SKETCH_BITS = 512
"""Bits of a set's sketch.  Sets differ in at least as many shingles as their sketches do in bits."""
PAIRS_AT_ONCE = 500_000
STAR_ROUNDS = 2
"""Rounds of single checks before all pairs that are still open are checked."""


def document_sets(docs: DataFrame, words: int, id_col: str, text_col: str) -> DataFrame:
    """``id, n_shingles, n_counted, set_key, sketch``: documents with equal sets have equal keys.

    ``n_counted`` shingles lie in the part of the order that :func:`shared_counts` counts in.
    """
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, counted, keys, sketches = [], [], [], []
            for hashes in text_words(batch.column(1)):
                grams = shingle_set(hashes, words)
                n.append(len(grams))
                counted.append(len(_counted(grams)))
                keys.append(xxhash.xxh3_128_digest(grams.tobytes()))
                sketches.append(_sketch(grams))
            yield pa.record_batch([batch.column(0), pa.array(n, pa.int64()), pa.array(counted, pa.int64()),
                                   pa.array(keys, pa.binary()), pa.array(sketches, pa.binary())],
                                  ["id", "n_shingles", "n_counted", "set_key", "sketch"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(sets, "id long, n_shingles long, n_counted long, set_key binary, sketch binary"))


def _sketch(grams: np.ndarray) -> bytes:
    """For each of ``SKETCH_BITS`` parts of a set, whether it has an odd number of shingles."""
    places = (grams % np.uint64(SKETCH_BITS)).astype(np.int64)
    return np.packbits(np.bincount(places, minlength=SKETCH_BITS) & 1).tobytes()


def _fragment(grams: np.ndarray, fragments: int) -> np.ndarray:
    """The fragment of the global order in which each shingle lies."""
    return ((grams >> np.uint64(32)) * np.uint64(fragments) >> np.uint64(32)).astype(np.int32)


def _counted(grams: np.ndarray) -> np.ndarray:
    """The shingles, which are sorted, that lie in the counted part of the order."""
    return grams[:np.searchsorted(grams, np.uint64(int(COUNTED * 2 ** 64)))]


def _runs(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of runs of equal values."""
    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else np.zeros(0, int)
    return starts, np.diff(np.append(starts, len(ordered)))


def _by_fragment(sets: dict[int, np.ndarray], fragments: int) -> Iterator[pa.RecordBatch]:
    """The counted shingles of some classes, cut where fragments meet; those that several of them have come once."""
    if not sets:
        return
    grams = np.concatenate(list(sets.values()))
    owner = np.repeat(np.fromiter(sets, np.int64, len(sets)), [len(x) for x in sets.values()])
    order = np.argsort(grams)
    grams, owner = grams[order], owner[order]
    starts, lengths = _runs(grams)
    again = np.repeat(lengths > 1, lengths)
    # the counted part alone is cut into fragments
    part_of = (grams / (COUNTED * 2 ** 64) * fragments).astype(np.int32)
    ends = np.searchsorted(np.minimum(part_of, fragments - 1), np.arange(fragments + 1))
    rows = []
    for f, (a, b) in enumerate(zip(ends[:-1], ends[1:])):
        if a == b:
            continue
        part, own, twice = grams[a:b].astype(np.uint32), owner[a:b], again[a:b]
        names, n = np.unique(own[twice], return_counts=True)
        rows.append((f, part[~twice].tobytes(), own[~twice].tobytes(), np.unique(part[twice]).tobytes(),
                     names.tobytes(), n.astype(np.int64).tobytes()))
    if rows:
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32()] + [pa.binary()] * 5)],
                              ["fragment", "once", "owner", "twice", "names", "counts"])


def _shared_in_fragment(parts: pa.Table) -> pa.Table:
    """``class, shared``: how many of a fragment's shingles each class has in common with others."""
    release_memory()  # of the fragment before
    def joined(name: str, kind: type) -> np.ndarray:
        return np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in parts.column(name)] or [np.zeros(0, kind)])

    grams, owner, twice = joined("once", np.uint32), joined("owner", np.int64), joined("twice", np.uint32)
    names, counts = [joined("names", np.int64)], [joined("counts", np.int64)]
    del parts
    slice_of = (grams >> np.uint32(32 - SLICE_BITS)).astype(np.uint8)
    for i in range(1 << SLICE_BITS):  # slice by slice, as sorting takes several times the room of what is sorted
        here = np.flatnonzero(slice_of == i)
        here = here[np.argsort(grams[here])]
        some, own = grams[here], owner[here]
        starts, lengths = _runs(some)
        if not len(starts):
            continue
        # copies of one class aren't partners
        other = np.minimum.reduceat(own, starts) != np.maximum.reduceat(own, starts)
        other |= np.isin(some[starts], twice)
        found, n = np.unique(own[np.repeat(other, lengths)], return_counts=True)
        names.append(found)
        counts.append(n)
    names, counts = np.concatenate(names), np.concatenate(counts)
    order = np.argsort(names)
    names, counts = names[order], counts[order]
    starts, _ = _runs(names)
    return pa.table({"class": names[starts], "shared": np.add.reduceat(counts, starts) if len(counts) else counts})


def shared_counts(docs: DataFrame, words: int, fragments: int, text_col: str) -> DataFrame:
    """``class, shared``: at least how many of a class's counted shingles other classes have too.

    Within a lot of documents, repeated shingles are counted at once and sent
    on only once, so a shingle that all documents have stays cheap.  Shingles
    travel as 32 bits; a rare false match only lets a document through.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets, held = {}, 0
            for hashes in text_words(batch.column(0)):
                grams = shingle_set(hashes, words)
                if len(grams):
                    counted = _counted(grams).copy()
                    held += len(counted)
                    sets.setdefault(_class(xxhash.xxh3_128_digest(grams.tobytes())), counted)
                if held >= LOT:
                    yield from _by_fragment(sets, fragments)
                    sets, held = {}, 0
            yield from _by_fragment(sets, fragments)
            release_memory()

    cuts = docs.select(F.col(text_col).alias("text")).mapInArrow(
        cut, "fragment int, once binary, owner binary, twice binary, names binary, counts binary")
    return (cuts.groupBy("fragment").applyInArrow(_shared_in_fragment, "class long, shared long")
            .groupBy("class").agg(F.sum("shared").alias("shared")))


def _class(digest: bytes) -> int:
    return int.from_bytes(digest[:8], "big", signed=True)


def segments(docs: DataFrame, words: int, fragments: int) -> DataFrame:
    """``id, n, fragment, grams``: each document's part of each fragment.  ``docs`` has ``id`` and ``text``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, sets, held = [], [], 0
            for name, hashes in zip(batch.column(0).to_pylist(), text_words(batch.column(1))):
                names.append(name)
                sets.append(shingle_set(hashes, words))
                held += len(sets[-1])
                if held >= LOT:
                    yield rows(names, sets)
                    names, sets, held = [], [], 0
            if names:
                yield rows(names, sets)
            release_memory()

    def rows(names: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
        runs = [_runs(_fragment(own, fragments)) for own in sets]
        count = [len(starts) for starts, _ in runs]
        parts = np.concatenate([_fragment(own[starts], fragments) for own, (starts, _) in zip(sets, runs)])
        ends = np.concatenate([[0], np.cumsum(np.concatenate([n for _, n in runs]))]).astype(np.int32)
        held = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets).view(np.int64)))
        return pa.record_batch([pa.array(np.repeat(np.array(names, np.int64), count)),
                                pa.array(np.repeat(np.array([len(x) for x in sets], np.int64), count)),
                                pa.array(parts), held], ["id", "n", "fragment", "grams"])

    return docs.select("id", "text").mapInArrow(cut, "id long, n long, fragment int, grams array<long>")


def _held(parts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All shingles of a fragment, row by row and sorted within each, and the row of each."""
    grams = parts.column("grams").combine_chunks()
    row = np.repeat(np.arange(len(grams), dtype=np.int32), grams.value_lengths().to_numpy(zero_copy_only=False))
    return grams.flatten().to_numpy().view(np.uint64), row


def _slices(grams: np.ndarray) -> Iterator[np.ndarray]:
    """Places of the shingles, slice by slice, as sorting takes many times the room of what is sorted."""
    slice_of = grams.astype(np.uint8) >> np.uint8(8 - SLICE_BITS)
    for i in range(1 << SLICE_BITS):
        yield np.flatnonzero(slice_of == i)


def _blocks(row: np.ndarray) -> Iterator[slice]:
    """About ``PAIRS_AT_ONCE`` entries at a time, all entries of a row together.  ``row`` is sorted."""
    at = 0
    while at < len(row):
        stop = int(np.searchsorted(row, row[min(at + PAIRS_AT_ONCE, len(row)) - 1], "right"))
        yield slice(at, stop)
        at = stop


def _best_partners(parts: pa.Table, labels: pa.Table, percent: int) -> pa.Table:
    """For each document of a fragment, the document of another component that leads most of its shingles."""
    names = labels.column("id").to_numpy()
    by_name = np.argsort(names)
    ids, n = parts.column("id").to_numpy(), parts.column("n").to_numpy()
    at = by_name[np.searchsorted(names[by_name], ids)]
    component = labels.column("component").to_numpy()[at]
    # the documents with the smallest share of shingles of their own come first: they are the middle of their group
    order = np.lexsort((ids, labels.column("own").to_numpy()[at]))
    rank = np.empty(len(ids), np.int32)
    rank[order] = np.arange(len(ids), dtype=np.int32)
    grams, row = _held(parts)
    partner = np.full(len(grams), -1, np.int32)
    for here in _slices(grams):
        here = here[np.lexsort((rank[row[here]], grams[here]))]
        doc = row[here]
        starts, df = _runs(grams[here])
        run = np.repeat(np.arange(len(starts)), df)
        lead = doc[starts]  # the first that has the shingle
        differs = np.flatnonzero(component[doc] != component[lead][run])
        second = np.full(len(starts), -1, np.int32)
        second[run[differs[::-1]]] = doc[differs[::-1]]  # the first in another component
        partner[here] = second[run]
        partner[here[differs]] = lead[run[differs]]
    out = [np.zeros((3, 0), np.int64)]
    for block in _blocks(row):
        a, b = row[block], partner[block]
        good = np.flatnonzero(b >= 0)
        good = good[_near_size(n[a[good]], n[b[good]], percent)]
        pairs, shared = np.unique(a[good].astype(np.int64) * len(ids) + rank[b[good]], return_counts=True)
        a, b = np.divmod(pairs, len(ids))
        best = np.lexsort((shared, a))
        best = best[np.append(a[best][1:] != a[best][:-1], True)[:len(best)]]
        out.append(np.stack([ids[a[best]], ids[order[b[best]]], shared[best]]))
    return pa.table(dict(zip(("a", "b", "shared"), np.concatenate(out, axis=1))))


def _near_size(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    return 100 * np.minimum(a, b) >= percent * np.maximum(a, b)


def best_partners(parts: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """``a, b``: for each document, the one of another component with which it seems to share most."""
    def find(part: pa.Table, label: pa.Table) -> pa.Table:
        release_memory()  # of the fragment before
        if part.num_rows == 0:
            return pa.table({c: pa.array([], pa.int64()) for c in ("a", "b", "shared")})
        return _best_partners(part, label, percent)

    # a label goes where its document has shingles
    present = parts.select(F.col("id").alias("doc"), F.col("fragment").alias("part")).join(labels, F.col("doc") == F.col("id"))
    present = present.select("part", *[F.col(c).alias(c) for c in ("id", "component", "own")])
    return (parts.groupBy("fragment").cogroup(present.groupBy("part")).applyInArrow(find, "a long, b long, shared long")
            .groupBy("a", "b").agg(F.sum("shared").alias("s"))
            .groupBy("a").agg(F.max_by("b", F.struct("s", -F.col("b"))).alias("b")))


def _levels(grams: np.ndarray) -> np.ndarray:
    """How common each shingle of a fragment is: the binary digits of its number of documents."""
    level = np.empty(len(grams), np.int8)
    for here in _slices(grams):
        here = here[np.argsort(grams[here])]
        _, df = _runs(grams[here])
        level[here] = np.repeat(np.frexp(df)[1], df)
    return level


def _level_counts(part: pa.Table) -> pa.Table:
    """How many of its shingles in a fragment each document has at each level."""
    release_memory()  # of the fragment before
    grams, row = _held(part)
    level = _levels(grams)
    found = [np.unique(row[x].astype(np.int64) * 64 + level[x], return_counts=True) for x in _blocks(row)]
    keys, held = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (zip(*found) if found else ((), ())))
    row, level = np.divmod(keys, 64)
    return pa.table({**{c: part.column(c).to_numpy()[row] for c in ("id", "n", "fragment")}, "level": level, "held": held})


def rarest_shingles(parts: DataFrame, percent: int) -> DataFrame:
    """``id, part, first``: how many of a document's shingles in a fragment are among its rarest.

    All documents' shingles are put in one order: by level, then as they lie in
    the fragments.  Linked documents lack at most ``100 - percent`` hundredths of
    each other's shingles, so they have one in common among that many and one more.
    """
    levels = parts.groupBy("fragment").applyInArrow(
        _level_counts, "id long, n long, fragment int, level long, held long")
    before = Window.partitionBy("id").orderBy("level", "fragment").rowsBetween(Window.unboundedPreceding, -1)
    wanted = F.floor((100 - percent) * F.col("n") / 100) + 1 - F.coalesce(F.sum("held").over(before), F.lit(0))
    return (levels.withColumn("first", F.least("held", wanted)).where("first > 0")
            .groupBy("id", F.col("fragment").alias("part")).agg(F.sum("first").alias("first"), F.max("level").alias("level"))
            .where("level > 1").drop("level"))  # others have only shingles of their own there


def _pairs_in_fragment(part: pa.Table, labels: pa.Table, percent: int) -> pa.Table:
    """Pairs across components that have one of their rarest shingles in common and may be linked by size and sketch."""
    release_memory()  # of the fragment before
    none = np.zeros((2, 0), np.int64)
    if not part.num_rows or not labels.num_rows:
        return pa.table({"a": none[0], "b": none[1]})
    labels = labels.take(pa.array(np.argsort(labels.column("id").to_numpy())))
    ids, component, first = (labels.column(c).to_numpy() for c in ("id", "component", "first"))
    sketch = labels.column("sketch").cast(pa.binary(SKETCH_BITS // 8)).combine_chunks()
    sketch = np.frombuffer(sketch.buffers()[1], np.uint64).reshape(-1, SKETCH_BITS // 64)[sketch.offset:][:len(ids)]
    at = np.minimum(np.searchsorted(ids, part.column("id").to_numpy()), len(ids) - 1)
    known = ids[at] == part.column("id").to_numpy()
    size = np.zeros(len(ids), np.int64)
    size[at[known]] = part.column("n").to_numpy()[known]
    grams, row = _held(part)
    level, rarest = _levels(grams), []
    for block in _blocks(row):
        held = block.start + np.flatnonzero(known[row[block]])
        held = held[np.lexsort((grams[held], level[held], row[held]))]
        starts, lengths = _runs(row[held])
        rarest.append(held[np.arange(len(held)) - np.repeat(starts, lengths) < first[at[row[held]]]])
    rarest = np.concatenate(rarest)
    gram, doc = grams[rarest], at[row[rarest]]
    del grams, row, level, rarest
    order = np.lexsort((component[doc], gram))
    gram, doc = gram[order], doc[order]
    starts, lengths = _runs(gram)
    begin = np.repeat(starts, lengths)
    new = np.append(True, (gram[1:] != gram[:-1]) | (component[doc[1:]] != component[doc[:-1]]))[:len(gram)]
    # each document meets those that have the shingle and belong to an earlier component
    n = np.maximum.accumulate(np.where(new, np.arange(len(gram)), 0)) - begin
    ends, out, i = np.cumsum(n), [none], 0
    while i < len(gram):
        stop = max(i + 1, int(np.searchsorted(ends, (ends[i - 1] if i else 0) + PAIRS_AT_ONCE, "right")))
        some = n[i:stop]
        a = np.repeat(doc[i:stop], some)
        b = doc[np.repeat(begin[i:stop] - np.cumsum(some) + some, some) + np.arange(some.sum())]
        good = _near_size(size[a], size[b], percent)
        a, b = np.divmod(np.unique(np.minimum(a, b)[good] * len(ids) + np.maximum(a, b)[good]), len(ids))
        differ = np.bitwise_count(sketch[a] ^ sketch[b]).sum(axis=1, dtype=np.int64)
        good = differ * (100 + percent) <= (100 - percent) * (size[a] + size[b])
        out.append(np.stack([ids[a[good]], ids[b[good]]]))
        i = stop
    a, b = np.unique(np.concatenate(out, axis=1), axis=1)
    return pa.table({"a": a, "b": b})


def open_pairs(parts: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """``a, b``: all pairs across components that may be linked.  ``labels`` has ``id, component, sketch``."""
    wanted = rarest_shingles(parts, percent).join(labels, "id").select("part", "id", "component", "first", "sketch")
    return (parts.groupBy("fragment").cogroup(wanted.groupBy("part"))
            .applyInArrow(lambda part, label: _pairs_in_fragment(part, label, percent), "a long, b long").distinct())


def _common_shingles(part: pa.Table, pairs: pa.Table) -> pa.Table:
    """How many of a fragment's shingles each pair has in common, and the sizes of the whole sets."""
    release_memory()  # of the fragment before
    ids, size = part.column("id").to_numpy(), part.column("n").to_numpy()
    grams, row = _held(part)
    lengths = np.bincount(row, minlength=len(ids))
    del row
    firsts = np.cumsum(lengths) - lengths
    order = np.argsort(ids)
    a, b = pairs.column("a").to_numpy(), pairs.column("b").to_numpy()
    x, y = (np.searchsorted(ids, c, sorter=order) for c in (a, b))
    here = (x < len(ids)) & (y < len(ids))
    x, y, a, b = order[x[here]], order[y[here]], a[here], b[here]
    here = (ids[x] == a) & (ids[y] == b)
    x, y = x[here], y[here]
    both, ends, at = np.zeros(len(x), np.int64), np.cumsum(lengths[x]), 0
    while at < len(x):
        stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + PAIRS_AT_ONCE, "right")))
        n = lengths[x[at:stop]]
        own = grams[np.repeat(firsts[x[at:stop]] - np.cumsum(n) + n, n) + np.arange(n.sum())]
        found = _among(grams, np.repeat(firsts[y[at:stop]], n), np.repeat(lengths[y[at:stop]], n), own)
        both[at:stop] = np.add.reduceat(found.astype(np.int64), np.cumsum(n) - n)
        at = stop
    return pa.table({"a": ids[x], "b": ids[y], "na": size[x], "nb": size[y], "both": both})


def _among(grams: np.ndarray, first: np.ndarray, length: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Whether each wanted shingle is among the ``length`` sorted ones from ``first``: a binary search for all at once."""
    while (length > 1).any():
        half = length // 2
        first = np.where(grams[first + half] <= wanted, first + half, first)
        length = length - half
    return grams[first] == wanted


def linked(pairs: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose sets have ``percent`` of their union in common, counted by fragment.

    Shingles move once, to their fragment; the narrow pairs follow the first document's.
    """
    places = parts.select(F.col("id").alias("a"), F.col("fragment").alias("part"))
    counts = (parts.groupBy("fragment").cogroup(pairs.join(places, "a").select("part", "a", "b").groupBy("part"))
              .applyInArrow(_common_shingles, "a long, b long, na long, nb long, both long"))
    return (counts.groupBy("a", "b", "na", "nb").agg(F.sum("both").alias("both"))
            .where(F.col("both") * (100 + percent) >= percent * (F.col("na") + F.col("nb"))).select("a", "b"))


def merge_components(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` (``id, component``) after joining the components of linked documents; the smallest label wins."""
    name = labels.select(F.col("id"), F.col("component"))
    ends = (links.join(name.toDF("a", "x"), "a").join(name.toDF("b", "y"), "b").where("x != y")
            .select(F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y")).distinct())
    edges = ends.union(ends.select("y", "x")).toDF("x", "y").checkpoint()
    new = edges.select(F.col("x").alias("old"), F.col("x").alias("new")).distinct().checkpoint()
    while True:
        near = (edges.join(new.toDF("y", "near"), "y").groupBy("x").agg(F.min("near").alias("near"))
                .withColumnRenamed("x", "old"))
        step = new.join(near, "old").select("old", F.col("new").alias("was"), F.least("new", "near").alias("new"))
        jump = step.select(F.col("old").alias("new"), F.col("new").alias("next"))
        new = step.join(jump, "new").select("old", "was", F.col("next").alias("new")).checkpoint()
        changed = not new.where("was != new").isEmpty()
        new = new.select("old", "new")
        if not changed:
            break
    return (labels.join(new.withColumnRenamed("old", "component"), "component", "left")
            .withColumn("component", F.coalesce("new", "component")).drop("new").checkpoint())


def near_copy_groups(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``id, n_shingles, component_id``: documents joined by links, named by their smallest id.

    Two documents link if their sets of ``words``-word shingles have at least
    ``percent`` hundredths of their union in common.  Shorter texts are one
    shingle.  Texts without words link with nothing.  Rows without an id belong
    to the component of their text's other copies, if any.
    """
    sets = stored(document_sets(docs, words, id_col, text_col), "shingle-sets")
    full = sets.where("n_shingles > 0")
    key = F.conv(F.hex(F.substring("set_key", 1, 8)), 16, -10).cast("long")
    classes = full.groupBy("set_key").agg(F.min("id").alias("id"), F.first("n_shingles").alias("n"),
                                          F.first("n_counted").alias("n_counted"),
                                          F.first("sketch").alias("sketch")).where("id is not null")
    total = full.agg(F.sum("n_counted")).first()[0] or 0
    fragments = max(8, -(-total // FRAGMENT_SHINGLES))
    shared = shared_counts(docs, words, fragments, text_col)
    own = F.col("n_counted") - F.coalesce("shared", F.lit(0))
    # a partner lacks at most 100 - percent hundredths of a class's shingles
    open_ = stored(classes.withColumn("class", key).join(shared, "class", "left")
                   .where(100 * own <= (100 - percent) * F.col("n"))
                   .select("id", "n", "sketch", (own / F.greatest("n_counted", F.lit(1))).alias("own")), "open-sets")
    total, count = open_.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("id")).first()
    fragments = max(1, -(-total // FRAGMENT_SHINGLES))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    texts = likely_among(texts, "id", open_.select("id"), count)  # most texts are settled and stay where they are
    parts = stored(segments(texts.join(open_.select("id"), "id", "left_semi").dropDuplicates(["id"]), words, fragments),
                   "shingle-parts")
    labels = open_.select("id", F.col("id").alias("component"), "own")
    for _ in range(STAR_ROUNDS if total else 0):
        best = best_partners(parts, labels, percent)
        links = linked(best, parts, percent).checkpoint()
        if links.isEmpty():
            break
        labels = merge_components(labels, links)
    if total:
        rest = open_pairs(parts, labels.join(open_.select("id", "sketch"), "id"), percent)
        labels = merge_components(labels, linked(rest, parts, percent).checkpoint())
    groups = classes.select("set_key", "id").join(labels, "id", "left").select(
        "set_key", F.coalesce("component", "id").alias("component_id"))
    return (sets.join(groups, "set_key", "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id")))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents that share 85 hundredths of their four-word shingles."""
    return near_copy_groups(read_table(spark, data_dir, "documents"), words=4, percent=85)
