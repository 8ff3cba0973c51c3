"""Compression of vectors to short codes: one small codebook for each part of the vector.

The distances from a part to all entries of a codebook are summed dimension by dimension. Parts are
therefore put in lexicographic order, where those with the same first dimensions follow each other, and
read as a trie: the sums of a common prefix are computed once and handed down to all parts below it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.functions.sizing import broadcast_if_small

SCALE = 4096
LARGEST = 1 << 28  # of a scaled component, so that squared distances fit in 64 bits
LEAVES_AT_ONCE = 1 << 14
MAX_BROADCAST_LABELS = 100_000


def distinct_parts(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct rows in lexicographic order, the row of each input row, and how often each occurs."""
    order = np.lexsort(parts.T[::-1]) if parts.shape[1] else np.arange(len(parts))
    ordered = parts[order]
    new = np.ones(len(parts), bool)
    new[1:] = (ordered[1:] != ordered[:-1]).any(1)
    which = np.empty(len(parts), np.int64)
    which[order] = np.cumsum(new) - 1
    return ordered[new], which, np.diff(np.append(np.flatnonzero(new), len(parts)))


def nearest_entries(leaves: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry and squared distance for distinct parts in lexicographic order.

    The trie is walked depth first, a run of neighbouring leaves at a time, so memory does not grow
    with the number of parts. Within a run each node adds its own dimension to its parent's sums.
    """
    found, far = np.empty(len(leaves), np.int64), np.empty(len(leaves), np.int64)
    for start in range(0, len(leaves), LEAVES_AT_ONCE):
        run = leaves[start:start + LEAVES_AT_ONCE]
        sums, node = np.zeros((1, len(book)), np.int64), np.zeros(len(run), np.int64)
        opens = np.zeros(len(run), bool)  # whether a leaf is the first one below its node
        opens[0] = True
        for d in range(run.shape[1]):
            opens[1:] |= run[1:, d] != run[:-1, d]
            firsts = np.flatnonzero(opens)
            sums = sums[node[firsts]] + (run[firsts, d, None] - book[:, d]) ** 2
            node = np.cumsum(opens) - 1
        best = sums.argmin(1)
        found[start:start + len(run)] = best[node]
        far[start:start + len(run)] = sums[np.arange(len(sums)), best][node]
    return found, far


def _scaled(vectors: pa.Array | pa.ChunkedArray, dims: int) -> np.ndarray:
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    values = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(values * SCALE), -LARGEST, LARGEST).astype(np.int64).reshape(-1, dims)


def _part_sums(books: list[np.ndarray], cuts: np.ndarray) -> Callable:
    """Task function: per part and entry, how many parts are nearest to it and their sum."""
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros((len(b), b.shape[1] + 1), np.int64) for b in books]
        for batch in batches:
            vectors = _scaled(batch.column("vector"), cuts[-1])
            for total, book, a, b in zip(totals, books, cuts, cuts[1:], strict=False):
                leaves, _, times = distinct_parts(vectors[:, a:b])
                entry, _ = nearest_entries(leaves, book)
                np.add.at(total, entry, np.column_stack([times, leaves * times[:, None]]))
        rows = [(p, e, row.tolist()) for p, total in enumerate(totals) for e, row in enumerate(total) if row[0]]
        yield pa.RecordBatch.from_pylist([dict(zip(("part", "entry", "sums"), r, strict=True)) for r in rows],
                                         pa.schema({"part": pa.int32(), "entry": pa.int32(), "sums": pa.list_(pa.int64())}))

    return summed


def fit_codebooks(kept: DataFrame, n_parts: int, n_entries: int, rounds: int) -> list[np.ndarray]:
    """Codebooks of all parts, fitted on all rows of ``kept(vec_id, vector)``.

    They start as the parts of the rows with the smallest ids. Only sums for each entry leave the
    tasks, so what the driver holds depends on the codebooks' size alone.
    """
    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(n_entries).collect()
    if not first:
        return []
    start = _scaled(pa.array([r.vector for r in first]), dims := len(first[0].vector))
    cuts = np.concatenate([[0], np.cumsum([len(p) for p in np.array_split(np.arange(dims), n_parts)])])
    books = [start[:, a:b] for a, b in zip(cuts, cuts[1:], strict=False)]
    for _ in range(rounds):
        sums = kept.select("vector").mapInArrow(_part_sums(books, cuts), "part int, entry int, sums array<long>")
        width = max(b.shape[1] for b in books) + 1
        totals = sums.groupBy("part", "entry").agg(F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(width)]).alias("sums"))
        books = [b.copy() for b in books]
        for part, entry, (count, *total) in totals.collect():
            books[part][entry] = [t // count for t in total if t is not None]
    return books


def compress_vectors(vectors: DataFrame, n_parts: int = 8, n_entries: int = 16, rounds: int = 6) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of the vectors, ``vec_id, label, code, error``, and the codebooks they refer to.

    Takes ``vec_id, embedding, label``. Components are scaled by 4096 and rounded down; every vector is
    cut into ``n_parts`` consecutive parts, as equal as can be, and each part is replaced by the index of
    the nearest of ``n_entries`` entries (ties: the lower index), two hex digits each. ``error`` is the sum
    of squared distances. Each of ``rounds`` rounds moves every entry to the mean, rounded down, of the
    parts that are nearest to it; entries without parts stay.

    Rows whose vector is null, or holds a null or a component that is not finite, are left out, and so are
    vectors of another length than that of the smallest id, which no entry can be compared with. Fewer
    rows than entries give smaller codebooks. Repeated rows count each and are all returned; rows without
    an id come last; scaled components beyond 2^28 count as 2^28. An empty table gives no rows. Other
    columns are ignored.

    Every round is one pass over the vectors that shuffles nothing but the sums of the entries.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.filter(F.col("embedding").isNotNull() & finite & (F.size("embedding") > 0))
    smallest = kept.agg(F.min_by(F.size("embedding"), F.struct(F.col("vec_id").isNull(), "vec_id", "embedding"))).first()[0]
    kept = kept.filter(F.size("embedding") == (smallest or 0)).select("vec_id", F.col("embedding").alias("vector"), "label")
    books = fit_codebooks(kept, n_parts, n_entries, rounds)
    cuts = np.concatenate([[0], np.cumsum([b.shape[1] for b in books], dtype=np.int64)])

    @F.pandas_udf("code string, error long")
    def coded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            whole = _scaled(pa.array(batch), cuts[-1])
            codes, errors = np.empty((len(whole), len(books)), np.uint8), np.zeros(len(whole), np.int64)
            for p, (book, a, b) in enumerate(zip(books, cuts, cuts[1:], strict=False)):
                leaves, which, _ = distinct_parts(whole[:, a:b])
                entry, far = nearest_entries(leaves, book)
                codes[:, p] = entry[which]
                errors += far[which]
            yield pd.DataFrame({"code": [row.tobytes().hex() for row in codes], "error": errors})

    return kept.select("vec_id", "label", coded("vector").alias("coded")).select("vec_id", "label", "coded.*"), books


def with_label_errors(coded: DataFrame) -> DataFrame:
    """Add ``label_error``: the error summed over all rows with the same label. Null is a label of its own."""
    coded = coded.checkpoint()
    totals = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    same = F.col("c.label").eqNullSafe(F.col("t.label"))
    return (coded.alias("c").join(broadcast_if_small(totals, MAX_BROADCAST_LABELS).alias("t"), same)
            .select("c.*", "t.label_error"))
