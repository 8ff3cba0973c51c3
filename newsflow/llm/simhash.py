"""Near-duplicate documents by SimHash fingerprints and a generalised pigeonhole search."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsflow.llm.components import connected_components

BITS = 64
HASHES_AT_ONCE = 1 << 16


def _fingerprint(text: str | None, words_per_shingle: int) -> int:
    import xxhash

    # On bytes, lower() changes A-Z only and split() cuts at ASCII white space only.
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    k = min(words_per_shingle, len(words))
    shingles = map(b" ".join, zip(*(itertools.islice(words, i, None) for i in range(k)), strict=False))
    n = len(words) - k + 1
    ones = np.zeros(BITS, np.int64)
    while True:
        part = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in itertools.islice(shingles, HASHES_AT_ONCE)),
                           dtype="<u8")
        if not len(part):
            break
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<i8")[0])


def fingerprints(text: Column, words_per_shingle: int = 3) -> Column:
    """64-bit SimHash of a text's word shingles as a signed long.

    A-Z are lower-cased and words are cut at ASCII white space. Each shingle, repeats included,
    votes with its XXH64 (seed 42); a bit is set if over half of the votes have it. A text with
    fewer words than a shingle has one shingle; a null text or one without words gives 0.
    """
    @F.pandas_udf("long")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([_fingerprint(t, words_per_shingle) for t in texts], dtype="int64")

    return simhash(text)


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _ball(bits: list[int], radius: int) -> list[int]:
    """Masks that flip at most ``radius`` of the given bits."""
    return [_signed(sum(1 << b for b in flips))
            for r in range(radius + 1) for flips in itertools.combinations(bits, r)]


def plan_search(sample: np.ndarray, total: int, max_bits: int) -> list[tuple[list[int], int]]:
    """Parts of the fingerprint and the number of differing bits each is probed with.

    If every part i differed in more than t_i bits, the whole would differ in at least
    sum(t_i + 1) bits; so thresholds with sum(t_i + 1) = max_bits + 1 lose no pair. Correlated
    bits go to the same part, which leaves the other parts selective. For each number of parts,
    dynamic programming spreads the thresholds (-1 skips a part) at the least estimated count of
    probes and candidates for ``total`` fingerprints; ``sample`` only steers this cost.
    """
    bits = ((sample.view(np.uint64)[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)).astype(np.float32)
    centred = bits - bits.mean(0)
    spread = np.sqrt((centred ** 2).sum(0)) + 1e-9
    related = np.abs(centred.T @ centred / np.outer(spread, spread))
    order, left = [0], set(range(1, BITS))
    while left:
        order.append(max(sorted(left), key=lambda b: related[order[-1], b]))
        left.remove(order[-1])
    same = 1 - 2 * bits.mean(0) * (1 - bits.mean(0))
    pairs = max(1, len(bits) * (len(bits) - 1))
    best: tuple[float, list[tuple[list[int], int]]] = (math.inf, [])
    for n_parts in range(1, max_bits + 2):
        parts = [[int(b) for b in p] for p in np.array_split(order, n_parts)]
        costs = []
        for part in parts:
            own, agree = bits[:, part], same[part]
            apart = own.sum(1)[:, None] + own.sum(1)[None] - 2 * own @ own.T
            chance = float(np.prod(agree))
            cost = [0.0]
            for t in range(max_bits + 1):
                probes = sum(math.comb(len(part), r) for r in range(t + 1))
                seen = max(0.0, float((apart <= t + 0.5).sum()) - len(bits)) / pairs
                cost.append(total * probes + total * total * max(seen, chance * probes))
            costs.append(cost)
        # state: differing bits already provided for -> (cost, thresholds)
        table = {0: (0.0, [])}
        for cost in costs:
            grown: dict[int, tuple[float, list[int]]] = {}
            for given, (spent, chosen) in table.items():
                for share, more in enumerate(cost):
                    if given + share <= max_bits + 1:
                        grown[given + share] = min(grown.get(given + share, (math.inf, [])),
                                                   (spent + more, [*chosen, share - 1]))
            table = grown
        cost, thresholds = table[max_bits + 1]
        best = min(best, (cost, list(zip(parts, thresholds, strict=True))), key=lambda x: x[0])
    return [(part, t) for part, t in best[1] if t >= 0]


def fingerprint_links(prints: DataFrame, max_bits: int, sample_rows: int = 2000, full_bucket: int = 64) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``fp`` values at most ``max_bits`` bits apart.

    Fingerprints meet in buckets of equal part values (see ``plan_search``) and every candidate
    pair is verified on all bits. Buckets with more than ``full_bucket`` members, as large groups
    of near copies make, are not paired up: their members meet at the points halfway between
    two fingerprints instead. All who meet at such a point are linked to one of them, which
    connects the same fingerprints with a number of links in proportion to the members.
    """
    sample = np.array([r.fp for r in prints.orderBy(F.xxhash64("fp"), "fp").limit(sample_rows).collect()], np.int64)
    if len(sample) < 2:
        return prints.limit(0).select(F.col("fp").alias("a"), F.col("fp").alias("b"))
    plan = plan_search(sample, prints.count(), max_bits)

    def keyed(flips: list[list[int]]) -> DataFrame:
        rows = [F.struct(F.lit(i).alias("part"),
                         F.col("fp").bitwiseAND(F.lit(_signed(sum(1 << b for b in part))))
                         .bitwiseXOR(F.lit(mask)).alias("value"))
                for i, (part, _) in enumerate(plan) for mask in flips[i]]
        return prints.select("fp", F.explode(F.array(*rows)).alias("k")).select("fp", "k.*")

    exact = keyed([[0]] * len(plan))
    probes = keyed([_ball(part, t) for part, t in plan])
    full = exact.groupBy("part", "value").count().filter(F.col("count") > full_bucket).drop("count")
    pairs = (exact.join(full, ["part", "value"], "left_anti").withColumnRenamed("fp", "a")
             .join(probes.withColumnRenamed("fp", "b"), ["part", "value"])
             .filter((F.col("a") != F.col("b"))
                     & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
             .select("a", "b"))
    near = _ball(list(range(BITS)), max_bits // 2)
    far = _ball(list(range(BITS)), (max_bits + 1) // 2)
    crowded = probes.join(full, ["part", "value"], "left_semi").select("fp").distinct()
    halfway = (crowded.select("fp", F.posexplode(F.array(*map(F.lit, far))).alias("i", "mask"))
               .select("fp", F.col("fp").bitwiseXOR(F.col("mask")).alias("point"),
                       (F.col("i") < len(near)).alias("close")))
    stars = (halfway.groupBy("point")
             .agg(F.min(F.when(F.col("close"), F.col("fp"))).alias("a"), F.collect_set("fp").alias("all"))
             .filter(F.col("a").isNotNull() & (F.size("all") > 1))
             .select("a", F.explode("all").alias("b")).filter("a <> b"))
    return pairs.union(stars)


def near_duplicates(docs: DataFrame, words_per_shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Groups of near-duplicate documents: ``doc_id, fp, component_id``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked, and
    ``component_id`` is the smallest ``doc_id`` reachable over links, the document's own included.
    Texts without words all have fingerprint 0 and are linked like any others.

    One row is returned per input row. A row without ``doc_id`` takes part, but names a group only
    if the group has no ids, in which case ``component_id`` is null. An empty table gives no rows.
    Other columns are ignored.
    """
    marked = docs.select("doc_id", fingerprints(F.col("text"), words_per_shingle).alias("fp")).checkpoint()
    prints = marked.groupBy("fp").agg(F.min("doc_id").alias("first")).checkpoint()
    roots = connected_components(fingerprint_links(prints.select("fp"), max_bits)).withColumnRenamed("node", "fp")
    linked = prints.join(roots, "fp").select("fp", "root", "first")
    named = linked.join(linked.groupBy("root").agg(F.min("first").alias("component_id")), "root")
    groups = (prints.join(named.select("fp", "component_id", F.lit(True).alias("linked")), "fp", "left")
              .select("fp", F.when(F.col("linked"), F.col("component_id")).otherwise(F.col("first")).alias("component_id")))
    return marked.join(groups, "fp").select("doc_id", "fp", "component_id")
