"""Sample a corpus to target shares of sources, languages and topics by raking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsflow.llm.columns import WORD, text_or_empty

# The first pattern found names the topic; texts without any are general.
TOPICS = {
    "legal": r"(?i)licen[sc]e|copyright|warranty",
    "technical": r"(?i)https?://|\b\w+@\w+\.\w+|\b\d{1,3}(?:\.\d{1,3}){3}\b|\b(?:password|token|api_?key)\b",
    "tabular": r" \| ",
}


def topic_of(text: Column, topics: dict[str, str]) -> Column:
    """Name of the first topic whose pattern occurs in the text, else ``general``."""
    return F.coalesce(*[F.when(text.rlike(p), F.lit(name)) for name, p in topics.items()], F.lit("general"))


def _tempered(tokens: dict, power: float) -> dict:
    """Target shares: each value's own share to a power, which lifts the small ones."""
    total = sum(n ** power for n in tokens.values()) or 1.0
    return {k: n ** power / total for k, n in tokens.items()}


def sampling_rates(docs: DataFrame, source_power: float = 0.7, language_shares: dict[str, float] | None = None,
                   topic_shares: dict[str, float] | None = None, keep: float = 1.0, rounds: int = 50) -> DataFrame:
    """How often to take a document of each source, language and topic: ``source, lang, topic, rate``.

    ``docs`` has ``source, lang, topic, tokens``. Token weights start at what there is and are scaled
    in turn to the target shares of sources, languages and topics until all three fit. Target
    shares are given or, by default, the present share to the power ``source_power``, renormalised.
    Rates are weight over tokens, scaled so that the mix has ``keep`` times the tokens there are. A
    rate over 1 repeats documents: groups too small for their target reach it that way.

    Languages and topics must be few (each pair is a column of one row per source); sources may be
    many: their table stays distributed, and each round returns one row of sums to the driver.
    """
    cells = docs.groupBy("source", "lang", "topic").agg(F.sum("tokens").cast("double").alias("tokens")).checkpoint()
    sizes = {tuple(r)[:2]: r[2] for r in cells.groupBy("lang", "topic").agg(F.sum("tokens")).collect()}
    slices = sorted((k for k, n in sizes.items() if n), key=str)
    columns = [f"t{i}" for i in range(len(slices))]
    wide = cells.groupBy("source").agg(F.lit(1).alias("one"), *[
        F.sum(F.when(F.col("lang").eqNullSafe(lang) & F.col("topic").eqNullSafe(topic), F.col("tokens"))
              .otherwise(0.0)).alias(c) for c, (lang, topic) in zip(columns, slices, strict=True)]).checkpoint()
    total = sum(sizes.values())
    whole = sum((F.col(c) for c in columns), F.lit(0.0))
    spread = wide.agg(F.sum(F.pow(whole, F.lit(source_power)))).first()[0] or 1.0
    source_target = F.pow(whole, F.lit(source_power)) / spread

    def marginal(axis: int, given: dict | None) -> dict:
        tokens: dict = {}
        for key in slices:
            tokens[key[axis]] = tokens.get(key[axis], 0.0) + sizes[key]
        shares = {k: given.get(k, 0.0) for k in tokens} if given else _tempered(tokens, source_power)
        return {k: v / (sum(shares.values()) or 1.0) for k, v in shares.items()}

    targets = [marginal(0, language_shares), marginal(1, topic_shares)]
    factor = dict.fromkeys(slices, 1.0)

    def weights() -> list[Column]:
        """Weight of each slice of a source, scaled to the source's target."""
        scaled = [F.col(c) * factor[k] for c, k in zip(columns, slices, strict=True)]
        all_of_it = sum(scaled, F.lit(0.0))
        return [F.when(all_of_it > 0, source_target * s / all_of_it).otherwise(0.0) for s in scaled]

    for _ in range(rounds if slices else 0):
        sums = dict(zip(slices, wide.agg(*[F.sum(w) for w in weights()]).first(), strict=True))
        change = 0.0
        for axis, target in enumerate(targets):
            have: dict = {}
            for key, n in sums.items():
                have[key[axis]] = have.get(key[axis], 0.0) + n
            for key in slices:
                step = target[key[axis]] / have[key[axis]] if have[key[axis]] else 0.0
                factor[key] *= step
                sums[key] *= step
                change = max(change, abs(step - 1))
        if change < 1e-3:
            break

    long = wide.select("source", F.explode(F.array(*[
        F.struct(F.lit(i).alias("slice"), F.col(c).alias("tokens"), (w * total).alias("weight"))
        for i, (c, w) in enumerate(zip(columns, weights(), strict=True))] or
        [F.struct(F.lit(0).alias("slice"), F.lit(0.0).alias("tokens"), F.lit(0.0).alias("weight"))])).alias("c"))
    long = (long.select("source", "c.*").filter("tokens > 0")
            .withColumn("ratio", F.col("weight") / F.col("tokens")).checkpoint())
    scale = keep * total / (long.agg(F.sum("weight")).first()[0] or 1.0) if slices else keep
    names = docs.sparkSession.createDataFrame(
        [(i, *k) for i, k in enumerate(slices)], "slice int, lang string, topic string")
    return (long.join(F.broadcast(names), "slice")
            .select("source", "lang", "topic", (F.col("ratio") * scale).alias("rate")))


def mix_sources(docs: DataFrame, topics: dict[str, str] | None = None, seed: int = 11,
                broadcast_sources: int = 100_000, **targets) -> DataFrame:
    """Decide for each document how often the mix has it: all columns and a struct ``mix``.

    The struct has ``topic``, ``n_tokens`` (words cut at ASCII white space), ``rate`` (see
    ``sampling_rates``), ``kept`` and ``copies``. A document is taken as often as the whole part of its
    rate says, and once more with the rest as probability; it is kept if that is not 0. The draw is
    a hash of ``doc_id`` and text, so a repeated run or a recomputed task decides alike, and
    repeated rows stay or go together.

    Null sources and languages are groups of their own. Texts without words have no weight and
    are not kept. A column of ``docs`` named ``mix`` is replaced. An empty table gives no rows.
    """
    text = text_or_empty()
    mark = F.struct(topic_of(text, topics or TOPICS).alias("topic"),
                    F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_tokens"))
    facts = docs.select(F.col("source").cast("string"), F.col("lang").cast("string"), mark.alias("mix"))
    rates = sampling_rates(facts.select("source", "lang", "mix.topic", F.col("mix.n_tokens").alias("tokens")), **targets)
    lookup = rates.select(F.struct("source", "lang", "topic").alias("_cell"), F.col("rate").alias("_rate"))
    if rates.limit(broadcast_sources + 1).count() <= broadcast_sources:
        lookup = F.broadcast(lookup)
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id", text), F.lit(1 << 30)) / F.lit(float(1 << 30))
    rate = F.coalesce("_rate", F.lit(0.0))
    copies = F.when(F.col("mix.n_tokens") > 0, F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).otherwise(0)
    marked = docs.withColumn("mix", mark)
    cell = F.struct(F.col("source").cast("string").alias("source"), F.col("lang").cast("string").alias("lang"),
                    F.col("mix.topic").alias("topic"))
    return (marked.join(lookup, cell.eqNullSafe(F.col("_cell")), "left")
            .withColumn("mix", F.struct("mix.topic", "mix.n_tokens", rate.alias("rate"),
                                        (copies > 0).alias("kept"), copies.alias("copies")))
            .drop("_cell", "_rate"))
