"""Mix sources, languages and topics to target weights.

Iterative proportional fitting scales the table of token counts by source,
language and topic until its sums match the targets of every attribute. A
document is then kept with the probability that its cell's weight calls for.
Everything is DataFrame code; only the table of cells is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshviews.llm.store import stored

ATTRIBUTES = ("source", "lang", "topic")
#: Largest relative distance from a target at which the fitting ends, and the most rounds it takes.
TOLERANCE, MAX_ROUNDS = 0.001, 50
#: Default targets are token shares to this power, which lifts small groups and lowers large ones.
TEMPERATURE = 0.85
#: Values with a smaller share of the tokens are lifted like one with this share, so a long tail of them is not.
LEAST_SHARE = 0.01
#: Share of the weight in the scarcest cells that may fall short, so that a few documents don't shrink the sample.
SLACK = 0.01
#: Cells that one task fits by itself.
CELLS_PER_TASK = 500_000
WORD = r"[^ \t-\r]+"


def topic(text: Column) -> Column:
    """A coarse topic from what a text contains; the first that fits."""
    has = lambda word: F.contains(text, F.lit(word))
    return (F.when(has("License") | has("license"), "legal").when(has(" | "), "table")
            .when(has("token = ") | has("password") | has("://"), "technical").when(has("@"), "contact").otherwise("prose"))


def count_cells(docs: DataFrame) -> DataFrame:
    """Tokens of each cell of ``docs(source, lang, topic, tokens)``; cells without tokens are left out."""
    return docs.groupBy(*ATTRIBUTES).agg(F.sum("tokens").cast("double").alias("tokens")).where("tokens > 0")


def tempered_targets(cells: DataFrame, temperature: float = TEMPERATURE) -> DataFrame:
    """Targets ``attribute, value, share``: every value's token share to the power ``temperature``, scaled to 1.

    Values below ``LEAST_SHARE`` get the factor of a value with that share.
    """
    tokens = cells.agg(F.sum("tokens")).first()[0] or 1.0
    sums = None
    for name in ATTRIBUTES:
        share = F.sum("tokens") / F.lit(tokens)
        own = cells.groupBy(F.lit(name).alias("attribute"), F.col(name).alias("value")).agg(
            (share * F.pow(F.greatest(share, F.lit(LEAST_SHARE)), F.lit(temperature - 1))).alias("w"))
        sums = own if sums is None else sums.union(own)
    totals = sums.groupBy("attribute").agg(F.sum("w").alias("total"))
    return sums.join(totals, "attribute").select("attribute", "value", (F.col("w") / F.col("total")).alias("share"))


def _present(cells: DataFrame, targets: DataFrame) -> DataFrame:
    """The targets of values that occur, scaled so that every attribute's shares sum to 1."""
    values = None
    for name in ATTRIBUTES:
        own = cells.select(F.lit(name).alias("attribute"), F.col(name).alias("value")).distinct()
        values = own if values is None else values.union(own)
    wanted = targets.select(F.col("attribute").alias("of"), F.col("value").alias("wanted"), "share").where("share > 0")
    same = (values["attribute"] == wanted["of"]) & values["value"].eqNullSafe(wanted["wanted"])
    found = values.join(wanted, same).select("attribute", "value", "share")
    totals = found.groupBy("attribute").agg(F.sum("share").alias("total"))
    return found.join(totals, "attribute").select("attribute", "value", (F.col("share") / F.col("total")).alias("share"))


def rake(cells: DataFrame, targets: DataFrame) -> DataFrame:
    """``cells`` with ``weight``: shares that sum to the targets of every attribute.

    A target for an absent value is spread over the others. Cells with a value
    that has no target are left out. Where no weights meet all targets, the
    last round's are returned.
    """
    total, rows = cells.agg(F.sum("tokens"), F.count("*")).first()
    # A table of cells that fits into one task needs no shuffle in any round.
    tasks = 1 + rows // CELLS_PER_TASK
    wanted = stored(_present(cells, targets), "targets").coalesce(tasks)
    fitted = cells.coalesce(tasks).withColumn("weight", F.col("tokens") / F.lit(total or 1.0))
    for _ in range(MAX_ROUNDS):
        off = F.lit(0.0)
        for name in ATTRIBUTES:
            sums = fitted.groupBy(F.col(name).alias("value")).agg(F.sum("weight").alias("have"))
            own = wanted.where(F.col("attribute") == name).select(F.col("value").alias("of"), "share")
            factors = sums.join(own, sums["value"].eqNullSafe(own["of"])).select("value", "have", "share")
            fitted = fitted.withColumn("off", off).join(factors, fitted[name].eqNullSafe(factors["value"])).select(
                *ATTRIBUTES, "tokens", (F.col("weight") * F.col("share") / F.col("have")).alias("weight"),
                F.greatest("off", F.abs(F.col("have") / F.col("share") - 1)).alias("off"))
            off = F.col("off")
        fitted = stored(fitted, "raked").coalesce(tasks)
        worst = fitted.agg(F.max("off")).first()[0]
        fitted = fitted.drop("off")
        if worst is None or worst <= TOLERANCE:
            break
    return fitted


def full_rate(fitted: DataFrame) -> float:
    """The weight per token from which on a cell is kept whole.

    It is the highest one, leaving out the scarcest cells while they hold no
    more than ``SLACK`` of the weight together.
    """
    rate = F.col("weight") / F.col("tokens")
    # Steps of a hundredth: a few thousand rows at most, however many cells there are.
    steps = fitted.where("weight > 0").groupBy(F.floor(100 * F.ln(rate)).alias("step")).agg(
        F.max(rate).alias("rate"), F.sum("weight").alias("weight")).orderBy(F.desc("step")).collect()
    spare = SLACK * sum(s.weight for s in steps)
    for step in steps:
        spare -= step.weight
        if spare < 0:
            return step.rate
    return 1.0


def sample_mix(docs: DataFrame, targets: DataFrame | None = None, seed: int = 17) -> DataFrame:
    """A sample of ``docs(doc_id, text, source, lang)`` whose tokens follow the targets, with all its columns.

    Tokens are counted as words. Cells that are scarce against their weight are
    kept whole and the others in proportion (see :func:`full_rate`), so no
    document is repeated. The draw hashes id and text: it gives the same sample again after
    a lost executor, and repeated rows stay or go together. Nulls are values of
    their own. Documents without a word carry no weight and are left out.
    An empty table stays empty.
    """
    measured = docs.select("source", "lang", topic(F.col("text")).alias("topic"),
                           F.regexp_count("text", F.lit(WORD)).alias("tokens"))
    cells = stored(count_cells(measured), "cells")
    fitted = rake(cells, tempered_targets(cells) if targets is None else targets)
    rate = F.col("weight") / F.col("tokens")
    most = full_rate(fitted)
    kept = stored(fitted.select(*[F.col(a).alias(f"__{a}") for a in ATTRIBUTES], (rate / F.lit(most)).alias("__probability")), "probabilities")
    same = (docs["source"].eqNullSafe(kept["__source"]) & docs["lang"].eqNullSafe(kept["__lang"])
            & topic(docs["text"]).eqNullSafe(kept["__topic"]))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), docs["doc_id"], docs["text"]), 11) / F.lit(float(1 << 53))
    sampled = docs.join(kept, same).where((draw < kept["__probability"]) & F.rlike(docs["text"], F.lit(WORD)))
    return sampled.select(*[docs[c] for c in docs.columns])
