"""Mixing a corpus to target weights of source, language and topic.

Iterative proportional fitting rakes the tokens of every combination of the
three: each step scales them so that one marginal meets its targets, in turn,
until all do. No combination can give more than it has. A document's chance to
be sampled is the raked share of its combination's tokens. Targets that no
sample can meet together are logged and listed in a table.

Everything is DataFrame operations: the corpus is aggregated once, and the
raking runs on the table of combinations.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sensorflow.llm.texts import free_name
from sensorflow.sources.tables import read_table
from sensorflow.workspace import run_dir

DIMENSIONS = ("source", "lang", "topic")
#: Tokens to keep, and how far the marginals move towards equal weights: 1 leaves them as they are, 0 makes them equal.
SHARE, TEMPER = 0.7, 0.7
#: A value's target is met if what is kept is off by no more than this share of it.
TOLERANCE = 0.002
#: Scripts written without spaces between words, whose letters count one by one: Thai, Lao, Burmese, Khmer, kana and Chinese characters.
_UNSPACED = r"\u0E01-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
#: Rounds of raking in one job, and the most jobs.
ROUNDS, JOBS = 4, 25

log = logging.getLogger(__name__)

#: Weights of the values of some dimensions, such as {"lang": {"en": 3, "fr": 1}}.
Targets = Mapping[str, Mapping[str, float]]


def token_count(text: Column) -> Column:
    """Words, and single letters of scripts without spaces; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(rf"[^\s{_UNSPACED}]+|[{_UNSPACED}]")), F.lit(0))


def topic_of(text: Column) -> Column:
    """A coarse topic by what a text holds: legal notices, records in columns, or prose."""
    return F.when(F.coalesce(text, F.lit("")).rlike("(?i)licen[cs]e|copyright|warranty"), "legal").when(text.contains(" | "), "records").otherwise("prose")


def combination(docs: DataFrame) -> list[Column]:
    """The source, language and topic of each document; `unknown` where null. Without a column topic, it is told by the text."""
    return [F.coalesce(F.col(d).cast("string"), F.lit("unknown")) if d in docs.columns else topic_of(F.col("text")) for d in DIMENSIONS]


def by_value(cells: DataFrame, **amounts: str) -> DataFrame:
    """Each cell once for each of its three values: dimension, value and the
    named `amounts`, columns of the cell in whose names {} stands for the dimension."""
    rows = (F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value"), *(F.col(c.format(d)).alias(name) for name, c in amounts.items())) for d in DIMENSIONS)
    return cells.select(F.inline(F.array(*rows)))


def with_targets(cells: DataFrame, share: float, temper: float, targets: Targets | None = None) -> DataFrame:
    """`cells` with source_target, lang_target and topic_target, the tokens to keep of each value.

    A dimension's targets add up to `share` of all tokens. They are in
    proportion to the weights in `targets`, where a value without one gets
    nothing, or else to the power `temper` of what there is. A value that has
    less gives all of it, and the others make up for that.
    """
    sums = by_value(cells, tokens="tokens").groupBy("dimension", "value").agg(F.sum("tokens").alias("there"))
    weight = F.pow("there", F.lit(temper))
    for d, given in (targets or {}).items():
        if d not in DIMENSIONS or not given or min(given.values()) < 0:
            raise ValueError(f"targets need weights of 0 or more for values of {', '.join(DIMENSIONS)}")
        named = F.create_map(*(F.lit(x) for value, w in given.items() for x in (value, float(w))))
        weight = F.when(F.col("dimension") == d, F.coalesce(F.try_element_at(named, F.col("value")), F.lit(0.0))).otherwise(weight)
    levels = dict.fromkeys(DIMENSIONS, 0.0)
    while True:  # what the values that are kept whole leave open raises the level of the others
        target = F.coalesce(*(F.when(F.col("dimension") == d, level * weight) for d, level in levels.items()))
        whole = target >= F.col("there")
        found = sums.groupBy("dimension").agg((share * F.sum("there") - F.sum(F.when(whole, F.col("there")).otherwise(0.0))).alias("open"), F.sum(F.when(whole, 0.0).otherwise(weight)).alias("weight")).collect()
        raised = {r.dimension: r.open / r.weight for r in found if r.weight and r.open > levels[r.dimension] * r.weight * (1 + 1e-9)}
        if not raised:
            break
        levels |= raised
    for d in DIMENSIONS:
        cells = cells.join(sums.where(F.col("dimension") == d).select(F.col("value").alias(d), F.least("there", target).alias(f"{d}_target")), d)
    return cells


def meet_targets(cells: DataFrame, dimension: str) -> DataFrame:
    """`cells` with `wish` scaled so that least(tokens, wish) adds up to the target of each value of `dimension`.

    If the cells that wish for most of their tokens give all they have, the
    others need a certain scale. The right number of such cells is the one
    that needs the highest.
    """
    value = Window.partitionBy(dimension)
    others = value.orderBy(F.try_divide("wish", "tokens"), *DIMENSIONS).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = F.sum("tokens").over(value) - F.sum("tokens").over(others)
    needed = cells.withColumn("scale", F.try_divide(F.col(f"{dimension}_target") - whole, F.sum("wish").over(others)))
    return needed.withColumn("wish", F.col("wish") * F.coalesce(F.max("scale").over(value), F.lit(0.0))).drop("scale")


def missed_targets(kept: DataFrame) -> DataFrame:
    """The values whose target `kept` does not meet: dimension, value, target, kept, off (as a share of the target)."""
    sums = by_value(kept, kept="kept", target="{}_target").groupBy("dimension", "value").agg(F.max("target").alias("target"), F.sum("kept").alias("kept"))
    return sums.withColumn("off", F.try_divide(F.abs(F.col("kept") - F.col("target")), F.col("target"))).where(F.col("off") > TOLERANCE)


def rake(cells: DataFrame, share: float, path: str) -> DataFrame:
    """`cells` (source, lang, topic, tokens and the three targets) with `kept`,
    the tokens to keep, so that the sums of each value meet its target.

    The table is written under `path` after every few rounds. If they end with
    targets missed, those are logged and written to `path`/missed.
    """
    spark = cells.sparkSession
    raked, before = cells.withColumn("wish", F.col("tokens") * share), None
    for job in range(JOBS):
        for _ in range(ROUNDS):
            for d in DIMENSIONS:
                raked = meet_targets(raked, d)
        raked.write.parquet(f"{path}/{job}")
        raked = spark.read.schema(raked.schema).parquet(f"{path}/{job}")
        kept = raked.withColumn("kept", F.least("tokens", "wish")).drop("wish")
        off = missed_targets(kept).agg(F.max("off")).first()[0]
        if off is None:
            return kept
        if before is not None and abs(off - before) <= 1e-3 * before:  # further rounds change nothing
            break
        before = off
    missed_targets(kept).write.parquet(f"{path}/missed")
    missed = spark.read.parquet(f"{path}/missed")
    worst = missed.orderBy(F.desc("off"), "dimension", "value").limit(10).collect()
    log.warning("%d mixing targets cannot be met together; furthest off: %s", missed.count(), ", ".join(f"{r.dimension} {r.value} keeps {r.kept:.0f} tokens of {r.target:.0f}" for r in worst))
    return kept


def sampling_rates(docs: DataFrame, path: str, share: float = SHARE, temper: float = TEMPER, targets: Targets | None = None) -> tuple[DataFrame, DataFrame]:
    """Two tables: each document's doc_id, source, lang, topic, tokens (see
    `token_count`) and draw, a fixed random number from 0 to 1; and each combination's
    probability. Nulls count as `unknown`; a combination without tokens has
    probability 0. `path` is a new shared folder; targets that cannot be met are
    in its raked/missed. For `targets` see `with_targets`."""
    spark = docs.sparkSession
    named = [c.alias(n) for c, n in zip(combination(docs), DIMENSIONS)]
    rows = docs.select("doc_id", *named, token_count(F.col("text")).cast("double").alias("tokens"), draw().alias("draw"))
    rows.write.parquet(f"{path}/rows")
    rows = spark.read.schema(rows.schema).parquet(f"{path}/rows")
    rows.groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens")).write.parquet(f"{path}/cells")
    cells = spark.read.schema("source string, lang string, topic string, tokens double").parquet(f"{path}/cells")
    with_targets(cells, share, temper, targets).write.parquet(f"{path}/targets")
    schema = cells.schema
    for d in DIMENSIONS:
        schema = schema.add(f"{d}_target", "double")
    kept = rake(spark.read.schema(schema).parquet(f"{path}/targets"), share, f"{path}/raked")
    return rows, kept.select(*DIMENSIONS, F.when(F.col("tokens") > 0, F.col("kept") / F.col("tokens")).otherwise(0.0).alias("probability"))


def draw() -> Column:
    """A random number from 0 to 1 fixed by a document's id and text."""
    return F.pmod(F.xxhash64("doc_id", "text", F.lit("draw")), F.lit(1 << 40)) / float(1 << 40)


def document_mixture(spark: SparkSession, base: str, targets: Targets | None = None) -> DataFrame:
    """Every document's source, language, topic, tokens, probability and whether it is sampled."""
    rows, rates = sampling_rates(read_table(spark, base, "documents"), run_dir(spark, "mixing"), targets=targets)
    return rows.join(rates, list(DIMENSIONS)).select("doc_id", *DIMENSIONS, F.col("tokens").cast("long").alias("tokens"), "probability", (F.col("draw") < F.col("probability")).alias("sampled"))


def sample_mixture(docs: DataFrame, path: str, targets: Targets | None = None) -> DataFrame:
    """The documents of `docs` that are sampled, with its columns."""
    _, rates = sampling_rates(docs, path, targets=targets)
    names = [free_name(docs, f"mixed_{d}") for d in (*DIMENSIONS, "probability")]
    marked = docs.withColumns(dict(zip(names, combination(docs))))
    return marked.join(rates.toDF(*names), names[:3]).where(draw() < F.col(names[3])).select(*docs.columns)
