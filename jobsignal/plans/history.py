"""What postings and Gold looked like on earlier dates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsignal.functions.rules import category_of
from jobsignal.functions.text import clean_description
from jobsignal.operators.dedup import CONTENT_COLUMNS, ORDER_COLUMNS, keyed_sightings
from jobsignal.operators.feeds import KEY_COLUMNS
from jobsignal.operators.labels import explode_skills
from jobsignal.plans.merge import load_sightings, pending_loads
from jobsignal.plans.silver import label_postings
from jobsignal.sources.tables import append_table, few_rows, is_written, read_table, snapshot
from jobsignal.vocabulary import DEFAULT_VOCABULARY, Vocabulary

CONTENTS, HISTORY, MERGED, GOLD = "dated_contents", "posting_history", "history_loads", "gold_history"
HISTORY_COLUMNS = (*KEY_COLUMNS, "version", "valid_from", "valid_to", *CONTENT_COLUMNS, "domain", "broad_field")


def _least_by(rows: DataFrame, *group: str) -> DataFrame:
    """The first sighting of each group; ties go by content."""
    entry = F.min(F.struct(*ORDER_COLUMNS, *CONTENT_COLUMNS)).alias("entry")
    others = [c for c in (*ORDER_COLUMNS, *CONTENT_COLUMNS) if c not in group]
    return rows.groupBy(*KEY_COLUMNS, *group).agg(entry).select(*KEY_COLUMNS, *group, *[f"entry.{c}" for c in others])


def labelled_contents(rows: DataFrame, vocab: Vocabulary) -> DataFrame:
    """``rows`` with skills and labels, written so that the text rules run once."""
    spark = rows.sparkSession
    labelled = label_postings(rows.withColumn("description_clean", clean_description(F.col("description"))), vocab)
    return spark.read.parquet(snapshot(labelled, spark, "labelled-contents"))


def content_versions(contents: DataFrame) -> DataFrame:
    """Runs of dates on which a posting was seen with equal content.

    ``contents`` has one row per posting and ``ingestion_date``.  Dates without a
    sighting end no run; content that comes back is a new version.
    """
    by_date = Window.partitionBy(*KEY_COLUMNS).orderBy("ingestion_date")
    content = F.struct(*CONTENT_COLUMNS)
    changed = contents.withColumn("before", F.lag(content).over(by_date)).where(F.col("before").isNull() | ~F.col("before").eqNullSafe(content))
    return changed.select(
        *KEY_COLUMNS, F.row_number().over(by_date).alias("version"), F.col("ingestion_date").alias("valid_from"),
        F.lead("ingestion_date").over(by_date).alias("valid_to"), *CONTENT_COLUMNS)


def merge_history(spark: SparkSession, warehouse: str, vocab: Vocabulary = DEFAULT_VOCABULARY) -> None:
    """Bring ``posting_history`` up to date with the Bronze loads not merged yet.

    The versions of every posting in these loads are worked out anew from all its
    dated contents, so late sightings correct earlier versions; other postings are
    not touched.  A run that stopped midway can be repeated.
    """
    loads = pending_loads(spark, warehouse, MERGED)
    if not any(loads.values()):
        return
    new = _least_by(load_sightings(spark, warehouse, loads), "ingestion_date")
    append_table(new, warehouse, CONTENTS)
    touched = new.select(*KEY_COLUMNS).distinct()
    contents = _least_by(read_table(spark, warehouse, CONTENTS).join(touched, list(KEY_COLUMNS), "left_semi"), "ingestion_date")
    labelled = labelled_contents(content_versions(contents), vocab)
    revision = read_table(spark, warehouse, HISTORY).agg(F.max("revision")).first()[0] or 0 if is_written(spark, warehouse, HISTORY) else 0
    append_table(labelled.select(*HISTORY_COLUMNS, F.lit(revision + 1).alias("revision")), warehouse, HISTORY)
    names = [(source, load) for source, own in loads.items() for load in own]
    append_table(few_rows(spark, names, "source string, load string"), warehouse, MERGED)


def posting_history(spark: SparkSession, warehouse: str) -> DataFrame:
    """All versions of all postings, as of the last merge."""
    latest = F.max("revision").over(Window.partitionBy(*KEY_COLUMNS))
    return read_table(spark, warehouse, HISTORY).withColumn("latest", latest).where("revision = latest").select(*HISTORY_COLUMNS)


def gold_by_load_date(sightings: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Gold in long form as it stood after each load date.

    A posting's content after a load is its first sighting among all rows loaded
    by then.  Each content is labelled once and counts from the load that brought
    it to the one that replaced it, so no date is computed anew.
    """
    day = F.to_date("_bronze_ingested_at")
    dates = sorted(r[0] for r in sightings.select(day).distinct().collect())  # one per day
    dated = _least_by(keyed_sightings(sightings).withColumn("load_date", day), "load_date")
    by_load = Window.partitionBy(*KEY_COLUMNS).orderBy("load_date")
    entry = F.struct(*ORDER_COLUMNS, *CONTENT_COLUMNS)
    least = F.min(entry).over(by_load.rowsBetween(Window.unboundedPreceding, -1))
    winners = dated.withColumn("least", least).where(F.col("least").isNull() | (entry < F.col("least"))).drop("least")
    postings = labelled_contents(winners.withColumn("until", F.lead("load_date").over(by_load)), vocab)
    mentions = explode_skills(postings, "domain", "broad_field", "load_date", "until").withColumn("category", category_of(F.col("skill"), vocab))

    def changes(rows: DataFrame, name: str, label: str, skill: Column, category: Column) -> DataFrame:
        ends = F.explode(F.array(F.struct(F.col("load_date").alias("at"), F.lit(1).alias("n")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("n"))))
        return rows.select(F.lit(name).alias("table_name"), F.col(label).alias("label"), skill.alias("skill"), category.alias("category"), ends.alias("end"))

    none = F.lit(None).cast("string")
    parts = [changes(postings, name, label, none, none) for name, label in (("domain_summary", "domain"), ("broad_field_summary", "broad_field"))]
    parts += [changes(mentions, f"skill_demand_by_{label}", label, F.col("skill"), F.col("category")) for label in ("domain", "broad_field")]
    keys = ["table_name", "label", "skill", "category"]
    steps = reduce(DataFrame.unionByName, parts).where("end.at IS NOT NULL").groupBy(*keys, "end.at").agg(F.sum("end.n").alias("n"))
    order = Window.partitionBy(*keys).orderBy("at")
    stood = steps.withColumns({"count": F.sum("n").over(order), "next": F.lead("at").over(order)}).where("count > 0")
    held = F.filter(F.lit(dates), lambda d: (d >= F.col("at")) & (F.col("next").isNull() | (d < F.col("next"))))
    return stood.select(F.explode(held).alias("load_date"), *keys, "count")


def keep_gold_history(spark: SparkSession, sightings: DataFrame, warehouse: str, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Add Gold of each new load date to the table ``gold_history``, and return it.

    Load dates that the table has stay as they are.
    """
    history = gold_by_load_date(sightings, vocab)
    if is_written(spark, warehouse, GOLD):
        history = history.join(read_table(spark, warehouse, GOLD).select("load_date").distinct(), "load_date", "left_anti")
    append_table(history.coalesce(1), warehouse, GOLD)
    return read_table(spark, warehouse, GOLD)
