"""Temporary views for Spark SQL over one table folder.

Registers the Bronze tables and the Silver and Gold results under their
table names, so analysts can write plain SQL against them, for example::

    register_views(spark, root)
    spark.sql("SELECT domain, posting_count FROM domain_summary WHERE domain <> 'other/uncategorized'")

Every view is lazy.  Silver and Gold views read the stored tables where these
have been built, and are computed from Bronze otherwise.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from jobsignal.operators import demand
from jobsignal.plans import jobs
from jobsignal.plans.silver import CLEANED_POSTING_COLUMNS
from jobsignal.plans.warehouse import skill_dictionary
from jobsignal.sources.tables import BRONZE_TABLES, is_written, read_table


def register_views(spark: SparkSession, root: str) -> list[str]:
    """Create or replace the temp views; returns their names."""
    labelled = jobs.labelled_postings(spark, root)
    postings = labelled.select(*CLEANED_POSTING_COLUMNS)
    mentions = demand.mentions_with_labels(labelled)
    views = {name: read_table(spark, root, name) for name in BRONZE_TABLES.values()}
    computed = {
        "cleaned_postings": postings,
        "posting_skills": jobs.posting_skills(spark, root),
        "skill_dictionary": skill_dictionary(spark),
        "domain_summary": demand.domain_summary(postings),
        "broad_field_summary": demand.broad_field_summary(postings),
        "skill_demand_by_domain": demand.skill_demand_by_domain(mentions),
        "skill_demand_by_broad_field": demand.skill_demand_by_broad_field(mentions),
    }
    views["mentions_with_labels"] = mentions
    for name, df in computed.items():
        views[name] = read_table(spark, root, name) if is_written(spark, root, name) else df
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return sorted(views)
