"""In which order to learn a domain's skills, so that early steps already cover
all skills of many postings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsignal.sources.tables import snapshot
from jobsignal.vocabulary import DEFAULT_VOCABULARY, Vocabulary


def skill_learning_path(labelled: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """``domain``, ``step``, ``skill`` and ``covered_postings`` for each real domain.

    The order is found backwards: of all skills that a domain's postings mention,
    the one that the fewest postings still covered need is given up first and so
    comes last.  Ties go by the postings of the whole domain, then by name.  A
    posting is covered by a step if all its skills are learnt by then; postings
    without skills don't count.

    Spark counts sets of skills, which are far fewer than postings; each round
    brings one number per domain and skill to the driver, which picks.
    """
    spark = labelled.sparkSession
    wanted = labelled.where((F.col("domain") != vocab.domain.default) & (F.size("skills") > 0))
    counted = wanted.groupBy("domain", F.array_sort("skills").alias("skills")).agg(F.count("*").alias("postings"))
    sets = spark.read.parquet(snapshot(counted, spark, "skill-sets"))

    def needed(covered: DataFrame) -> dict[str, dict[str | None, int]]:
        """By domain: covered postings that mention each skill, and all of them under None."""
        mentions = covered.select("domain", "postings", F.explode(F.concat("skills", F.array(F.lit(None).cast("string")))).alias("skill"))
        found: dict[str, dict[str | None, int]] = {}
        for row in mentions.groupBy("domain", "skill").agg(F.sum("postings").alias("n")).collect():  # skills times domains
            found.setdefault(row["domain"], {})[row["skill"]] = row["n"]
        return found

    mentioned = now = needed(sets)
    open_ = {domain: set(counts) - {None} for domain, counts in mentioned.items()}
    given_up: dict[str, list[str]] = {domain: [] for domain in open_}
    steps = []
    while any(open_.values()):
        for domain, skills in open_.items():
            counts = now.get(domain, {})
            # Skills that no covered posting needs leave the others' counts as they are.
            while skills:
                rare = min(skills, key=lambda s: (counts.get(s, 0), mentioned[domain][s], [-ord(c) for c in s] + [1]))
                steps.append((domain, len(skills), rare, counts.get(None, 0)))
                skills.remove(rare)
                given_up[domain].append(rare)
                if counts.get(rare, 0):
                    break
        gone = F.create_map(*[x for d, s in given_up.items() for x in (F.lit(d), F.array(*map(F.lit, s)))])
        now = needed(sets.where(~F.arrays_overlap("skills", gone[F.col("domain")])))
    return spark.createDataFrame(steps, "domain string, step int, skill string, covered_postings long")
