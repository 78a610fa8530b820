"""Skill extraction and label cascades: hand-checked cases."""

from __future__ import annotations

from pyspark.sql import functions as F

from jobsignal.functions import rules
from jobsignal.operators import labels

NBSP = "\u00a0"
SHY = "\u00ad"

SKILL_CASES = [
    ("Python, Go and SQL; more python", ["Python", "SQL", "Go"]),
    ("golang", ["Go"]),
    ("Let's Go!", []),
    ("SQL, R and Go", ["SQL", "R"]),
    ("Java Go-Live, Go to Market", ["Java"]),
    ("R&D, R+V, SAP R/3, i.d.R., B&R, Rückfragen", ["SAP"]),
    ("R&D and R", ["R"]),
    ("C-Level, C-suite, C-1, C&A, P&C, C-arms", []),
    ("C/C++ and C#", ["C++", "C#", "C"]),
    ("c++", []),
    ("Vitamin (C)", ["C"]),
    ("Node.js", ["JavaScript", "Node.js"]),
    ("NodeJS ReactJS GitHub GitLab", []),
    ("React Native", ["React Native"]),
    ("React-Native", ["React"]),
    ("MySQL, Postgres, NoSQL", ["PostgreSQL", "MySQL"]),
    ("spring sale, express delivery", []),
    ("SpringBoot, Express.js", ["JavaScript", "Spring", "Express"]),
    ("you excel at PowerBI", ["Power BI", "Excel"]),
    (f"machine{NBSP}learning", []),
    (f"power{NBSP}bi", ["Power BI"]),
    ("", []),
    (None, []),
    ("PYTHON and \u017fpark", ["Python", "Spark"]),
    ("KAFKA with the Kelvin K: \u212aafka", ["Kafka"]),
]


def _extract(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    found = df.select("i", "t", rules.skill_array(F.col("t")).alias("f"))
    out = found.select("i", F.concat("f", F.when(rules.gated_skill(F.col("t"), F.col("f")), F.array(F.lit("Go")))
                                    .otherwise(F.array().cast("array<string>"))).alias("s"))
    return {r.i: r.s for r in out.collect()}


def test_hand_checked_skills(spark):
    got = _extract(spark, [t for t, _ in SKILL_CASES])
    for i, (text, expected) in enumerate(SKILL_CASES):
        assert got[i] == expected, text


LABEL_CASES = [
    ("Full Stack Data Engineer", None, [], "data engineer", "Other"),
    ("Data Scientist", None, [], "data analyst", "Other"),
    (f"Software{SHY}entwickler:in", None, [], "full-stack", "Other"),
    ("Senior Python Entwickler", None, ["Python"], "full-stack", "Other"),
    ("SAP Entwickler", None, ["SAP"], "other/uncategorized", "IT Support & Infrastructure"),
    ("Frontend Developer", None, ["Spark"], "frontend", "Other"),
    ("Software Engineer", None, ["React", "Kafka"], "data engineer", "Other"),
    ("Software Engineer", ["backend"], ["Tableau"], "data analyst", "Other"),
    ("Developer", ["data", "engineer"], [], "data engineer", "Other"),
    ("Developer", ["full stack"], [], "full-stack", "Other"),
    ("ETL Architect", None, [], "data engineer", "IT Support & Infrastructure"),
    ("Healthcare Service Technician", None, [], "other/uncategorized", "Skilled Trades"),
    ("Data Warehouse Specialist", None, [], "other/uncategorized", "Manufacturing & Logistics"),
    ("HR Recruiter", None, [], "other/uncategorized", "Administrative/Support"),
    ("VERKÄUFERIN", None, [], "other/uncategorized", "Retail & Customer Service"),
    ("Associate", None, ["AutoCAD", "Canva"], "other/uncategorized", "Sales & Marketing"),
    (None, None, [], "other/uncategorized", "Other"),
    ("Developer", ["frontend", None], [], "frontend", "Other"),
]


def test_hand_checked_labels(spark):
    rows = [(i, t, tags, skills) for i, (t, tags, skills, _, _) in enumerate(LABEL_CASES)]
    df = spark.createDataFrame(rows, "i int, title string, tags array<string>, skills array<string>")
    got = {r.i: (r.domain, r.broad_field) for r in labels.with_labels(df).collect()}
    for i, (title, tags, skills, domain, field) in enumerate(LABEL_CASES):
        assert got[i] == (domain, field), title
